"""Reference SQL (DuckDB dialect) for monthly account statements."""

from fadewatch.plans.profiling_sql import compact_date

MONTHLY_ACCOUNT_STATEMENTS_SQL = f"""
WITH b AS (
    SELECT *, date_trunc('month', d)::DATE AS month, SUM(c - o) OVER (PARTITION BY account_id ORDER BY d, trans_id) AS net
    FROM (SELECT DISTINCT trans_id, account_id, {compact_date('date')} AS d, balance::DECIMAL(20, 2) AS balance,
                 CASE WHEN type = 'PRIJEM' THEN amount::DECIMAL(18, 2) ELSE 0 END AS c,
                 CASE WHEN type IN ('VYDAJ', 'VYBER') THEN amount::DECIMAL(18, 2) ELSE 0 END AS o FROM trans)),
known AS (SELECT *, last_value(balance - net IGNORE NULLS) OVER (PARTITION BY account_id ORDER BY d, trans_id) + net AS closing FROM b),
months AS (SELECT account_id, unnest(generate_series(MIN(month), MAX(month), INTERVAL 1 MONTH))::DATE AS month FROM b GROUP BY account_id),
s AS (SELECT m.account_id, m.month, COUNT(trans_id) AS bookings, COALESCE(SUM(c), 0) AS credits, COALESCE(SUM(o), 0) AS debits,
             (SELECT arg_max({{'c': closing}}, {{'d': d, 'i': trans_id}}).c FROM known k WHERE k.account_id = m.account_id AND k.month <= m.month) AS closing
      FROM months m LEFT JOIN b USING (account_id, month) GROUP BY ALL),
t AS (SELECT *, lag(closing) OVER (PARTITION BY account_id ORDER BY month) AS opening FROM s)
SELECT account_id, month, bookings, credits::DOUBLE AS credits, debits::DOUBLE AS debits, opening::DOUBLE AS opening_balance,
       closing::DOUBLE AS closing_balance, (closing - opening - credits + debits)::DOUBLE AS unexplained
FROM t
"""

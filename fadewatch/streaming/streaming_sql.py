"""Reference SQL (DuckDB dialect) for the final tables of the streaming jobs."""

from fadewatch.plans.profiling_sql import compact_date

TRANS_STREAM_INGEST_SQL = f"""
SELECT DISTINCT trans_id, account_id, {compact_date('date')} AS booking_date, type, operation, amount, balance,
       k_symbol, partner_bank, partner_account
FROM trans
"""

DAILY_ACCOUNT_ACTIVITY_STREAM_SQL = f"""
SELECT account_id, {compact_date('date')} AS booking_date, CAST(COUNT(*) AS BIGINT) AS bookings,
       CAST(COUNT(*) FILTER (WHERE operation IN ('VYBER', 'PREVOD NA UCET', 'VYBER KARTOU', 'VKLAD')) AS BIGINT)
           AS customer_operations,
       COALESCE(SUM(amount) FILTER (WHERE type = 'PRIJEM'), 0) AS credit_amount,
       COALESCE(SUM(amount) FILTER (WHERE type IN ('VYDAJ', 'VYBER')), 0) AS debit_amount
FROM (SELECT DISTINCT * FROM trans) t
GROUP BY account_id, {compact_date('date')}
"""

BOOKING_DELIVERY_LOG_SQL = f"""
WITH d AS (
    SELECT delivery.*, {compact_date('received')} AS received_date, booked.booking_date,
           ROW_NUMBER() OVER (PARTITION BY trans_id ORDER BY received, delivery_id) = 1 AS is_new
    FROM delivery LEFT JOIN (SELECT DISTINCT trans_id, {compact_date('date')} AS booking_date FROM trans) booked USING (trans_id)
)
SELECT received_date, CAST(COUNT(*) AS BIGINT) AS deliveries, CAST(COUNT(*) FILTER (WHERE is_new) AS BIGINT) AS new_bookings,
       CAST(COUNT(*) FILTER (WHERE NOT is_new) AS BIGINT) AS repeated,
       CAST(COUNT(*) FILTER (WHERE is_new AND booking_date < received_date) AS BIGINT) AS late_bookings,
       CAST(COALESCE(MAX(received_date - booking_date) FILTER (WHERE is_new AND booking_date < received_date), 0) AS INT) AS max_delay_days
FROM d GROUP BY received_date
"""

SILENT_ACCOUNT_ALERTS_SQL = f"""
WITH b AS (SELECT DISTINCT trans_id, account_id, operation, {compact_date('date')} AS d FROM trans),
o AS (SELECT account_id, d FROM b WHERE operation IN ('VYBER', 'PREVOD NA UCET', 'VYBER KARTOU', 'VKLAD')),
days AS (SELECT DISTINCT account_id, d FROM o)
SELECT account_id, d AS last_active_date, d + 30 AS alert_date, COUNT(*) FILTER (WHERE o.d2 BETWEEN d - 89 AND d) AS operations_90d,
       MIN(o.d2) FILTER (WHERE o.d2 > d) AS resumed_date
FROM days JOIN (SELECT account_id, d AS d2 FROM o) o USING (account_id)
WHERE d + 30 <= (SELECT MAX(d) FROM b)
GROUP BY account_id, d
HAVING COUNT(*) FILTER (WHERE o.d2 BETWEEN d - 89 AND d) >= 4 AND COUNT(*) FILTER (WHERE o.d2 > d AND o.d2 <= d + 30) = 0
"""

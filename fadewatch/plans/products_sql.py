"""Reference SQL (DuckDB dialect) for bookings seen together with cards and loans."""

from fadewatch.plans.features_sql import CUSTOMER_OPS
from fadewatch.plans.profiling_sql import compact_date

_PRODUCTS = f"""
b AS (SELECT DISTINCT trans_id, account_id, operation, amount, {compact_date('date')} AS d FROM trans),
l AS (SELECT loan_id, account_id, amount, duration, payments, {compact_date('date')} AS d FROM loan),
c AS (SELECT card_id, account_id, card.type,
             strptime(CASE WHEN CAST(substr(issued, 1, 2) AS INTEGER) >= 69 THEN '19' ELSE '20' END || issued, '%Y%m%d %H:%M:%S') AS t
      FROM card JOIN disp USING (disp_id) WHERE disp.type = 'OWNER')
"""

BOOKING_STATE_ASOF_SQL = f"""
WITH {_PRODUCTS},
days AS (SELECT DISTINCT account_id, d FROM b),
cards AS (SELECT account_id, days.d, COUNT(card_id) AS n,
                 arg_max(type, strftime(t, '%Y%m%d%H%M%S') || lpad(CAST(card_id AS VARCHAR), 20, '0')) FILTER (WHERE type IS NOT NULL) AS type
          FROM days LEFT JOIN c USING (account_id) WHERE t < days.d GROUP BY ALL),
loans AS (SELECT account_id, days.d, MAX(amount) AS amount, MAX(duration) AS duration, MAX(payments) AS payments
          FROM days JOIN l USING (account_id) WHERE l.d < days.d GROUP BY ALL)
SELECT trans_id, account_id, d AS booking_date, CAST(n IS NOT NULL AS INTEGER) AS has_card, COALESCE(cards.type, 'none') AS latest_card_type,
       CAST(duration IS NOT NULL AS INTEGER) AS has_loan, COALESCE(loans.amount, 0) AS loan_amount,
       COALESCE(duration, 0) AS loan_duration_months, COALESCE(payments, 0) AS loan_payment
FROM b LEFT JOIN cards USING (account_id, d) LEFT JOIN loans USING (account_id, d)
"""

ACTIVITY_AROUND_PRODUCT_EVENTS_SQL = f"""
WITH {_PRODUCTS},
e AS (SELECT 'loan' AS product, loan_id AS event_id, account_id, d AS event_date FROM l
      UNION ALL SELECT 'card', card_id, account_id, CAST(t AS DATE) FROM c),
o AS (SELECT account_id, d, amount FROM b WHERE operation IN {CUSTOMER_OPS} AND operation IS NOT NULL)
SELECT product, event_id, e.account_id, event_date,
       COUNT(o.d) FILTER (WHERE o.d < event_date) AS operations_before,
       COALESCE(SUM(amount) FILTER (WHERE o.d < event_date), 0) AS amount_before,
       COUNT(o.d) FILTER (WHERE o.d >= event_date) AS operations_after,
       COALESCE(SUM(amount) FILTER (WHERE o.d >= event_date), 0) AS amount_after
FROM e LEFT JOIN o ON o.account_id = e.account_id AND o.d >= event_date - 90 AND o.d < event_date + 90
GROUP BY ALL
"""

"""Reference SQL (DuckDB dialect) for standing orders and late bookings at each snapshot."""

from fadewatch.plans.features_sql import CUSTOMER_OPS
from fadewatch.plans.profiling_sql import compact_date

SNAPSHOTS = "(SELECT unnest(generate_series(DATE '1997-01-01', DATE '1998-09-01', INTERVAL 1 MONTH))::DATE AS s)"

STANDING_ORDER_MASKING_SQL = f"""
WITH ops AS (
    SELECT DISTINCT t.trans_id, t.account_id, {compact_date('t.date')} AS d,
           t.operation = 'PREVOD NA UCET' AND EXISTS (
               SELECT 1 FROM order_table o WHERE o.account_id = t.account_id AND o.bank_to = t.partner_bank
               AND o.account_to = t.partner_account AND o.amount = t.amount) AS auto
    FROM trans t WHERE t.operation IN {CUSTOMER_OPS}),
past AS (SELECT s, account_id, COUNT(*) AS n, COUNT(*) FILTER (WHERE auto) AS a
         FROM ops JOIN {SNAPSHOTS} ON d >= s - 90 AND d < s GROUP BY ALL HAVING COUNT(*) >= 4),
future AS (SELECT s, account_id, bool_and(auto) AS hidden FROM ops JOIN {SNAPSHOTS} ON d >= s AND d < s + 90 GROUP BY ALL)
SELECT s AS snapshot_date, COUNT(*) AS accounts, SUM(n)::BIGINT AS operations_90d, SUM(a)::BIGINT AS automatic_90d,
       COUNT(*) FILTER (WHERE n - a < 4) AS eligible_by_orders, COUNT(*) FILTER (WHERE hidden IS NULL) AS inactive,
       COUNT(*) FILTER (WHERE hidden) AS hidden_inactive
FROM past LEFT JOIN future USING (s, account_id) GROUP BY s
"""

LATE_BOOKING_IMPACT_SQL = f"""
WITH b AS (
    SELECT s, account_id, operation IN {CUSTOMER_OPS} AS op,
           EXISTS (SELECT 1 FROM delivery y WHERE y.trans_id = t.trans_id AND {compact_date('y.received')} < s) AS known
    FROM (SELECT DISTINCT trans_id, account_id, operation, {compact_date('date')} AS d FROM trans) t JOIN {SNAPSHOTS} ON d >= s - 90 AND d < s),
a AS (SELECT s, account_id, COUNT(*) FILTER (WHERE op) AS n, COUNT(*) FILTER (WHERE op AND known) AS k,
             COUNT(*) FILTER (WHERE NOT known) AS late FROM b GROUP BY ALL)
SELECT s AS snapshot_date, COUNT(*) FILTER (WHERE n >= 4) AS eligible, COUNT(*) FILTER (WHERE n >= 4 AND k < 4) AS missed,
       COUNT(*) FILTER (WHERE k >= 4 AND k < n) AS understated, SUM(late)::BIGINT AS late_bookings
FROM a GROUP BY s HAVING COUNT(*) FILTER (WHERE n >= 4) > 0
"""

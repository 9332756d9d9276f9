"""Reference SQL (DuckDB dialect) for the time that accounts stay active."""

from fadewatch.plans.features_sql import CUSTOMER_OPS
from fadewatch.plans.profiling_sql import compact_date

TIME_TO_INACTIVITY_BY_REGION_SQL = f"""
WITH o AS (SELECT DISTINCT trans_id, account_id, {compact_date('date')} AS d FROM trans WHERE operation IN {CUSTOMER_OPS}),
grid AS (SELECT unnest(generate_series(DATE '1997-01-01', DATE '1998-09-01', INTERVAL 1 MONTH))::DATE AS s),
counts AS MATERIALIZED (
    SELECT account_id, s, COUNT(*) FILTER (WHERE d >= s - 90 AND d < s) AS past, COUNT(*) FILTER (WHERE d >= s AND d < s + 90) AS future
    FROM (SELECT DISTINCT account_id FROM o) CROSS JOIN grid JOIN o USING (account_id) GROUP BY ALL),
entry AS (SELECT account_id, MIN(s) AS s0 FROM counts WHERE past >= 4 GROUP BY ALL),
gone AS (SELECT account_id, s0, MIN(s) FILTER (WHERE future = 0) AS s1 FROM entry JOIN counts USING (account_id) WHERE s >= s0 GROUP BY ALL),
followed AS (SELECT region, date_diff('month', s0, s) AS month, s = s1 AS left_now
             FROM gone JOIN grid ON s >= s0 AND (s1 IS NULL OR s <= s1) LEFT JOIN account USING (account_id) LEFT JOIN district USING (district_id)),
risks AS (SELECT region, month, COUNT(*) AS at_risk, COUNT(*) FILTER (WHERE left_now) AS became_inactive FROM followed GROUP BY ALL)
SELECT *, product(1 - became_inactive / at_risk) OVER (PARTITION BY region ORDER BY month) AS survival FROM risks
"""

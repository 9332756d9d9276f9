"""Reference SQL (DuckDB dialect) for the monitoring jobs with exact results."""

from fadewatch.plans.decisions_sql import with_scores
from fadewatch.plans.features import NUMERIC_FEATURES
from fadewatch.plans.features_sql import with_features

ELIGIBILITY_FUNNEL_SQL = with_features("""
SELECT g.snapshot_date,
       CAST(COALESCE(a.with_bookings_90d, 0) AS BIGINT) AS with_bookings_90d,
       CAST(COALESCE(a.with_customer_ops_90d, 0) AS BIGINT) AS with_customer_ops_90d,
       CAST(COALESCE(e.n, 0) AS BIGINT) AS eligible,
       CAST(COALESCE(f.n, 0) AS BIGINT) AS feature_rows
FROM grid g
LEFT JOIN (SELECT snapshot_date, COUNT(DISTINCT account_id) AS with_bookings_90d,
                  COUNT(DISTINCT account_id) FILTER (WHERE is_c) AS with_customer_ops_90d
           FROM grid g2 JOIN b ON b.d >= g2.snapshot_date - 90 AND b.d < g2.snapshot_date
           GROUP BY snapshot_date) a USING (snapshot_date)
LEFT JOIN (SELECT snapshot_date, COUNT(*) AS n FROM labels GROUP BY snapshot_date) e USING (snapshot_date)
LEFT JOIN (SELECT snapshot_date, COUNT(*) AS n FROM feature_dataset GROUP BY snapshot_date) f USING (snapshot_date)
WHERE a.with_bookings_90d IS NOT NULL
ORDER BY g.snapshot_date
""")

FEATURE_MISSINGNESS_BY_SNAPSHOT_SQL = with_features("""
SELECT snapshot_date, wname AS "window", CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE all_tx_count = 0) AS BIGINT) AS no_bookings,
       CAST(COUNT(*) FILTER (WHERE customer_tx_count = 0) AS BIGINT) AS no_customer_ops,
       CAST(COUNT(*) FILTER (WHERE balance_rows = 0) AS BIGINT) AS no_balance,
       COUNT(*) FILTER (WHERE customer_tx_count = 0) / CAST(COUNT(*) AS DOUBLE) AS share_no_customer_ops
FROM win_long GROUP BY snapshot_date, wname
""")

MATURED_TARGETING_BY_SNAPSHOT_SQL = with_scores("""
SELECT snapshot_date, CAST(COUNT(*) AS BIGINT) AS rows, CAST(SUM(target_disengaged) AS BIGINT) AS positives,
       CAST(MAX(k) AS BIGINT) AS targeted_rows,
       CAST(COUNT(*) FILTER (WHERE pos <= k AND target_disengaged = 1) AS BIGINT) AS positives_captured,
       COUNT(*) FILTER (WHERE pos <= k AND target_disengaged = 1) / CAST(MAX(k) AS DOUBLE) AS precision,
       CASE WHEN SUM(target_disengaged) > 0
            THEN COUNT(*) FILTER (WHERE pos <= k AND target_disengaged = 1) / CAST(SUM(target_disengaged) AS DOUBLE)
       END AS recall
FROM per_snap GROUP BY snapshot_date ORDER BY snapshot_date
""", """per_snap AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY snapshot_date ORDER BY score DESC, account_id) AS pos,
           GREATEST(1, CEIL(COUNT(*) OVER (PARTITION BY snapshot_date) * 0.10::DOUBLE)) AS k
    FROM standin WHERE split IN ('validation', 'test')
)""")

DISTRICT_DISENGAGEMENT_RATES_SQL = with_features("""
SELECT f.district_id, d.district_name, d.region, CAST(f.rows AS BIGINT) AS rows,
       CAST(f.positives AS BIGINT) AS positives, f.positives / CAST(f.rows AS DOUBLE) AS positive_rate,
       CAST(f.accounts AS BIGINT) AS accounts
FROM (SELECT district_id, COUNT(*) AS rows, SUM(target_disengaged) AS positives,
             COUNT(DISTINCT account_id) AS accounts FROM feature_dataset GROUP BY district_id) f
LEFT JOIN district d ON d.district_id = f.district_id
""")

FEATURE_STATS_BY_SNAPSHOT_SQL = with_features("\nUNION ALL\n".join(
    f"SELECT snapshot_date, ANY_VALUE(split) AS split, '{f}' AS feature, CAST(COUNT(*) AS BIGINT) AS rows, "
    f"AVG(CAST({f} AS DOUBLE)) AS mean, STDDEV_POP(CAST({f} AS DOUBLE)) AS std, "
    f"CAST(MIN({f}) AS DOUBLE) AS min, CAST(MAX({f}) AS DOUBLE) AS max FROM feature_dataset GROUP BY snapshot_date"
    for f in NUMERIC_FEATURES))

TARGETING_BY_REGION_SQL = with_scores("""
SELECT d.region, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE r.pos <= GREATEST(1, CEIL(r.n * 0.10::DOUBLE))) AS BIGINT) AS targeted,
       COUNT(*) FILTER (WHERE r.pos <= GREATEST(1, CEIL(r.n * 0.10::DOUBLE))) / CAST(COUNT(*) AS DOUBLE)
           AS contact_rate,
       CAST(SUM(r.target_disengaged) AS BIGINT) AS positives,
       CAST(COUNT(*) FILTER (WHERE r.pos <= GREATEST(1, CEIL(r.n * 0.10::DOUBLE)) AND r.target_disengaged = 1)
            AS BIGINT) AS captured,
       CASE WHEN COUNT(*) FILTER (WHERE r.pos <= GREATEST(1, CEIL(r.n * 0.10::DOUBLE))) > 0 THEN
           COUNT(*) FILTER (WHERE r.pos <= GREATEST(1, CEIL(r.n * 0.10::DOUBLE)) AND r.target_disengaged = 1)
           / CAST(COUNT(*) FILTER (WHERE r.pos <= GREATEST(1, CEIL(r.n * 0.10::DOUBLE))) AS DOUBLE) END AS precision,
       CASE WHEN SUM(r.target_disengaged) > 0 THEN
           COUNT(*) FILTER (WHERE r.pos <= GREATEST(1, CEIL(r.n * 0.10::DOUBLE)) AND r.target_disengaged = 1)
           / CAST(SUM(r.target_disengaged) AS DOUBLE) END AS recall
FROM ranked r JOIN feature_dataset f USING (account_id, snapshot_date)
LEFT JOIN district d ON d.district_id = f.district_id
GROUP BY d.region
""")

LABEL_DEFINITION_COMPARISON_SQL = with_features("""
SELECT snapshot_date, definition, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE hit) AS BIGINT) AS positives,
       COUNT(*) FILTER (WHERE hit) / COUNT(*) AS positive_rate
FROM (SELECT snapshot_date, 'inactive' AS definition, future_customer_tx_count = 0 AS hit FROM labels
      UNION ALL SELECT snapshot_date, 'fixed_drop', future_past_ratio <= 0.6 FROM labels
      UNION ALL SELECT snapshot_date, 'seasonal_drop', target_disengaged = 1 FROM labels) u
GROUP BY snapshot_date, definition
""")

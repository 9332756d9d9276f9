"""Reference SQL (DuckDB dialect) for the decision jobs on the stand-in score.

ROC area is computed from mid-ranks (Mann-Whitney), average precision from
cumulative counts over descending scores, quantiles from row positions: the
textbook formulations, independent of the Spark operators.
"""

from fadewatch.plans.features_sql import FEATURE_CTES

STANDIN = """
standin AS MATERIALIZED (
    SELECT account_id, snapshot_date, split, target_disengaged,
           CAST(customer_tx_count_prevprev30d + 1 AS DOUBLE) / CAST(customer_tx_count_30d + 1 AS DOUBLE) AS score
    FROM feature_dataset
),
val AS MATERIALIZED (SELECT * FROM standin WHERE split = 'validation'),
ranked AS MATERIALIZED (
    SELECT *, ROW_NUMBER() OVER (ORDER BY score DESC, snapshot_date, account_id) AS pos,
           COUNT(*) OVER () AS n, SUM(target_disengaged) OVER () AS p
    FROM val
),
fractions(target_fraction) AS (VALUES (0.01::DOUBLE), (0.05::DOUBLE), (0.10::DOUBLE), (0.15::DOUBLE),
                                      (0.20::DOUBLE), (0.25::DOUBLE), (0.30::DOUBLE)),
targeting AS MATERIALIZED (
    SELECT f.target_fraction,
           CAST(GREATEST(1, CEIL(MAX(r.n) * f.target_fraction)) AS BIGINT) AS targeted_rows,
           MIN(r.score) FILTER (WHERE r.pos <= GREATEST(1, CEIL(r.n * f.target_fraction))) AS score_threshold,
           CAST(COUNT(*) FILTER (WHERE r.pos <= GREATEST(1, CEIL(r.n * f.target_fraction))
                                   AND r.target_disengaged = 1) AS BIGINT) AS positives_captured,
           MAX(r.p) AS p, MAX(r.n) AS n
    FROM fractions f CROSS JOIN ranked r
    GROUP BY f.target_fraction
),
targeting_out AS (
    SELECT target_fraction, targeted_rows, score_threshold,
           positives_captured / CAST(targeted_rows AS DOUBLE) AS precision,
           CASE WHEN p > 0 THEN positives_captured / CAST(p AS DOUBLE) END AS recall,
           CASE WHEN p > 0 THEN (positives_captured / CAST(targeted_rows AS DOUBLE)) / (p / CAST(n AS DOUBLE)) END
               AS lift,
           positives_captured
    FROM targeting
),
sorted_scores AS MATERIALIZED (
    SELECT score, ROW_NUMBER() OVER (ORDER BY score) - 1 AS i, COUNT(*) OVER () AS n FROM val
),
cutoff AS MATERIALIZED (
    SELECT MAX(score) FILTER (WHERE i = FLOOR(0.9 * (n - 1))) +
           (0.9 * (MAX(n) - 1) - FLOOR(0.9 * (MAX(n) - 1))) *
           (MAX(score) FILTER (WHERE i = CEIL(0.9 * (n - 1))) - MAX(score) FILTER (WHERE i = FLOOR(0.9 * (n - 1))))
           AS risk_cutoff
    FROM sorted_scores
),
segments AS MATERIALIZED (
    SELECT v.account_id, v.snapshot_date, v.score, c.risk_cutoff,
           CASE WHEN v.score >= c.risk_cutoff THEN 'top_10pct_risk' ELSE 'other_90pct' END AS risk_segment,
           v.target_disengaged
    FROM val v CROSS JOIN cutoff c
),
actions AS MATERIALIZED (
    SELECT s.account_id, s.snapshot_date, s.score AS risk_score, s.target_disengaged,
           CASE WHEN f.balance_change_30d < 0 AND f.cash_deposits_90d <= 1 THEN 'account_health_check_in'
                WHEN f.unique_operations_90d <= 2 AND f.outgoing_transfers_30d = 0 THEN 'payments_reengagement'
                WHEN f.cash_withdrawals_90d >= 12 AND f.cash_deposits_90d <= 1 THEN 'deposit_reengagement'
                WHEN f.unique_operations_90d <= 2 THEN 'product_usage_reengagement'
                ELSE 'general_reactivation' END AS reactivation_action,
           f.cash_withdrawals_90d, f.cash_deposits_90d, f.outgoing_transfers_30d, f.unique_operations_90d,
           f.balance_change_30d
    FROM segments s JOIN feature_dataset f USING (account_id, snapshot_date)
    WHERE s.risk_segment = 'top_10pct_risk'
)
"""


def with_scores(select_sql: str, extra_ctes: str = "") -> str:
    """A statement over the feature CTES plus the stand-in score CTEs."""
    more = f", {extra_ctes}" if extra_ctes else ""
    return f"WITH {FEATURE_CTES}, {STANDIN}{more}\n{select_sql}"


STANDIN_RISK_SCORES_SQL = with_scores("SELECT * FROM standin")

ROC_AUC_SQL = with_scores("""
SELECT CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(SUM(target_disengaged) AS BIGINT) AS positives,
       CAST(COUNT(*) - SUM(target_disengaged) AS BIGINT) AS negatives,
       CASE WHEN SUM(target_disengaged) > 0 AND COUNT(*) - SUM(target_disengaged) > 0 THEN
           (SUM(midrank) FILTER (WHERE target_disengaged = 1)
            - SUM(target_disengaged) * (SUM(target_disengaged) + 1) / 2.0)
           / (SUM(target_disengaged) * CAST(COUNT(*) - SUM(target_disengaged) AS DOUBLE)) END AS roc_auc
FROM mid
""", """mid AS (
    SELECT target_disengaged,
           RANK() OVER (ORDER BY score) + (COUNT(*) OVER (PARTITION BY score) - 1) / 2.0 AS midrank
    FROM val
)""")

AVERAGE_PRECISION_SQL = with_scores("""
SELECT CAST(SUM(n) AS BIGINT) AS rows, CAST(SUM(pos) AS BIGINT) AS positives,
       CASE WHEN SUM(pos) > 0 THEN SUM(pos * tp / CAST(seen AS DOUBLE)) / SUM(pos) END AS average_precision
FROM cum
""", """per_score AS (
    SELECT score, COUNT(*) AS n, SUM(target_disengaged) AS pos FROM val GROUP BY score
),
cum AS (
    SELECT n, pos, SUM(pos) OVER (ORDER BY score DESC) AS tp, SUM(n) OVER (ORDER BY score DESC) AS seen
    FROM per_score
)""")

TOP_FRACTION_METRICS_SQL = with_scores("""
SELECT target_fraction, targeted_rows, positives_captured, precision, recall, lift
FROM targeting_out WHERE target_fraction = 0.10::DOUBLE
""")

TARGETING_TRADEOFF_SQL = with_scores("SELECT * FROM targeting_out")

CAMPAIGN_ECONOMICS_SQL = with_scores("""
SELECT *, precision * 0.20 AS expected_saved_per_contact,
       CASE WHEN precision * 0.20 <> 0 THEN 2.0 / (precision * 0.20) END AS break_even_retained_value
FROM targeting_out
""")

RISK_SEGMENTS_SQL = with_scores("SELECT account_id, snapshot_date, score, risk_cutoff, risk_segment FROM segments")

SEGMENT_OUTCOME_RATES_SQL = with_scores("""
SELECT risk_segment, CAST(COUNT(*) AS BIGINT) AS rows, CAST(SUM(target_disengaged) AS BIGINT) AS positives,
       SUM(target_disengaged) / CAST(COUNT(*) AS DOUBLE) AS observed_rate, AVG(score) AS mean_score
FROM segments GROUP BY risk_segment
""")

PROFILE_FEATURES = ("cash_withdrawals_90d", "outgoing_transfers_30d", "recency_days_prevprev30d",
                    "unique_operations_90d", "customer_amount_90d", "incoming_amount_30d", "all_tx_count_90d",
                    "cash_deposits_90d", "balance_change_30d", "account_age_days")

_LONG = " UNION ALL ".join(
    f"SELECT '{f}' AS feature, s.risk_segment, CAST(f.{f} AS DOUBLE) AS value "
    f"FROM segments s JOIN feature_dataset f USING (account_id, snapshot_date)" for f in PROFILE_FEATURES)

RISK_SEGMENT_PROFILE_SQL = with_scores("""
SELECT feature,
       MAX(med) FILTER (WHERE risk_segment = 'top_10pct_risk') AS high_risk_median,
       MAX(med) FILTER (WHERE risk_segment = 'other_90pct') AS other_median,
       MAX(mean) FILTER (WHERE risk_segment = 'top_10pct_risk') AS high_risk_mean,
       MAX(mean) FILTER (WHERE risk_segment = 'other_90pct') AS other_mean,
       (MAX(mean) FILTER (WHERE risk_segment = 'top_10pct_risk') - MAX(mean) FILTER (WHERE risk_segment = 'other_90pct'))
           / NULLIF(MAX(std), 0) AS standardized_mean_diff
FROM (SELECT g.feature, g.risk_segment, g.med, g.mean, s.std FROM seg_stats g JOIN feat_std s USING (feature)) x
GROUP BY feature
ORDER BY ABS(standardized_mean_diff) DESC NULLS LAST, feature
""", f"""long AS MATERIALIZED ({_LONG}),
pos AS (
    SELECT feature, risk_segment, value,
           ROW_NUMBER() OVER (PARTITION BY feature, risk_segment ORDER BY value) - 1 AS i,
           COUNT(*) OVER (PARTITION BY feature, risk_segment) AS n
    FROM long
),
seg_stats AS (
    SELECT feature, risk_segment,
           (MAX(value) FILTER (WHERE i = (n - 1) // 2) + MAX(value) FILTER (WHERE i = n // 2)) / 2.0 AS med,
           AVG(value) AS mean
    FROM pos GROUP BY feature, risk_segment
),
feat_std AS (SELECT feature, STDDEV_POP(value) AS std FROM long GROUP BY feature)""")

REACTIVATION_ACTIONS_SQL = with_scores("SELECT * FROM actions")

ACTION_SUMMARY_SQL = with_scores("""
SELECT reactivation_action, CAST(COUNT(*) AS BIGINT) AS customers,
       AVG(CAST(target_disengaged AS DOUBLE)) AS observed_disengagement_rate, AVG(risk_score) AS mean_risk_score
FROM actions GROUP BY reactivation_action ORDER BY customers DESC, reactivation_action
""")

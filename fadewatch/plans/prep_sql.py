"""Reference SQL (DuckDB dialect) for the model-input preparation jobs."""

from fadewatch.plans.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from fadewatch.plans.features_sql import with_features

LOG_FEATURES = ("incoming_outgoing_ratio_90d", "amount_change_pct_30d")


def _slog(col: str) -> str:
    return f"(sign({col}) * ln(1 + abs({col})))"


SIGNED_LOG_FEATURES_SQL = with_features(f"""
SELECT account_id, snapshot_date,
       {_slog('incoming_outgoing_ratio_90d')} AS incoming_outgoing_ratio_90d_slog,
       {_slog('amount_change_pct_30d')} AS amount_change_pct_30d_slog
FROM feature_dataset
""")


def _value(f: str) -> str:
    return _slog(f) if f in LOG_FEATURES else f"CAST({f} AS DOUBLE)"


STANDARDIZATION_STATS_SQL = with_features("\nUNION ALL\n".join(
    f"SELECT '{f}' AS feature, AVG({_value(f)}) AS mean, COALESCE(STDDEV_POP({_value(f)}), 0) AS std "
    f"FROM feature_dataset WHERE split = 'train'" for f in NUMERIC_FEATURES))

_CATEGORIES = " UNION ALL ".join(
    f"SELECT '{f}' AS feature, CAST({f} AS VARCHAR) AS category, split FROM feature_dataset"
    for f in CATEGORICAL_FEATURES)

CATEGORY_VOCABULARY_SQL = with_features(f"""
SELECT feature, category,
       CAST(ROW_NUMBER() OVER (PARTITION BY feature ORDER BY category ASC NULLS LAST) - 1 AS INTEGER) AS category_index,
       CAST(train_rows AS BIGINT) AS train_rows
FROM (SELECT feature, category, COUNT(*) AS train_rows FROM ({_CATEGORIES}) c WHERE split = 'train'
      GROUP BY feature, category) v
""")

CLASS_WEIGHTS_SQL = with_features("""
SELECT target_disengaged, CAST(rows AS BIGINT) AS rows,
       SUM(rows) OVER () / (2.0 * rows) AS weight
FROM (SELECT target_disengaged, COUNT(*) AS rows FROM feature_dataset WHERE split = 'train'
      GROUP BY target_disengaged) c
""")

PURGED_TRAINING_ROWS_SQL = with_features("""
SELECT 'validation' AS protocol, account_id, snapshot_date, split, target_disengaged FROM feature_dataset
WHERE split = 'train' AND snapshot_date + 90 <= DATE '1998-01-01'
UNION ALL
SELECT 'test', account_id, snapshot_date, split, target_disengaged FROM feature_dataset
WHERE split IN ('train', 'validation') AND snapshot_date + 90 <= DATE '1998-07-01'
""")

ONE_HOT_LEVEL_COUNTS_SQL = with_features("""
SELECT s.split, l.feature, l.level, CAST(COALESCE(c.rows, 0) AS BIGINT) AS rows
FROM splits s CROSS JOIN levels l
LEFT JOIN counted c ON c.split = s.split AND c.feature = l.feature AND c.seen = l.seen
                   AND c.level IS NOT DISTINCT FROM l.level
""", f"""cats AS MATERIALIZED ({_CATEGORIES}),
vocab AS (SELECT DISTINCT feature, category FROM cats WHERE split = 'train'),
splits AS (SELECT DISTINCT split FROM feature_dataset),
levels AS (SELECT feature, category AS level, true AS seen FROM vocab
           UNION ALL SELECT DISTINCT feature, '__unseen__', false FROM vocab),
tagged AS (
    SELECT c.split, c.feature,
           CASE WHEN v.feature IS NOT NULL THEN c.category ELSE '__unseen__' END AS level,
           v.feature IS NOT NULL AS seen
    FROM cats c LEFT JOIN vocab v ON v.feature = c.feature AND v.category IS NOT DISTINCT FROM c.category
),
counted AS (SELECT split, feature, level, seen, COUNT(*) AS rows FROM tagged GROUP BY ALL)""")

"""Reference SQL (DuckDB dialect) for the behaviour patterns of the risk segment."""

from fadewatch.config import DEFAULTS
from fadewatch.plans.decisions_sql import with_scores

_FEATURES = DEFAULTS.profile_features

RISK_SEGMENT_PATTERNS_SQL = with_scores("""
SELECT array_to_string(p, ' & ') AS pattern, len(p)::INTEGER AS items, high AS high_risk_rows, other AS other_rows,
       high / all_high AS high_risk_support, other / nullif(all_other, 0) AS other_support,
       high / all_high / nullif(other / nullif(all_other, 0), 0) AS lift
FROM (SELECT p, COUNT(*) FILTER (WHERE h) AS high, COUNT(*) FILTER (WHERE NOT h) AS other FROM subsets GROUP BY p),
     (SELECT COUNT(*) FILTER (WHERE h) AS all_high, COUNT(*) FILTER (WHERE NOT h) AS all_other FROM rows_with_items)
WHERE high * 10 >= all_high
""", f"""
profiled AS MATERIALIZED (SELECT s.risk_segment = 'top_10pct_risk' AS h, {', '.join(f'f.{f}' for f in _FEATURES)}
             FROM segments s JOIN feature_dataset f USING (account_id, snapshot_date)),
limits AS MATERIALIZED (SELECT {', '.join(f'quantile_disc({f}, [0.25, 0.75]) AS {f}' for f in _FEATURES)} FROM profiled),
rows_with_items AS MATERIALIZED (
    SELECT h, list_sort(list_filter([{', '.join(f"CASE WHEN p.{f} <= l.{f}[1] THEN '{f}=low' WHEN p.{f} > l.{f}[2] THEN '{f}=high' END" for f in _FEATURES)}],
                                    lambda x: x IS NOT NULL)) AS i
    FROM profiled p, limits l),
subsets AS (SELECT h, list_filter(i, lambda x, k: (m >> (k - 1)::INTEGER) & 1 = 1) AS p
            FROM rows_with_items, unnest(range(1, 1 << len(i))) t(m))
""")

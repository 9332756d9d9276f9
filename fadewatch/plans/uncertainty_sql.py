"""Reference SQL (DuckDB dialect) for the uncertainty of targeting metrics."""

from fadewatch.plans.decisions_sql import with_scores

# Chances of at most j events under a Poisson law with mean 1.
_CHANCES = "[" + ", ".join(
    "(" + " + ".join(f"1 / {i}!::DOUBLE" for i in range(j + 1)) + ") / exp(1)" for j in range(13)
) + "]"

TARGETING_INTERVALS_SQL = with_scores(f"""
SELECT metric, MAX(value) FILTER (WHERE b = 0) AS estimate,
       quantile_cont(value, 0.025) FILTER (WHERE b > 0) AS lower, quantile_cont(value, 0.975) FILTER (WHERE b > 0) AS upper
FROM (UNPIVOT (SELECT b, precision, recall, lift FROM metrics) ON precision, recall, lift INTO NAME metric VALUE value)
GROUP BY metric
""", f"""
chances AS (SELECT {_CHANCES} AS c),
draws AS MATERIALIZED (
    SELECT b, account_id, CASE WHEN b = 0 THEN 1 ELSE
               len(list_filter(c, lambda x: x <= ('0x' || left(md5('42|' || b || '|' || account_id), 8))::BIGINT / 4294967296::DOUBLE)) END AS k
    FROM (SELECT DISTINCT account_id FROM standin WHERE split = 'validation'), range(1001) r(b), chances),
placed AS (SELECT b, k, target_disengaged AS y,
                  SUM(k) OVER (PARTITION BY b ORDER BY score DESC, snapshot_date, account_id) - k AS before,
                  greatest(1, ceil(SUM(k) OVER (PARTITION BY b) * 0.1::DOUBLE)) AS cut
           FROM standin JOIN draws USING (account_id) WHERE split = 'validation'),
sums AS (SELECT b, MAX(cut) AS cut, SUM(k) AS n, SUM(k * y) AS p, SUM(y * greatest(0, least(k, cut - before))) AS got
         FROM placed GROUP BY b HAVING SUM(k) > 0),
metrics AS (SELECT b, got / cut AS precision, got / nullif(p, 0) AS recall, got / cut / (nullif(p, 0) / n) AS lift FROM sums)
""")

"""Connected components of a graph given as links between integer nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fadewatch.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``) that is linked to another.

    ``component`` is the smallest node reachable.  Large-star and small-star
    steps alternate: every node's neighbours are relinked to the smallest of
    them, until nothing changes.  Minima combine before they are shuffled and
    the joins are plain equi-joins, so a node with very many links is no
    hot spot.  Each round is written out, which keeps lineage short.
    """
    pairs = stored(links.selectExpr("greatest(a, b) a", "least(a, b) b").where("a <> b").distinct(), "links")
    state = None
    while True:
        both = pairs.union(pairs.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).selectExpr("a", "least(a, m) m")
        star = both.join(least, "a").where("b > a").selectExpr("b a", "m b").where("a <> b").distinct()
        least = star.groupBy("a").agg(F.min("b").alias("m"))
        near = star.join(least, "a").select(F.explode(F.expr("array(struct(a a, m b), struct(b a, m b))")).alias("x"))
        pairs = stored(near.select("x.a", "x.b").where("a <> b").distinct(), "stars")
        now = pairs.agg(F.count("*"), F.expr("sum(cast(xxhash64(a, b) as decimal(20, 0)))")).first()
        if now == state:
            return pairs.selectExpr("a node", "b component")
        state = now

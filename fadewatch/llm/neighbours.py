"""Approximate nearest neighbours with a forest of random-projection trees.

The trees are fitted on a bounded sample, and every vector is filed in one leaf
of each.  A query walks all trees through one priority queue, which always opens
the branch nearest to it next, until it has enough leaves.  Queries and vectors
then meet leaf by leaf, where exact cosines pick the best candidates.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fadewatch.llm.tables import stored

TREES = 10
#: Rows that a leaf is meant for.  A leaf that gets over four times as many is split among several tasks.
LEAF_ROWS = 512
#: Leaves that a query visits, as a multiple of one tree's leaves.  Vectors without any
#: structure need this many for a recall of 0.9; clustered ones need far fewer.
VISITED = 0.6
LEAST_VISITED = 32
#: Vectors that the trees are fitted on, at most.
SAMPLE_ROWS = 50_000
MOST_LEVELS = 12


class Forest:
    """Complete binary trees; inner node i has children 2i+1 and 2i+2."""

    def __init__(self, sample: np.ndarray, levels: int, trees: int = TREES, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.levels, inner = levels, (1 << levels) - 1
        self.planes = rng.standard_normal((trees, inner, sample.shape[1])).astype(np.float32)
        self.planes /= np.linalg.norm(self.planes, axis=2, keepdims=True)
        self.cuts = np.zeros((trees, inner), np.float32)
        for tree in range(trees):
            node = np.zeros(len(sample), np.int64)
            for level in range(levels):
                side = (sample * self.planes[tree][node]).sum(1)
                order = np.lexsort((side, node))
                starts = np.searchsorted(node[order], np.arange((1 << level) - 1, (2 << level)))
                for i, (a, b) in enumerate(zip(starts[:-1], starts[1:], strict=True), (1 << level) - 1):
                    if a < b:
                        self.cuts[tree, i] = side[order[(a + b) // 2]]
                node = 2 * node + 1 + (side >= self.cuts[tree][node])

    def leaves(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of each unit row in each tree, numbered through all trees."""
        out = np.zeros((len(rows), len(self.planes)), np.int64)
        for tree, (planes, cuts) in enumerate(zip(self.planes, self.cuts, strict=True)):
            node = np.zeros(len(rows), np.int64)
            for _ in range(self.levels):
                node = 2 * node + 1 + ((rows * planes[node]).sum(1) >= cuts[node])
            out[:, tree] = (tree << MOST_LEVELS) + node - len(cuts)
        return out

    def search(self, row: np.ndarray, probes: int) -> list[int]:
        """The first ``probes`` leaves that a shared priority queue over all trees reaches from ``row``."""
        side = (self.planes @ row - self.cuts).tolist()
        queue = [(0.0, tree, 0) for tree in range(len(side))]
        found, inner = [], self.cuts.shape[1]
        while queue and len(found) < probes:
            away, tree, node = heapq.heappop(queue)
            margins = side[tree]
            while node < inner:
                margin = margins[node]
                heapq.heappush(queue, (max(away, abs(margin)), tree, 2 * node + 1 + (margin < 0)))
                node = 2 * node + 1 + (margin >= 0)
            found.append((tree << MOST_LEVELS) + node - inner)
        return found


def usable(vectors: DataFrame, id_column: str, vector: str) -> DataFrame:
    """``id, v``: the vectors without those that are null, zero, or hold null or non-finite components."""
    v = F.col(vector).cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col(id_column).isNotNull() & finite & F.exists(v, lambda x: x != 0)).select(
        F.col(id_column).cast("long").alias("id"), F.col(vector).alias("v")
    )


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)


def unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, id_column: str, vector: str, k: int = 5,
    visited: float = VISITED, sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """``query_id, rank, id, score``: the ``k`` rows of ``vectors`` found nearest to each row of ``queries``.

    Nearness is the cosine, computed in double precision; ties go to the smaller
    id.  A row is no neighbour of the query with its own id.  Vectors that are
    null or zero, or hold null or non-finite components, take no part, nor do
    those whose length isn't that of most vectors.  With fewer than ``k``
    candidates in the leaves visited, a query gets fewer rows; a table that fits
    one leaf is searched whole.  Empty tables give no rows.
    """
    spark = vectors.sparkSession
    rows = usable(vectors, id_column, vector)
    sizes = {r["size"]: r["n"] for r in rows.groupBy(F.size("v").alias("size")).agg(F.count("*").alias("n")).collect()}
    size = max(sizes, key=lambda s: (sizes[s], -s), default=1)
    total = sizes.get(size, 0)
    rows = rows.where(F.size("v") == size)
    asked = usable(queries, id_column, vector).where(F.size("v") == size)
    levels = min(MOST_LEVELS, max(0, math.ceil(math.log2(max(1, total) / LEAF_ROWS))))
    probes = max(LEAST_VISITED, math.ceil(visited * (1 << levels)))
    share = min(1.0, sample_rows / max(1, total))
    sample = rows.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < int(share * (1 << 20))).orderBy("id").toPandas()
    known = unit(np.stack(sample.v).astype(float)) if len(sample) else np.zeros((0, size))
    forest = spark.sparkContext.broadcast(Forest(known.astype(np.float32), levels))

    def filed(leaves_of):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                leaves = leaves_of(forest.value, unit(_matrix(batch["v"], size)).astype(np.float32))
                which = pa.array(np.repeat(np.arange(len(leaves)), [len(x) for x in leaves]))
                flat = np.concatenate([np.asarray(x, np.int64) for x in leaves]) if len(leaves) else np.zeros(0, np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(flat), batch["id"].take(which), batch["v"].take(which)], ["leaf", "id", "v"])

        return run

    schema = f"leaf long, id long, v {dict(rows.dtypes)['v']}"
    index = stored(rows.mapInArrow(filed(lambda f, x: f.leaves(x)), schema), "leaves")
    parts = index.groupBy("leaf").agg(F.ceil(F.count("*") / (4 * LEAF_ROWS)).cast("int").alias("parts"))
    split = index.join(parts, "leaf").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")).drop("parts")
    sought = asked.mapInArrow(filed(lambda f, x: [f.search(r, probes) for r in x]), schema).join(parts, "leaf").select(
        "leaf", "id", "v", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    )

    def compared(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(left) and len(right):
            right = right.sort_values("id")
            ids, theirs = right.id.to_numpy(), unit(np.stack(right.v).astype(float))
            for at in range(0, len(left), 256):
                block = left.iloc[at : at + 256]
                mine = unit(np.stack(block.v).astype(float))
                for query, row, rough in zip(block.id.to_numpy(), mine, mine @ theirs.T, strict=True):
                    rough[ids == query] = -np.inf
                    # products of matrices round by position; near the cut, equal vectors must score the same
                    least = np.partition(rough, -k)[-k] if len(rough) > k else -2.0
                    near = np.flatnonzero(rough >= max(least - 1e-9, -2.0))
                    score = (theirs[near] * row).sum(1)
                    best = np.argsort(-score, kind="stable")[:k]
                    out.append(pd.DataFrame({"query_id": query, "id": ids[near[best]], "score": score[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "id": [], "score": []})

    found = sought.groupBy("leaf", "part").cogroup(split.groupBy("leaf", "part")).applyInPandas(
        compared, "query_id long, id long, score double"
    ).groupBy("query_id", "id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")

"""Merkle manifests: one root digest for a dataset, and a proof for each of its rows.

Rows are the leaves of one tree per group, in order.  On every level the first
node of each run of siblings computes the places of the others and joins the
level with itself on them; it then emits the parent, whose digest covers the
whole run.  The groups' roots are the leaves of a last tree.  Going down again,
every node gets the digests beside its path, which suffice to fold its own digest
up to the root.  Joins are on group and place, so a large group is no hot spot.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fadewatch.llm.tables import stored
from fadewatch.operators.ordered import OrderKey, running_totals

#: Digests to the left and right of a path on one level.
SIBLINGS = "array<struct<before: string, after: string>>"


def digest_of(*fields: Column) -> Column:
    """SHA-256, in lowercase hex, of a row's fields.

    A field counts as its UTF-8 length, a colon and its text, and a null one as
    ``-``, so that different rows never give the same input.
    """
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*(
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts
    )), 256)


@dataclass(frozen=True)
class Level:
    """``nodes``: ``group, index, hash`` and what leaves carry; ``runs``: ``group, index, run``, siblings' digests in order."""

    nodes: DataFrame
    runs: DataFrame


#: A run that is its group's only node: that node is the group's root.
LONE = "index = 0 and size(run) = 1"


def _grown(leaves: DataFrame, fanout: int) -> list[Level]:
    """All levels above ``leaves`` (``group, index, hash``), up to the one where every group has a single node."""
    levels, nodes = [], leaves
    while True:
        wanted = nodes.where(f"index % {fanout} = 0").select(
            "group", F.expr(f"index div {fanout}").alias("parent"), F.explode(F.sequence(F.lit(0), F.lit(fanout - 1))).alias("slot")
        ).withColumn("index", F.col("parent") * fanout + F.col("slot"))
        siblings = wanted.join(nodes.select("group", "index", "hash").hint("merge"), ["group", "index"])
        runs = siblings.groupBy("group", F.col("parent").alias("index")).agg(
            F.sort_array(F.collect_list(F.struct("slot", "hash")))["hash"].alias("run")
        )
        levels.append(Level(nodes, stored(runs, f"level-{len(levels)}")))
        nodes = levels[-1].runs.where(f"not ({LONE})").select("group", "index", F.sha2(F.concat_ws("", "run"), 256).alias("hash"))
        if nodes.isEmpty():
            return levels


def _roots(levels: list[Level]) -> DataFrame:
    """``group, hash``: the root of every group."""
    found = [level.runs.where(LONE).select("group", F.col("run")[0].alias("hash")) for level in levels]
    roots = found[0]
    for more in found[1:]:
        roots = roots.union(more)
    return roots


def _proven(levels: list[Level], tops: DataFrame, fanout: int) -> DataFrame:
    """The leaves with ``proof`` and the columns that ``tops`` has per group; ``tops`` tells how proofs go on from there."""
    carried = [c for c in tops.columns if c not in ("group", "proof")]
    above = None
    for level in reversed(levels):
        ends = level.runs.where(LONE).select("group", "index").join(tops, "group")
        above = ends if above is None else above.select(ends.columns).union(ends)
        parents = level.runs.join(above.hint("merge"), ["group", "index"]).withColumnRenamed("index", "parent")
        slot = (F.col("index") % fanout).cast("int")
        beside = F.struct(
            F.concat_ws("", F.slice("run", F.lit(1), slot)).alias("before"),
            F.concat_ws("", F.slice("run", slot + 2, F.lit(fanout))).alias("after"),
        )
        lone = (F.col("parent") == 0) & (F.size("run") == 1)
        above = level.nodes.withColumn("parent", F.expr(f"index div {fanout}")).join(
            parents.hint("merge"), ["group", "parent"]
        ).select(
            *level.nodes.columns, *carried, F.when(lone, F.col("proof")).otherwise(F.concat(F.array(beside), "proof")).alias("proof")
        )
    return above


def manifest(rows: DataFrame, group: Column, order: Column, digest: Column, keep: Column, fanout: int = 16) -> DataFrame:
    """``row, leaf, subroot, root, proof`` for every row.

    The leaves of a ``group`` are the rows' ``digest`` values by ascending
    ``order``, nulls first and ties by digest, so that equal rows are
    interchangeable.  While a level has several nodes, each run of ``fanout``
    consecutive ones, the last run also if it is shorter, becomes the digest of
    their concatenated hex digests.  What remains is the group's ``subroot``, a
    single leaf itself.  The subroots, ordered by group as UTF-8 bytes with null
    first, give the ``root`` in the same way.  ``proof`` has the siblings of the path
    for every level that has more than one node.  ``row`` is ``keep``, for columns
    of any name.  An empty table gives no rows.
    """
    leaves = stored(rows.select(
        F.coalesce(F.concat(F.lit("1"), group.cast("string")), F.lit("0")).alias("group"),
        order.alias("place"), digest.alias("hash"), keep.alias("row"),
    ), "leaves")
    placed = running_totals(leaves, [OrderKey("place"), OrderKey("hash")], {}, partition_by=("group",))
    levels = _grown(stored(placed.select("group", (F.col("_row_number") - 1).alias("index"), "hash", "row"), "placed"), fanout)

    groups = running_totals(stored(_roots(levels), "subroots"), [OrderKey("group")], {})
    upper = _grown(stored(groups.select(
        F.lit("").alias("group"), (F.col("_row_number") - 1).alias("index"), "hash", F.col("group").alias("name")
    ), "groups"), fanout)
    top = _roots(upper).select("group", F.col("hash").alias("root"), F.array().cast(SIBLINGS).alias("proof"))
    tops = stored(_proven(upper, top, fanout).select(F.col("name").alias("group"), F.col("hash").alias("subroot"), "root", "proof"), "tops")
    return _proven(levels, tops, fanout).select("row", F.col("hash").alias("leaf"), "subroot", "root", "proof")


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest; any other than the manifest's shows that the row was changed."""
    return F.aggregate(proof, leaf, lambda node, beside: F.sha2(F.concat(beside["before"], node, beside["after"]), 256))


def siblings(proof: Column) -> Column:
    """All digests of a proof in one text, from the leaf's level to the root's, left to right."""
    return F.concat_ws("", F.transform(proof, lambda beside: F.concat(beside["before"], beside["after"])))

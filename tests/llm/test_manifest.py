"""Merkle manifests against a tree built in plain Python.  All rows are made up for the tests."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from fadewatch.llm.manifest import digest_of, folded, manifest, siblings

SCHEMA = "doc_id long, source string, leaf int, hash string, proof string, index int, row int"


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def root_of(nodes, fanout):
    while len(nodes) > 1:
        nodes = [sha(*nodes[i:i + fanout]) for i in range(0, len(nodes), fanout)]
    return nodes[0]


def build(spark, rows, fanout):
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    return manifest(table, F.col("source"), F.col("doc_id"), digest_of(F.col("doc_id"), F.col("hash")), F.struct("*"), fanout)


@pytest.mark.parametrize("fanout", [2, 3, 16])
def test_roots_equal_a_plain_tree_and_proofs_fold_to_them(spark, fanout):
    sizes = {None: 5, "": 1, "a": 70, "b": 17, "z": 1, "é": 16}
    rows = [(i, source, 1, f"{source}:{i}", "p", 2, 3) for source, n in sizes.items() for i in range(n)]
    found = build(spark, rows, fanout).withColumns({"up": folded(F.col("leaf"), F.col("proof")), "beside": siblings(F.col("proof"))}).collect()
    assert {tuple(r["row"]) for r in found} == set(rows)
    assert len(found) == len(rows)
    subroots = []
    for source in sizes:
        leaves = [sha(f"{len(str(i))}:{i}{len(h.encode())}:{h}") for i, s, _, h, *_ in rows if s == source]
        mine = sorted((r for r in found if r["row"]["source"] == source), key=lambda r: r["row"]["doc_id"])
        assert [r["leaf"] for r in mine] == leaves
        subroots.append(root_of(leaves, fanout))
        assert {r["subroot"] for r in mine} == {subroots[-1]}
    assert {r["root"] for r in found} == {r["up"] for r in found} == {root_of(subroots, fanout)}
    assert all(len(r["beside"]) % 64 == 0 for r in found)


def test_a_changed_row_does_not_fold_to_the_root(spark):
    found = build(spark, [(i, "s", 0, "text", "", 0, 0) for i in range(40)], 4)
    changed = digest_of(F.col("row.doc_id"), F.lit("Text"))
    assert found.where(folded(changed, F.col("proof")) == F.col("root")).count() == 0


def test_null_fields_repeated_rows_and_empty_tables(spark):
    rows = [(None, None, None, None, None, None, None)] * 2 + [(7, "s", 1, "same", "p", 1, 1)] * 3
    found = build(spark, rows, 2).withColumn("up", folded(F.col("leaf"), F.col("proof"))).collect()
    assert len(found) == 5
    assert {r["up"] == r["root"] for r in found} == {True}
    assert {r["leaf"] for r in found if r["row"]["doc_id"] is None} == {sha("--")}
    assert build(spark, [], 16).count() == 0
    fields = spark.createDataFrame([("1:a", None), (None, "1:a"), ("", "-"), ("-", "")], "a string, b string")
    assert fields.select(digest_of(F.col("a"), F.col("b"))).distinct().count() == 4

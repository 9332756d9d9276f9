"""The corpus pipeline and its stages.  All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

LINE = "subscribe to our newsletter for more stories like this one"
PASSAGE = "which of these seven harbour lanterns was lit before the second tide came in"
#: Columns whose names the stages' operators use themselves.
CLASHING = ("text_hash", "_id", "_keep", "_dropped", "n_dropped", "keep", "score", "component", "row")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} int" for c in CLASHING)


def prose(seed: int, n: int = 80) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("aeioumnrstl", k=draw.randrange(3, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    found = {i: prose(i) for i in range(60)}
    found |= {i: f"{prose(i)}\n{LINE}" for i in range(60, 70)}
    found |= {i: prose(70) for i in range(70, 75)}
    found |= {i: f"{prose(i, 20)} {PASSAGE} {prose(-i, 20)}" for i in range(75, 78)}
    found |= {i: f"{prose(i, 30)} vilgrump drakbot sloffer {prose(-i, 30)}" for i in range(80, 120)}  # stand for toxic words
    return found | {200: None, 201: ""}


@pytest.fixture(scope="module")
def data_dir(spark, scratch, texts):
    path = f"{scratch}/corpus"
    rows = [(i, t, "en", "s", len(t or ""), *range(len(CLASHING))) for i, t in texts.items()] + [(None, prose(300), *[None] * (3 + len(CLASHING)))]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(80 <= i < 120)) for i in texts if i % 2], "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([("q1", PASSAGE), (None, None)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def kept(spark, data_dir, stage, texts):
    """Texts that ``stage`` returns; all other columns must come back unchanged."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = dict(corpus_pipeline.STAGES)[stage](spark, docs, data_dir)
    assert found.dtypes == docs.dtypes
    rows = found.collect()
    for row in rows:
        if row["doc_id"] is not None:
            assert [row[c] for c in CLASHING] == list(range(len(CLASHING)))
            assert row["n_chars"] == len(row["text"] or "")
    assert dict(corpus_pipeline.STAGES)[stage](spark, docs.limit(0), data_dir).count() == 0
    return {row["doc_id"]: row["text"] for row in rows}


def test_toxic_documents_go(spark, data_dir, texts):
    found = kept(spark, data_dir, "toxicity", texts)
    assert found == {i: t for i, t in texts.items() if not 80 <= i < 120} | {None: prose(300)}


def test_shared_lines_go_in_all_documents_but_the_last(spark, data_dir, texts):
    found = kept(spark, data_dir, "line dedup", texts)
    assert found == texts | {i: prose(i) for i in range(60, 69)} | {i: prose(70) if i == 74 else "" for i in range(70, 75)} | {None: prose(300)}


def test_one_near_duplicate_of_each_group_stays(spark, data_dir, texts):
    found = kept(spark, data_dir, "near dedup", texts)
    assert found == {i: t for i, t in texts.items() if i not in (71, 72, 73, 74, 201)} | {None: prose(300)}


def test_documents_with_benchmark_passages_go(spark, data_dir, texts):
    found = kept(spark, data_dir, "decontamination", texts)
    assert found == {i: t for i, t in texts.items() if not 75 <= i < 78} | {None: prose(300)}


def test_the_pipeline_packs_what_all_stages_keep(spark, data_dir, texts):
    pieces = corpus_pipeline.run(spark, data_dir)
    packed = {r["doc_id"] for r in pieces.select("doc_id").distinct().collect()}
    assert packed == {*range(71), 74, None}  # 70 and its copies lost their line to 74, and the empty texts are duplicates
    totals = pieces.groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("all")).collect()
    assert all(r["n"] == r["all"] for r in totals)

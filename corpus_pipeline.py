"""From raw documents to packed training sequences.

``run(spark, data_dir)`` cleans the ``documents`` table of a folder in the order
of ``STAGES``.  Every stage gets all that its predecessor kept, as a stored
table, and returns the same columns; the last one returns packed pieces.
Documents without an id pass the stages that compare documents by id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fadewatch.llm import decontamination, line_dedup, packing, queries, simhash, toxicity
from fadewatch.llm.tables import read, stored


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are less likely to be toxic than the limit; null and empty texts stay."""
    model = queries.toxicity_model(docs, read(spark, data_dir, "labels"))
    return docs.where(toxicity.toxicity(spark, model, F.col("text"))["score"] < queries.TOXIC_FROM)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the long lines that at least five of them share, save in one of them."""
    texts = docs.select("doc_id", "text", F.struct("*").alias("row"))
    kept = line_dedup.apply_bitmaps(texts, line_dedup.keep_bitmaps(docs))
    changed = {"text": F.col("text"), "n_chars": F.when(F.col("n_dropped") > 0, F.length("text").cast("long")).otherwise(F.col("row.n_chars"))
               if "n_chars" in docs.columns else None}
    return kept.select(*(changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates; different texts may share an id."""
    groups = simhash.near_duplicates(docs, shingle=3, radius=2).where("doc_id = component_id")
    kept = groups.groupBy("component").agg(F.min(F.struct("doc_id", "text_hash")).alias("first")).select("first.*")
    key = ["doc_id", "text_hash"]
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.struct("*").alias("row"))
    found = rows.join(kept.hint("merge"), key, "left_semi").dropDuplicates(key)
    return found.select("row.*").union(docs.where("doc_id is null"))


def drop_contaminated_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    found = decontamination.contamination(docs, read(spark, data_dir, "benchmark"))
    contaminated = stored(found.where("n_hit > 0").select("doc_id").distinct(), "contaminated")
    return docs.join(contaminated, "doc_id", "left_anti").select(*docs.columns)


def pack_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of the documents in training sequences of 2,048 tokens."""
    return packing.pack(docs, queries.vocabulary("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line dedup", drop_shared_lines),
    ("near dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated_documents),
    ("packing", pack_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed pieces of the documents that pass all stages."""
    docs = read(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, data_dir), f"stage-{number}")
    return docs

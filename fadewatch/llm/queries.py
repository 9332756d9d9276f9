"""The operators applied to the corpus tables of a data folder.

Each function takes ``(spark, data_dir)`` and returns its full result: one row
per document, piece or match, with digests in place of texts.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fadewatch.llm import chat, decontamination, language, language_model, line_dedup, neighbours, packing, sharding, simhash, token_counts, toxicity
from fadewatch.llm.tables import read, remainder

#: Documents with this probability of being toxic count as toxic.
TOXIC_FROM = 0.7


def vocabulary(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens per document, and whether it exceeds a 512-token context."""
    counts = token_counts.token_counts(read(spark, data_dir, "documents"), vocabulary("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents' words that lie in passages of benchmark items, and which items those are."""
    found = decontamination.contamination(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("phrase_items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "phrase_items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )


def drop_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per document, how many go because other documents have them, and a digest of the rest."""
    documents = read(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    n_lines = F.length("text") - F.length(F.replace(F.col("text"), F.lit("\n"), F.lit(""))) + 1
    kept = line_dedup.apply_bitmaps(documents.withColumn("n_lines", n_lines.cast("long")), line_dedup.keep_bitmaps(documents))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def toxicity_model(documents: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Fitted on the labelled documents outside the held-out third."""
    return toxicity.fit(documents, labels.where(remainder(F.col("doc_id"), 3) != 1))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is toxic, with its number of significant passages."""
    documents = read(spark, data_dir, "documents")
    model = toxicity_model(documents, read(spark, data_dir, "labels"))
    found = documents.select("doc_id", toxicity.toxicity(spark, model, F.col("text")).alias("found"))
    return found.select(
        "doc_id", (remainder(F.col("doc_id"), 3) == 1).alias("held_out"), "found.score",
        (F.col("found.score") >= TOXIC_FROM).cast("int").alias("predicted"), F.size("found.passages").alias("n_passages"),
    )


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of all documents in 2,048-token training sequences."""
    pieces = packing.pack(read(spark, data_dir, "documents"), vocabulary("word_bpe_49k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(read(spark, data_dir, "documents"), shingle=3, radius=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def assign_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document in 24 shards, and its shard if there were one more."""
    rows = read(spark, data_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    return sharding.shard(rows, "doc_id", 24).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from those outside the held-out fifth."""
    documents = read(spark, data_dir, "documents")
    model = language.fit(documents.where(remainder(F.col("doc_id"), 5) != 0))
    found = documents.select("doc_id", language.language(spark, model, F.col("text")).alias("found"))
    return found.select(
        "doc_id", (remainder(F.col("doc_id"), 5) == 0).alias("held_out"), F.col("found.lang").alias("lang_pred"),
        "found.score", "found.rejected",
    )


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors to every fiftieth one."""
    vectors = read(spark, data_dir, "embeddings")
    found = neighbours.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 50 == 0), "vec_id", "embedding", 5)
    return found.withColumnRenamed("id", "vec_id")


def score_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a model of those outside the held-out seventh."""
    found = language_model.log_probabilities(read(spark, data_dir, "documents"), remainder(F.col("doc_id"), 7) != 2)
    return found.select(
        "doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def digest_conversations(conversations: DataFrame) -> DataFrame:
    """Digests of every conversation and of what is learned from it, read back from its training windows."""
    names = ["conversation", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "n_windows"]

    def read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = (row for batch in batches for row in batch.to_pylist())
        for conversation, group in groupby(windows, lambda window: window["conversation"]):
            turns, loss = hashlib.sha256(), hashlib.sha256()
            n_turns = loss_chars = formatted_chars = n_windows = 0
            for window in group:
                text = window["text"]
                for role, said in chat.read_turns(text)[window["n_repeated"]:]:
                    turns.update(f"{role}\n{said}\n".encode())
                    n_turns += 1
                for span in window["loss"]:
                    said = chat.unescape(text[span["start"]:span["end"]])
                    loss.update(said.encode())
                    loss_chars += len(said)
                formatted_chars += len(text)
                n_windows += 1
            row = (conversation, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), formatted_chars, n_windows)
            yield pa.RecordBatch.from_arrays([pa.array([value]) for value in row], names)

    windows = chat.conversation_windows(conversations, vocabulary("byte_bpe_50k.json"))
    ordered = windows.repartition("conversation").sortWithinPartitions("conversation", "first")
    found = ordered.mapInArrow(read_back, (
        "conversation string, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, n_windows long"
    ))
    conv_id = F.when(F.col("conversation") != "0", F.expr("substring(conversation, 2)")).cast("long")
    return found.select(conv_id.alias("conv_id"), *names[1:])

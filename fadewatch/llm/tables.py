"""Reading corpus tables and keeping intermediate results in the shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fadewatch.sources.store import checkpoint_dir


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the session's shared checkpoint folder and read back.

    This cuts the lineage: a lost executor costs no recomputation, and values
    that depend on how rows were dealt out stay as they were written.  The folder
    goes when the application ends.
    """
    spark = df.sparkSession
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}")
    path = f"{folder}/{name}"
    df.write.parquet(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)


def remainder(doc_id: Column, divisor: int) -> Column:
    """crc32 of the id's decimal text modulo ``divisor``; null ids give -1."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % divisor, F.lit(-1))


def in_chunks(texts: Iterable[str | None], chars: int = 1_000_000) -> Iterator[list[str]]:
    """Consecutive lists of whole texts with about ``chars`` characters each; null becomes ''."""
    chunk, held = [], 0
    for text in texts:
        chunk.append(text or "")
        held += len(chunk[-1])
        if held >= chars:
            yield chunk
            chunk, held = [], 0
    if chunk:
        yield chunk

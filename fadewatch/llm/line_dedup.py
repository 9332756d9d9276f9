"""Removal of long lines that many documents share.

Every long line becomes a (hash, document, position) row.  The rows are dealt
out by ranges of exactly that order, so that even a line found in a third of all
documents spreads over many tasks.  Each task streams its rows: the first
document of a hash keeps the line, the later ones lose it.  A hash that may
continue in a neighbouring task is settled by a small join afterwards.  What
comes back is a compressed bitmap of kept lines per document, not text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fadewatch.llm.tables import stored

ASCII_SPACE = b" \t\n\x0b\x0c\r"
#: Rows of one hash that a task holds before it leaves them to the join.
HELD_ROWS = 10_000


def long_lines(documents: DataFrame, min_chars: int) -> DataFrame:
    """``key, doc_id, line``: 128-bit hashes of trimmed, ASCII-lower-cased lines of ``min_chars`` code points."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, ids, at = [], [], []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                for i, line in enumerate(text.lower().split(b"\n")):
                    line = line.strip(ASCII_SPACE)
                    if len(line) >= min_chars and (len(line) >= 4 * min_chars or len(line.decode()) >= min_chars):
                        keys.append(xxhash.xxh3_128_digest(line))
                        ids.append(doc_id)
                        at.append(i)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.binary()), pa.array(ids, pa.int64()), pa.array(at, pa.int32())], ["key", "doc_id", "line"]
            )

    rows = documents.where("doc_id is not null and text is not null")
    return rows.selectExpr("cast(doc_id as bigint) doc_id", "cast(text as binary) text").mapInArrow(
        run, "key binary, doc_id long, line int"
    )


def _streamed(min_documents: int):
    """Repeats among rows sorted by key, document (largest first) and line; ``key`` is set where a join must decide."""

    def rows_of(batches):
        for batch in batches:
            yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)

    def settled(key, run, edge):
        if edge:
            return [(doc_id, line, key) for _, doc_id, line in run]
        keeper = run[0][1]
        if len({doc_id for _, doc_id, _ in run}) < min_documents:
            return []
        return [(doc_id, line, None) for _, doc_id, line in run if doc_id != keeper]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []

        def flushed():
            columns = list(zip(*out, strict=True)) or [[], [], []]
            out.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int32(), pa.binary()), strict=True)],
                ["doc_id", "line", "key"],
            )

        # a key is settled once the next one begins, so the last of the task stays open
        key, held, edge = None, [], True
        for new, rows in groupby(rows_of(batches), lambda r: r[0]):
            if held:
                out += settled(key, held, edge)
                edge = False
            key, held = new, []
            for row in rows:
                held.append(row)
                if len(held) >= HELD_ROWS:
                    edge = True
                    out += settled(key, held, edge)
                    held = []
                    yield flushed()
            if len(out) >= HELD_ROWS:
                yield flushed()
        out += settled(key, held, True) if held else []
        yield flushed()

    return run


@F.pandas_udf(T.BinaryType())
def _bitmap(dropped: pd.Series) -> pd.Series:
    def packed(lines):
        keep = np.ones((max(lines) // 8 + 1) * 8, bool)
        keep[lines] = False
        return zlib.compress(np.packbits(keep).tobytes())

    return dropped.map(packed)


def keep_bitmaps(documents: DataFrame, min_chars: int = 40, min_documents: int = 5) -> DataFrame:
    """``doc_id, n_dropped, keep`` for every document that loses lines.

    A line of at least ``min_chars`` code points that occurs in ``min_documents``
    documents or more is dropped everywhere but in the largest ``doc_id``, which
    keeps all its copies.  ``keep`` is a zlib-compressed bitmap, first line in the
    highest bit; lines after its end are kept.  Rows that share a ``doc_id`` count
    as one document.  Null texts have no lines to drop, rows without id keep
    theirs, and an empty table gives no rows.
    """
    order = [F.col("key"), F.col("doc_id").desc(), F.col("line")]
    lines = stored(long_lines(documents, min_chars), "lines")
    repeats = stored(
        lines.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
            _streamed(min_documents), "doc_id long, line int, key binary"
        ),
        "repeats",
    )
    unsettled = repeats.where("key is not null")
    shared = stored(
        unsettled.groupBy("key", "doc_id").agg(F.lit(1).alias("one"))
        .groupBy("key").agg(F.count("*").alias("documents"), F.max("doc_id").alias("keeper"))
        .where(F.col("documents") >= min_documents),
        "shared",
    )
    dropped = repeats.where("key is null").select("doc_id", "line").union(
        unsettled.join(shared, "key").where("doc_id <> keeper").select("doc_id", "line")
    )
    return dropped.groupBy("doc_id").agg(F.collect_set("line").alias("lines")).select(
        "doc_id", F.size("lines").cast("long").alias("n_dropped"), _bitmap("lines").alias("keep")
    )


@F.pandas_udf(T.StringType())
def _kept(text: pd.Series, keep: pd.Series) -> pd.Series:
    def kept(text, keep):
        if keep is None:
            return None
        lines = text.split("\n")
        bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))[: len(lines)]
        return "\n".join([x for x, k in zip(lines, bits, strict=False) if k] + lines[len(bits):])

    return pd.Series([kept(*x) for x in zip(text, keep, strict=True)], dtype=object)


def apply_bitmaps(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """``documents`` with the dropped lines gone from ``text``, and ``n_dropped``.

    Only texts that lose lines leave the JVM.  A column that is already called
    ``n_dropped`` is replaced; null texts stay null.
    """
    found = bitmaps.select(F.col("doc_id").alias("_id"), F.col("n_dropped").alias("_dropped"), F.col("keep").alias("_keep"))
    # always a sort-merge join, so that the cost of a larger corpus follows from a smaller one
    joined = documents.drop("n_dropped").join(found.hint("merge"), F.col("doc_id") == F.col("_id"), "left")
    changed = F.when(F.col("_keep").isNotNull(), F.col("text"))
    return joined.withColumns({
        "text": F.coalesce(_kept(changed, "_keep"), "text"), "n_dropped": F.coalesce("_dropped", F.lit(0).cast("long")),
    }).drop("_id", "_dropped", "_keep")

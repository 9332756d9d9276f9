"""Near-duplicate documents by SimHash fingerprints.

Distinct fingerprints are cut into bands.  Two that differ in at most r bits
agree in all but r bands, so each is filed once per choice of r free bands, under
its other bits.  That finds every pair, and a group holds at most 2^(free bits)
fingerprints however large the corpus is.  Within a group, bit planes are stored
vertically: 64 comparisons run at once, with distances in carry-save counters,
and blocks drop out as soon as all their distances exceed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fadewatch.llm.components import connected_components
from fadewatch.llm.tables import stored

BANDS, BAND_BITS = 8, 8
#: Comparisons of one fingerprint with a 64-row block that are held at once.
HELD_BLOCKS = 1 << 18
SEED = 42


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of the word shingles' XXH64, repeats included; ASCII case doesn't matter.

    A bit is set if more than half of the hashes have it.  A text with fewer
    words than ``shingle`` is one shingle; a text without words gives zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    digest, join = xxhash.xxh64_intdigest, b" ".join
    grams = zip(*(words[i:] for i in range(shingle)), strict=False) if len(words) >= shingle else [words]
    hashes = np.array([digest(join(g), SEED) for g in grams], np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at : at + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(documents: DataFrame, shingle: int) -> DataFrame:
    """``doc_id, text_hash, fingerprint`` (the 64 bits as a signed long) per row; null texts count as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(x.as_py() or b"", shingle) for x in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_hash"], pa.array(prints, pa.int64())], ["doc_id", "text_hash", "fingerprint"]
            )

    rows = documents.selectExpr("cast(doc_id as bigint) doc_id", "xxhash64(text) text_hash", "cast(text as binary) text")
    return rows.mapInArrow(run, "doc_id long, text_hash long, fingerprint long")


def within_radius(prints: np.ndarray, end: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs i < j < ``end[i]`` whose fingerprints (uint64) differ in at most ``radius`` bits."""
    n = len(prints)
    bits = np.unpackbits(prints.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    padded = np.zeros((64, -(-n // 64) * 64), np.uint8)
    padded[:, :n] = bits.T
    planes = np.packbits(padded, axis=1, bitorder="little").view("<u8")
    used = np.flatnonzero(bits.any(0) & ~bits.all(0))
    flip = np.where(bits, np.uint64(0xFFFFFFFFFFFFFFFF), np.uint64(0))
    width = max(1, radius.bit_length())
    start = (1 << width) - 1 - radius  # counters begin here, so a carry out means the radius is exceeded

    first, last = (np.arange(n) + 1) // 64, (end - 1) // 64
    blocks = np.where(end - 1 > np.arange(n), last - first + 1, 0)
    upto = np.cumsum(blocks)
    at = 0
    while at < n:
        stop = max(at + 1, int(np.searchsorted(upto, (upto[at - 1] if at else 0) + HELD_BLOCKS, "right")))
        query = np.repeat(np.arange(at, stop), blocks[at:stop])
        begin = np.repeat(upto[at:stop] - blocks[at:stop], blocks[at:stop])
        block = first[query] + np.arange(len(query)) + (upto[at - 1] if at else 0) - begin
        at = stop
        low = np.clip(query + 1 - block * 64, 0, 63).astype(np.uint64)
        high = np.clip(end[query] - block * 64, 1, 64).astype(np.uint64)
        full = np.uint64(0xFFFFFFFFFFFFFFFF)
        alive = (full << low) & (full >> (np.uint64(64) - high))
        count = [np.full(len(query), full if start >> k & 1 else 0, np.uint64) for k in range(width)]
        for step, plane in enumerate(used):
            carry = planes[plane][block] ^ flip[query, plane]
            for k in range(width):
                count[k], carry = count[k] ^ carry, count[k] & carry
            alive &= ~carry
            if step % 4 == 3:
                left = np.flatnonzero(alive)
                query, block, alive, count = query[left], block[left], alive[left], [c[left] for c in count]
        hit = np.unpackbits(alive.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        row, bit = np.nonzero(hit)
        yield query[row], block[row] * 64 + bit


def spanning(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest index that each of ``n`` nodes reaches through links a-b."""
    root = np.arange(n)
    while True:
        before = root.copy()
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        root = root[root]
        if (root == before).all():
            return root


def _links(radius: int):
    """For groups of fingerprints sorted by (choice, shared bits): links that join what lies within the radius."""

    def found(prints, end):
        ahead = list(within_radius(prints, end, radius))
        a, b = (np.concatenate([p[k] for p in ahead]) for k in (0, 1))
        root = spanning(len(prints), a, b)
        moved = np.flatnonzero(root != np.arange(len(prints)))
        return pa.RecordBatch.from_arrays(
            [pa.array(prints[x].view(np.int64)) for x in (moved, root[moved])], ["a", "b"]
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = [np.zeros(0, np.int64)] * 3
        for batch in chain(batches, [None]):
            rows = rest if batch is None else [np.concatenate([r, c.to_numpy()]) for r, c in zip(rest, batch.columns, strict=True)]
            if not len(rows[0]):
                continue
            choice, shared, prints = rows
            starts = np.flatnonzero(np.r_[True, (choice[1:] != choice[:-1]) | (shared[1:] != shared[:-1])])
            size = np.diff(np.r_[starts, len(prints)])
            if batch is not None:  # the last group may go on
                rest = [r[starts[-1]:] for r in rows]
                starts, size = starts[:-1], size[:-1]
            many = size > 1
            if many.any():
                keep = np.repeat(many, size)
                end = np.repeat(np.cumsum(size[many]), size[many])
                yield found(prints[: len(keep)][keep].view(np.uint64), end)

    return run


def linked_fingerprints(prints: DataFrame, radius: int) -> DataFrame:
    """``a, b``: links between distinct ``fingerprint`` values that join all those within ``radius`` bits."""
    masks = []
    for free in combinations(range(BANDS), radius):
        mask = sum(((1 << BAND_BITS) - 1) << (BAND_BITS * b) for b in range(BANDS) if b not in free)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    filed = prints.select(
        F.posexplode(F.array(*(F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")) for m in masks))).alias("choice", "shared"),
        "fingerprint",
    ).select(F.col("choice").cast("long"), "shared", "fingerprint")
    return filed.repartition("choice", "shared").sortWithinPartitions("choice", "shared").mapInArrow(_links(radius), "a long, b long")


def near_duplicates(documents: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """``doc_id, text_hash, fingerprint, component, component_id`` per row of ``documents``.

    Fingerprints link at ``radius`` or fewer differing bits; ``component_id`` is
    the smallest ``doc_id`` reachable through links, the document's own included.
    Null and empty texts have fingerprint zero, which links like any other.  Rows
    without id get a component like others, but never name one, unless it holds
    none with an id (then null).  ``component`` tells components apart even if ids
    repeat, and ``text_hash`` (XXH64) rows with the same id.  An empty table gives no rows.
    """
    if not 1 <= radius < BANDS:
        raise ValueError(f"radius must lie between 1 and {BANDS - 1}")
    rows = stored(fingerprints(documents, shingle), "fingerprints")
    distinct = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "distinct")
    linked = connected_components(linked_fingerprints(distinct, radius))
    member = distinct.join(linked, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component")
    )
    named = member.groupBy("component").agg(F.min("least").alias("component_id"))
    return rows.join(member.join(named, "component").select("fingerprint", "component", "component_id"), "fingerprint").select(
        "doc_id", "text_hash", "fingerprint", "component", "component_id"
    )

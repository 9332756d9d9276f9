"""Benchmark passages in a corpus, found with a distributed positional index.

The index holds, for every block of documents, the positions of every word.  A
benchmark item is cut into windows of consecutive words.  In each block, a
window starts from the positions of its rarest word; the lists of its other
words, shifted by their offsets, are intersected with it one after the other.
All windows advance together, and most end at once because a word is missing.
The items are dealt out in parts of bounded size, and every task holds the windows
of one part against some blocks, so that no machine needs to hold all items.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fadewatch.llm.tables import stored

#: Characters of text in one block of the index, unless a single text is longer.
BLOCK_CHARS = 4_000_000
#: Bytes of benchmark text in one part, unless a single item is longer.  A task looks for one part's windows.
PART_BYTES = 2_000_000

#: Digits, lower-cased letters and all bytes of non-ASCII characters stay; the rest separates words.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))

INDEX = pa.schema({
    "block": pa.string(), "doc_ids": pa.list_(pa.int64()), "ends": pa.binary(),
    "terms": pa.binary(), "counts": pa.binary(), "positions": pa.binary(),
})


def words(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


def build_index(documents: DataFrame) -> DataFrame:
    """Postings of all words, one row per block of documents.

    ``ends`` holds where each document's words end, ``terms`` the distinct words,
    ``counts`` their numbers of postings and ``positions`` the postings, by term.
    """

    def posted(name, ids, texts):
        known: defaultdict[bytes, int] = defaultdict(count().__next__)
        found = [np.fromiter(map(known.__getitem__, w), np.uint32, len(w)) for w in map(words, texts)]
        terms = np.concatenate(found)
        ends = np.cumsum([len(x) for x in found]).astype("<u4")
        return pa.RecordBatch.from_pylist([{
            "block": name, "doc_ids": ids, "ends": ends.tobytes(), "terms": b" ".join(known),
            "counts": np.bincount(terms, minlength=len(known)).astype("<u4").tobytes(),
            "positions": np.argsort(terms, kind="stable").astype("<u4").tobytes(),
        }], INDEX)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import uuid

        task, blocks = uuid.uuid4().hex, count()
        ids, texts, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids.append(doc_id.as_py())
                texts.append(text.as_py() or b"")
                held += len(texts[-1])
                if held >= BLOCK_CHARS:
                    yield posted(f"{task}-{next(blocks)}", ids, texts)
                    ids, texts, held = [], [], 0
        if ids:
            yield posted(f"{task}-{next(blocks)}", ids, texts)

    rows = documents.selectExpr("cast(doc_id as bigint) doc_id", "cast(text as binary) text")
    return rows.mapInArrow(run, "block string, doc_ids array<long>, ends binary, terms binary, counts binary, positions binary")


class Windows:
    """Windows of ``size`` consecutive words of some items; an item of fewer words is one window."""

    def __init__(self, items: list[tuple[str, bytes]], size: int):
        known: defaultdict[bytes, int] = defaultdict(count().__next__)
        rows: dict[tuple, int] = {}
        of: set[tuple[int, int]] = set()
        self.items = sorted({name for name, _ in items})
        number = {name: i for i, name in enumerate(self.items)}
        for name, text in items:
            ids = [known[w] for w in words(text)]
            for at in range(max(1, len(ids) - size + 1) if ids else 0):
                of.add((rows.setdefault(tuple(ids[at : at + size]), len(rows)), number[name]))
        self.vocabulary = list(known)
        self.length = np.array([len(r) for r in rows], np.int64)
        self.terms = np.array([r + (-1,) * (size - len(r)) for r in rows], np.int64).reshape(-1, size)
        pairs = np.array(sorted(of), np.int64).reshape(-1, 2)
        self.item = pairs[:, 1]
        self.first = np.searchsorted(pairs[:, 0], np.arange(len(rows) + 1))

    def items_of(self, window: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each entry of ``window``, its items: (index of the entry, item)."""
        n = self.first[window + 1] - self.first[window]
        entry = np.repeat(np.arange(len(window)), n)
        within = np.arange(len(entry)) - np.repeat(np.cumsum(n) - n, n)
        return entry, self.item[self.first[window][entry] + within]


def _matches(windows: Windows, row: dict, reach: int) -> tuple[np.ndarray, ...]:
    """Phrase matches (window, start), and those and proximity matches (window, position of the rarest word) in a block."""
    counts = np.frombuffer(row["counts"], "<u4").astype(np.int64)
    terms = row["terms"].split()
    local = dict(zip(terms, range(len(terms)), strict=True))
    known = np.array([local.get(w, -1) for w in windows.vocabulary] + [-1], np.int64)
    used = np.arange(windows.terms.shape[1]) < windows.length[:, None]
    ids = known[windows.terms]
    alive = np.flatnonzero(((ids >= 0) | ~used).all(1) & (windows.length > 0))
    none = np.zeros(0, np.int64)
    if not len(alive):
        return none, none, none, none
    ids, used = ids[alive], used[alive]
    rarity = np.where(used, counts[ids], np.iinfo(np.int64).max)
    order = np.argsort(rarity, axis=1, kind="stable")
    span = int(counts.sum()) + 2 * max(reach, windows.terms.shape[1]) + 1
    postings = np.repeat(np.arange(len(counts)) * span, counts) + np.frombuffer(row["positions"], "<u4")
    first = np.cumsum(counts) - counts

    rarest, n = ids[np.arange(len(alive)), order[:, 0]], rarity[np.arange(len(alive)), order[:, 0]]
    window = np.repeat(np.arange(len(alive)), n)
    at = postings[np.arange(len(window)) - np.repeat(np.cumsum(n) - n, n) + first[rarest][window]] - rarest[window] * span
    ends = np.frombuffer(row["ends"], "<u4").astype(np.int64)
    doc = np.searchsorted(ends, at, "right")
    low, high = np.r_[0, ends][doc], ends[doc]
    start = at - order[:, 0][window]
    exact = (start >= low) & (start + windows.length[alive][window] <= high)
    close = np.ones(len(window), bool)
    postings = np.append(postings, np.iinfo(np.int64).max)
    for k in range(1, order.shape[1]):
        column = order[:, k][window]
        more = used[window, column]
        base = ids[window, column] * span
        near = postings[np.searchsorted(postings, base + np.maximum(at - reach, low))] < base + np.minimum(at + reach + 1, high)
        exact &= ~more | (postings[np.searchsorted(postings, base + start + column)] == base + start + column)
        close &= near | ~more
        left = np.flatnonzero(close | exact)
        window, at, start, low, high, exact, close = (x[left] for x in (window, at, start, low, high, exact, close))
    return alive[window[exact]], start[exact], alive[window], at


def in_parts(items: DataFrame) -> tuple[DataFrame, int]:
    """The distinct items in parts of about ``PART_BYTES``, and the number of parts.

    Each part is one row (``part, items``) in a partition of its own.
    """
    known = items.where("item_id is not null and text is not null").selectExpr("cast(item_id as string) name", "cast(text as binary) text")
    # An item without words, so that there is a part to compare with even if there are no items.
    known = known.union(items.sparkSession.range(1).selectExpr("''", "X''")).distinct()
    parts = known.agg(F.sum(F.length("text"))).first()[0] // PART_BYTES + 1
    part = F.pmod(F.xxhash64("name", "text"), F.lit(parts)).alias("part")
    return known.groupBy(part).agg(F.collect_list(F.struct("name", "text")).alias("items")).repartitionByRange(parts, "part"), parts


def search_index(index: DataFrame, parts: DataFrame, size: int, reach: int) -> DataFrame:
    """Per indexed document and part of the items: ``block, row, doc_id, n_words, hits, phrase_items, near_items``.

    ``hits`` are the positions of words inside a phrase match.
    """
    kinds = pa.schema({
        "block": pa.string(), "row": pa.int32(), "doc_id": pa.int64(), "n_words": pa.int64(),
        "hits": pa.list_(pa.int32()), "phrase_items": pa.list_(pa.string()), "near_items": pa.list_(pa.string()),
    })

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = sought = None
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(len(batch))):
                if row["part"] != part:
                    part, sought = row["part"], Windows([(item["name"], item["text"]) for item in row["items"]], size)
                ends = np.frombuffer(row["ends"], "<u4").astype(np.int64)
                starts = np.r_[0, ends[:-1]]
                phrase, start, close, at = _matches(sought, row, reach)
                cover = np.zeros(int(ends[-1]) + 1, np.int64)
                np.add.at(cover, start, 1)
                np.add.at(cover, start + sought.length[phrase], -1)
                hit = np.flatnonzero(np.cumsum(cover))
                hit_doc = np.searchsorted(ends, hit, "right")
                hits: defaultdict[int, list] = defaultdict(list)
                for doc, position in zip(hit_doc.tolist(), (hit - starts[hit_doc]).tolist(), strict=True):
                    hits[doc].append(position)
                found = []
                for window, position in ((phrase, start), (close, at)):
                    entry, item = sought.items_of(window)
                    pairs = np.unique(np.searchsorted(ends, position, "right")[entry] * (len(sought.items) + 1) + item)
                    names: defaultdict[int, list] = defaultdict(list)
                    for pair in pairs.tolist():
                        names[pair // (len(sought.items) + 1)].append(sought.items[pair % (len(sought.items) + 1)])
                    found.append(names)
                yield pa.RecordBatch.from_pydict({
                    "block": [row["block"]] * len(ends), "row": range(len(ends)), "doc_id": row["doc_ids"], "n_words": ends - starts,
                    **{k: [v.get(i, []) for i in range(len(ends))] for k, v in zip(kinds.names[4:], (hits, *found), strict=True)},
                }, kinds)

    return index.crossJoin(parts.hint("shuffle_replicate_nl")).mapInArrow(run, (
        "block string, row int, doc_id long, n_words long, hits array<int>, phrase_items array<string>, near_items array<string>"
    ))


def contamination(documents: DataFrame, items: DataFrame, size: int = 10, reach: int = 10) -> DataFrame:
    """Per row of ``documents``: ``doc_id, n_words, n_hit, phrase_items, near_items``.

    ``items`` has ``item_id`` and ``text``.  Words are runs of ASCII letters and
    digits, lower-cased, and non-ASCII characters.  ``n_hit`` counts the words
    inside any occurrence of ``size`` consecutive words of an item, or of a whole
    shorter item; ``phrase_items`` are the ids of those items as sorted text.
    ``near_items`` also has items of which all words of a window lie within
    ``reach`` words of its rarest one, in any order.  Null texts have no words;
    items with null id or text are left out; repeated rows each get a row; empty
    tables give no documents, or documents without hits.
    """
    index = stored(build_index(documents), "positional-index")
    parts, n = in_parts(items)
    found = search_index(index, parts, size, reach)
    if n > 1:
        lists = [F.array_distinct(F.flatten(F.collect_list(c))).alias(c) for c in ("hits", "phrase_items", "near_items")]
        found = found.groupBy("block", "row", "doc_id", "n_words").agg(*lists)
    return found.select(
        "doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"),
        F.array_sort("phrase_items").alias("phrase_items"), F.array_sort("near_items").alias("near_items"),
    )

"""Log probabilities of texts under a Katz back-off bigram model of the corpus.

Documents are tokenized once, in chunks of numbered words.  N-gram counts lie in
partitioned tables: each chunk sends every distinct n-gram once, with its count,
to the range of its hash and gets the corpus-wide count back, so a very common
word is no hot spot.  Many chunks are merged in levels.  A word's probability is the discounted share of its bigram,
or else its own discounted share times the history's back-off weight.  That weight
hands out exactly the mass which discounting took, so every history's
probabilities sum to one.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fadewatch.llm.tables import stored

#: Tokens of a chunk, unless a single text has more.
CHUNK_TOKENS = 1_000_000
#: Ranges that a chunk's n-grams are sent in, and chunks that are merged at once.
FAN_BITS = 8
FAN = 1 << FAN_BITS
#: Counts up to this one are discounted.
DISCOUNTED = 5

WORDS, PAIRS = 0, 1


def pack(values: np.ndarray) -> bytes:
    """Unsigned integers as compressed byte planes; small ones take little room."""
    return zstandard.compress(values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpack(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(planes), np.uint8).reshape(8, -1).T).view("<u8").ravel()


def discounts(of_count: np.ndarray) -> np.ndarray:
    """Good-Turing factors for counts 0 to ``DISCOUNTED`` + 1; ``of_count[r]`` n-grams were seen r times.

    Where the counts of counts allow none between 0 and 1, half an occurrence
    is taken from each n-gram.
    """
    plain = np.array([0.0] + [(r - 0.5) / r for r in range(1, DISCOUNTED + 1)] + [1.0])
    n = of_count.astype(float)
    if (n[1:] <= 0).any():
        return plain
    r = np.arange(1, DISCOUNTED + 1)
    rest = (DISCOUNTED + 1) * n[-1] / n[1]
    factor = ((r + 1) * n[2:] / (r * n[1:-1]) - rest) / (1 - rest) if rest != 1 else plain[1:-1] * 0
    return np.r_[0.0, factor, 1.0] if ((factor > 0) & (factor < 1)).all() else plain


class Chunk:
    """Tokens of some documents; word 0 ends each document, and so precedes the next one's first word."""

    def __init__(self, row: dict):
        self.hashes = unpack(row["vocabulary"])
        self.tokens = unpack(row["tokens"]).astype(np.int64)
        self.ends = np.cumsum(np.array(row["lengths"], np.int64))
        learned = np.repeat(np.array(row["learned"], bool), row["lengths"])
        before = np.r_[0, self.tokens[:-1]]
        codes, self.pair = np.unique(before * len(self.hashes) + self.tokens, return_inverse=True)
        self.first, self.second = codes // len(self.hashes), codes % len(self.hashes)
        a, b = self.hashes[self.first], self.hashes[self.second]
        mixed = ((a << np.uint64(23) | a >> np.uint64(41)) ^ b) * np.uint64(0x9E3779B97F4A7C15)
        self.keys = {WORDS: self.hashes, PAIRS: mixed ^ mixed >> np.uint64(29)}
        self.counts = {
            WORDS: np.bincount(self.tokens[learned], minlength=len(self.hashes)),
            PAIRS: np.bincount(self.pair[learned], minlength=len(codes)),
        }

    def per_document(self, values: np.ndarray) -> np.ndarray:
        """Sums of one value per token over each document."""
        return np.add.reduceat(values.astype(float), np.r_[0, self.ends[:-1]])


PIECE = "node long, kind int, slot long, keys binary, values array<binary>, asked binary"
PIECES = pa.schema({
    "node": pa.int64(), "kind": pa.int32(), "slot": pa.int64(), "keys": pa.binary(), "values": pa.list_(pa.binary()), "asked": pa.binary(),
})


def cut(node: int, kind: int, keys: np.ndarray, values: list[np.ndarray], asked: np.ndarray | None = None, bits: int = FAN_BITS) -> list[dict]:
    """Sorted ``keys`` with their values as pieces, one per range of the keys' first ``bits`` bits."""
    if not len(keys):
        return []
    slots = keys >> np.uint64(64 - bits)
    starts = np.flatnonzero(np.r_[True, slots[1:] != slots[:-1]])
    return [{
        "node": node, "kind": kind, "slot": int(slots[a]), "keys": pack(np.diff(keys[a:b], prepend=np.uint64(0))),  # small steps take less room
        "values": [pack(v[a:b].astype(float).view("<u8")) for v in values], "asked": None if asked is None else np.packbits(asked[a:b]).tobytes(),
    } for a, b in zip(starts, [*starts[1:], len(keys)], strict=True)]


def _merged(rows: pd.DataFrame) -> tuple[list[np.ndarray], np.ndarray, list[np.ndarray]]:
    """Where each piece's keys stand among the distinct ones, those, and the sums of their values."""
    keys = [np.cumsum(unpack(x), dtype=np.uint64) for x in rows["keys"]]
    distinct, where = np.unique(np.concatenate(keys), return_inverse=True)
    sums = [np.bincount(where, np.concatenate([unpack(x).view(float) for x in column]), len(distinct)) for column in zip(*rows["values"], strict=True)]
    return np.split(where, np.cumsum([len(k) for k in keys])[:-1]), distinct, sums


def _answers(rows: pd.DataFrame, where: list[np.ndarray], sums: list[np.ndarray]) -> pd.DataFrame:
    """For each piece, the sums of the keys that it asks for."""
    wanted = [w if a is None else w[np.unpackbits(np.frombuffer(a, np.uint8), count=len(w)).astype(bool)] for w, a in zip(where, rows["asked"], strict=True)]
    return pd.DataFrame({
        "node": rows["node"].astype("Int64"), "kind": rows["kind"], "slot": rows["slot"],
        "sums": [[pack(s[w].view("<u8")) for s in sums] for w in wanted], "of_count": None,
    })


def sums_by_key(pieces: DataFrame, nodes: int, bits: int = FAN_BITS) -> DataFrame:
    """``node, kind, slot, sums`` per piece: its keys' sums over all ``nodes``.  Rows without a node hold counts of counts.

    Up to ``FAN`` nodes meet range by range.  More are merged in groups of about that many
    first, whose ranges are cut finer and summed in the same way; then each group
    answers its members.  So a node sends and gets at most ``FAN`` pieces per level,
    and a task holds about as many keys as one node, however many nodes there are.
    """
    schema = "node long, kind int, slot long, sums array<binary>, of_count array<long>"

    def summed(rows: pd.DataFrame) -> pd.DataFrame:
        where, _, sums = _merged(rows)
        of_count = np.bincount(np.minimum(sums[0], DISCOUNTED + 2).astype(int), minlength=DISCOUNTED + 3)
        stats = pd.DataFrame({
            "node": pd.array([None], "Int64"), "kind": rows["kind"].iloc[:1].to_numpy(), "slot": rows["slot"].iloc[:1].to_numpy(),
            "sums": None, "of_count": [[*of_count.tolist(), int(sums[0].sum())]],
        })
        return pd.concat([_answers(rows, where, sums), stats])

    if nodes <= FAN:
        return pieces.groupBy("kind", "slot").applyInPandas(summed, schema)

    groups = math.ceil(nodes / FAN)
    filed = stored(pieces.withColumn("member_of", F.pmod(F.xxhash64("node"), F.lit(groups))), "pieces")

    def merged(rows: pd.DataFrame) -> pd.DataFrame:
        _, keys, sums = _merged(rows)
        return pd.DataFrame(cut(int(rows["member_of"].iloc[0]), int(rows["kind"].iloc[0]), keys, sums, bits=bits + FAN_BITS))

    def answered(rows: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        where, _, _ = _merged(rows)
        found = found.sort_values("part")
        return _answers(rows, where, [np.concatenate([unpack(x).view(float) for x in column]) for column in zip(*found["sums"], strict=True)])

    by = ["kind", "member_of", "slot"]
    whole = stored(sums_by_key(filed.groupBy(*by).applyInPandas(merged, PIECE), groups, bits + FAN_BITS), "group-sums")
    found = whole.where("node is not null").select("kind", F.col("node").alias("member_of"), F.shiftright("slot", FAN_BITS).alias("slot"), F.col("slot").alias("part"), "sums")
    return filed.groupBy(*by).cogroup(found.groupBy(*by)).applyInPandas(answered, schema).union(whole.where("node is null"))


def _gathered(answers: list[dict], kind: int) -> list[np.ndarray]:
    """The sums that a node got for one kind of key, in the order of its sorted keys."""
    mine = sorted((a for a in answers or [] if a["kind"] == kind), key=lambda a: a["slot"])
    return [np.concatenate([unpack(x).view(float) for x in column]) for column in zip(*(a["sums"] for a in mine), strict=True)]


def _by_node(sums: DataFrame) -> DataFrame:
    """``chunk, answers``: at most ``FAN`` answers per kind and chunk."""
    return sums.where("node is not null").groupBy(F.col("node").alias("chunk")).agg(F.collect_list(F.struct("kind", "slot", "sums")).alias("answers"))


def tokenize(documents: DataFrame, learned: Column) -> DataFrame:
    """Chunks of documents as numbered words; ``learned`` tells which rows the model learns from."""
    schema = "chunk long, doc_ids array<long>, learned array<boolean>, lengths array<int>, vocabulary binary, tokens binary"
    kinds = pa.schema({
        "chunk": pa.int64(), "doc_ids": pa.list_(pa.int64()), "learned": pa.list_(pa.bool_()), "lengths": pa.list_(pa.int32()),
        "vocabulary": pa.binary(), "tokens": pa.binary(),
    })

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = count(TaskContext.get().partitionId() << 32)
        known, rows, found, held = None, [], [], 0

        def chunk():
            hashes = np.array([xxhash.xxh64_intdigest(w) for w in known], np.uint64)
            ids, learn, lengths = zip(*rows, strict=True)
            return pa.RecordBatch.from_pylist([{
                "chunk": next(number), "doc_ids": ids, "learned": learn, "lengths": lengths,
                "vocabulary": pack(hashes), "tokens": pack(np.concatenate(found)),
            }], kinds)

        for batch in batches:
            for doc_id, learn, text in zip(batch["doc_id"], batch["learned"], batch["text"], strict=True):
                if known is None:
                    known = defaultdict(count().__next__)
                    known[b""]
                words = (text.as_py() or b"").lower().split()
                words.append(b"")
                found.append(np.fromiter(map(known.__getitem__, words), np.uint32, len(words)))
                rows.append((doc_id.as_py(), bool(learn.as_py()), len(words)))
                held += len(words)
                if held >= CHUNK_TOKENS:
                    yield chunk()
                    known, rows, found, held = None, [], [], 0
        if rows:
            yield chunk()

    return documents.select(
        F.col("doc_id").cast("long"), learned.alias("learned"), F.col("text").cast("binary")
    ).mapInArrow(run, schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(len(batch)):
            yield batch.slice(i, 1).to_pylist()[0]


def ngrams(chunks: DataFrame) -> DataFrame:
    """Pieces with the counts of every chunk's words and word pairs."""
    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            chunk = Chunk(row)
            for kind in (WORDS, PAIRS):
                order = np.argsort(chunk.keys[kind], kind="stable")
                yield pa.RecordBatch.from_pylist(cut(row["chunk"], kind, chunk.keys[kind][order], [chunk.counts[kind][order]]), PIECES)

    return chunks.mapInArrow(sent, PIECE)


def log_probabilities(documents: DataFrame, learned: Column) -> DataFrame:
    """Per row: ``doc_id, learned, n_tokens, n_known, train_tokens, base_score, score``.

    Tokens are the runs of non-space characters, ASCII-lower-cased, then one end
    token.  ``score`` is the model's log10 probability of the text and
    ``base_score`` that of add-one word frequencies; both treat all words that
    the learned rows lack as one.  Null and empty texts are an end token alone.
    Repeated rows are scored, and learned from, like any others.  An empty table
    gives no rows.
    """
    chunks = stored(tokenize(documents, learned), "chunks")
    nodes = chunks.count()
    counts = stored(sums_by_key(ngrams(chunks), nodes), "ngram-counts")
    stats = np.zeros((2, DISCOUNTED + 4), np.int64)
    for row in counts.where("node is null").select("kind", F.posexplode("of_count")).groupBy("kind", "pos").agg(F.sum("col").alias("n")).collect():
        stats[row["kind"], row["pos"]] = row["n"]
    total, distinct = int(stats[WORDS, -1]), int(stats[WORDS, 1:-1].sum())
    factors = [discounts(s[: DISCOUNTED + 2]) for s in stats]
    few = np.arange(1, DISCOUNTED + 1) * stats[WORDS, 1 : DISCOUNTED + 1]
    unknown = (float(((1 - factors[WORDS][1:-1]) * few).sum()) + 1) / (total + 1)  # one virtual token keeps this above zero

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            chunk = Chunk(row)
            n, order = {}, {}
            for kind in (WORDS, PAIRS):
                order[kind] = np.argsort(chunk.keys[kind], kind="stable")
                n[kind] = np.zeros(len(order[kind]), np.int64)
                n[kind][order[kind]] = _gathered(row["answers"], kind)[0]
            words, pairs = n[WORDS], n[PAIRS]
            share = np.where(words > 0, factors[WORDS][np.minimum(words, DISCOUNTED + 1)] * words / (total + 1), unknown)
            seen = pairs > 0
            factor = factors[PAIRS][np.minimum(pairs, DISCOUNTED + 1)]
            score = np.log10(np.where(seen, factor * pairs, share[chunk.second]) / (words[chunk.first] + 1))
            base = np.log10((words + 1) / (total + distinct + 1))
            # Each occurrence of a pair leaves some mass to its history, and brings its part of what unseen successors can't get.
            here = chunk.counts[PAIRS]
            left = np.bincount(chunk.first, here * (1 - factor), len(words))
            covered = np.bincount(chunk.first, here / np.maximum(pairs, 1) * share[chunk.second], len(words))
            backs = np.flatnonzero(~seen[chunk.pair])
            need, times = np.unique(np.searchsorted(chunk.ends, backs, "right") * len(words) + chunk.first[chunk.pair[backs]], return_counts=True)
            asked = np.zeros(len(words), bool)
            asked[need % len(words)] = True
            used = order[WORDS][(asked | (covered > 0))[order[WORDS]]]
            place = np.cumsum(asked[order[WORDS]])[np.argsort(order[WORDS])] - 1  # among the sorted histories asked for
            sent = cut(row["chunk"], WORDS, chunk.hashes[used], [left[used], covered[used]], asked[used])
            rows = {
                "row": range(len(chunk.ends)), "doc_id": row["doc_ids"], "learned": row["learned"], "n_tokens": row["lengths"],
                "n_known": chunk.per_document(words[chunk.tokens] > 0).astype(int).tolist(),
                "base_score": chunk.per_document(base[chunk.tokens]).tolist(), "score": chunk.per_document(score[chunk.pair]).tolist(),
            }
            own = {
                "node": row["chunk"], "rows": [dict(zip(rows, x, strict=True)) for x in zip(*rows.values(), strict=True)],
                "needed": pack(place[need % len(words)]), "needed_by": pack(need // len(words)), "times": pack(times),
            }
            yield pa.RecordBatch.from_pylist([own, *sent], kinds)

    kinds = pa.schema([*PIECES, *pa.schema({
        "rows": pa.list_(pa.struct({
            "row": pa.int32(), "doc_id": pa.int64(), "learned": pa.bool_(), "n_tokens": pa.int64(), "n_known": pa.int64(),
            "base_score": pa.float64(), "score": pa.float64(),
        })), "needed": pa.binary(), "needed_by": pa.binary(), "times": pa.binary(),
    })])
    found = stored(chunks.join(_by_node(counts), "chunk").mapInArrow(scored, (
        f"{PIECE}, rows array<struct<row: int, doc_id: long, learned: boolean, n_tokens: long, n_known: long, "
        "base_score: double, score: double>>, needed binary, needed_by binary, times binary"
    )), "scores")
    histories = sums_by_key(found.where("slot is not null").select(*PIECES.names), nodes)

    def backed_off(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Scores with the back-off weights of the histories whose next words were never seen after them."""
        for row in _rows(batches):
            scores = np.array([r["score"] for r in row["rows"]])
            needed = unpack(row["needed"]).astype(np.int64)
            if len(needed):
                left, covered = _gathered(row["answers"], WORDS)
                weight = np.log10((left + 1) / np.maximum(1 - covered, unknown))
                scores += np.bincount(unpack(row["needed_by"]).astype(np.int64), weight[needed] * unpack(row["times"]), len(scores))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[name] for r in row["rows"]], kind) for name, kind in result.items()] + [pa.array(scores)], [*result, "score"]
            )

    result = {"doc_id": pa.int64(), "learned": pa.bool_(), "n_tokens": pa.int64(), "n_known": pa.int64(), "base_score": pa.float64()}
    documents = found.where("slot is null").select(F.col("node").alias("chunk"), "rows", "needed", "needed_by", "times")
    return documents.join(_by_node(histories), "chunk", "left").mapInArrow(
        backed_off, "doc_id long, learned boolean, n_tokens long, n_known long, base_score double, score double"
    ).select("doc_id", "learned", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")

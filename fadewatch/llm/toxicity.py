"""Toxic passages, as maximum-scoring segments of word log-odds.

Every word has a log-odds of standing in a toxic document.  Its Dirichlet prior
is the posterior of its own beginning (one letter less), so that an unseen form
of a known stem scores like the stem.  A linear-time scan finds all maximal
segments of a text whose scores add up highest.  Extreme-value statistics turn a
segment's score into the chance that clean text of this length has one as good;
all segments together give the document's probability of being toxic.

Where words aren't set apart by spaces, one may start at any character, so every
character counts as a word made of itself and the characters after it.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Labelled documents that a model is fitted on, at most.
SAMPLE_ROWS = 20_000
#: Toxic documents that a word or beginning must stand in to get log-odds of its own.
LEAST_TOXIC = 3
#: Weight of the prior, in documents.
PRIOR_WEIGHT = 1.0
#: Largest share of toxic documents that a word can stand for.
MOST = 0.9999
#: What every word costs a segment, so that segments of ordinary words end.
DRIFT = 0.5
#: Words a task remembers before it starts afresh.
REMEMBERED = 1_000_000
#: Letters of a word, at most; a longer run counts as text without spaces.
LONGEST = 40
#: Bytes of a word in text without spaces, at most: four ideographs or Thai characters, twelve Latin letters.
REACH = 12
SHORTEST = 2

LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


#: Ideographs, kana, emoji and the scripts of South East Asia: lines may break between them without a space.
UNSPACED = r"[\p{lb=ID}\p{lb=CJ}\p{lb=NS}\p{lb=SA}\p{lb=EB}\p{lb=EM}]"
#: What is left of a run without its non-ASCII punctuation and blanks: unspaced characters, or a word of others.
RUNS = regex.compile(rf"(?V1)([{UNSPACED}--[\p{{P}}\p{{Z}}]]+)|[^{UNSPACED}\p{{P}}\p{{Z}}\p{{Cc}}\u200b]+")


def words(text: str) -> tuple[list[bytes], list[tuple[int, int]]]:
    """Lower-cased words of ``text``, and the ranges of those that overlap because no spaces set them apart."""
    found = text.lower().encode().translate(LETTERS).split()
    if text.isascii() and max(map(len, found), default=0) <= LONGEST:
        return found, []
    out: list[bytes] = []
    unspaced = []
    for word in found:
        if word.isascii() and len(word) <= LONGEST:
            out.append(word)
            continue
        for run in RUNS.finditer(word.decode()):
            part = run[0].encode()
            if run[1] or len(run[0]) > LONGEST:
                unspaced.append((len(out), len(out) + len(run[0])))
                out.extend(part[i : i + REACH] for i, byte in enumerate(part) if byte & 0xC0 != 0x80)
            else:
                out.append(part)
    return out, unspaced


def beginnings(word: bytes) -> Iterator[bytes]:
    """``word``'s beginnings from the shortest on; the last has a blank and stands for the whole word."""
    for k in range(SHORTEST, len(word) + 1):
        yield word[:k]
    yield word + b" "


class WordScores(dict):
    """Score per word, computed at its first use."""

    def __init__(self, log_odds: dict[bytes, float]):
        super().__init__()
        self.log_odds = log_odds

    def known(self, word: bytes) -> bytes:
        """The longest beginning of ``word`` that has log-odds."""
        longest = b""
        for part in beginnings(word):
            if part not in self.log_odds:
                break
            longest = part
        return longest

    def __missing__(self, word: bytes) -> float:
        self[word] = self.log_odds.get(self.known(word), 0.0) - DRIFT
        return self[word]


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (start, end, score) of a sequence, in linear time.

    Only positive entries start or end a segment, so the scan visits just these,
    with the running total before and after each.
    """
    total = np.cumsum(scores)
    at = np.flatnonzero(scores > 0)
    kept: list[tuple[int, int, float, float]] = []  # start, end, total before, total after
    below: list[int] = []  # for each kept segment, the last earlier one with a smaller total before it
    for i, before, after in zip(at.tolist(), (total[at] - scores[at]).tolist(), total[at].tolist(), strict=True):
        start = i
        while True:
            j = len(kept) - 1
            while j >= 0 and kept[j][2] >= before:
                j = below[j]
            if j < 0 or kept[j][3] >= after:
                kept.append((start, i + 1, before, after))
                below.append(j)
                break
            start, before = kept[j][0], kept[j][2]
            del kept[j:], below[j:]
    return [(start, end, after - before) for start, end, before, after in kept]


@dataclass
class ToxicityModel:
    """``rate`` is the share of toxic documents, ``log_odds`` those of words and their beginnings."""

    log_odds: dict[bytes, float]
    rate: float

    def __post_init__(self):
        self.scores = WordScores(self.log_odds)

    def passages(self, text: str) -> tuple[float, list[tuple[int, int, float]]]:
        """Probability that ``text`` is toxic, and its significant segments (first word, end, surprise in nats).

        Log-odds are in nats, so among n words of clean text about n exp(-s)
        segments score s or more.  A word that follows itself adds nothing, and of
        overlapping words only the highest counts.
        """
        found, unspaced = words(text)
        if len(self.scores) > REMEMBERED:
            self.scores.clear()
        scores = np.fromiter(map(self.scores.__getitem__, found), float, len(found))
        for i in np.flatnonzero(scores[1:] > 0).tolist():
            if found[i] == found[i + 1]:
                scores[i + 1] = -DRIFT
        for a, b in unspaced:
            best = end = a
            for i in (a + np.flatnonzero(scores[a:b] > 0)).tolist():
                if i < end and scores[i] <= scores[best]:
                    scores[i] = -DRIFT
                    continue
                if i < end:
                    scores[best] = -DRIFT
                best, end = i, i + len(self.scores.known(found[i]).strip().decode(errors="replace"))
        chance = math.log(len(found) + 1)
        significant = [(a, b, s - chance) for a, b, s in maximal_segments(scores) if s > chance]
        p = math.exp(-sum(x for *_, x in significant))
        return self.rate / (self.rate + (1 - self.rate) * p), significant


def fit(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, least_toxic: int = LEAST_TOXIC) -> ToxicityModel:
    """A model from the texts whose ``doc_id`` has a ``toxic`` label (0 or 1) in ``labels``.

    About ``sample_rows`` labels, chosen by a hash of the id, are used if there
    are more.  Null texts and labels are left out.  Without both classes every
    text scores the share of toxic rows (a half if there are no rows).

    A word or beginning in fewer than ``least_toxic`` toxic texts scores like its
    longest beginning that is in enough.  Lower values find a few more toxic texts
    and flag many more clean ones: with 2,625 fitted texts, 3, 2 and 1 find 138, 141
    and 144 of 161 held-out toxic texts, and flag 8, 26 and 141 of 1,194 clean ones.
    """
    known = labels.where("doc_id is not null and toxic is not null").selectExpr("doc_id", "cast(toxic as int) toxic")
    share = min(1.0, sample_rows / max(1, known.count()))
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    texts = documents.where("text is not null").select("doc_id", "text").join(F.broadcast(sample), "doc_id")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: tuple[Counter, Counter] = Counter(), Counter()

        def summed() -> pa.RecordBatch:
            parts = list(seen[0].keys() | seen[1].keys())
            return pa.RecordBatch.from_pydict({
                "part": pa.array(parts, pa.binary()),
                **{k: pa.array([c[p] for p in parts], pa.int64()) for k, c in zip(("clean", "toxic"), seen, strict=True)},
            })

        for batch in batches:
            for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist(), strict=True):
                seen[toxic != 0].update({p for w in set(words(text)[0]) for p in beginnings(w)} | {b""})
                if len(seen[0]) + len(seen[1]) > REMEMBERED:
                    yield summed()
                    for counter in seen:
                        counter.clear()
        yield summed()

    counts = (
        texts.mapInArrow(counted, "part binary, clean long, toxic long").groupBy("part")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where(f"toxic >= {max(1, least_toxic)} or part = X''")
    ).toPandas()
    n = {bytes(p): (c, t) for p, c, t in counts.itertuples(index=False)}
    clean, toxic = n.pop(b"", (0, 0))
    if not clean or not toxic:
        return ToxicityModel({}, toxic / (clean + toxic) if clean + toxic else 0.5)
    rate = toxic / (clean + toxic)
    base, shares = math.log(rate / (1 - rate)), {}
    for part in sorted(n, key=lambda p: (len(p), p)):
        c, t = n[part]
        prior = shares.get(part[:-1], rate)
        shares[part] = min(MOST, (t + PRIOR_WEIGHT * prior) / (c + t + PRIOR_WEIGHT))
    return ToxicityModel({p: math.log(x / (1 - x)) - base for p, x in shares.items()}, rate)


def toxicity(spark: SparkSession, model: ToxicityModel, text: Column) -> Column:
    """Struct of ``score`` (probability of being toxic) and ``passages`` (first word, end, surprise) of a text column.

    Null and empty texts score the share of toxic documents and have no passages.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("score double, passages array<struct<start: int, end: int, surprise: double>>")
    def scored(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.passages(t or "") for t in texts], columns=["score", "passages"])

    return scored(text)

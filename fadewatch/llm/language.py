"""Language of a text by its nearest centroid.

A text becomes a normalised TF-IDF vector of hashed letter pairs and triples.
Every language has several centroids, found by spherical k-means, and the one
with the largest cosine decides.  A text farther from its centroid than nearly
all the texts that formed it is rejected.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BITS = 12
CENTROIDS = 4
ROUNDS = 10
#: Texts per language that the centroids are fitted on, at most.
SAMPLE_ROWS = 1_000
#: Share of the fitted texts that lie below their centroid's threshold.
REJECTED = 0.005
UNDETERMINED = "und"

LETTER = regex.compile(r"\p{L}")
LETTERS = bytes(c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def gram_counts(text: str) -> np.ndarray:
    """Counts of byte pairs and triples of the lower-cased letters, in 2^BITS hashed buckets."""
    clean = b" ".join(text.lower().encode().translate(LETTERS).split())
    codes = np.frombuffer(b" " + clean + b" ", np.uint8).astype(np.uint32)
    pairs = codes[:-1] << 8 | codes[1:]
    grams = np.concatenate([pairs, pairs[:-1] << 8 | codes[2:]])
    return np.bincount(grams * np.uint32(2654435761) >> np.uint32(32 - BITS), minlength=1 << BITS)


def normalised(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-12)


def spherical_means(rows: np.ndarray, k: int) -> np.ndarray:
    """Up to ``k`` unit centroids of unit ``rows``; each starts at the row farthest from those before it."""
    centres = normalised(rows.mean(0, keepdims=True))
    while len(centres) < min(k, len(rows)):
        centres = np.vstack([centres, rows[(rows @ centres.T).max(1).argmin()]])
    for _ in range(ROUNDS):
        nearest = (rows @ centres.T).argmax(1)
        centres = np.vstack([normalised(rows[nearest == i].sum(0)) for i in np.unique(nearest)])
    return centres


@dataclass
class LanguageModel:
    weights: np.ndarray  # inverse document frequencies
    centroids: np.ndarray
    languages: list[str]  # of each centroid
    least: np.ndarray  # cosine below which each centroid rejects

    def predict(self, texts: list[str | None]) -> list[tuple[str, float, bool]]:
        """Language, cosine and whether it is rejected, per text."""
        out = []
        for text in texts:
            if not text or not self.languages or not LETTER.search(text):
                out.append((UNDETERMINED, 0.0, True))
                continue
            vector = gram_counts(text) * self.weights
            cosine = self.centroids @ vector / max(np.sqrt(vector @ vector), 1e-12)
            best = int(cosine.argmax())
            out.append((self.languages[best], float(min(1.0, max(0.0, cosine[best]))), bool(cosine[best] < self.least[best])))
        return out


def fit(documents: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """A model from ``text`` and ``lang``, with about ``sample_rows`` texts per language, chosen by a hash of the text.

    Copies of a text count once.  Rows with a null text or language, or without letters, are left out.
    Without any other rows all texts are undetermined.
    """
    rows = documents.where("text is not null and lang is not null").select("lang", "text", F.xxhash64("text").alias("hash"))
    sizes = rows.select("lang", "hash").distinct().groupBy("lang").count()
    # one row per language; a shuffle by language would send most texts to a few tasks
    sample = rows.join(F.broadcast(sizes), "lang").where(
        F.pmod("hash", F.lit(1 << 20)) * F.col("count") <= sample_rows << 20
    ).select("lang", "text", "hash")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[tuple[str, int]] = set()
        for batch in batches:
            kept = []
            for lang, key, text in zip(*(batch[c].to_pylist() for c in ("lang", "hash", "text")), strict=True):
                if (lang, key) not in seen and LETTER.search(text):
                    kept.append((lang, key, zlib.compress(gram_counts(text).astype("<u4").tobytes(), 1)))
                seen.add((lang, key))
            columns = [pa.array([row[i] for row in kept], kind) for i, kind in enumerate((pa.string(), pa.int64(), pa.binary()))]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "hash", "grams"])

    # each task passes a text on once, so copies are dropped before the shuffle
    found = sample.mapInArrow(counted, "lang string, hash long, grams binary").dropDuplicates(["lang", "hash"]).toPandas()
    if found.empty:
        return LanguageModel(np.zeros(1 << BITS), np.zeros((0, 1 << BITS)), [], np.zeros(0))
    found = found.sort_values(["lang", "grams"])
    counts = np.stack([np.frombuffer(zlib.decompress(x), "<u4") for x in found.grams]).astype(np.float32)
    weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))) + 0.1
    rows, centroids, languages, least = normalised(counts * weights), [], [], []
    for lang in found.lang.unique():
        own = rows[(found.lang == lang).to_numpy()]
        means = spherical_means(own, CENTROIDS)
        cosine = own @ means.T
        for i, mean in enumerate(means):
            near = cosine[cosine.argmax(1) == i, i]
            centroids.append(mean)
            languages.append(str(lang))
            least.append(np.quantile(near, REJECTED) if len(near) else 0.0)
    return LanguageModel(weights, np.stack(centroids), languages, np.array(least))


def language(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """Struct of ``lang``, ``score`` (cosine to the nearest centroid, 0 to 1) and ``rejected`` of a text column.

    Null texts and texts without letters are ``und``, with score 0.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double, rejected boolean")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(shared.value.predict(list(texts)), columns=["lang", "score", "rejected"])

    return predicted(text)

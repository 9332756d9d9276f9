"""Spelling variants: rare words that differ from a frequent one by a single edit.

Two words are compared asymmetrically.  The shorter one (of two equally long ones,
either) contributes disjoint chunks: it is cut in two, and each half in two again.
A single edit lies in one quarter and leaves the other half, and the quarter
beside it, as they are.  The longer word contributes the positional grams that such
chunks would be in it, in place or shifted by one.  Words that agree in both are
joined and verified.  Since a gram covers three quarters of a word, common
beginnings and endings don't bring many words together.
"""

from __future__ import annotations

import math
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fadewatch.llm.tables import stored

LETTERS = r"[A-Za-zÀ-ÿ]"
QUARTERS = 4


def word_counts(documents: DataFrame, min_length: int, min_count: int) -> DataFrame:
    """``word, n``: runs of letters in ``text``, ASCII-lower-cased, that are long and frequent enough."""
    text = F.translate("text", ascii_uppercase, ascii_lowercase)
    runs = documents.select(F.explode(F.regexp_extract_all(text, F.lit(f"({LETTERS}{{{min_length},}})"))).alias("word"))
    return runs.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def _kept(longer: int) -> Column:
    """Per quarter of a word's counterpart, the parts that an edit in it leaves.

    The counterpart is ``longer`` code points shorter than ``word``; 0 gives the
    word's own chunks.  Parts are told apart by a hash, which candidates are checked beyond.
    """
    length = f"(length(word) - {longer})"
    return F.array(*(
        F.expr(
            f"xxhash64({length}, {k}, left(word, {length} * {k} div {QUARTERS}), "
            f"substring(word, {length} * {k + 1} div {QUARTERS} + {longer + 1}))"
        ) for k in range(QUARTERS)
    ))


def near_words(words: DataFrame) -> DataFrame:
    """``a, b``: each pair of distinct words (``word, n``) that one inserted, deleted or replaced code point turns into each other, once."""
    word = F.struct("word", "n")
    chunks = words.select(F.explode(_kept(0)).alias("part"), word.alias("a"))
    grams = [words.select(F.explode(_kept(longer)).alias("part"), F.lit(longer).alias("shift"), word.alias("b")) for longer in (0, 1)]
    found = chunks.join(grams[0].union(grams[1]), "part").where(
        ((F.col("shift") == 1) | (F.col("a.word") < F.col("b.word"))) & (F.levenshtein("a.word", "b.word", 1) == 1)
    )
    return found.select("a", "b").distinct()


def _last_forms(forms: DataFrame, ratio: int) -> DataFrame:
    """``word, root``: where the chain of forms ends.  Counts grow by ``ratio`` with each form, so chains are short."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "forms")
    for _ in range(math.ceil(math.log2(63 / math.log2(ratio) + 1))):
        further = roots.join(roots.select(F.col("word").alias("root"), F.col("root").alias("next")), "root")
        if further.isEmpty():
            break
        ahead = further.select("word", "next")
        roots = stored(roots.join(ahead, "word", "left").select("word", F.coalesce("next", "root").alias("root")), "forms")
    return roots


def spelling_variants(documents: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word of the documents.

    Words are maximal runs of Latin letters, ASCII-lower-cased, of at least
    ``min_length`` code points that occur ``min_count`` times or more.  A word's ``form``
    is the most frequent of its ``n_near`` near words, of equally frequent ones the
    first in code-point order, if it occurs at least ``ratio`` times as often; else
    null.  ``root`` is the last form of the chain that starts with the word, or the
    word itself, and so names its group.  Null texts have no words, repeated rows
    count again, other columns are ignored, and an empty table gives no rows.
    """
    if ratio < 2:
        raise ValueError("ratio must be 2 or more")
    words = stored(word_counts(documents, min_length, min_count), "words")
    pairs = F.explode(F.array(F.struct(F.col("a").alias("of"), F.col("b").alias("near")), F.struct(F.col("b").alias("of"), F.col("a").alias("near"))))
    near = near_words(words).select(pairs.alias("pair")).select("pair.of.word", "pair.near").groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near.n")).alias("rank"), F.col("near.word").alias("word"))).alias("best"),
    )
    formed = -F.col("best.rank") >= F.col("n") * ratio
    found = stored(words.join(near, "word", "left").select(
        "word", F.when(formed, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(formed, -F.col("best.rank")).alias("form_n"),
    ), "variants")
    roots = _last_forms(found.where("form is not null"), ratio)
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

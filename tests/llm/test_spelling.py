"""Spelling variants against a comparison of all words.  All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from fadewatch.llm.spelling import near_words, spelling_variants

SCHEMA = "doc_id long, text string, word int, n int, form string, root string"


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_near_words_equal_a_comparison_of_all(spark):
    draw = random.Random(4)
    words = set()
    for length in (1, 2, 3, 7, 8, 13):
        for _ in range(12):
            word = "".join(draw.choices("abé", k=length))
            words |= {word, *(word[:i] + draw.choice(["", "a", "bb", "é"]) + word[i + 1:] for i in range(length))}
    words = sorted(words - {""})
    found = near_words(spark.createDataFrame([(w, 1) for w in words], "word string, n long")).collect()
    pairs = [frozenset((r["a"]["word"], r["b"]["word"])) for r in found]
    assert len(pairs) == len(set(pairs))
    assert set(pairs) == {frozenset((a, b)) for i, a in enumerate(words) for b in words[:i] if edits(a, b) == 1}


def test_forms_chain_to_the_most_frequent_word(spark):
    counts = Counter({
        "harbours": 1000, "harbour": 90, "harbor": 9, "harbors": 9, "harboura": 9, "harbourb": 89, "lanterns": 30, "lanternz": 30,
        "lantern": 3, "Çédille": 20, "çédille": 2, "loneword": 2, "oncebutlong": 1,
    })
    texts = [f"{w.upper() if i % 2 and w.isascii() else w}-{i}" for w, n in counts.items() for i in range(n)]
    rows = [(i, " ".join(texts[i::7]), 1, 2, "x", "y") for i in range(7)] + [(8, None, 1, 2, None, None), (None, "", None, None, None, None)]
    found = {r["word"]: tuple(r)[1:] for r in spelling_variants(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(found) == {w for w, n in counts.items() if len(w) >= 7 and n > 1}
    assert found["harbour"] == ("harbours", "harbours", 90, 3, 1000)
    assert found["harbors"] == ("harbours", "harbours", 9, 1, 1000)
    assert found["harboura"] == ("harbours", "harbours", 9, 3, 1000)
    assert found["lantern"] == ("lanterns", "lanterns", 3, 2, 30)  # of equally frequent ones the first
    assert found["lanterns"] == (None, "lanterns", 30, 2, None)
    assert found["çédille"] == ("Çédille", "Çédille", 2, 1, 20)
    assert found["loneword"] == (None, "loneword", 2, 0, None)


def test_long_chains_and_empty_tables(spark):
    chain = ["aaaaaaa", "aaaaaab", "aaaaabb", "aaaabbb", "aaabbbb", "aabbbbb", "abbbbbb"]
    text = " ".join(" ".join([w] * 3 ** (i + 1)) for i, w in enumerate(chain))
    found = spelling_variants(spark.createDataFrame([(1, text, 0, 0, "", "")], SCHEMA), ratio=3).collect()
    assert {r["root"] for r in found} == {chain[-1]}
    assert {r["form"] for r in found} == {None, *chain[1:]}
    assert spelling_variants(spark.createDataFrame([], SCHEMA)).count() == 0
    with pytest.raises(ValueError, match="ratio"):
        spelling_variants(spark.createDataFrame([], SCHEMA), ratio=1)

"""Corpus operators against brute force.  All texts are made up for the tests."""

from __future__ import annotations

import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from fadewatch.llm import (
    decontamination, language, language_model, line_dedup, neighbours, packing, sharding, simhash, token_counts, toxicity,
)

LONG = "this line is long enough to be looked at by all"
NAMES = ["river", "stone", "cloud", "ember", "tide", "moss", "Grün", "été"]
SCHEMA = "doc_id long, text string, keep int, n_dropped int, score double"


def sentence(seed: int, n: int) -> str:
    return " ".join(NAMES[i] for i in np.random.default_rng(seed).integers(0, len(NAMES), n))


TEXTS = [None, "", "  \n ", "a", sentence(1, 12), sentence(1, 12), sentence(2, 9000), "It's 3.5 \x1c <|endoftext|> 你好"] + [
    f"{LONG}\n{sentence(i, 30)}\n  {LONG.upper()} " for i in range(3, 10)
]


@pytest.fixture(scope="module")
def docs(spark):
    """Null, empty, very long and repeated texts, a row without id, and columns with names that operators use."""
    rows = [(i, t, 1, 2, 0.5) for i, t in enumerate(TEXTS)] + [(None, sentence(5, 8), None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_counts_equal_the_tokenizer(docs, empty):
    path = vocabulary("byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    for row in token_counts.token_counts(docs.where("doc_id is not null"), path).collect():
        text = TEXTS[row["doc_id"]] or ""
        assert (row["n_bytes"], row["n_tokens"]) == (len(text.encode()), len(plain.encode(text, add_special_tokens=False).ids))
    assert token_counts.token_counts(empty, path).count() == 0


def test_all_scripts_and_special_strings_are_counted_by_pre_token(monkeypatch):
    path = vocabulary("byte_bpe_50k.json")
    plain, counter = Tokenizer.from_file(path), token_counts.PieceCounter(path)
    alphabet = ["€", "😀", "👩‍👩‍👧", "नमस्ते", "مرحبا", "ไทย", "é", "e\u0301", " ", "  ", "\n", "\t ", "\u3000", "\xa0", "it's", "'ll", "12", "٣", "Ⅷ", "<|endoftext|>", "<|", "word", "。", "\x1c", "\x85"]
    texts = ["".join(alphabet[i] for i in np.random.default_rng(seed).integers(0, len(alphabet), 60)) for seed in range(300)]
    expected = [len(plain.encode(t, add_special_tokens=False).ids) for t in texts]

    class Cutter:
        """The tokenizer without a way to encode whole texts."""
        pre_tokenizer, encode_batch_fast = counter.tokenizer.pre_tokenizer, counter.tokenizer.encode_batch_fast

    counter.tokenizer = Cutter()
    for held in (token_counts.HELD_CHARS, 5):
        monkeypatch.setattr(token_counts, "HELD_CHARS", held)
        assert counter.counts(texts) == expected


def test_packing_holds_every_id_once_and_pads_nothing(docs, empty):
    path = vocabulary("word_bpe_49k.json")
    plain, found, windows = Tokenizer.from_file(path), defaultdict(dict), defaultdict(dict)
    for row in packing.pack(docs.where("doc_id is not null"), path, capacity=64).collect():
        found[row["doc_id"]][row["start"]] = np.frombuffer(row["ids"], "<u4").tolist()
        windows[row["sequence_id"]][row["offset"]] = row["length"]
    for i, text in enumerate(TEXTS):
        assert sum((found[i][at] for at in sorted(found[i])), []) == [*plain.encode(text or "", add_special_tokens=False).ids, 1]
    for pieces in windows.values():
        starts = sorted(pieces)
        assert starts == np.cumsum([0, *(pieces[s] for s in starts)])[:-1].tolist()
        size = sum(pieces.values())
        assert size <= 64 and size & (size - 1) == 0
    assert packing.pack(empty, path).count() == 0


def test_words_share_the_ids_of_their_letters_and_punctuation():
    words = packing.WordIds(vocabulary("word_bpe_49k.json"))
    text = "Été, ÉTÉ... été'& été ÿß_'' ßÿ\u0301 (été) it's l'été Été<|endoftext|> x<| d'' 3a {}~"
    assert np.frombuffer(words.ids(text), "<u4").tolist() == words.tokenizer.encode(text, add_special_tokens=False).ids
    words.pieces.clear()
    words.ids("stone, Stone... STONE'& stone stone,")
    assert set(words.pieces) == {"stone", ",", "...", "'&", ""}


def test_pieces_go_to_the_cheapest_fill_level():
    draw, windows = np.random.default_rng(2), packing.Windows(24)
    for _ in range(3000):
        size, level = int(draw.integers(1, 24)), windows.level.copy()
        costs = []
        for fill in range(25 - size):
            if fill == 0 or level[fill]:
                after = level.copy()
                after[fill] -= fill > 0
                after[fill + size] += fill + size < 24
                costs.append((after**2).sum())
        windows.place((0, 0, b"1234" * size), size)
        assert (windows.level**2).sum() == min(costs)


def test_shared_lines_stay_in_the_largest_document_only(docs, empty):
    bitmaps = line_dedup.keep_bitmaps(docs)
    found = {r["doc_id"]: r for r in line_dedup.apply_bitmaps(docs, bitmaps).collect()}
    last = len(TEXTS) - 1
    for i, text in enumerate(TEXTS):
        shared = i >= 8 and i != last
        assert found[i]["text"] == (text.split("\n")[1] if shared else text)
        assert found[i]["n_dropped"] == 2 * shared
    assert found[None]["text"] == sentence(5, 8) and found[0]["keep"] == 1
    assert line_dedup.keep_bitmaps(empty).count() == 0


def test_a_line_that_fills_many_tasks_is_dropped_once_per_document(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "HELD_ROWS", 10)
    many = spark.range(500).select(F.col("id").alias("doc_id"), F.lit(LONG).alias("text"))
    assert {r["doc_id"] for r in line_dedup.keep_bitmaps(many).collect()} == set(range(499))


def test_benchmark_windows_are_found_as_phrases_and_nearby(spark, empty):
    item = "one two three four five six seven eight nine ten eleven"
    texts = [f"x {item.upper()}! y", "two three, four five six seven eight nine ten ELEVEN", item[:20], None,
             "ten nine eight seven six five four three two one", "short item", "b short. ITEM"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, "short item"), (9, None), (None, "x"), (10, "..."), (7, item)], "item_id long, text string")
    found = {r["doc_id"]: (r["n_words"], r["n_hit"], r["phrase_items"], r["near_items"]) for r in decontamination.contamination(docs, items).collect()}
    assert found == {
        0: (13, 11, ["7"], ["7"]), 1: (10, 10, ["7"], ["7"]), 2: (5, 0, [], []), 3: (0, 0, [], []), 4: (10, 0, [], ["7"]),
        5: (2, 2, ["8"], ["8"]), 6: (3, 2, ["8"], ["8"]),
    }
    assert decontamination.contamination(docs, items.limit(0)).where("n_hit > 0").count() == 0
    assert decontamination.contamination(empty, items).count() == 0


def hits_by_brute_force(text, items, size):
    """Words of ``text`` inside windows of ``items``, and the items they are from, by comparing every place."""
    def words(t):
        return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), t or ""))

    found, hit, names = words(text), set(), set()
    for name, item in items:
        sought = words(item)
        for at in range(max(1, len(sought) - size + 1) if sought else 0):
            window = sought[at : at + size]
            for start in range(len(found) - len(window) + 1):
                if found[start : start + len(window)] == window:
                    hit.update(range(start, start + len(window)))
                    names.add(str(name))
    return len(found), len(hit), sorted(names)


@pytest.mark.parametrize("part_bytes", [200, 2_000_000])
def test_hits_equal_a_comparison_of_every_place(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(decontamination, "PART_BYTES", part_bytes)
    rng = np.random.default_rng(9)
    letters = ["a", "B", "é", "7", "a-b"]

    def text(n):
        return " ".join(letters[i] for i in rng.integers(0, len(letters), n))

    texts = [text(n) for n in rng.integers(0, 60, 80)] + [None, "", text(3000)]
    items = [(i, text(n)) for i, n in enumerate(rng.integers(0, 9, 60))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = decontamination.contamination(docs, spark.createDataFrame(items, "item_id long, text string"), size=5).collect()
    assert sorted(r["doc_id"] for r in found) == list(range(len(texts)))
    for r in found:
        assert (r["n_words"], r["n_hit"], r["phrase_items"]) == hits_by_brute_force(texts[r["doc_id"]], items, 5)
        assert set(r["phrase_items"]) <= set(r["near_items"])


def test_phrases_longer_than_the_reach_are_found(spark):
    item = "rare two three four five six seven eight nine ten eleven twelve last"
    texts = [f"x {item} y", " ".join(item.split()[1:] * 2), f"{item.split()[0]} x {item[5:]}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(7, item)], "item_id long, text string")
    found = {r["doc_id"]: (r["n_hit"], r["phrase_items"], r["near_items"]) for r in decontamination.contamination(docs, items, size=13).collect()}
    assert found == {0: (13, ["7"], ["7"]), 1: (0, [], []), 2: (0, [], [])}


def test_fingerprints_within_the_radius_share_a_component(spark, empty):
    rng = np.random.default_rng(5)
    prints = rng.integers(0, 1 << 63, 40).astype(np.uint64)
    prints = np.concatenate([prints, *(p ^ np.uint64(1) << rng.integers(0, 64, 40).astype(np.uint64) for p in (prints, prints))])
    prints = np.unique(np.append(prints, prints[:5] ^ np.uint64(7 << 20)))
    near = np.bitwise_count(prints[:, None] ^ prints) <= 2
    reach = near.copy()
    for _ in range(8):
        reach = reach @ reach
    rows = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "fingerprint long")
    links = simhash.linked_fingerprints(rows, 2)
    found = {r["node"]: r["component"] for r in simhash.connected_components(links).collect()}
    signed = prints.view(np.int64)
    assert [found.get(int(p), int(p)) for p in signed] == [int(signed[r].min()) for r in reach]
    assert simhash.near_duplicates(empty).count() == 0


def test_repeated_and_blank_texts_are_near_duplicates(docs):
    found = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(docs).collect()}
    assert (found[0], found[1], found[2], found[5]) == (0, 0, 0, 4) and len(found) == len(TEXTS) + 1


def test_different_texts_with_the_same_id_are_no_near_duplicates(spark):
    rows = [(1, sentence(1, 60)), (1, sentence(2, 60)), (1, sentence(1, 60)), (2, sentence(2, 60)), (3, sentence(3, 60)), (None, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert Counter(map(tuple, kept)) == Counter([rows[0], rows[1], rows[4], rows[5]])


def test_segments_have_the_largest_sums():
    for seed in range(20):
        scores = np.random.default_rng(seed).integers(-4, 4, 40).astype(float)
        found = toxicity.maximal_segments(scores)
        best = max((scores[a:b].sum() for a in range(40) for b in range(a + 1, 41)), default=0)
        assert max((s for *_, s in found), default=0) == max(best, 0)
        assert all(s == scores[a:b].sum() and s > 0 for a, b, s in found)
        assert all(x[1] <= y[0] for x, y in zip(found, found[1:], strict=False))


def test_toxic_stems_are_learned_and_found_in_new_words(spark, docs, empty):
    texts = [sentence(i, 40) + (" vilgrumpo" if i % 4 == 0 else "") for i in range(200)]
    known = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = toxicity.fit(known, spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int"))
    assert model.passages(sentence(900, 50) + " vilgrumpish")[0] > 0.7 > model.passages(sentence(901, 50))[0]
    rows = docs.select(toxicity.toxicity(spark, model, F.col("text")).alias("x")).select("x.*").collect()
    assert all(0 <= r["score"] < 0.7 and not r["passages"] for r in rows)
    assert toxicity.fit(empty, spark.createDataFrame([], "doc_id long, toxic int")).passages("a")[0] == 0.5


def test_rare_toxic_words_count_if_asked_for(spark):
    texts = [sentence(i, 40) + (" vilgrumpo" if i == 0 else "") for i in range(40)]
    known = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(40)], "doc_id long, toxic int")
    assert b"vilgrumpo" not in toxicity.fit(known, labels).log_odds
    assert toxicity.fit(known, labels, least_toxic=1).log_odds[b"vilgrumpo"] > 1


def test_toxic_words_are_found_inside_text_without_spaces(spark):
    """Made-up texts: random ideographs or letters, and a rare sequence that stands for a toxic word."""
    def unspaced(seed, letters, toxic, n=400):
        text = "".join(letters[i] for i in np.random.default_rng(seed).integers(0, len(letters), n))
        return text[: n // 2] + toxic + text[n // 2 :]

    for letters, toxic in ((([chr(0x4E00 + i) for i in range(300)] + ["。"]), "龍龜"), ([chr(c) for c in range(0xE01, 0xE2F)], "ฯะา"), ("abcdefghijklm", "zqzqz")):
        texts = [unspaced(i, letters, toxic * (i % 4 == 0)) for i in range(200)]
        known = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        model = toxicity.fit(known, spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int"))
        found = [[model.passages(unspaced(i, letters, word))[0] > 0.7 for i in range(900, 940)] for word in (toxic, "")]
        assert sum(found[0]) >= 38 and sum(found[1]) <= 2
        words, _ = toxicity.words(unspaced(1, letters, "", 100_000))
        assert sum(map(len, words)) <= 100_000 * toxicity.REACH


def test_languages_of_held_out_texts(spark, empty):
    parts = {"aa": ["the", "ing", "ough", "and"], "bb": ["sch", "ung", "keit", "ein"]}
    rng = np.random.default_rng(1)
    rows = [(lang, " ".join("".join(rng.choice(p, 2)) for _ in range(20))) for _ in range(60) for lang, p in parts.items()]
    model = language.fit(spark.createDataFrame(rows[:100] + [(None, "x"), ("aa", None)], "lang string, text string"))
    assert [p[0] for p in model.predict([t for _, t in rows[100:]])] == [lang for lang, _ in rows[100:]]
    assert [p[0] for p in model.predict([None, "", "12 ?!"])] == ["und"] * 3
    assert language.fit(empty.withColumn("lang", F.lit("aa"))).predict(["abc"])[0][0] == "und"


def test_copies_of_a_text_do_not_displace_others_of_its_language(spark):
    texts = [sentence(i, 20) for i in range(61)]
    model = language.fit(spark.createDataFrame([("aa", t) for t in texts + texts[:1] * 3000], "lang string, text string"), sample_rows=100)
    assert round(math.exp(model.weights.max() - 0.1)) - 1 == len(texts)  # the weight of letters that no fitted text has


def test_shards_are_gapless_and_grow_only_into_the_new_one(docs, empty):
    rows = sharding.shard(docs.select("doc_id"), "doc_id", 4).collect()
    slots = defaultdict(list)
    for row in rows:
        slots[row["shard"]].append(row["slot"])
        assert row["grown_shard"] in (row["shard"], 4)
    assert len(rows) == len(TEXTS) + 1 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shard(empty, "doc_id", 4).count() == 0


def test_neighbours_reach_a_recall_of_nine_tenths(spark):
    rng = np.random.default_rng(2)
    x = rng.standard_normal((3000, 16))
    x[10:16] = x[10]
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [math.nan] * 16), (5003, [None] + [1.0] * 15), (5004, [1.0])]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + odd, "i long, v array<double>")
    found = defaultdict(list)
    for r in neighbours.nearest_neighbours(rows, rows.where("i % 50 = 10"), "i", "v").orderBy("query_id", "rank").collect():
        found[r["query_id"]].append(r["id"])
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    hits = 0
    for q, ids in found.items():
        cosine = np.round(unit @ unit[q], 12)
        cosine[q] = -2
        hits += len(set(ids) & set(np.argsort(-cosine, kind="stable")[:5].tolist()))
    assert len(found) == 60 and hits >= 0.9 * 300 and found[10] == [11, 12, 13, 14, 15]
    assert neighbours.nearest_neighbours(rows.limit(0), rows.limit(0), "i", "v").count() == 0


def test_back_off_probabilities_equal_a_direct_evaluation(docs, empty):
    rows = {r["doc_id"]: r for r in language_model.log_probabilities(docs, F.coalesce(F.col("doc_id") % 3 != 1, F.lit(False))).collect()}
    texts = {i: [*re.findall(rb"[^\x20\x09-\x0D]+", (t or "").encode().lower()), b""] for i, t in enumerate(TEXTS)}
    one, two = Counter(), Counter()
    for i, words in texts.items():
        if i % 3 != 1:
            one.update(words)
            two.update(zip([b"", *words], words, strict=False))
    total, most = sum(one.values()), language_model.DISCOUNTED + 1
    keep1, keep2 = (language_model.discounts(np.bincount([min(n, most + 1) for n in c.values()], minlength=most + 2)[:-1]) for c in (one, two))
    share = {w: keep1[min(n, most)] * n / (total + 1) for w, n in one.items()}
    unknown = 1 - sum(share.values())
    direct = {p: keep2[min(n, most)] * n / (one[p[0]] + 1) for p, n in two.items()}

    def probability(before, word):
        if (before, word) in direct:
            return direct[before, word]
        seen = [w for h, w in direct if h == before]
        return share.get(word, unknown) * (1 - sum(direct[before, w] for w in seen)) / (1 - sum(share[w] for w in seen))

    assert sum(probability(b"river", w) for w in [*one, b"never seen"]) == pytest.approx(1)
    for i in (0, 1, 3, 4, 7, 10):
        words = texts[i]
        assert rows[i]["score"] == pytest.approx(sum(math.log10(probability(*p)) for p in zip([b"", *words], words, strict=False)), rel=1e-6)
        assert rows[i]["base_score"] == pytest.approx(sum(math.log10((one[w] + 1) / (total + len(one) + 1)) for w in words))
        assert (rows[i]["n_tokens"], rows[i]["n_known"], rows[i]["train_tokens"]) == (len(words), sum(w in one for w in words), total)
    assert language_model.log_probabilities(empty, F.lit(True)).count() == 0


def test_text_scores_do_not_depend_on_the_levels_in_which_chunks_are_merged(docs, monkeypatch):
    def scores():
        found = language_model.log_probabilities(docs.repartition(7, "doc_id"), F.coalesce(F.col("doc_id") % 3 != 1, F.lit(False)))
        return {r["doc_id"]: [r["score"], r["base_score"], r["n_known"]] for r in found.collect()}

    at_once = scores()
    monkeypatch.setattr(language_model, "FAN", 2)
    in_levels = scores()
    assert in_levels.keys() == at_once.keys()
    for doc_id, values in at_once.items():
        assert in_levels[doc_id] == pytest.approx(values)

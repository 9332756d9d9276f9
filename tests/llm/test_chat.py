"""Training windows of conversations.  All turns are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from fadewatch.llm import chat, queries

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "conv_id long, turn long, role string, text string, own int, system boolean"


def rows_of(turns: dict) -> list[tuple]:
    return [(conv_id, i, role, text, 1, None) for conv_id, said in turns.items() for i, (role, text) in enumerate(said)]


def by_conversation(windows) -> dict:
    found = {}
    for w in sorted(windows.collect(), key=lambda w: (w["conversation"], w["first"])):
        found.setdefault(w["conversation"], []).append(w)
    return found


def test_any_text_reads_back():
    pieces = [*chat.CONTROL, "<", "|", "\\", "\\\\", "s>", "/s>", "INST]", "SYS>>", "end|>", "\n", "a", "é"]
    draw = random.Random(1)
    for _ in range(20_000):
        text = "".join(draw.choices(pieces, k=draw.randrange(8)))
        escaped = chat.escape(text)
        assert chat.unescape(escaped) == text
        assert not any(mark in escaped for mark in chat.CONTROL)
        assert chat.read_turns(chat.format_turn(text, text) + chat.format_turn("user", "")) == [(text, text), ("user", "")]


@pytest.mark.parametrize("history", [0, 40, 120])
def test_windows_hold_every_turn_once_within_the_budget(spark, history, monkeypatch):
    monkeypatch.setattr(chat, "SEGMENT_BUDGETS", 2)  # so that conversations cross segments
    budget, draw = 120, random.Random(history)
    turns = {
        conv_id: [("system", "be brief </s>")] * (conv_id % 2) + [
            (("user", "assistant")[i % 2], " ".join(draw.choices(["river", "[INST]", "Grün", "stone"], k=draw.randrange(25)))) for i in range(draw.randrange(1, 90))
        ] for conv_id in range(12)
    }
    turns[20] = [("system", "alone")]
    turns[21] = [("system", "long " * 300), ("user", "hi"), ("assistant", "word " * 500), ("assistant", None), (None, "x")]
    windows = by_conversation(chat.conversation_windows(spark.createDataFrame(rows_of(turns), SCHEMA).repartition(5), PATH, budget, history))
    tokenizer = Tokenizer.from_file(PATH)
    assert set(windows) == {f"1{c}" for c in turns}
    for conv_id, said in turns.items():
        said = [(role or "", text or "") for role, text in said]
        retained = said[0][0] == "system" and conv_id != 21
        at, learned = 0, []
        for w in windows[f"1{conv_id}"]:
            inside, repeated = chat.read_turns(w["text"]), w["n_repeated"]
            sizes = [len(tokenizer.encode(chat.format_turn(*t), add_special_tokens=False).ids) for t in inside]
            assert w["n_tokens"] == sum(sizes) == len(tokenizer.encode(w["text"], add_special_tokens=False).ids)
            assert w["first"] == at + 1
            assert inside[repeated:] == said[at:at + w["n_new"]]
            if at and retained:
                assert inside[0] == said[0]
            latest = inside[retained:repeated] if at else []
            assert latest == said[at - len(latest):at]
            assert sum(sizes[retained:repeated] if at else []) <= history
            assert w["n_tokens"] <= budget or (w["n_new"] == 1 and not latest)
            learned += [chat.unescape(w["text"][span["start"]:span["end"]]) for span in w["loss"]]
            at += w["n_new"]
        assert at == len(said)
        assert learned == [text for role, text in said if role == "assistant" and text]
    if history:
        assert any(w["n_repeated"] > 1 for found in windows.values() for w in found)


def test_odd_rows(spark):
    rows = [(None, 1, "user", "a", 0, None), (None, None, "assistant", "b", 0, None)] + [(1, 0, "user", "same", 0, True)] * 3
    windows = by_conversation(chat.conversation_windows(spark.createDataFrame(rows, SCHEMA), PATH))
    assert chat.read_turns(windows["0"][0]["text"]) == [("assistant", "b"), ("user", "a")]
    assert windows["11"][0]["n_new"] == 3
    assert chat.conversation_windows(spark.createDataFrame([], SCHEMA), PATH).count() == 0
    with pytest.raises(ValueError, match="history"):
        chat.conversation_windows(spark.createDataFrame([], SCHEMA), PATH, 10, 11)


def test_digests_do_not_depend_on_the_windows(spark):
    turns = {i: [("user", "ask " * 900), ("assistant", "tell " * 900)] * 4 for i in range(2)}
    turns[2] = turns[0][:2]
    found = {r["conv_id"]: r for r in queries.digest_conversations(spark.createDataFrame(rows_of(turns), SCHEMA)).collect()}
    assert found[0]["turns_sha256"] == found[1]["turns_sha256"] != found[2]["turns_sha256"]
    assert (found[0]["n_turns"], found[0]["loss_chars"], found[2]["loss_chars"]) == (8, 4 * 4500, 4500)
    assert found[0]["n_windows"] > 1

"""Conversations as training windows of a limited number of tokens.

Running sums of the turns' tokens place every turn in its conversation.  They
choose spans of whole turns: a window opens with the system turn, repeats the
latest turns before its own as far as the history limit allows, and takes new
turns until the budget is spent.  The loss mask covers what the assistant says in
new turns, so that repeated ones are never learned twice.  Very long conversations
are cut into segments by the same sums, which bounds what a task holds.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate, groupby

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fadewatch.llm.tables import in_chunks, stored
from fadewatch.llm.token_counts import PieceCounter
from fadewatch.operators.ordered import OrderKey, running_totals

START, MESSAGE, END = "<|start|>", "<|message|>", "<|end|>\n"
#: Beginnings and whole forms of the strings that chat templates use as control marks.
CONTROL = ("<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
MARK = regex.compile("|".join(rf"{regex.escape(c[0])}\\*(?={regex.escape(c[1:])})" for c in CONTROL))
ESCAPED = regex.compile("|".join(rf"{regex.escape(c[0])}\\+(?={regex.escape(c[1:])})" for c in CONTROL))

#: Budgets that a segment of a conversation holds.
SEGMENT_BUDGETS = 64

WINDOW = (
    "conversation string, first long, n_new int, n_repeated int, n_tokens long, text string, loss array<struct<start: int, end: int>>"
)


def escape(text: str) -> str:
    """``text`` with a backslash after the first character of each control string, so that it marks nothing."""
    return MARK.sub(lambda found: found[0] + "\\", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(lambda found: found[0][:-1], text)


def format_turn(role: str | None, text: str | None) -> str:
    return f"{START}{escape(role or '')}{MESSAGE}{escape(text or '')}{END}"


def read_turns(window: str) -> list[tuple[str, str]]:
    """Role and text of every turn in a window's text, as they were before formatting."""
    turns = (turn.removeprefix(START).split(MESSAGE) for turn in window.split(END)[:-1])
    return [(unescape(role), unescape(text)) for role, text in turns]


def _formatted(conversations: DataFrame, tokenizer_path: str) -> DataFrame:
    """``conversation, turn, role, tie, formatted, n_tokens`` per turn."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter.of(tokenizer_path)
        for batch in batches:
            turns = list(map(format_turn, batch["role"].to_pylist(), batch["text"].to_pylist()))
            tokens = [n for chunk in in_chunks(turns) for n in counter.counts(chunk)]
            yield pa.RecordBatch.from_arrays(
                [batch["conversation"], batch["turn"], batch["role"], batch["tie"], pa.array(turns, pa.string()), pa.array(tokens, pa.int64())],
                ["conversation", "turn", "role", "tie", "formatted", "n_tokens"],
            )

    rows = conversations.select(
        F.coalesce(F.concat(F.lit("1"), F.col("conv_id").cast("string")), F.lit("0")).alias("conversation"),
        F.col("turn").cast("long"), "role", F.xxhash64("text").alias("tie"), "text",
    )
    return rows.mapInArrow(run, "conversation string, turn long, role string, tie long, formatted string, n_tokens long")


def _segments(turns: DataFrame, budget: int, history: int) -> DataFrame:
    """The turns that each segment of a conversation needs: its own, the system turn, and those before it that it may repeat."""
    size = budget * SEGMENT_BUDGETS
    before = F.col("end") - F.col("n_tokens")
    system = (F.col("place") == 1) & F.coalesce(F.col("role") == "system", F.lit(False)) & (F.col("n_tokens") <= budget // 2)
    placed = stored(turns.select(
        "conversation", "place", "role", "formatted", "n_tokens", F.floor(before / size).alias("segment"), system.alias("system"),
        (F.floor((before + history) / size) > F.floor(before / size)).alias("late"),
    ), "turns")
    own = placed.withColumn("own", F.lit(True))
    later = placed.where("late and not system").withColumns({"segment": F.col("segment") + 1, "own": F.lit(False)})
    last = placed.where("segment > 0").groupBy("conversation").agg(F.max("segment").alias("last"))
    systems = placed.where("system").join(last, "conversation").withColumns({
        "segment": F.explode(F.sequence(F.lit(1).cast("long"), "last")), "own": F.lit(False),
    })
    return own.union(later.select(own.columns)).union(systems.select(own.columns))


def _spans(tokens: list[int], first: int, room: int, history: int) -> Iterator[tuple[int, int, int]]:
    """Spans ``start, new, end`` over turns: from ``start`` on repeated, from ``new`` on for the first time.

    The turns before ``first`` have been used already.  A turn that exceeds ``room`` gets a span of its own.
    """
    sums = [0, *accumulate(tokens)]
    new = first
    while new < len(tokens):
        start = min(new, bisect_left(sums, max(sums[new] - history, sums[new + 1] - room)))
        end = max(new + 1, bisect_right(sums, sums[start] + room) - 1)
        yield start, new, end
        new = end


def _window(conversation: str, system: list[dict], turns: list[dict], repeated: int, opening: bool) -> dict:
    """A window of ``system``, which is new in the ``opening`` one, and ``turns``, of which the first ``repeated`` aren't."""
    fresh = [opening] * len(system) + [i >= repeated for i in range(len(turns))]
    text, loss, at = [], [], 0
    used = system + turns
    for turn, learn in zip(used, fresh, strict=True):
        said = turn["formatted"]
        if learn and turn["role"] == "assistant":
            start, end = said.index(MESSAGE) + len(MESSAGE), len(said) - len(END)
            if start < end:
                loss.append({"start": at + start, "end": at + end})
        text.append(said)
        at += len(said)
    return {
        "conversation": conversation, "first": next(t["place"] for t, f in zip(used, fresh, strict=True) if f), "n_new": sum(fresh),
        "n_repeated": len(fresh) - sum(fresh), "n_tokens": sum(t["n_tokens"] for t in used), "text": "".join(text), "loss": loss,
    }


def conversation_windows(conversations: DataFrame, tokenizer_path: str, budget: int = 2048, history: int = 512) -> DataFrame:
    """``conversation, first, n_new, n_repeated, n_tokens, text, loss`` per window.

    Turns are in the order of ``turn``, nulls first; ties are ordered by role and a
    hash of the text, and repeated rows stay.  Each turn is new in exactly one window;
    ``first`` is the place of the window's first new turn, from 1.  Its ``n_repeated``
    other turns come before them: the system turn, if the conversation opens with one
    of at most half the budget, and up to ``history`` tokens of the latest turns.  Only a
    turn that alone exceeds what the budget leaves makes a window longer than
    ``budget``; such a window repeats nothing else than the system turn.
    ``loss`` has the code-point ranges of ``text`` to learn from, which are the
    assistant's texts in new turns.

    Null and empty texts are empty turns, a null role reads back as an empty one, and
    rows without ``conv_id`` form one conversation.  ``conversation`` is the id's text
    after a 1, or 0 without id.  Other columns are ignored, and an empty table gives no rows.
    """
    if not 0 <= history <= budget:
        raise ValueError("history must lie between 0 and the budget")
    turns = stored(_formatted(conversations, tokenizer_path), "formatted")
    sums = running_totals(turns, [OrderKey("turn"), OrderKey("role"), OrderKey("tie")], {"end": F.col("n_tokens")}, partition_by=("conversation",))
    segments = _segments(sums.withColumnRenamed("_row_number", "place"), budget, history)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for (conversation, _), group in groupby(rows, lambda row: (row["conversation"], row["segment"])):
            group = list(group)
            system = [t for t in group if t["system"]]
            others = [t for t in group if not t["system"]]
            first = next((i for i, t in enumerate(others) if t["own"]), len(others))
            room = budget - sum(t["n_tokens"] for t in system)
            spans = list(_spans([t["n_tokens"] for t in others], first, room, history))
            opens = any(t["own"] for t in system)
            if opens and not spans:
                spans = [(0, 0, 0)]
            found = [_window(conversation, system, others[start:end], new - start, opens and new == 0) for start, new, end in spans]
            if found:
                yield pa.RecordBatch.from_pylist(found, kinds)

    kinds = pa.schema({
        "conversation": pa.string(), "first": pa.int64(), "n_new": pa.int32(), "n_repeated": pa.int32(), "n_tokens": pa.int64(),
        "text": pa.string(), "loss": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
    })
    return segments.repartition("conversation", "segment").sortWithinPartitions("conversation", "segment", "place").mapInArrow(run, WINDOW)

"""Token counts of whole texts under a byte-level BPE vocabulary.

BPE never merges across pre-tokens, so a text's count is the sum over its
distinct pre-tokens of (pieces in the pre-token) x (its frequency in the text).
Each distinct pre-token is cut into pieces once per worker and the sum needs no
token ids.  There is no shuffle: documents are counted where they are read.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from itertools import chain
from operator import mul

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from fadewatch.llm.tables import in_chunks

#: Pre-tokens of the byte-level vocabulary.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: Characters whose class (letter, number, space, other) is the same in every
#: Unicode version in use; texts with others get the tokenizer's own pre-tokens.
SETTLED = "\u0000-ԯ -⁯　-〩ぁ-ゖァ-ヺ一-鿪가-힣"
UNSETTLED = regex.compile(f"[^{SETTLED}]")

#: Characters that the tokenizer cuts into pre-tokens at once, or up to the next space after them.
HELD_CHARS = 100_000
#: A pre-token always ends before a space that follows another character.
END = regex.compile(r"\S(?= )")

#: Pre-tokens a worker remembers before it starts afresh (about 170 bytes each).
REMEMBERED = 1_000_000

_counters: dict[str, PieceCounter] = {}


class PieceCounter:
    """Counts tokens with a table of pieces per distinct pre-token."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        added = sorted((t.content for t in self.tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, added)) or r"(?!)")
        self.pieces: dict[str, int] = {}

    @classmethod
    def of(cls, path: str) -> PieceCounter:
        """The worker's counter for ``path``, kept between tasks."""
        if path not in _counters:
            _counters[path] = cls(path)
        return _counters[path]

    def own_pre_tokens(self, text: str) -> Iterator[str]:
        """The tokenizer's pre-tokens of a text without special strings."""
        start = 0
        while start < len(text):
            end = END.search(text, start + HELD_CHARS)
            part = text[start : end.end() if end else len(text)]
            for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(part):
                yield part[a:b]
            start += len(part)

    def frequencies(self, text: str) -> Counter[str]:
        """How often ``text`` has each pre-token; special strings are pre-tokens of their own."""
        found: Counter[str] = Counter()
        start = 0
        for special in chain(self.special.finditer(text), [None]):
            part = text[start : special.start() if special else len(text)]
            found.update(self.own_pre_tokens(part) if UNSETTLED.search(part) else PRE_TOKEN.findall(part))
            if special:
                found[special[0]] += 1
                start = special.end()
        return found

    def counts(self, texts: list[str]) -> list[int]:
        frequencies = [self.frequencies(t) for t in texts]
        if len(self.pieces) > REMEMBERED:
            self.pieces.clear()
        new = list({p for f in frequencies for p in f if p not in self.pieces})
        self.pieces.update(zip(new, map(len, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)), strict=True))
        pieces = self.pieces.__getitem__
        return [sum(map(mul, map(pieces, f), f.values())) for f in frequencies]


def token_counts(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Bytes and tokens of every text: ``doc_id, n_bytes, n_tokens``, one row per input row.

    No begin or end token is added; the vocabulary's special strings inside a
    text count as one token each.  Null and empty texts have 0 bytes and 0
    tokens; null and repeated ids are kept as they are; other columns are ignored.
    """

    def count(batches):
        counter = PieceCounter.of(tokenizer_path)
        for batch in batches:
            n_bytes, n_tokens = [], []
            for texts in in_chunks(x.as_py() for x in batch.column("text")):
                n_bytes += [len(t.encode()) for t in texts]
                n_tokens += counter.counts(texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_bytes, pa.int64()), pa.array(n_tokens, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"],
            )

    rows = documents.selectExpr("cast(doc_id as bigint) doc_id", "text")
    return rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")

"""Packing of tokenized documents into training windows of a fixed length.

Whole windows are cut off a document first.  What is left is placed online by
the sum-of-squares rule: of all fill levels where it fits (or a new window), it
goes to the one that makes the sum over levels of (open windows at the level)^2
smallest.  An array holds the number of open windows per level.  When a task
ends, open windows are topped up from the emptiest ones, so that only one stays
partly filled; that one is cut into windows whose lengths are powers of two,
which need no padding.  Tasks pack their own rows: no shuffle, and memory is
bounded by the number of open windows.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

#: Words, and letter runs in them, that a worker remembers before it starts afresh (about 200 bytes each).
REMEMBERED = 1_200_000
#: Open windows of a task before they are topped up and closed.
OPEN_WINDOWS = 4_096
#: Spaces for str.split() that the vocabulary doesn't treat as space.
ODD_SPACE = re.compile("[\x1c-\x1f]")
LETTERS = "".join(c for c in map(chr, range(0x100)) if c.isalpha() and c not in "ªµº")
#: Letters with or without punctuation after them.
PLAIN = re.compile(rf"([{LETTERS}]+)([!-/:-@\[-`{{-~]*)")

ID_BYTES = 4

_vocabularies: dict[str, WordIds] = {}


class PieceIds(dict):
    """Token ids by piece: a run of letters or of punctuation, as the vocabulary spells it."""

    def __init__(self, model):
        self.model = model

    def __missing__(self, piece: str) -> bytes:
        ids = self[piece] = array("I", [t.id for t in self.model.tokenize(piece)]).tobytes() if piece else b""
        return ids


class WordIds(dict):
    """Token ids by word, as little-endian 32-bit bytes, under a vocabulary that drops white space.

    Tokens never span white space, so ids are looked up per word, and each
    distinct word is tokenized once.  Punctuation after letters is a piece of
    its own and case doesn't matter, so words of both share the ids of their pieces.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.pieces = PieceIds(self.tokenizer.model)
        self.spelling = str.maketrans({c: self.spelled(c) for c in LETTERS})

    @classmethod
    def of(cls, path: str) -> WordIds:
        """The worker's vocabulary for ``path``, kept between tasks."""
        if path not in _vocabularies:
            _vocabularies[path] = cls(path)
        return _vocabularies[path]

    def spelled(self, letter: str) -> str:
        """The letter as the vocabulary's entries have it: in lower case, a character per byte."""
        [(found, _)] = self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(letter))
        return found

    def encode(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        if plain := PLAIN.fullmatch(word):
            letters, punctuation = plain.groups()
            ids = self.pieces[letters.translate(self.spelling)] + self.pieces[punctuation]
        else:
            ids = self.encode(word)
        self[word] = ids
        return ids

    def ids(self, text: str) -> bytes:
        if ODD_SPACE.search(text):
            return self.encode(text)
        if len(self) + len(self.pieces) > REMEMBERED:
            self.clear()
            self.pieces.clear()
        return b"".join(map(self.__getitem__, text.split()))


class Windows:
    """Open windows by fill level.  A piece is (document row, start, ids as bytes)."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.level = np.zeros(capacity + 1, np.int64)
        self.open: list[list[list[tuple]]] = [[] for _ in range(capacity)]

    def place(self, piece: tuple, size: int) -> list[tuple] | None:
        """Put a piece of ``size`` < capacity ids into a window; return the window if that fills it."""
        # growth of the sum of squares for every level that has room; level 0 is a new window
        room = self.capacity - size
        growth = 2 * self.level[size:] + 2
        growth[0] -= 1
        growth[room] = 1  # a full window is at no level
        here = self.level[: room + 1]
        growth[1:] -= 2 * here[1:]
        growth[1:][here[1:] == 0] = np.iinfo(np.int64).max
        fill = room - int(np.argmin(growth[::-1]))
        window = self.open[fill].pop() if fill else []
        self.level[fill] -= fill > 0
        window.append(piece)
        if fill + size == self.capacity:
            return window
        self.open[fill + size].append(window)
        self.level[fill + size] += 1
        return None

    def close(self) -> Iterator[list[tuple]]:
        """Top up the fullest windows with pieces of the emptiest, then empty the last by powers of two."""
        left = [w for at in self.open for w in at]
        self.__init__(self.capacity)
        spare: list[tuple] = []

        def take(size: int) -> Iterator[tuple]:
            while size:
                if not spare:
                    spare.extend(left.pop(0))
                row, start, ids = spare.pop()
                cut = min(size, len(ids) // ID_BYTES)
                yield row, start, ids[: cut * ID_BYTES]
                if cut * ID_BYTES < len(ids):
                    spare.append((row, start + cut, ids[cut * ID_BYTES :]))
                size -= cut

        held = sum(len(p[2]) for w in left for p in w) // ID_BYTES
        while left and held >= self.capacity:
            window = left.pop()
            window += take(self.capacity - sum(len(p[2]) for p in window) // ID_BYTES)
            held -= self.capacity
            yield window
        while held:
            size = 1 << (held.bit_length() - 1)
            yield list(take(size))
            held -= size


def pack(documents: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """Pieces of all documents in windows of at most ``capacity`` tokens.

    Returns ``doc_id, start, length, ids, doc_tokens, sequence_id, offset`` per
    piece: ``length`` ids of the document from ``start`` on lie in window
    ``sequence_id`` from ``offset`` on.  ``ids`` are little-endian unsigned
    32-bit numbers.  A document's ids end with ``end_id``, so null and empty
    texts give one id.  Repeated rows and null ids are packed like any others;
    other columns are ignored.  An empty table gives no rows.
    """
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    end = np.array([end_id], "<u4").tobytes()
    whole = capacity * ID_BYTES

    def run(batches):
        vocabulary, windows = WordIds.of(tokenizer_path), Windows(capacity)
        sequence = TaskContext.get().partitionId() << 36
        rows: list[tuple] = []

        def put(window):
            nonlocal sequence
            offset = 0
            for (doc_id, doc_tokens), start, ids in window:
                length = len(ids) // ID_BYTES
                rows.append((doc_id, start, length, ids, doc_tokens, sequence, offset))
                offset += length
            sequence += 1

        def flushed():
            batch = pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)
            rows.clear()
            return batch

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text"), strict=True):
                ids = vocabulary.ids(text.as_py() or "") + end
                row = (doc_id.as_py(), len(ids) // ID_BYTES)
                full = len(ids) - len(ids) % whole
                for at in range(0, full, whole):
                    put([(row, at // ID_BYTES, ids[at : at + whole])])
                if full < len(ids):
                    window = windows.place((row, full // ID_BYTES, ids[full:]), (len(ids) - full) // ID_BYTES)
                    if window:
                        put(window)
                    elif windows.level.sum() > OPEN_WINDOWS:
                        for window in windows.close():
                            put(window)
                if len(rows) >= 2_000:
                    yield flushed()
        for window in windows.close():
            put(window)
        if rows:
            yield flushed()

    rows = documents.selectExpr("cast(doc_id as bigint) doc_id", "text")
    schema = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return rows.mapInArrow(run, schema)

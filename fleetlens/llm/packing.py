"""Packing documents into training sequences of several context sizes.

Every document becomes a run of token ids ending in a separator.  Whole
windows of the longest size are cut off first.  What is left goes to the
smallest context size that holds it.  Leftovers of the longest size open a
window whose gap is filled with pieces waiting in the shorter sizes, the
longest that fit first; the last gap takes a part of a waiting piece.  Pieces
that find no partner of another size are packed in sequences of their own
size, the longest size included.  Each task packs
what it reads, so texts are never shuffled and at most one sequence per task
is not full.

Sequences of one size form step groups of equal token counts.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

from fleetlens.llm.common import arrow_schema, byte_alphabet

WINDOW = 1024
SIZES = (1024, 512, 256, 128)
STEP_TOKENS = 8 * WINDOW
#: Tokens that may wait in each size for later documents.
WAITING = 64 * WINDOW
_REMEMBERED = 400_000

PIECES = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long, context_size int, step_group long"
)


class _Irregular(Exception):
    """White space that has to be split with its surroundings."""


class ByteBpe(dict):
    """Ids of a byte-level vocabulary, by the text between single spaces.

    No token of such a vocabulary reaches from a word into the space after it,
    so a text is encoded space by space and repeated words are looked up.
    Ids are little-endian 32-bit numbers.
    """

    def __init__(self, definition: str) -> None:
        super().__init__()
        spec = json.loads(definition)
        if spec["normalizer"] or spec["pre_tokenizer"] != {
            "type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True
        }:
            raise ValueError("expected a byte-level vocabulary with its usual splitting")
        alphabet = byte_alphabet()
        self.encoding = tiktoken.Encoding(
            "corpus",
            pat_str=r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+",
            mergeable_ranks={bytes(map(alphabet.__getitem__, t)): i for t, i in spec["model"]["vocab"].items()},
            special_tokens={t["content"]: t["id"] for t in spec["added_tokens"]},
        )

    def whole(self, text: str) -> bytes:
        """Ids of ``text`` without looking words up."""
        return np.array(self.encoding.encode(text, allowed_special="all"), "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace():
            raise _Irregular
        ids = np.array(self.encoding.encode_ordinary(" " + word), "<u4").tobytes() if "<|" not in word else self.whole(" " + word)
        if len(word) <= 64:
            if len(self) >= _REMEMBERED:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        first, *rest = text.split(" ")
        try:
            return self.whole(first) + b"".join(map(self.__getitem__, rest))
        except _Irregular:
            return self.whole(text)


@lru_cache(maxsize=2)
def _loaded(definition: str) -> ByteBpe:
    return ByteBpe(definition)


class Piece(NamedTuple):
    """Consecutive ids of one document."""

    doc_id: object
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // 4

    def cut(self, length: int) -> tuple[Piece, Piece]:
        """The first ``length`` ids, and the rest."""
        return self._replace(ids=self.ids[: 4 * length]), self._replace(start=self.start + length, ids=self.ids[4 * length :])


class Packer:
    """Packs the documents of one task.

    A piece waits in the smallest context size that holds it; no ids are held
    but those that wait, at most ``WAITING`` tokens in each size.
    """

    def __init__(self, first_id: int = 0) -> None:
        self.next_id = first_id
        self.made = dict.fromkeys(SIZES, 0)
        self.first_id = first_id
        self.waiting: dict[int, deque[Piece]] = {size: deque() for size in SIZES}
        self.tokens = dict.fromkeys(SIZES, 0)
        self.out: list[tuple] = []

    def _emit(self, pieces: list[Piece], size: int) -> None:
        group = self.first_id + self.made[size] // (STEP_TOKENS // size) * len(SIZES) + SIZES.index(size)
        self.made[size] += 1
        offset = 0
        for piece in pieces:
            self.out.append((piece.doc_id, piece.start, piece.length, piece.ids, piece.doc_tokens, self.next_id, offset, size, group))
            offset += piece.length
        self.next_id += 1

    def _wait(self, piece: Piece) -> None:
        size = min(s for s in SIZES if s >= piece.length)
        self.waiting[size].append(piece)
        self.tokens[size] += piece.length

    def _take(self, size: int, most: int) -> Piece:
        """The oldest piece waiting in ``size``, or its first ``most`` tokens."""
        piece = self.waiting[size].popleft()
        self.tokens[size] -= piece.length
        if piece.length > most:
            piece, rest = piece.cut(most)
            self._wait(rest)
        return piece

    def add(self, doc_id: object, ids: bytes) -> None:
        """Route one document: whole windows at once, the rest to the size that holds it."""
        rest = Piece(doc_id, len(ids) // 4, 0, ids)
        for start in range(0, rest.length - WINDOW + 1, WINDOW):
            self._emit([rest._replace(start=start, ids=ids[4 * start : 4 * (start + WINDOW)])], WINDOW)
        rest = rest.cut(rest.length // WINDOW * WINDOW)[1]
        if rest.ids:
            self._wait(rest)

    def fill_gaps(self) -> None:
        """Close windows that lack less than half with pieces of the shorter sizes, as far as these reach."""
        while self.waiting[WINDOW] and sum(self.tokens[s] for s in SIZES[1:]) >= WINDOW:
            window = [self._take(WINDOW, WINDOW)]
            gap = WINDOW - window[0].length
            for size in SIZES[1:]:
                while self.waiting[size] and self.waiting[size][0].length <= gap:
                    window.append(self._take(size, gap))
                    gap -= window[-1].length
            if gap:
                window.append(self._take(next(s for s in SIZES[1:] if self.waiting[s]), gap))
            self._emit(window, WINDOW)

    def pack_waiting(self, leave: int = WAITING) -> None:
        """Pack each size with its own pieces until at most ``leave`` tokens wait in it; the last of a sequence is cut."""
        for size in SIZES:
            while self.tokens[size] >= max(size, leave):
                room, sequence = size, []
                while room and self.waiting[size]:
                    sequence.append(self._take(size, room))
                    room -= sequence[-1].length
                if room:  # what was cut off waits in a smaller size
                    for piece in sequence:
                        self._wait(piece)
                    break
                self._emit(sequence, size)

    def finish(self) -> None:
        """Pack everything that is left; only the very last sequence may be short."""
        self.fill_gaps()
        self.pack_waiting(0)
        rest = [piece for size in SIZES for piece in self.waiting[size]]
        left = sum(self.tokens.values())
        while rest:
            size = next((s for s in SIZES if s <= left), SIZES[-1])
            room, sequence = size, []
            while room and rest:
                piece = rest.pop()
                if piece.length > room:
                    piece, more = piece.cut(room)
                    rest.append(more)
                sequence.append(piece)
                room -= piece.length
            left -= size - room
            self._emit(sequence, size)


def pack(docs: DataFrame, definition: str, separator: int = 0) -> DataFrame:
    """Pack every text of ``docs`` (``doc_id``, ``text``) into sequences.

    ``definition`` is the JSON text of a byte-level tokenizer file;
    ``separator`` ends each document.  Returns one row per piece, with its
    ``ids`` as little-endian 32-bit numbers, its place in the document
    (``start``) and in the sequence (``offset``), the sequence's
    ``context_size`` and its ``step_group``.  A null or empty text is a
    separator alone; repeated rows are packed each; an empty table gives an
    empty result.
    """
    schema = arrow_schema(PIECES)
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    end = int(separator).to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _loaded(shared.value)
        packer = Packer(TaskContext.get().partitionId() << 40)

        def packed() -> pa.RecordBatch:
            columns = zip(*packer.out) if packer.out else [[] for _ in schema]
            packer.out = []
            return pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(columns, schema)], schema=schema)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                packer.add(doc_id, bpe.encode(text or "") + end)
                packer.fill_gaps()
                packer.pack_waiting()
            yield packed()
        packer.finish()
        yield packed()

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)

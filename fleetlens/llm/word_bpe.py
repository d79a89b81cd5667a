"""Encoding and decoding with a byte-pair vocabulary in linear time.

The encoder never merges.  An Aho-Corasick automaton finds every vocabulary
token inside a word.  From the left, the longest token is taken that is
compatible with the one before it: two tokens are compatible when merging their
joined text would give exactly these two.  At a dead end the last token gives
way to its next shorter one.  The first complete sequence is what the merges
would give.

Decoding looks every id up in one table of token texts with their offsets.
"""

from __future__ import annotations

import json
from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import regex
import unicodedata
from pyspark.sql import DataFrame

from fleetlens.llm.common import byte_alphabet, map_documents

_END = "Ā"  # marks the end of a word; no byte maps to it
_REMEMBERED = 500_000  # entries of each half of the memory of encoded pieces, per task process
# White space to Python's split(), but not to the vocabulary's own rules.
_ODD_SPACES = "\x1c\x1d\x1e\x1f"


class WordBpe:
    """A vocabulary with word ends, read from a tokenizer file's JSON text.

    The file must lower-case, drop white space and split words by one pattern.
    """

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        model = spec["model"]
        split = spec["pre_tokenizer"]["pretokenizers"][0]
        if model["end_of_word_suffix"] != "</w>" or not split["invert"]:
            raise ValueError("expected a byte-level vocabulary with word ends and a pattern of words")
        self.vocab: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.words = regex.compile(split["pattern"]["Regex"])
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

        alphabet = {ord(c): b for c, b in byte_alphabet().items()}
        self.automaton = ahocorasick.Automaton()
        for token, number in self.vocab.items():
            word_end = token.endswith("</w>")
            key = (token[:-4] if word_end else token).translate(alphabet) + _END * word_end
            self.automaton.add_word(key, (len(key) - 1, number))
        self.automaton.make_automaton()

        self.merged: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        for left, right in model["merges"]:
            pair = (self.vocab[left], self.vocab[right])
            whole = self.vocab[left + right]
            self.merged[pair] = whole
            self.parts.setdefault(whole, pair)
        self.compatible: dict[tuple[int, int], bool] = {}

        names = sorted([*self.vocab.items(), *self.special.items()], key=lambda x: x[1])
        texts = [(name + " ").encode() for name, _ in names]
        self.text = np.frombuffer(b"".join(texts), np.uint8)
        self.offset = np.concatenate([[0], np.cumsum([len(t) for t in texts])])

    def fits(self, left: int, right: int) -> bool:
        """Whether merging the joined text of two tokens keeps them apart.

        Merges run in the order of the ids they make.  The two stay apart
        unless some merge across their border comes before the merges that
        build them; those are undone here from the last one back.
        """
        pair = (left, right)
        known = self.compatible.get(pair)
        if known is None:
            known = True
            built = len(self.vocab)  # merges from this id on have been undone
            while True:
                across = self.merged.get((left, right))
                if across is not None and across < built:
                    known = False
                    break
                # A tie means equal tokens: the left one is merged first.
                if left > right and left in self.parts or right not in self.parts:
                    if left not in self.parts:
                        break
                    built, left = left, self.parts[left][1]
                else:
                    built, right = right + 1, self.parts[right][0]
            if len(self.compatible) > 1_000_000:
                self.compatible.clear()
            self.compatible[pair] = known
        return known

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word, given as lower-case text."""
        key = word.encode().decode("latin-1") + _END
        starts: list[list[tuple[int, int]]] = [[] for _ in key]
        for last, match in self.automaton.iter(key):
            starts[last - match[0]].append(match)
        fitting = self.compatible.get
        ids: list[int] = []
        back: list[tuple[int, int]] = []
        dead = set()
        at, end, before = 0, len(key), None
        choice = len(starts[0])
        while at < end:
            options = starts[at]
            while choice:
                choice -= 1
                longer, number = options[choice]
                following = at + longer + 1
                if following in dead:
                    continue
                if before is None:
                    break
                fits = fitting((before, number))
                if fits or fits is None and self.fits(before, number):
                    break
            else:
                dead.add(at)
                at, choice = back.pop()
                ids.pop()
                before = ids[-1] if ids else None
                continue
            ids.append(number)
            back.append((at, choice))
            at, before = following, number
            if at < end:
                choice = len(starts[at])
        return ids

    def split_words(self, piece: str) -> list[str]:
        """Lower-case words of a text without special tokens."""
        if piece.isascii():
            lowered = piece.lower()
        else:
            # Character by character: lower-casing a whole text would treat a final sigma differently.
            lowered = "".join([c.lower() for c in unicodedata.normalize("NFC", piece)])
        return [lowered] if lowered.isalpha() else self.words.findall(lowered)

    def decode(self, ids: np.ndarray) -> str:
        """Token texts of ``ids`` joined by one space."""
        begin = self.offset[ids]
        length = self.offset[ids + 1] - begin
        end = np.cumsum(length)
        if not len(end):
            return ""
        at = np.arange(end[-1]) + np.repeat(begin - end + length, length)
        return self.text[at[:-1]].tobytes().decode()


class _Pieces(dict):
    """Ids, as the bytes of 32-bit numbers, of the pieces between white space met so far.

    When it is full, its entries move to ``older`` and those used again come
    back from there, so frequent pieces are never encoded anew.
    """

    def __init__(self, bpe: WordBpe) -> None:
        super().__init__()
        self.bpe = bpe
        self.older: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece)
        if ids is None:
            ids = self.encode(piece)
        if len(piece) <= 64:
            if len(self) >= _REMEMBERED:
                self.older = dict(self)
                self.clear()
            self[piece] = ids
        return ids

    def encode(self, piece: str) -> bytes:
        bpe = self.bpe
        if "<" in piece and bpe.specials and bpe.specials.search(piece):
            return b"".join(
                array("i", [bpe.special[part]]).tobytes() if part in bpe.special else self[part]
                for part in bpe.specials.split(piece)
                if part
            )
        words = bpe.split_words(piece)
        if len(words) == 1:
            return array("i", bpe.encode_word(words[0])).tobytes()
        return b"".join(map(self.__getitem__, words))


@lru_cache(maxsize=2)
def _loaded(definition: str) -> _Pieces:
    return _Pieces(WordBpe(definition))


def _encode(text: str | None, pieces: _Pieces) -> np.ndarray:
    text = text or ""
    if any(c in text for c in _ODD_SPACES):
        split = regex.split(r"[^\S\x1c-\x1f]+", text)
    else:
        split = text.split()
    return np.frombuffer(b"".join(map(pieces.__getitem__, split)), np.int32)


def encode(text: str | None, definition: str) -> np.ndarray:
    """Ids of a whole text; null counts as empty."""
    return _encode(text, _loaded(definition))


def encode_and_decode(docs: DataFrame, definition: str) -> DataFrame:
    """Token ids of every text and the text they decode to.

    ``definition`` is the JSON text of the tokenizer file.  Returns
    ``doc_id``, ``ids`` and ``decoded``.  A null text is empty and has no ids;
    repeated rows are encoded each; an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def work(doc_ids: list, texts: list) -> list:
        pieces = _loaded(shared.value)
        ids = [_encode(text, pieces) for text in texts]
        return [doc_ids, ids, [pieces.bpe.decode(x) for x in ids]]

    return map_documents(docs, ["doc_id", "text"], work, "doc_id long, ids array<int>, decoded string")

"""Removal of long strings that occur earlier in the corpus, byte by byte.

This is a suffix array kept sparse.  Every string of ``LENGTH`` bytes has one
anchor: the position in it whose next ``LEADING`` bytes hash lowest.  Equal
strings have the same anchor, so only suffixes at anchors, about one in 35,
have to be sorted.  Sampled splitters deal them out to sorted ranges by the
hash of their leading bytes.  Neighbours in a range are compared; groups at
the edge of a range are settled across the border by an aggregate, and so are
groups larger than a batch.  A place whose whole surroundings occur earlier is
removed at once.  Where surroundings differ, as at the ends of a shared
passage, the strings around the anchor are sorted and compared one by one in
the same way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.common import map_documents, stored

LENGTH = 100
LEADING = 32
_REACH = LENGTH - LEADING + 1  # positions of a string that can be its anchor; at most 128
_SLAB = 1 << 17  # bytes hashed at a time

_random = np.random.default_rng(41)
_BYTE = _random.integers(1, 2**63, 256, dtype=np.uint64)
_A, _B = (np.uint64(x) for x in _random.integers(2**62, 2**63, 2, dtype=np.uint64) | np.uint64(1))


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of two neighbouring parts from their hashes."""
    h = left * _A
    h ^= h >> np.uint64(29)
    h += right
    h *= _B
    h ^= h >> np.uint64(32)
    return h


def _hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``LEADING`` and of ``LENGTH`` bytes."""
    h, width, leading = _BYTE[data], 1, None
    while 2 * width <= LENGTH:
        h = _joined(h[:-width], h[width:])
        width *= 2
        if width == LEADING:
            leading = h
    rest = LENGTH - width
    return leading, _joined(h[: len(h) - rest], h[rest:])


def _anchors(leading: np.ndarray) -> np.ndarray:
    """The anchor of the string at every position; equal hashes go to the leftmost."""
    low = (leading & ~np.uint64(0xFFFFFF)) | np.arange(len(leading), dtype=np.uint64)
    width = 1
    while 2 * width <= _REACH:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    rest = _REACH - width
    low = np.minimum(low[: len(low) - rest], low[rest:])
    return (low & np.uint64(0xFFFFFF)).astype(np.int64)


def _slabs(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Bytes of several texts, or of a part of a long one, with text number and position of each string's start."""
    parts: list[tuple[int, int, bytes]] = []
    size = 0
    for number, text in enumerate(texts):
        for begin in range(0, len(text) - LENGTH + 1, _SLAB):
            part = text[begin : begin + _SLAB + LENGTH - 1]
            parts.append((number, begin, part))
            size += len(part)
            if size >= _SLAB:
                yield _slab(parts)
                parts, size = [], 0
    if parts:
        yield _slab(parts)


def _slab(parts: list[tuple[int, int, bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data = np.frombuffer(b"".join(p for _, _, p in parts), np.uint8)
    length = np.array([len(p) for _, _, p in parts])
    owner = np.repeat([n for n, _, _ in parts], length)
    place = np.arange(len(data)) - np.repeat(np.cumsum(length) - length - [b for _, b, _ in parts], length)
    inside = np.arange(len(data)) + LENGTH <= np.repeat(np.cumsum(length), length)
    owner[~inside] = -1
    return data, owner[: len(data) - LENGTH + 1], place


def _suffixes(doc_ids: list, texts: list) -> list:
    """One row per anchor: hashes of its leading bytes and of its surroundings, document, first string and their number."""
    out: list[tuple] = []
    ids = np.array(doc_ids, np.int64)
    for data, owner, place in _slabs([(t or "").encode() for t in texts]):
        leading, whole = _hashes(data)
        anchor = _anchors(leading)
        new = np.ones(len(owner), bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(owner)) - 1
        real = owner[first] >= 0
        first, last = first[real], last[real]
        count = (last - first).astype(np.uint64)
        around = _joined(whole[first], whole[last]) + count * _A
        out.append((leading[anchor[first]].view(np.int64), around.view(np.int64), ids[owner[first]], place[first] << 7 | (last - first)))
    return [np.concatenate(c) for c in zip(*out)] if out else [[], [], [], []]


def _strings(doc_ids: list, texts: list, places: list) -> list:
    """Hash of every string that belongs to the listed places of a text."""
    out: list[tuple] = []
    encoded = [t.encode() for t in texts]
    for doc_id, text, packed in zip(doc_ids, encoded, places):
        packed = np.array(packed, np.int64)
        for begin, more in zip((packed >> 7).tolist(), (packed & 127).tolist()):
            out.append((doc_id, begin, more + 1, text[begin : begin + more + LENGTH]))
    keys, owner, at = [], [], []
    for i in range(0, len(out), 1000):
        some = out[i : i + 1000]
        data = np.frombuffer(b"".join(x[3] for x in some), np.uint8)
        count = np.array([x[2] for x in some])
        size = count + LENGTH - 1
        within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        keys.append(_hashes(data)[1][np.repeat(np.cumsum(size) - size, count) + within].view(np.int64))
        owner.append(np.repeat([x[0] for x in some], count))
        at.append((np.repeat([x[1] for x in some], count) + within) << 7)
    return [np.concatenate(x) if x else [] for x in (keys, owner, at)]


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Judge sorted rows by their neighbours.

    A row with an equal one before it is settled.  In the outer groups of a
    batch the first row of each surroundings stays open, as others may lie in
    the next batch.
    """
    for batch in batches:
        key, around = (batch.column(i).to_numpy() for i in range(2))
        if not len(key):
            continue
        new_key = np.append(True, key[1:] != key[:-1])
        first = new_key | np.append(True, around[1:] != around[:-1])
        group = np.cumsum(new_key) - 1
        open_ = (group == 0) | (group == group[-1])
        mixed = np.bincount(group, first)[group] > 1
        state = np.where(~first, "repeated", np.where(open_, "open", np.where(mixed, "mixed", "")))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(state)], names=[*batch.schema.names, "state"]).filter(
            pa.array(state != "")
        )


def _judged(rows: DataFrame, name: str) -> DataFrame:
    """Which rows (``key``, ``around``, ``doc_id``, ``place``) repeat an earlier one.

    Returns ``doc_id``, ``place`` and ``state``: "repeated" when the same key
    and surroundings come earlier, "mixed" for the first of its surroundings
    when its key has others too.  All other rows are left out.
    """
    order = ["key", "around", "doc_id", "place"]
    ranges = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    seen = stored(
        ranges.mapInArrow(_compared, "key long, around long, doc_id long, place long, state string"), name
    )
    edge = seen.filter("state = 'open'").drop("state")
    classes = edge.groupBy(F.col("key").alias("_key"), F.col("around").alias("_around")).agg(
        F.min(F.struct("doc_id", "place")).alias("_first")
    )
    several = classes.groupBy(F.col("_key").alias("_mixed")).agg(F.count(F.lit(1)).alias("_classes"))
    settled = (
        edge.join(classes, (F.col("key") == F.col("_key")) & (F.col("around") == F.col("_around")))
        .join(several, F.col("key") == F.col("_mixed"))
        .select(
            "doc_id",
            "place",
            F.when(F.struct("doc_id", "place") > F.col("_first"), "repeated").when(F.col("_classes") > 1, "mixed").alias("state"),
        )
        .filter("state is not null")
    )
    return seen.filter("state != 'open'").select("doc_id", "place", "state").union(settled)


def _cut(text: str | None, places: list | None) -> tuple[bytes, int, int]:
    """The bytes that stay, how many go, and in how many runs."""
    data = (text or "").encode()
    if not places:
        return data, 0, 0
    packed = np.array(places, np.int64)
    begin = packed >> 7
    change = np.bincount(begin, minlength=len(data) + 1) - np.bincount(begin + (packed & 127) + LENGTH, minlength=len(data) + 1)
    gone = np.cumsum(change)[:-1] > 0
    runs = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
    return np.frombuffer(data, np.uint8)[~gone].tobytes(), int(gone.sum()), runs


def without_repeats(docs: DataFrame) -> DataFrame:
    """Remove every byte covered by a ``LENGTH``-byte string that also starts earlier.

    Earlier means in a document with a smaller ``doc_id``, or further left in
    the same one.  Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``
    (removed runs) and ``kept_text`` (the remaining bytes).  Null texts are
    empty; texts under ``LENGTH`` bytes stay whole; doc_ids must be unique.
    An empty table gives an empty result.
    """
    texts = docs.select("doc_id", "text")
    suffixes = map_documents(texts, ["doc_id", "text"], _suffixes, "key long, around long, doc_id long, place long")
    judged = stored(_judged(suffixes, "suffixes"), "judged-suffixes")
    mixed = judged.filter("state = 'mixed'").groupBy(F.col("doc_id").alias("_id")).agg(F.collect_list("place").alias("places"))
    strings = map_documents(
        texts.join(mixed, F.col("doc_id") == F.col("_id")), ["doc_id", "text", "places"], _strings, "key long, doc_id long, place long"
    ).select("key", F.lit(0).cast("long").alias("around"), "doc_id", "place")
    repeated = judged.union(_judged(strings, "strings")).filter("state = 'repeated'")
    gone = stored(repeated.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_list("place").alias("places")), "repeats")

    def cut(doc_ids: list, found: list, places: list) -> list:
        kept = [_cut(t, p) for t, p in zip(found, places)]
        return [doc_ids, [len(k) + n for k, n, _ in kept], [n for _, n, _ in kept], [r for _, _, r in kept], [k for k, _, _ in kept]]

    return map_documents(
        texts.join(gone, F.col("doc_id") == F.col("_id"), "left"),
        ["doc_id", "text", "places"],
        cut,
        "doc_id long, n_bytes long, n_removed long, n_spans long, kept_text binary",
    )

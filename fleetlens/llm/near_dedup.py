"""Near duplicates by one-permutation MinHash.

Each text becomes a set of hashed word shingles.  One hash function serves the
whole signature: the hash range is cut into bins and each bin keeps its
smallest value.  Empty bins borrow from bins chosen by a fixed random walk
(optimal densification), so short texts keep comparable signatures.  Bands of
bins are bucket keys.

Texts with equal sets are one class from the start.  In every bucket the
smallest member is linked to the others, a star instead of all pairs, and each
link is confirmed on the full sets.  Members that the star left in different
components are then compared with one another where they share rare shingles,
so no link that a bucket holds is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.common import drop_rejected, keep_ids, map_documents, stored
from fleetlens.operators import connected_components

BINS = 128
BAND = 4  # bins per band: a pair of similarity 0.8 shares a bucket but for one case in ten million
_STEPS = 64
_REMEMBERED = 400_000
_PART = 500

_random = np.random.default_rng(20240229)
_MIX = _random.integers(2**62, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
# Where an empty bin looks for a value, step by step; the last steps visit every bin.
_WALK = np.concatenate(
    [_random.integers(0, BINS, (_STEPS, BINS)), (np.arange(BINS)[:, None] + np.arange(BINS)[None, :]) % BINS]
)
_STARTS = np.arange(BINS, dtype=np.uint64) << np.uint64(64 - BINS.bit_length() + 1)


class _WordHashes(dict):
    """64-bit hashes of the words met so far, up to a limit."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(word) <= 64:
            if len(self) >= _REMEMBERED:
                self.clear()
            self[word] = value
        return value


_hashes = _WordHashes()


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(33))) * _MIX[-1]
    return h ^ (h >> np.uint64(29))


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words of ``text``.

    Only A-Z are lower-cased and only ASCII white space separates words.  A
    text with fewer words is one shingle; one without words has none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))
    width = min(size, len(h))
    runs = np.zeros(len(h) - width + 1, np.uint64)
    for i in range(width):
        runs = _mixed(runs + h[i : i + len(runs)] * _MIX[i % 62])
    return np.unique(runs)


def signature(values: np.ndarray) -> np.ndarray:
    """Smallest value of every bin; empty bins take that of the first filled bin on their walk."""
    first = np.searchsorted(values, _STARTS)
    filled = np.diff(np.append(first, len(values))) > 0
    smallest = values[np.minimum(first, len(values) - 1)]
    if not filled.all():
        empty = np.flatnonzero(~filled)
        source = _WALK[:, empty]
        smallest[empty] = smallest[source[filled[source].argmax(axis=0), np.arange(len(empty))]]
    return smallest


def bands(values: np.ndarray) -> np.ndarray:
    """One bucket key per band of the signature of a set."""
    rows = signature(values).reshape(-1, BAND)
    keys = np.arange(len(rows), dtype=np.uint64)
    for i in range(BAND):
        keys = _mixed(keys * _MIX[i] + rows[:, i])
    return keys.view(np.int64)


def _signed(doc_ids: list, texts: list, size: int) -> list:
    sets = [shingles(text, size) for text in texts]
    return [
        doc_ids,
        [len(s) for s in sets],
        [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets],
        [bands(s) if len(s) else [] for s in sets],
    ]


def confirmed(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs (``a``, ``b``) whose full sets overlap by ``percent`` of their union at least.

    The members ``b`` of a centre ``a`` are dealt out in parts of about
    ``_PART`` texts, each with one copy of the centre's text ahead of it.
    """
    parts = pairs.groupBy(F.col("a").alias("_a")).agg(F.ceil(F.count(F.lit(1)) / _PART).alias("_parts"))
    dealt = pairs.join(parts, F.col("a") == F.col("_a")).select(
        "a", "b", F.pmod(F.xxhash64("b"), F.col("_parts")).alias("part")
    )
    members = dealt.join(texts, F.col("b") == F.col("doc_id")).select("a", "part", "b", "text")
    centres = (
        dealt.select("a", "part").distinct().join(texts, F.col("a") == F.col("doc_id"))
        .select("a", "part", F.lit(None).cast("long").alias("b"), "text")
    )
    together = centres.union(members).repartition("a", "part").sortWithinPartitions("a", "part", F.col("b").asc_nulls_first())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = None
        for batch in batches:
            kept = []
            for b, text in zip(batch.column(2).to_pylist(), batch.column(3)):
                values = shingles(text.as_py(), size)
                if b is None:
                    own = values
                    kept.append(False)
                else:
                    either = len(np.union1d(own, values))
                    kept.append(100 * (len(own) + len(values) - either) >= percent * either)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2)], names=["a", "b"]).filter(pa.array(kept, pa.bool_()))

    return together.mapInArrow(run, "a long, b long")


def rare_shingle_pairs(sets: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Every pair of ``sets`` (``id``, ``n``, ``label``) of different labels that may be similar enough.

    Shingles are ranked from rare to common.  Similar sets share one of their
    first few shingles, and so early in both that enough of each is left to
    make up the overlap; other pairs never leave the join.
    """
    owned = map_documents(
        texts.join(sets, F.col("doc_id") == F.col("id"), "left_semi"),
        ["doc_id", "text"],
        lambda ids, found: [ids, [shingles(text, size).view(np.int64) for text in found]],
        "id long, shingles array<long>",
    )
    single = stored(owned.select("id", F.explode("shingles").alias("shingle")), "bucket-shingles")
    common = single.groupBy(F.col("shingle").alias("_shingle")).agg(F.count(F.lit(1)).alias("holders"))
    rank = F.row_number().over(Window.partitionBy("id").orderBy("holders", "shingle"))
    first = (
        single.join(common, F.col("shingle") == F.col("_shingle"))
        .select("id", "shingle", "holders", rank.alias("place"))
        .join(sets, "id")
        .filter((F.col("holders") > 1) & (100 * (F.col("place") - 1) <= (100 - percent) * F.col("n")))
        .select("shingle", "id", "label", "n", (F.col("n") - F.col("place") + 1).alias("left"))
    )
    first = stored(first, "rare-shingles")
    other = first.toDF("shingle", "id_b", "label_b", "n_b", "left_b")
    enough = (100 + percent) * F.least("left", "left_b") >= percent * (F.col("n") + F.col("n_b"))
    return (
        first.join(other, "shingle")
        .filter((F.col("label") < F.col("label_b")) & enough)
        .select(F.col("id").alias("a"), F.col("id_b").alias("b"))
        .distinct()
    )


def near_copies(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The group of near duplicates of every document (``doc_id``, ``text``).

    Documents are linked when their sets of ``size``-word shingles overlap by
    at least ``percent`` of their union; groups follow links to any depth.
    Returns ``doc_id``, ``n_shingles`` (size of the set), ``component_id``
    (smallest doc_id of the group) and ``kept`` (whether it is the document's
    own).  Texts without words, null ones included, are linked with nothing.
    Rows that repeat a doc_id with equal text are one document.  Rows without
    a doc_id join no links.  An empty table gives an empty result.
    """
    signed = stored(
        map_documents(
            docs,
            ["doc_id", "text"],
            lambda ids, texts: _signed(ids, texts, size),
            "doc_id long, n_shingles long, set_key binary, bands array<long>",
        ),
        "signatures",
    )
    sets = stored(
        signed.filter("n_shingles > 0 and doc_id is not null")
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands")),
        "shingle-sets",
    )
    members = sets.select(F.explode("bands").alias("bucket"), F.col("first_id").alias("id"), "n")
    buckets = members.groupBy("bucket").agg(F.min(F.struct("id", "n")).alias("centre"), F.count(F.lit(1)).alias("size"))
    crowded = stored(
        members.join(buckets.filter("size > 1"), "bucket").select("bucket", "id", "n", "centre"), "buckets"
    )

    def alike_in_size(a: str, b: str) -> Column:
        return 100 * F.least(a, b) >= percent * F.greatest(a, b)

    # Each document is first compared with one centre only: the one it shares most buckets with.
    stars = (
        crowded.filter((F.col("id") != F.col("centre.id")) & alike_in_size("n", "centre.n"))
        .groupBy(F.col("centre.id").alias("a"), F.col("id").alias("b"))
        .agg(F.count(F.lit(1)).alias("shared"))
    )
    best = stars.groupBy("b").agg(F.max(F.struct("shared", "a")).alias("best")).select(F.col("best.a").alias("a"), "b")
    texts = stored(keep_ids(docs.select("doc_id", "text"), crowded.select(F.col("id").alias("doc_id"))), "bucket-texts")
    links = stored(confirmed(best, texts, size, percent), "links")
    vertices = crowded.select(F.col("id").alias("v")).distinct()
    groups = connected_components(vertices, links.toDF("src", "dst")).checkpoint()

    # Buckets whose members are still apart may hold links between two of the others.
    placed = crowded.join(groups, F.col("id") == F.col("v")).select("bucket", "id", "n", "label")
    mixed = placed.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high")).filter("low < high")
    apart = placed.join(mixed.select("bucket"), "bucket").select("id", "n", "label").distinct()
    rest = rare_shingle_pairs(apart, texts, size, percent)
    links = links.union(confirmed(rest, texts, size, percent))
    groups = connected_components(vertices, links.toDF("src", "dst"))

    labels = sets.join(groups, F.col("first_id") == F.col("v"), "left").select(
        F.col("set_key").alias("_set_key"), F.coalesce("label", "first_id").alias("label")
    )
    return (
        signed.join(labels, F.col("set_key") == F.col("_set_key"), "left")
        .select("doc_id", "n_shingles", F.coalesce("label", "doc_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))
    )


def drop_near_copies(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with the smallest doc_id of every group of near duplicates only; rows without a doc_id stay."""
    return drop_rejected(docs, near_copies(docs, size, percent))

"""Exact duplicates, found in an extendible-hash index kept on shared files.

Every text, with runs of white space made one space, gets a 64-bit hash.  The
directory sends a hash to a bucket by its leading bits: a bucket with more
texts than its capacity is split by one more bit, and the directory doubles
whenever a bucket needs more bits than it has.  Tasks own ranges of the keys of
a bucket.  There, equal texts become one entry; texts that only share a hash
are chained as separate entries, told apart by comparing their bytes.

Everything is a built-in DataFrame operation.  Equal texts are combined where
they are read, so a text that fills a third of the table crosses the network
once per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.common import drop_rejected, stored

BUCKET_CAPACITY = 1_000_000
#: Each slot's keys are dealt to 2**OWNER_BITS tasks, by the bits that follow the slot's own.
OWNER_BITS = 4

# A run of white space other than one plain space.
_LONG_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def normalised(text: str) -> Column:
    """``text`` with every run of ASCII white space as one space; null as the empty text."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), _LONG_SPACE, " ")


def _slot(depth: int) -> Column:
    """Leading ``depth`` bits of the column ``hash``."""
    return F.shiftrightunsigned("hash", 64 - depth) if depth else F.lit(0).cast("long")


def directory(entries_per_slot: dict[int, int], capacity: int, max_depth: int) -> tuple[int, list[int]]:
    """Global depth and the bucket number of every directory slot.

    ``entries_per_slot`` counts index entries by the first ``max_depth`` bits
    of their hash.  Buckets over ``capacity`` split until they fit or reach
    ``max_depth`` bits.
    """
    buckets: list[tuple[int, int]] = []  # (number of bits, their value)
    pending = [(0, 0)]
    while pending:
        bits, value = pending.pop()
        width = max_depth - bits
        held = sum(entries_per_slot.get(s, 0) for s in range(value << width, (value + 1) << width))
        if held > capacity and bits < max_depth:
            pending += [(bits + 1, 2 * value + 1), (bits + 1, 2 * value)]
        else:
            buckets.append((bits, value))
    depth = max(bits for bits, _ in buckets)
    slots = [0] * 2**depth
    for number, (bits, value) in enumerate(buckets):
        width = depth - bits
        for s in range(value << width, (value + 1) << width):
            slots[s] = number
    return depth, slots


def _hashed(docs: DataFrame) -> DataFrame:
    texts = docs.select("doc_id", normalised("text").alias("norm"))
    return texts.withColumn("hash", F.xxhash64("norm"))


def bucket_directory(hashes: DataFrame, capacity: int = BUCKET_CAPACITY) -> DataFrame:
    """The directory for the distinct values of ``hash``: one row per slot with its ``bucket``; ``depth`` bits name a slot.

    Texts are counted by four more bits than evenly filled buckets would
    need.  So the counts that reach the driver, and the directory, have at
    most 32 rows per bucket's worth of texts.
    """
    distinct = stored(hashes.select("hash").distinct(), "text-hashes")
    most = (distinct.count() // capacity).bit_length() + 4
    slots = distinct.groupBy(_slot(most).alias("slot")).agg(F.count("*").alias("n"))
    depth, buckets = directory({r["slot"]: r["n"] for r in slots.collect()}, capacity, most)
    rows = [(depth, slot, bucket) for slot, bucket in enumerate(buckets)]
    return hashes.sparkSession.createDataFrame(rows, "depth int, slot long, bucket int")


def _depth(places: DataFrame) -> int:
    return places.first()["depth"]


def _in_buckets(rows: DataFrame, places: DataFrame) -> DataFrame:
    """``rows`` with the ``bucket`` that the directory names for their ``hash``."""
    return rows.withColumn("slot", _slot(_depth(places))).join(places.select("slot", "bucket"), "slot").drop("slot")


def build_index(docs: DataFrame, places: DataFrame) -> DataFrame:
    """The index of ``docs`` (``doc_id``, ``text``) under the directory ``places``: one row per distinct text.

    Columns: ``bucket``, ``hash``, ``text_sha256``, ``keep_id`` (smallest
    doc_id with that text) and ``group_size``.  The table lies in one folder
    per bucket, so a later lookup reads only the buckets it needs.
    """
    entries = (
        _in_buckets(_hashed(docs), places)
        .groupBy("bucket", "hash", "norm")
        .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("bucket", "hash", F.sha2("norm", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    owned = entries.repartition(_slot(_depth(places) + OWNER_BITS))
    return stored(owned, "text-index", partition_by=["bucket"])


def exact_copies(docs: DataFrame, capacity: int = BUCKET_CAPACITY) -> DataFrame:
    """For every row of ``docs`` the document that stays for its text.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``.  Null and empty texts are equal.  Rows that repeat a
    doc_id get one verdict each, the same for equal texts.  Rows without a
    doc_id count in ``group_size`` but never stand for a text.  Other columns
    are ignored; an empty table gives an empty result.
    """
    rows = stored(_hashed(docs).select("doc_id", "hash", F.sha2("norm", 256).alias("text_sha256")), "text-keys")
    places = bucket_directory(rows, capacity)
    index = build_index(docs, places)
    return _in_buckets(rows, places).join(index, ["bucket", "hash", "text_sha256"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(False)).alias("kept"),
        "text_sha256",
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents whose text a smaller doc_id already has; rows without a doc_id stay."""
    return drop_rejected(docs, exact_copies(docs))

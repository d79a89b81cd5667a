"""Importance resampling: draw the documents that look most like a target corpus.

Runs of words are hashed into buckets.  A bucket gains when it is more common
in the target than among the documents; a document's weight is the mean gain
of its runs.  The draw adds Gumbel noise from a hash of the document's id to
the weight and takes the highest sums, which samples without replacement in
proportion to the weights and gives the same draw on every run.

Texts are worked on as whole Arrow columns: lower-casing, splitting and
flattening give one long column of words, and dictionary encoding turns them
into numbers.  Runs of several words are pairs of a shorter run's number and
the number of the word after it, so each distinct run is hashed once.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.common import stored

_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_COUNTS = pa.schema([("bucket", pa.int32()), ("n", pa.int64())])
_WEIGHTS = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_features", pa.int64()), ("weight", pa.int64()), ("score", pa.int64())])


def word_runs(texts: pa.Array, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """All runs of 1, 2, ... ``longest`` words of every text.

    For each length: the text of every run in ascending order, the number of
    the run, and the CRC-32 of every number's words joined by one space.
    """
    split = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), _BETWEEN)
    words, owner = pc.list_flatten(split), pc.list_parent_indices(split)
    real = pc.not_equal(words, "")
    coded = words.filter(real).dictionary_encode()
    owner = owner.filter(real).to_numpy()
    word = coded.indices.to_numpy()
    spelled = coded.dictionary.cast(pa.binary()).to_pylist()
    run, hashes = word, np.array([zlib.crc32(w) for w in spelled], np.int64)
    yield owner, run, hashes
    for length in range(2, longest + 1):
        inside = owner[: len(owner) - length + 1] == owner[length - 1 :]
        pairs = run[: len(inside)].astype(np.int64) * len(spelled) + word[length - 1 :]
        distinct, found = np.unique(pairs, return_inverse=True)
        longer = [zlib.crc32(b" " + spelled[p % len(spelled)], int(hashes[p // len(spelled)])) for p in distinct.tolist()]
        run, hashes = found, np.array(longer, np.int64)
        yield owner[: len(inside)][inside], run[inside], hashes


def bucket_counts(rows: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """Runs of words per hash bucket over all texts of ``rows``; each task sends one count per bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, found, hashes in word_runs(batch.column(0), longest):
                np.add.at(counts, hashes % buckets, np.bincount(found, minlength=len(hashes)))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(counts[used])], schema=_COUNTS)

    counts = np.zeros(buckets, np.int64)
    for bucket, n in rows.select("text").mapInArrow(run, "bucket int, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of each bucket's share in the target over its share in the source, rounded down."""
    buckets, of_source, of_target = len(source), float(source.sum()), float(target.sum())
    return np.array(
        [
            math.floor(1000 * math.log((t + 1.0) * (of_source + buckets) / ((s + 1.0) * (of_target + buckets))))
            for s, t in zip(source.tolist(), target.tolist())
        ],
        np.int64,
    )


def _noise(seed: int, doc_id: int | None) -> int:
    drawn = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32)))


def weighted(docs: DataFrame, gain: np.ndarray, longest: int, seed: int) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight`` and ``score`` of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, sizes = np.zeros(batch.num_rows, np.int64), []
            for owner, found, hashes in word_runs(batch.column(1), longest):
                sizes.append(np.bincount(owner, minlength=batch.num_rows))
                if len(owner):
                    values = pa.array(gain[hashes % len(gain)]).take(pa.array(found)).to_numpy()
                    first = np.flatnonzero(np.diff(owner, prepend=-1))
                    totals[owner[first]] += np.add.reduceat(values, first)
            features = sum(sizes)
            weight = totals // np.maximum(features, 1)
            noise = [_noise(seed, i) for i in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), *map(pa.array, (sizes[0], features, weight, weight + np.array(noise, np.int64)))],
                schema=_WEIGHTS,
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_words long, n_features long, weight long, score long")


def target_sample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    longest: int = 2,
    buckets: int = 10_000,
    seed: int = 2024,
    least_words: int = 20,
) -> DataFrame:
    """Rank the ``percent`` % of ``docs`` (``doc_id``, ``text``) drawn for looking like ``target`` (``text``).

    Features are all runs of 1 to ``longest`` words.  Documents of fewer than
    ``least_words`` words are weighed but never drawn.  Returns ``doc_id``,
    ``n_features``, ``weight``, ``score`` and ``rank`` (1 for the highest
    score, ties to the smaller doc_id, null if not drawn) for every row.  Null
    and empty texts have no features and weight 0; repeated rows are drawn as
    rows of their own.  Other columns are ignored; an empty table gives an
    empty result.

    Scores lie within a few ten thousand whole numbers, so ranks come from one
    count per score and the order within each score; rows are never sorted in
    one task.
    """
    gain = gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    rows = stored(weighted(docs, gain, longest, seed), "target-scores").withColumn("_able", F.col("n_words") >= least_words)
    counts = rows.filter("_able").groupBy(F.col("score").alias("_score")).agg(F.count("*").alias("_n"))
    above = Window.orderBy(F.desc("_score")).rowsBetween(Window.unboundedPreceding, -1)
    ahead = counts.select("_score", F.coalesce(F.sum("_n").over(above), F.lit(0)).alias("_ahead"))
    drawn = rows.agg(F.floor(F.count_if("_able") * percent / 100)).scalar()
    place = F.col("_ahead") + F.row_number().over(Window.partitionBy("_able", "score").orderBy("doc_id"))
    return (
        rows.join(ahead, F.col("_able") & (F.col("score") == F.col("_score")), "left")
        .withColumn("_place", place)
        .select("doc_id", "n_features", "weight", "score", F.when(F.col("_place") <= drawn, F.col("_place")).cast("long").alias("rank"))
    )

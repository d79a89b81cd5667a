"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions of ``path`` that ``df`` has rows for."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def run_to_completion(writer, checkpoint: str):
    """Start a ``DataStreamWriter`` that processes every file available now, then stops.

    Progress is kept in ``checkpoint``; running again later picks up only
    files that arrived since, so nothing is lost or processed twice.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def per_batch(apply: Callable[[DataFrame], None]) -> Callable[[DataFrame, int], None]:
    """Wrap a micro-batch handler so the batch is read from its files once.

    The batch is persisted (memory, spilling to disk) while ``apply`` uses it
    several times and released afterwards; a lost block is recomputed from
    the batch's input files.
    """

    def run(batch: DataFrame, _batch_id: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            apply(batch)
        finally:
            batch.unpersist()

    return run

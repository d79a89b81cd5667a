"""Current-vehicle table maintained from registry rows arriving as files.

Each micro-batch adds its own partition with the last row of every vehicle it
holds; a reader takes the row with the largest ``row_no`` per ``car_id``.
Every so often a batch's partition holds the whole merged table instead, and
readers start from the newest of these.  A batch never replaces rows of
another one, so a crash at any point loses nothing: Spark repeats the batch,
which writes the same partition again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.operators import keep_last
from fleetlens.schemas import FLEET_REGISTRY
from fleetlens.session import require_checkpoint_dir
from fleetlens.streaming.common import overwrite_partitions, run_to_completion

_PARTITIONS = [T.StructField("merged", T.BooleanType()), T.StructField("batch", T.LongType())]


def _current(spark: SparkSession, table: str, before: int | None = None) -> DataFrame:
    """The last row of every vehicle, from the batches ahead of ``before`` (default: all)."""
    stored = spark.read.schema(T.StructType(FLEET_REGISTRY.fields + _PARTITIONS)).parquet(table)
    if before is not None:
        stored = stored.filter(F.col("batch") < before)
    newest = stored.filter("merged").agg(F.coalesce(F.max("batch"), F.lit(0))).scalar()
    return keep_last(stored.filter(F.col("batch") >= newest), "car_id", "row_no").drop("merged", "batch")


def store_batch(batch: DataFrame, number: int, table: str, merge_every: int) -> None:
    """Add batch ``number`` of registry rows to the table; every ``merge_every``-th one holds the whole table."""
    rows = keep_last(batch, "car_id", "row_no")
    merged = number % merge_every == merge_every - 1 and number > 0
    if merged:
        rows = keep_last(_current(batch.sparkSession, table, number).unionByName(rows), "car_id", "row_no")
    rows = rows.withColumns({"merged": F.lit(merged), "batch": F.lit(number).cast("long")})
    overwrite_partitions(rows, table, ["merged", "batch"])


def start_current_vehicles(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    merge_every: int = 100,
    max_files_per_trigger: int | None = None,
):
    """Process every registry file under ``source`` that is not yet in ``table``.

    A smaller ``merge_every`` makes reading cheaper and writing dearer; it
    must stay the same for the life of the table, and so must ``checkpoint``.
    Partitions older than the newest merged one are no longer read and may be
    removed.  Returns the finished streaming query; call again when new files
    arrive.
    """
    require_checkpoint_dir(spark)
    reader = spark.readStream.schema(FLEET_REGISTRY)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = reader.parquet(source).writeStream.foreachBatch(
        lambda batch, number: store_batch(batch, number, table, merge_every)
    )
    return run_to_completion(writer, checkpoint)


def read_current_vehicles(spark: SparkSession, table: str) -> DataFrame:
    """The current-vehicle table (one row per vehicle id)."""
    return _current(spark, table)

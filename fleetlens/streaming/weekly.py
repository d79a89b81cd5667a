"""Week-over-week comparison kept current while export files keep arriving.

Each weekly export file is read whole within one micro-batch.  Its lines are
stored as read, per (week, file), with dynamic partition overwrite, which
makes a replayed batch harmless; the first and last line stay, since a week is
there even if its file holds nothing else.  A file changes the comparison of its own week and of the week
after, so those weeks are recomputed from the stored lines (partition-pruned
to the weeks involved) and replace their rows in the output; files that
arrive late simply touch older weeks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.plans.weekly import EXPORT_META, movement_history
from fleetlens.rules import WEEKLY_REPORT_COLUMNS
from fleetlens.schemas import WEEKLY_UNITS
from fleetlens.session import require_checkpoint_dir
from fleetlens.streaming.common import overwrite_partitions, path_exists, per_batch, run_to_completion

LINES_SCHEMA = T.StructType(
    [f for f in WEEKLY_UNITS.fields if f.name not in ("week_start", "source_file")]
    + [T.StructField("week_start", T.DateType()), T.StructField("source_file", T.StringType())]
)

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("company", T.StringType()),
        T.StructField("rp_code", T.StringType()),
        T.StructField("biz_no", T.StringType()),
        T.StructField("curr_units", T.LongType()),
        T.StructField("prev_units", T.LongType()),
        T.StructField("installs", T.LongType()),
        T.StructField("removals", T.LongType()),
        T.StructField("week_start", T.DateType()),
    ]
)


def apply_export_files(batch: DataFrame, lines_path: str, output_path: str) -> None:
    """Store the batch's lines and replace the comparison of every week they affect."""
    spark = batch.sparkSession
    overwrite_partitions(batch.select(*[f.name for f in LINES_SCHEMA.fields]), lines_path, ["week_start", "source_file"])
    weeks = batch.select("week_start").distinct()
    affected = weeks.unionByName(weeks.select(F.date_add("week_start", 7).alias("week_start"))).distinct()
    needed = affected.unionByName(affected.select(F.date_sub("week_start", 7).alias("week_start"))).distinct()
    lines = spark.read.schema(LINES_SCHEMA).parquet(lines_path).join(needed, "week_start", "left_semi")
    history = movement_history(lines.select(*EXPORT_META, *WEEKLY_REPORT_COLUMNS)).join(affected, "week_start", "left_semi")
    overwrite_partitions(history.select(*[f.name for f in HISTORY_SCHEMA.fields]), output_path, ["week_start"])


def start_weekly_stream(
    spark: SparkSession,
    source: str,
    lines_path: str,
    output_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
):
    """Process every export file under ``source`` not yet seen; returns the finished query."""
    require_checkpoint_dir(spark)
    reader = spark.readStream.schema(WEEKLY_UNITS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = reader.parquet(source).writeStream.foreachBatch(
        per_batch(lambda df: apply_export_files(df, lines_path, output_path))
    )
    return run_to_completion(writer, checkpoint)


def read_weekly_history(spark: SparkSession, output_path: str) -> DataFrame:
    """The maintained week-over-week comparison, in report column order (empty before any pair of weeks)."""
    if path_exists(spark, output_path):
        df = spark.read.schema(HISTORY_SCHEMA).parquet(output_path)
    else:
        df = spark.createDataFrame([], HISTORY_SCHEMA)
    return df.select("week_start", *[f.name for f in HISTORY_SCHEMA.fields if f.name != "week_start"])

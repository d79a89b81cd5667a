"""Segment ledgers kept current while registry rows arrive as files.

Every arriving registry row is one lifecycle row (a repeated ``car_id`` is a
further row, not a replacement).  A streaming aggregation keeps installs and
removals per (segment, month) in the state store, which makes the counts
exactly-once across restarts.  Each micro-batch emits all totals (segments
times calendar months, however many rows arrived) and rewrites the stored
ledgers from them alone.  Nothing stored is read back, so a batch repeated
after a crash gives the same ledgers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fleetlens.plans.ledger import ledger_from_flows, monthly_flows
from fleetlens.plans.lifecycle import DEFAULT_AS_OF, vehicle_lifecycle
from fleetlens.rules import SEGMENT_ALL
from fleetlens.schemas import FLEET_REGISTRY
from fleetlens.session import require_checkpoint_dir
from fleetlens.sources.stored import write_ledger
from fleetlens.streaming.common import per_batch, run_to_completion

SEGMENTS = (SEGMENT_ALL, "external", "internal", "temporary")


def store_ledgers(flows: DataFrame, ledger_path: str) -> None:
    """Replace every segment's ledger with the one that the totals ``flows`` give."""
    write_ledger(ledger_from_flows(flows, SEGMENTS), ledger_path)


def start_ledger_stream(
    spark: SparkSession,
    source: str,
    ledger_path: str,
    checkpoint: str,
    as_of: dt.date = DEFAULT_AS_OF,
    max_files_per_trigger: int | None = None,
):
    """Process every registry file under ``source`` not yet counted; returns the finished query."""
    require_checkpoint_dir(spark)
    reader = spark.readStream.schema(FLEET_REGISTRY)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    flows = monthly_flows(vehicle_lifecycle(reader.parquet(source), as_of))
    writer = (
        flows.select("segment", "month", "install_rows", "installs", "removals")
        .writeStream.outputMode("complete")
        .foreachBatch(per_batch(lambda df: store_ledgers(df, ledger_path)))
    )
    return run_to_completion(writer, checkpoint)

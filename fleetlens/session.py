"""Session settings and the shared storage folder.

Stored results (churn list, ledgers, current-vehicle table) and lineage
checkpoints go under the folder the cluster names in ``spark.checkpoint.dir``,
which must be shared storage reachable by every executor.  When it is unset,
the session's table location (``spark.sql.warehouse.dir``) is used instead;
the library never picks a temporary folder on its own.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

# Settings the reports are tuned for.  AQE re-plans joins at run time: it turns
# a sort-merge join into a broadcast only when the measured side is under the
# broadcast threshold, splits skewed join partitions (hot customers, null
# plates) and coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
}


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's checkpoint folder.

    Taken from the SparkContext or ``spark.checkpoint.dir``.  Only when
    neither is set, a folder under the session's table location
    (``spark.sql.warehouse.dir``, shared storage on a cluster) is used.
    """
    jsc_dir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jsc_dir.isDefined():
        return jsc_dir.get()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        configured = f"{warehouse.rstrip('/')}/_fleetlens_checkpoints" if warehouse else None
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext._jsc.sc().getCheckpointDir().get()
    return None


def require_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; raises when none is set."""
    found = checkpoint_dir(spark)
    if not found:
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder (HDFS, object store) before "
            "running jobs that checkpoint or store results"
        )
    return found


def store_root(spark: SparkSession, store: str | None = None) -> str:
    """Folder for stored results: ``store`` if given, else under the checkpoint folder."""
    if store:
        return store.rstrip("/")
    return require_checkpoint_dir(spark).rstrip("/") + "/fleetlens-store"


def dataset_store(spark: SparkSession, source_path: str, store: str | None = None) -> str:
    """Per-dataset folder under :func:`store_root`, keyed by the input path.

    Runs over different inputs never overwrite each other's stored results.
    """
    key = hashlib.sha1(source_path.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{store_root(spark, store)}/{key}"

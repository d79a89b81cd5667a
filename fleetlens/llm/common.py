"""Helpers shared by the corpus operators: stored intermediates, per-document tasks, word rules."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetlens.session import require_checkpoint_dir

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to a new folder of the shared checkpoint folder and read it back.

    Cuts the lineage and computes an expensive scan once for several uses.
    The files survive the loss of any executor.  Shuffle files that only this
    write needed are freed with it.
    """
    spark = df.sparkSession
    path = f"{require_checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"
    before = spark.conf.get(_FREE_SHUFFLES, None)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path, partitionBy=list(partition_by) or None)
    finally:
        spark.conf.unset(_FREE_SHUFFLES) if before is None else spark.conf.set(_FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def corpus_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Table ``name`` (documents, labels, ...) under ``path``."""
    return spark.read.parquet(f"{path.rstrip('/')}/{name}.parquet")


def map_documents(
    docs: DataFrame,
    columns: Sequence[str],
    work: Callable[..., Sequence[Sequence]],
    schema: str,
) -> DataFrame:
    """Run ``work`` on the listed columns of every Arrow batch of ``docs``.

    ``work`` gets one Python list per column and returns one sequence per
    column of ``schema``.  Only the listed columns leave the JVM.
    """
    picked = docs.select(*columns)
    out_schema = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                out = work(*[batch.column(i).to_pylist() for i in range(batch.num_columns)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(v, type=f.type) for v, f in zip(out, out_schema)], schema=out_schema
                )

    return picked.mapInArrow(run, schema)


def arrow_schema(schema: str) -> pa.Schema:
    """The Arrow schema of a schema given as DDL text."""
    return to_arrow_schema(StructType.fromDDL(schema))


def keep_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose ``doc_id`` is in ``ids`` (one column ``doc_id``), all columns unchanged."""
    wanted = ids.select(F.col("doc_id").alias("_keep_id"))
    return docs.join(wanted, docs["doc_id"] == wanted["_keep_id"], "left_semi")


def drop_rejected(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """``docs`` without the documents that ``verdicts`` (``doc_id``, ``kept``) rejects, all columns unchanged.

    A doc_id with several verdicts goes only if all of them reject it.  Rows
    without a doc_id cannot be matched to a verdict and stay.
    """
    rejected = verdicts.groupBy(F.col("doc_id").alias("_rejected_id")).agg(F.bool_or("kept").alias("_kept")).filter("not _kept")
    return docs.join(rejected, docs["doc_id"] == rejected["_rejected_id"], "left_anti")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Text of the tokenizer file ``name`` in ``folder`` (default: the folder in ``TOKENIZER_DIR``)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def byte_alphabet() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte, as character -> byte.

    Printable Latin-1 bytes stand for themselves; the others take the code
    points from 256 on, in byte order.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}

"""From raw documents to packed training sequences.

Each stage takes the session, the documents that its predecessor kept and the
folder of the input tables.  ``run`` writes every stage's result to the shared
checkpoint folder and reads it again for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.llm.common import corpus_table, stored, tokenizer_file
from fleetlens.llm.exact_dedup import drop_exact_copies
from fleetlens.llm.near_dedup import drop_near_copies
from fleetlens.llm.packing import pack
from fleetlens.llm.private_data import sanitised
from fleetlens.llm.quality_classifier import drop_bad


def quality(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return drop_bad(docs, corpus_table(spark, path, "labels"))


def exact_copies(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_exact_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_copies(docs)


def private_data(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Replace personal data and the words that reveal it."""
    return sanitised(docs)


def packing(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Pack the documents into training sequences; one row per piece, with its token ids."""
    return pack(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality", quality),
    ("exact_copies", exact_copies),
    ("near_copies", near_copies),
    ("private_data", private_data),
    ("packing", packing),
]


def run(spark: SparkSession, path: str) -> DataFrame:
    """Apply all stages to the table ``documents`` under ``path``."""
    docs = corpus_table(spark, path, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, path), f"stage-{name}")
    return docs

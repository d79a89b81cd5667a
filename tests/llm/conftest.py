from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, SparkSession

#: Column names that the operators use inside; documents may carry them too.
CLASHING = ("hash", "key", "places", "_id", "label", "n", "id", "v", "_spans", "bucket", "norm", "_keep_id", "score", "state")


@pytest.fixture()
def documents(spark: SparkSession):
    """Builds a documents table from (doc_id, text) rows, with columns whose names clash."""

    def build(rows: list[tuple]) -> DataFrame:
        full = [(i, t, "en", "s", len(t or ""), *["x"] * len(CLASHING)) for i, t in rows]
        names = ", ".join(f"{c} string" for c in CLASHING)
        return spark.createDataFrame(full, f"doc_id long, text string, lang string, source string, n_chars long, {names}")

    return build


#: Made up for the tests: nulls, empty and very long texts, repeated rows, odd white space and characters.
ODD = [
    (1, None), (2, ""), (3, " \t\n"), (4, "one"), (5, "one two"), (6, "one\ttwo"), (6, "one\ttwo"),
    (7, "a" * 300_000), (8, "Ünï çødé ΣΑΣ \x1c 漢字 é \U0001f600 it's <|endoftext|> end"), (9, "word " * 30_000),
    (10, "b  c \n d e <|startoftext|>x"),
]

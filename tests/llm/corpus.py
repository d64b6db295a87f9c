"""Synthetic documents for testing the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Intermediate and output column names used by the operators, which may collide with input columns.
CONFLICTING_COLUMN_NAMES = (
    "key row salt _lane size target copies cut draw document fingerprint root place removed kept counts limits ids "
    "length start slot spans blob_id holder versions node depth shard block rank is_first"
).split()


def generate_text(rng: Random, num_words: int, words_per_line: int = 20) -> str:
    """Generate lines of random words, each two to eight letters long."""
    words = [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8)))
        for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + words_per_line])
        for start in range(0, num_words, words_per_line)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *[F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text[, lang, source])`` rows and add the conflicting columns."""
    padded_rows = [(*row, "en", "web")[:4] if len(row) == 2 else row for row in rows]
    return with_conflicting_columns(
        spark.createDataFrame(
            padded_rows, "doc_id bigint, text string, lang string, source string"
        )
    )


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("EvalPython", "InPandas", "InArrow"))

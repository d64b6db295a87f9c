"""Column expressions and join helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.operators.skew import skew_join

# Words are delimited by ASCII whitespace, matching Python's ``bytes.split()``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_MAX_ID = 2**63 - 1


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def utf8_bytes(column: str = "text") -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return text_or_empty(column).cast("binary")


def nulls_last(column: str) -> Column:
    """Cast the column to bigint, replacing nulls with the maximum value so they sort last."""
    return F.coalesce(F.col(column).cast("bigint"), F.lit(_MAX_ID))


def document_key() -> Column:
    """Build a composite key that identifies and orders documents, even if ``doc_id`` is duplicated or null (sorts last)."""
    return F.struct(
        nulls_last("doc_id").alias("id"), F.xxhash64(text_or_empty()).alias("text_hash")
    )


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` references it in a loop."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def join_lookup(
    df: DataFrame, key: Column, lookup_df: DataFrame, salt: Column
) -> DataFrame:
    """Left join ``df`` to ``lookup_df`` on ``key``, nesting the input columns in a ``row`` struct.

    Nesting avoids column name collisions. The join key may be skewed, so ``salt`` should vary among rows with the
    same key; it is used to distribute them across tasks.
    """
    keyed_df = df.select(
        key.alias("key"), F.struct("*").alias("row"), salt.alias("salt")
    )
    return skew_join(keyed_df, lookup_df, ["key"], ["salt"], how="left").drop("salt")


def with_decisions(docs_df: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Like :func:`join_lookup`, but keyed by :func:`document_key`. Decisions grow with the corpus, so are never broadcast."""
    key = document_key().cast(decisions_df.schema["key"].dataType)
    return docs_df.select(key.alias("key"), F.struct("*").alias("row")).join(
        decisions_df.hint("merge"), "key", "left"
    )

"""Five-stage pipeline that transforms raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input directory. Its result is materialized as
Parquet, so losing an executor never recomputes an earlier stage. All stages except the last preserve their input
columns. See each stage's operator for how nulls, duplicate rows and empty tables are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.llm import line_dedup, mixing, packing, quality, simhash
from tallymill.llm.reports import (
    EOS_TOKEN_ID,
    SOURCE_WEIGHTS,
    read_table,
    tokenizer_file,
)
from tallymill.sources.scratch import materialize, release_shuffles


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short (including null text), repetitive, or outliers by language and source."""
    return quality.keep_good_documents(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines within one word edit of an earlier line, drop emptied documents, and recompute ``n_chars``."""
    return line_dedup.drop_duplicate_lines(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster. Texts with no words form one cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its target share. Copies keep their ``doc_id``."""
    return mixing.mix_documents(docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including copies, and pack the tokens into sequences with power-of-two lengths."""
    return packing.pack_documents(docs, tokenizer_file(), EOS_TOKEN_ID)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the training sequences."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
        release_shuffles(spark)
    return docs

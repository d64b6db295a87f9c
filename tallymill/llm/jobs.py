"""Parquet-to-Parquet jobs for the corpus operators. Each takes a SparkSession, then paths and scalar options."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tallymill.llm import (
    chat,
    line_dedup,
    mixing,
    packing,
    pseudonyms,
    quality,
    search,
    secret_scan,
    simhash,
)
from tallymill.llm.pages.extraction import extract_main_text, train_labeller
from tallymill.llm.reply_trees import as_chains
from tallymill.llm.reports import PSEUDONYM_KEY_SETTING
from tallymill.sources.tables import publish_table


def extract_pages(spark: SparkSession, pages: str, output: str) -> None:
    """Write the main text of every page to <output>/articles."""
    pages_df = spark.read.parquet(pages)
    publish_table(
        extract_main_text(pages_df, train_labeller(pages_df)), output, "articles"
    )


def filter_quality(
    spark: SparkSession, docs: str, output: str, fence: float = 3.0
) -> None:
    """Write the documents that pass the quality rules to <output>/good_documents."""
    publish_table(
        quality.keep_good_documents(spark.read.parquet(docs), fence=fence),
        output,
        "good_documents",
    )


def dedup_lines(
    spark: SparkSession,
    docs: str,
    output: str,
    unit: str = "word",
    max_edits: int = 1,
    min_symbols: int = 8,
) -> None:
    """Remove exact and near-duplicate lines and write the documents to <output>/unrepeated_documents."""
    config = line_dedup.SimilarityConfig(unit, max_edits, min_symbols)
    publish_table(
        line_dedup.drop_duplicate_lines(spark.read.parquet(docs), config),
        output,
        "unrepeated_documents",
    )


def dedup_documents(
    spark: SparkSession,
    docs: str,
    output: str,
    shingle_words: int = 4,
    max_distance: int = 4,
) -> None:
    """Write one document per group of near duplicates to <output>/distinct_documents."""
    deduplicated = simhash.drop_near_duplicates(
        spark.read.parquet(docs), shingle_words, max_distance
    )
    publish_table(deduplicated, output, "distinct_documents")


def pseudonymize(
    spark: SparkSession, docs: str, output: str, reverse: bool = False
) -> None:
    """Pseudonymize personal data and write the documents to <output>/pseudonymized_documents.

    The key is read from the Spark config spark.tallymill.pseudonymSecret, which is required for this job.
    """
    result = pseudonyms.pseudonymize(
        spark.read.parquet(docs), spark.conf.get(PSEUDONYM_KEY_SETTING), reverse=reverse
    )
    publish_table(result, output, "pseudonymized_documents")


def scan_secrets(
    spark: SparkSession, versions: str, output: str, path_columns: str = "doc_id"
) -> None:
    """Write each version's secret locations to <output>/secret_findings, scanning only content not in the ledger."""
    findings = secret_scan.scan_versions(
        spark.read.parquet(versions), output, path_columns.split(",")
    )
    publish_table(findings, output, "secret_findings")


def mix_sources(
    spark: SparkSession,
    docs: str,
    weights: str,
    output: str,
    budget: float = 1,
    max_epochs: float = 3,
    seed: int = 0,
) -> None:
    """Resample the documents using a table of source weights and write the mix to <output>/mixed_documents."""
    config = mixing.MixConfig(budget, max_epochs, seed)
    mixed = mixing.mix_documents(
        spark.read.parquet(docs), spark.read.parquet(weights), config
    )
    publish_table(mixed, output, "mixed_documents")


def pack(
    spark: SparkSession,
    docs: str,
    tokenizer: str,
    end_id: int,
    output: str,
    max_length: int = 2048,
) -> None:
    """Write the documents as training sequences to <output>/sequences, partitioned by length."""
    sequences = packing.pack_documents(
        spark.read.parquet(docs), tokenizer, end_id, max_length
    )
    publish_table(sequences, output, "sequences", "length")


def format_chats(
    spark: SparkSession, messages: str, output: str, branches: int = 1
) -> None:
    """Write the top-ranked reply tree paths to <output>/chats. Input without parent_id is read as linear chats."""
    messages_df = spark.read.parquet(messages)
    trees = (
        messages_df if "parent_id" in messages_df.columns else as_chains(messages_df)
    )
    publish_table(chat.format_conversations(trees, branches), output, "chats")


def find_nearest(
    spark: SparkSession,
    vectors: str,
    probes: str,
    output: str,
    k: int = 10,
    scale: int = 1024,
) -> None:
    """Write the top k embeddings by inner product for each query vector to <output>/nearest_vectors."""
    quantized = search.quantize(F.col("embedding"), scale)
    input_dfs = [
        spark.read.parquet(path).withColumn("vector", quantized)
        for path in (vectors, probes)
    ]
    publish_table(search.top_k(*input_dfs, k), output, "nearest_vectors")


JOBS = {
    "extract-pages": extract_pages,
    "filter-quality": filter_quality,
    "dedup-lines": dedup_lines,
    "dedup-documents": dedup_documents,
    "pseudonymize": pseudonymize,
    "scan-secrets": scan_secrets,
    "mix-sources": mix_sources,
    "pack": pack,
    "format-chats": format_chats,
    "find-nearest": find_nearest,
}

"""Reports that run each corpus operator with its production settings, given a session and a folder of input tables.

The folder contains ``documents``, ``embeddings``, ``pages`` and ``conversations`` as ``<name>.parquet``. For operators
with large output, the report returns digests that can be compared across runs.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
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
from tallymill.llm.chat_digests import digest_conversations
from tallymill.llm.pages.extraction import extract_main_text, train_labeller
from tallymill.llm.reply_trees import ReplyTrees
from tallymill.sources.scratch import resolve_output_folder

SOURCE_WEIGHTS = (5, 2, 1)
EOS_TOKEN_ID = 1
PSEUDONYM_KEY_SETTING = "spark.tallymill.pseudonymSecret"
# For trial runs only: anyone can reverse pseudonyms generated with this key.
TRIAL_KEY = "trial key"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """Return the path of the production vocabulary in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how many words each document contributes to a corpus-sized mix, capped at three epochs per source."""
    docs = read_table(spark, folder, "documents")
    return mixing.plan_repetitions(docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS))


def packed_sequences(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences of up to 2,048 tokens."""
    docs = read_table(spark, folder, "documents")
    return packing.pack_documents(
        docs, tokenizer_file(tokenizer_dir), EOS_TOKEN_ID
    ).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top ten neighbours of every hundredth embedding by inner product, quantising to steps of 1/1024."""
    vector = search.quantize(F.col("embedding"), 1024)
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", vector.alias("vector")
    )
    return search.top_k(vectors, vectors.filter("vec_id % 100 = 0"), 10).drop(
        "share_read"
    )


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = read_table(spark, folder, "pages")
    articles = extract_main_text(pages, train_labeller(pages))
    return articles.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def secret_findings(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Locate secrets in every document. A ledger stored in ``output`` is used to skip previously scanned content."""
    findings = secret_scan.scan_versions(
        read_table(spark, folder, "documents"), resolve_output_folder(spark, output)
    )
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    return findings.select(
        "path.doc_id",
        *[
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def conversation_digests(messages: DataFrame | ReplyTrees) -> DataFrame:
    """Format each conversation's best path, then parse its turns and masked text back out and compute their digests."""
    return reduce(
        DataFrame.union, map(digest_conversations, chat.format_by_tree_size(messages))
    ).drop("leaf_id")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash of four-word shingles and its connected component at Hamming distance <= 4."""
    groups = simhash.group_near_duplicates(
        read_table(spark, folder, "documents"), shingle_words=4, max_distance=4
    )
    return groups.selectExpr(
        "doc_id", "format_string('%016x', fingerprint) AS fingerprint", "component_id"
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from every document the lines that duplicate an earlier line or differ from one by a single word."""
    return line_dedup.dedup_lines(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )


def pseudonymized_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Pseudonymise the PII in every document, using the key from the session config."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    pseudonymized = pseudonyms.pseudonymize(
        docs, spark.conf.get(PSEUDONYM_KEY_SETTING, TRIAL_KEY)
    )
    return pseudonymized.selectExpr(
        "doc_id",
        "text",
        "bigint(size(replaced)) AS n_replaced",
        "array_join(replaced, ',') AS kinds",
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's counts and whether it passes the quality thresholds for its language and source."""
    evaluated = quality.evaluate_quality(read_table(spark, folder, "documents"))
    reasons = F.array_join("outlier_in", ",").alias("outlier_in")
    return evaluated.select(
        "doc_id", *quality.BASE_COUNTS, "base_failed", "kept", reasons
    )

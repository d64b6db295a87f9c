"""Incremental secret scanning across all file versions, backed by a ledger of previous scans.

The content of a file version is a *blob*, addressed by its SHA-256. The ledger records which rule versions have scanned
each blob and the match offsets; it never stores the secrets themselves. Each run scans only the (blob, rule version)
pairs missing from the ledger, so duplicates, unchanged files and unchanged rules trigger no rescan. Findings are then
joined back to every path that references the blob. Only DataFrame operations are used.

Edge cases: null text is treated as the empty blob. Every row gets a result, including rows with a null or duplicate
path. Columns other than the path and text are ignored. A failed run leaves the ledger usable, and duplicate ledger
entries count once. Empty input produces empty output.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymill.llm.rows import text_or_empty
from tallymill.operators.skew import skew_join
from tallymill.sources.scratch import materialize
from tallymill.sources.tables import Table


class Rule(NamedTuple):
    """A regex rule that reports each leftmost match whose capture ``group`` has at least ``min_length`` characters.

    The group must end the match. The reported span covers the group, or the full match if ``spans_match`` is set.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    spans_match: bool = False

    @property
    def version(self) -> str:
        """Return a version id derived from all fields, so any change to the rule triggers a rescan of every blob."""
        return (
            f"{self.kind}@{hashlib.sha256(repr(tuple(self)).encode()).hexdigest()[:16]}"
        )


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE_RULES = (
    Rule("assign", _ASSIGNMENT_PATTERN, group=2, min_length=12, spans_match=True),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
# Standard formats: PEM private keys, JSON web tokens, HTTP bearer tokens and passwords in URLs.
RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[^-]*+-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    Rule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}+"),
    Rule("bearer", r"Bearer\x20++([\w.~+/-]{24,}+=*+)", 1),
    Rule("url_password", r"://[^\s/:@]*+:([^\s/@]++)(?=@)", 1),
)


def open_ledger(spark: SparkSession, ledger_dir: str) -> Table:
    """Open the ledger table, which has one row per blob scan with the rule ``versions`` applied and their ``findings``."""
    findings_ddl = "findings array<struct<version: string, start: bigint, end: bigint>>"
    return Table(
        spark,
        ledger_dir,
        "secret_ledger",
        f"blob_id string, versions array<string>, {findings_ddl}",
    )


def scan_versions(
    versions_df: DataFrame,
    ledger_dir: str,
    path_columns: Sequence[str] = ("doc_id",),
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Scan ``text`` for secrets and return the ``path`` struct, ``blob_id`` and matched ``spans`` for each input row.

    Each span has the rule's ``kind``, a ``start`` and an exclusive ``end`` in code points. Spans are sorted by start,
    then by rule order. ``path_columns`` identify a file version, for example by repository, file and commit.
    """
    ledger = open_ledger(versions_df.sparkSession, ledger_dir)
    blobs_df = versions_df.select(
        F.struct(*path_columns).alias("path"), text_or_empty().alias("text")
    )
    blobs_df = blobs_df.withColumns(
        {"blob_id": F.sha2("text", 256), "holder": F.xxhash64("path")}
    )
    paths_df = materialize(blobs_df.drop("text"))

    unscanned_df = materialize(_find_unscanned_blobs(paths_df, ledger.read(), rules))
    if not unscanned_df.isEmpty():
        ledger.append(
            _scan_blobs(blobs_df.join(unscanned_df, ["blob_id", "holder"]), rules)
        )

    spans_df = materialize(_current_spans(ledger.read(), rules))
    joined_df = skew_join(paths_df, spans_df, ["blob_id"], ["holder"], how="left")
    return joined_df.select(
        "path", "blob_id", F.coalesce("spans", F.array()).alias("spans")
    )


def _rule_versions(rules: Sequence[Rule]) -> Column:
    return F.lit([rule.version for rule in rules])


def _find_unscanned_blobs(
    paths_df: DataFrame, ledger_df: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Return blobs with pending rule ``versions``, each with one path hash (``holder``) to read the text from."""
    combined_df = paths_df.select("blob_id", "holder").unionByName(
        ledger_df.select("blob_id", "versions"), allowMissingColumns=True
    )
    pending_versions = F.array_except(
        _rule_versions(rules), F.flatten(F.collect_list("versions"))
    )
    blobs_df = combined_df.groupBy("blob_id").agg(
        F.min("holder").alias("holder"), pending_versions.alias("versions")
    )
    return blobs_df.filter("holder IS NOT NULL AND size(versions) > 0")


def _rule_matches(rule: Rule) -> Column:
    """Return a pending rule's matches, each with its span length and its end offset relative to the previous match's end."""
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split("text", pattern).alias("before"),
        F.regexp_extract_all("text", pattern, 0).alias("whole"),
        F.regexp_extract_all("text", pattern, rule.group).alias("secret"),
    )

    def build_match(part: Column, index: Column) -> Column:
        end_delta = F.length(part["before"]) + F.length(part["whole"])
        length = F.length(part["whole" if rule.spans_match else "secret"])
        valid_length = F.when(
            F.length(part["secret"]) >= rule.min_length, length
        ).alias("length")
        return F.struct(
            F.lit(rule.version).alias("version"),
            index.alias("number"),
            end_delta.alias("advance"),
            valid_length,
        )

    should_extract = F.array_contains("versions", rule.version) & F.rlike(
        "text", pattern
    )
    return F.when(should_extract, F.transform(parts, build_match)).otherwise(F.array())


def _scan_blobs(blobs_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Scan blobs and return their ledger rows. Offsets use a running sum, which stays cheap for texts with many matches."""
    blob_keys = ["blob_id", "holder"]
    deduped_df = blobs_df.withColumn(
        "copy", F.row_number().over(Window.partitionBy(*blob_keys).orderBy("holder"))
    ).filter("copy = 1")
    matches_df = deduped_df.select(
        *blob_keys, "versions", F.inline_outer(F.concat(*map(_rule_matches, rules)))
    )
    offsets_df = matches_df.withColumn(
        "end",
        F.sum("advance").over(
            Window.partitionBy(*blob_keys, "version").orderBy("number")
        ),
    )
    finding = F.expr(
        "if(length IS NULL, null, struct(version, `end` - length AS start, `end`))"
    )
    return offsets_df.groupBy(*blob_keys, "versions").agg(
        F.collect_list(finding).alias("findings")
    )


def _current_spans(ledger_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each blob's ``spans`` for the current rule versions, omitting blobs with no findings."""
    findings_df = ledger_df.select("blob_id", F.inline("findings"))
    indexed_df = findings_df.withColumn(
        "rule", F.array_position(_rule_versions(rules), F.col("version")) - 1
    )
    kinds = F.lit([rule.kind for rule in rules])
    spans = F.transform(
        F.sort_array(F.collect_set(F.struct("start", "rule", "end"))),
        lambda span: span.withField("kind", kinds[span["rule"]]).dropFields("rule"),
    )
    return indexed_df.filter("rule >= 0").groupBy("blob_id").agg(spans.alias("spans"))

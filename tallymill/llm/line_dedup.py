"""Remove exact and near-duplicate lines with a deletion-neighbourhood join (Bocek et al., "FastSS", 2007).

A line is removed if an earlier line in the corpus, ordered by ``doc_id`` and line number, is identical or within the
edit distance threshold, even if that earlier line is also removed.

1. Deduplicate identical lines by a 128-bit hash, keeping the first occurrence.
2. For each remaining line, hash all variants with up to ``max_edits`` symbols deleted. Lines within the threshold
   always share a variant. Variants take more space than the text, so this step skips lines that share no anchor
   (a long substring) with another line and therefore cannot match.
3. Join on variant hash. The gaps (deletion positions) determine which matches are within the threshold, so each line is
   paired only with its earliest match and the pair count is linear in the cluster size. Lines that share an anchor are
   sent to one task, which joins their variants in memory. Variants are shuffled only for groups too large for that.
4. Verify each pair by computing the edit distance on the original text.

Edge cases: lines are split on ``\\n``, and blank lines are always kept. Null text stays null. A null ``doc_id`` sorts
last. Rows with the same id and text count as one document and get the same result; rows with the same id but different
text are ordered by text hash. Other columns pass through unless an output column has the same name. Empty input
produces empty output.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.batches import batched_udf
from tallymill.llm.edits import (
    anchor_hashes,
    deletion_variants,
    find_near_duplicates,
    within_edit_distance,
)
from tallymill.llm.rows import document_key, let, utf8_bytes, with_decisions
from tallymill.operators.skew import skew_join
from tallymill.sources.scratch import ScratchSpace, materialize, release_shuffles

_LINE_POSITION_TYPE = (
    "struct<document: struct<id: bigint, text_hash: bigint>, line_no: int>"
)
_VARIANTS_PER_BATCH = 1 << 16
# An anchor is a hot key (``is_crowded``) if its lines have more variants than this in total.
_MOST_VARIANTS_IN_MEMORY = 1 << 19


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria: lines match within ``max_edits`` symbol insertions, deletions or substitutions.

    A symbol is a ``"word"`` or a ``"character"``. Lines shorter than ``min_symbols`` only match exact duplicates,
    since one edit may change their meaning. A line of n symbols has about ``n ** max_edits`` variants.
    """

    unit: str = "word"
    max_edits: int = 1
    min_symbols: int = 8

    def __post_init__(self):
        if (
            self.unit not in ("word", "character")
            or not 0 <= self.max_edits < self.min_symbols
        ):
            raise ValueError(
                "the unit must be word or character, and max_edits from 0 to below min_symbols"
            )

    def symbols(self, line: bytes) -> list[bytes]:
        return (
            line.split()
            if self.unit == "word"
            else list(map(str.encode, line.decode(errors="replace")))
        )

    def variant_count(self, size: int | Column) -> int | Column:
        """Estimate the number of variants for a line of ``size`` symbols, counting at least one per symbol."""
        return size ** max(self.max_edits, 1)

    def holds(self, left: bytes, right: bytes) -> bool:
        return within_edit_distance(
            self.symbols(left), self.symbols(right), self.max_edits
        )


def dedup_lines(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Remove duplicate lines from ``text``, keeping every row and adding counts of exact (``n_exact_lines``) and
    near duplicates (``n_near_lines``). ``docs`` is scanned three times, so it should be materialized.
    """
    counts = {
        name: F.coalesce(name, F.lit(0)) for name in ("n_exact_lines", "n_near_lines")
    }
    return _unpack_rows(
        _with_removed_lines(docs, likeness), {"text": _remaining_text(), **counts}
    )


def drop_duplicate_lines(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Like :func:`dedup_lines`, but return only the input columns and drop documents with every line removed."""
    nonempty_docs = _with_removed_lines(docs, likeness).filter(
        "NOT is_emptied <=> true"
    )
    return _unpack_rows(nonempty_docs, {"text": _remaining_text()})


def _unpack_rows(rows: DataFrame, output_columns: dict[str, Column]) -> DataFrame:
    row = F.col("row")
    for name, value in output_columns.items():
        row = row.withField(name, value)
    return rows.select(row.alias("row")).select("row.*")


def _remaining_text() -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        line_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "removed"
        )
        return F.array_join(
            F.transform(line_numbers, lambda line_no: lines[line_no]), "\n"
        )

    return F.when(F.isnull("removed"), F.col("row.text")).otherwise(
        let(F.split("row.text", "\n"), join_remaining_lines)
    )


def _with_removed_lines(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Annotate each document with the line numbers to drop, in the ``removed`` column."""
    with ScratchSpace(docs.sparkSession) as scratch:
        lines = scratch.keep(_hash_lines(docs, likeness))
        first_occurrence = F.min(F.struct("place", "size", "anchors")).alias("first")
        distinct_lines = scratch.keep(
            lines.groupBy("line_hash").agg(
                first_occurrence, F.count("*").alias("copies")
            )
        )
        duplicate_hashes = distinct_lines.filter("copies > 1").selectExpr(
            "line_hash", "first.place AS first"
        )
        exact_dups = skew_join(
            lines, duplicate_hashes, ["line_hash"], ["place"]
        ).filter("place != first")

        candidates = scratch.keep(
            _find_shared_anchors(distinct_lines.select("first.*"), likeness, scratch)
        )
        release_shuffles(docs.sparkSession)
        texts = scratch.keep(_fetch_candidate_lines(candidates, docs))
        release_shuffles(docs.sparkSession)
        near_dups = _find_near_duplicates_by_anchor(texts, likeness)
        hot_key_lines = texts.filter("is_crowded").select("place", "line")
        if not hot_key_lines.isEmpty():
            near_dups = near_dups.union(
                _find_near_duplicates_by_variant(
                    scratch.keep(hot_key_lines.distinct()), likeness, scratch
                ).select("place")
            )

        all_dups = (
            exact_dups.selectExpr("place", "true AS is_exact")
            .union(near_dups.selectExpr("place", "false"))
            .distinct()
        )
        removals = all_dups.groupBy(F.col("place.document").alias("key")).agg(
            F.collect_list("place.line_no").alias("removed"),
            F.count_if("is_exact").alias("n_exact_lines"),
            F.count_if(~F.col("is_exact")).alias("n_near_lines"),
        )
        removals = materialize(removals)
    release_shuffles(docs.sparkSession)
    nonblank_line_count = F.regexp_count("row.text", F.lit(r"[^\x20\x09-\x0D][^\n]*"))
    return with_decisions(docs, removals).withColumn(
        "is_emptied", F.array_size("removed") == nonblank_line_count
    )


def _hash_lines(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return the position (``place``), ``line_hash``, ``size`` in symbols and ``anchors`` of each non-blank line."""

    def hash_document_lines(text: bytes) -> list[tuple]:
        records = []
        for line_no, line in enumerate(text.split(b"\n")):
            if line.strip():
                symbols = likeness.symbols(line)
                anchors = (
                    anchor_hashes(symbols, likeness.max_edits)
                    if len(symbols) >= likeness.min_symbols
                    else []
                )
                records.append(
                    (line_no, xxhash.xxh3_128_digest(line), len(symbols), anchors)
                )
        return records

    fields = "line_no: int, line_hash: binary, size: int, anchors: array<bigint>"
    lines = batched_udf(hash_document_lines, f"array<struct<{fields}>>")(utf8_bytes())
    hashed = docs.select(document_key().alias("document"), lines.alias("lines")).select(
        "document", F.inline("lines")
    )
    return hashed.select(
        F.struct("document", "line_no").alias("place"), "line_hash", "size", "anchors"
    )


def _find_shared_anchors(
    lines: DataFrame, likeness: SimilarityConfig, scratch: ScratchSpace
) -> DataFrame:
    """Return (``place``, ``anchor``) pairs for anchors shared by multiple lines. ``is_crowded`` flags hot keys."""
    line_anchors = lines.select("place", "size", F.explode("anchors").alias("anchor"))
    is_hot_key = F.sum(likeness.variant_count(F.col("size"))) > _MOST_VARIANTS_IN_MEMORY
    anchor_counts = line_anchors.groupBy("anchor").agg(
        F.count("*").alias("lines"), is_hot_key.alias("is_crowded")
    )
    shared_anchors = scratch.keep(anchor_counts.filter("lines > 1").drop("lines"))
    return skew_join(
        line_anchors.drop("size"), shared_anchors.hint("merge"), ["anchor"], ["place"]
    )


def _rows_with_duplicate_keys(
    rows: DataFrame, key: str, scratch: ScratchSpace
) -> DataFrame:
    """Return the rows whose key occurs more than once."""
    duplicate_keys = scratch.keep(
        rows.groupBy(key).count().filter("count > 1").select(key)
    )
    # The number of duplicate keys grows with the corpus, so use a sort-merge join instead of a broadcast.
    return skew_join(rows, duplicate_keys.hint("merge"), [key], ["place"])


def _fetch_candidate_lines(candidates: DataFrame, docs: DataFrame) -> DataFrame:
    """Look up each candidate's ``line``. ``anchors`` omits hot keys, and ``is_crowded`` flags lines that have any."""
    by_line = candidates.groupBy("place.document", "place.line_no").agg(
        F.expr("collect_list(if(is_crowded, null, anchor)) AS anchors"),
        F.expr("any(is_crowded) AS is_crowded"),
    )
    by_doc = by_line.groupBy("document").agg(
        F.expr("collect_list(struct(line_no, anchors, is_crowded)) AS wanted")
    )
    candidate_docs = docs.select(document_key().alias("document"), "text").join(
        by_doc.hint("merge"), "document"
    )

    def attach_line_text(lines: Column) -> Column:
        return F.transform(
            "wanted",
            lambda candidate: candidate.withField("line", lines[candidate["line_no"]]),
        )

    lines = candidate_docs.select(
        "document", F.inline(let(F.split("text", "\n"), attach_line_text))
    )
    position = F.struct("document", "line_no").alias("place")
    return lines.select(
        position, utf8_bytes("line").alias("line"), "anchors", "is_crowded"
    )


def _find_near_duplicates_by_anchor(
    texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the ``place`` of each line that is a near duplicate of an earlier line sharing one of its ``anchors``."""

    def match_batch(lines: dict[tuple, list[bytes]]) -> pa.RecordBatch:
        positions = sorted(lines)
        dups = [
            positions[i]
            for i in find_near_duplicates(
                [lines[pos] for pos in positions], likeness.max_edits
            )
        ]
        return pa.record_batch(
            list(np.array(dups, np.int64).reshape(-1, 3).T),
            names=["id", "text_hash", "line_no"],
        )

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        lines, n_variants = {}, 0
        for _, anchor_rows in groupby(rows, itemgetter(0)):
            for _, line, *position in anchor_rows:
                lines[tuple(position)] = symbols = likeness.symbols(line)
                n_variants += likeness.variant_count(len(symbols))
            if n_variants >= _VARIANTS_PER_BATCH:
                yield match_batch(lines)
                lines, n_variants = {}, 0
        if lines:
            yield match_batch(lines)

    line_anchors = texts.select(
        F.explode("anchors").alias("anchor"),
        "line",
        "place.document.*",
        "place.line_no",
    )
    partitioned = line_anchors.repartition("anchor").sortWithinPartitions("anchor")
    near_dups = partitioned.mapInArrow(
        match_partition, "id bigint, text_hash bigint, line_no bigint"
    )
    return near_dups.selectExpr(
        "struct(struct(id, text_hash) AS document, int(line_no) AS line_no) AS place"
    )


def _find_near_duplicates_by_variant(
    texts: DataFrame, likeness: SimilarityConfig, scratch: ScratchSpace
) -> DataFrame:
    """Find near duplicates of earlier lines with a distributed join that handles clusters of any size."""
    variants = scratch.keep(
        _rows_with_duplicate_keys(
            scratch.keep(_variants(texts, likeness)), "variant", scratch
        )
    )
    pairs = scratch.keep(
        _find_earliest_matches(variants, likeness.max_edits, scratch).join(
            texts, "place"
        )
    )
    match_texts = texts.selectExpr("place AS partner", "line AS partner_line")
    is_near_duplicate = batched_udf(
        lambda left, right: likeness.holds(left, right), "boolean"
    )
    return skew_join(pairs, match_texts, ["partner"], ["place"]).filter(
        is_near_duplicate("line", "partner_line")
    )


def _variants(texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Generate each line's deletion neighbourhood as rows of ``place``, ``variant`` hash and ``gaps``."""

    def generate_variants(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks, n_variants = [], 0
            for row_index, line in enumerate(batch["line"]):
                for hashes, gaps in deletion_variants(
                    likeness.symbols(line.as_py()), likeness.max_edits
                ):
                    count, n_deletions = gaps.shape
                    blocks.append(
                        (
                            np.full(count, row_index),
                            hashes,
                            np.full(count, n_deletions),
                            gaps.ravel(),
                        )
                    )
                    n_variants += count
                    if n_variants >= _VARIANTS_PER_BATCH:
                        yield _variant_batch(batch["place"], blocks)
                        blocks, n_variants = [], 0
            if blocks:
                yield _variant_batch(batch["place"], blocks)

    return texts.mapInArrow(
        generate_variants,
        f"place {_LINE_POSITION_TYPE}, variant bigint, gaps array<bigint>",
    )


def _variant_batch(positions: pa.Array, blocks: list[tuple]) -> pa.RecordBatch:
    row_indices, hashes, gap_counts, gaps = map(np.concatenate, zip(*blocks))
    gap_lists = pa.ListArray.from_arrays(
        np.append(0, gap_counts.cumsum()).astype(np.int32), gaps
    )
    return pa.record_batch(
        [positions.take(row_indices), hashes, gap_lists],
        names=["place", "variant", "gaps"],
    )


def _find_earliest_matches(
    variants: DataFrame, max_edits: int, scratch: ScratchSpace
) -> DataFrame:
    """Return the earliest match (``partner``) for each ``place`` that has an earlier line within ``max_edits``.

    A gap shared by two equal variants is one substitution; every other gap is an insertion or deletion. Each variant is
    therefore keyed by every subset of its gaps that could be shared, with ``spare`` counting the rest. A candidate
    matches if its ``spare`` count plus this variant's total gap count is at most ``max_edits``, so a minimum per key
    finds the earliest match without enumerating pairs.
    """
    gap_subsets = variants.withColumn(
        "choice", F.expr("explode(sequence(0, shiftleft(1, size(gaps)) - 1))")
    )
    keyed = gap_subsets.selectExpr(
        "place",
        "xxhash64(variant, filter(gaps, (gap, bit) -> getbit(choice, bit) = 1)) AS key",
        "size(gaps) - bit_count(choice) AS spare",
        f"{max_edits} - size(gaps) AS allowed",
    )
    min_positions = [
        F.min(F.when(F.col("spare") <= budget, F.col("place")))
        for budget in range(max_edits + 1)
    ]
    earliest = scratch.keep(
        keyed.groupBy("key").agg(F.array(*min_positions).alias("earliest"))
    )
    matches = skew_join(keyed, earliest, ["key"], ["place"]).selectExpr(
        "place", "earliest[allowed] AS partner"
    )
    return (
        matches.filter("partner < place")
        .groupBy("place")
        .agg(F.min("partner").alias("partner"))
    )

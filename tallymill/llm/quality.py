"""Document quality filters with adaptive thresholds per language and source.

Signals are computed once per document and summarised in quantile sketches per language and source. A document is
rejected if a signal falls far outside its group's interquartile range (IQR). A table-heavy source can therefore contain
many pipe characters and a language can have long words, while the same values indicate low quality elsewhere. Unlike a
fixed percentile cutoff, this rejects nothing from an entirely clean group. A group with too few documents falls back to
the merged sketches of its language, or else of the corpus.

Two base rules apply to all groups: a document needs at least 50 words, and at most half of them may be in repeated
word trigrams. Documents that fail these rules are excluded when computing the thresholds.

Edge cases: null text has no words and therefore fails. A null language or source forms its own group. Every row is
counted and evaluated, even with a null or duplicate ``doc_id``. Other columns are ignored. Empty input returns empty
output.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.batches import batched_udf
from tallymill.functions.names import typed_literal
from tallymill.llm import sketches
from tallymill.llm.rows import document_key, join_lookup, utf8_bytes, with_decisions
from tallymill.sources.scratch import materialize


class Signal(NamedTuple):
    """A quality signal: a SQL ratio of a document's counts, and whether to reject low or high outliers.

    ``least_spread`` is a lower bound on the IQR, for groups where nearly all documents have the same value.
    """

    name: str
    formula: str
    least_spread: float
    too_low: bool = False
    too_high: bool = False


SIGNALS = (
    Signal("word_length", "word_chars / n_words", 0.6, too_low=True, too_high=True),
    Signal("symbols_per_word", "n_symbols / n_words", 0.04, too_high=True),
    Signal("duplicate_line_share", "n_dup_lines / n_lines", 0.17, too_high=True),
    Signal("capital_share", "n_capitals / word_chars", 0.08, too_high=True),
    Signal("non_letter_share", "n_non_letters / word_chars", 0.08, too_high=True),
)

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_COUNTS = (*BASE_COUNTS, "n_lines", "n_capitals", "n_non_letters")
_BASE_FAILED = "counts.n_words < 50 OR 2 * counts.n_repeat_words > counts.n_words"
_SYMBOLS = "#*$%&|<>"
_LIMITS_TYPE = "map<string, array<double>>"


def evaluate_quality(
    docs: DataFrame,
    signals: Sequence[Signal] = SIGNALS,
    fence: float = 3.0,
    min_documents: int = 100,
) -> DataFrame:
    """Return one row per document with its counts, ``base_failed``, ``outlier_in`` (the signals for which it is an
    outlier in its group) and a ``kept`` flag.

    An outlier lies more than ``fence`` times the IQR beyond the quartiles (Tukey's fences). A group or language needs
    at least ``min_documents`` documents to get its own thresholds.
    """
    counts_udf = batched_udf(
        _compute_text_counts, ", ".join(f"{name} bigint" for name in _COUNTS)
    )
    metrics = docs.select(
        "doc_id",
        "lang",
        "source",
        document_key().alias("document"),
        counts_udf(utf8_bytes()).alias("counts"),
    )
    metrics = materialize(
        metrics.selectExpr("*", "counts.*", f"{_BASE_FAILED} AS base_failed").drop(
            "counts"
        )
    )

    thresholds = materialize(
        _compute_thresholds(
            metrics.filter("NOT base_failed"), signals, fence, min_documents
        )
    )
    joined = join_lookup(
        metrics, F.struct("lang", "source"), thresholds, F.col("document")
    ).select("row.*", "limits")
    outlier_in = F.array_compact(
        F.array(*[F.when(_is_outlier(signal), signal.name) for signal in signals])
    )
    evaluated = joined.withColumn("outlier_in", outlier_in).drop("limits")
    return evaluated.withColumn(
        "kept", F.expr("NOT base_failed AND size(outlier_in) = 0")
    )


def keep_good_documents(docs: DataFrame, **options) -> DataFrame:
    """Filter ``docs`` to the rows that pass :func:`evaluate_quality` with the given options, preserving all columns."""
    rejected = (
        evaluate_quality(docs, **options)
        .filter("NOT kept")
        .selectExpr("document AS key", "true AS rejected")
    )
    return (
        with_decisions(docs, materialize(rejected.distinct()))
        .filter("rejected IS NULL")
        .select("row.*")
    )


def _compute_text_counts(text: bytes) -> dict[str, int]:
    def count_occurrences(characters: str) -> int:
        return len(text) - len(text.translate(None, characters.encode()))

    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeat_starts = (
        [start for start, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1]
        if len(trigram_counts) < len(trigrams)
        else []
    )
    return {
        "n_words": len(words),
        "word_chars": len(text.decode(errors="replace"))
        - count_occurrences(string.whitespace),
        "n_symbols": count_occurrences(_SYMBOLS),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {start + offset for start in repeat_starts for offset in range(3)}
        ),
        "n_lines": len(lines),
        "n_capitals": count_occurrences(string.ascii_uppercase),
        "n_non_letters": count_occurrences(string.digits + string.punctuation),
    }


def _signal_value(signal: Signal) -> Column:
    return F.when(F.col("n_words") > 0, F.expr(signal.formula).cast("double"))


def _is_outlier(signal: Signal) -> Column:
    value = _signal_value(signal)
    limits = F.col("limits")[signal.name]
    return (F.lit(signal.too_low) & (value < limits[0])) | (
        F.lit(signal.too_high) & (value > limits[1])
    )


def _compute_thresholds(
    metrics: DataFrame, signals: Sequence[Signal], fence: float, min_documents: int
) -> DataFrame:
    """Compute ``limits``, the lower and upper bound of each signal, for each language and source."""
    signal_map = F.create_map(
        *[
            part
            for signal in signals
            for part in (F.lit(signal.name), _signal_value(signal))
        ]
    )
    signal_values = metrics.select(
        "lang", "source", F.explode(signal_map).alias("signal", "value")
    )
    group_sketches = materialize(
        sketches.build_sketches(signal_values, ["lang", "source", "signal"], "value")
    )
    min_iqr = typed_literal(
        {signal.name: signal.least_spread for signal in signals}, "map<string, double>"
    )

    def compute_limits(*keys: str) -> DataFrame:
        merged = sketches.merge(group_sketches, [*keys, "signal"])
        quartiles = sketches.quantiles(
            merged, [*keys, "signal"], {"lower": 0.25, "upper": 0.75}
        )
        margin = fence * F.greatest(F.expr("upper - lower"), min_iqr[F.col("signal")])
        entry = F.struct(
            "signal", F.array(F.col("lower") - margin, F.col("upper") + margin)
        )
        limits = F.map_from_entries(F.collect_list(entry))
        is_large = F.max("count") >= min_documents
        return quartiles.groupBy(*keys).agg(
            limits.alias("limits"), is_large.alias("is_large")
        )

    corpus_limits = typed_literal(compute_limits().first().limits, _LIMITS_TYPE)
    language_limits = (
        compute_limits("lang")
        .filter("is_large")
        .select(F.struct("lang").alias("key"), "limits")
    )
    groups = join_lookup(
        materialize(compute_limits("lang", "source")),
        F.struct("lang"),
        language_limits,
        F.col("source"),
    )
    effective_limits = F.coalesce(
        F.when(F.col("row.is_large"), F.col("row.limits")), "limits", corpus_limits
    )
    return groups.select(
        F.struct("row.lang", "row.source").alias("key"),
        effective_limits.alias("limits"),
    )

"""Mix sources to target weights by capped water-filling, using only DataFrame operations.

A word budget is allocated to sources in proportion to their weights. A source whose allocation would exceed
``max_epochs`` epochs is capped, and the excess is redistributed until no source exceeds its cap. Each document is then
included once per full epoch of its source. For the fractional epoch, documents are sampled in a seeded random order
until the target is reached, so each source is within about half a document of its target.

Edge cases: null text counts as zero words, and a null source is treated as a regular source. Sources with no words or
no positive weight are excluded. Duplicate weight entries are summed. Rows with the same ``doc_id`` and text all count
and get the same number of copies. If the budget exceeds the combined caps, every weighted source is filled to its cap.
Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.llm.rows import WORD_PATTERN, join_lookup, text_or_empty
from tallymill.operators.ordered import with_running_aggregates
from tallymill.sources.scratch import materialize

_DRAW_BITS, _DIGIT_BITS = 24, 12


@dataclass(frozen=True)
class MixConfig:
    """Mixing options: output size as a multiple of the corpus size, maximum epochs per source and random seed."""

    budget: float = 1.0
    max_epochs: float = 3.0
    seed: int = 0


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with nulls last."""
    sources = docs.select("source").distinct().orderBy(F.asc_nulls_last("source"))
    partitioned = materialize(
        sources.selectExpr(
            "source", "isnull(source) AS last", "spark_partition_id() AS part"
        )
    )
    ranked = with_running_aggregates(
        partitioned,
        [],
        ["last", "source"],
        F.col("part"),
        {"number": (F.sum, F.lit(1))},
    )
    weight = F.lit([float(weight) for weight in cycle])[
        (F.col("number") - 1) % len(cycle)
    ]
    return ranked.select("source", weight.alias("weight"))


def plan_repetitions(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return each document's word count (``size``), its source's ``source_size`` and ``target``, its ``copies`` in
    the mix and the words they contribute (``taken``). ``weights`` must have ``source`` and ``weight`` columns.
    """
    sizes = _document_sizes(docs, config)
    copies = _copy_count(F.col("row.draw"))
    return join_lookup(
        sizes, F.struct("source"), _source_plan(sizes, weights, config), F.col("draw")
    ).select(
        "row.doc_id",
        "row.size",
        F.coalesce("source_size", F.lit(0)).alias("source_size"),
        F.coalesce("target", F.lit(0.0)).alias("target"),
        (copies * F.col("row.size")).alias("taken"),
        copies.alias("copies"),
        "row.source",
    )


def mix_documents(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Replicate each row of ``docs`` by its copy count from :func:`plan_repetitions`, preserving all columns."""
    plan = _source_plan(_document_sizes(docs, config), weights, config)
    copies = _copy_count(
        _sampling_key(F.col("row.doc_id"), text_or_empty("row.text"), config)
    )
    return join_lookup(docs, F.struct("source"), plan, F.col("doc_id")).select(
        F.inline(F.array_repeat("row", copies))
    )


def _sampling_key(doc_id: Column, text: Column, config: MixConfig) -> Column:
    """Return the seeded hash that determines a document's sampling order."""
    return F.pmod(F.xxhash64(F.lit(config.seed), doc_id, text), F.lit(1 << _DRAW_BITS))


def _copy_count(sampling_key: Column) -> Column:
    return F.coalesce(
        F.col("epochs") + (sampling_key < F.col("cut")).cast("int"), F.lit(0)
    )


def _document_sizes(docs: DataFrame, config: MixConfig) -> DataFrame:
    word_count = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("bigint")
    sampling_key = _sampling_key(F.col("doc_id"), text_or_empty(), config)
    return materialize(
        docs.select(
            "doc_id", "source", word_count.alias("size"), sampling_key.alias("draw")
        )
    )


def _source_plan(sizes: DataFrame, weights: DataFrame, config: MixConfig) -> DataFrame:
    """Compute full ``epochs`` and a cutoff per non-empty source. Sampling keys below ``cut`` get one extra copy."""
    if config.budget < 0 or config.max_epochs < 0:
        raise ValueError("the budget and the number of epochs cannot be negative")
    sources = materialize(
        sizes.unionByName(
            weights.select("source", F.col("weight").cast("double")),
            allowMissingColumns=True,
        )
        .groupBy("source")
        .agg(
            F.sum("size").alias("source_size"),
            F.greatest(F.sum("weight"), F.lit(0.0)).alias("weight"),
        )
        .filter("source_size > 0")
        .withColumn("cap", F.col("source_size") * float(config.max_epochs))
    )
    target = F.least(
        F.col("weight") * _solve_words_per_weight(sources, config.budget), "cap"
    )
    epochs = F.floor(target / F.col("source_size"))
    plan = sources.select(
        F.struct("source").alias("key"),
        "source_size",
        target.alias("target"),
        epochs.cast("int").alias("epochs"),
        F.greatest(target - epochs * F.col("source_size"), F.lit(0.0)).alias("wanted"),
        F.lit(0).alias("cut"),
    )
    for shift in reversed(range(0, _DRAW_BITS, _DIGIT_BITS)):
        plan = materialize(_refine_cutoff(sizes, plan, shift))
    return plan.withColumn("cut", F.expr("cut + int(2 * wanted > words_at_cut)"))


def _solve_words_per_weight(sources: DataFrame, budget: float) -> float:
    """Solve for words per unit weight of uncapped sources. Each iteration caps those over-allocated by the last."""
    rate = 0.0
    while True:
        is_capped = F.col("weight") * rate > F.col("cap")
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, F.col("cap"))),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        next_rate = (
            (budget * total_words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else rate
        )
        if next_rate <= rate:
            return rate
        rate = next_rate


def _refine_cutoff(sizes: DataFrame, plan: DataFrame, shift: int) -> DataFrame:
    """Find the next radix digit of the sampling key at which each source's cumulative word count reaches ``wanted``.

    Only a single digit's histogram is sorted, so the sort cost per task is bounded regardless of source size.
    """
    prefix_shift = shift + _DIGIT_BITS
    histogram = (
        join_lookup(sizes, F.struct("source"), plan, F.col("draw"))
        .filter(
            F.shiftright("row.draw", prefix_shift) == F.shiftright("cut", prefix_shift)
        )
        .withColumn("cut", F.shiftleft(F.shiftright("row.draw", shift), shift))
        .groupBy("key", "source_size", "target", "epochs", "wanted", "cut")
        .agg(F.sum("row.size").alias("words_at_cut"))
    )
    words_below = F.sum("words_at_cut").over(
        Window.partitionBy("key").orderBy("cut")
    ) - F.col("words_at_cut")
    return histogram.withColumn("wanted", F.col("wanted") - words_below).filter(
        "wanted >= 0 AND wanted < words_at_cut"
    )

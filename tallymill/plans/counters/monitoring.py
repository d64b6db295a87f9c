"""Monitoring analytics on loaded counters: rollups, percentiles, increments, outages, overload and anomalies.

A series has at most one value per minute, but is still never sorted in full: previous-row lookups are partitioned by
day and lookback windows by time block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.aggregates import percentiles
from tallymill.functions.calendar import epoch_minutes, period_label, period_start
from tallymill.operators.ordered import with_previous, with_running_aggregates
from tallymill.operators.skew import skew_join
from tallymill.operators.trailing import with_trailing
from tallymill.plans.counters.mapping import FACT_KEY, HOST_KEY, Mapping
from tallymill.plans.counters.metrics import LOOKBACK_MINUTES
from tallymill.plans.counters.shapes import COUNTER_KEY, unpivot_facts, pivot_counters
from tallymill.sources.scratch import materialize

SERIES_KEY = (*COUNTER_KEY, *HOST_KEY)
CUMULATIVE_SUFFIX = "_total"
OVERLOAD_COUNTERS = {
    "cpu": ("fact_machine", "cpu_pct"),
    "waiting": ("fact_jobs", "waiting_jobs"),
}
_GRAINS = ("hour", "day", "month")
_VALUES_PER_TASK = 1_000_000


def compute_time_rollup(values: DataFrame) -> DataFrame:
    """Compute each counter's count, min, max and mean by hour, day and month, per host and fleet-wide.

    Values are pre-aggregated by host and hour before being exploded into the six combinations of grain and scope.
    """
    periods = [
        F.struct(F.lit(grain), period_start("hour", grain), period_label("hour", grain))
        for grain in _GRAINS
    ]
    return (
        values.groupBy(*SERIES_KEY, period_start("date_time_key", "hour").alias("hour"))
        .agg(
            *map(
                F.expr,
                [
                    "count(*) samples",
                    "min(value) min_value",
                    "max(value) max_value",
                    "sum(value) total",
                ],
            )
        )
        .select(
            "*", F.inline(F.array(*periods)).alias("grain", "period_start", "label")
        )
        .withColumn("scope", F.explode(F.lit(["host", "fleet"])))
        .withColumns(
            {name: F.when(F.col("scope") == "host", F.col(name)) for name in HOST_KEY}
        )
        .groupBy(*COUNTER_KEY, "grain", "period_start", "scope", *HOST_KEY, "label")
        .agg(
            F.sum("samples").alias("samples"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
            (F.sum("total") / F.sum("samples")).alias("avg_value"),
        )
    )


def compute_daily_percentiles(values: DataFrame) -> DataFrame:
    """Compute each counter's fleet-wide daily maximum and approximate 50th, 95th and 99th percentiles."""
    return values.groupBy(
        *COUNTER_KEY, F.col("date_time_key").cast("date").alias("fact_date")
    ).agg(
        F.count("*").alias("samples"),
        F.max("value").alias("max_value"),
        *percentiles("value", 50, 95, 99),
    )


def compute_delivery_lag(
    facts: DataFrame, lookback: int = LOOKBACK_MINUTES
) -> DataFrame:
    """Compute the lag between event time and arrival time per host and day.

    ``overdue_facts`` arrived more than ``lookback`` minutes late, so they are missing from metrics loaded on time.
    ``future_facts`` arrived before their event time, which indicates clock skew.
    """
    lag = F.col("lag")
    return (
        facts.withColumn(
            "lag", epoch_minutes("landed_at") - epoch_minutes("date_time_key")
        )
        .groupBy(*HOST_KEY, F.col("date_time_key").cast("date").alias("fact_date"))
        .agg(
            F.count("*").alias("facts"),
            F.avg(lag).alias("avg_lag_minutes"),
            F.max(lag).alias("max_lag_minutes"),
            F.count_if(lag > lookback).alias("overdue_facts"),
            F.count_if(lag < 0).alias("future_facts"),
        )
    )


def compute_hourly_increments(values: DataFrame) -> DataFrame:
    """Compute the hourly increase of each cumulative counter. A decrease is treated as a counter reset to 0."""
    minute = F.col("date_time_key")
    totals = values.filter(F.col("field_name").endswith(CUMULATIVE_SUFFIX)).select(
        *SERIES_KEY, minute, "value"
    )
    return (
        with_previous(
            totals, SERIES_KEY, ["date_time_key"], minute.cast("date"), ["value"]
        )
        .filter("previous IS NOT NULL")
        .groupBy(*SERIES_KEY, period_start("date_time_key", "hour").alias("hour_start"))
        .agg(
            F.count("*").alias("steps"),
            F.expr("count_if(value < previous.value)").alias("resets"),
            F.expr(
                "sum(if(value < previous.value, value, value - previous.value))"
            ).alias("increase"),
        )
    )


def detect_outages(facts: DataFrame, tolerance: int = 3) -> DataFrame:
    """Find gaps between a host's facts that exceed ``tolerance`` times its most frequent sampling interval."""
    minute = F.col("date_time_key")
    previous_minute = F.col("previous.date_time_key")
    fact_keys = facts.select(*FACT_KEY).distinct()
    gaps = materialize(
        with_previous(
            fact_keys,
            HOST_KEY,
            ["date_time_key"],
            minute.cast("date"),
            ["date_time_key"],
        )
        .filter("previous IS NOT NULL")
        .select(
            *HOST_KEY,
            previous_minute.alias("last_seen"),
            minute.alias("next_seen"),
            (
                epoch_minutes("date_time_key") - epoch_minutes("previous.date_time_key")
            ).alias("gap_minutes"),
        )
    )
    intervals = gaps.groupBy(*HOST_KEY).agg(
        F.mode("gap_minutes", deterministic=True).alias("usual_minutes")
    )
    gap = F.col("gap_minutes")
    candidates = skew_join(
        gaps.filter(gap > tolerance), intervals, HOST_KEY, spread_by=["last_seen"]
    )
    return candidates.filter(gap > tolerance * F.col("usual_minutes"))


def detect_overload_episodes(
    facts: DataFrame,
    mapping: Mapping,
    min_cpu_pct: float = 80,
    max_gap: int = 15,
    min_samples: int = 3,
) -> DataFrame:
    """Find runs of high CPU samples at most ``max_gap`` minutes apart, with the peak job queue length of each."""
    snapshots = pivot_counters(facts, mapping, OVERLOAD_COUNTERS)
    minute = epoch_minutes("date_time_key")
    trailing_aggs = {
        "sample_before": ("max", "if(cpu IS NULL, null, struct(date_time_key, cpu))"),
        "queues": (
            "collect_list",
            "if(cpu IS NULL, struct(date_time_key, waiting), null)",
        ),
    }
    queues_between = "transform(queues, q -> if(q.date_time_key > sample_before.date_time_key, q.waiting, null))"
    high_cpu_samples = materialize(
        with_trailing(
            snapshots, HOST_KEY, minute, max_gap, trailing_aggs, include_current=False
        )
        .filter(F.col("cpu") >= min_cpu_pct)
        .withColumn("continues", F.col("sample_before.cpu") >= min_cpu_pct)
        .selectExpr(
            *FACT_KEY,
            "cpu",
            f"greatest(waiting, if(continues, array_max({queues_between}), null)) AS waiting",
            "if(continues, null, date_time_key) AS started_at",
        )
    )
    latest_start = {"started_at": (F.max, F.col("started_at"))}
    return (
        with_running_aggregates(
            high_cpu_samples,
            HOST_KEY,
            ["date_time_key"],
            F.col("date_time_key").cast("date"),
            latest_start,
        )
        .groupBy(*HOST_KEY, "started_at")
        .agg(
            F.max("date_time_key").alias("ended_at"),
            F.count("*").alias("samples"),
            F.max("cpu").alias("peak_cpu"),
            F.avg("cpu").alias("avg_cpu"),
            F.max("waiting").alias("peak_waiting"),
        )
        .filter(F.col("samples") >= min_samples)
    )


def detect_anomalies(
    facts: DataFrame,
    mapping: Mapping,
    z_threshold: float = 4,
    min_samples: int = 30,
    lookback: int = LOOKBACK_MINUTES,
) -> DataFrame:
    """Find values more than ``z_threshold`` standard deviations from their series' mean over the preceding window.

    Baselines are computed before unpivoting, so each fact's key is shuffled once rather than once per value.
    """
    statistics = {
        "baseline_samples": "count",
        "baseline_mean": "avg",
        "deviation": "stddev",
    }
    indices = range(max([1, *(len(table.fields) for table in mapping.tables)]))
    aggs = {
        f"{name}{i}": (func, f"get(readings, {i})")
        for name, func in statistics.items()
        for i in indices
    }
    series = materialize(facts.select("table_name", *FACT_KEY, "readings"))
    tasks = max(
        series.count() * len(indices) // _VALUES_PER_TASK,
        facts.sparkSession.sparkContext.defaultParallelism,
    )
    keys = ["table_name", *HOST_KEY]
    minute = epoch_minutes("date_time_key")
    with_baselines = with_trailing(
        series, keys, minute, lookback, aggs, include_current=False, tasks=tasks
    )
    baseline = [
        f"CASE place {' '.join(f'WHEN {i} THEN {name}{i}' for i in indices)} END {name}"
        for name in statistics
    ]
    return (
        unpivot_facts(with_baselines, mapping, baseline)
        .select(*SERIES_KEY, "date_time_key", "value", *statistics)
        .withColumn("z_score", F.expr("try_divide(value - baseline_mean, deviation)"))
        .filter(F.col("baseline_samples") >= min_samples)
        .filter(
            (F.abs("z_score") > z_threshold)
            & (F.abs(F.round("z_score", 6)) > z_threshold)
        )
        .drop("deviation")
    )

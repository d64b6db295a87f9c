"""Test that the skew-aware operators match Spark's built-in window functions and joins."""

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallymill.operators.ordered import (
    with_next,
    with_previous,
    with_running_aggregates,
)
from tallymill.operators.skew import find_hot_keys, mark_first, skew_join
from tallymill.operators.trailing import TRAILING_AGGREGATES, with_trailing
from tests.support import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def series(spark):
    """Return time series with gaps, negative ticks, null values and a null key."""
    rng = Random(3)
    rows = [
        (key, tick, rng.choice([None, 0.5, float(rng.randint(-9, 9))]))
        for key, length in [("long", 90), ("short", 3), ("single", 1), (None, 25)]
        for tick in rng.sample(range(-60, 60), length)
    ]
    return spark.createDataFrame(rows, "key string, tick bigint, value double").cache()


@pytest.mark.parametrize(
    ("operator", "plain"), [(with_next, F.lead), (with_previous, F.lag)]
)
@pytest.mark.parametrize("width", [1, 7, 1000])
def test_lead_and_lag_across_buckets(series, operator, plain, width):
    window = Window.partitionBy("key").orderBy("tick")
    expected_df = series.withColumn(
        "other", plain(F.struct("tick", "value")).over(window)
    )
    assert_same_rows(
        operator(
            series, ["key"], ["tick"], F.floor(F.col("tick") / width), ["tick", "value"]
        ),
        expected_df,
    )


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_across_buckets(series, keys, descending):
    window = Window.partitionBy(*keys).orderBy(F.desc("tick") if descending else "tick")
    measures = {
        agg_func.__name__: (agg_func, F.col("value"))
        for agg_func in (F.sum, F.min, F.max)
    }
    expected_df = series.withColumns(
        {
            name: agg_func(column).over(window)
            for name, (agg_func, column) in measures.items()
        }
    )
    assert_same_rows(
        with_running_aggregates(
            series, keys, ["tick"], F.floor(F.col("tick") / 7), measures, descending
        ),
        expected_df,
    )


@pytest.mark.parametrize("include_current", [True, False])
@pytest.mark.parametrize("lookback", [1, 10, 500])
def test_trailing_aggregates_match_sliding_windows(series, lookback, include_current):
    window = (
        Window.partitionBy("key")
        .orderBy("tick")
        .rangeBetween(-lookback, 0 if include_current else -1)
    )
    measures = {
        f"trailing_{agg_name}": (agg_name, "value") for agg_name in TRAILING_AGGREGATES
    }
    expected_df = series.withColumns(
        {
            name: F.expr(f"{agg_name}(value)").over(window)
            for name, (agg_name, _) in measures.items()
        }
    )
    assert_same_rows(
        with_trailing(
            series, ["key"], F.col("tick"), lookback, measures, include_current
        ),
        expected_df,
    )


def test_skew_join_handles_mismatched_join_key_types(spark, many_hot_keys):
    skewed_df = spark.range(0, 60, numPartitions=5).selectExpr(
        "if(id % 3 = 0, 1, nullif(id, 7)) AS key", "id % 2 AS copy"
    )
    lookup_df = spark.createDataFrame(
        [(1, "a"), (1, "b"), (2, "c"), (None, "d"), (99, "e")], "key int, name string"
    )
    assert_same_rows(
        skew_join(skewed_df, lookup_df, ["key"], ["copy"]),
        skewed_df.join(lookup_df, "key"),
    )


def test_mark_first_flags_exactly_one_row_among_duplicates(spark, many_hot_keys):
    skewed_df = spark.range(0, 60, numPartitions=5).selectExpr(
        "if(id < 58, 0, id) AS key", "id % 2 AS rank"
    )
    marked_df = mark_first(skewed_df, ["key"], ["rank"], "is_first")
    assert_same_rows(marked_df.drop("is_first"), skewed_df)
    assert_same_rows(
        marked_df.filter("is_first").drop("is_first"), [(0, 0), (58, 0), (59, 1)]
    )


def test_salting_distributes_hot_key_evenly(spark):
    skewed_df = spark.range(0, 1_500_000, numPartitions=32).selectExpr(
        "if(id % 3 = 0, -1, id) AS key"
    )
    assert find_hot_keys(skewed_df.filter("key >= 0"), ["key"]) is None
    salt_counts_df = (
        skewed_df.filter("key < 0")
        .groupBy(find_hot_keys(skewed_df, ["key"]).lane(["key"]))
        .count()
    )
    assert max(row_count for _, row_count in collect_rows(salt_counts_df)) < 50_000

"""Validate and ingest payments, quarantine rejected rows, and report row counts and amounts for reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymill.functions.aggregates import MONEY_TYPE, sum_money
from tallymill.functions.calendar import month_start, calendar_months_between
from tallymill.operators.skew import mark_first
from tallymill.sources.inputs import PAYMENTS
from tallymill.sources.scratch import ScratchSpace
from tallymill.sources.tables import publish_table


def classify_payments(payments: DataFrame) -> DataFrame:
    """Add ``period_month`` and ``outcome``: ``no user``, ``no amount``, ``repeat`` or ``accepted``.

    For each ``payment_id``, the earliest loaded row with both a user and an amount is accepted.
    """
    is_incomplete = F.expr("user_id IS NULL OR revenue_amount_usd IS NULL")
    dedup_order = [
        is_incomplete,
        "loaded_at",
        "payment_date",
        "user_id",
        "revenue_amount_usd",
    ]
    outcome = F.expr("""
        CASE WHEN user_id IS NULL THEN 'no user'
             WHEN revenue_amount_usd IS NULL THEN 'no amount'
             WHEN is_first THEN 'accepted'
             ELSE 'repeat' END""")
    return (
        mark_first(payments, ["payment_id"], dedup_order, "is_first")
        .withColumns({"period_month": month_start("payment_date"), "outcome": outcome})
        .drop("is_first")
    )


def ingest_payments(spark: SparkSession, payments: str, output: str) -> DataFrame:
    """Write ``payments_accepted`` and ``payments_quarantine`` under ``output``, both partitioned by month.

    Returns the row count, total amount and late-arriving row count per month and outcome, read from the written tables.
    """
    with ScratchSpace(spark) as scratch:
        classified = scratch.keep(classify_payments(PAYMENTS.read(spark, payments)))
        is_accepted = F.col("outcome") == "accepted"
        accepted = publish_table(
            classified.filter(is_accepted).drop("outcome"),
            output,
            "payments_accepted",
            "period_month",
        )
        quarantined = publish_table(
            classified.filter(~is_accepted),
            output,
            "payments_quarantine",
            "period_month",
        )
    return (
        accepted.withColumn("outcome", F.lit("accepted"))
        .unionByName(quarantined)
        .groupBy("period_month", "outcome")
        .agg(
            F.count("*").alias("row_count"),
            sum_money("revenue_amount_usd").alias("amount"),
            F.count_if(month_start("loaded_at") > F.col("period_month")).alias(
                "late_rows"
            ),
        )
    )


def compute_restatements(payments: DataFrame) -> DataFrame:
    """Compute how late-arriving payments restated each month's revenue, to show when a month can be closed.

    Returns one row per payment month and observed ``months_late`` value. ``known_revenue`` is the month's cumulative
    revenue at that point, and ``known_share`` is its fraction of the current total.
    """
    month_window = Window.partitionBy("period_month")
    return (
        payments.groupBy(
            month_start("payment_date").alias("period_month"),
            F.greatest(
                calendar_months_between("payment_date", "loaded_at"), F.lit(0)
            ).alias("months_late"),
        )
        .agg(
            F.count("*").alias("payments"),
            F.count_distinct("user_id").alias("payers"),
            sum_money("revenue_amount_usd").alias("amount"),
        )
        .withColumn(
            "known_revenue",
            F.sum("amount").over(month_window.orderBy("months_late")).cast(MONEY_TYPE),
        )
        .withColumn(
            "known_share",
            F.try_divide(
                F.col("known_revenue").cast("double"),
                F.sum("amount").over(month_window),
            ),
        )
    )

"""Per-user monthly payment timelines, the basis of all revenue reports.

Payments are first aggregated by user and month, mostly map-side before the shuffle. Downstream windows and joins
therefore see at most one row per user and calendar month, however skewed the payment counts are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.aggregates import MONEY_TYPE
from tallymill.functions.calendar import month_start, calendar_months_between

MONTHLY_REVENUE_SCHEMA = f"user_id bigint, period_month date, payments bigint, month_revenue {MONEY_TYPE}, last_loaded_at timestamp_ntz"


def monthly_revenue(payments: DataFrame) -> DataFrame:
    """Aggregate payments by user and calendar month. Payments with a null ``user_id`` form their own group."""
    return payments.groupBy(
        "user_id", month_start("payment_date").alias("period_month")
    ).agg(
        F.count("*").alias("payments"),
        F.sum("revenue_amount_usd").cast(MONEY_TYPE).alias("month_revenue"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def add_monthly_revenue(months: DataFrame, more: DataFrame) -> DataFrame:
    """Merge the :func:`monthly_revenue` results of two disjoint sets of payments."""
    return (
        months.unionByName(more)
        .groupBy("user_id", "period_month")
        .agg(
            F.sum("payments").alias("payments"),
            F.sum("month_revenue").cast(MONEY_TYPE).alias("month_revenue"),
            F.max("last_loaded_at").alias("last_loaded_at"),
        )
    )


def get_paid_months(payments: DataFrame) -> DataFrame:
    """Return monthly revenue for non-null users. A month with any payment counts as paid, regardless of amount."""
    return monthly_revenue(payments.filter("user_id IS NOT NULL"))


def get_latest_paid_month(payments: DataFrame) -> Column:
    """Return the latest paid month across all users as a scalar subquery."""
    return (
        payments.filter("user_id IS NOT NULL")
        .agg(month_start(F.max("payment_date")))
        .scalar()
    )


def build_user_timeline(months: DataFrame, wrap_years: bool = True) -> DataFrame:
    """Add the previous and next paid month and payment regularity metrics to the output of :func:`get_paid_months`.

    ``paid_share`` is the fraction of months paid between the user's first and last payment. ``coeff_mrr`` is the
    revenue report's legacy metric: the same ratio with whole years dropped from the span, so it may exceed 1.
    ``wrap_years=False`` makes the two equal.
    """
    user_window = Window.partitionBy("user_id").orderBy("period_month")
    unbounded_window = user_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    span_months = calendar_months_between("first_month", "last_month")
    return (
        months.select(
            "user_id",
            "period_month",
            "payments",
            "month_revenue",
            F.lag("period_month").over(user_window).alias("prev_pay_month"),
            F.lag("month_revenue").over(user_window).alias("prev_pay_revenue"),
            F.lead("period_month").over(user_window).alias("next_pay_month"),
            F.count("*").over(unbounded_window).alias("months"),
            F.min("period_month").over(unbounded_window).alias("first_month"),
            F.max("period_month").over(unbounded_window).alias("last_month"),
        )
        .withColumns(
            {
                "coeff_mrr": F.col("months")
                / ((span_months % 12 if wrap_years else span_months) + 1),
                "paid_share": F.col("months") / (span_months + 1),
            }
        )
        .drop("months", "first_month", "last_month")
    )


def payer_state() -> Column:
    """Classify a :func:`build_user_timeline` row as ``new``, ``retained`` or ``returned`` (paying after a gap)."""
    return F.expr("""
        CASE WHEN prev_pay_month IS NULL THEN 'new'
             WHEN add_months(prev_pay_month, 1) = period_month THEN 'retained'
             ELSE 'returned' END""")


def is_next_month_unpaid() -> Column:
    """Return whether the calendar month after a :func:`build_user_timeline` row is unpaid."""
    return ~F.col("next_pay_month").eqNullSafe(F.add_months("period_month", 1))


def compute_monthly_changes(payments: DataFrame) -> DataFrame:
    """Return each user's current and previous month's revenue, for every paid month and the month following it.

    ``state`` is a :func:`payer_state` value or ``churned``. Unpaid months and null revenue count as 0.
    """
    timeline = build_user_timeline(get_paid_months(payments)).withColumns(
        {
            "state": payer_state(),
            "lapses": is_next_month_unpaid(),
            "amount": F.coalesce("month_revenue", F.lit(0)),
        }
    )
    return timeline.selectExpr(
        "*", "explode(sequence(0, int(lapses))) AS months_later"
    ).selectExpr(
        "user_id",
        "add_months(period_month, months_later) AS period_month",
        "if(months_later = 0, state, 'churned') AS state",
        """CASE WHEN months_later = 1 THEN amount
                WHEN state = 'retained' THEN coalesce(prev_pay_revenue, 0)
                ELSE 0 END AS previous_revenue""",
        "if(months_later = 0, amount, 0) AS revenue",
    )


def join_user_games(df: DataFrame, users: DataFrame) -> DataFrame:
    """Join each row to its user's distinct games, one row per game. Rows with no match in ``users`` are dropped."""
    return df.join(users.select("user_id", "game_name").distinct(), "user_id")

"""Build the monthly recurring revenue (MRR) report, which classifies each user's paid months into movement records."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.aggregates import MONEY_TYPE, sum_money
from tallymill.operators.skew import skew_join
from tallymill.plans.revenue.timeline import (
    is_next_month_unpaid,
    monthly_revenue,
    get_paid_months,
    payer_state,
    build_user_timeline,
)
from tallymill.sources.inputs import PAID_USERS, PAYMENTS
from tallymill.sources.tables import Table

USER_ATTRIBUTES = ("game_name", "language", "has_older_device_model")
_MOVEMENT_COLUMNS = ("period_month", "user_id", "month_revenue", "type_r", "coeff_mrr")
_TYPICAL_MOVEMENTS_PER_USER = 20


def get_report_table(spark: SparkSession, output: str) -> Table:
    schema = (
        f"period_month date, user_id bigint, month_revenue {MONEY_TYPE}, type_r string, coeff_mrr double, "
        "game_name string, language string, has_older_device_model boolean"
    )
    return Table(spark, output, "mrr_report", schema, "period_month")


def explode_movements(timeline: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Explode each month of a user timeline into its movement records in a single pass.

    Dashboards depend on these conventions: a record holds the month's full revenue rather than a delta; new,
    churned and returned revenue is dated one month later; and expansion is spelled ``expantion``.
    """
    revenue = F.col("month_revenue")
    previous_revenue = F.col("prev_pay_revenue")
    state = F.col("state")

    def build_movement(
        movement_type: str, condition: Column, month_offset: int, amount: Column
    ) -> Column:
        month = F.add_months("period_month", month_offset)
        return F.when(
            condition,
            F.struct(
                F.lit(movement_type).alias("type_r"),
                month.alias("month"),
                amount.alias("amount"),
            ),
        )

    movements = F.array(
        build_movement("revenue", F.lit(True), 0, revenue),
        build_movement("new_mrr", state == "new", 1, revenue),
        build_movement("churned_revenue", is_next_month_unpaid(), 1, -revenue),
        build_movement(
            "expantion",
            (state == "retained") & (revenue > previous_revenue),
            0,
            revenue,
        ),
        build_movement(
            "contraction",
            (state == "retained") & (revenue < previous_revenue),
            0,
            -revenue,
        ),
        build_movement("back_churned_revenue", state == "returned", 1, revenue),
    )
    return (
        timeline.withColumn("state", payer_state())
        .select(
            "user_id",
            "coeff_mrr",
            *passthrough_columns,
            F.inline(movements).alias("type_r", "period_month", "month_revenue"),
        )
        .filter("type_r IS NOT NULL")
        .select(*_MOVEMENT_COLUMNS, *passthrough_columns)
    )


def build_report_from_months(
    paid_months: DataFrame, users: DataFrame, wrap_years: bool = True
) -> DataFrame:
    """Build the report from monthly aggregates. Users are joined before the explode, on fewer and narrower rows."""
    valid_users = users.filter("user_id IS NOT NULL")
    timeline = build_user_timeline(paid_months, wrap_years)
    joined = skew_join(
        valid_users,
        timeline,
        ["user_id"],
        spread_by=USER_ATTRIBUTES,
        fan_out=_TYPICAL_MOVEMENTS_PER_USER,
    )
    return explode_movements(joined, *USER_ATTRIBUTES)


def build_revenue_report(
    payments: DataFrame, users: DataFrame, wrap_years: bool = True
) -> DataFrame:
    """Return movement records enriched with user attributes, repeated for each matching row in ``users``."""
    return build_report_from_months(get_paid_months(payments), users, wrap_years)


def publish_revenue_report(
    spark: SparkSession, payments: str, users: str, output: str, wrap_years: bool = True
) -> DataFrame:
    """Write the revenue report to ``output/mrr_report``, overwriting any existing one, and return the stored table."""
    table = get_report_table(spark, output)
    table.replace(
        build_revenue_report(
            PAYMENTS.read(spark, payments), PAID_USERS.read(spark, users), wrap_years
        )
    )
    return table.read()


def build_movement_cube(payments: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate the report by month and movement type for every combination of game, language and device.

    ``rolled_up`` is a bitmask of the rolled-up attributes (4 game, 2 language, 1 device). The cube is computed on
    ``users`` rather than the much larger report. Each user then appears once per cell, so counts need no ``DISTINCT``.
    """
    grouping_sets = [
        ("user_id", *subset)
        for size in range(4)
        for subset in combinations(USER_ATTRIBUTES, size)
    ]
    user_cube = users.groupingSets(grouping_sets, "user_id", *USER_ATTRIBUTES).agg(
        F.grouping_id().cast("int").alias("rolled_up"), F.count("*").alias("user_rows")
    )
    cube_columns = ("rolled_up", *USER_ATTRIBUTES)
    return (
        explode_movements(build_user_timeline(get_paid_months(payments)))
        .join(user_cube, "user_id")
        .groupBy("period_month", "type_r", *cube_columns)
        .agg(
            F.sum("user_rows").alias("records"),
            F.count("*").alias("users"),
            F.expr("sum(user_rows * month_revenue)").cast(MONEY_TYPE).alias("amount"),
        )
    )


def reconcile_report_revenue(payments: DataFrame, users: DataFrame) -> DataFrame:
    """Reconcile reported revenue against payments for each month.

    The report excludes payments with a null ``user_id`` or no match in ``users``, and overcounts users with multiple
    rows in ``users``. ``reported = paid - no_user - unlisted + overcounted``.
    """
    user_row_counts = users.groupBy("user_id").agg(F.count("*").alias("listings"))
    revenue = F.col("month_revenue")
    match_count = F.col("listings")
    is_unmatched = F.col("user_id").isNotNull() & match_count.isNull()
    return (
        monthly_revenue(payments)
        .join(user_row_counts, "user_id", "left")
        .groupBy("period_month")
        .agg(
            sum_money(revenue).alias("paid"),
            sum_money(F.when(F.isnull("user_id"), revenue)).alias("no_user"),
            sum_money(F.when(is_unmatched, revenue)).alias("unlisted"),
            sum_money(revenue * (match_count - 1)).alias("overcounted"),
            sum_money(revenue * match_count).alias("reported"),
            F.count_if(is_unmatched).alias("unlisted_users"),
            F.count_if(match_count > 1).alias("repeated_users"),
        )
    )

"""Monthly metrics for finance and game teams: the revenue bridge, per-game KPIs and top movers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.aggregates import (
    MONEY_TYPE,
    estimate_distinct_count,
    distinct_sketch,
    sum_money,
)
from tallymill.operators.ordered import with_running_aggregates
from tallymill.operators.skew import skew_join
from tallymill.plans.revenue.timeline import (
    join_user_games,
    compute_monthly_changes,
    get_paid_months,
)
from tallymill.sources.scratch import materialize

_REVENUE_BAND_USD = 1000


def compute_revenue_bridge(payments: DataFrame) -> DataFrame:
    """Break down each month's change from opening to closing revenue into five movements that reconcile exactly.

    Months with no payments or churn are filled with zeros.
    """
    state = F.col("state")
    delta = F.col("revenue") - F.col("previous_revenue")
    amounts = {
        "opening": F.col("previous_revenue"),
        "new_amount": F.when(state == "new", delta),
        "returned_amount": F.when(state == "returned", delta),
        "expansion": F.when((state == "retained") & (delta > 0), delta),
        "contraction": F.when((state == "retained") & (delta < 0), delta),
        "churned_amount": F.when(state == "churned", delta),
        "closing": F.col("revenue"),
    }
    totals = F.struct(
        *[sum_money(amount).alias(name) for name, amount in amounts.items()]
    )
    calendar = (
        compute_monthly_changes(payments)
        .groupBy("period_month")
        .agg(totals.alias("totals"))
        .selectExpr(
            "sequence(min(period_month), max(period_month), interval 1 month) AS months",
            "map_from_entries(collect_list(struct(period_month, totals))) AS totals_by_month",
        )
    )
    return (
        calendar.withColumn("period_month", F.explode("months"))
        .withColumn("totals", F.try_element_at("totals_by_month", "period_month"))
        .selectExpr(
            "period_month",
            *[f"coalesce(totals.{name}, 0) AS {name}" for name in amounts],
        )
    )


def compute_game_kpis(payments: DataFrame, users: DataFrame) -> DataFrame:
    """Compute payer counts, revenue per payer, payer churn and net revenue retention for each game and month."""
    state = F.col("state")
    return (
        join_user_games(compute_monthly_changes(payments), users)
        .groupBy("game_name", "period_month")
        .agg(
            F.count_if(state != "churned").alias("payers"),
            F.count_if(state == "new").alias("new_payers"),
            F.count_if(state == "retained").alias("kept_payers"),
            F.count_if(state == "churned").alias("lost_payers"),
            sum_money("revenue").alias("revenue"),
            sum_money(F.when(state == "retained", F.col("revenue"))).alias(
                "kept_revenue"
            ),
            sum_money("previous_revenue").alias("previous_revenue"),
        )
        .selectExpr(
            "game_name",
            "period_month",
            "payers",
            "revenue",
            "try_divide(double(revenue), payers) AS arppu",
            "new_payers",
            "lost_payers",
            "try_divide(lost_payers, lost_payers + kept_payers) AS churn_rate",
            "try_divide(double(kept_revenue), double(previous_revenue)) AS net_retention",
        )
    )


def rank_top_movers(
    payments: DataFrame, users: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the users with the ``top_n`` largest revenue gains and losses for each game and month.

    Spark pushes the limit on ``place`` down to each task before the shuffle, so no single task has to sort all rows
    for a game and month.
    """
    partition_columns = ("game_name", "period_month", "direction")
    rank_window = Window.partitionBy(*partition_columns).orderBy(
        F.abs("delta").desc(), "user_id"
    )
    changes = compute_monthly_changes(payments).withColumn(
        "delta", F.expr("revenue - previous_revenue").cast(MONEY_TYPE)
    )
    return (
        join_user_games(changes.filter("delta != 0"), users)
        .withColumn("direction", F.expr("if(delta > 0, 'gain', 'loss')"))
        .select(
            *partition_columns,
            F.row_number().over(rank_window).alias("place"),
            "user_id",
            "previous_revenue",
            "revenue",
            "delta",
        )
        .filter(F.col("place") <= top_n)
    )


def compute_lifetime_value(payments: DataFrame) -> DataFrame:
    """Rank all payers by descending lifetime revenue, with their decile and cumulative revenue share.

    Ranking runs on distinct revenue values instead of users, in $1,000 buckets of at most 100,000 values each. Only the
    bucket totals are summed in a single partition: $10 trillion of revenue cannot fill more than 150,000 buckets.
    """
    payers = materialize(
        get_paid_months(payments)
        .groupBy("user_id")
        .agg(
            sum_money("month_revenue").alias("revenue"),
            F.count("*").alias("paid_months"),
            F.min("period_month").alias("first_month"),
        )
    )
    running_totals = with_running_aggregates(
        payers.groupBy("revenue").agg(F.count("*").alias("tied")),
        keys=[],
        order=["revenue"],
        slice_by=F.floor(F.col("revenue") / _REVENUE_BAND_USD),
        measures={
            "users_so_far": (F.sum, F.col("tied")),
            "revenue_so_far": (F.sum, F.expr("tied * revenue")),
        },
        descending=True,
    )
    grand_totals = payers.agg(
        F.expr("struct(count(*) AS users, sum(revenue) AS revenue)")
    ).scalar()
    revenue_ranks = running_totals.withColumn("overall", grand_totals).selectExpr(
        "revenue",
        "users_so_far - tied + 1 AS revenue_rank",
        "int(1 + 10 * (users_so_far - tied) div overall.users) AS decile",
        "try_divide(double(revenue_so_far), double(overall.revenue)) AS cumulative_share",
    )
    ranked = skew_join(payers, revenue_ranks, ["revenue"], spread_by=["user_id"])
    return ranked.select(*payers.columns, "revenue_rank", "decile", "cumulative_share")


def estimate_trailing_payers(
    payments: DataFrame, users: DataFrame, window_days: int = 30
) -> DataFrame:
    """Count payments and estimate distinct payers over the trailing ``window_days`` days for each game and day.

    Payers are pre-aggregated into one sketch per game and day, so only the sketches are exploded across report dates.
    """
    payment_day = F.col("payment_date").cast("date")
    user_days = payments.groupBy("user_id", payment_day.alias("day")).agg(
        F.count("*").alias("payments")
    )
    return (
        join_user_games(user_days, users)
        .groupBy("game_name", "day")
        .agg(
            F.sum("payments").alias("payments"),
            distinct_sketch("user_id").alias("payers"),
        )
        .withColumn(
            "last_day",
            F.least(
                F.date_add("day", window_days - 1),
                payments.agg(F.max(payment_day)).scalar(),
            ),
        )
        .withColumn("report_date", F.explode(F.sequence("day", "last_day")))
        .groupBy("game_name", "report_date")
        .agg(
            F.sum("payments").alias("payments"),
            estimate_distinct_count("payers").alias("payers"),
        )
    )

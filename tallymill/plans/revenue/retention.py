"""Payer retention analysis: cohorts, paying streaks, survival curves and payer state forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.aggregates import sum_money
from tallymill.functions.calendar import calendar_months_between
from tallymill.plans.revenue.timeline import (
    join_user_games,
    get_latest_paid_month,
    get_paid_months,
    payer_state,
    build_user_timeline,
)

PAYER_STATES = ("new", "retained", "returned", "churned", "dormant")


def compute_cohort_retention(payments: DataFrame) -> DataFrame:
    """Compute retention and cumulative revenue per user by first-payment cohort, through the latest paid month."""
    cohort_window = Window.partitionBy("cohort_month").orderBy("month_offset")
    cohort_activity = (
        get_paid_months(payments)
        .withColumn(
            "cohort_month", F.min("period_month").over(Window.partitionBy("user_id"))
        )
        .groupBy(
            "cohort_month",
            calendar_months_between("cohort_month", "period_month").alias(
                "month_offset"
            ),
        )
        .agg(
            F.count("*").alias("active_users"),
            sum_money("month_revenue").alias("revenue"),
        )
        .withColumn(
            "last_offset",
            calendar_months_between("cohort_month", get_latest_paid_month(payments)),
        )
        .withColumns(
            {
                "cohort_users": F.first("active_users").over(cohort_window),
                "revenue_so_far": F.sum("revenue").over(cohort_window),
                "quiet_until": F.coalesce(
                    F.lead("month_offset").over(cohort_window) - 1, "last_offset"
                ),
            }
        )
    )
    return cohort_activity.selectExpr(
        "*", "explode(sequence(0, quiet_until - month_offset)) AS quiet_months"
    ).selectExpr(
        "cohort_month",
        "month_offset + quiet_months AS month_offset",
        "cohort_users",
        "if(quiet_months = 0, active_users, 0) AS active_users",
        "if(quiet_months = 0, active_users, 0) / cohort_users AS retention",
        "if(quiet_months = 0, revenue, 0) AS revenue",
        "double(revenue_so_far) / cohort_users AS value_per_user",
    )


def compute_paying_streaks(payments: DataFrame) -> DataFrame:
    """Return one row per user and streak of consecutive paid months, with its revenue and the preceding gap."""
    user_window = Window.partitionBy("user_id").orderBy("period_month")
    return (
        get_paid_months(payments)
        .withColumn("month_before", F.lag("period_month").over(user_window))
        .withColumn(
            "pause", calendar_months_between("month_before", "period_month") - 1
        )
        .withColumn(
            "streak_no",
            F.count_if(~F.col("pause").eqNullSafe(0)).over(user_window).cast("int"),
        )
        .groupBy("user_id", "streak_no")
        .agg(
            F.min("period_month").alias("first_month"),
            F.max("period_month").alias("last_month"),
            F.count("*").cast("int").alias("months"),
            sum_money("month_revenue").alias("revenue"),
            F.min_by("pause", "period_month").alias("pause_months"),
        )
        .withColumn("is_open", F.col("last_month") == get_latest_paid_month(payments))
    )


def compute_survival_curve(streaks: DataFrame) -> DataFrame:
    """Compute Kaplan-Meier curves for first and returning streaks from :func:`compute_paying_streaks`.

    Open streaks are right-censored at their current length, since it is not yet known whether they will continue.
    """
    duration_window = Window.partitionBy("kind").orderBy("months")
    longer_streaks_window = duration_window.rowsBetween(1, Window.unboundedFollowing)
    duration_counts = (
        streaks.groupBy(
            F.expr("if(streak_no = 1, 'first', 'returning')").alias("kind"), "months"
        )
        .agg(
            F.count_if(~F.col("is_open")).alias("closed"),
            F.count_if("is_open").alias("open"),
        )
        .withColumns(
            {
                "longer": F.coalesce(
                    F.expr("sum(closed + open)").over(longer_streaks_window), F.lit(0)
                ),
                "from_month": F.lag("months", default=0).over(duration_window) + 1,
            }
        )
    )
    risk_table = duration_counts.selectExpr(
        "*", "explode(sequence(from_month, months)) AS month_no"
    ).selectExpr(
        "kind",
        "month_no",
        "longer + closed + if(month_no < months, open, 0) AS at_risk",
        "if(month_no = months, closed, 0) AS ended",
        "if(month_no = months, open, 0) AS censored",
    )
    monthly_survival_rate = F.expr("1 - coalesce(try_divide(ended, at_risk), 0)")
    cumulative_window = Window.partitionBy("kind").orderBy("month_no")
    return risk_table.withColumn(
        "survival", F.product(monthly_survival_rate).over(cumulative_window)
    )


def _build_state_transitions(payments: DataFrame) -> DataFrame:
    """Return each user's monthly ``state`` and ``next_state`` (null in the latest month) from their first payment."""
    timeline = build_user_timeline(get_paid_months(payments)).withColumn(
        "until",
        F.coalesce(F.add_months("next_pay_month", -1), get_latest_paid_month(payments)),
    )
    paid_months = timeline.select(
        "user_id",
        payer_state().alias("paid_state"),
        F.isnotnull("next_pay_month").alias("pays_again"),
        calendar_months_between("period_month", "until").alias("pause"),
    )
    return paid_months.selectExpr(
        "*", "explode(sequence(0, pause)) AS idle"
    ).selectExpr(
        "user_id",
        "CASE idle WHEN 0 THEN paid_state WHEN 1 THEN 'churned' ELSE 'dormant' END AS state",
        """CASE WHEN idle < pause THEN if(idle = 0, 'churned', 'dormant')
                WHEN pays_again THEN if(idle = 0, 'retained', 'returned') END AS next_state""",
    )


def forecast_payer_states(
    payments: DataFrame, users: DataFrame, horizon_months: int = 12
) -> DataFrame:
    """Forecast the number of existing users in each payer state, per game, for the next ``horizon_months`` months.

    Uses a Markov chain with each game's observed monthly transition rates. States with no observed outgoing
    transitions are treated as absorbing.
    """
    transition_counts = F.array(
        *[F.count_if(F.col("next_state") == state) for state in PAYER_STATES]
    )
    transition_rates = (
        join_user_games(_build_state_transitions(payments), users)
        .groupBy("game_name", "state")
        .agg(
            F.count("next_state").alias("moves"),
            transition_counts.alias("moves_to"),
            F.count("*").alias("user_months"),
        )
        .withColumn("states", F.lit(list(PAYER_STATES)))
        .selectExpr(
            "game_name",
            "states",
            """struct(
                int(array_position(states, state)) - 1 AS place,
                double(user_months - moves) AS users_now,
                zip_with(states, moves_to, (target, n) -> if(moves > 0, n / moves, double(target = state))) AS rates
            ) AS origin""",
        )
    )
    markov_chains = transition_rates.groupBy("game_name", "states").agg(
        F.sort_array(F.collect_list("origin")).alias("origins")
    )
    initial_counts_sql = "transform(states, (s, i) -> aggregate(origins, 0d, (n, o) -> n + if(o.place = i, o.users_now, 0)))"
    next_counts_sql = "transform(states, (s, i) -> aggregate(origins, 0d, (n, o) -> n + counts[o.place] * o.rates[i]))"
    forecast_sql = f"aggregate(sequence(1, months_ahead), {initial_counts_sql}, (counts, month) -> {next_counts_sql})"
    return markov_chains.selectExpr(
        "*", f"explode(sequence(1, {horizon_months})) AS months_ahead"
    ).selectExpr(
        "game_name",
        "months_ahead",
        f"inline(arrays_zip(states, {forecast_sql})) AS (state, users)",
    )

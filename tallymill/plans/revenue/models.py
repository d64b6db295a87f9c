"""Payer models: churn prediction, future revenue prediction and segmentation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.aggregates import sum_money
from tallymill.functions.calendar import calendar_months_between
from tallymill.operators.clustering import with_cluster
from tallymill.operators.learning import fit_classifier, fit_regressor, with_probability
from tallymill.plans.revenue.timeline import get_latest_paid_month, get_paid_months
from tallymill.sources.scratch import materialize
from tallymill.sources.tables import publish_table

HOLDOUT_MONTHS = 3
_LOG_REVENUE_BIN_WIDTH = 0.1
_PROFILE_FEATURES = ("game", "language", "older_device")


def _log_amount(amount: Column | str) -> Column:
    return F.log1p(F.greatest(amount, F.lit(0)).cast("double"))


def _get_paid_months_with_age(payments: DataFrame) -> DataFrame:
    """Return paid months with ``age``, the number of months before the latest paid month across all users."""
    return get_paid_months(payments).withColumn(
        "age", calendar_months_between("period_month", get_latest_paid_month(payments))
    )


def _with_user_profile(df: DataFrame, users: DataFrame) -> DataFrame:
    """Left join profile attributes, aggregated to one row per user. Users missing from ``users`` get nulls."""
    profiles = users.groupBy("user_id").agg(
        F.min("game_name").alias("game"),
        F.min(F.lower(F.trim("language"))).alias("language"),
        F.bool_or("has_older_device_model").alias("older_device"),
    )
    return df.join(profiles, "user_id", "left")


def churn_model(payments: DataFrame, users: DataFrame, output: str) -> DataFrame:
    """Train a next-month churn classifier and return its scores for the three latest months with known labels.

    To avoid leakage, features use no data after their month and training ends before the holdout period. The model is
    saved to ``output/churn_model`` and the scores for the latest month's payers to ``output/churn_scores``.
    """
    history_window = Window.partitionBy("user_id").orderBy(F.desc("age"))
    age = F.col("age")
    cumulative_paid_months = F.count("*").over(history_window)
    tenure = F.max(age).over(history_window) - age + 1
    features = {
        "log_streak": F.log(
            F.min(F.when(F.col("starts_streak"), age)).over(history_window) - age + 1
        ),
        "log_paid_months": F.log(cumulative_paid_months),
        "paid_share": cumulative_paid_months / tenure,
        "log_revenue": _log_amount("month_revenue"),
        "log_mean_revenue": _log_amount(F.avg("month_revenue").over(history_window)),
        "log_payments": F.log("payments"),
    }
    paid_months = _get_paid_months_with_age(payments).withColumns(
        {
            "starts_streak": ~F.lag(age).over(history_window).eqNullSafe(age + 1),
            "churned": (~F.lead(age).over(history_window).eqNullSafe(age - 1)).cast(
                "int"
            ),
        }
    )
    examples = materialize(_with_user_profile(paid_months.withColumns(features), users))

    model = fit_classifier(
        examples.filter(age > HOLDOUT_MONTHS),
        "churned",
        [*features, *_PROFILE_FEATURES],
    )
    model.write().overwrite().save(f"{output}/churn_model")
    scored = with_probability(examples, model, "churn_probability")
    publish_table(
        scored.filter(age == 0).select("user_id", "period_month", "churn_probability"),
        output,
        "churn_scores",
    )
    holdout = scored.filter(age.between(1, HOLDOUT_MONTHS))
    return holdout.select("user_id", "period_month", "churned", "churn_probability")


def future_value_model(payments: DataFrame, users: DataFrame, output: str) -> DataFrame:
    """Predict each existing payer's revenue for the last three months from their earlier history.

    Each snapshot holds a user's features as of a cutoff month, labelled with the next three months' revenue. The model
    is trained on all earlier quarterly snapshots and saved to ``output/future_value_model``. The target is
    log-transformed, so the model predicts a typical amount rather than a mean dominated by the few largest accounts.
    """
    months_before_cutoff = F.col("age") - F.col("cutoff")
    revenue = F.col("month_revenue")
    is_known_at_cutoff = months_before_cutoff >= 0
    horizon_months = F.lit(HOLDOUT_MONTHS)
    max_cutoff_age = F.greatest(
        F.max("age").over(Window.partitionBy("user_id")), horizon_months
    )

    def sum_revenue_between(min_offset: int, max_offset: int) -> Column:
        return sum_money(
            F.when(months_before_cutoff.between(min_offset, max_offset), revenue)
        )

    snapshots = (
        _get_paid_months_with_age(payments)
        .withColumn(
            "cutoffs", F.sequence(horizon_months, max_cutoff_age, horizon_months)
        )
        .withColumn("cutoff", F.explode("cutoffs"))
        .groupBy("user_id", "cutoff")
        .agg(
            sum_revenue_between(-HOLDOUT_MONTHS, -1).alias("actual_revenue"),
            sum_revenue_between(0, HOLDOUT_MONTHS - 1).alias("recent_revenue"),
            _log_amount(F.avg(F.when(is_known_at_cutoff, revenue))).alias(
                "log_mean_revenue"
            ),
            F.min(F.when(is_known_at_cutoff, months_before_cutoff)).alias(
                "idle_months"
            ),
            F.count_if(is_known_at_cutoff).alias("paid_months"),
        )
        .filter("paid_months > 0")
    )
    is_active = F.expr("double(idle_months = 0)")
    recency_weight = F.expr("exp(-idle_months / 2)")
    features = {
        "is_active": is_active,
        "warmth": recency_weight,
        "log_recent_revenue": _log_amount("recent_revenue"),
        "active_spend": is_active * F.col("log_mean_revenue"),
        "active_loyalty": is_active * F.log("paid_months"),
        "loyal_spend": is_active * F.log("paid_months") * F.col("log_mean_revenue"),
        "warm_spend": recency_weight * F.col("log_mean_revenue"),
        "active_on_older_device": is_active * F.col("older_device").cast("double"),
    }
    examples = materialize(_with_user_profile(snapshots, users).withColumns(features))

    is_holdout = F.col("cutoff") == HOLDOUT_MONTHS
    training = examples.filter(~is_holdout).withColumn(
        "log_actual", _log_amount("actual_revenue")
    )
    model = fit_regressor(training, "log_actual", [*features, "game"])
    model.write().overwrite().save(f"{output}/future_value_model")
    predicted_revenue = F.expm1(F.greatest("prediction", F.lit(0.0))).alias(
        "predicted_revenue"
    )
    return model.transform(examples.filter(is_holdout)).select(
        "user_id", "recent_revenue", "actual_revenue", predicted_revenue
    )


def segment_payers(payments: DataFrame, num_segments: int = 5) -> DataFrame:
    """Cluster payers on standardised RFM features: recency, frequency and log revenue."""
    payers = materialize(
        _get_paid_months_with_age(payments)
        .groupBy("user_id")
        .agg(
            F.min("age").alias("idle_months"),
            F.count("*").alias("paid_months"),
            sum_money("month_revenue").alias("revenue"),
        )
    )
    features = {
        "recency": F.col("idle_months"),
        "frequency": F.col("paid_months"),
        "spend": _log_amount("revenue"),
    }
    feature_stats = payers.agg(
        *[
            F.array(F.avg(feature), F.stddev_pop(feature))
            for feature in features.values()
        ]
    ).first()
    standardised = {
        name: (feature - mean) / stddev if stddev else F.lit(0.0)
        for (name, feature), (mean, stddev) in zip(features.items(), feature_stats)
    }
    # Each grid cell is two month counts and a log-revenue bin, so the date range and money type bound the cardinality.
    grid_cell = F.struct(
        "idle_months",
        "paid_months",
        F.floor(features["spend"] / _LOG_REVENUE_BIN_WIDTH),
    )
    return with_cluster(
        payers.withColumns(standardised),
        list(features),
        grid_cell,
        num_segments,
        "segment",
    ).drop(*features)

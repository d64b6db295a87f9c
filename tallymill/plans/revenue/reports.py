"""Revenue report entry points. Each takes an input folder containing ``game_payments`` and ``paid_users``.

Reports that persist tables or models write them to ``output``, which defaults to a scratch directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymill.plans.revenue import ingest, kpis, models, report, retention, timeline
from tallymill.sources.inputs import PAID_USERS, PAYMENTS
from tallymill.sources.scratch import resolve_output_folder


def _read_payments_and_users(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return PAYMENTS.read_in(spark, folder), PAID_USERS.read_in(spark, folder)


def mrr_report(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish each user's monthly revenue and MRR movements, enriched with game, language and device."""
    return report.publish_revenue_report(
        spark,
        PAYMENTS.path_in(folder),
        PAID_USERS.path_in(folder),
        resolve_output_folder(spark, output),
    )


def payments_ingest(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write valid payments, quarantine rejected rows and return a monthly summary of both."""
    return ingest.ingest_payments(
        spark, PAYMENTS.path_in(folder), resolve_output_folder(spark, output)
    )


def mrr_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly revenue restatements caused by late-arriving payments."""
    return ingest.compute_restatements(PAYMENTS.read_in(spark, folder))


def mrr_user_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's paid months with the previous and next paid month and payment regularity metrics."""
    return timeline.build_user_timeline(
        timeline.get_paid_months(PAYMENTS.read_in(spark, folder))
    )


def mrr_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Return each MRR movement exactly once, before the join to ``paid_users`` can drop or duplicate rows."""
    return report.explode_movements(mrr_user_timeline(spark, folder))


def mrr_movement_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate MRR movements for every filter combination of game, language and device."""
    return report.build_movement_cube(*_read_payments_and_users(spark, folder))


def mrr_join_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile reported revenue against source payments by month."""
    return report.reconcile_report_revenue(*_read_payments_and_users(spark, folder))


def mrr_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Break down the change from each month's opening to closing revenue into additive movements."""
    return kpis.compute_revenue_bridge(PAYMENTS.read_in(spark, folder))


def mrr_game_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Compute payer count, revenue per payer, churn and net retention per game and month."""
    return kpis.compute_game_kpis(*_read_payments_and_users(spark, folder))


def mrr_top_movers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten largest revenue gains and losses per game and month."""
    return kpis.rank_top_movers(*_read_payments_and_users(spark, folder))


def mrr_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all payers by lifetime revenue and compute the cumulative revenue share."""
    return kpis.compute_lifetime_value(PAYMENTS.read_in(spark, folder))


def mrr_trailing_payers_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct payers over a trailing 30-day window, per game and day."""
    return kpis.estimate_trailing_payers(*_read_payments_and_users(spark, folder))


def mrr_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute retention and cumulative revenue per user for each monthly cohort."""
    return retention.compute_cohort_retention(PAYMENTS.read_in(spark, folder))


def mrr_paying_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's streaks of consecutive paid months."""
    return retention.compute_paying_streaks(PAYMENTS.read_in(spark, folder))


def mrr_survival_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute survival curves for first and returning paying streaks."""
    return retention.compute_survival_curve(mrr_paying_streaks(spark, folder))


def mrr_payer_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast paying, churned and dormant users per game over the next twelve months."""
    return retention.forecast_payer_states(*_read_payments_and_users(spark, folder))


def mrr_churn_model(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Train and save a churn model, and score the held-out months."""
    return models.churn_model(
        *_read_payments_and_users(spark, folder), resolve_output_folder(spark, output)
    )


def mrr_future_value_model(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Train and save a model of next-quarter revenue, and score the last quarter."""
    return models.future_value_model(
        *_read_payments_and_users(spark, folder), resolve_output_folder(spark, output)
    )


def mrr_payer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Group payers into five segments by recency, frequency and monetary value (RFM)."""
    return models.segment_payers(PAYMENTS.read_in(spark, folder))

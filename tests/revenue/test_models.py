"""Evaluate the payer models on holdout data."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tallymill.plans.revenue import models, reports, sql
from tallymill.sources.inputs import PAID_USERS, PAYMENTS
from tests.support import (
    area_under_roc,
    assert_same_rows,
    log_loss,
    make_payment,
    collect_rows,
    run_sql,
    write_inputs,
)

MONTHS_WITH_AGE_SQL = f"""
SELECT *, date_diff('month', period_month, max(period_month) OVER ()) AS age,
       (next_pay_month IS DISTINCT FROM period_month + INTERVAL 1 MONTH)::INT AS churned
FROM ({sql.USER_TIMELINE})"""
HOLDOUT_EXAMPLES_SQL = f"SELECT user_id, period_month, churned FROM ({MONTHS_WITH_AGE_SQL}) WHERE age BETWEEN 1 AND 3"
LAST_TWO_QUARTERS_SQL = f"""
SELECT user_id, ifnull(sum(month_revenue) FILTER (age BETWEEN 3 AND 5), 0),
       ifnull(sum(month_revenue) FILTER (age < 3), 0)
FROM ({MONTHS_WITH_AGE_SQL}) GROUP BY user_id HAVING max(age) >= 3"""


@pytest.fixture(params=["sf0.01", "sf0.1"])
def realistic(request, data_dir) -> str:
    return f"{data_dir}/{request.param}"


def test_churn_model_outperforms_base_rate(spark, realistic, tmp_path):
    predictions = collect_rows(reports.mrr_churn_model(spark, realistic, str(tmp_path)))
    assert_same_rows(
        [row[:3] for row in predictions],
        collect_rows(run_sql(realistic, HOLDOUT_EXAMPLES_SQL)),
    )

    _, _, labels, scores = zip(*predictions)
    summary_sql = f"SELECT avg(churned) FILTER (age > 3), count(*) FILTER (age = 0) FROM ({MONTHS_WITH_AGE_SQL})"
    ((base_rate, latest_payer_count),) = collect_rows(run_sql(realistic, summary_sql))
    assert area_under_roc(labels, scores) >= 0.66
    assert log_loss(labels, scores) < log_loss(labels, [base_rate] * len(labels))
    assert spark.read.parquet(f"{tmp_path}/churn_scores").count() == latest_payer_count
    assert PipelineModel.load(f"{tmp_path}/churn_model").stages


def test_future_value_model_outperforms_last_quarter_baseline(
    spark, realistic, tmp_path
):
    predictions = collect_rows(
        reports.mrr_future_value_model(spark, realistic, str(tmp_path))
    )
    assert_same_rows(
        [row[:3] for row in predictions],
        collect_rows(run_sql(realistic, LAST_TWO_QUARTERS_SQL)),
    )
    assert min(row[3] for row in predictions) >= 0

    baseline, actual, predicted = np.log1p(
        np.array([row[1:] for row in predictions], float).clip(0)
    ).T
    assert np.mean((predicted - actual) ** 2) <= 0.85 * np.mean(
        (baseline - actual) ** 2
    )
    assert PipelineModel.load(f"{tmp_path}/future_value_model").stages


@pytest.mark.parametrize(
    ("model", "first_unseen_day", "compared", "score"),
    [
        (
            models.churn_model,
            "2021-10-01",
            "period_month = '2021-09-01'",
            "churn_probability",
        ),
        (models.future_value_model, "2021-10-01", "true", "predicted_revenue"),
    ],
)
def test_future_payments_do_not_leak_into_scores(
    spark, awkward, tmp_path, model, first_unseen_day, compared, score
):
    payments_df = PAYMENTS.read_in(spark, awkward)
    users_df = PAID_USERS.read_in(spark, awkward)
    perturbed_df = payments_df.withColumn(
        "user_id", F.expr(f"user_id + int(payment_date >= '{first_unseen_day}')")
    )
    scores = [
        collect_rows(
            model(df, users_df, str(tmp_path)).filter(compared).select("user_id", score)
        )
        for df in (payments_df, perturbed_df.repartition(3))
    ]
    assert scores[0]
    assert_same_rows(*scores, tolerance=1e-5)


@pytest.mark.parametrize(
    "days",
    [[], ["2021-01-01", "2021-04-01"], ["2020-01-01", "2021-01-01", "2021-04-01"]],
)
def test_models_score_with_insufficient_training_data(spark, tmp_path, days):
    input_dir = write_inputs(
        tmp_path, game_payments=[make_payment(1, day, None) for day in days]
    )
    churn_predictions = collect_rows(reports.mrr_churn_model(spark, input_dir))
    value_predictions = collect_rows(reports.mrr_future_value_model(spark, input_dir))
    assert len(churn_predictions) == len(value_predictions) == bool(days)
    assert all(0 < row[-1] < 1 for row in churn_predictions)
    assert all(row[-1] == 0 for row in value_predictions)


def test_segments_are_compact_converged_and_deterministic(spark, realistic):
    segments_df = reports.mrr_payer_segments(spark, realistic)
    _, recency, frequency, revenue, segment_ids = np.array(
        collect_rows(segments_df), float
    ).T
    features = np.column_stack([recency, frequency, np.log1p(revenue.clip(0))])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    sq_distances = np.column_stack(
        [
            ((features - features[segment_ids == k].mean(axis=0)) ** 2).sum(axis=1)
            for k in range(5)
        ]
    )

    assert set(segment_ids) == set(range(5))
    assert np.mean(sq_distances.argmin(axis=1) == segment_ids) >= 0.98
    assert (
        sq_distances[np.arange(len(features)), segment_ids.astype(int)].sum()
        <= 0.32 * (features**2).sum()
    )
    assert_same_rows(
        models.segment_payers(PAYMENTS.read_in(spark, realistic).repartition(7)),
        segments_df,
    )


@pytest.mark.parametrize("distinct_points", [0, 1, 3, 5, 6])
def test_near_identical_payers_fill_as_many_segments_as_possible(
    spark, tmp_path, distinct_points
):
    payments = [
        make_payment(user_id, "2021-01-01", f"100.0{user_id // 2}")
        for user_id in range(2 * distinct_points)
    ]
    segments_df = reports.mrr_payer_segments(
        spark, write_inputs(tmp_path, game_payments=payments)
    )
    assignments = set(collect_rows(segments_df.select("revenue", "segment")))
    assert len(assignments) == distinct_points
    assert {segment for _, segment in assignments} == set(
        range(min(distinct_points, 5))
    )

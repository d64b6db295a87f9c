"""Tests that the CLI runs jobs with the given options."""

import pytest

from tallymill.cli import main
from tallymill.jobs import JOBS
from tallymill.plans.revenue import sql
from tallymill.plans.web.landing import DuplicateParamKeyError
from tests.support import assert_matches_sql


@pytest.mark.parametrize("job", JOBS)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([job, "--help"])
    assert "--output" in capsys.readouterr().out


def test_revenue_report(spark, awkward, tmp_path):
    input_args = [
        "--payments",
        f"{awkward}/game_payments.parquet",
        "--users",
        f"{awkward}/paid_users.parquet",
    ]
    main(
        ["revenue-report", *input_args, "--output", str(tmp_path), "--no-wrap-years"],
        spark,
    )
    assert (
        spark.read.parquet(f"{tmp_path}/mrr_report")
        .selectExpr("max(coeff_mrr)")
        .first()[0]
        == 1
    )


def test_strict_landing_report(spark, awkward, tmp_path):
    events_path = f"{awkward}/web_events.parquet"
    with pytest.raises(DuplicateParamKeyError):
        main(
            [
                "landing-report",
                "--events",
                events_path,
                "--output",
                str(tmp_path),
                "--strict",
            ],
            spark,
        )


def test_report_by_name(spark, awkward, tmp_path):
    main(
        [
            "report",
            "--name",
            "mrr_bridge",
            "--inputs",
            awkward,
            "--output",
            str(tmp_path),
        ],
        spark,
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/results/mrr_bridge"),
        awkward,
        sql.REVENUE_BRIDGE,
    )


def test_unknown_report_error_lists_available_reports(spark, awkward, tmp_path):
    with pytest.raises(ValueError, match="mrr_bridge"):
        main(
            [
                "report",
                "--name",
                "nothing",
                "--inputs",
                awkward,
                "--output",
                str(tmp_path),
            ],
            spark,
        )

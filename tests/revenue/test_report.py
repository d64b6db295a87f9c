"""Tests for the revenue report on hand-computed cases and for the jobs that publish and refresh it."""

from collections import Counter
from datetime import date

import pytest

from tallymill.plans.revenue import reports, sql
from tallymill.plans.revenue.refresh import refresh_revenue_report
from tallymill.plans.revenue.report import get_report_table, build_revenue_report
from tallymill.sources.inputs import PAID_USERS, PAYMENTS
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    failing_write,
    make_payment,
    get_physical_plan,
    collect_rows,
    write_inputs,
)


def parse_month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


@pytest.fixture
def five_payers(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path,
        game_payments=[
            make_payment(1, "2024-01-05", 10),
            make_payment(1, "2024-01-31 23:59:59.999999", 5),
            make_payment(1, "2024-02-01", 20),
            make_payment(1, "2024-04-09", 8),
            make_payment(2, "2024-03-01", 7),
            make_payment(3, "2024-03-02", 9),
            make_payment(4, "2020-01-10", 6),
            make_payment(4, "2021-03-10", 6),
            make_payment(5, "2024-01-01", 10),
            make_payment(5, "2024-02-01", 4),
            make_payment(None, "2024-02-01", 99),
        ],
        paid_users=[
            (user_id, game, "en", False)
            for user_id, game in zip([1, 2, 2, 4, 5, None], "AABAAA")
        ],
    )
    return PAYMENTS.read_in(spark, input_dir), PAID_USERS.read_in(spark, input_dir)


def test_mrr_movements_for_expansion_churn_and_reactivation(five_payers):
    report_df = build_revenue_report(*five_payers).filter("user_id = 1")
    assert Counter(
        collect_rows(
            report_df.select("type_r", "period_month", "month_revenue", "coeff_mrr")
        )
    ) == Counter(
        [
            ("revenue", parse_month("2024-01"), 15, 0.75),
            ("revenue", parse_month("2024-02"), 20, 0.75),
            ("revenue", parse_month("2024-04"), 8, 0.75),
            ("new_mrr", parse_month("2024-02"), 15, 0.75),
            ("expantion", parse_month("2024-02"), 20, 0.75),
            ("churned_revenue", parse_month("2024-03"), -20, 0.75),
            ("churned_revenue", parse_month("2024-05"), -8, 0.75),
            ("back_churned_revenue", parse_month("2024-05"), 8, 0.75),
        ]
    )


def test_contraction_reports_full_monthly_revenue_not_delta(five_payers):
    contraction_df = build_revenue_report(*five_payers).filter("type_r = 'contraction'")
    assert collect_rows(
        contraction_df.select("user_id", "period_month", "month_revenue")
    ) == [(5, parse_month("2024-02"), -4)]


def test_user_join_drops_unmatched_users_and_fans_out_on_duplicates(five_payers):
    assert dict(
        collect_rows(build_revenue_report(*five_payers).groupBy("user_id").count())
    ) == {1: 8, 2: 6, 4: 6, 5: 5}


@pytest.mark.parametrize(("wrap_years", "expected"), [(True, 2 / 3), (False, 2 / 15)])
def test_mrr_coefficient_over_fourteen_months(five_payers, wrap_years, expected):
    report_df = build_revenue_report(*five_payers, wrap_years=wrap_years).filter(
        "user_id = 4"
    )
    assert set(collect_rows(report_df.select("coeff_mrr"))) == {(expected,)}


def test_new_and_reactivation_counts_sum_to_churn_count(spark, typical):
    counts_by_type = dict(
        collect_rows(reports.mrr_movements(spark, typical).groupBy("type_r").count())
    )
    assert (
        counts_by_type["new_mrr"] + counts_by_type["back_churned_revenue"]
        == counts_by_type["churned_revenue"]
    )


def test_report_uses_one_payments_scan_and_one_window(five_payers):
    plan = get_physical_plan(build_revenue_report(*five_payers))
    assert (
        plan.count("FileScan"),
        plan.count("Window ["),
        plan.count("Exchange hashpartitioning"),
    ) == (2, 1, 2)
    assert "loaded_at" not in plan


def test_top_movers_applies_partial_limit_before_shuffle(spark, typical):
    assert "row_number(), 10, Partial" in get_physical_plan(
        reports.mrr_top_movers(spark, typical)
    )


def test_republishing_overwrites_report(spark, typical, awkward, tmp_path):
    reports.mrr_report(spark, typical, str(tmp_path))
    assert_matches_sql(
        reports.mrr_report(spark, awkward, str(tmp_path)), awkward, sql.REVENUE_REPORT
    )


def test_payment_ingestion_is_idempotent(spark, awkward, tmp_path):
    for _ in range(2):
        reports.payments_ingest(spark, awkward, str(tmp_path))
    source_df = PAYMENTS.read_in(spark, awkward)
    accepted_df, quarantined_df = [
        spark.read.parquet(f"{tmp_path}/payments_{name}").select(source_df.columns)
        for name in ("accepted", "quarantine")
    ]
    assert_same_rows(accepted_df.union(quarantined_df), source_df)
    assert accepted_df.count() == accepted_df.select("payment_id").distinct().count()


@pytest.mark.parametrize("stopped_at", ["mrr_report", "mrr_user_months"])
def test_refresh_retry_after_failure_matches_full_report(
    spark, awkward, tmp_path, stopped_at
):
    output_dir = str(tmp_path)
    payments_df = PAYMENTS.read_in(spark, awkward)
    users_df = PAID_USERS.read_in(spark, awkward)
    refresh_revenue_report(
        payments_df.filter("loaded_at < '2021-03-01'"), users_df, output_dir
    )
    with failing_write(stopped_at):
        refresh_revenue_report(
            payments_df.filter("loaded_at < '2021-11-01'"), users_df, output_dir
        )

    changes_df = refresh_revenue_report(payments_df, users_df, output_dir)
    assert {change for (change,) in collect_rows(changes_df.select("change"))} == {
        "insert",
        "update",
        "delete",
    }
    assert refresh_revenue_report(payments_df, users_df, output_dir).isEmpty()
    assert_matches_sql(
        get_report_table(spark, output_dir).read(), awkward, sql.REVENUE_REPORT
    )


def test_refresh_includes_late_payment_with_same_load_timestamp(spark, tmp_path):
    def run_refresh(*payments):
        input_dir = write_inputs(
            tmp_path / str(len(payments)),
            game_payments=payments,
            paid_users=[(1, "g", "en", True)],
        )
        inputs = PAYMENTS.read_in(spark, input_dir), PAID_USERS.read_in(
            spark, input_dir
        )
        return refresh_revenue_report(*inputs, f"{tmp_path}/out")

    first_payment, late_payment = [
        make_payment(1, "2021-01-05", amount, loaded="2021-01-05 10:00")
        for amount in (10, 99)
    ]
    run_refresh(first_payment)
    assert_same_rows(
        run_refresh(first_payment, late_payment).selectExpr(
            "type_r", "change", "int(old_revenue)", "int(new_revenue)"
        ),
        [
            ("revenue", "update", 10, 109),
            ("new_mrr", "update", 10, 109),
            ("churned_revenue", "update", -10, -109),
        ],
    )
    stored_df = get_report_table(spark, f"{tmp_path}/out").read()
    assert sorted(collect_rows(stored_df.selectExpr("int(month_revenue)"))) == [
        (-109,),
        (109,),
        (109,),
    ]
    with pytest.raises(ValueError, match="fewer payments"):
        run_refresh()

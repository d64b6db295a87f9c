"""Incrementally refresh the stored revenue report with newly loaded payments, regardless of payment date.

The output directory also holds two state tables: ``mrr_user_months``, the aggregates of all payments merged so far, and
``mrr_loads``, the payment count per load as of the last merge. Only users with a payment in a load that is new or has
grown are recomputed, so loads may arrive out of order and in any number of parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallymill.functions.aggregates import MONEY_TYPE
from tallymill.operators.skew import skew_join
from tallymill.plans.revenue.report import (
    explode_movements,
    build_report_from_months,
    get_report_table,
)
from tallymill.plans.revenue.timeline import (
    MONTHLY_REVENUE_SCHEMA,
    get_paid_months,
    build_user_timeline,
)
from tallymill.sources.scratch import ScratchSpace
from tallymill.sources.tables import Table, create_empty_df

_RECORD_KEY = ["user_id", "period_month", "type_r"]
_CHANGES_SCHEMA = (
    f"user_id bigint, period_month date, type_r string, change string, old_revenue {MONEY_TYPE}, new_revenue {MONEY_TYPE}, "
    "old_coeff double, new_coeff double"
)


def diff_movements(old_months: DataFrame, new_months: DataFrame) -> DataFrame:
    """Return the movement records to insert, update or delete between two snapshots of users' paid months."""

    def build_prefixed_movements(paid_months: DataFrame, prefix: str) -> DataFrame:
        movements = explode_movements(build_user_timeline(paid_months))
        return movements.withColumnsRenamed(
            {"month_revenue": f"{prefix}_revenue", "coeff_mrr": f"{prefix}_coeff"}
        )

    return (
        build_prefixed_movements(old_months, "old")
        .join(build_prefixed_movements(new_months, "new"), _RECORD_KEY, "full")
        .filter("NOT (old_revenue <=> new_revenue AND old_coeff <=> new_coeff)")
        .selectExpr(
            *_RECORD_KEY,
            "CASE WHEN old_coeff IS NULL THEN 'insert' WHEN new_coeff IS NULL THEN 'delete' ELSE 'update' END change",
            "old_revenue",
            "new_revenue",
            "old_coeff",
            "new_coeff",
        )
    )


def refresh_revenue_report(
    payments: DataFrame, users: DataFrame, output: str
) -> DataFrame:
    """Merge new rows from the full ``payments`` history into ``output/mrr_report`` and return the changed records.

    The first refresh builds the report. The latest changes are also written to ``output/mrr_changes``. Payments are
    treated as append-only, and a load whose row count has decreased raises ``ValueError``. In that case, or if
    ``users`` has changed for existing payers, rebuild the report in a new directory.
    """
    spark = payments.sparkSession
    loads_table = Table(
        spark, output, "mrr_loads", "loaded_at timestamp_ntz, count bigint"
    )
    loads_table.recover()
    with ScratchSpace(spark) as scratch:
        merged_counts = loads_table.read().withColumnRenamed("count", "merged")
        load_counts = scratch.keep(
            payments.groupBy("loaded_at")
            .count()
            .join(merged_counts, "loaded_at", "full")
            .fillna(0)
        )
        num_pending_loads, num_shrunk_loads = load_counts.selectExpr(
            "count_if(count > merged)", "count_if(count < merged)"
        ).first()
        if num_shrunk_loads:
            raise ValueError(
                f"{num_shrunk_loads} loads hold fewer payments than were merged from them"
            )
        if not num_pending_loads:
            return create_empty_df(spark, _CHANGES_SCHEMA)

        incremental_payments = skew_join(
            payments,
            load_counts.filter("count > merged"),
            ["loaded_at"],
            ["payment_id"],
            how="left_semi",
        )
        affected_payers = scratch.keep(
            incremental_payments.select("user_id").distinct()
        )
        new_months = get_paid_months(
            skew_join(
                payments, affected_payers, ["user_id"], ["payment_id"], how="left_semi"
            )
        )
        changes = _restate_payers(
            affected_payers, scratch.keep(new_months), users, output, scratch
        )
        # Commit the load counts last so that an interrupted refresh reprocesses the same loads on restart.
        loads_table.replace(load_counts)
    return changes


def _restate_payers(
    affected_payers: DataFrame,
    new_months: DataFrame,
    users: DataFrame,
    output: str,
    scratch: ScratchSpace,
) -> DataFrame:
    """Replace the affected payers' monthly aggregates and report records using ``new_months``, and return the changes."""
    spark = affected_payers.sparkSession
    user_months_table = Table(
        spark, output, "mrr_user_months", MONTHLY_REVENUE_SCHEMA, "period_month"
    )
    changes_table = Table(spark, output, "mrr_changes", _CHANGES_SCHEMA)

    def replace_payer_rows(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return existing.join(affected_payers, "user_id", "left_anti").unionByName(
            updates
        )

    user_months_table.recover()
    old_months = user_months_table.read().join(affected_payers, "user_id", "left_semi")
    changes_table.replace(
        diff_movements(old_months, new_months).join(
            users.select("user_id").distinct(), "user_id", "semi"
        )
    )
    # Appending payments never removes a month from a user's records, so the new rows cover every stale partition.
    get_report_table(spark, output).merge(
        scratch.keep(build_report_from_months(new_months, users)), replace_payer_rows
    )
    user_months_table.merge(new_months, replace_payer_rows)
    return changes_table.read()

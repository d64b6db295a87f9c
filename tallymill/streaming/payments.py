"""Streaming job that updates each user's monthly revenue from payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallymill.plans.revenue.timeline import (
    MONTHLY_REVENUE_SCHEMA,
    add_monthly_revenue,
    monthly_revenue,
)
from tallymill.sources.scratch import ScratchSpace
from tallymill.sources.tables import Table
from tallymill.streaming.batches import start_foreach_batch


def get_monthly_revenue_table(spark: SparkSession, output: str) -> Table:
    return Table(
        spark, output, "monthly_revenue", MONTHLY_REVENUE_SCHEMA, "period_month"
    )


def start_monthly_revenue_stream(
    payments: DataFrame, output: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Merge each batch of payments and refunds into the totals for their payment month, however late they arrive."""
    table = get_monthly_revenue_table(payments.sparkSession, output)

    def process_batch(
        batch_df: DataFrame, batch_id: int, scratch: ScratchSpace
    ) -> None:
        table.merge(
            scratch.keep(monthly_revenue(batch_df)),
            add_monthly_revenue,
            change_id=f"batch-{batch_id}",
        )

    return start_foreach_batch(
        payments, process_batch, output, table.name, trigger_interval
    )

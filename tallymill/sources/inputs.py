"""Input tables with explicit schemas. Schemas are never inferred from the files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class InputTable:
    """A Parquet input table."""

    name: str
    schema: str

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(path)

    def path_in(self, folder: str) -> str:
        """Return the table's path under the root input folder."""
        return f"{folder}/{self.name}.parquet"

    def read_in(self, spark: SparkSession, folder: str) -> DataFrame:
        return self.read(spark, self.path_in(folder))

    def stream(
        self, spark: SparkSession, path: str, max_files_per_trigger: int | None = None
    ) -> DataFrame:
        """Read the files that land in ``path`` as a stream, oldest first."""
        reader = spark.readStream.schema(self.schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(path)


PAYMENTS = InputTable(
    "game_payments",
    "payment_id bigint, user_id bigint, payment_date timestamp_ntz, revenue_amount_usd decimal(18,2), "
    "loaded_at timestamp_ntz",
)
PAID_USERS = InputTable(
    "paid_users",
    "user_id bigint, game_name string, language string, has_older_device_model boolean",
)

# table_suffix must be declared as a string: partition type inference would make it numeric and change how it compares.
WEB_EVENTS = InputTable(
    "web_events",
    "table_suffix string, event_timestamp bigint, event_name string, user_pseudo_id string, "
    "traffic_source struct<source:string, medium:string>, "
    "event_params array<struct<key:string, "
    "value:struct<string_value:string, int_value:bigint, float_value:double, double_value:double>>>, "
    "device_category string",
)

LOG_FILES = InputTable(
    "counter_files",
    "file_id bigint, file_name string, host_name string, landed_at timestamp_ntz",
)
LOG_LINES = InputTable(
    "counter_lines", "file_id bigint, line_no bigint, line_text string"
)
FIELD_MAPPING = InputTable(
    "etl_fields",
    "field_description string, field_name string, table_name string, field_agg_name string, field_agg_formula string",
)
EXTRA_FORMULAS = InputTable(
    "etl_formulas",
    "table_name string, field_name string, field_agg_name string, field_agg_formula string",
)

"""Parquet tables with write operations that are safe to retry after a failure.

A table is a plain Parquet folder that any tool can read. Concurrent writers are not supported. New rows are staged in a
unique folder in the journal next to the table, so a killed job's partial output is never published by the next job.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallymill.functions.names import typed_literal, quoted
from tallymill.sources import paths

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Target file size for compaction, and the average size (with one file left out of the count) below which it runs.
_WANTED_FILE_BYTES = 128 << 20
_SMALL_FILE_BYTES = 32 << 20
# Temporary column with each row's output file index. Its ``files`` metadata is the file count across all partitions.
_FILE_COLUMN = "_file"
# Output file index for rows that have already been shuffled to the task that writes their file.
ASSIGNED_FILE_COLUMN = "_dealt_file"


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    schema_ddl = schema if isinstance(schema, str) else schema.toDDL()
    return spark.sql(
        f"SELECT blank.* FROM (SELECT cast(null AS struct<{schema_ddl}>) AS blank) WHERE false"
    )


def collect_distinct_values(rows: DataFrame, column: str) -> list:
    """Collect a column's distinct values. Intended for low-cardinality partition columns (days, months, buckets)."""
    return [value for (value,) in rows.select(column).distinct().collect()]


def _without_write_sort(rows: DataFrame) -> DataFrame:
    """Return ``rows`` in a session that skips the pre-write sort. Each task should hold only one table partition.

    Unless concurrent file writers are enabled, Spark sorts a task's rows by partition value, even if there is only one.
    That setting is session-scoped, so it is applied to a copy of the session to avoid affecting other writes.
    """
    write_session = rows.sparkSession.newSession()
    for key, value in (
        rows.sparkSession.conf.getAll.items() - write_session.conf.getAll.items()
    ):
        write_session.conf.set(key, value)
    write_session.conf.set("spark.sql.maxConcurrentOutputFileWriters", 2)
    return create_empty_df(write_session, rows.schema).union(rows)


@dataclass(frozen=True)
class Table:
    """A Parquet table at ``folder/name``, optionally partitioned by a calendar or bucket column.

    ``derive`` computes derived columns. It is applied after the shuffle that distributes rows to output files.
    """

    spark: SparkSession
    folder: str
    name: str
    schema: StructType | str
    partition_by: str | None = None
    derive: Callable[[DataFrame], DataFrame] | None = None
    compression: str | None = None

    @property
    def path(self) -> str:
        return f"{self.folder}/{self.name}"

    @cached_property
    def _columns(self) -> list[str]:
        schema = (
            StructType.fromDDL(self.schema)
            if isinstance(self.schema, str)
            else self.schema
        )
        return [quoted(name) for name in schema.names]

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the current rows; a missing table reads as empty. Passing ``partitions`` avoids listing the others."""
        folders = self._folders(partitions)
        if not folders:
            return create_empty_df(self.spark, self.schema)
        rows = (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*folders)
        )
        return rows.selectExpr(*self._columns)

    def has_any(self, partitions: Collection) -> bool:
        """Return whether any of ``partitions`` exists, without opening data files."""
        return bool(self._folders(partitions))

    def file_sizes(self, partitions: Collection | None = None) -> DataFrame:
        """Return the data file count (``files``) and total ``bytes`` for each ``partition`` value (as a string)."""
        folders = self._folders(partitions)
        if not folders:
            return create_empty_df(
                self.spark, "partition string, files bigint, bytes bigint"
            )
        files = self.spark.read.load(
            folders, "binaryFile", pathGlobFilter="*.parquet", recursiveFileLookup=True
        )
        partition = (
            F.regexp_extract("path", "=([^/=]*)/[^/]*$", 1)
            if self.partition_by
            else F.lit("")
        )
        size_aggs = F.count("*").alias("files"), F.sum("length").alias("bytes")
        return files.groupBy(partition.alias("partition")).agg(*size_aggs)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``. The previous version stays in place until the new one is fully written."""
        self.recover()
        if paths.exists(self.spark, self.path):
            self.rewrite(rows, whole=True)
        else:
            self._overwrite(rows)

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
        self._writer(rows).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(self.path)

    def append(self, rows: DataFrame) -> None:
        """Append rows. Not atomic: a killed job may publish none, some or all of them; the rest never appear later."""
        staging_folder = paths.ManagedFolder(
            self.spark, f"{self._journal}/appending", "rows"
        )
        self._writer(rows).mode("append").parquet(staging_folder.path)
        staging_folder.move_data_to(self.path)
        staging_folder.remove()

    def dealt(
        self, rows: DataFrame, file_counts: dict, distribution_key: Column
    ) -> DataFrame:
        """Repartition ``rows`` by a numeric ``distribution_key`` into one task per output file.

        ``file_counts`` maps each partition value to its number of files. Windows whose keys include
        ``ASSIGNED_FILE_COLUMN`` need no further shuffle, and the write needs neither a shuffle nor a sort.
        """
        files_per_partition = {
            _NULL_PARTITION if value is None else str(value): count
            for value, count in file_counts.items()
        }
        assigned_rows = rows.withColumn(
            ASSIGNED_FILE_COLUMN,
            self._file_number(distribution_key, files_per_partition),
        )
        return assigned_rows.repartitionById(
            max(sum(files_per_partition.values()), 1), ASSIGNED_FILE_COLUMN
        )

    def insert_absent(
        self, rows: DataFrame, keys: Sequence[str], partitions: Collection | None = None
    ) -> None:
        """Append the rows whose key is not already in the table, using null-safe key comparison.

        ``rows`` must be unique on ``keys``. Pass the ``partitions`` they belong to in order to scan only those.
        """
        self.append(self.absent(rows, keys, partitions))

    def absent(
        self, rows: DataFrame, keys: Sequence[str], partitions: Collection | None = None
    ) -> DataFrame:
        """Return the rows that :meth:`insert_absent` would append, using an anti join on ``keys``."""
        existing_keys = self.read(partitions).select(*keys).alias("stored")
        join_condition = " AND ".join(f"offered.{key} <=> stored.{key}" for key in keys)
        return rows.alias("offered").join(
            existing_keys, F.expr(join_condition), "left_anti"
        )

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        change_id: str | None = None,
    ) -> None:
        """Rewrite the partitions affected by ``changes`` with the result of ``merge_fn(existing_rows, changes)``.

        A ``change_id`` that was already applied is skipped, which makes even additive changes idempotent.
        """
        self.recover()
        if change_id and self._is_applied(change_id):
            return
        affected_partitions = collect_distinct_values(changes, self.partition_by)
        if affected_partitions:
            self.rewrite(
                merge_fn(self.read(affected_partitions), changes), change_id=change_id
            )

    def compact(self, partitions: Collection | None = None) -> None:
        """Compact small files in ``partitions`` (default: all). Only partitions that need compaction are rewritten."""
        self.recover()
        needs_compaction = f"files > 1 + bytes / {_SMALL_FILE_BYTES}"
        # Compacted files take less space than their inputs, sometimes so much less that another pass is needed.
        while (
            partitions_to_compact := self.file_sizes(partitions)
            .filter(needs_compaction)
            .collect()
        ):
            file_counts = {
                row.partition: 1 + row.bytes // _WANTED_FILE_BYTES
                for row in partitions_to_compact
            }
            assigned_rows = self.read(file_counts).withColumn(
                _FILE_COLUMN, self._file_number(F.xxhash64(*self._columns), file_counts)
            )
            self.rewrite(
                assigned_rows.withMetadata(
                    _FILE_COLUMN, {"files": sum(file_counts.values())}
                )
            )

    def rewrite(
        self, rows: DataFrame, whole: bool = False, change_id: str | None = None
    ) -> None:
        """Overwrite the partitions present in ``rows``, or the ``whole`` table, with rows derived from this table.

        Spark swaps folders one at a time, so a failure during the swap would lose data permanently. The new rows are
        therefore staged next to the table first, which lets :meth:`recover` complete the swap.
        """
        scope = "table" if whole or not self.partition_by else "partitions"
        staging_folder = paths.ManagedFolder(
            self.spark, f"{self._journal}/staged", f"{scope}.{change_id or uuid4().hex}"
        )
        staged_rows = rows.selectExpr(
            *self._columns, *{_FILE_COLUMN} & set(rows.columns)
        )
        staged_rows.write.parquet(
            f"{staging_folder.path}/rows", compression=self.compression
        )
        paths.touch(self.spark, f"{staging_folder.path}/ready")
        self._apply_once(staging_folder.name)
        staging_folder.remove()

    def recover(self) -> None:
        """Finish a rewrite that an earlier run staged but did not complete. Writers call this before they read."""
        for staging_name in paths.list_child_names(
            self.spark, f"{self._journal}/staged"
        ):
            if paths.exists(self.spark, f"{self._journal}/staged/{staging_name}/ready"):
                self._apply_once(staging_name)

    @property
    def _journal(self) -> str:
        return f"{self.folder}/_journal/{self.name}"

    def _folders(self, partitions: Collection | None) -> list[str]:
        if not self.partition_by or partitions is None:
            return paths.glob_paths(self.spark, self.path)
        partition_values = [
            _NULL_PARTITION if value is None else str(value) for value in partitions
        ]
        return paths.glob_paths(
            self.spark,
            f"{self.path}/{self.partition_by}={{{','.join(partition_values)}}}",
        )

    def _file_number(
        self, distribution_key: Column, file_counts: dict[str, int]
    ) -> Column:
        """Return each row's output file index, numbered across partitions so that each file can have its own task."""
        partition_expr = (
            f"nvl(string({self.partition_by}), '{_NULL_PARTITION}')"
            if self.partition_by
            else "''"
        )
        offsets = dict(zip(file_counts, accumulate(file_counts.values(), initial=0)))
        offset, file_count = [
            typed_literal(lookup, "map<string, int>")[F.expr(partition_expr)]
            for lookup in (offsets, file_counts)
        ]
        return offset + F.pmod(distribution_key, file_count).cast("int")

    def _is_applied(self, change_id: str) -> bool:
        return paths.exists(self.spark, f"{self._journal}/applied/{change_id}")

    def _apply_once(self, staging_name: str) -> None:
        scope, change_id = staging_name.rpartition(".")[0].split(".", 1)
        if self._is_applied(change_id):
            return
        write = self._overwrite if scope == "table" else self.replace_partitions
        write(self.spark.read.parquet(f"{self._journal}/staged/{staging_name}/rows"))
        paths.touch(self.spark, f"{self._journal}/applied/{change_id}")

    def _overwrite(self, rows: DataFrame) -> None:
        self._writer(rows).mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).parquet(self.path)

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        partition_columns = [self.partition_by] if self.partition_by else []
        has_file_assignment = (
            _FILE_COLUMN in rows.columns or ASSIGNED_FILE_COLUMN in rows.columns
        )
        if _FILE_COLUMN in rows.columns:
            rows = rows.repartitionById(
                rows.schema[_FILE_COLUMN].metadata.get("files", 1),
                F.col(_FILE_COLUMN).cast("int"),
            )
        elif partition_columns and not has_file_assignment:
            # Rebalancing writes a small partition as one file and splits a large one across as many tasks as needed.
            rows = rows.selectExpr(*self._columns).hint("rebalance", *partition_columns)
        if self.derive:
            rows = self.derive(rows)
        rows = rows.selectExpr(*self._columns)
        if partition_columns and has_file_assignment:
            rows = _without_write_sort(rows)
        writer = rows.write.partitionBy(partition_columns)
        return (
            writer.option("compression", self.compression)
            if self.compression
            else writer
        )


def publish_table(
    rows: DataFrame, folder: str, name: str, partition_by: str | None = None
) -> DataFrame:
    """Create or overwrite the table ``folder/name`` with ``rows`` and return a DataFrame that reads it back."""
    table = Table(rows.sparkSession, folder, name, rows.schema, partition_by)
    table.replace(rows)
    return table.read()

"""Intermediate tables in the cluster's shared checkpoint directory.

Results used by several downstream steps are materialized here once. This truncates their lineage, so losing an executor
only requires rereading some files.
"""

from __future__ import annotations

import gc
import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallymill.sources.paths import ManagedFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallymill-"))
    return sc.getCheckpointDir()


class ScratchSpace:
    """A private folder for intermediate tables, deleted when its ``with`` block exits or else on Spark shutdown."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = ManagedFolder(spark, shared_root(spark), "tallymill")
        self._folder.remove_when_spark_ends()
        self.path = self._folder.path

    def keep(self, rows: DataFrame, compression: str | None = None) -> DataFrame:
        """Materialize ``rows`` as Parquet and return a DataFrame backed by the written files."""
        path = f"{self.path}/{uuid4().hex}"
        rows.write.parquet(path, compression=compression)
        return self._spark.read.schema(rows.schema).parquet(path)

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_) -> None:
        self._folder.remove()


class RollingScratchSpace:
    """Scratch space for iterative jobs that deletes each table once the next one is written."""

    def __init__(self, spark: SparkSession):
        self._latest = ScratchSpace(spark)

    def keep(self, rows: DataFrame) -> DataFrame:
        with self._latest:
            self._latest = ScratchSpace(rows.sparkSession)
            return self._latest.keep(rows)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch space and return a DataFrame that stays readable until Spark shuts down."""
    return ScratchSpace(rows.sparkSession).keep(rows)


def release_shuffles(spark: SparkSession) -> None:
    """Trigger cleanup of unreferenced shuffle files to free executor disk space.

    Spark only detects them during garbage collection, which an idle application may not run for half an hour.
    """
    gc.collect()
    spark._jvm.System.gc()


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output``, defaulting to a scratch folder for callers that only need the returned rows."""
    return output or ScratchSpace(spark).path

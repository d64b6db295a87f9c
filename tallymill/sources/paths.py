"""File system helpers that work on any storage Spark can access (HDFS, S3, local disk, ...)."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI that resolves the same way on every node."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the existing paths that match a glob pattern such as ``table/day={1,2}``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a small folder's direct children, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


class ManagedFolder:
    """A new, uniquely named folder. It is the only kind of path that this library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self.name = f"{prefix}.{uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"
        self._file_system, self._location = _resolve_hadoop_path(spark, self.path)
        self._file_system.mkdirs(self._location)

    def move_data_to(self, table_path: str, partition: str = "") -> None:
        """Move this folder's data files into a table, preserving the partition layout."""
        target = _resolve_hadoop_path(self._spark, f"{table_path}/{partition}")[1]
        self._file_system.mkdirs(target)
        for status in self._file_system.listStatus(
            self._location.suffix(f"/{partition}")
        ):
            name = status.getPath().getName()
            if name.startswith(("_", ".")):
                continue
            if status.isDirectory() and self._file_system.exists(
                target.suffix(f"/{name}")
            ):
                self.move_data_to(table_path, name)
            elif not self._file_system.rename(
                status.getPath(), target.suffix(f"/{name}")
            ):
                raise OSError(f"could not move {name} from {self.path} to {table_path}")

    def remove(self) -> None:
        self._file_system.cancelDeleteOnExit(self._location)
        self._file_system.delete(self._location, True)

    def remove_when_spark_ends(self) -> None:
        self._file_system.deleteOnExit(self._location)

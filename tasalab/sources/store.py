"""Versioned Parquet tables for the warehouse and job outputs.

Each table lives in ``<root>/<name>/`` as numbered version folders.  A write
produces the next version; Spark's job commit leaves a ``_SUCCESS`` marker, and
readers take the highest committed version.  A failed or half-written run
therefore never becomes visible, which gives the whole-table replace the
upserts need on plain Parquet without a transaction log.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_VERSION = re.compile(r"^v(\d{6})$")
_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def open_partitions(spark: SparkSession, most: int = 64) -> Iterator[None]:
    """Writes in this context keep a file open for each of up to ``most`` partitions of a task.

    Spark otherwise sorts all rows of a task by partition, in memory that grows with
    the files it reads.  Beyond ``most`` partitions it sorts the rest as before.
    """
    before = spark.conf.get(_OPEN_FILES)
    spark.conf.set(_OPEN_FILES, str(most))
    try:
        yield
    finally:
        spark.conf.set(_OPEN_FILES, before)


class TableStore:
    """Named Parquet tables below one root folder (local, HDFS or object store)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(self.root).getFileSystem(conf)

    def _versions(self, name: str) -> list[int]:
        base = self._Path(f"{self.root}/{name}")
        if not self._fs.exists(base):
            return []
        found = []
        for status in self._fs.listStatus(base):
            m = _VERSION.match(status.getPath().getName())
            if m and self._fs.exists(self._Path(status.getPath(), "_SUCCESS")):
                found.append(int(m.group(1)))
        return sorted(found)

    def _all_versions(self, name: str) -> list[int]:
        base = self._Path(f"{self.root}/{name}")
        if not self._fs.exists(base):
            return []
        return sorted(int(m.group(1)) for s in self._fs.listStatus(base)
                      if (m := _VERSION.match(s.getPath().getName())))

    def exists(self, name: str) -> bool:
        return bool(self._versions(name))

    def path(self, name: str) -> str | None:
        versions = self._versions(name)
        return f"{self.root}/{name}/v{versions[-1]:06d}" if versions else None

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """The latest committed version; an empty frame of ``schema`` when the table has none."""
        p = self.path(name)
        if p is None:
            if schema is None:
                raise FileNotFoundError(f"table {name} has no committed version under {self.root}")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(p)

    def create_if_absent(self, name: str, schema: StructType, partition_by: list[str] | None = None) -> bool:
        """Commit an empty first version when the table has none; True when it was created."""
        if self.exists(name):
            return False
        self.write(name, self.spark.createDataFrame([], schema), partition_by)
        return True

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Commit ``df`` as the next version of the table and return its folder.

        ``df`` may read the current version: the new one goes to a fresh folder.
        """
        versions = self._all_versions(name)
        target = f"{self.root}/{name}/v{(versions[-1] + 1 if versions else 1):06d}"
        self._save(df, target, "errorifexists", partition_by)
        return target

    def append(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Add rows to the table's current version, leaving its stored files as they are.

        A run that stops while committing may leave part of the rows, so the
        caller must leave out or replace stored keys when it runs again.
        """
        target = self.path(name)
        if target is None:
            return self.write(name, df, partition_by)
        self._save(df, target, "append", partition_by)
        return target

    def _save(self, df: DataFrame, target: str, mode: str, partition_by: list[str] | None) -> None:
        with open_partitions(self.spark):
            df.write.mode(mode).partitionBy(*partition_by or []).parquet(target)

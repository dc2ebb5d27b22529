"""Readers for landed tables and files."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read the Parquet table ``<root>/<name>.parquet``, optionally projecting columns so the scan prunes."""
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              num_partitions: int | None = None) -> DataFrame:
    """A warehouse table or query over JDBC, split into parallel range reads when bounds are given."""
    props = dict(properties or {})
    if partition_column and lower is not None and upper is not None:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                               numPartitions=num_partitions or 8, properties=props)
    return spark.read.jdbc(url, table, properties=props)


def with_fallback(attempts: Sequence[tuple[str, Callable[[], DataFrame]]]) -> tuple[DataFrame, str]:
    """Try each named loader in order and return the first DataFrame that resolves, with its name.

    A loader fails when it raises while building or analysing its plan (missing path,
    unreachable database, missing column).  The error of the last attempt is raised
    when none succeeds.
    """
    last_error: Exception | None = None
    for name, loader in attempts:
        try:
            df = loader()
            df.schema  # forces analysis, so a missing source fails here
            return df, name
        except Exception as exc:  # any source failure moves on to the next attempt
            last_error = exc
    raise RuntimeError("no source could be read") from last_error

"""Shared pieces of the jobs: table access and scratch folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tasalab.session import scratch_root
from tasalab.sources.tables import read_table


def table(spark: SparkSession, root: str, name: str, *columns: str) -> DataFrame:
    """A landed table, projected to ``columns`` so the Parquet scan reads only those."""
    return read_table(spark, root, name, list(columns) or None)


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name for one run's staged tables, in the cluster's shared checkpoint folder; writers create it."""
    return scratch_root(spark, purpose)

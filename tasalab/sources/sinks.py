"""Sinks and key-based merges for warehouse tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasalab.operators.joins import dimension, staged


def _null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]):
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def _distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The keys of ``df``, written and counted first: few of them are broadcast, so the other table is not shuffled."""
    return dimension(staged(df.select(*keys).dropDuplicates(), "claves"))


def anti_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key (NULL equal to NULL) is absent from ``other``."""
    right = _distinct_keys(other, keys)
    return df.join(right, _null_safe_on(df, right, keys), "left_anti")


def semi_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key (NULL equal to NULL) is present in ``other``."""
    right = _distinct_keys(other, keys)
    return df.join(right, _null_safe_on(df, right, keys), "left_semi")


def insert_if_absent(new: DataFrame, existing: DataFrame, keys: Sequence[str]) -> DataFrame:
    """New rows whose key is not stored yet (``ON CONFLICT DO NOTHING``).

    Within ``new`` a key is expected once; stored rows are never touched.
    """
    return anti_join(new, existing, keys)


def merge_insert_only(existing: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The stored table after inserting only unseen keys: every stored row plus new keys."""
    return existing.unionByName(insert_if_absent(new, existing, keys).select(*existing.columns))


def replace_by_key(existing: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace all stored rows of each key present in ``new`` by the new rows of that key."""
    return anti_join(existing, new, keys).unionByName(new.select(*existing.columns))


def write_json(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Nested records as JSON lines."""
    df.write.mode(mode).json(path)
    return path


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """A headed CSV folder."""
    df.write.mode(mode).option("header", True).csv(path)
    return path


def count_rows(df: DataFrame) -> int:
    """Row count of a written table (a cheap metadata-backed scan for Parquet)."""
    return df.count()


def with_load_columns(df: DataFrame, fuente: str, loaded_at) -> DataFrame:
    """Source tag and load time columns of a fact row."""
    return df.withColumn("fuente", F.lit(fuente)).withColumn("fecha_carga", F.lit(loaded_at).cast("timestamp"))

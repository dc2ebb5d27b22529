"""Pieces that the training-data operators share: staged tables, bounded samples and text columns."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasalab.session import scratch_root


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet below the cluster's shared checkpoint folder and read it back.

    Lineage ends there, so a lost executor costs a re-read and not a
    recomputation.  Spark then also knows the table's size, and broadcasts it
    only when that is below the session's threshold.
    """
    path = scratch_root(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_text(name: str = "text") -> Column:
    """The text column with NULL read as the empty text."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def bounded_sample(df: DataFrame, key: str, limit: int) -> DataFrame:
    """About ``limit`` rows of ``df`` at most, chosen by a hash of ``key`` so that reruns choose the same rows."""
    rows = df.count()
    if rows <= limit:
        return df
    slots = 1 << 30
    return df.where(F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(slots)) < int(slots * limit / rows))


def vocabulary_path(folder: str | None = None, name: str = "byte_bpe_multi_50k.tiktoken") -> str:
    """A vocabulary file of ``folder``, by default of the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)

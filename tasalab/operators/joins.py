"""Join helpers.

Dimension tables (calendar, departments, cities) are broadcast only after a
row count proves them small; anything larger joins by shuffle.  Derived tables
are joined plainly and adaptive execution converts the join to a broadcast at
run time when the measured shuffle output is small, which is the size check for
inputs whose size is only known after they are computed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasalab.session import scratch_root

MAX_BROADCAST_ROWS = 200_000


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back, so that joins can go by its true size."""
    path = scratch_root(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def dimension(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` hinted for broadcast when it has at most ``max_rows`` rows, else unchanged."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df

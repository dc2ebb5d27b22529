"""Connected components of a link table that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasalab.llm.common import staged


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest id reachable from each linked id.

    ``links`` has two id columns ``a`` and ``b``.  Returns ``id, component``
    with one row per id that occurs in a link; an empty table gives an empty
    result, and repeated links, self links and both directions are harmless.

    Every round gives each id the smallest label among its neighbours and then
    follows that label once, so long chains shrink by doubling.  Labels only
    ever fall, so an unchanged sum means that all are final.  The joins read
    staged tables on both sides, which lets adaptive execution split the rows
    of an id with very many links.
    """
    pairs = links.select(F.col("a").cast("long").alias("a"), F.col("b").cast("long").alias("b")).dropna()
    both = pairs.union(pairs.select("b", "a")).union(pairs.select("a", F.col("a").alias("b")))
    both = staged(both.union(pairs.select("b", F.col("b").alias("a"))).distinct(), "links")
    labels = staged(both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("component")), "labels")
    total = _sum(labels)
    while True:
        near = (both.join(labels.withColumnRenamed("id", "b"), "b")
                .groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near")))
        near = staged(near, "labels")
        labels = staged(near.join(labels.withColumnRenamed("id", "near"), "near")
                        .select("id", F.least("near", "component").alias("component")), "labels")
        before, total = total, _sum(labels)
        if total == before:
            return labels


def _sum(labels: DataFrame) -> int | None:
    return labels.agg(F.sum(F.col("component").cast("decimal(38,0)"))).first()[0]

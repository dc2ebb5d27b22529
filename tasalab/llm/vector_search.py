"""Exact search for the vectors with the largest inner product.

A vector is cut into segments, and each segment has a mean and a deviation.
These alone give a lower bound of the distance between two vectors, and so an
upper bound of their inner product.  Few long segments rule out most
candidates, more and shorter ones most of the rest, and only for what is left
the product is computed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 2048
SEGMENTS = (4, 16)


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each segment, scaled so that the product of two rows bounds that of their vectors.

    The squared distance of two vectors is at least the sum, over segments, of
    the squared differences of mean and deviation times the segment's length.
    """
    parts = np.array_split(vectors, min(segments, vectors.shape[1]), axis=1)
    return np.concatenate([f(part, axis=1)[:, None] * np.sqrt(part.shape[1]) for part in parts for f in (np.mean, np.std)],
                          axis=1)


def best_products(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray,
                  k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each query the ids and products of its ``k`` best ids, ties to the smaller one, itself left out.

    An id may have several rows and counts with the best of them.
    """
    single = len(np.unique(ids)) == len(ids)
    coarse, fine = (segment_statistics(rows, n) for n in SEGMENTS)
    own_coarse, own_fine = (segment_statistics(queries, n) for n in SEGMENTS)
    for start in range(0, len(queries), 256):
        bounds = own_coarse[start:start + 256] @ coarse.T
        for i, bound in enumerate(bounds, start):
            bound[ids == query_ids[i]] = -np.inf
            first = np.argpartition(-bound, min(4 * k, len(ids) - 1))[:4 * k]
            first = first[bound[first] > -np.inf]
            known = rows[first] @ queries[i]
            known = np.sort(known if single else known[_best_of_each(ids[first], known)])
            # Slack for the bounds' rounding; the products themselves are whole numbers.
            least = known[-k] - 0.5 if len(known) >= k else -np.finfo(float).max
            left = np.flatnonzero(bound >= least)
            left = left[fine[left] @ own_fine[i] >= least]
            products = rows[left] @ queries[i]
            if not single:
                best = _best_of_each(ids[left], products)
                left, products = left[best], products[best]
            order = np.lexsort((ids[left], -products))[:k]
            yield np.full(len(order), query_ids[i]), ids[left[order]], products[order]


def _best_of_each(ids: np.ndarray, products: np.ndarray) -> np.ndarray:
    """Places of the largest product of each id."""
    order = np.lexsort((-products, ids))
    return order[np.r_[True, ids[order][1:] != ids[order][:-1]][:len(order)]]


def _distinct(ids: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One row for each id and vector."""
    if len(np.unique(ids)) < len(ids):
        kept = list({(row_id, vector.tobytes()): i for i, (row_id, vector) in enumerate(zip(ids.tolist(), vectors, strict=True))}
                    .values())
        ids, vectors = ids[kept], vectors[kept]
    return ids, vectors


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, scale: float = 64.0) -> DataFrame:
    """The ``k`` rows with the largest inner product for each query row, among all rows but the query itself.

    ``vectors`` has ``vec_id`` and ``embedding``; each component x counts as
    floor(``scale`` * x).  Returns ``query_id, rank, vec_id, score``, ties to
    the smaller vec_id, and fewer than ``k`` rows where there are no more.
    Vectors that are NULL, empty or hold NULL or non-finite components take no
    part, nor do those without a vec_id, and only vectors of one size are
    compared.  Rows that repeat a vec_id count once, with their best score.
    Scores are exact below 2**53.

    Rows and queries are dealt to the cells of a grid in which every row meets
    every query once.  A cell holds about ``BLOCK`` of each, whatever the
    table's size, and only the best of each cell go on.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.where("vec_id IS NOT NULL AND size(embedding) > 0").where(usable)
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.size("embedding").alias("size"),
                    F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("x")))
    queries = rows.where(is_query)
    across, down = (max(1, -(-part.count() // BLOCK)) for part in (rows, queries))

    def dealt(part: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        return (part.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))).groupBy("size", "row", "column"))

    def search(cell: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        if len(cell) and len(asked):
            ids, x = _distinct(cell["vec_id"].to_numpy(), np.stack(cell["x"]))
            query_ids, wanted = _distinct(asked["vec_id"].to_numpy(), np.stack(asked["x"]))
            found = best_products(wanted, query_ids, x, ids, k)
            columns = (np.concatenate(column).astype(np.int64) for column in zip(*found, strict=True))
            out = pd.DataFrame(dict(zip(out.columns, columns, strict=True)))
        return out

    best = (dealt(rows, "row", across, "column", down).cogroup(dealt(queries, "column", down, "row", across))
            .applyInPandas(search, "query_id long, vec_id long, score long")
            .groupBy("query_id", "vec_id").agg(F.max("score").alias("score")))
    order = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", order).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

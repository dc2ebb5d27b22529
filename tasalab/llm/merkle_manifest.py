"""Tamper-evident manifest of a table: one hash for everything, and a proof for each row.

The rows of each group are the leaves of a hash tree whose nodes have up to
eight children.  The groups' roots are in turn the leaves of one last tree.  A
row's proof is the siblings on its way to the root: with them, anyone can
recompute the root from that row alone.

Siblings stand next to each other once the rows are in order, so each level
reads them with windows of fixed offsets, and its first children carry the
hashes of the next level.  A window covers a block of neighbouring rows and
never a whole group, so a group may hold any share of the table.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tasalab.llm.common import staged

FANOUT = 8
BLOCK_RUNS = 512  # sibling runs that one window covers
PATH = "array<struct<left:string,right:string>>"


def row_digest(*columns: Column) -> Column:
    """SHA-256 over the columns' values, each with its length in bytes so that no two rows read alike."""
    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, columns)), 256)


def _numbered(leaves: DataFrame) -> DataFrame:
    """``leaves`` with their ``position`` from 0 and the ``size`` of their group, without gathering a group in one task.

    Rows are sorted across tasks; each task's share of a group starts where the shares before it end.  Equal rows
    are told apart by their place in the table, so they can be split too.
    """
    keys = [F.col(name).asc_nulls_first() for name in ("group", "order", "digest", "number")]
    leaves = staged(leaves, "leaves").withColumn("number", F.monotonically_increasing_id())
    rows = staged(leaves.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("order", "number")
                  .select("*", F.spark_partition_id().alias("task"), F.monotonically_increasing_id().alias("place")), "sorted-leaves")
    before = Window.partitionBy("group").orderBy("task")
    shares = staged(rows.groupBy("group", "task").agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("first"))
                    .select(F.col("group").alias("of"), F.col("task").alias("at"),
                            (F.sum("n").over(before) - F.col("n") - F.col("first")).alias("shift"),
                            F.sum("n").over(Window.partitionBy("group")).alias("size")), "leaf-shares")
    return (rows.join(shares, F.col("group").eqNullSafe(F.col("of")) & (F.col("task") == F.col("at")))
            .withColumn("position", F.col("place") + F.col("shift")).drop("task", "place", "of", "at", "shift"))


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """``nodes`` with the joined hashes of their siblings on the ``left`` and on the ``right``."""
    run = Window.partitionBy("group", F.floor(F.col("position") / (FANOUT * BLOCK_RUNS))).orderBy("position")
    slot = F.col("position") % FANOUT
    length = F.least(F.lit(FANOUT), F.col("size") - F.col("position") + slot)
    left = [F.when(slot >= away, F.lag("digest", away).over(run)) for away in range(FANOUT - 1, 0, -1)]
    right = [F.when(slot + away < length, F.lead("digest", away).over(run)) for away in range(1, FANOUT)]
    return nodes.select("*", F.concat_ws("", *left).alias("left"), F.concat_ws("", *right).alias("right"))


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """Every level of the groups' trees, leaves first.  A node whose level has a ``size`` of one is the group's root."""
    levels = [staged(_with_siblings(_numbered(leaves)), "tree-level")]
    size = levels[0].agg(F.max("size")).first()[0] or 0
    while size > 1:
        nodes = (levels[-1].where((F.col("position") % FANOUT == 0) & (F.col("size") > 1))
                 .select("group", F.sha2(F.concat("digest", "right"), 256).alias("digest"),
                         F.floor(F.col("position") / FANOUT).alias("position"), F.ceil(F.col("size") / FANOUT).alias("size")))
        levels.append(staged(_with_siblings(nodes), "tree-level"))
        size = -(-size // FANOUT)
    return levels


def _with_paths(levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """The leaves with the columns of ``roots`` for their group, their own siblings put before its ``path``."""
    carried = [name for name in roots.columns if name not in ("group", "path")]
    nodes = None
    for level in reversed(levels):
        above = roots.select(F.col("group").alias("of"), "path", *carried)
        found = level.where("size = 1").join(above, F.col("group").eqNullSafe(F.col("of"))).drop("of")
        if nodes is not None:
            above = nodes.select(F.col("group").alias("of"), F.col("position").alias("parent"), F.col("path").alias("higher"), *carried)
            same = F.col("group").eqNullSafe(F.col("of")) & (F.floor(F.col("position") / FANOUT) == F.col("parent"))
            found = found.unionByName(
                level.where("size > 1").join(above, same)
                .withColumn("path", F.concat(F.array(F.struct("left", "right")), "higher")).drop("of", "parent", "higher"))
        nodes = found
    return nodes


def manifest(rows: DataFrame, digest: Column, group: str, order: Sequence[str], keep: Sequence[Column]) -> DataFrame:
    """The hash ``leaf`` of every row, the ``subroot`` of its group, the ``root`` of the table, and its ``path``.

    ``digest`` is the hash of a row.  Each value of ``group`` has a tree of its
    own, NULL too, with its rows in the order of the columns ``order``; the
    groups follow each other by value.  ``keep`` names what to return of the rows, in the
    struct ``row``, so no name can clash.  ``path`` holds, from the leaf up,
    the joined hashes of the siblings to the left and to the right.

    Repeated rows are leaves of their own; rows that tie in ``order`` are
    ordered by hash.  A group of one row has that row's hash as its subroot.
    An empty table gives no rows.
    """
    leaves = rows.select(F.struct(*keep).alias("row"), F.col(group).alias("group"), F.struct(*order).alias("order"),
                         digest.alias("digest"))
    levels = _levels(leaves)
    subroots = reduce(DataFrame.unionByName, [level.where("size = 1").select("group", "digest") for level in levels])
    top = _levels(subroots.select(F.col("group").alias("row"), F.lit(0).alias("group"), F.col("group").alias("order"), "digest"))
    root = top[-1].where("size = 1").select("group", F.col("digest").alias("root"), F.array().cast(PATH).alias("path"))
    roots = _with_paths(top, root).select(F.col("row").alias("group"), F.col("digest").alias("subroot"), "root", "path")
    return _with_paths(levels, roots).select("row", F.col("digest").alias("leaf"), "subroot", "root", "path")


def proof(path: Column) -> Column:
    """One hash over all siblings of a path, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def folded(digest: Column, path: Column) -> Column:
    """The root that follows from a row's hash and its path; it is the table's root if neither was changed."""
    return F.aggregate(path, digest, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))

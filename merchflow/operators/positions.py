"""1-based positions in a total order without moving all rows into one partition.

A window ``row_number().over(Window.orderBy(...))`` has no partition key, so Spark sends
every row to a single task.  Instead the rows are range-partitioned on the sort keys
(a distributed sort), each row gets its index inside its partition from
``monotonically_increasing_id`` (whose low 33 bits count rows within a partition), and a
table of per-partition row counts (one row per partition, so its size is bounded by the
partition count) gives every partition its starting offset.

The sort keys must end in a unique column so that the order, and hence every position, is
repeatable.  The range bounds come from sampling, and Spark may plan the counting branch
and the row branch as two separate exchanges, so the partitioned and indexed rows are
checkpointed once (to the cluster's checkpoint folder) and both the counts and the rows
are read from that one copy.  This also cuts the lineage: a lost executor re-reads the
checkpoint instead of re-sorting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from merchflow.functions.rules import paging
from merchflow.session import checkpoint_dir, shuffle_partitions

_ROW_BITS = (1 << 33) - 1


def with_positions(df: DataFrame, order: list[Column], name: str = "position",
                   partitions: int | None = None) -> DataFrame:
    """Add ``name``: the row's 1-based place in ``order`` (which must be a total order)."""
    n = partitions or shuffle_partitions(df.sparkSession)
    checkpoint_dir(df.sparkSession)
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_idx", F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_BITS)))
        .checkpoint(eager=True)
    )
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (
        ranged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_off") + F.col("_idx") + 1).cast("long"))
        .drop("_pid", "_idx", "_off")
    )


def with_group_positions(df: DataFrame, group: str, order: list[Column],
                         name: str = "position") -> DataFrame:
    """Add ``name``: 1-based place within ``group`` by ``order``.

    Rows are numbered globally by (group, order); a group's first number comes from a
    grouped minimum (combined map-side, so a hot group costs one row per task) and is
    subtracted.  Unlike ``Window.partitionBy(group)``, no task ever holds a whole group.
    """
    numbered = with_positions(df, [F.col(group).asc_nulls_first()] + order, name="_gpos")
    firsts = numbered.groupBy(F.col(group).alias("_grp")).agg(F.min("_gpos").alias("_first"))
    return (
        numbered.join(firsts, F.col(group).eqNullSafe(F.col("_grp")))
        .drop("_grp")
        .withColumn(name, (F.col("_gpos") - F.col("_first") + 1).cast("long"))
        .drop("_gpos", "_first")
    )


def with_pages(df: DataFrame, order: list[Column], limit: int = 20,
               group: str | None = None) -> DataFrame:
    """Listing positions plus ``page`` = ceil(position / limit), limit clamped to 1..100."""
    placed = with_group_positions(df, group, order) if group else with_positions(df, order)
    return placed.withColumn("page", paging(F.col("position"), limit))

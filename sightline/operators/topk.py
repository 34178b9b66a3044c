"""Ranking helpers: global top-n and top-n per group.

Every order used here ends on a unique key, so ranks are deterministic.
Per-group top-n uses ``row_number`` with a ``<=`` filter, which Spark
plans as a partial WindowGroupLimit before the shuffle: each map task
keeps at most n rows per group, so a hot group costs no more than a cold one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sightline.operators.storage import kept


def top_n(df: DataFrame, order: Sequence[Column], n: int, rank_col: str) -> DataFrame:
    """First ``n`` rows of ``df`` by ``order`` with rank 1..n.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: every partition
    keeps its own n best, only those reach the final task.
    """
    head = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    # The window runs over at most n rows (a single small partition).
    return head.withColumn(rank_col, F.row_number().over(w))


def top_n_per_group(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column],
                    n: int | None, rank_col: str) -> DataFrame:
    """Rows ranked 1.. within each group of ``keys``; keep ranks <= n."""
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    return ranked.where(F.col(rank_col) <= n) if n is not None else ranked


def rank_all(df: DataFrame, order: Sequence[Column], rank_col: str,
             rank_type: str = "int") -> DataFrame:
    """Rank 1..n over the whole frame without a single-partition window.

    The sort is distributed (range partitioning). Each row's position is its
    offset inside its sorted partition plus the row count of all earlier
    partitions; the per-partition counts are one row per partition, so
    broadcasting them is bounded by the partition count, not the data.
    """
    cols = df.columns
    # The partition id and row id must be the ones both branches below see.
    # Inside a larger query adaptive execution may re-plan the reads of the
    # sorted data differently per branch, so the numbered rows are stored
    # once and both branches read the stored partitions.
    s = (df.orderBy(*order)
         .withColumn("_pid", F.spark_partition_id())
         .withColumn("_mid", F.monotonically_increasing_id())).transform(kept)
    per_part = s.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_m0"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    ranked = s.join(F.broadcast(offsets.select("_pid", "_m0", "_off")), "_pid")
    pos = (F.col("_off") + F.col("_mid") - F.col("_m0") + 1).cast(rank_type)
    return ranked.select(pos.alias(rank_col), *cols)

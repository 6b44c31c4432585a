"""Top-k, top-n per group and a distributed global rank."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from purchase_analytics.session import checkpoint_root


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str | None = None) -> DataFrame:
    """The first ``k`` rows in ``order``.

    Spark plans sort-then-limit as ``TakeOrderedAndProject``: every partition
    keeps its own best ``k`` and only those are merged, so nothing but ``k`` rows
    per partition leaves the executors. The optional position column is numbered
    over those ``k`` rows only.
    """
    best = df.orderBy(*order).limit(k)
    if rank_col is None:
        return best
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group, numbered 1..n; ties never add rows.

    ``row_number() <= n`` lets Spark insert a partial group limit before the
    shuffle, so even a group holding a large share of the rows sends at most ``n``
    rows per input partition across the network.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)


def global_rank(df: DataFrame, value: str, rank_col: str, partitions: int | None = None) -> DataFrame:
    """Competition rank (1 + number of rows with a strictly greater value) over all rows.

    NULL values rank after every number. A window with no partition key would
    move every row into one task, so the rank is computed in a distributed way.
    Rows are first reduced to (value, count) pairs, so a value shared by very
    many rows (NULL revenue, say) becomes one row. The pairs are range-partitioned
    by value; each partition learns how many rows lie in the partitions before
    it from a one-row-per-partition table (a bounded broadcast), and a running
    sum inside the partition gives every value its rank. The ranks are joined
    back to the rows on the value (NULL matching NULL).
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    order = F.col(value).desc_nulls_last()
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    split = (counts.repartitionByRange(partitions, order) if partitions
             else counts.repartitionByRange(order))
    ranged = (split
              .withColumn("_part", F.spark_partition_id())
              .checkpoint())
    sizes = ranged.groupBy("_part").agg(F.sum("_n").alias("_rows"))
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_rows").over(Window.orderBy("_part")
                                       .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_offset"))
    before = Window.partitionBy("_part").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (ranged.join(F.broadcast(offsets), "_part")
             .select(F.col(value).alias("_value"),
                     (F.col("_offset") + F.coalesce(F.sum("_n").over(before), F.lit(0)) + 1)
                     .cast("int").alias(rank_col)))
    return df.join(ranks, df[value].eqNullSafe(ranks["_value"]), "inner").drop("_value")

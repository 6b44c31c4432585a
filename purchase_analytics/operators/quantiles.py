"""Exact quantiles over a whole column, computed without gathering the values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from purchase_analytics.session import checkpoint_root


def exact_quantiles(df: DataFrame, column: str, probs: Sequence[float],
                    names: Sequence[str], partitions: int | None = None) -> DataFrame:
    """One row holding the exact ``probs`` quantiles of the non-NULL values of ``column``.

    Quantiles interpolate linearly between order statistics (position
    ``p * (n - 1)``), as SQL's ``percentile_cont`` does. Instead of sorting all
    values in one task, the values are first reduced to (value, count) pairs, then
    range-partitioned; each partition learns the number of values before it from
    a one-row-per-partition table, so every value knows its rank interval. The
    order statistics are then picked by a single aggregation.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    value = F.col(column)
    counts = df.filter(value.isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    split = (counts.repartitionByRange(partitions, value) if partitions
             else counts.repartitionByRange(value))
    ranged = (split
              .withColumn("_part", F.spark_partition_id())
              .checkpoint())
    sizes = ranged.groupBy("_part").agg(F.sum("_n").alias("_part_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_part_n").over(before), F.lit(0)).alias("_offset"),
                           F.sum("_part_n").over(Window.partitionBy()).alias("_total"))
    running = Window.partitionBy("_part").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranks = (ranged.join(F.broadcast(offsets), "_part")
             .withColumn("_end", F.col("_offset") + F.sum("_n").over(running))
             .withColumn("_start", F.col("_end") - F.col("_n")))

    def at(rank):
        return F.max(F.when((F.col("_start") <= rank) & (rank < F.col("_end")), value.cast("double")))

    picks = []
    for p, name in zip(probs, names):
        pos = F.lit(float(p)) * (F.col("_total") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        picks += [at(lo).alias(f"{name}_lo"), at(hi).alias(f"{name}_hi"),
                  F.max(pos - lo).alias(f"{name}_frac")]
    row = ranks.agg(*picks)
    return row.select(*[(F.col(f"{n}_lo") + F.col(f"{n}_frac") * (F.col(f"{n}_hi") - F.col(f"{n}_lo")))
                        .alias(n) for n in names])

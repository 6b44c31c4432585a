"""Idempotent table sinks for ``foreachBatch``.

A micro-batch may be replayed after a failure, so every write here replaces data
instead of appending to it: a replay writes the same partitions with the same
rows. The merged rows are checkpointed (reliably, in the shared checkpoint
folder) before the partitions they were read from are overwritten.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from purchase_analytics.session import checkpoint_root
from purchase_analytics.sources.tables import path_exists


def touched_values(df: DataFrame, column: str) -> list:
    """The distinct values of a partition column in a micro-batch (one per touched partition)."""
    return [row[0] for row in df.select(column).distinct().collect()]


def partition_filter(column: str, values: list) -> Column:
    """A filter matching the given partition values, NULL included when present."""
    present = [v for v in values if v is not None]
    cond = F.col(column).isin(present) if present else F.lit(False)
    return cond | F.col(column).isNull() if len(present) < len(values) else cond


def upsert_partitions(updates: DataFrame, table: str, keys: Sequence[str], partition_col: str) -> None:
    """Replace rows of ``table`` whose ``keys`` appear in ``updates`` (NULL keys match NULL).

    Only the partitions that ``updates`` touches are read and rewritten; every
    other partition stays untouched. The touched partition values (a handful of
    dates per micro-batch) become a literal filter so the read is pruned to them.
    """
    spark = updates.sparkSession
    checkpoint_root(spark)
    merged = updates
    if path_exists(spark, table):
        existing = spark.read.parquet(table).filter(
            partition_filter(partition_col, touched_values(updates, partition_col)))
        cond = [existing[k].eqNullSafe(updates[k]) for k in keys]
        kept = existing.join(updates.select(*keys), cond, "left_anti")
        merged = kept.unionByName(updates.select(*existing.columns))
    merged = merged.checkpoint()
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(table))

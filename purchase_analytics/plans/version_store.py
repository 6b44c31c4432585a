"""The versioned purchase history as a table that late events are merged into.

The table is dealt into parts by a hash of the purchase. An event changes only the versions
of its own purchase, though possibly many of them: one that comes late takes its place by
event time and may split or end versions that are stored. So a merge works out the versions
of the purchases it has events for, and rewrites only the parts that hold them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from purchase_analytics.plans.history import VERSION_COLUMNS, scd2_history
from purchase_analytics.session import new_work_dir
from purchase_analytics.sources.tables import keep, read_table

# Small enough a part to rewrite for one purchase, and few enough parts to list.
PARTS = 64


def part_of(purchase_id: Column, parts: int) -> Column:
    return F.pmod(F.xxhash64(purchase_id), F.lit(parts)).cast("int")


def write_versions(versions: DataFrame, table: str, parts: int = PARTS) -> None:
    """Write versions into the table, replacing the parts they belong to and no others."""
    (versions.select(*VERSION_COLUMNS, part_of(F.col("purchase_id"), parts).alias("part"))
     .hint("rebalance", "part").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
     .partitionBy("part").parquet(table))


def read_versions(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).select(VERSION_COLUMNS)


def merge_events(spark: SparkSession, table: str, purchase_feed: DataFrame, extra_feed: DataFrame,
                 purchases: DataFrame, parts: int = PARTS) -> list[int]:
    """Bring the versions of ``purchases`` (column purchase_id) up to date; returns the parts rewritten.

    The feeds hold all events known by now, the new ones included. Merging the same events
    again changes nothing, nor does the order in which deliveries are merged.
    """
    changed = purchases.select("purchase_id").dropna().distinct()
    touched = sorted(r[0] for r in changed.select(part_of(F.col("purchase_id"), parts)).distinct().collect())
    if not touched:
        return []
    fresh = scd2_history(*[feed.join(changed, "purchase_id", "left_semi") for feed in (purchase_feed, extra_feed)])
    kept = (spark.read.parquet(table).filter(F.col("part").isin(touched)).select(VERSION_COLUMNS)
            .join(changed, "purchase_id", "left_anti"))
    # Spark writes the new parts beside the table and puts them in place once all are read and written.
    write_versions(kept.unionByName(fresh), table, parts)
    return touched


def run_merge_late_events_into_versions(spark: SparkSession, tables: str) -> DataFrame:
    """Store the versions of the feeds, then merge each delivery of late files into them."""
    table = f"{new_work_dir(spark, 'late-versions')}/purchase_versions"
    feeds = [read_table(spark, tables, name) for name in ("purchase_feed", "extra_info_feed")]
    late = [read_table(spark, tables, f"late_{name}") for name in ("purchase_feed", "extra_info_feed")]
    write_versions(scd2_history(*feeds), table)
    # Few purchases have late events; what else is known of them is set aside for all deliveries.
    work = new_work_dir(spark, "late-purchases")
    due = keep(reduce(DataFrame.union, [rows.select("purchase_id") for rows in late]).dropna().distinct(), f"{work}/due")
    feeds = [keep(feed.join(due, "purchase_id", "left_semi"), f"{work}/{name}") for name, feed in zip(("purchases", "extra"), feeds)]
    days = reduce(DataFrame.union, [rows.select("arrived_on") for rows in late]).distinct().orderBy("arrived_on")
    for (day,) in days.collect():
        known = [feed.unionByName(rows.filter(F.col("arrived_on") <= F.lit(day)).drop("arrived_on"))
                 for feed, rows in zip(feeds, late)]
        arrived = reduce(DataFrame.union, [rows.filter(F.col("arrived_on") == F.lit(day)).select("purchase_id")
                                           for rows in late])
        merge_events(spark, table, *known, arrived)
    return read_versions(spark, table)

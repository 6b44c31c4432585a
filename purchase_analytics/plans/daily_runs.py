"""Daily consolidation runs that report what they read and wrote.

The report belongs to the run that writes the history: it counts the feed rows of the days the
run was asked for and, after the write, the rows that stand in their partitions. Both depend
only on the feeds and the history before, so running a day again reports the same numbers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from purchase_analytics.plans.consolidation import FIRST_DAY, LAST_DAY, rebuild_days
from purchase_analytics.plans.feeds import FEEDS, source_event_counts_per_day
from purchase_analytics.session import new_work_dir
from purchase_analytics.sources.tables import as_date, read_history, read_path, table_path


def consolidate_days(spark: SparkSession, purchases: str, items: str, extra: str, history: str | None,
                     target: str, start, end=None, state: str | None = None) -> DataFrame:
    """Consolidate every day from ``start`` to ``end`` (one day if left out) and report each of them.

    One row per day, also for days on which no feed spoke: ``purchases`` and ``extra`` count the
    purchases that these feeds name, ``items`` all item rows, and ``rows_written`` the day's
    history rows. See ``rebuild_days`` for the other arguments. A range is written in one pass
    and gives the same partitions and the same report as a run for each of its days.
    """
    start = as_date(start)
    end = start if end is None else as_date(end)
    rebuild_days(spark, purchases, items, extra, history, target, start, end, state=state)

    def in_range(column: str):
        return F.col(column).between(F.lit(start), F.lit(end))

    feeds = {source: read_path(spark, path, name).filter(in_range("transaction_date"))
             for (source, (name, _)), path in zip(FEEDS.items(), (purchases, items, extra))}
    # No column of the history is read for its count: the files know their numbers of rows.
    written = (read_history(spark, target).filter(in_range("snapshot_date")).groupBy("snapshot_date").count()
               .select(F.col("snapshot_date").alias("transaction_date"), F.lit("written").alias("source"),
                       F.col("count").alias("events")))
    days = spark.createDataFrame([(start + dt.timedelta(days=k), "none", 0) for k in range((end - start).days + 1)],
                                 "transaction_date date, source string, events bigint")
    counts = days.unionByName(written).unionByName(source_event_counts_per_day(feeds).drop("null_keys"))

    def volume(source: str, name: str):
        return F.coalesce(F.max(F.when(F.col("source") == source, F.col("events"))), F.lit(0)).alias(name)

    return counts.groupBy(F.col("transaction_date").alias("process_date")).agg(
        *[volume(source, source) for source in FEEDS], volume("written", "rows_written"))


def run_daily_run_volumes(spark: SparkSession, tables: str) -> DataFrame:
    """Consolidate every feed day into a history table and report the volumes of each day's run."""
    target = f"{new_work_dir(spark, 'daily-runs')}/consolidated_purchase_daily"
    feeds = [table_path(tables, name) for name, _ in FEEDS.values()]
    return consolidate_days(spark, *feeds, table_path(tables, "consolidated_purchase_daily"), target, FIRST_DAY, LAST_DAY)


DAILY_FEED_VOLUMES_SQL = """
SELECT day::DATE AS process_date,
       (SELECT count(DISTINCT purchase_id) FROM purchase_feed WHERE transaction_date = day) AS purchases,
       (SELECT count(*) FROM item_feed WHERE transaction_date = day) AS items,
       (SELECT count(DISTINCT purchase_id) FROM extra_info_feed WHERE transaction_date = day) AS extra
FROM range(DATE '2023-04-01', DATE '2023-07-01', INTERVAL 1 DAY) AS days(day)
"""

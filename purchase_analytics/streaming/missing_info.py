"""Purchases that still have no extra info some days after they began, watched as the feeds arrive.

Whether a purchase is on the list depends on two times alone: when it began, and when its
extra info first happened. Both are smallest values, so each micro-batch writes down those of
its own rows, and readers take the smallest over all batches. Rows may come in any order and
as late as they like, and a batch that is repeated after a failure replaces what it wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from purchase_analytics.session import new_work_dir
from purchase_analytics.sources.tables import path_exists, read_table
from purchase_analytics.streaming.feeds import feed_stream, run_to_end, stream_path

PATIENCE = dt.timedelta(days=7)
WATCHED_UNTIL = dt.datetime(2023, 7, 1, tzinfo=dt.timezone.utc)
TIMES = "purchase_id string, began_at timestamp, informed_at timestamp, batch_id bigint"


def watch_purchases(spark: SparkSession, purchases: str, extra: str, times: str, checkpoint: str,
                    max_files: int | None = None) -> None:
    """Read what has arrived in both feeds and add each purchase's first times to the table ``times``.

    Rows without a purchase or an event time are ignored. A stopped run continues from its
    checkpoint.
    """
    none = F.lit(None).cast("timestamp")
    began = feed_stream(spark, purchases, "purchase_feed", max_files).select(
        "purchase_id", F.col("event_ts").alias("began_at"), none.alias("informed_at"))
    informed = feed_stream(spark, extra, "extra_info_feed", max_files).select(
        "purchase_id", none.alias("began_at"), F.col("ingestion_ts").alias("informed_at"))
    events = began.unionByName(informed).filter("purchase_id is not null and coalesce(began_at, informed_at) is not null")

    def add(batch: DataFrame, batch_id: int) -> None:
        (_first_times(batch).withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(times))

    run_to_end(events.writeStream.foreachBatch(add), checkpoint)


def _first_times(rows: DataFrame) -> DataFrame:
    return rows.groupBy("purchase_id").agg(F.min("began_at").alias("began_at"), F.min("informed_at").alias("informed_at"))


def missing_extra_info(spark: SparkSession, times: str, known: DataFrame, until: dt.datetime = WATCHED_UNTIL,
                       patience: dt.timedelta = PATIENCE) -> DataFrame:
    """Purchases that had no extra info within ``patience`` of their beginning: purchase_id, began_at.

    Purchases in ``known`` began before the feeds and are left out, as are those that may still
    get their info in time, seen from ``until``. Extra info from before the beginning counts.
    """
    if not path_exists(spark, times):
        return spark.createDataFrame([], "purchase_id string, began_at timestamp")
    first = _first_times(spark.read.schema(TIMES).parquet(times))
    wait = F.lit(patience)
    late = F.col("informed_at").isNull() | (F.col("informed_at") > F.col("began_at") + wait)
    return (first.filter((F.col("began_at") < F.lit(until) - wait) & late)
            .join(known.select("purchase_id"), "purchase_id", "left_anti").select("purchase_id", "began_at"))


def run_streaming_missing_extra_info(spark: SparkSession, tables: str) -> DataFrame:
    """Stream both feeds, then write the purchases found to a table and read it."""
    work = new_work_dir(spark, "missing-extra-info")
    watch_purchases(spark, stream_path(tables, "purchase_feed"), stream_path(tables, "extra_info_feed"),
                    f"{work}/times", f"{work}/checkpoint")
    found = missing_extra_info(spark, f"{work}/times", read_table(spark, tables, "consolidated_purchase_daily"))
    found.write.parquet(f"{work}/missing_extra_info")
    return spark.read.parquet(f"{work}/missing_extra_info")


STREAMING_MISSING_EXTRA_INFO_SQL = """
SELECT purchase_id, min(event_ts) AS began_at FROM purchase_feed p
WHERE purchase_id IS NOT NULL AND event_ts IS NOT NULL
  AND purchase_id NOT IN (SELECT purchase_id FROM consolidated_purchase_daily)
GROUP BY purchase_id
HAVING began_at < TIMESTAMPTZ '2023-06-24 00:00:00+00' AND NOT EXISTS (
  SELECT 1 FROM extra_info_feed e WHERE e.purchase_id = p.purchase_id
  AND e.ingestion_ts <= min(p.event_ts) + INTERVAL 168 HOUR)
"""

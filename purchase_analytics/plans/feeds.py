"""Jobs over the three raw event feeds: daily reads, normalisation, per-day picks,
volumes, lateness, resends and validation.

The feeds are partial updates of a purchase. ``transaction_date`` is the landing
day that decides which daily run sees a row; the event time only orders rows
within that day and says how late a row landed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from purchase_analytics.functions.scalars import end_of_day_ts, is_paid_status, to_money, utc_date
from purchase_analytics.operators.events import drop_resent, last_row_per_key
from purchase_analytics.session import new_work_dir
from purchase_analytics.sources.tables import filter_landing_day, read_table

FEEDS = {"purchases": ("purchase_feed", "event_ts"),
         "items": ("item_feed", "updated_at"),
         "extra": ("extra_info_feed", "ingestion_ts")}

FEED_DAY = dt.date(2023, 5, 15)


def read_feeds(spark: SparkSession, tables: str) -> dict[str, DataFrame]:
    """The three feeds keyed by source name, each with its declared schema."""
    return {source: read_table(spark, tables, name) for source, (name, _) in FEEDS.items()}


def tagged_events(feeds: dict[str, DataFrame]) -> DataFrame:
    """All feeds as one frame of (source, event_id, purchase_id, transaction_date, event_time)."""
    parts = [feeds[source].select(F.lit(source).alias("source"), "event_id", "purchase_id",
                                  "transaction_date", F.col(ts).alias("event_time"))
             for source, (_, ts) in FEEDS.items() if source in feeds]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def normalized_purchase_events(purchase_feed: DataFrame) -> DataFrame:
    """Every purchase event with its typed time, payment flag and money value."""
    gmv = to_money(F.col("purchase_value"))
    return purchase_feed.select(
        "event_id", "purchase_id", "transaction_date", F.col("event_ts").alias("event_time"),
        "status", is_paid_status(F.col("status")).alias("is_paid"), gmv.alias("gmv"),
        (F.col("purchase_value").isNotNull() & gmv.isNull()).alias("value_rejected"))


def last_purchase_event_per_day(purchase_feed: DataFrame) -> DataFrame:
    """The whole last purchase event per purchase and landing day."""
    keyed = purchase_feed.filter(F.col("purchase_id").isNotNull())
    return last_row_per_key(keyed, ["purchase_id", "transaction_date"], F.col("event_ts"),
                            F.col("event_id"))


def latest_item_time_per_day(item_feed: DataFrame) -> DataFrame:
    """Newest item time, item events and distinct products per purchase and landing day."""
    return (item_feed.filter(F.col("purchase_id").isNotNull())
            .groupBy("purchase_id", "transaction_date")
            .agg(F.max("updated_at").alias("src_items_ts"),
                 F.count(F.lit(1)).alias("item_events"),
                 F.count_distinct("prod_item_id").alias("products")))


def subsidiary_per_purchase_day(extra_feed: DataFrame) -> DataFrame:
    """The subsidiary of the last extra-info event per purchase and landing day."""
    keyed = extra_feed.filter(F.col("purchase_id").isNotNull())
    last = last_row_per_key(keyed.select("purchase_id", "transaction_date", "ingestion_ts",
                                         "event_id", "subsidiaria"),
                            ["purchase_id", "transaction_date"], F.col("ingestion_ts"),
                            F.col("event_id"))
    return last.select("purchase_id", "transaction_date",
                       F.col("subsidiaria").alias("subsidiary"),
                       F.col("ingestion_ts").alias("src_extra_ts"))


def touched_purchases_per_day(feeds: dict[str, DataFrame]) -> DataFrame:
    """Purchases each landing day touches, with the feeds that touched them."""
    events = tagged_events(feeds).filter(F.col("purchase_id").isNotNull())
    return events.groupBy("purchase_id", "transaction_date").agg(
        F.max(F.col("source") == "purchases").alias("in_purchases"),
        F.max(F.col("source") == "items").alias("in_items"),
        F.max(F.col("source") == "extra").alias("in_extra"))


def source_event_counts_per_day(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per-feed daily volumes as a daily run logs them.

    Purchases and extra info count one (last) event per purchase; items count
    raw rows. The three counts come from one aggregation over the tagged union
    instead of three separate actions.
    """
    events = tagged_events(feeds)
    per_key = F.count_distinct("purchase_id")
    return events.groupBy("transaction_date", "source").agg(
        F.when(F.col("source") == "items", F.count(F.lit(1))).otherwise(per_key).alias("events"),
        F.count_if(F.col("purchase_id").isNull()).alias("null_keys"))


def paid_status_mapping(purchase_feed: DataFrame) -> DataFrame:
    """Every raw status with the payment flag it yields and how often it occurs."""
    return purchase_feed.groupBy("status").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("purchase_id").alias("purchases")).select(
        "status", is_paid_status(F.col("status")).alias("is_paid"), "events", "purchases")


def drop_resent_events(purchase_feed: DataFrame) -> DataFrame:
    """One row per identical resend set, with the earliest landing day."""
    return drop_resent(purchase_feed, "transaction_date")


def feed_volume_latency_by_day(feeds: dict[str, DataFrame]) -> DataFrame:
    """Volume, missing keys and times, and landing latency per feed and day.

    Latency is the end of the landing day (23:59:59 UTC) minus the event time,
    in seconds; negative when the event time is later. The mean keeps fractions, the
    greatest latency is rounded up.
    """
    events = tagged_events(feeds)
    latency = (F.unix_micros(end_of_day_ts(F.col("transaction_date")))
               - F.unix_micros(F.col("event_time")))
    return events.groupBy("source", "transaction_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("purchase_id").isNull()).alias("null_keys"),
        F.count_if(F.col("event_time").isNull()).alias("null_times"),
        (F.avg(latency) / 1_000_000).alias("avg_latency_s"),
        F.ceil(F.max(latency) / 1_000_000).cast("long").alias("max_latency_s"))


def late_event_report(feeds: dict[str, DataFrame], min_days: int = 2) -> DataFrame:
    """Rows landing ``min_days`` or more days after the UTC date of their event time."""
    events = tagged_events(feeds).filter(F.col("event_time").isNotNull())
    days_late = F.datediff(F.col("transaction_date"), utc_date(F.col("event_time")))
    return (events.withColumn("days_late", days_late).filter(F.col("days_late") >= min_days)
            .groupBy("source", "transaction_date")
            .agg(F.count(F.lit(1)).alias("late_rows"),
                 F.max("days_late").cast("int").alias("max_days_late")))


def orphan_feed_events(feeds: dict[str, DataFrame], history: DataFrame) -> DataFrame:
    """Purchases seen only in the item or extra feeds, never in purchases or the history."""
    side = tagged_events({k: v for k, v in feeds.items() if k != "purchases"}) \
        .filter(F.col("purchase_id").isNotNull())
    known = (feeds["purchases"].select("purchase_id")
             .unionByName(history.select("purchase_id"))
             .filter(F.col("purchase_id").isNotNull()).distinct())
    return (side.join(known, "purchase_id", "left_anti")
            .groupBy("purchase_id")
            .agg(F.count_if(F.col("source") == "items").alias("item_rows"),
                 F.count_if(F.col("source") == "extra").alias("extra_rows"),
                 F.min("transaction_date").alias("first_seen")))


def approx_distinct_buyers_by_producer_day(purchase_feed: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct buyers per producer and landing day (HyperLogLog++)."""
    return (purchase_feed.filter(F.col("buyer_id").isNotNull() & F.col("producer_id").isNotNull())
            .groupBy("transaction_date", "producer_id")
            .agg(F.approx_count_distinct("buyer_id", rsd).cast("long").alias("buyers")))


def quarantine_reasons(feeds: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Each feed with a ``reject_reason`` column: 'null_key', 'bad_value' or NULL."""
    out = {}
    for source, df in feeds.items():
        reason = F.when(F.col("purchase_id").isNull(), F.lit("null_key"))
        if source == "purchases":
            reason = reason.when(F.col("purchase_value").isNotNull()
                                 & to_money(F.col("purchase_value")).isNull(), F.lit("bad_value"))
        out[source] = df.withColumn("reject_reason", reason)
    return out


def validate_feeds(feeds: dict[str, DataFrame], clean_root: str, quarantine_path: str) -> None:
    """Write usable rows to one clean table per feed and rejected rows to a quarantine table."""
    tagged = quarantine_reasons(feeds)
    rejected = None
    for source, df in tagged.items():
        (df.filter(F.col("reject_reason").isNull()).drop("reject_reason")
         .write.mode("overwrite").parquet(f"{clean_root}/{source}"))
        raw = F.col("purchase_value") if source == "purchases" else F.lit(None).cast("string")
        bad = df.filter(F.col("reject_reason").isNotNull()).select(
            F.lit(source).alias("source"), "event_id", "transaction_date",
            F.col("reject_reason").alias("reason"),
            F.when(F.col("reject_reason") == "bad_value", raw).alias("raw_value"))
        rejected = bad if rejected is None else rejected.unionByName(bad)
    rejected.write.mode("overwrite").parquet(quarantine_path)


# Jobs over a folder of tables -------------------------------------------------

def run_purchase_feed_day(spark: SparkSession, tables: str, day=FEED_DAY) -> DataFrame:
    """Purchase events that landed on one day."""
    return filter_landing_day(read_table(spark, tables, "purchase_feed"), day)


def run_normalized_purchase_events(spark: SparkSession, tables: str) -> DataFrame:
    """Every purchase event with typed time, payment flag and money value."""
    return normalized_purchase_events(read_table(spark, tables, "purchase_feed"))


def run_last_purchase_event_per_day(spark: SparkSession, tables: str) -> DataFrame:
    """Last whole purchase event per purchase and landing day."""
    return last_purchase_event_per_day(read_table(spark, tables, "purchase_feed"))


def run_latest_item_time_per_day(spark: SparkSession, tables: str) -> DataFrame:
    """Newest item time per purchase and landing day."""
    return latest_item_time_per_day(read_table(spark, tables, "item_feed"))


def run_subsidiary_per_purchase_day(spark: SparkSession, tables: str) -> DataFrame:
    """Subsidiary of the last extra-info event per purchase and landing day."""
    return subsidiary_per_purchase_day(read_table(spark, tables, "extra_info_feed"))


def run_touched_purchases_per_day(spark: SparkSession, tables: str) -> DataFrame:
    """Purchases each landing day touches, with the feeds that touched them."""
    return touched_purchases_per_day(read_feeds(spark, tables))


def run_source_event_counts_per_day(spark: SparkSession, tables: str) -> DataFrame:
    """Per-feed daily volumes as a daily run logs them."""
    return source_event_counts_per_day(read_feeds(spark, tables))


def run_paid_status_mapping(spark: SparkSession, tables: str) -> DataFrame:
    """Raw statuses with their payment flag and frequency."""
    return paid_status_mapping(read_table(spark, tables, "purchase_feed"))


def run_drop_resent_events(spark: SparkSession, tables: str) -> DataFrame:
    """The purchase feed without identical resends."""
    return drop_resent_events(read_table(spark, tables, "purchase_feed"))


def run_feed_volume_latency_by_day(spark: SparkSession, tables: str) -> DataFrame:
    """Volume, missing values and latency per feed and landing day."""
    return feed_volume_latency_by_day(read_feeds(spark, tables))


def run_late_event_report(spark: SparkSession, tables: str) -> DataFrame:
    """Events landing two or more days late, per feed and landing day."""
    return late_event_report(read_feeds(spark, tables))


def run_orphan_feed_events(spark: SparkSession, tables: str) -> DataFrame:
    """Purchases seen only in the item or extra-info feeds."""
    return orphan_feed_events(read_feeds(spark, tables),
                              read_table(spark, tables, "consolidated_purchase_daily"))


def run_approx_distinct_buyers_by_producer_day(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate distinct buyers per producer and landing day."""
    return approx_distinct_buyers_by_producer_day(read_table(spark, tables, "purchase_feed"))


def run_validate_feeds_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Validate the feeds into clean and quarantine tables; return the quarantined rows."""
    work = new_work_dir(spark, "validate-feeds")
    validate_feeds(read_feeds(spark, tables), f"{work}/clean", f"{work}/quarantine")
    return spark.read.parquet(f"{work}/quarantine")


# Reference SQL (DuckDB dialect, tables as views under their names) -------------

PAID_SQL = "upper(status) IN ('PAID', 'PAGO', 'APPROVED', 'APROVADO', 'SETTLED', 'LIQUIDADO')"
MONEY_SQL = ("CASE WHEN regexp_full_match(trim(purchase_value), '[+-]?[0-9]+([.][0-9]+)?') "
             "THEN TRY_CAST(trim(purchase_value) AS DECIMAL(18,2)) END")
TAGGED_EVENTS_SQL = """
  SELECT 'purchases' AS source, event_id, purchase_id, transaction_date, event_ts AS event_time
  FROM purchase_feed
  UNION ALL SELECT 'items', event_id, purchase_id, transaction_date, updated_at FROM item_feed
  UNION ALL SELECT 'extra', event_id, purchase_id, transaction_date, ingestion_ts
  FROM extra_info_feed
"""

PURCHASE_FEED_DAY_SQL = "SELECT * FROM purchase_feed WHERE transaction_date = DATE '2023-05-15'"

NORMALIZED_PURCHASE_EVENTS_SQL = f"""
SELECT event_id, purchase_id, transaction_date, event_ts AS event_time, status,
       {PAID_SQL} AS is_paid, {MONEY_SQL} AS gmv,
       purchase_value IS NOT NULL AND ({MONEY_SQL}) IS NULL AS value_rejected
FROM purchase_feed
"""

LAST_PURCHASE_EVENT_PER_DAY_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY purchase_id, transaction_date
                               ORDER BY event_ts DESC NULLS LAST, event_id DESC,
                                        event_ts DESC NULLS LAST, buyer_id DESC NULLS LAST,
                                        producer_id DESC NULLS LAST, order_date DESC NULLS LAST,
                                        release_date DESC NULLS LAST, status DESC NULLS LAST,
                                        purchase_value DESC NULLS LAST) AS rn
  FROM purchase_feed WHERE purchase_id IS NOT NULL)
WHERE rn = 1
"""

LATEST_ITEM_TIME_PER_DAY_SQL = """
SELECT purchase_id, transaction_date, MAX(updated_at) AS src_items_ts, COUNT(*) AS item_events,
       COUNT(DISTINCT prod_item_id) AS products
FROM item_feed WHERE purchase_id IS NOT NULL GROUP BY 1, 2
"""

SUBSIDIARY_PER_PURCHASE_DAY_SQL = """
SELECT purchase_id, transaction_date, subsidiaria AS subsidiary, ingestion_ts AS src_extra_ts FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY purchase_id, transaction_date
                               ORDER BY ingestion_ts DESC NULLS LAST, event_id DESC,
                                        subsidiaria DESC NULLS LAST) AS rn
  FROM extra_info_feed WHERE purchase_id IS NOT NULL)
WHERE rn = 1
"""

TOUCHED_PURCHASES_PER_DAY_SQL = f"""
SELECT purchase_id, transaction_date, bool_or(source = 'purchases') AS in_purchases,
       bool_or(source = 'items') AS in_items, bool_or(source = 'extra') AS in_extra
FROM ({TAGGED_EVENTS_SQL}) WHERE purchase_id IS NOT NULL GROUP BY 1, 2
"""

SOURCE_EVENT_COUNTS_PER_DAY_SQL = f"""
SELECT transaction_date, source,
       CASE WHEN source = 'items' THEN COUNT(*) ELSE COUNT(DISTINCT purchase_id) END AS events,
       COUNT(*) FILTER (WHERE purchase_id IS NULL) AS null_keys
FROM ({TAGGED_EVENTS_SQL}) GROUP BY 1, 2
"""

PAID_STATUS_MAPPING_SQL = f"""
SELECT status, {PAID_SQL} AS is_paid, COUNT(*) AS events, COUNT(DISTINCT purchase_id) AS purchases
FROM purchase_feed GROUP BY status
"""

DROP_RESENT_EVENTS_SQL = """
SELECT event_id, purchase_id, MIN(transaction_date) AS transaction_date, event_ts, buyer_id,
       producer_id, order_date, release_date, status, purchase_value
FROM purchase_feed
GROUP BY event_id, purchase_id, event_ts, buyer_id, producer_id, order_date, release_date,
         status, purchase_value
"""

FEED_VOLUME_LATENCY_BY_DAY_SQL = f"""
SELECT source, transaction_date, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE purchase_id IS NULL) AS null_keys,
       COUNT(*) FILTER (WHERE event_time IS NULL) AS null_times,
       AVG(lat) / 1000000 AS avg_latency_s, CAST(CEIL(MAX(lat) / 1000000) AS BIGINT) AS max_latency_s
FROM (SELECT *, epoch_us(CAST(transaction_date AS TIMESTAMP)) + 86399000000
                - epoch_us(event_time) AS lat
      FROM ({TAGGED_EVENTS_SQL}))
GROUP BY 1, 2
"""

LATE_EVENT_REPORT_SQL = f"""
SELECT source, transaction_date, COUNT(*) AS late_rows, CAST(MAX(d) AS INTEGER) AS max_days_late
FROM (SELECT *, transaction_date - CAST(event_time AS DATE) AS d
      FROM ({TAGGED_EVENTS_SQL}) WHERE event_time IS NOT NULL)
WHERE d >= 2 GROUP BY 1, 2
"""

ORPHAN_FEED_EVENTS_SQL = """
WITH side AS (
  SELECT 'items' AS source, purchase_id, transaction_date FROM item_feed
  UNION ALL SELECT 'extra', purchase_id, transaction_date FROM extra_info_feed)
SELECT purchase_id, COUNT(*) FILTER (WHERE source = 'items') AS item_rows,
       COUNT(*) FILTER (WHERE source = 'extra') AS extra_rows, MIN(transaction_date) AS first_seen
FROM side
WHERE purchase_id IS NOT NULL
  AND purchase_id NOT IN (SELECT purchase_id FROM purchase_feed WHERE purchase_id IS NOT NULL)
  AND purchase_id NOT IN (SELECT purchase_id FROM consolidated_purchase_daily)
GROUP BY purchase_id
"""

VALIDATE_FEEDS_QUARANTINE_SQL = f"""
SELECT 'purchases' AS source, event_id, transaction_date,
       CASE WHEN purchase_id IS NULL THEN 'null_key' ELSE 'bad_value' END AS reason,
       CASE WHEN purchase_id IS NULL THEN NULL ELSE purchase_value END AS raw_value
FROM purchase_feed
WHERE purchase_id IS NULL OR (purchase_value IS NOT NULL AND ({MONEY_SQL}) IS NULL)
UNION ALL SELECT 'items', event_id, transaction_date, 'null_key', NULL FROM item_feed
WHERE purchase_id IS NULL
UNION ALL SELECT 'extra', event_id, transaction_date, 'null_key', NULL FROM extra_info_feed
WHERE purchase_id IS NULL
"""

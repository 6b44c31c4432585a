"""Streaming jobs over the feeds: running counts, resend removal and paid events.

Feeds are read as file streams with their declared schemas. State lives in
Spark's checkpointed state store or in the sink tables themselves, so a stopped
run restarts from its last committed batch and a replayed batch changes nothing.
No watermark is set: the jobs must not drop rows for arriving late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from purchase_analytics.functions.scalars import is_paid_status, to_money, utc_date
from purchase_analytics.session import checkpoint_root, new_work_dir
from purchase_analytics.sources.schemas import TABLE_SCHEMAS, nullable
from purchase_analytics.sources.tables import path_exists
from purchase_analytics.streaming.sinks import partition_filter, touched_values, upsert_partitions

FEED_TABLES = {"purchases": ("purchase_feed", "event_ts"),
               "items": ("item_feed", "updated_at"),
               "extra": ("extra_info_feed", "ingestion_ts")}


def stream_path(tables: str, name: str) -> str:
    """A file-stream location matching the table file ``<tables>/<name>.parquet``."""
    return f"{tables.rstrip('/')}/{name}{{.parquet}}"


def feed_stream(spark: SparkSession, path: str, name: str, max_files: int | None = None) -> DataFrame:
    """A feed as a stream of Parquet files with its declared schema."""
    reader = spark.readStream.schema(nullable(TABLE_SCHEMAS[name]))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def run_to_end(query_builder, checkpoint: str) -> None:
    """Start a query that processes everything available, then wait for it."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


# Running per-feed counts ------------------------------------------------------

def run_source_event_counts_stream(spark: SparkSession, sources: dict[str, str], table: str,
                                   checkpoint: str, max_files: int | None = None) -> None:
    """Keep per-feed, per-day counts of events and distinct purchases current.

    A streaming aggregation keeps one row per (feed, day, purchase) in the state
    store; each micro-batch emits the keys it changed with their new totals and
    those replace the matching rows of a key table, one date partition at a
    time. The summary per (feed, day) is then recomputed for the touched dates
    only. Both writes are replacements, so a replay changes nothing.
    """
    tagged = None
    for source, path in sources.items():
        name, _ = FEED_TABLES[source]
        part = feed_stream(spark, path, name, max_files).select(
            F.lit(source).alias("source"), "transaction_date", "purchase_id")
        tagged = part if tagged is None else tagged.unionByName(part)
    per_key = tagged.groupBy("source", "transaction_date", "purchase_id").agg(
        F.count(F.lit(1)).alias("rows"))
    keys_table, summary_table = f"{table}/keys", f"{table}/summary"

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        upsert_partitions(batch, keys_table, ["source", "transaction_date", "purchase_id"],
                          "transaction_date")
        touched = partition_filter("transaction_date", touched_values(batch, "transaction_date"))
        keys = batch.sparkSession.read.parquet(keys_table).filter(touched)
        summary = keys.groupBy("source", "transaction_date").agg(
            F.sum("rows").alias("events"), F.count("purchase_id").alias("distinct_purchases"))
        upsert_partitions(summary, summary_table, ["source", "transaction_date"],
                          "transaction_date")
        batch.unpersist()

    run_to_end(per_key.writeStream.outputMode("update").foreachBatch(merge), checkpoint)


def read_source_event_counts(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(f"{table}/summary").select(
        "source", "transaction_date", "events", "distinct_purchases")


# Resend removal -----------------------------------------------------------------

def run_dedup_resends_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                             max_files: int | None = None) -> None:
    """Keep each purchase event once, however many copies arrive and however late.

    Copies are rows equal in every column but ``transaction_date``; the smallest landing day
    stands. The table is partitioned by the event's own date. Copies share their event time,
    so a batch only reads the dates it carries, and rewrites them only where it has an event
    that is new or landed earlier than the stored copy. A replayed batch changes nothing.
    """
    events = feed_stream(spark, source, "purchase_feed", max_files)
    content = [c for c in events.columns if c != "transaction_date"]
    first = F.min("transaction_date").alias("transaction_date")

    def merge(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        checkpoint_root(session)
        fresh = batch.groupBy(*content).agg(first).withColumn("event_date", utc_date(F.col("event_ts"))).checkpoint()
        merged = fresh
        if path_exists(session, table):
            def stored(dates: DataFrame) -> DataFrame:
                return session.read.parquet(table).filter(partition_filter("event_date", touched_values(dates, "event_date")))

            seen = stored(fresh).select(*content, F.col("transaction_date").alias("seen_date"))
            same = [fresh[c].eqNullSafe(seen[c]) for c in content]
            earlier = fresh.join(seen, [*same, seen["seen_date"] <= fresh["transaction_date"]], "left_anti").checkpoint()
            merged = (stored(earlier).select(earlier.columns).unionByName(earlier)
                      .groupBy(*content, "event_date").agg(first).checkpoint())
        (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("event_date").parquet(table))

    run_to_end(events.writeStream.foreachBatch(merge), checkpoint)


def read_dedup_resends(spark: SparkSession, table: str) -> DataFrame:
    schema = TABLE_SCHEMAS["purchase_feed"]
    if not path_exists(spark, table):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(table).select(schema.names)


# Paid events -------------------------------------------------------------------

def run_paid_events_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                           max_files: int | None = None) -> None:
    """Keep running counts and values of payment events per landing day and producer."""
    events = feed_stream(spark, source, "purchase_feed", max_files)
    paid = events.filter(is_paid_status(F.col("status")))
    running = paid.groupBy("transaction_date", "producer_id").agg(
        F.count(F.lit(1)).alias("paid_events"),
        F.sum(to_money(F.col("purchase_value"))).cast("decimal(28,2)").alias("paid_value"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        upsert_partitions(batch, table, ["transaction_date", "producer_id"], "transaction_date")
        batch.unpersist()

    run_to_end(running.writeStream.outputMode("update").foreachBatch(merge), checkpoint)


def read_paid_events(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).select("transaction_date", "producer_id", "paid_events",
                                            F.col("paid_value").cast("decimal(28,2)"))


# Jobs over a folder of tables -------------------------------------------------

def run_streaming_source_event_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Running per-feed counts after consuming every feed file under ``tables``."""
    work = new_work_dir(spark, "stream-counts")
    sources = {s: stream_path(tables, name) for s, (name, _) in FEED_TABLES.items()}
    run_source_event_counts_stream(spark, sources, f"{work}/counts", f"{work}/checkpoint")
    return read_source_event_counts(spark, f"{work}/counts")


def run_streaming_dedup_resends(spark: SparkSession, tables: str) -> DataFrame:
    """The purchase feed streamed through resend removal, read from the sink."""
    work = new_work_dir(spark, "stream-dedup")
    run_dedup_resends_stream(spark, stream_path(tables, "purchase_feed"), f"{work}/events",
                             f"{work}/checkpoint")
    return read_dedup_resends(spark, f"{work}/events")


def run_streaming_paid_events_by_day(spark: SparkSession, tables: str) -> DataFrame:
    """Running paid events per landing day and producer after consuming the purchase feed."""
    work = new_work_dir(spark, "stream-paid")
    run_paid_events_stream(spark, stream_path(tables, "purchase_feed"), f"{work}/paid",
                           f"{work}/checkpoint")
    return read_paid_events(spark, f"{work}/paid")


# Reference SQL (DuckDB dialect, tables as views under their names) -------------

STREAMING_SOURCE_EVENT_COUNTS_SQL = """
SELECT source, transaction_date, COUNT(*) AS events, COUNT(DISTINCT purchase_id) AS distinct_purchases
FROM (SELECT 'purchases' AS source, transaction_date, purchase_id FROM purchase_feed
      UNION ALL SELECT 'items', transaction_date, purchase_id FROM item_feed
      UNION ALL SELECT 'extra', transaction_date, purchase_id FROM extra_info_feed)
GROUP BY 1, 2
"""

STREAMING_PAID_EVENTS_BY_DAY_SQL = """
SELECT transaction_date, producer_id, COUNT(*) AS paid_events,
       CAST(SUM(CASE WHEN regexp_full_match(trim(purchase_value), '[+-]?[0-9]+([.][0-9]+)?')
                     THEN TRY_CAST(trim(purchase_value) AS DECIMAL(18,2)) END)
            AS DECIMAL(28,2)) AS paid_value
FROM purchase_feed
WHERE upper(status) IN ('PAID', 'PAGO', 'APPROVED', 'APROVADO', 'SETTLED', 'LIQUIDADO')
GROUP BY 1, 2
"""

"""Versioned (type-2) purchase history with validity intervals.

Unlike the daily history, which keeps one row per purchase and day, this keeps a
version whenever the state changes, including several changes within one day.
State is the newest non-NULL value of each field so far, in event order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from purchase_analytics.functions.scalars import is_paid_status, to_money
from purchase_analytics.operators.events import drop_resent
from purchase_analytics.session import checkpoint_root
from purchase_analytics.sources.tables import read_table

STATE_FIELDS = ["buyer_id", "producer_id", "order_date", "release_date", "status", "gmv",
                "subsidiary"]
VERSION_COLUMNS = ["purchase_id", "valid_from", "valid_to", "is_current", "buyer_id",
                   "producer_id", "order_date", "release_date", "status", "is_paid",
                   "subsidiary", "gmv"]
# Ascending order puts NULL first.
EVENT_ORDER = ["ts", "event_id", "_src", *STATE_FIELDS]
# So many events of one purchase are sorted in one task with little memory.
EVENTS_PER_TASK = 100_000


def state_events(purchase_feed: DataFrame, extra_feed: DataFrame) -> DataFrame:
    """Purchase and extra-info events in one shape, resends removed, keyed and timed."""
    purchases = drop_resent(purchase_feed).select(
        "purchase_id", F.col("event_ts").alias("ts"), "event_id", F.lit(0).alias("_src"),
        "buyer_id", "producer_id", "order_date", "release_date", "status",
        to_money(F.col("purchase_value")).alias("gmv"),
        F.lit(None).cast("string").alias("subsidiary"))
    extra = drop_resent(extra_feed).select(
        "purchase_id", F.col("ingestion_ts").alias("ts"), "event_id", F.lit(1).alias("_src"),
        *[F.lit(None).cast(t).alias(c) for c, t in
          (("buyer_id", "string"), ("producer_id", "string"), ("order_date", "date"),
           ("release_date", "date"), ("status", "string"), ("gmv", "decimal(18,2)"))],
        F.col("subsidiaria").alias("subsidiary"))
    events = purchases.unionByName(extra)
    return events.filter(F.col("purchase_id").isNotNull() & F.col("ts").isNotNull())


def scd2_history(purchase_feed: DataFrame, extra_feed: DataFrame) -> DataFrame:
    """Versions of each purchase's state with ``valid_from``/``valid_to`` and ``is_current``.

    A version begins at the first event and at each event after which the state
    differs from before it (NULL equals NULL). Of versions beginning at the same
    instant only the last is kept.

    The events of a purchase are dealt out once and put in order in one task. Purchases
    with too many events for that are spread over their days (``versions_by_day``).
    """
    feeds = [feed.filter(F.col("purchase_id").isNotNull()) for feed in (purchase_feed, extra_feed)]
    crowded = crowded_purchases(*feeds)
    if crowded.isEmpty():
        return versions_by_purchase(*feeds)
    return (versions_by_purchase(*[feed.join(crowded, "purchase_id", "left_anti") for feed in feeds])
            .unionByName(versions_by_day(*[feed.join(crowded, "purchase_id", "left_semi") for feed in feeds])))


def crowded_purchases(purchase_feed: DataFrame, extra_feed: DataFrame) -> DataFrame:
    """Purchases with more than ``EVENTS_PER_TASK`` events, resends included."""
    checkpoint_root(purchase_feed.sparkSession)
    return (purchase_feed.select("purchase_id").union(extra_feed.select("purchase_id"))
            .groupBy("purchase_id").count().filter(F.col("count") > EVENTS_PER_TASK)
            .select("purchase_id").checkpoint())


def versions_by_purchase(purchase_feed: DataFrame, extra_feed: DataFrame) -> DataFrame:
    """Versions of purchases whose events fit in one task each."""
    events = state_events(purchase_feed, extra_feed)
    # One order for all windows, so that the events are sorted once.
    in_order = Window.partitionBy("purchase_id").orderBy(*EVENT_ORDER)
    running = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = events.select("purchase_id", *EVENT_ORDER, F.struct(
        *[F.last(c, ignorenulls=True).over(running).alias(c) for c in STATE_FIELDS]).alias("_state"))
    changes = (states.withColumn("_before", F.lag("_state").over(in_order))
               .filter(~F.col("_before").eqNullSafe(F.col("_state"))))
    versions = (changes.withColumn("valid_to", F.lead("ts").over(in_order))
                .filter(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("ts")))
                .select("purchase_id", "ts", "valid_to", "_state.*"))
    return version_rows(versions)


def version_rows(versions: DataFrame) -> DataFrame:
    """Versions that begin at ``ts`` in the columns of the versioned history."""
    return versions.select(
        "purchase_id", F.col("ts").alias("valid_from"), "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        "buyer_id", "producer_id", "order_date", "release_date", "status",
        is_paid_status(F.col("status")).alias("is_paid"), "subsidiary", "gmv")


def versions_by_day(purchase_feed: DataFrame, extra_feed: DataFrame) -> DataFrame:
    """Versions of purchases with very many events.

    Events are windowed per purchase and UTC day (a segment), never per purchase
    alone, so a purchase carrying a large share of all events is spread over as
    many tasks as it has days. What crosses segments is carried by small
    per-segment tables: the state at the end of each segment (a parallel prefix
    scan over segments) and the first version start of each segment (for the
    end of the last version before it).
    """
    events = state_events(purchase_feed, extra_feed).withColumn(
        "_seg", F.floor(F.unix_micros("ts") / F.lit(86_400_000_000)))
    segment = Window.partitionBy("purchase_id", "_seg")
    seq = segment.orderBy(*EVENT_ORDER)
    running = seq.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = events.select(
        "purchase_id", "_seg", "ts",
        F.row_number().over(seq).alias("_k"),
        *[F.last(c, ignorenulls=True).over(running).alias(c) for c in STATE_FIELDS])
    # The state within a segment feeds two branches, and the versions below feed two more.
    checkpoint_root(events.sparkSession)
    local = local.withColumn("_prev", F.lag(F.struct(*STATE_FIELDS)).over(
        segment.orderBy("_k"))).checkpoint()

    # State at the end of each segment, then carried into the segments after it.
    ends = (local.groupBy("purchase_id", "_seg")
            .agg(F.max(F.struct("_k", *STATE_FIELDS)).alias("_end"))
            .select("purchase_id", "_seg", *[F.col("_end")[c].alias(c) for c in STATE_FIELDS]))
    before = Window.partitionBy("purchase_id").orderBy("_seg").rowsBetween(
        Window.unboundedPreceding, -1)
    carry = ends.select(
        "purchase_id", "_seg", (F.count(F.lit(1)).over(before) > 0).alias("_has_prev"),
        *[F.last(c, ignorenulls=True).over(before).alias(f"_in_{c}") for c in STATE_FIELDS])

    joined = local.join(carry, ["purchase_id", "_seg"])
    state = joined.select(
        "purchase_id", "_seg", "ts", "_k", "_has_prev",
        *[F.coalesce(F.col(c), F.col(f"_in_{c}")).alias(c) for c in STATE_FIELDS],
        F.when(F.col("_k") > 1, F.struct(*[
            F.coalesce(F.col("_prev")[c], F.col(f"_in_{c}")).alias(c) for c in STATE_FIELDS]))
        .when(F.col("_has_prev"), F.struct(*[
            F.col(f"_in_{c}").alias(c) for c in STATE_FIELDS])).alias("_before"))
    changed = F.col("_before").isNull() | ~F.col("_before").eqNullSafe(F.struct(*STATE_FIELDS))
    kept = (state.filter(changed)
            .groupBy("purchase_id", "_seg", "ts")
            .agg(F.max(F.struct("_k", *STATE_FIELDS)).alias("_v"))
            .select("purchase_id", "_seg", "ts", *[F.col("_v")[c].alias(c) for c in STATE_FIELDS])
            .checkpoint())

    # A segment's last version ends where the next segment holding a version begins.
    firsts = kept.groupBy("purchase_id", "_seg").agg(F.min("ts").alias("_first"))
    following = firsts.select(
        "purchase_id", "_seg",
        F.lead("_first").over(Window.partitionBy("purchase_id").orderBy("_seg")).alias("_next"))
    versions = kept.join(following, ["purchase_id", "_seg"]).withColumn(
        "valid_to", F.coalesce(
            F.lead("ts").over(Window.partitionBy("purchase_id", "_seg").orderBy("ts")),
            F.col("_next")))
    return version_rows(versions)


def run_scd2_purchase_history(spark: SparkSession, tables: str) -> DataFrame:
    """Versioned purchase history from the purchase and extra-info feeds."""
    return scd2_history(read_table(spark, tables, "purchase_feed"),
                        read_table(spark, tables, "extra_info_feed"))

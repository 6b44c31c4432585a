"""Daily consolidation of the three purchase feeds into the purchase history.

For each purchase and landing day:

1. take the last whole purchase event and the last whole extra-info event of the
   day (latest time, NULL times last, larger event id on equal times) and the
   newest item time;
2. derive ``is_paid`` from that day's status and ``gmv`` from that day's value;
3. fill each business field on its own from the purchase's prior state when the
   day's event left it NULL;
4. keep the three source times unfilled: they say which feeds spoke that day.

Within a day the last event wins whole, NULLs included; across days each field
fills independently. Both rules are needed: a single ignore-nulls pass over raw
events would let an earlier event of the day fill a field the last event cleared.

A range of days is computed in one plan rather than a loop of daily jobs:
the three feeds are tagged and unioned, one aggregation per (purchase, day)
picks each feed's last event, each purchase's state from before the range is
added as a seed row, and ``last(..., ignorenulls)`` over a window ordered by day
carries values forward. The result equals running the daily job day after day.

Three snapshot semantics are supported:

``changes`` (default)
    A row per purchase and day on which a feed touched it; prior state is the
    purchase's latest earlier row, however old.
``full``
    Every purchase seen so far appears on every day; untouched purchases repeat
    their state with NULL source times.
``adjacent``
    Like ``changes``, but prior state is only the row of the previous day, so a
    quiet day erases what was known.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from purchase_analytics.functions.scalars import (event_order, is_paid_status,
                                                  to_money)
from purchase_analytics.plans.latest_state import latest_state, refresh_state, seeds_from_state
from purchase_analytics.plans.reports import latest_version
from purchase_analytics.session import checkpoint_root, new_work_dir
from purchase_analytics.sources.history_store import write_history
from purchase_analytics.sources.schemas import (BUSINESS_COLUMNS, SNAPSHOT_COLUMNS,
                                                SNAPSHOT_SCHEMA, SOURCE_TS_COLUMNS)
from purchase_analytics.sources.state_store import outdate_copies, read_state, write_state
from purchase_analytics.sources.tables import (as_date, conform_feed, read_history, read_path,
                                               read_table, table_path)

MODES = ("changes", "full", "adjacent")
FIRST_DAY = dt.date(2023, 4, 1)
LAST_DAY = dt.date(2023, 6, 30)

# Complete partitions are written by tasks of this size: few enough rows to sort in memory.
DAYS_PER_TASK = 14
ROWS_PER_TASK = 2_000_000

# Payload read from purchase events, with the type each is cast to.
PURCHASE_FIELDS = {"buyer_id": "string", "producer_id": "string", "order_date": "date",
                   "release_date": "date", "status": "string", "purchase_value": "string"}


def _available(df: DataFrame, name: str, dtype: str):
    """A column cast to ``dtype`` if the feed has it, else a typed NULL."""
    return (F.col(name).try_cast(dtype) if name in df.columns else F.lit(None).cast(dtype)).alias(name)


def _landing(df: DataFrame, start, end) -> DataFrame:
    day = F.col("transaction_date").try_cast("date")
    return (df.withColumn("transaction_date", day)
            .filter(F.col("purchase_id").isNotNull()
                    & F.col("transaction_date").between(F.lit(as_date(start)), F.lit(as_date(end)))))


def tag_feeds(purchases: DataFrame, items: DataFrame, extra: DataFrame, start, end) -> DataFrame:
    """The three feeds in one shape, tagged 'p', 'i' or 'e', restricted to [start, end].

    Rows with a NULL key are left out (validation reports them). Feeds may use any of
    the known column names.
    """
    p = _landing(conform_feed(purchases, "purchase_feed", complete=False), start, end)
    i = _landing(conform_feed(items, "item_feed", complete=False), start, end)
    e = _landing(conform_feed(extra, "extra_info_feed", complete=False), start, end)
    common = [F.col("purchase_id").cast("string").alias("purchase_id"),
              F.col("transaction_date").alias("snapshot_date")]
    p_rows = p.select(*common, F.lit("p").alias("src"), F.col("event_ts").alias("ts"),
                      F.col("event_id").cast("long").alias("event_id"),
                      *[_available(p, c, t) for c, t in PURCHASE_FIELDS.items()],
                      F.lit(None).cast("string").alias("subsidiary"))
    i_rows = i.select(*common, F.lit("i").alias("src"), F.col("updated_at").alias("ts"),
                      F.col("event_id").cast("long").alias("event_id"),
                      *[F.lit(None).cast(t).alias(c) for c, t in PURCHASE_FIELDS.items()],
                      F.lit(None).cast("string").alias("subsidiary"))
    e_rows = e.select(*common, F.lit("e").alias("src"), F.col("ingestion_ts").alias("ts"),
                      F.col("event_id").cast("long").alias("event_id"),
                      *[F.lit(None).cast(t).alias(c) for c, t in PURCHASE_FIELDS.items()],
                      F.col("subsidiaria").alias("subsidiary"))
    return p_rows.unionByName(i_rows).unionByName(e_rows)


def day_events(tagged: DataFrame) -> DataFrame:
    """One row per purchase and landing day with what that day's events say.

    A single aggregation picks the last purchase event and the last extra-info
    event whole (the greatest sort key, which holds all fields of its event) and the
    newest item time. It replaces a key union and three joins.

    Rows are dealt out by purchase alone, so the fill over a purchase's days finds
    them together and in order, and needs no shuffle or sort of its own.
    """
    src = F.col("src")
    p_order = event_order(F.col("ts"), F.col("event_id"), *[F.col(c) for c in PURCHASE_FIELDS])
    e_order = event_order(F.col("ts"), F.col("event_id"), F.col("subsidiary"))
    picked = tagged.repartition("purchase_id").groupBy("purchase_id", "snapshot_date").agg(
        F.max(F.when(src == "p", p_order)).alias("_p"),
        F.max(F.when(src == "i", F.col("ts"))).alias("src_items_ts"),
        F.max(F.when(src == "e", e_order)).alias("_e"))
    purchase = {c: F.col(f"_p.tie{i}") for i, c in enumerate(PURCHASE_FIELDS)}
    return picked.select(
        "purchase_id", "snapshot_date",
        *[purchase[c].alias(c) for c in ("buyer_id", "producer_id", "order_date", "release_date", "status")],
        is_paid_status(purchase["status"]).alias("is_paid"),
        F.col("_e.tie0").alias("subsidiary"),
        to_money(purchase["purchase_value"]).alias("gmv"),
        F.col("_p.ts").alias("src_purchase_ts"),
        "src_items_ts",
        F.col("_e.ts").alias("src_extra_ts"))


def prior_state(history: DataFrame, keys: DataFrame | None, start, mode: str) -> DataFrame:
    """Each purchase's state from before ``start``: the seed rows of the fill.

    ``changes`` and ``full`` take the purchase's latest row dated before
    ``start``; ``adjacent`` only a row dated exactly the day before.

    For ``changes`` the lookup runs in two steps so the wide history columns
    are read only where needed: first the two key columns of the earlier
    partitions and ``keys`` (which may repeat) are reduced in one aggregation to
    the prior date of each purchase the range touches; then only the partitions
    holding one of those dates (a list bounded by the number of days) are read in
    full and matched on (purchase, date). Purchases are mostly touched soon after they
    are created, so a daily run reads recent partitions rather than the whole
    history.
    """
    start = as_date(start)
    if mode == "adjacent":
        rows = history.filter(F.col("snapshot_date") == F.lit(start - dt.timedelta(days=1)))
    else:
        rows = history.filter(F.col("snapshot_date") < F.lit(start))
    if keys is not None and mode != "changes":
        rows = rows.join(keys.distinct(), "purchase_id", "left_semi")
    elif keys is not None:
        checkpoint_root(history.sparkSession)
        touched = keys.select("purchase_id", F.lit(None).cast("date").alias("snapshot_date"),
                              F.lit(True).alias("touched"))
        prior_dates = (rows.select("purchase_id", "snapshot_date", F.lit(False).alias("touched")).unionByName(touched)
                       .groupBy("purchase_id")
                       .agg(F.max("snapshot_date").alias("snapshot_date"), F.max("touched").alias("touched"))
                       .filter(F.col("touched") & F.col("snapshot_date").isNotNull()).drop("touched")
                       .checkpoint())
        needed = [r[0] for r in prior_dates.select("snapshot_date").distinct().collect()]
        rows = (rows.filter(F.col("snapshot_date").isin(needed))
                .join(prior_dates, ["purchase_id", "snapshot_date"], "left_semi"))
    # Seeds only lend business fields; their source times are never emitted,
    # so the three timestamp columns are not even read.
    latest = latest_version(rows.select("purchase_id", "snapshot_date", *BUSINESS_COLUMNS))
    return latest.select(*[F.col(c) if c in latest.columns else F.lit(None).cast("timestamp").alias(c)
                           for c in SNAPSHOT_COLUMNS])


def carry_forward(events: DataFrame, seeds: DataFrame, mode: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Fill each business field from the purchase's earlier rows; source times stay as they are.

    ``last(field, ignorenulls=True)`` over all rows up to the current one equals
    applying "today's value, else the prior row's" day after day. For
    ``adjacent`` the window restarts whenever a day is skipped. Further columns of the events
    to ``keep`` are NULL in the seed rows.

    ``changes`` returns no seed rows: each purchase's one seed is joined to its filled rows,
    which leaves the events as ``day_events`` dealt and sorted them.
    """
    if mode == "changes":
        w = (Window.partitionBy("purchase_id").orderBy("snapshot_date")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        filled = events.select("purchase_id", "snapshot_date",
                               *[F.last(c, ignorenulls=True).over(w).alias(c) for c in BUSINESS_COLUMNS],
                               *SOURCE_TS_COLUMNS, *keep)
        known = seeds.select("purchase_id", *[F.col(c).alias(f"_{c}") for c in BUSINESS_COLUMNS])
        return filled.join(known, "purchase_id", "left").select(
            "purchase_id", "snapshot_date", F.lit(False).alias("_seed"),
            *[F.coalesce(c, f"_{c}").alias(c) for c in BUSINESS_COLUMNS], *SOURCE_TS_COLUMNS, *keep)
    rows = (events.withColumn("_seed", F.lit(False))
            .unionByName(seeds.select(*SNAPSHOT_COLUMNS).withColumn("_seed", F.lit(True)),
                         allowMissingColumns=bool(keep)))
    keys = ["purchase_id"]
    if mode == "adjacent":
        by_day = Window.partitionBy("purchase_id").orderBy("snapshot_date")
        rows = rows.withColumn("_run", F.date_sub("snapshot_date",
                                                  F.row_number().over(by_day).cast("int")))
        keys.append("_run")
    w = (Window.partitionBy(*keys).orderBy("snapshot_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    filled = rows.select("purchase_id", "snapshot_date", "_seed",
                         *[F.last(c, ignorenulls=True).over(w).alias(c) for c in BUSINESS_COLUMNS],
                         *SOURCE_TS_COLUMNS, *keep)
    return filled


def expand_full(versions: DataFrame, start, end) -> DataFrame:
    """Repeat every version on each day until the purchase's next version (or ``end``).

    Repeated rows get NULL source times; the version's own day keeps them.
    Seed versions (dated before ``start``) start repeating on ``start``.

    A long range has many times more rows than versions, so the versions are dealt out
    instead of the rows: each task repeats neighbouring purchases over a few days, which
    it can write without moving or spilling them.
    """
    start, end = as_date(start), as_date(end)
    w = Window.partitionBy("purchase_id").orderBy("snapshot_date")
    nxt = F.lead("snapshot_date").over(w)
    spans = versions.select(
        "*",
        F.greatest(F.col("snapshot_date"), F.lit(start)).alias("_from"),
        F.coalesce(F.date_sub(nxt, 1), F.lit(end)).alias("_to"))
    spans = spans.filter(F.col("_from") <= F.col("_to"))
    if start < end:
        spans = deal_out_spans(spans, start)
    days = spans.withColumn("_day", F.explode(F.sequence("_from", "_to")))
    own = F.col("_day") == F.col("snapshot_date")
    return days.select(
        "purchase_id", F.col("_day").alias("snapshot_date"), *BUSINESS_COLUMNS,
        *[F.when(own, F.col(c)).alias(c) for c in SOURCE_TS_COLUMNS])


def deal_out_spans(spans: DataFrame, start: dt.date) -> DataFrame:
    """Cut the spans from ``_from`` to ``_to`` every ``DAYS_PER_TASK`` days and deal them out by days and purchase."""
    spark = spans.sparkSession
    stored = f"{new_work_dir(spark, 'spans')}/spans"
    spans.write.option("compression", "zstd").parquet(stored)
    spans = spark.read.parquet(stored)
    rows = spans.agg(F.sum(F.date_diff("_to", "_from") + 1)).first()[0] or 0

    def period(day):
        return F.floor(F.date_diff(F.col(day), F.lit(start)) / DAYS_PER_TASK).cast("int")

    first = F.date_add(F.lit(start), F.col("_period") * DAYS_PER_TASK)
    return (spans.withColumn("_period", F.explode(F.sequence(period("_from"), period("_to"))))
            .withColumns({"_from": F.greatest("_from", first), "_to": F.least("_to", F.date_add(first, DAYS_PER_TASK - 1))})
            .repartitionByRange(rows // ROWS_PER_TASK + 1, "_period", "purchase_id")
            .sortWithinPartitions("purchase_id"))


def consolidate(purchases: DataFrame, items: DataFrame, extra: DataFrame, history: DataFrame,
                start, end=None, mode: str = "changes", state: DataFrame | None = None) -> DataFrame:
    """History rows for every landing day in [start, end], each day carrying earlier state.

    ``history`` supplies the state from before ``start``. When ``state`` (the
    latest-state copy through the day before ``start``) is given, prior state
    comes from it instead and the history is not read. The result has the
    fixed history columns and one row per (purchase, day) as ``mode`` defines.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, got {mode!r}")
    end = start if end is None else end
    tagged = tag_feeds(purchases, items, extra, start, end)
    events = day_events(tagged)
    if state is not None and mode != "full":
        # The key count that sizes the state match and the fill both use the
        # events; store them once so the feeds are read once.
        checkpoint_root(events.sparkSession)
        tagged = events = events.checkpoint()
    keys = None if mode == "full" else tagged.select("purchase_id")
    if state is None:
        seeds = prior_state(history, keys, start, mode)
    else:
        seeds = seeds_from_state(state, keys if keys is None else keys.distinct(), start, mode)
    filled = carry_forward(events, seeds, mode)
    if mode == "full":
        out = expand_full(filled.drop("_seed"), start, end)
    else:
        out = filled.filter(~F.col("_seed"))
    return out.select(*[F.col(f.name).cast(f.dataType) for f in SNAPSHOT_SCHEMA.fields])


# Jobs that read feeds and history from storage and write the history -----------

def _feeds(spark: SparkSession, purchases: str, items: str, extra: str):
    return (read_path(spark, purchases, "purchase_feed"), read_path(spark, items, "item_feed"),
            read_path(spark, extra, "extra_info_feed"))


def rebuild_days(spark: SparkSession, purchases: str, items: str, extra: str, history: str | None,
                 target: str, start, end, mode: str = "changes", state: str | None = None) -> list:
    """Consolidate every landing day in [start, end] in one pass and replace those partitions of ``target``.

    Prior state comes from ``history`` (normally the same table as ``target``)
    and only from dates before ``start``, so a rerun reads the same prior rows
    and gives the same partitions. A missing history table means no prior
    state; an unreadable one raises. Rebuilt days that come out empty are
    cleared.

    With ``state`` (a latest-state table folder), prior state is read from its
    copy through ``start - 1`` when that copy exists, and afterwards the copy
    through ``end`` is written. Without a usable copy the history is read as
    usual and the new copy is built from it, which makes the first run with a
    state folder its bootstrap.
    """
    start, end = as_date(start), as_date(end)
    before = start - dt.timedelta(days=1)
    known = read_state(spark, state, before) if state else None
    rows = consolidate(*_feeds(spark, purchases, items, extra), read_history(spark, history),
                       start, end, mode, state=known)
    days = [start + dt.timedelta(days=k) for k in range((end - start).days + 1)]
    if state:
        # First, so that a run that breaks off leaves no copy that the new history contradicts.
        version = outdate_copies(spark, state, start)
    written = write_history(rows, target, rebuild_dates=days, balance=mode != "full" or start == end)
    if state:
        base = known if known is not None else latest_state(read_history(spark, history), before)
        fresh = read_history(spark, target).filter(
            F.col("snapshot_date").between(F.lit(start), F.lit(end)))
        write_state(refresh_state(base, fresh), state, end, version)
    return written


def consolidate_day(spark: SparkSession, purchases: str, items: str, extra: str,
                    history: str | None, target: str, day, mode: str = "changes",
                    state: str | None = None) -> list:
    """Consolidate one landing day and replace partition ``day`` of ``target``.

    Rerunning a day reads the same prior rows and gives the same partition; a
    rerun whose result is empty clears the day. ``state`` is an optional
    latest-state table (see ``rebuild_days``).
    """
    return rebuild_days(spark, purchases, items, extra, history, target, day, day, mode, state)


def backfill(spark: SparkSession, purchases: str, items: str, extra: str, history: str | None,
             target: str, start, end, mode: str = "changes", state: str | None = None) -> list:
    """Rebuild every landing day in [start, end] in one pass and rewrite those partitions whole.

    Later days depend on earlier ones, so a correction on one day requires
    rebuilding through the newest day. Partitions before ``start`` are read for
    prior state and never rewritten; range partitions that come out empty are
    cleared.
    """
    return rebuild_days(spark, purchases, items, extra, history, target, start, end, mode, state)


def _feed_paths(tables: str):
    return (table_path(tables, "purchase_feed"), table_path(tables, "item_feed"),
            table_path(tables, "extra_info_feed"))


def _run_day(spark: SparkSession, tables: str, mode: str, job: str, with_history=True):
    target = f"{new_work_dir(spark, job)}/consolidated_purchase_daily"
    history = table_path(tables, "consolidated_purchase_daily") if with_history else None
    consolidate_day(spark, *_feed_paths(tables), history, target, FIRST_DAY, mode)
    return read_history(spark, target).filter(F.col("snapshot_date") == F.lit(FIRST_DAY))


def run_consolidate_purchase_day(spark: SparkSession, tables: str) -> DataFrame:
    """First feed day merged with prior history state (sparse ``changes`` rows)."""
    return _run_day(spark, tables, "changes", "consolidate-day")


def run_consolidate_purchase_day_full(spark: SparkSession, tables: str) -> DataFrame:
    """First feed day as a complete partition of every purchase seen so far."""
    return _run_day(spark, tables, "full", "consolidate-day-full")


def run_consolidate_purchase_day_adjacent(spark: SparkSession, tables: str) -> DataFrame:
    """First feed day with only the previous day's partition as prior state."""
    return _run_day(spark, tables, "adjacent", "consolidate-day-adjacent")


def run_consolidate_purchase_day_from_state(spark: SparkSession, tables: str) -> DataFrame:
    """First feed day with prior state read from a latest-state copy instead of the history.

    The copy through the day before is built from the history first (what the
    first run with a state folder does), then the day reads only that copy and
    writes the copy through the day. The rows equal the plain daily run.
    """
    work = new_work_dir(spark, "consolidate-day-state")
    target, state = f"{work}/consolidated_purchase_daily", f"{work}/purchase_latest_state"
    history = table_path(tables, "consolidated_purchase_daily")
    before = FIRST_DAY - dt.timedelta(days=1)
    write_state(latest_state(read_history(spark, history), before), state, before)
    consolidate_day(spark, *_feed_paths(tables), history, target, FIRST_DAY, "changes", state)
    return read_history(spark, target).filter(F.col("snapshot_date") == F.lit(FIRST_DAY))


def run_bootstrap_first_day(spark: SparkSession, tables: str) -> DataFrame:
    """First run with no history table: the table is created with the day's partition."""
    return _run_day(spark, tables, "changes", "bootstrap", with_history=False)


def _run_range(spark: SparkSession, tables: str, mode: str, job: str) -> DataFrame:
    target = f"{new_work_dir(spark, job)}/consolidated_purchase_daily"
    backfill(spark, *_feed_paths(tables), table_path(tables, "consolidated_purchase_daily"),
             target, FIRST_DAY, LAST_DAY, mode)
    return read_history(spark, target).filter(
        F.col("snapshot_date").between(F.lit(FIRST_DAY), F.lit(LAST_DAY)))


def run_backfill_purchase_history(spark: SparkSession, tables: str) -> DataFrame:
    """Every feed day rebuilt in one pass, each day carrying state from all earlier days."""
    return _run_range(spark, tables, "changes", "backfill")


def run_history_with_feeds(spark: SparkSession, tables: str) -> DataFrame:
    """The given history, continued by every feed day."""
    earlier = read_table(spark, tables, "consolidated_purchase_daily").filter(F.col("snapshot_date") < F.lit(FIRST_DAY))
    return earlier.unionByName(run_backfill_purchase_history(spark, tables))


def run_build_full_history(spark: SparkSession, tables: str) -> DataFrame:
    """Complete daily partitions for every feed day."""
    return _run_range(spark, tables, "full", "full-history")


def forward_fill_share(purchases: DataFrame, items: DataFrame, extra: DataFrame,
                       history: DataFrame, start, end) -> DataFrame:
    """Per rebuilt day: rows, filled business values and how many came from prior state.

    The values that a day's events give are counted before the fill, in the rows that it fills.
    """
    def filled_values():
        return sum(F.col(c).isNotNull().cast("long") for c in BUSINESS_COLUMNS)

    checkpoint_root(history.sparkSession)
    events = day_events(tag_feeds(purchases, items, extra, start, end)).withColumn("_given", filled_values()).checkpoint()
    seeds = prior_state(history, events.select("purchase_id").distinct(), start, "changes")
    rebuilt = carry_forward(events, seeds, "changes", keep=("_given",)).filter(~F.col("_seed"))
    per_day = rebuilt.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(filled_values()).alias("filled_values"),
        F.sum(filled_values() - F.col("_given")).alias("carried_values"))
    return per_day.withColumn(
        "carried_share", F.when(F.col("filled_values") > 0,
                                F.col("carried_values") / F.col("filled_values")))


def run_forward_fill_share_by_day(spark: SparkSession, tables: str) -> DataFrame:
    """Share of carried business values per rebuilt day over the whole feed window."""
    feeds = (read_table(spark, tables, "purchase_feed"), read_table(spark, tables, "item_feed"),
             read_table(spark, tables, "extra_info_feed"))
    return forward_fill_share(*feeds, read_table(spark, tables, "consolidated_purchase_daily"),
                              FIRST_DAY, LAST_DAY)


# Reference SQL (DuckDB dialect) ------------------------------------------------
# One landing day, written the plain way: pick each feed's last event with
# ROW_NUMBER, union the day's keys, join the prior row and coalesce. ``{day}`` is a
# date literal and ``{history}`` the table holding prior state. Applied day after
# day it is the brute-force counterpart of the one-pass range plan above.

CONSOLIDATE_DAY_SQL_TEMPLATE = """
WITH p AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY purchase_id
      ORDER BY event_ts DESC NULLS LAST, event_id DESC, buyer_id DESC NULLS LAST,
               producer_id DESC NULLS LAST, order_date DESC NULLS LAST,
               release_date DESC NULLS LAST, status DESC NULLS LAST,
               purchase_value DESC NULLS LAST) AS rn
    FROM purchase_feed WHERE transaction_date = {day} AND purchase_id IS NOT NULL)
  WHERE rn = 1),
i AS (
  SELECT purchase_id, MAX(updated_at) AS ts FROM item_feed
  WHERE transaction_date = {day} AND purchase_id IS NOT NULL GROUP BY purchase_id),
e AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY purchase_id
      ORDER BY ingestion_ts DESC NULLS LAST, event_id DESC, subsidiaria DESC NULLS LAST) AS rn
    FROM extra_info_feed WHERE transaction_date = {day} AND purchase_id IS NOT NULL)
  WHERE rn = 1),
touched AS (
  SELECT purchase_id FROM p UNION SELECT purchase_id FROM i UNION SELECT purchase_id FROM e),
prior AS (
  SELECT DISTINCT * FROM {history} h
  WHERE snapshot_date = (SELECT MAX(snapshot_date) FROM {history} x
                         WHERE x.purchase_id = h.purchase_id AND x.snapshot_date < {day})
    AND {prior_filter}),
k AS (SELECT purchase_id FROM touched {full_keys})
SELECT k.purchase_id, {day} AS snapshot_date,
       COALESCE(p.buyer_id, prior.buyer_id) AS buyer_id,
       COALESCE(p.producer_id, prior.producer_id) AS producer_id,
       COALESCE(p.order_date, prior.order_date) AS order_date,
       COALESCE(p.release_date, prior.release_date) AS release_date,
       COALESCE(p.status, prior.status) AS status,
       COALESCE(upper(p.status) IN ('PAID', 'PAGO', 'APPROVED', 'APROVADO', 'SETTLED',
                                    'LIQUIDADO'), prior.is_paid) AS is_paid,
       COALESCE(e.subsidiaria, prior.subsidiary) AS subsidiary,
       COALESCE(CASE WHEN regexp_full_match(trim(p.purchase_value), '[+-]?[0-9]+([.][0-9]+)?')
                     THEN TRY_CAST(trim(p.purchase_value) AS DECIMAL(18,2)) END,
                prior.gmv) AS gmv,
       p.event_ts AS src_purchase_ts, i.ts AS src_items_ts, e.ingestion_ts AS src_extra_ts
FROM k LEFT JOIN p ON p.purchase_id = k.purchase_id
       LEFT JOIN i ON i.purchase_id = k.purchase_id
       LEFT JOIN e ON e.purchase_id = k.purchase_id
       LEFT JOIN prior ON prior.purchase_id = k.purchase_id
"""


def consolidate_day_sql(day: str, mode: str = "changes",
                        history: str = "consolidated_purchase_daily") -> str:
    """The reference SQL of one landing day in ``mode`` (``day`` as 'YYYY-MM-DD')."""
    lit = f"DATE '{day}'"
    prior_filter = f"snapshot_date = {lit} - 1" if mode == "adjacent" else "TRUE"
    full_keys = (f"UNION SELECT purchase_id FROM {history} WHERE snapshot_date < {lit}"
                 if mode == "full" else "")
    return CONSOLIDATE_DAY_SQL_TEMPLATE.format(day=lit, history=history,
                                              prior_filter=prior_filter, full_keys=full_keys)


CONSOLIDATE_PURCHASE_DAY_SQL = consolidate_day_sql("2023-04-01", "changes")
CONSOLIDATE_PURCHASE_DAY_FULL_SQL = consolidate_day_sql("2023-04-01", "full")
CONSOLIDATE_PURCHASE_DAY_ADJACENT_SQL = consolidate_day_sql("2023-04-01", "adjacent")
BOOTSTRAP_FIRST_DAY_SQL = consolidate_day_sql("2023-04-01", "changes", history=(
    "(SELECT * FROM consolidated_purchase_daily WHERE FALSE)"))

"""What files that arrive late change in the daily history.

A late event changes no purchase but its own. So a delivery of late files is merged by
rebuilding only the purchases it holds, comparing their rows with the stored ones, and
rewriting only the dates on which a row is new or different. Those rows are kept as well:
along with the first history they tell what was believed at any time.

Two times are told apart: ``snapshot_date``, the date that a row describes, and
``known_from``/``known_to``, the deliveries between which the row was believed.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from purchase_analytics.plans.consolidation import (FIRST_DAY, LAST_DAY, consolidate,
                                                    run_backfill_purchase_history)
from purchase_analytics.plans.reports import paid_amount
from purchase_analytics.session import new_work_dir
from purchase_analytics.sources.history_store import write_history
from purchase_analytics.sources.schemas import SNAPSHOT_COLUMNS, SNAPSHOT_SCHEMA, nullable
from purchase_analytics.sources.tables import keep, path_exists, read_history, read_table

FEEDS = ("purchase_feed", "item_feed", "extra_info_feed")
ROW_KEY = ["purchase_id", "snapshot_date"]
MONEY = "decimal(28,2)"
REPORT = ("backfill_date date, late_rows bigint, rows_added bigint, rows_changed bigint, first_date date, "
          f"paid_gmv_before {MONEY}, paid_gmv_after {MONEY}, paid_gmv_moved {MONEY}")


def changed_rows(feeds: list[DataFrame], late: list[DataFrame], earlier: DataFrame, current: DataFrame,
                 delivery: dt.date, start: dt.date, end: dt.date) -> DataFrame:
    """History rows that are new or different once the files of ``delivery`` are known.

    ``late`` are the late rows of each feed, ``earlier`` the history before ``start`` and
    ``current`` the stored rows from then on. ``is_new`` tells new rows from different ones.
    """
    day = F.col("arrived_on")
    keys = reduce(DataFrame.union, [rows.filter(day == F.lit(delivery)).select("purchase_id") for rows in late]) \
        .dropna().distinct()
    known = [feed.unionByName(rows.filter(day <= F.lit(delivery)).drop("arrived_on"))
             .join(keys, "purchase_id", "left_semi") for feed, rows in zip(feeds, late)]
    values = F.struct(*[c for c in SNAPSHOT_COLUMNS if c not in ROW_KEY])
    stored = current.join(keys, "purchase_id", "left_semi").select(*ROW_KEY, values.alias("stored"))
    return (consolidate(*known, earlier, start, end).join(stored, ROW_KEY, "left")
            .filter(~F.col("stored").eqNullSafe(values))
            .select(*SNAPSHOT_COLUMNS, F.col("stored").isNull().alias("is_new")))


def paid_gmv_change(history: DataFrame, changes: DataFrame) -> DataFrame:
    """One row: by how much the changed rows move the paid GMV of all purchases, net and in all."""
    amounts = (history.join(changes.select("purchase_id").distinct(), "purchase_id", "left_semi")
               .select("purchase_id", "snapshot_date", F.lit(0).alias("version"), paid_amount().alias("amount"))
               .union(changes.select("purchase_id", "snapshot_date", F.lit(1), paid_amount())))
    order = F.struct("snapshot_date", "version")
    moved = amounts.groupBy("purchase_id").agg(
        (F.max_by("amount", order)
         - F.coalesce(F.max_by("amount", F.when(F.col("version") == 0, order)), F.lit(0))).alias("change"))
    return moved.agg(F.coalesce(F.sum("change"), F.lit(0)).cast(MONEY).alias("net"),
                     F.coalesce(F.sum(F.abs("change")), F.lit(0)).cast(MONEY).alias("moved"))


def merge_deliveries(spark: SparkSession, feeds: list[DataFrame], late: list[DataFrame], earlier: DataFrame,
                     target: str, changes: str, start=FIRST_DAY, end=LAST_DAY, since=None,
                     history: DataFrame | None = None) -> DataFrame:
    """Merge the deliveries of late files after ``since`` into the history at ``target``, in order of arrival.

    Returns one row per delivery: how many rows it brought, how many history rows it added
    and changed, from which date on, and what that did to the paid GMV of all purchases.
    ``earlier`` is the history before ``start``, which is read only. The rows that a delivery
    adds or changes are written to ``changes``, in a partition ``known_from`` of their own.
    Each delivery is compared with the history as the ones before it left it, and each date
    of ``target`` is rewritten once, after the last one. Merging the last delivery twice
    changes nothing.

    With ``history`` given, the deliveries are merged into those rows instead, which stay as
    they are where they are stored, and ``target`` becomes a table of the result.

    Few purchases have late rows, so all else that is known of them is set aside first.
    """
    due = [rows if since is None else rows.filter(F.col("arrived_on") > F.lit(since)) for rows in late]
    sizes = (reduce(DataFrame.union, [rows.select("arrived_on") for rows in due])
             .groupBy("arrived_on").count().orderBy("arrived_on").collect())
    stored = read_history(spark, target) if history is None else history
    stored = stored.filter(F.col("snapshot_date").between(F.lit(start), F.lit(end)))
    latest = (earlier.select(SNAPSHOT_COLUMNS).union(stored)
              .groupBy("purchase_id").agg(F.max_by(paid_amount(), "snapshot_date").alias("amount")))
    total = latest.agg(F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY)).first()[0]
    work = new_work_dir(spark, "late-events")
    purchases = keep(reduce(DataFrame.union, [rows.select("purchase_id") for rows in due]).dropna().distinct(),
                     f"{work}/purchases")
    *feeds, earlier, first = [keep(rows.join(purchases, "purchase_id", "left_semi"), f"{work}/{name}")
                              for name, rows in zip((*FEEDS, "earlier", "first"), (*feeds, earlier, stored))]
    report, folders, current, dates = [], [], first, []
    for delivery, late_rows in sizes:
        folders.append(f"{changes}/known_from={delivery.isoformat()}")
        found = keep(changed_rows(feeds, late, earlier, current, delivery, start, end), folders[-1])
        count = found.agg(F.count_if("is_new").alias("added"), F.count_if(~F.col("is_new")).alias("changed"),
                          F.min("snapshot_date").alias("first")).first()
        money = paid_gmv_change(earlier.select(SNAPSHOT_COLUMNS).union(current.select(SNAPSHOT_COLUMNS)), found).first()
        report.append((delivery, late_rows, count["added"], count["changed"], count["first"],
                       total, total + money["net"], money["moved"]))
        total += money["net"]
        newest = newest_changes(spark, changes, folders)
        current = replace_rows(first, newest)
    if folders:
        dates = [r[0] for r in newest.select("snapshot_date").distinct().collect()]
        if dates:
            write_history(replace_rows(stored.filter(F.col("snapshot_date").isin(dates)), newest), target)
    if history is not None:
        write_history(stored.filter(~F.col("snapshot_date").isin(dates)), target, balance=False)
    return spark.createDataFrame(report, REPORT).coalesce(1)


def newest_changes(spark: SparkSession, changes: str, folders: list[str]) -> DataFrame:
    """For each history row that the deliveries in ``folders`` changed, what the last of them made of it."""
    rows = spark.read.option("basePath", changes).parquet(*folders)
    last = F.max_by(F.struct(*SNAPSHOT_COLUMNS), F.col("known_from").cast("date")).alias("row")
    return rows.groupBy(*ROW_KEY).agg(last).select("row.*")


def replace_rows(history: DataFrame, rows: DataFrame) -> DataFrame:
    """The history with ``rows`` added, in place of those of the same purchase and date."""
    return history.select(SNAPSHOT_COLUMNS).join(rows, ROW_KEY, "left_anti").select(SNAPSHOT_COLUMNS).unionByName(rows)


def read_changes(spark: SparkSession, changes: str) -> DataFrame:
    """The rows that deliveries added or changed, with ``known_from``; none before the first delivery."""
    schema = nullable(SNAPSHOT_SCHEMA).add("known_from", "date")
    return spark.read.schema(schema).parquet(changes) if path_exists(spark, changes) else spark.createDataFrame([], schema)


def bitemporal_history(first: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of every history row with the deliveries between which it was believed.

    ``first`` is the history before any delivery and ``changes`` what each one added or
    changed, with ``known_from``. A NULL ``known_from`` means from the start, a NULL
    ``known_to`` until now.
    """
    versions = first.select(SNAPSHOT_COLUMNS).withColumn("known_from", F.lit(None).cast("date")).unionByName(
        changes.select(*SNAPSHOT_COLUMNS, F.col("known_from").cast("date")))
    # Dealt out once, for both the removal of copies and the order of versions.
    versions = versions.repartition(*ROW_KEY).distinct()
    later = Window.partitionBy(*ROW_KEY).orderBy("known_from")
    return versions.select(*ROW_KEY, "known_from", F.lead("known_from").over(later).alias("known_to"),
                           *[c for c in SNAPSHOT_COLUMNS if c not in ROW_KEY])


def state_known_on(versions: DataFrame, day, known: dt.date | None) -> DataFrame:
    """Every purchase as it stood on ``day``, by what was known on the date ``known`` (None: at first)."""
    believed = F.col("known_from").isNull()
    replaced = F.col("known_to").isNotNull()
    if known is not None:
        believed |= F.col("known_from") <= F.lit(known)
        replaced = F.coalesce(F.col("known_to") <= F.lit(known), F.lit(False))
    rows = versions.filter(believed & ~replaced & (F.col("snapshot_date") <= F.lit(day)))
    return rows.groupBy("purchase_id").agg(F.max_by(F.struct(*SNAPSHOT_COLUMNS), "snapshot_date").alias("row")).select("row.*")


def _merge_tables(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame, DataFrame, str]:
    """Backfill the feeds, then merge the late tables: report, history before, first rebuilt rows, changes."""
    work = new_work_dir(spark, "late-event-history")
    target, changes = f"{work}/consolidated_purchase_daily", f"{work}/changes"
    earlier = read_table(spark, tables, "consolidated_purchase_daily").filter(F.col("snapshot_date") < F.lit(FIRST_DAY))
    rebuilt = run_backfill_purchase_history(spark, tables)
    feeds = [read_table(spark, tables, name) for name in FEEDS]
    late = [read_table(spark, tables, f"late_{name}") for name in FEEDS]
    return merge_deliveries(spark, feeds, late, earlier, target, changes, history=rebuilt), earlier, rebuilt, changes


def run_late_event_restatements(spark: SparkSession, tables: str) -> DataFrame:
    """What each delivery of late files changes in the history and in its paid GMV."""
    return _merge_tables(spark, tables)[0]


def run_bitemporal_purchase_history(spark: SparkSession, tables: str) -> DataFrame:
    """Every version of every history row, written to a table and read from it."""
    _, earlier, rebuilt, changes = _merge_tables(spark, tables)
    table = f"{new_work_dir(spark, 'bitemporal')}/purchase_history_versions"
    bitemporal_history(earlier.unionByName(rebuilt), read_changes(spark, changes)) \
        .write.option("compression", "zstd").parquet(table)
    return spark.read.parquet(table)

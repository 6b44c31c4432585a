"""Reports over the daily purchase history and the GMV fact.

The history is sparse: a purchase has a row on each day some feed touched it,
with untouched fields carried forward. The state of a purchase on a date is
therefore its latest row on or before that date, never simply "the rows of that
partition". Daily GMV groups by snapshot date, so a purchase counts again on each
day it changed; such a series is never summed across days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from purchase_analytics.operators.ranking import top_k
from purchase_analytics.sources.schemas import BUSINESS_COLUMNS, SNAPSHOT_COLUMNS
from purchase_analytics.sources.tables import as_date, read_table

MONEY = "decimal(28,2)"
REPORT_DAY = dt.date(2023, 3, 31)
AS_OF_DAY = dt.date(2023, 3, 15)
CHANGES_FROM, CHANGES_TO = dt.date(2023, 2, 28), dt.date(2023, 3, 31)
FACT_DAY = dt.date(2023, 5, 15)
REVERSED_STATUSES = ("REFUNDED", "CHARGEBACK")


def latest_version(history: DataFrame) -> DataFrame:
    """Each purchase's row with the greatest snapshot date (copies collapse to one row)."""
    others = [c for c in history.columns if c != "purchase_id"]
    picked = history.groupBy("purchase_id").agg(
        F.max_by(F.struct(*others), F.col("snapshot_date")).alias("_row"))
    return picked.select("purchase_id", *[F.col(f"_row.{c}").alias(c) for c in others]) \
        .select(*history.columns)


def current_state(history: DataFrame) -> DataFrame:
    """The latest version of every purchase, whichever partition it sits in."""
    return latest_version(history)


def state_as_of(history: DataFrame, day) -> DataFrame:
    """Every purchase as it stood on ``day``: its latest row up to that date, restamped."""
    day = as_date(day)
    latest = latest_version(history.filter(F.col("snapshot_date") <= F.lit(day)))
    return latest.withColumn("snapshot_date", F.lit(day)).select(*SNAPSHOT_COLUMNS)


def latest_partition_rows(history: DataFrame) -> DataFrame:
    """All rows of the newest partition (the reading of current state that assumes full partitions).

    The newest date is a scalar subquery, so on a partitioned table only that
    partition is scanned for the result.
    """
    newest = history.agg(F.max("snapshot_date")).scalar()
    return history.filter(F.col("snapshot_date") == newest)


def max_snapshot_date(history: DataFrame) -> DataFrame:
    """The newest partition date (NULL when empty) and the number of dates."""
    return history.agg(F.max("snapshot_date").alias("max_snapshot_date"),
                       F.count_distinct("snapshot_date").alias("partitions"))


def is_paid_state() -> Column:
    """Whether a history row is released and flagged paid; a NULL flag does not count."""
    return F.col("release_date").isNotNull() & F.coalesce(F.col("is_paid"), F.lit(False))


def paid_amount() -> Column:
    """What a purchase in this state counts for: its GMV if it is paid, else nothing."""
    return F.when(is_paid_state(), F.coalesce("gmv", F.lit(0))).otherwise(0).cast("decimal(18,2)")


def _paid(df: DataFrame) -> DataFrame:
    return df.filter(is_paid_state())


def gmv_series(history: DataFrame) -> DataFrame:
    """Paid GMV per snapshot date and subsidiary, each purchase once per date."""
    once = _paid(history).dropDuplicates(["purchase_id", "snapshot_date"])
    return (once.groupBy(F.col("snapshot_date").alias("transaction_date"),
                         F.col("subsidiary").alias("subsidiaria"))
            .agg(F.sum("gmv").cast(MONEY).alias("gmv_dia")))


def daily_gmv_by_subsidiary(history: DataFrame, day=REPORT_DAY) -> DataFrame:
    """Paid GMV per subsidiary in one day's partition."""
    return gmv_series(history.filter(F.col("snapshot_date") == F.lit(as_date(day))))


def paid_gmv_as_of_by_subsidiary(history: DataFrame, day=REPORT_DAY) -> DataFrame:
    """Paid GMV per subsidiary over all purchases as they stood on ``day``, each once."""
    state = _paid(state_as_of(history, day))
    return (state.groupBy(F.col("subsidiary").alias("subsidiaria"))
            .agg(F.sum("gmv").cast(MONEY).alias("paid_gmv"), F.count(F.lit(1)).alias("purchases"))
            .select(F.lit(as_date(day)).alias("as_of_date"), "subsidiaria", "paid_gmv", "purchases"))


def top_producers_by_paid_gmv_as_of(history: DataFrame, day=REPORT_DAY, n: int = 50) -> DataFrame:
    """The ``n`` producers with the most paid GMV over purchases as they stood on ``day``."""
    state = _paid(state_as_of(history, day))
    per_producer = state.groupBy("producer_id").agg(F.sum("gmv").cast(MONEY).alias("paid_gmv"),
                                                   F.count(F.lit(1)).alias("purchases"))
    best = top_k(per_producer, [F.col("paid_gmv").desc_nulls_last(),
                                F.col("producer_id").asc_nulls_last()], n, rank_col="gmv_rank")
    return best.select(F.col("gmv_rank").cast("int"), "producer_id", "paid_gmv", "purchases")


def paid_gmv_by_order_month(history: DataFrame) -> DataFrame:
    """Paid GMV of the current state per order month and subsidiary."""
    state = _paid(current_state(history)).filter(F.col("order_date").isNotNull())
    return (state.groupBy(F.trunc("order_date", "month").alias("order_month"),
                          F.col("subsidiary").alias("subsidiaria"))
            .agg(F.sum("gmv").cast(MONEY).alias("paid_gmv"), F.count(F.lit(1)).alias("purchases")))


def days_to_release_by_producer(history: DataFrame) -> DataFrame:
    """Order-to-release days of the current state, per producer."""
    state = current_state(history).filter(F.col("producer_id").isNotNull()
                                          & F.col("order_date").isNotNull()
                                          & F.col("release_date").isNotNull())
    days = F.datediff("release_date", "order_date")
    return state.groupBy("producer_id").agg(F.count(F.lit(1)).alias("released_purchases"),
                                            F.avg(days).alias("avg_days"),
                                            F.max(days).cast("int").alias("max_days"))


def refund_rate_by_producer(history: DataFrame) -> DataFrame:
    """Share of each producer's purchases whose current status is refunded or charged back."""
    state = current_state(history).filter(F.col("producer_id").isNotNull())
    return (state.groupBy("producer_id")
            .agg(F.count(F.lit(1)).alias("purchases"),
                 F.count_if(F.col("status").isin(*REVERSED_STATUSES)).alias("reversed"))
            .withColumn("reversed_share", F.col("reversed") / F.col("purchases")))


def purchase_state_changes(history: DataFrame, start=CHANGES_FROM, end=CHANGES_TO) -> DataFrame:
    """Purchases new or changed between two dates, with the changed field names in order."""
    date, state = F.col("snapshot_date"), F.struct(*BUSINESS_COLUMNS)
    # One pass finds both states: a purchase without a row up to ``start`` has no ``before``.
    states = (history.filter(date <= F.lit(as_date(end))).groupBy("purchase_id")
              .agg(F.max_by(state, F.when(date <= F.lit(as_date(start)), date)).alias("before"),
                   F.max_by(state, date).alias("after")))
    is_new = F.col("before").isNull()
    changed = F.array_compact(F.array(*[
        F.when(~F.col(f"after.{c}").eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in BUSINESS_COLUMNS]))
    out = states.select(
        "purchase_id",
        F.when(is_new, F.lit("new")).otherwise(F.lit("changed")).alias("change_kind"),
        F.when(is_new, F.array().cast("array<string>")).otherwise(changed).alias("changed_fields"))
    return out.filter((F.col("change_kind") == "new") | (F.size("changed_fields") > 0))


def buyer_changes(history: DataFrame) -> DataFrame:
    """Purchases whose buyer changed, with first and last buyer and the first change date."""
    rows = (history.filter(F.col("buyer_id").isNotNull())
            .dropDuplicates(["purchase_id", "snapshot_date"])
            .select("purchase_id", "snapshot_date", "buyer_id"))
    w = Window.partitionBy("purchase_id").orderBy("snapshot_date")
    marked = rows.withColumn("_prev", F.lag("buyer_id").over(w))
    return (marked.groupBy("purchase_id")
            .agg(F.min_by("buyer_id", "snapshot_date").alias("first_buyer"),
                 F.max_by("buyer_id", "snapshot_date").alias("last_buyer"),
                 F.count_distinct("buyer_id").alias("buyers"),
                 F.min(F.when(F.col("_prev").isNotNull() & (F.col("_prev") != F.col("buyer_id")),
                              F.col("snapshot_date"))).alias("changed_on"))
            .filter(F.col("buyers") >= 2))


def status_transition_counts(history: DataFrame) -> DataFrame:
    """How often a purchase's raw status moves from one value to another between versions."""
    rows = history.dropDuplicates(["purchase_id", "snapshot_date"]).select(
        "purchase_id", "snapshot_date", "status")
    w = Window.partitionBy("purchase_id").orderBy("snapshot_date")
    pairs = rows.select(F.lag("status").over(w).alias("from_status"),
                        F.col("status").alias("to_status"),
                        F.row_number().over(w).alias("_pos"))
    return (pairs.filter((F.col("_pos") > 1) & ~F.col("from_status").eqNullSafe(F.col("to_status")))
            .groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("transitions")))


def paid_gmv_as_of_series_by_subsidiary(history: DataFrame) -> DataFrame:
    """Paid GMV per subsidiary over all purchases as they stood on every history date.

    Equal to ``paid_gmv_as_of_by_subsidiary`` evaluated on each snapshot date.
    """
    return _paid_gmv_as_of_series(history, "subsidiary", "subsidiaria")


def producer_gmv_series_as_of(history: DataFrame) -> DataFrame:
    """Paid GMV and paid purchases per producer over all purchases as they stood on every
    history date: the per-producer counterpart of the subsidiary series."""
    return _paid_gmv_as_of_series(history, "producer_id", "producer_id")


def _paid_gmv_as_of_series(history: DataFrame, group: str, name: str) -> DataFrame:
    """Paid GMV per ``group`` over every purchase's state as of each history date.

    Every purchase is not materialised on every date: each new version of a
    purchase contributes its paid GMV to its group and withdraws the previous
    version's, and running sums of these changes per group give the totals. The
    running window only sees one row per group and date; a hot group is reduced
    by the partial aggregation before its shuffle.
    """
    versions = history.dropDuplicates(["purchase_id", "snapshot_date"]).select(
        "purchase_id", "snapshot_date", F.col(group).alias("subsidiaria"),
        F.when(F.col("release_date").isNotNull() & F.coalesce(F.col("is_paid"), F.lit(False)),
               F.lit(1)).otherwise(F.lit(0)).alias("paid"), "gmv")
    by_purchase = Window.partitionBy("purchase_id").orderBy("snapshot_date")
    prev = versions.select("*", *[F.lag(c).over(by_purchase).alias(f"_prev_{c}")
                                  for c in ("subsidiaria", "paid", "gmv")])
    signed = [F.struct(F.col("subsidiaria").alias("s"), F.col("paid").alias("n"),
                       F.when(F.col("paid") == 1, F.col("gmv")).alias("g"), F.lit(1).alias("sign")),
              F.struct(F.col("_prev_subsidiaria").alias("s"), F.col("_prev_paid").alias("n"),
                       F.when(F.col("_prev_paid") == 1, F.col("_prev_gmv")).alias("g"),
                       F.lit(-1).alias("sign"))]
    deltas = (prev.select("snapshot_date", F.explode(F.array(*signed)).alias("d"))
              .filter(F.col("d.n") == 1)
              .select("snapshot_date", F.col("d.s").alias("subsidiaria"),
                      (F.col("d.sign") * F.col("d.n")).alias("dn"),
                      (F.col("d.sign") * F.col("d.g")).alias("dg"),
                      (F.col("d.sign") * F.col("d.g").isNotNull().cast("int")).alias("dk")))
    daily = deltas.groupBy("subsidiaria", "snapshot_date").agg(
        F.sum("dn").alias("dn"), F.sum("dg").alias("dg"), F.sum("dk").alias("dk"))
    running = (Window.partitionBy("subsidiaria").orderBy("snapshot_date")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    totals = daily.select("subsidiaria", "snapshot_date",
                          F.sum("dn").over(running).alias("purchases"),
                          F.sum(F.coalesce("dg", F.lit(0))).over(running).alias("_gmv"),
                          F.sum("dk").over(running).alias("_known"))
    bounds = history.agg(F.max("snapshot_date").alias("_end"))
    nxt = F.lead("snapshot_date").over(Window.partitionBy("subsidiaria").orderBy("snapshot_date"))
    spans = totals.withColumn("_to", F.coalesce(F.date_sub(nxt, 1), bounds.select("_end").scalar()))
    dates = history.select(F.col("snapshot_date").alias("as_of_date")).distinct()
    expanded = spans.select("*", F.explode(F.sequence("snapshot_date", "_to")).alias("as_of_date"))
    return (expanded.join(dates, "as_of_date", "left_semi")
            .filter(F.col("purchases") > 0)
            .select("as_of_date", F.col("subsidiaria").alias(name),
                    F.when(F.col("_known") > 0, F.col("_gmv")).cast(MONEY).alias("paid_gmv"),
                    F.col("purchases").cast("long")))


def payment_lag_by_day(history: DataFrame, quantiles=(0.5, 0.9)) -> DataFrame:
    """Per landing day, the purchases whose release date first appeared that day and
    how many days they took from order to release.

    A purchase's first released version is its earliest history row with a release
    date. Lags are whole days (release date minus order date); a purchase without
    an order date counts as released but adds no lag. Quantiles are exact and
    discrete (the smallest lag whose cumulative share reaches q): lags are first
    counted per day and lag value, so only that small histogram is ordered, and no
    day's purchases are gathered in one task.
    """
    released = (history.filter(F.col("release_date").isNotNull())
                .select("purchase_id", "snapshot_date", "order_date", "release_date"))
    first = (released.groupBy("purchase_id")
             .agg(F.min_by(F.struct("snapshot_date", "order_date", "release_date"),
                           "snapshot_date").alias("v"))
             .select(F.col("v.snapshot_date").alias("landing_date"),
                     F.datediff("v.release_date", "v.order_date").alias("lag")))
    counts = first.groupBy("landing_date", "lag").agg(F.count(F.lit(1)).alias("k"))
    day = Window.partitionBy("landing_date")
    cumulative = (Window.partitionBy("landing_date").orderBy("lag")
                  .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    known = F.when(F.col("lag").isNotNull(), F.col("k")).otherwise(F.lit(0))
    hist = counts.select("landing_date", "lag", "k",
                         F.sum(known).over(cumulative).alias("cum"),
                         F.sum(known).over(day).alias("n"))
    stats = [F.sum("k").alias("purchases_released"),
             F.sum(F.when(F.col("lag").isNotNull(), F.col("k"))).alias("with_order_date"),
             F.try_divide(F.sum(F.col("lag") * F.col("k")), F.sum(known)).alias("avg_days"),
             F.min("lag").alias("min_days"),
             F.max("lag").alias("max_days")]
    for q in quantiles:
        pct = int(round(q * 100))
        reached = F.col("lag").isNotNull() & (F.col("cum") * 100 >= F.col("n") * pct)
        stats.append(F.min(F.when(reached, F.col("lag"))).alias(f"p{pct}_days"))
    return hist.groupBy("landing_date").agg(*stats).select(
        "landing_date", "purchases_released", F.coalesce("with_order_date", F.lit(0)).alias(
            "with_order_date"), "avg_days", "min_days", *[f"p{int(round(q * 100))}_days"
                                                         for q in quantiles], "max_days")


def subsidiary_switches(history: DataFrame) -> DataFrame:
    """Purchases whose subsidiary changed between versions, with first and last value."""
    rows = (history.filter(F.col("subsidiary").isNotNull())
            .dropDuplicates(["purchase_id", "snapshot_date"])
            .select("purchase_id", "snapshot_date", "subsidiary"))
    w = Window.partitionBy("purchase_id").orderBy("snapshot_date")
    marked = rows.withColumn("_prev", F.lag("subsidiary").over(w))
    switched = F.col("_prev").isNotNull() & (F.col("_prev") != F.col("subsidiary"))
    return (marked.groupBy("purchase_id")
            .agg(F.min_by("subsidiary", "snapshot_date").alias("first_subsidiary"),
                 F.max_by("subsidiary", "snapshot_date").alias("last_subsidiary"),
                 F.count_if(switched).alias("switches"),
                 F.min(F.when(switched, F.col("snapshot_date"))).alias("first_switch_on"))
            .filter(F.col("switches") > 0))


# GMV fact ---------------------------------------------------------------------

def fact_gmv_series(fact: DataFrame) -> DataFrame:
    """Sum of the GMV fact per transaction date and subsidiary; every row counts."""
    return fact.groupBy("transaction_date", "subsidiaria").agg(F.sum("valor_gmv").alias("gmv_dia"))


def fact_gmv_by_day(fact: DataFrame, day=FACT_DAY) -> DataFrame:
    """Sum of the GMV fact per subsidiary for one transaction date."""
    return fact_gmv_series(fact.filter(F.col("transaction_date") == F.lit(as_date(day))))


def fact_gmv_rolling_7d(fact: DataFrame, days: int = 7) -> DataFrame:
    """Rolling GMV per subsidiary over each date with rows and the six calendar days before it.

    The fact is first reduced to one row per subsidiary and date, so the window
    only sorts calendar days, however many rows a subsidiary has.
    """
    daily = fact.groupBy("subsidiaria", "transaction_date").agg(
        F.sum("valor_gmv").alias("_gmv"), F.count(F.lit(1)).alias("_rows"))
    w = (Window.partitionBy("subsidiaria").orderBy(F.unix_date("transaction_date"))
         .rangeBetween(-(days - 1), 0))
    return daily.select("transaction_date", "subsidiaria", F.sum("_gmv").over(w).alias("gmv_7d"),
                        F.sum("_rows").over(w).alias("rows_7d"))


def gmv_reconciliation_by_day(history: DataFrame, fact: DataFrame) -> DataFrame:
    """History paid GMV against the GMV fact per day and subsidiary, over the history's dates."""
    hist = gmv_series(history).select("transaction_date", "subsidiaria",
                                      F.col("gmv_dia").cast("double").alias("history_gmv"))
    bounds = history.agg(F.min("snapshot_date").alias("lo"), F.max("snapshot_date").alias("hi"))
    fact_in = fact.filter(F.col("transaction_date").between(bounds.select("lo").scalar(),
                                                            bounds.select("hi").scalar()))
    facts = fact_gmv_series(fact_in).select(F.col("transaction_date").alias("_d"),
                                            F.col("subsidiaria").alias("_s"),
                                            F.col("gmv_dia").alias("fact_gmv"))
    cond = (hist["transaction_date"] == facts["_d"]) & hist["subsidiaria"].eqNullSafe(facts["_s"])
    joined = hist.join(facts, cond, "full")
    return joined.select(
        F.coalesce("transaction_date", "_d").alias("transaction_date"),
        F.when(F.col("transaction_date").isNotNull(), F.col("subsidiaria")).otherwise(F.col("_s"))
        .alias("subsidiaria"),
        "history_gmv", "fact_gmv",
        (F.col("history_gmv") - F.col("fact_gmv")).alias("difference"))


# Jobs over a folder of tables -------------------------------------------------

def _history(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "consolidated_purchase_daily")


def _fact(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "fact_historic_gmv")


def run_current_purchase_state(spark: SparkSession, tables: str) -> DataFrame:
    """Latest version of every purchase."""
    return current_state(_history(spark, tables))


def run_latest_partition_rows(spark: SparkSession, tables: str) -> DataFrame:
    """All rows of the newest partition."""
    return latest_partition_rows(_history(spark, tables))


def run_purchase_state_as_of(spark: SparkSession, tables: str) -> DataFrame:
    """Every purchase as it stood on the as-of day."""
    return state_as_of(_history(spark, tables), AS_OF_DAY)


def run_paid_gmv_as_of_by_subsidiary(spark: SparkSession, tables: str) -> DataFrame:
    """Paid GMV per subsidiary as of the report day."""
    return paid_gmv_as_of_by_subsidiary(_history(spark, tables), REPORT_DAY)


def run_max_snapshot_date(spark: SparkSession, tables: str) -> DataFrame:
    """Newest partition date and number of dates."""
    return max_snapshot_date(_history(spark, tables))


def run_daily_gmv_by_subsidiary(spark: SparkSession, tables: str) -> DataFrame:
    """Paid GMV per subsidiary in the report day's partition."""
    return daily_gmv_by_subsidiary(_history(spark, tables), REPORT_DAY)


def run_daily_gmv_series_by_subsidiary(spark: SparkSession, tables: str) -> DataFrame:
    """Paid GMV per subsidiary for every partition date."""
    return gmv_series(_history(spark, tables))


def run_top_producers_by_paid_gmv_as_of(spark: SparkSession, tables: str) -> DataFrame:
    """Top 50 producers by paid GMV as of the report day."""
    return top_producers_by_paid_gmv_as_of(_history(spark, tables), REPORT_DAY)


def run_paid_gmv_by_order_month(spark: SparkSession, tables: str) -> DataFrame:
    """Paid GMV of the current state per order month and subsidiary."""
    return paid_gmv_by_order_month(_history(spark, tables))


def run_days_to_release_by_producer(spark: SparkSession, tables: str) -> DataFrame:
    """Order-to-release days of the current state per producer."""
    return days_to_release_by_producer(_history(spark, tables))


def run_refund_rate_by_producer(spark: SparkSession, tables: str) -> DataFrame:
    """Share of refunded or charged-back purchases per producer."""
    return refund_rate_by_producer(_history(spark, tables))


def run_purchase_state_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Purchases new or changed between the two comparison dates."""
    return purchase_state_changes(_history(spark, tables))


def run_buyer_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Purchases whose buyer changed."""
    return buyer_changes(_history(spark, tables))


def run_status_transition_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Counts of raw status transitions between versions."""
    return status_transition_counts(_history(spark, tables))


def run_paid_gmv_as_of_series_by_subsidiary(spark: SparkSession, tables: str) -> DataFrame:
    """Paid GMV per subsidiary as of every history date."""
    return paid_gmv_as_of_series_by_subsidiary(_history(spark, tables))


def run_producer_gmv_series_as_of(spark: SparkSession, tables: str) -> DataFrame:
    """Paid GMV per producer as of every history date."""
    return producer_gmv_series_as_of(_history(spark, tables))


def run_payment_lag_by_day(spark: SparkSession, tables: str) -> DataFrame:
    """First releases per landing day and their order-to-release lag."""
    return payment_lag_by_day(_history(spark, tables))


def run_subsidiary_switches(spark: SparkSession, tables: str) -> DataFrame:
    """Purchases whose subsidiary changed."""
    return subsidiary_switches(_history(spark, tables))


def run_fact_gmv_by_day(spark: SparkSession, tables: str) -> DataFrame:
    """GMV fact per subsidiary for the fact day."""
    return fact_gmv_by_day(_fact(spark, tables), FACT_DAY)


def run_fact_gmv_series(spark: SparkSession, tables: str) -> DataFrame:
    """GMV fact per subsidiary for every date."""
    return fact_gmv_series(_fact(spark, tables))


def run_fact_gmv_rolling_7d(spark: SparkSession, tables: str) -> DataFrame:
    """Seven-day rolling GMV fact per subsidiary."""
    return fact_gmv_rolling_7d(_fact(spark, tables))


def run_gmv_reconciliation_by_day(spark: SparkSession, tables: str) -> DataFrame:
    """History paid GMV against the GMV fact per day and subsidiary."""
    return gmv_reconciliation_by_day(_history(spark, tables), _fact(spark, tables))


# Reference SQL (DuckDB dialect, tables as views under their names) -------------

def _as_of_sql(day: str) -> str:
    return f"""
  SELECT * REPLACE (DATE '{day}' AS snapshot_date) FROM (
    SELECT DISTINCT * FROM consolidated_purchase_daily h
    WHERE snapshot_date = (SELECT MAX(snapshot_date) FROM consolidated_purchase_daily x
                           WHERE x.purchase_id = h.purchase_id AND x.snapshot_date <= DATE '{day}'))
"""


CURRENT_STATE_SQL = """
  SELECT DISTINCT * FROM consolidated_purchase_daily h
  WHERE snapshot_date = (SELECT MAX(snapshot_date) FROM consolidated_purchase_daily x
                         WHERE x.purchase_id = h.purchase_id)
"""

CURRENT_PURCHASE_STATE_SQL = CURRENT_STATE_SQL

LATEST_PARTITION_ROWS_SQL = """
SELECT * FROM consolidated_purchase_daily
WHERE snapshot_date = (SELECT MAX(snapshot_date) FROM consolidated_purchase_daily)
"""

PURCHASE_STATE_AS_OF_SQL = _as_of_sql("2023-03-15")

PAID_GMV_AS_OF_BY_SUBSIDIARY_SQL = f"""
SELECT DATE '2023-03-31' AS as_of_date, subsidiary AS subsidiaria,
       CAST(SUM(gmv) AS DECIMAL(28,2)) AS paid_gmv, COUNT(*) AS purchases
FROM ({_as_of_sql("2023-03-31")}) WHERE release_date IS NOT NULL AND is_paid GROUP BY subsidiary
"""

MAX_SNAPSHOT_DATE_SQL = """
SELECT MAX(snapshot_date) AS max_snapshot_date, COUNT(DISTINCT snapshot_date) AS partitions
FROM consolidated_purchase_daily
"""

DAILY_GMV_SERIES_BY_SUBSIDIARY_SQL = """
SELECT snapshot_date AS transaction_date, subsidiary AS subsidiaria,
       CAST(SUM(gmv) AS DECIMAL(28,2)) AS gmv_dia
FROM (SELECT DISTINCT * FROM consolidated_purchase_daily)
WHERE release_date IS NOT NULL AND is_paid
GROUP BY 1, 2
"""

DAILY_GMV_BY_SUBSIDIARY_SQL = f"""
SELECT * FROM ({DAILY_GMV_SERIES_BY_SUBSIDIARY_SQL}) WHERE transaction_date = DATE '2023-03-31'
"""

TOP_PRODUCERS_BY_PAID_GMV_AS_OF_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY paid_gmv DESC NULLS LAST, producer_id ASC NULLS LAST)
            AS INTEGER) AS gmv_rank, *
FROM (SELECT producer_id, CAST(SUM(gmv) AS DECIMAL(28,2)) AS paid_gmv, COUNT(*) AS purchases
      FROM ({_as_of_sql("2023-03-31")}) WHERE release_date IS NOT NULL AND is_paid
      GROUP BY producer_id)
ORDER BY gmv_rank LIMIT 50
"""

PAID_GMV_BY_ORDER_MONTH_SQL = f"""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, subsidiary AS subsidiaria,
       CAST(SUM(gmv) AS DECIMAL(28,2)) AS paid_gmv, COUNT(*) AS purchases
FROM ({CURRENT_STATE_SQL}) WHERE release_date IS NOT NULL AND is_paid AND order_date IS NOT NULL
GROUP BY 1, 2
"""

DAYS_TO_RELEASE_BY_PRODUCER_SQL = f"""
SELECT producer_id, COUNT(*) AS released_purchases, AVG(release_date - order_date) AS avg_days,
       CAST(MAX(release_date - order_date) AS INTEGER) AS max_days
FROM ({CURRENT_STATE_SQL})
WHERE producer_id IS NOT NULL AND order_date IS NOT NULL AND release_date IS NOT NULL
GROUP BY producer_id
"""

REFUND_RATE_BY_PRODUCER_SQL = f"""
SELECT producer_id, COUNT(*) AS purchases,
       COUNT(*) FILTER (WHERE status IN ('REFUNDED', 'CHARGEBACK')) AS reversed,
       COUNT(*) FILTER (WHERE status IN ('REFUNDED', 'CHARGEBACK')) / COUNT(*) AS reversed_share
FROM ({CURRENT_STATE_SQL}) WHERE producer_id IS NOT NULL GROUP BY producer_id
"""

PURCHASE_STATE_CHANGES_SQL = f"""
WITH a AS ({_as_of_sql("2023-02-28")}), b AS ({_as_of_sql("2023-03-31")}),
j AS (
  SELECT b.purchase_id, a.purchase_id IS NULL AS is_new,
         list_filter([
           CASE WHEN b.buyer_id IS DISTINCT FROM a.buyer_id THEN 'buyer_id' END,
           CASE WHEN b.producer_id IS DISTINCT FROM a.producer_id THEN 'producer_id' END,
           CASE WHEN b.order_date IS DISTINCT FROM a.order_date THEN 'order_date' END,
           CASE WHEN b.release_date IS DISTINCT FROM a.release_date THEN 'release_date' END,
           CASE WHEN b.status IS DISTINCT FROM a.status THEN 'status' END,
           CASE WHEN b.is_paid IS DISTINCT FROM a.is_paid THEN 'is_paid' END,
           CASE WHEN b.subsidiary IS DISTINCT FROM a.subsidiary THEN 'subsidiary' END,
           CASE WHEN b.gmv IS DISTINCT FROM a.gmv THEN 'gmv' END], lambda x: x IS NOT NULL) AS fields
  FROM b LEFT JOIN a ON a.purchase_id = b.purchase_id)
SELECT purchase_id, CASE WHEN is_new THEN 'new' ELSE 'changed' END AS change_kind,
       CASE WHEN is_new THEN []::VARCHAR[] ELSE fields END AS changed_fields
FROM j WHERE is_new OR len(fields) > 0
"""

BUYER_CHANGES_SQL = """
WITH r AS (SELECT DISTINCT purchase_id, snapshot_date, buyer_id FROM consolidated_purchase_daily
           WHERE buyer_id IS NOT NULL),
l AS (SELECT *, LAG(buyer_id) OVER (PARTITION BY purchase_id ORDER BY snapshot_date) AS prev FROM r)
SELECT purchase_id, arg_min(buyer_id, snapshot_date) AS first_buyer,
       arg_max(buyer_id, snapshot_date) AS last_buyer, COUNT(DISTINCT buyer_id) AS buyers,
       MIN(snapshot_date) FILTER (WHERE prev IS NOT NULL AND prev <> buyer_id) AS changed_on
FROM l GROUP BY purchase_id HAVING COUNT(DISTINCT buyer_id) >= 2
"""

STATUS_TRANSITION_COUNTS_SQL = """
WITH r AS (SELECT DISTINCT purchase_id, snapshot_date, status FROM consolidated_purchase_daily),
l AS (SELECT *, LAG(status) OVER (PARTITION BY purchase_id ORDER BY snapshot_date) AS prev,
             ROW_NUMBER() OVER (PARTITION BY purchase_id ORDER BY snapshot_date) AS pos FROM r)
SELECT prev AS from_status, status AS to_status, COUNT(*) AS transitions
FROM l WHERE pos > 1 AND prev IS DISTINCT FROM status GROUP BY 1, 2
"""

FACT_GMV_SERIES_SQL = """
SELECT transaction_date, subsidiaria, SUM(valor_gmv) AS gmv_dia FROM fact_historic_gmv GROUP BY 1, 2
"""

FACT_GMV_BY_DAY_SQL = f"""
SELECT * FROM ({FACT_GMV_SERIES_SQL}) WHERE transaction_date = DATE '2023-05-15'
"""

FACT_GMV_ROLLING_7D_SQL = """
WITH d AS (SELECT DISTINCT subsidiaria, transaction_date FROM fact_historic_gmv)
SELECT d.transaction_date, d.subsidiaria, SUM(f.valor_gmv) AS gmv_7d, COUNT(*) AS rows_7d
FROM d JOIN fact_historic_gmv f
  ON f.subsidiaria IS NOT DISTINCT FROM d.subsidiaria
 AND f.transaction_date BETWEEN d.transaction_date - 6 AND d.transaction_date
GROUP BY 1, 2
"""

GMV_RECONCILIATION_BY_DAY_SQL = f"""
WITH h AS ({DAILY_GMV_SERIES_BY_SUBSIDIARY_SQL}),
f AS (SELECT * FROM ({FACT_GMV_SERIES_SQL})
      WHERE transaction_date BETWEEN (SELECT MIN(snapshot_date) FROM consolidated_purchase_daily)
                                 AND (SELECT MAX(snapshot_date) FROM consolidated_purchase_daily))
SELECT COALESCE(h.transaction_date, f.transaction_date) AS transaction_date,
       CASE WHEN h.transaction_date IS NOT NULL THEN h.subsidiaria ELSE f.subsidiaria END
         AS subsidiaria,
       CAST(h.gmv_dia AS DOUBLE) AS history_gmv, f.gmv_dia AS fact_gmv,
       CAST(h.gmv_dia AS DOUBLE) - f.gmv_dia AS difference
FROM h FULL OUTER JOIN f ON h.transaction_date = f.transaction_date
                        AND h.subsidiaria IS NOT DISTINCT FROM f.subsidiaria
"""

SUBSIDIARY_SWITCHES_SQL = """
WITH r AS (SELECT DISTINCT purchase_id, snapshot_date, subsidiary FROM consolidated_purchase_daily
           WHERE subsidiary IS NOT NULL),
l AS (SELECT *, LAG(subsidiary) OVER (PARTITION BY purchase_id ORDER BY snapshot_date) AS prev
      FROM r)
SELECT purchase_id, arg_min(subsidiary, snapshot_date) AS first_subsidiary,
       arg_max(subsidiary, snapshot_date) AS last_subsidiary,
       COUNT(*) FILTER (WHERE prev IS NOT NULL AND prev <> subsidiary) AS switches,
       MIN(snapshot_date) FILTER (WHERE prev IS NOT NULL AND prev <> subsidiary) AS first_switch_on
FROM l GROUP BY purchase_id
HAVING COUNT(*) FILTER (WHERE prev IS NOT NULL AND prev <> subsidiary) > 0
"""

_AS_OF_EVERY_DATE_SQL = """
  SELECT d.as_of_date, h.* FROM (SELECT DISTINCT snapshot_date AS as_of_date
                                  FROM consolidated_purchase_daily) d
  JOIN (SELECT DISTINCT * FROM consolidated_purchase_daily) h ON h.snapshot_date <= d.as_of_date
  QUALIFY ROW_NUMBER() OVER (PARTITION BY d.as_of_date, h.purchase_id
                             ORDER BY h.snapshot_date DESC) = 1
"""

PRODUCER_GMV_SERIES_AS_OF_SQL = f"""
SELECT as_of_date, producer_id, CAST(SUM(gmv) AS DECIMAL(28,2)) AS paid_gmv, COUNT(*) AS purchases
FROM ({_AS_OF_EVERY_DATE_SQL}) WHERE release_date IS NOT NULL AND is_paid GROUP BY 1, 2
"""

PAYMENT_LAG_BY_DAY_SQL = """
WITH first AS (
  SELECT snapshot_date AS landing_date, DATEDIFF('day', order_date, release_date) AS lag
  FROM (SELECT DISTINCT * FROM consolidated_purchase_daily) WHERE release_date IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY purchase_id ORDER BY snapshot_date) = 1)
SELECT landing_date, COUNT(*) AS purchases_released, COUNT(lag) AS with_order_date,
       AVG(lag) AS avg_days, MIN(lag) AS min_days, QUANTILE_DISC(lag, 0.5) AS p50_days,
       QUANTILE_DISC(lag, 0.9) AS p90_days, MAX(lag) AS max_days
FROM first GROUP BY landing_date
"""

"""The GMV fact: a ledger of signed amounts, and what the purchase history adds to it.

The daily history counts a purchase again on each day it changed, so its GMV can't be summed
over days. The fact holds only differences: a payment adds its amount on its date, a refund
takes it away, and a purchase that moves between subsidiaries leaves one and enters the
other. Its sum up to any date is the paid GMV as it stood then.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from purchase_analytics.plans.consolidation import run_history_with_feeds
from purchase_analytics.plans.rankings import item_values
from purchase_analytics.plans.reports import current_state, is_paid_state, paid_amount
from purchase_analytics.session import new_work_dir
from purchase_analytics.sources.history_store import write_dated
from purchase_analytics.sources.schemas import FACT_GMV_SCHEMA, nullable
from purchase_analytics.sources.tables import as_date, read_table

MONEY = "decimal(28,2)"
STATE_COLUMNS = ("producer_id", "buyer_id", "status")


def gmv_changes(history: DataFrame) -> DataFrame:
    """Every change of a purchase's paid GMV: purchase_id, transaction_date, subsidiaria, amount.

    A purchase has at most one history row a day, repeated ones aside, so a window over one
    purchase never holds more rows than there are days.
    """
    states = (history.dropDuplicates(["purchase_id", "snapshot_date"])
              .select("purchase_id", "snapshot_date", "subsidiary", paid_amount().alias("amount")))
    before = F.lag(F.struct("subsidiary", "amount")).over(Window.partitionBy("purchase_id").orderBy("snapshot_date"))
    stays = F.col("before").isNull() | F.col("before.subsidiary").eqNullSafe(F.col("subsidiary"))

    def entry(subsidiary, amount):
        return F.struct(subsidiary.alias("subsidiaria"), amount.cast("decimal(19,2)").alias("amount"))

    entries = F.when(stays, F.array(entry(F.col("subsidiary"), F.col("amount") - F.coalesce("before.amount", F.lit(0))))) \
        .otherwise(F.array(entry(F.col("before.subsidiary"), -F.col("before.amount")),
                           entry(F.col("subsidiary"), F.col("amount"))))
    return (states.withColumn("before", before)
            .select("purchase_id", F.col("snapshot_date").alias("transaction_date"), F.inline(entries))
            .filter(F.col("amount") != 0))


def gmv_fact(history: DataFrame, item_feed: DataFrame) -> DataFrame:
    """The GMV fact of a purchase history.

    ``product_id`` is the product that landed first for the purchase, and NULL on dates
    before that; later items never change rows that are written already.
    """
    product = (item_feed.filter(F.col("prod_item_id").isNotNull() & F.col("purchase_id").isNotNull())
               .groupBy("purchase_id").agg(F.min(F.struct("transaction_date", "prod_item_id")).alias("product")))
    landed = F.col("product.transaction_date") <= F.col("transaction_date")
    return gmv_changes(history).join(product, "purchase_id", "left").select(
        "purchase_id", "transaction_date", F.when(landed, F.col("product.prod_item_id").cast("string")).alias("product_id"),
        "subsidiaria", F.col("amount").cast("double").alias("valor_gmv"))


def fill_gmv_fact(history: DataFrame, item_feed: DataFrame, target: str, start, end) -> list[dt.date]:
    """Write the fact's dates in [start, end], each whole, and leave other dates as they are.

    The history before ``start`` is read for what each purchase counted for until then.
    Dates without any change are cleared, so running a range again gives the same fact.
    """
    start, end = as_date(start), as_date(end)
    rows = gmv_fact(history.filter(F.col("snapshot_date") <= F.lit(end)), item_feed) \
        .filter(F.col("transaction_date") >= F.lit(start))
    days = [start + dt.timedelta(days=k) for k in range((end - start).days + 1)]
    return write_dated(rows, target, FACT_GMV_SCHEMA, "transaction_date", rebuild_dates=days)


def fact_with_purchase_state(fact: DataFrame, history: DataFrame) -> DataFrame:
    """Every fact row with the producer, buyer and status that its purchase had on its date.

    The state is looked up once for each purchase and date in the fact, from the purchase's
    latest history row up to then, and joined back on both. A purchase with very many fact
    rows so takes no larger window than any other, and its rows are joined in several tasks.
    """
    state = F.struct(*STATE_COLUMNS, F.col("snapshot_date").alias("state_date"))
    asked = fact.select("purchase_id", F.col("transaction_date").alias("date")).dropna().distinct() \
        .select("*", F.lit(None).cast(history.select(state.alias("s")).schema["s"].dataType).alias("state"))
    known = history.dropDuplicates(["purchase_id", "snapshot_date"]).select(
        "purchase_id", F.col("snapshot_date").alias("date"), state.alias("state"))
    # A date's own history row counts, so it comes before the question.
    so_far = Window.partitionBy("purchase_id").orderBy("date", F.col("state").isNull())
    answers = (known.unionByName(asked).withColumn("found", F.last("state", ignorenulls=True).over(so_far))
               .filter(F.col("state").isNull() & F.col("found").isNotNull())
               .select("purchase_id", F.col("date").alias("transaction_date"), "found"))
    return fact.join(answers, ["purchase_id", "transaction_date"], "left").select(
        *fact.columns, *[F.col(f"found.{c}").alias(c) for c in (*STATE_COLUMNS, "state_date")])


def gmv_bridge(history: DataFrame, first_month, months: int) -> DataFrame:
    """Each month's change in paid GMV per subsidiary, by cause.

    A purchase is compared at the end of the month before and of the month itself. Its amount
    is newly paid, no longer paid, repriced, or moved from one subsidiary to another; the
    opening GMV plus these four is the closing GMV. One aggregation gives the state at all
    month ends, so the history is read once. Sorted by month and subsidiary.
    """
    first = as_date(first_month)
    starts = [dt.date(first.year + (first.month - 1 + k) // 12, (first.month - 1 + k) % 12 + 1, 1) for k in range(months + 1)]
    state = F.struct(is_paid_state().alias("paid"), "subsidiary", F.coalesce("gmv", F.lit(0)).alias("amount"))
    stood = [F.max_by(state, F.when(F.col("snapshot_date") < F.lit(day), F.col("snapshot_date"))) for day in starts]
    pairs = F.array(*[F.struct(F.lit(after - dt.timedelta(days=1)).alias("month_end"), F.col("at")[k].alias("old"),
                               F.col("at")[k + 1].alias("new")) for k, after in enumerate(starts[1:])])
    months_of = history.groupBy("purchase_id").agg(F.array(*stood).alias("at")).select(F.inline(pairs))
    was, now = (F.coalesce(F.col(f"{side}.paid"), F.lit(False)) for side in ("old", "new"))
    old, new = F.col("old.amount"), F.col("new.amount")

    def entry(side, **amounts):
        named = [amounts.get(c, F.lit(0)).cast(MONEY).alias(c) for c in BRIDGE_COLUMNS]
        return F.struct(F.col(f"{side}.subsidiary").alias("subsidiaria"), *named)

    entries = (F.when(was & now, F.array(entry("old", opening_gmv=old, moved=-old),
                                         entry("new", closing_gmv=new, repriced=new - old, moved=old)))
               .when(was, F.array(entry("old", opening_gmv=old, no_longer_paid=-old)))
               .when(now, F.array(entry("new", closing_gmv=new, newly_paid=new))))
    return (months_of.select("month_end", F.inline(entries)).groupBy("month_end", "subsidiaria")
            .agg(*[F.sum(c).cast(MONEY).alias(c) for c in BRIDGE_COLUMNS]).orderBy("month_end", "subsidiaria"))


def gmv_against_item_value(history: DataFrame, item_feed: DataFrame, product_item: DataFrame) -> DataFrame:
    """Per producer: the GMV of its paid purchases beside the value of their products.

    A purchase counts in its latest state. Its item value adds up all value rows of its distinct
    products, whenever they landed. Purchases without any known value are left out, so both
    sums cover the same ones. A NULL producer is a group.
    """
    paid = current_state(history).filter(is_paid_state() & F.col("gmv").isNotNull())
    products = item_feed.select("purchase_id", "prod_item_id").dropna().distinct()
    values = products.join(item_values(product_item), "prod_item_id").groupBy("purchase_id").agg(
        F.sum("item_value").alias("item_value")).filter(F.col("item_value").isNotNull())
    return (paid.join(values, "purchase_id").groupBy("producer_id").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("gmv").cast(MONEY).alias("gmv"),
        F.sum("item_value").cast(MONEY).alias("item_value"))
        .withColumn("difference", (F.col("gmv") - F.col("item_value")).cast(MONEY)))


BRIDGE_COLUMNS = ("opening_gmv", "newly_paid", "no_longer_paid", "repriced", "moved", "closing_gmv")
FACT_START, FACT_END = dt.date(2023, 1, 1), dt.date(2023, 6, 30)


def run_build_gmv_fact(spark: SparkSession, tables: str) -> DataFrame:
    """The GMV fact of the whole history, written by date and read back."""
    target = f"{new_work_dir(spark, 'gmv-fact')}/fact_gmv"
    fill_gmv_fact(run_history_with_feeds(spark, tables), read_table(spark, tables, "item_feed"), target, FACT_START, FACT_END)
    return spark.read.schema(nullable(FACT_GMV_SCHEMA)).parquet(target).select(FACT_GMV_SCHEMA.names)


def run_gmv_fact_with_purchase_state(spark: SparkSession, tables: str) -> DataFrame:
    """The given GMV fact with the purchase history's producer, buyer and status on each date."""
    return fact_with_purchase_state(read_table(spark, tables, "fact_historic_gmv"), run_history_with_feeds(spark, tables))


def run_gmv_bridge_by_month(spark: SparkSession, tables: str) -> DataFrame:
    """What changed the paid GMV of each subsidiary in each month from January to June 2023."""
    return gmv_bridge(run_history_with_feeds(spark, tables), FACT_START, 6)


def run_producer_gmv_against_item_value(spark: SparkSession, tables: str) -> DataFrame:
    """GMV and item value of the same purchases, per producer."""
    return gmv_against_item_value(run_history_with_feeds(spark, tables), read_table(spark, tables, "item_feed"),
                                  read_table(spark, tables, "product_item"))


# Reference SQL (DuckDB dialect) over a view ``history`` ---------------------------
GMV_FACT_WITH_PURCHASE_STATE_SQL = """
SELECT f.*, h.producer_id, h.buyer_id, h.status, h.snapshot_date AS state_date
FROM fact_historic_gmv f
LEFT JOIN (SELECT DISTINCT * FROM history) h
  ON h.purchase_id = f.purchase_id
 AND h.snapshot_date = (SELECT max(x.snapshot_date) FROM history x
                        WHERE x.purchase_id = f.purchase_id AND x.snapshot_date <= f.transaction_date)
"""

# The paid GMV of all purchases as they stood at the end of each date with a change.
PAID_GMV_ON_EACH_DATE_SQL = """
WITH days AS (SELECT DISTINCT snapshot_date AS day FROM history),
latest AS (
  SELECT day, purchase_id, max(snapshot_date) AS snapshot_date
  FROM days JOIN history ON snapshot_date <= day GROUP BY ALL)
SELECT day, subsidiary, sum(gmv)
FROM latest JOIN (SELECT DISTINCT * FROM history) USING (purchase_id, snapshot_date)
WHERE release_date IS NOT NULL AND is_paid AND gmv <> 0 GROUP BY ALL
"""

GMV_AGAINST_ITEM_VALUE_SQL = """
WITH latest AS (SELECT DISTINCT * FROM history h WHERE release_date IS NOT NULL AND is_paid AND gmv IS NOT NULL
                AND snapshot_date = (SELECT max(snapshot_date) FROM history x WHERE x.purchase_id = h.purchase_id)),
held AS (SELECT DISTINCT purchase_id, prod_item_id FROM item_feed),
valued AS (SELECT purchase_id, sum(purchase_value) AS item_value FROM held JOIN product_item USING (prod_item_id)
           GROUP BY ALL HAVING item_value IS NOT NULL)
SELECT producer_id, count(*), sum(gmv), sum(item_value), sum(gmv) - sum(item_value)
FROM latest JOIN valued USING (purchase_id) GROUP BY ALL
"""

"""Daily summaries that give the number of distinct sales in any period.

Distinct counts of days don't add up, since a purchase can have sales on several of them. A
day's HyperLogLog sketch is a few kilobytes, whatever the number of sales, and sketches
merge: the union of a period's days estimates its distinct purchases without the fact.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from purchase_analytics.session import new_work_dir
from purchase_analytics.sources.history_store import write_dated
from purchase_analytics.sources.tables import read_table

# 2^12 registers: a relative standard error of about 1.6 percent, and exact small counts.
LOG_REGISTERS = 12

SUMMARY_SCHEMA = T.StructType([
    T.StructField("transaction_date", T.DateType()),
    T.StructField("subsidiaria", T.StringType()),
    T.StructField("sketch", T.BinaryType()),
])


def daily_sales(fact: DataFrame) -> DataFrame:
    """One sketch of the purchases with a sale for each date and subsidiary; NULL is a subsidiary."""
    sales = fact.filter(F.col("valor_gmv") > 0)
    return sales.groupBy("transaction_date", "subsidiaria").agg(
        F.hll_sketch_agg("purchase_id", LOG_REGISTERS).alias("sketch"))


def add_days(fact: DataFrame, summaries: str, days: Iterable[dt.date]) -> list[dt.date]:
    """Write the summaries of ``days``, each whole; no other day of the fact or the table is read."""
    days = sorted(days)
    return write_dated(daily_sales(fact.filter(F.col("transaction_date").isin(days))), summaries, SUMMARY_SCHEMA,
                       "transaction_date", rebuild_dates=days)


def distinct_sales(summaries: DataFrame, periods: DataFrame) -> DataFrame:
    """Estimated distinct purchases with a sale per period of whole months and subsidiary.

    ``periods`` has the columns first_day and last_day. Days are merged into months first, so
    overlapping periods share that work.
    """
    months = summaries.groupBy(F.trunc("transaction_date", "month").alias("month"), "subsidiaria").agg(
        F.hll_union_agg("sketch").alias("sketch"))
    inside = F.col("month").between(F.col("first_day"), F.col("last_day"))
    return (months.join(F.broadcast(periods), inside).groupBy("first_day", "last_day", "subsidiaria")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("sales")))


def periods_of_months(spark: SparkSession, year: int, first: int, last: int) -> DataFrame:
    """Every period from the start of one month to the end of the same or a later one."""
    starts = [dt.date(year + (m - 1) // 12, (m - 1) % 12 + 1, 1) for m in range(first, last + 2)]
    rows = [(a, b - dt.timedelta(days=1)) for i, a in enumerate(starts) for b in starts[i + 1:]]
    return spark.createDataFrame(rows, "first_day date, last_day date")


def run_distinct_sales_for_any_period(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct sales in each of the 21 periods of whole months from January to June 2023."""
    table = f"{new_work_dir(spark, 'distinct-sales')}/daily_sales"
    start = dt.date(2023, 1, 1)
    add_days(read_table(spark, tables, "fact_historic_gmv"), table, [start + dt.timedelta(days=k) for k in range(181)])
    return distinct_sales(spark.read.schema(SUMMARY_SCHEMA).parquet(table), periods_of_months(spark, 2023, 1, 6))

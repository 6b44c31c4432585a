"""Forecasts of producers' monthly revenue.

A producer's months vary too much to carry a trend of their own, while the revenue of all
producers grows steadily. So the forecast gives each producer its share of the last twelve
months' revenue in the total that a line through these months leads to.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from purchase_analytics.plans.rankings import released, revenue_by_producer
from purchase_analytics.sources.tables import as_date, read_table

YEAR = 12
LAST_KNOWN_DAY = dt.date(2022, 9, 30)


def monthly_revenue(purchase: DataFrame, product_item: DataFrame) -> DataFrame:
    """Revenue per producer and month from released lines: producer_id, month, revenue."""
    lines = released(purchase).filter(F.col("producer_id").isNotNull()).withColumn("month", F.trunc("order_date", "month"))
    return revenue_by_producer(lines, product_item, extra_keys=("month",)).select(
        "producer_id", "month", F.coalesce("faturamento", F.lit(0)).cast("double").alias("revenue"))


def forecast_producer_revenue(purchase: DataFrame, product_item: DataFrame, known_to, months: int = 3) -> DataFrame:
    """Revenue of each producer in the ``months`` after ``known_to``, the last day of a month.

    Later lines are not read. Every producer with a released line by then gets a forecast; it is
    never below 0, and 0 for those without revenue in the last twelve months.
    """
    known_to = as_date(known_to)
    known = monthly_revenue(purchase.filter(F.col("order_date") <= F.lit(known_to)), product_item)
    # 0 is the last known month, -11 the first one of the year that counts.
    ago = F.months_between("month", F.trunc(F.lit(known_to), "month")).cast("int")
    year = known.withColumn("at", ago)
    producers = year.groupBy("producer_id").agg(
        F.coalesce(F.sum(F.when(F.col("at") > -YEAR, F.col("revenue"))), F.lit(0.0)).alias("revenue"))
    spine = purchase.sparkSession.range(1 - YEAR, 1).select(F.col("id").cast("int").alias("at"))
    totals = spine.join(year.groupBy("at").agg(F.sum("revenue").alias("revenue")), "at", "left").select(
        "at", F.coalesce("revenue", F.lit(0.0)).alias("revenue"))
    # One row: the line through the year's totals, and their sum.
    trend = totals.agg(F.regr_slope("revenue", "at").alias("slope"), F.regr_intercept("revenue", "at").alias("level"),
                       F.sum("revenue").alias("total"))
    ahead = F.explode(F.sequence(F.lit(1), F.lit(months))).alias("ahead")
    expected = F.greatest(F.lit(0.0), F.col("level") + F.col("slope") * F.col("ahead"))
    shares = trend.select(ahead, "slope", "level", "total").select(
        F.add_months(F.trunc(F.lit(known_to), "month"), F.col("ahead")).alias("month"),
        F.when(F.col("total") > 0, expected / F.col("total")).otherwise(0.0).alias("factor"))
    by_month = shares.agg(F.collect_list(F.struct("month", "factor")).alias("months")).scalar()
    return producers.select("producer_id", "revenue", F.inline(by_month)).select(
        "producer_id", "month", (F.col("revenue") * F.col("factor")).alias("revenue_forecast"))


def forecast_errors(forecast: DataFrame, purchase: DataFrame, product_item: DataFrame, known_to) -> DataFrame:
    """One row: the forecast's total error beside that of repeating each producer's last three months.

    ``error`` and ``repeated_error`` add up absolute differences to the actual revenue;
    ``forecast_total`` and ``actual_total`` tell whether the whole is right.
    """
    revenue = monthly_revenue(purchase, product_item)
    last = F.trunc(F.lit(as_date(known_to)), "month")
    repeated = revenue.filter(F.col("month").between(F.add_months(last, -2), last)).groupBy("producer_id").agg(
        (F.sum("revenue") / 3).alias("repeated"))
    actual = F.coalesce("revenue", F.lit(0.0))
    return forecast.join(revenue, ["producer_id", "month"], "left").join(repeated, "producer_id", "left").agg(
        F.sum(F.abs(F.col("revenue_forecast") - actual)).alias("error"),
        F.sum(F.abs(F.coalesce("repeated", F.lit(0.0)) - actual)).alias("repeated_error"),
        F.sum("revenue_forecast").alias("forecast_total"), F.sum(actual).alias("actual_total"))


def run_forecast_producer_revenue(spark: SparkSession, tables: str) -> DataFrame:
    """Revenue of each producer from October to December 2022; logs the error, which is known by now."""
    purchase, items = read_table(spark, tables, "purchase"), read_table(spark, tables, "product_item")
    forecast = forecast_producer_revenue(purchase, items, LAST_KNOWN_DAY)
    errors = forecast_errors(forecast, purchase, items, LAST_KNOWN_DAY).first()
    logging.getLogger(__name__).info("Revenue forecast: %s", errors.asDict())
    return forecast

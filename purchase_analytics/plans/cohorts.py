"""How producers go on selling after the month of their first sale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from purchase_analytics.plans.rankings import MONEY, released, revenue_by_producer
from purchase_analytics.sources.tables import read_table


def producer_cohort_retention(purchase: DataFrame, product_item: DataFrame) -> DataFrame:
    """Per month of first sale and month since: the cohort's size, who still sells, and the revenue.

    Sales are released lines with a producer and an order date. They are summed by producer and
    month before anything else, so a producer with a large share of all lines is one row a
    month in what follows.
    """
    sales = released(purchase).filter(F.col("producer_id").isNotNull()).withColumn(
        "month", F.trunc("order_date", "month"))
    months = revenue_by_producer(sales, product_item, extra_keys=("month",))
    first = F.min("month").over(Window.partitionBy("producer_id"))
    since = F.months_between("month", "cohort_month").cast("int")
    kept = (months.withColumn("cohort_month", first)
            .groupBy("cohort_month", since.alias("months_since"))
            .agg(F.count(F.lit(1)).alias("active_producers"), F.sum("faturamento").cast(MONEY).alias("faturamento")))
    # All producers of a cohort sell in month 0.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_producers"))).over(Window.partitionBy("cohort_month"))
    return kept.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "cohort_size", "active_producers",
        (F.col("active_producers") / F.col("cohort_size")).alias("retained_share"), "faturamento")


def run_producer_cohort_retention(spark: SparkSession, tables: str) -> DataFrame:
    """Retention and revenue of producers by the month of their first sale, over all years."""
    return producer_cohort_retention(read_table(spark, tables, "purchase"), read_table(spark, tables, "product_item"))


PRODUCER_COHORT_RETENTION_SQL = """
WITH sales AS (SELECT *, date_trunc('month', order_date)::DATE AS month FROM purchase
               WHERE producer_id IS NOT NULL AND order_date IS NOT NULL AND release_date IS NOT NULL),
cohorts AS (SELECT producer_id, min(month) AS cohort_month FROM sales GROUP BY ALL),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_since, any_value(cohort_size) AS cohort_size,
       count(DISTINCT producer_id) AS active_producers,
       count(DISTINCT producer_id) / any_value(cohort_size) AS retained_share,
       sum(purchase_value)::DECIMAL(28,2) AS faturamento
FROM sales JOIN cohorts USING (producer_id) JOIN sizes USING (cohort_month) LEFT JOIN product_item USING (prod_item_id)
GROUP BY 1, 2
"""

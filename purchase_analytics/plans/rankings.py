"""Revenue rankings of producers and products from released purchases.

Revenue attaches the value of every ``product_item`` row with the purchase line's
``prod_item_id``; several value rows multiply the line, and an unmatched line
contributes NULL. Because a value row only depends on the product, the item side
is first reduced to one row per product (the sum of its values), which turns the
fan-out join into a many-to-one join without changing any sum. Where only sums
are needed, purchase lines are also pre-aggregated per producer and product
before the join, so a hot producer or product becomes a single row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from purchase_analytics.operators.ranking import global_rank, top_k, top_n_per_group
from purchase_analytics.session import checkpoint_root
from purchase_analytics.sources.tables import as_date, read_table

MONEY = "decimal(28,2)"
PERIOD_2021 = (dt.date(2021, 1, 1), dt.date(2021, 12, 31))


def released_in_period(purchase: DataFrame, start, end) -> DataFrame:
    """Purchase lines ordered within [start, end] whose payment was released."""
    return purchase.filter(F.col("order_date").between(F.lit(as_date(start)), F.lit(as_date(end)))
                           & F.col("release_date").isNotNull())


def released(purchase: DataFrame) -> DataFrame:
    """Purchase lines with an order date and a release date, whatever the year."""
    return purchase.filter(F.col("order_date").isNotNull() & F.col("release_date").isNotNull())


def item_values(product_item: DataFrame) -> DataFrame:
    """One row per product: the sum of its value rows and how many rows it has."""
    return product_item.groupBy("prod_item_id").agg(
        F.sum("purchase_value").alias("item_value"),
        F.count(F.lit(1)).alias("value_rows"))


def attach_item_values(lines: DataFrame, product_item: DataFrame) -> DataFrame:
    """Left join of lines to per-product value sums; ``item_prod_item_id`` is NULL when unmatched."""
    values = item_values(product_item).withColumnRenamed("prod_item_id", "item_prod_item_id")
    return lines.join(values, lines["prod_item_id"] == values["item_prod_item_id"], "left")


def revenue_by_producer(lines: DataFrame, product_item: DataFrame, extra_keys=()) -> DataFrame:
    """``faturamento`` per producer (and ``extra_keys``), NULL producer being a group."""
    keys = [*extra_keys, "producer_id"]
    per_product = lines.groupBy(*keys, "prod_item_id").agg(F.count(F.lit(1)).alias("lines"))
    joined = attach_item_values(per_product, product_item)
    return joined.groupBy(*keys).agg(
        F.sum(F.col("lines") * F.col("item_value")).cast(MONEY).alias("faturamento"))


def top_producers(purchase: DataFrame, product_item: DataFrame, start=PERIOD_2021[0],
                  end=PERIOD_2021[1], n: int = 50) -> DataFrame:
    """The ``n`` producers with the highest revenue from released purchases ordered in the period.

    NULL revenue ranks below every number; equal revenue goes to the lower
    producer id, NULL producer last.
    """
    revenue = revenue_by_producer(released_in_period(purchase, start, end), product_item)
    return top_k(revenue, [F.col("faturamento").desc_nulls_last(),
                           F.col("producer_id").asc_nulls_last()], n)


def revenue_by_producer_product(purchase: DataFrame, product_item: DataFrame,
                                start=PERIOD_2021[0], end=PERIOD_2021[1]) -> DataFrame:
    """Revenue and distinct sales per producer and item-side product.

    A producer's unmatched lines form one group with NULL ``prod_item_id``;
    ``qtd_vendas`` counts distinct purchases, so fan-out and repeated rows do not
    inflate it.
    """
    lines = released_in_period(purchase, start, end).select("purchase_id", "producer_id",
                                                             "prod_item_id")
    joined = attach_item_values(lines, product_item)
    return (joined.groupBy(F.col("producer_id"), F.col("item_prod_item_id").alias("prod_item_id"))
            .agg(F.sum("item_value").cast(MONEY).alias("faturamento"),
                 F.count_distinct("purchase_id").alias("qtd_vendas")))


def top_products_per_producer(purchase: DataFrame, product_item: DataFrame,
                              start=PERIOD_2021[0], end=PERIOD_2021[1], n: int = 2) -> DataFrame:
    """Each producer's ``n`` products with the highest revenue, numbered by ``rank_produto``."""
    groups = revenue_by_producer_product(purchase, product_item, start, end)
    ranked = top_n_per_group(groups, ["producer_id"],
                             [F.col("faturamento").desc_nulls_last(),
                              F.col("prod_item_id").asc_nulls_last()], n, "rank_produto")
    return ranked.select("producer_id", "prod_item_id", "faturamento", "qtd_vendas",
                         F.col("rank_produto").cast("int"))


def producer_revenue_rank(purchase: DataFrame, product_item: DataFrame,
                          start=PERIOD_2021[0], end=PERIOD_2021[1]) -> DataFrame:
    """Every producer with its revenue rank; equal revenue shares a rank, NULL revenue last."""
    revenue = revenue_by_producer(released_in_period(purchase, start, end), product_item)
    checkpoint_root(purchase.sparkSession)
    # The rank reads the revenue twice; the checkpoint holds one row per producer.
    return global_rank(revenue.checkpoint(), "faturamento", "revenue_rank").select(
        "producer_id", "faturamento", "revenue_rank")


def producer_revenue_by_month(purchase: DataFrame, product_item: DataFrame) -> DataFrame:
    """Monthly revenue and distinct sales per producer over the whole order history."""
    lines = released(purchase).select("purchase_id", "producer_id", "prod_item_id",
                                      F.trunc("order_date", "month").alias("order_month"))
    joined = attach_item_values(lines, product_item)
    return joined.groupBy("producer_id", "order_month").agg(
        F.sum("item_value").cast(MONEY).alias("faturamento"),
        F.count_distinct("purchase_id").alias("qtd_vendas"))


def top_producers_each_year(purchase: DataFrame, product_item: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` highest-revenue producers of every order year."""
    lines = released(purchase).withColumn("order_year", F.year("order_date"))
    revenue = revenue_by_producer(lines, product_item, extra_keys=("order_year",))
    ranked = top_n_per_group(revenue, ["order_year"],
                             [F.col("faturamento").desc_nulls_last(),
                              F.col("producer_id").asc_nulls_last()], n, "year_rank")
    return ranked.select(F.col("order_year").cast("int"), F.col("year_rank").cast("int"),
                         "producer_id", "faturamento")


def purchase_item_revenue_lines(purchase: DataFrame, product_item: DataFrame) -> DataFrame:
    """Every purchase line with each matching value row attached; unmatched lines kept once."""
    items = product_item.select(F.col("prod_item_id").alias("item_prod_item_id"), "purchase_value")
    return (purchase.join(items, purchase["prod_item_id"] == items["item_prod_item_id"], "left")
            .select("purchase_id", "producer_id", "prod_item_id", "order_date", "release_date",
                    "item_prod_item_id", "purchase_value"))


def unmatched_purchase_products(purchase: DataFrame, product_item: DataFrame) -> DataFrame:
    """Products referenced by purchase lines that have no value row."""
    known = product_item.select("prod_item_id").distinct()
    lines = purchase.filter(F.col("prod_item_id").isNotNull()).join(known, "prod_item_id", "left_anti")
    return lines.groupBy("prod_item_id").agg(
        F.count(F.lit(1)).alias("purchase_lines"),
        F.count_distinct("purchase_id").alias("purchases"),
        F.count("release_date").alias("released_lines"))


def product_value_conflicts(product_item: DataFrame) -> DataFrame:
    """Products with two or more value rows, which multiply revenue in the ranking joins."""
    return (product_item.groupBy("prod_item_id")
            .agg(F.count(F.lit(1)).alias("value_rows"),
                 F.count_distinct("purchase_value").alias("distinct_values"),
                 F.min("purchase_value").alias("min_value"),
                 F.max("purchase_value").alias("max_value"),
                 F.sum("purchase_value").cast(MONEY).alias("total_value"))
            .filter(F.col("value_rows") >= 2))


def approx_distinct_sales_by_producer(purchase: DataFrame, start=PERIOD_2021[0],
                                      end=PERIOD_2021[1], rsd: float = 0.02) -> DataFrame:
    """Approximate distinct released purchases per producer (HyperLogLog++, mergeable)."""
    return (released_in_period(purchase, start, end).groupBy("producer_id")
            .agg(F.approx_count_distinct("purchase_id", rsd).cast("long").alias("sales")))


# Jobs over a folder of tables -------------------------------------------------

def _inputs(spark: SparkSession, tables: str):
    return read_table(spark, tables, "purchase"), read_table(spark, tables, "product_item")


def run_top_producers_by_revenue(spark: SparkSession, tables: str) -> DataFrame:
    """Top 50 producers by 2021 revenue."""
    return top_producers(*_inputs(spark, tables))


def run_top_products_per_producer(spark: SparkSession, tables: str) -> DataFrame:
    """Each producer's two best products of 2021."""
    return top_products_per_producer(*_inputs(spark, tables))


def run_released_purchase_lines_2021(spark: SparkSession, tables: str) -> DataFrame:
    """Released purchase lines ordered in 2021."""
    purchase, _ = _inputs(spark, tables)
    return released_in_period(purchase, *PERIOD_2021)


def run_purchase_item_revenue_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Purchase lines with their product values attached."""
    return purchase_item_revenue_lines(*_inputs(spark, tables))


def run_revenue_by_producer_product(spark: SparkSession, tables: str) -> DataFrame:
    """All producer and product groups of 2021 with revenue and distinct sales."""
    return revenue_by_producer_product(*_inputs(spark, tables))


def run_producer_revenue_rank(spark: SparkSession, tables: str) -> DataFrame:
    """All producers ranked by 2021 revenue."""
    return producer_revenue_rank(*_inputs(spark, tables))


def run_producer_revenue_by_month(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly revenue per producer."""
    return producer_revenue_by_month(*_inputs(spark, tables))


def run_top_producers_each_year(spark: SparkSession, tables: str) -> DataFrame:
    """Top 50 producers of each order year."""
    return top_producers_each_year(*_inputs(spark, tables))


def run_unmatched_purchase_products(spark: SparkSession, tables: str) -> DataFrame:
    """Products without a value row."""
    return unmatched_purchase_products(*_inputs(spark, tables))


def run_product_value_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Products with several value rows."""
    return product_value_conflicts(read_table(spark, tables, "product_item"))


def run_approx_distinct_sales_by_producer(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate distinct 2021 released purchases per producer."""
    return approx_distinct_sales_by_producer(read_table(spark, tables, "purchase"))


# Reference SQL (DuckDB dialect, tables as views under their names) -------------
# Straight from the definitions, without the pre-aggregation above; tests compare
# the jobs with these.

RELEASED_PURCHASE_LINES_2021_SQL = """
SELECT * FROM purchase
WHERE order_date BETWEEN DATE '2021-01-01' AND DATE '2021-12-31' AND release_date IS NOT NULL
"""

PURCHASE_ITEM_REVENUE_LINES_SQL = """
SELECT p.purchase_id, p.producer_id, p.prod_item_id, p.order_date, p.release_date,
       i.prod_item_id AS item_prod_item_id, i.purchase_value
FROM purchase p LEFT JOIN product_item i ON p.prod_item_id = i.prod_item_id
"""

TOP_PRODUCERS_BY_REVENUE_SQL = """
SELECT p.producer_id, CAST(SUM(i.purchase_value) AS DECIMAL(28,2)) AS faturamento
FROM purchase p LEFT JOIN product_item i ON p.prod_item_id = i.prod_item_id
WHERE p.order_date BETWEEN DATE '2021-01-01' AND DATE '2021-12-31' AND p.release_date IS NOT NULL
GROUP BY p.producer_id
ORDER BY faturamento DESC NULLS LAST, p.producer_id ASC NULLS LAST
LIMIT 50
"""

REVENUE_BY_PRODUCER_PRODUCT_SQL = """
SELECT p.producer_id, i.prod_item_id,
       CAST(SUM(i.purchase_value) AS DECIMAL(28,2)) AS faturamento,
       COUNT(DISTINCT p.purchase_id) AS qtd_vendas
FROM purchase p LEFT JOIN product_item i ON p.prod_item_id = i.prod_item_id
WHERE p.order_date BETWEEN DATE '2021-01-01' AND DATE '2021-12-31' AND p.release_date IS NOT NULL
GROUP BY p.producer_id, i.prod_item_id
"""

TOP_PRODUCTS_PER_PRODUCER_SQL = f"""
SELECT * FROM (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY producer_id
         ORDER BY faturamento DESC NULLS LAST, prod_item_id ASC NULLS LAST) AS INTEGER) AS rank_produto
  FROM ({REVENUE_BY_PRODUCER_PRODUCT_SQL}) g)
WHERE rank_produto <= 2
"""

PRODUCER_REVENUE_RANK_SQL = """
WITH g AS (
  SELECT p.producer_id, CAST(SUM(i.purchase_value) AS DECIMAL(28,2)) AS faturamento
  FROM purchase p LEFT JOIN product_item i ON p.prod_item_id = i.prod_item_id
  WHERE p.order_date BETWEEN DATE '2021-01-01' AND DATE '2021-12-31' AND p.release_date IS NOT NULL
  GROUP BY p.producer_id)
SELECT producer_id, faturamento,
       CAST(RANK() OVER (ORDER BY faturamento DESC NULLS LAST) AS INTEGER) AS revenue_rank
FROM g
"""

PRODUCER_REVENUE_BY_MONTH_SQL = """
SELECT p.producer_id, CAST(date_trunc('month', p.order_date) AS DATE) AS order_month,
       CAST(SUM(i.purchase_value) AS DECIMAL(28,2)) AS faturamento,
       COUNT(DISTINCT p.purchase_id) AS qtd_vendas
FROM purchase p LEFT JOIN product_item i ON p.prod_item_id = i.prod_item_id
WHERE p.order_date IS NOT NULL AND p.release_date IS NOT NULL
GROUP BY 1, 2
"""

TOP_PRODUCERS_EACH_YEAR_SQL = """
WITH g AS (
  SELECT CAST(year(p.order_date) AS INTEGER) AS order_year, p.producer_id,
         CAST(SUM(i.purchase_value) AS DECIMAL(28,2)) AS faturamento
  FROM purchase p LEFT JOIN product_item i ON p.prod_item_id = i.prod_item_id
  WHERE p.order_date IS NOT NULL AND p.release_date IS NOT NULL
  GROUP BY 1, 2)
SELECT * FROM (
  SELECT order_year, CAST(ROW_NUMBER() OVER (PARTITION BY order_year
         ORDER BY faturamento DESC NULLS LAST, producer_id ASC NULLS LAST) AS INTEGER) AS year_rank,
         producer_id, faturamento
  FROM g)
WHERE year_rank <= 50
"""

UNMATCHED_PURCHASE_PRODUCTS_SQL = """
SELECT prod_item_id, COUNT(*) AS purchase_lines, COUNT(DISTINCT purchase_id) AS purchases,
       COUNT(release_date) AS released_lines
FROM purchase
WHERE prod_item_id IS NOT NULL
  AND prod_item_id NOT IN (SELECT prod_item_id FROM product_item)
GROUP BY prod_item_id
"""

PRODUCT_VALUE_CONFLICTS_SQL = """
SELECT prod_item_id, COUNT(*) AS value_rows, COUNT(DISTINCT purchase_value) AS distinct_values,
       MIN(purchase_value) AS min_value, MAX(purchase_value) AS max_value,
       CAST(SUM(purchase_value) AS DECIMAL(28,2)) AS total_value
FROM product_item GROUP BY prod_item_id HAVING COUNT(*) >= 2
"""

"""Products that are paid for in the same purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from purchase_analytics.sources.tables import read_table

# A purchase with more products than this is dealt into blocks of about this many.
BLOCK_PRODUCTS = 1_000


def products_bought_together(purchase: DataFrame, block: int = BLOCK_PRODUCTS) -> DataFrame:
    """Every pair of products that a released purchase holds, with its number of purchases.

    ``share_of_a`` and ``share_of_b`` tell in which share of a product's purchases the other
    one occurs. Pairs of one purchase grow with the square of its products. So the products of a
    very large purchase are dealt into blocks by hash, and each pair of blocks is joined on its
    own: no task has to pair up a whole purchase. Nearly all purchases are one block.
    """
    held = (purchase.filter(F.col("prod_item_id").isNotNull() & F.col("release_date").isNotNull())
            .select("purchase_id", "prod_item_id").distinct())
    large = (held.groupBy("purchase_id").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
             .filter(F.col("blocks") > 1))
    dealt = held.join(large, "purchase_id", "left").select(
        "purchase_id", "prod_item_id", F.coalesce("blocks", F.lit(1)).alias("blocks"),
        F.pmod(F.xxhash64("prod_item_id"), F.coalesce("blocks", F.lit(1))).cast("int").alias("own"))
    # Each product meets every block: as one side of the pair in its own row, as the other in its own column.
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    left = dealt.select("purchase_id", F.col("prod_item_id").alias("product_a"), F.col("own").alias("row"), others.alias("column"))
    right = dealt.select("purchase_id", F.col("prod_item_id").alias("product_b"), F.col("own").alias("column"), others.alias("row"))
    pairs = (left.join(right, ["purchase_id", "row", "column"]).filter(F.col("product_a") < F.col("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("purchases")))
    sold = held.groupBy("prod_item_id").agg(F.count(F.lit(1)).alias("sold"))
    for side in ("a", "b"):
        pairs = pairs.join(sold.select(F.col("prod_item_id").alias(f"product_{side}"), F.col("sold").alias(f"sold_{side}")),
                           f"product_{side}")
    return pairs.select("product_a", "product_b", "purchases", (F.col("purchases") / F.col("sold_a")).alias("share_of_a"),
                        (F.col("purchases") / F.col("sold_b")).alias("share_of_b"))


def run_products_bought_together(spark: SparkSession, tables: str) -> DataFrame:
    """Pairs of products in the same released purchase, over all years."""
    return products_bought_together(read_table(spark, tables, "purchase"))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH held AS (SELECT DISTINCT purchase_id, prod_item_id FROM purchase
              WHERE prod_item_id IS NOT NULL AND release_date IS NOT NULL),
sold AS (SELECT prod_item_id, count(*) AS n FROM held GROUP BY ALL)
SELECT a.prod_item_id AS product_a, b.prod_item_id AS product_b, count(*) AS purchases,
       count(*) / any_value(x.n) AS share_of_a, count(*) / any_value(y.n) AS share_of_b
FROM held a JOIN held b ON a.purchase_id = b.purchase_id AND a.prod_item_id < b.prod_item_id
JOIN sold x ON x.prod_item_id = a.prod_item_id JOIN sold y ON y.prod_item_id = b.prod_item_id
GROUP BY a.prod_item_id, b.prod_item_id
"""

"""Buyer accounts that belong together because purchases were moved between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from purchase_analytics.operators.components import connected_groups
from purchase_analytics.session import checkpoint_root
from purchase_analytics.sources.tables import read_table


def linked_buyer_accounts(held: DataFrame) -> DataFrame:
    """Every buyer account with its customer: buyer_id, customer_id, accounts, purchases.

    ``held`` tells which accounts (buyer_id) a purchase occurred with. Accounts of one purchase
    are linked, also through other accounts; the smallest id names the customer. An account
    without links is a customer of its own.
    """
    checkpoint_root(held.sparkSession)
    held = held.select("buyer_id", "purchase_id").filter(F.col("buyer_id").isNotNull()).distinct().checkpoint()
    # One link from each account to the smallest one of the purchase joins them all.
    smallest = held.filter(F.col("purchase_id").isNotNull()).groupBy("purchase_id").agg(
        F.min("buyer_id").alias("smallest"), F.max("buyer_id").alias("largest")).filter("smallest != largest")
    links = held.join(smallest, "purchase_id").select("buyer_id", "smallest")
    groups = connected_groups(links)
    customer = F.coalesce("smallest", "buyer_id").alias("customer_id")
    owned = held.join(groups, F.col("buyer_id") == F.col("member"), "left").select("buyer_id", customer, "purchase_id")
    accounts = owned.select("buyer_id", "customer_id").distinct()
    sizes = accounts.groupBy("customer_id").agg(F.count(F.lit(1)).alias("accounts"))
    bought = owned.select("customer_id", "purchase_id").distinct().groupBy("customer_id").agg(
        F.count("purchase_id").alias("purchases"))
    return accounts.join(sizes, "customer_id").join(bought, "customer_id").select(
        "buyer_id", "customer_id", "accounts", "purchases")


def run_linked_buyer_accounts(spark: SparkSession, tables: str) -> DataFrame:
    """The customers behind all buyer accounts of the history and the purchase feed."""
    held = [read_table(spark, tables, name).select("buyer_id", "purchase_id")
            for name in ("consolidated_purchase_daily", "purchase_feed")]
    return linked_buyer_accounts(held[0].union(held[1]))

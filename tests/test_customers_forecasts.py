"""Linked accounts, revenue forecasts and purchases without extra info."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from purchase_analytics.operators.components import connected_groups
from purchase_analytics.plans import customers, forecasts
from purchase_analytics.sources.tables import read_table
from purchase_analytics.streaming import missing_info
from tests.oracle import assert_same, duck_rows, normalize, spark_rows


def groups_of(links):
    """The smallest member of each key's group, by merging one link after the other."""
    group = {}
    for a, b in links:
        merged = group.get(a, {a}) | group.get(b, {b})
        for key in merged:
            group[key] = merged
    return {key: min(members) for key, members in group.items()}


@pytest.mark.parametrize("links", [
    [(i, i + 1) for i in range(200)],
    [(0, i) for i in range(1, 300)] + [(500, i) for i in range(290, 320)],
    [random.Random(3).sample(range(400), 2) for _ in range(220)],
])
def test_groups_match_a_plain_merge(spark, links):
    rows = [(f"k{a:04}", f"k{b:04}") for a, b in links] + [("k0001", "k0001")]
    random.Random(1).shuffle(rows)
    got = dict(spark_rows(connected_groups(spark.createDataFrame(rows, "a string, b string"))))
    assert got == groups_of([r for r in rows if r[0] != r[1]])


def test_no_links_give_no_groups(spark):
    assert connected_groups(spark.createDataFrame([("a", "a"), ("b", None)], "a string, b string")).count() == 0


def test_accounts_by_customer(spark, odd):
    held = duck_rows(odd, """SELECT buyer_id, purchase_id FROM purchase_feed WHERE buyer_id IS NOT NULL
                             UNION SELECT buyer_id, purchase_id FROM consolidated_purchase_daily WHERE buyer_id IS NOT NULL""")
    of_purchase = defaultdict(set)
    for buyer, purchase in held:
        of_purchase[purchase].add(buyer)
    of_purchase.pop(None, None)
    group = groups_of([(b, min(buyers)) for buyers in of_purchase.values() for b in buyers])
    accounts, bought = defaultdict(set), defaultdict(set)
    for buyer, purchase in held:
        accounts[group.get(buyer, buyer)].add(buyer)
        bought[group.get(buyer, buyer)] |= {purchase} - {None}
    want = [(b, c, len(accounts[c]), len(bought[c])) for c in accounts for b in accounts[c]]
    assert normalize(spark_rows(customers.run_linked_buyer_accounts(spark, odd))) == normalize(want)
    assert any(len(a) > 2 for a in accounts.values())


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_forecasts_beat_repeating_the_last_months(spark, request, folder):
    tables = request.getfixturevalue(folder)
    purchase, items = read_table(spark, tables, "purchase"), read_table(spark, tables, "product_item")
    forecast = forecasts.run_forecast_producer_revenue(spark, tables)
    rows = spark_rows(forecast)
    producers = duck_rows(tables, """SELECT DISTINCT producer_id FROM purchase WHERE release_date IS NOT NULL
                                     AND order_date <= DATE '2022-09-30' AND producer_id IS NOT NULL""")
    months = [dt.date(2022, m, 1) for m in (10, 11, 12)]
    assert {r[:2] for r in rows} == {(p, m) for (p,) in producers for m in months} and len(rows) == 3 * len(producers)
    assert all(r[2] >= 0 for r in rows)
    errors = forecasts.forecast_errors(forecast, purchase, items, forecasts.LAST_KNOWN_DAY).first()
    assert errors["error"] < errors["repeated_error"]
    assert abs(errors["forecast_total"] / errors["actual_total"] - 1) < 0.2
    # What comes later plays no part.
    past = purchase.filter(F.col("order_date") <= F.lit(forecasts.LAST_KNOWN_DAY))
    alone = forecasts.forecast_producer_revenue(past, items, forecasts.LAST_KNOWN_DAY)
    assert normalize(spark_rows(alone)) == normalize(rows)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_missing_extra_info_matches_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_same(missing_info.run_streaming_missing_extra_info(spark, tables), tables,
                missing_info.STREAMING_MISSING_EXTRA_INFO_SQL)


def test_missing_extra_info_in_any_order_and_after_restarts(spark, sf0001, tmp_path):
    folders = {n: str(tmp_path / n) for n in ("purchase_feed", "extra_info_feed")}
    times, checkpoint = str(tmp_path / "times"), str(tmp_path / "checkpoint")
    for month in (6, 4, 5):
        for name, folder in folders.items():
            (read_table(spark, sf0001, name).filter(F.month("transaction_date") == month)
             .coalesce(2).write.mode("append").parquet(folder))
        missing_info.watch_purchases(spark, *folders.values(), times, checkpoint, max_files=1)
    known = read_table(spark, sf0001, "consolidated_purchase_daily")
    found = missing_info.missing_extra_info(spark, times, known)
    assert_same(found, sf0001, missing_info.STREAMING_MISSING_EXTRA_INFO_SQL)

"""The GMV fact and reports built on it, against SQL over the same history."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from purchase_analytics.plans import baskets, cohorts, daily_runs, gmv_fact, sales_sketches
from purchase_analytics.plans import consolidation as C
from purchase_analytics.sources.tables import read_history, read_table, table_path
from tests.oracle import TABLES, assert_same, duck_rows, normalize, spark_rows


@pytest.fixture(scope="module")
def history(spark, odd, tmp_path_factory):
    """The history with all feed days, stored: its folder and its rows."""
    path = str(tmp_path_factory.mktemp("history") / "history")
    C.run_history_with_feeds(spark, odd).write.parquet(path)
    return path, read_history(spark, path)


def duck(tables, path, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables}/{name}.parquet')")
    con.execute(f"CREATE VIEW history AS SELECT * FROM read_parquet('{path}/*.parquet')")
    return con.execute(sql).fetchall()


def test_the_fact_sums_to_what_was_paid_on_every_date(spark, odd, history, tmp_path):
    path, rows = history
    target = str(tmp_path / "fact")
    items = read_table(spark, odd, "item_feed")
    gmv_fact.fill_gmv_fact(rows, items, target, gmv_fact.FACT_START, gmv_fact.FACT_END)
    fact = normalize(spark_rows(spark.read.parquet(target).select(gmv_fact.FACT_GMV_SCHEMA.names)))
    want = {(day, s): float(gmv) for day, s, gmv in duck(odd, path, gmv_fact.PAID_GMV_ON_EACH_DATE_SQL)}
    changes, so_far = defaultdict(float), defaultdict(float)
    for _, day, _, subsidiary, value in fact:
        changes[day, subsidiary] += value
    for day in sorted({d for d, _ in want}):
        for subsidiary in {s for _, s in want} | {s for _, s in changes}:
            so_far[subsidiary] += changes.get((day, subsidiary), 0)
            assert so_far[subsidiary] == pytest.approx(want.get((day, subsidiary), 0), abs=0.005)
    assert len({(r[0], r[1], r[3]) for r in fact}) == len(fact) and all(r[4] for r in fact)
    landed = defaultdict(set)
    for purchase, day, product in items.select("purchase_id", "transaction_date", "prod_item_id").dropna().collect():
        landed[purchase].add((day, str(product)))
    for purchase, day, product, *_ in fact:
        known = {p for d, p in landed[purchase] if d <= day}
        assert product in known if known else product is None
    # A rerun of some days, and of all of them, leaves the fact as it is.
    gmv_fact.fill_gmv_fact(rows, items, target, dt.date(2023, 3, 30), dt.date(2023, 4, 2))
    assert normalize(spark_rows(spark.read.parquet(target).select(gmv_fact.FACT_GMV_SCHEMA.names))) == fact


def test_fact_rows_get_the_state_of_their_date(spark, odd, history):
    path, rows = history
    fact = read_table(spark, odd, "fact_historic_gmv")
    got = normalize(spark_rows(gmv_fact.fact_with_purchase_state(fact, rows)))
    # The odd tables repeat keys with other values, of which either row may count.
    states = {(r[0], r[1]) for r in duck(odd, path, """SELECT purchase_id, snapshot_date FROM (SELECT DISTINCT * FROM history)
                                                       GROUP BY ALL HAVING count(*) > 1""")}
    want = duck(odd, path, gmv_fact.GMV_FACT_WITH_PURCHASE_STATE_SQL)
    keep = lambda found: normalize(r for r in found if (r[0], r[8]) not in states)
    assert len(got) == fact.count() and keep(got) == keep(want)
    assert normalize(r[:5] for r in got) == normalize(spark_rows(fact))


def test_the_bridge_explains_each_month(spark, odd, history):
    path, rows = history
    bridge = gmv_fact.gmv_bridge(rows, gmv_fact.FACT_START, 6).collect()
    assert [(r[0], r[1] is not None, r[1] or "") for r in bridge] == sorted((r[0], r[1] is not None, r[1] or "") for r in bridge)
    ends = {}
    for r in bridge:
        assert r["opening_gmv"] + r["newly_paid"] + r["no_longer_paid"] + r["repriced"] + r["moved"] == r["closing_gmv"]
        assert ends.get((r["month_end"].replace(day=1) - dt.timedelta(days=1), r["subsidiaria"]), 0) == r["opening_gmv"]
        ends[r["month_end"], r["subsidiaria"]] = r["closing_gmv"]
    last = {s: gmv for day, s, gmv in duck(odd, path, gmv_fact.PAID_GMV_ON_EACH_DATE_SQL) if day == dt.date(2023, 6, 30)}
    assert {s: v for (day, s), v in ends.items() if day == dt.date(2023, 6, 30)} == last


def test_gmv_stands_beside_the_value_of_the_items(spark, odd, history):
    path, rows = history
    got = gmv_fact.gmv_against_item_value(rows, read_table(spark, odd, "item_feed"), read_table(spark, odd, "product_item"))
    assert normalize(spark_rows(got)) == normalize(duck(odd, path, gmv_fact.GMV_AGAINST_ITEM_VALUE_SQL))


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
@pytest.mark.parametrize("run, sql", [(cohorts.run_producer_cohort_retention, cohorts.PRODUCER_COHORT_RETENTION_SQL),
                                      (baskets.run_products_bought_together, baskets.PRODUCTS_BOUGHT_TOGETHER_SQL)])
def test_cohorts_and_baskets_match_sql(spark, request, folder, run, sql):
    tables = request.getfixturevalue(folder)
    assert_same(run(spark, tables), tables, sql)


def test_large_purchases_are_paired_in_blocks(spark, sf0001):
    rows = [(1, p, dt.date(2021, 1, 1)) for p in range(60)] + [(2, p, dt.date(2021, 1, 1)) for p in (3, 5, 900)] + [(3, 1, None)]
    purchase = spark.createDataFrame(rows * 2, "purchase_id bigint, prod_item_id bigint, release_date date")
    got = baskets.products_bought_together(purchase, block=7)
    assert normalize(spark_rows(got)) == normalize(spark_rows(baskets.products_bought_together(purchase)))
    assert got.count() == 60 * 59 // 2 + 2


def test_sketches_count_distinct_sales(spark, odd, tmp_path):
    got = {r[:3]: r[3] for r in spark_rows(sales_sketches.run_distinct_sales_for_any_period(spark, odd))}
    fact = duck_rows(odd, "SELECT transaction_date, subsidiaria, purchase_id FROM fact_historic_gmv WHERE valor_gmv > 0")
    want = defaultdict(set)
    for period in {k[:2] for k in got}:
        for day, subsidiary, purchase in fact:
            if period[0] <= day <= period[1]:
                want[(*period, subsidiary)].add(purchase)
    assert len({k[:2] for k in got}) == 21 and got.keys() == want.keys()
    assert all(abs(got[k] - len(v)) <= max(1 if len(v) <= 10 else 0, 0.1 * len(v)) for k, v in want.items())


def test_runs_report_their_volumes(spark, odd, tmp_path):
    feeds = [table_path(odd, n) for n in ("purchase_feed", "item_feed", "extra_info_feed")]
    target = str(tmp_path / "history")
    run = lambda *days: normalize(spark_rows(daily_runs.consolidate_days(spark, *feeds, None, target, *days)))
    report = run(C.FIRST_DAY - dt.timedelta(days=1), C.LAST_DAY)
    assert report[0] == (C.FIRST_DAY - dt.timedelta(days=1), 0, 0, 0, 0)
    assert [r[:4] for r in report[1:]] == normalize(duck_rows(odd, daily_runs.DAILY_FEED_VOLUMES_SQL))
    written = {r[0]: r[1] for r in read_history(spark, target).groupBy("snapshot_date").count().collect()}
    assert {r[0]: r[4] for r in report if r[4]} == written
    assert run(dt.date(2023, 4, 3)) == [report[3]] and run(dt.date(2023, 4, 3)) == [report[3]]

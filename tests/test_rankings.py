"""Revenue rankings compared with straightforward SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest

from purchase_analytics.plans import rankings as R
from tests.oracle import assert_same

CASES = [
    (R.run_released_purchase_lines_2021, R.RELEASED_PURCHASE_LINES_2021_SQL),
    (R.run_purchase_item_revenue_lines, R.PURCHASE_ITEM_REVENUE_LINES_SQL),
    (R.run_top_producers_by_revenue, R.TOP_PRODUCERS_BY_REVENUE_SQL),
    (R.run_revenue_by_producer_product, R.REVENUE_BY_PRODUCER_PRODUCT_SQL),
    (R.run_top_products_per_producer, R.TOP_PRODUCTS_PER_PRODUCER_SQL),
    (R.run_producer_revenue_rank, R.PRODUCER_REVENUE_RANK_SQL),
    (R.run_producer_revenue_by_month, R.PRODUCER_REVENUE_BY_MONTH_SQL),
    (R.run_top_producers_each_year, R.TOP_PRODUCERS_EACH_YEAR_SQL),
    (R.run_unmatched_purchase_products, R.UNMATCHED_PURCHASE_PRODUCTS_SQL),
    (R.run_product_value_conflicts, R.PRODUCT_VALUE_CONFLICTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same(job(spark, tables), tables, sql)


def _d(s):
    return dt.date.fromisoformat(s)


def _m(x):
    return None if x is None else decimal.Decimal(x)


PURCHASE_DDL = "purchase_id long, producer_id long, prod_item_id long, order_date date, release_date date"
ITEM_DDL = "prod_item_id long, purchase_value decimal(18,2)"


def test_edge_cases(spark):
    purchase = spark.createDataFrame([
        (1, 10, 100, _d("2020-12-31"), _d("2021-01-02")),   # before the period
        (2, 10, 100, _d("2021-01-01"), _d("2021-01-02")),   # first day
        (3, 10, 100, _d("2021-12-31"), _d("2022-01-02")),   # last day
        (4, 10, 100, _d("2022-01-01"), _d("2022-01-02")),   # after the period
        (5, 20, 999, _d("2021-05-01"), _d("2021-05-01")),   # product without value
        (6, 30, 200, _d("2021-05-01"), _d("2021-05-01")),   # product with two value rows
        (7, 40, 301, _d("2021-05-01"), _d("2021-05-01")),
        (8, 40, 302, _d("2021-05-01"), _d("2021-05-01")),
        (9, 40, 303, _d("2021-05-01"), _d("2021-05-01")),
        (10, 50, 998, _d("2021-05-01"), _d("2021-05-01")),
        (11, 50, 997, _d("2021-05-01"), _d("2021-05-01")),
        (12, 10, 100, _d("2021-06-01"), None),              # unpaid
    ], PURCHASE_DDL)
    items = spark.createDataFrame([
        (100, _m("1.00")), (200, _m("10.00")), (200, _m("5.00")),
        (301, _m("7.00")), (302, _m("7.00")), (303, _m("7.00")),
    ], ITEM_DDL)
    top = {r.producer_id: r.faturamento for r in R.top_producers(purchase, items).collect()}
    assert top == {10: _m("2.00"), 20: None, 30: _m("15.00"), 40: _m("21.00"), 50: None}
    ordered = [r.producer_id for r in R.top_producers(purchase, items, n=3).collect()]
    assert sorted(ordered) == [10, 30, 40]
    products = {(r.producer_id, r.rank_produto): (r.prod_item_id, r.faturamento, r.qtd_vendas)
                for r in R.top_products_per_producer(purchase, items).collect()}
    assert products[(30, 1)] == (200, _m("15.00"), 1)
    assert products[(40, 1)] == (301, _m("7.00"), 1) and products[(40, 2)][0] == 302
    assert (40, 3) not in products
    assert products[(50, 1)] == (None, None, 2)
    ranks = {r.producer_id: r.revenue_rank for r in R.producer_revenue_rank(purchase, items).collect()}
    assert ranks == {40: 1, 30: 2, 10: 3, 20: 4, 50: 4}


def test_approx_distinct_sales_within_bounds(spark, sf001):
    from tests.oracle import duck_rows
    got = {r.producer_id: r.sales for r in R.run_approx_distinct_sales_by_producer(spark, sf001).collect()}
    exact = dict(duck_rows(sf001, """
        SELECT producer_id, COUNT(DISTINCT purchase_id) FROM purchase
        WHERE order_date BETWEEN DATE '2021-01-01' AND DATE '2021-12-31' AND release_date IS NOT NULL
        GROUP BY 1"""))
    assert got.keys() == exact.keys()
    for key, n in exact.items():
        assert abs(got[key] - n) <= (1 if n <= 10 else 0.2 * n)

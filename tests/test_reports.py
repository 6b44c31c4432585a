"""History reports and quality checks compared with straightforward SQL."""

from __future__ import annotations

import pytest

from purchase_analytics.plans import quality as Q
from purchase_analytics.plans import reports as RP
from tests.oracle import assert_same, duck_rows, normalize, spark_rows

CASES = [
    (RP.run_current_purchase_state, RP.CURRENT_PURCHASE_STATE_SQL),
    (RP.run_latest_partition_rows, RP.LATEST_PARTITION_ROWS_SQL),
    (RP.run_purchase_state_as_of, RP.PURCHASE_STATE_AS_OF_SQL),
    (RP.run_paid_gmv_as_of_by_subsidiary, RP.PAID_GMV_AS_OF_BY_SUBSIDIARY_SQL),
    (RP.run_max_snapshot_date, RP.MAX_SNAPSHOT_DATE_SQL),
    (RP.run_daily_gmv_by_subsidiary, RP.DAILY_GMV_BY_SUBSIDIARY_SQL),
    (RP.run_daily_gmv_series_by_subsidiary, RP.DAILY_GMV_SERIES_BY_SUBSIDIARY_SQL),
    (RP.run_top_producers_by_paid_gmv_as_of, RP.TOP_PRODUCERS_BY_PAID_GMV_AS_OF_SQL),
    (RP.run_paid_gmv_by_order_month, RP.PAID_GMV_BY_ORDER_MONTH_SQL),
    (RP.run_days_to_release_by_producer, RP.DAYS_TO_RELEASE_BY_PRODUCER_SQL),
    (RP.run_refund_rate_by_producer, RP.REFUND_RATE_BY_PRODUCER_SQL),
    (RP.run_purchase_state_changes, RP.PURCHASE_STATE_CHANGES_SQL),
    (RP.run_buyer_changes, RP.BUYER_CHANGES_SQL),
    (RP.run_status_transition_counts, RP.STATUS_TRANSITION_COUNTS_SQL),
    (RP.run_fact_gmv_by_day, RP.FACT_GMV_BY_DAY_SQL),
    (RP.run_fact_gmv_series, RP.FACT_GMV_SERIES_SQL),
    (RP.run_fact_gmv_rolling_7d, RP.FACT_GMV_ROLLING_7D_SQL),
    (RP.run_gmv_reconciliation_by_day, RP.GMV_RECONCILIATION_BY_DAY_SQL),
    (RP.run_producer_gmv_series_as_of, RP.PRODUCER_GMV_SERIES_AS_OF_SQL),
    (RP.run_payment_lag_by_day, RP.PAYMENT_LAG_BY_DAY_SQL),
    (Q.run_duplicate_snapshot_keys, Q.DUPLICATE_SNAPSHOT_KEYS_SQL),
    (Q.run_gmv_outlier_rows, Q.GMV_OUTLIER_ROWS_SQL),
    (Q.run_snapshot_quality_report, Q.SNAPSHOT_QUALITY_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same(job(spark, tables), tables, sql)


def test_approx_quantiles_within_rank_bounds(spark, sf001):
    got = {r.subsidiaria: r for r in Q.run_approx_gmv_quantiles_by_subsidiary(spark, sf001).collect()}
    groups = duck_rows(sf001, """
        SELECT subsidiaria, list(valor_gmv ORDER BY valor_gmv) FROM fact_historic_gmv
        WHERE valor_gmv IS NOT NULL GROUP BY 1""")
    assert set(got) == {g for g, _ in groups}
    for sub, values in groups:
        n = len(values)
        assert got[sub].rows == n
        for p, est in ((0.5, got[sub].p50), (0.9, got[sub].p90)):
            lo = sum(v < est for v in values)
            hi = sum(v <= est for v in values)
            target = p * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_as_of_series_equals_as_of_on_every_date(spark, sf0001):
    from purchase_analytics.sources.tables import read_table
    got = normalize(spark_rows(RP.run_paid_gmv_as_of_series_by_subsidiary(spark, sf0001)))
    dates = [d for (d,) in duck_rows(sf0001, "SELECT DISTINCT snapshot_date FROM consolidated_purchase_daily")]
    want = []
    for d in dates:
        sql = RP.PAID_GMV_AS_OF_BY_SUBSIDIARY_SQL.replace("2023-03-31", d.isoformat())
        want += duck_rows(sf0001, sql)
    assert got == normalize(want)
    assert read_table(spark, sf0001, "consolidated_purchase_daily").count() > 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_subsidiary_switches(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_same(RP.run_subsidiary_switches(spark, tables), tables, RP.SUBSIDIARY_SWITCHES_SQL)


def test_payment_lag_quantiles_on_built_rows(spark):
    import datetime as dt
    from purchase_analytics.sources.schemas import SNAPSHOT_SCHEMA
    d = dt.date
    day1, day2 = d(2023, 4, 1), d(2023, 4, 2)
    base = dict(buyer_id="b", producer_id="p", status="PAID", is_paid=True, subsidiary="S",
                gmv=None, src_purchase_ts=None, src_items_ts=None, src_extra_ts=None)

    def row(pid, snap, order, release):
        values = dict(base, purchase_id=pid, snapshot_date=snap, order_date=order,
                      release_date=release)
        return tuple(values[f.name] for f in SNAPSHOT_SCHEMA.fields)

    rows = [
        # lags 0, 1, 2, 3 on day one; "e" has no order date; "f" is never released
        row("a", day1, d(2023, 4, 1), d(2023, 4, 1)),
        row("b", day1, d(2023, 3, 31), d(2023, 4, 1)),
        row("c", day1, d(2023, 3, 30), d(2023, 4, 1)),
        row("c", day1, d(2023, 3, 30), d(2023, 4, 1)),
        row("d", day1, d(2023, 3, 29), d(2023, 4, 1)),
        row("e", day1, None, d(2023, 4, 1)),
        row("f", day1, d(2023, 3, 1), None),
        # "a" changes later but its first release stays on day one; "g" is released on day two
        row("a", day2, d(2023, 4, 1), d(2023, 4, 2)),
        row("g", day1, d(2023, 3, 1), None),
        row("g", day2, d(2023, 3, 1), d(2023, 4, 2)),
    ]
    got = {r.landing_date: r for r in RP.payment_lag_by_day(
        spark.createDataFrame(rows, SNAPSHOT_SCHEMA)).collect()}
    first = got[day1]
    assert (first.purchases_released, first.with_order_date) == (5, 4)
    assert (first.min_days, first.p50_days, first.p90_days, first.max_days) == (0, 1, 3, 3)
    assert first.avg_days == 1.5
    second = got[day2]
    assert (second.purchases_released, second.p50_days, second.p90_days) == (1, 32, 32)

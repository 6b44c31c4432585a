"""Feed jobs compared with straightforward SQL over the same tables."""

from __future__ import annotations

import pytest

from purchase_analytics.plans import feeds as FD
from tests.oracle import assert_same, duck_rows

CASES = [
    (FD.run_purchase_feed_day, FD.PURCHASE_FEED_DAY_SQL),
    (FD.run_normalized_purchase_events, FD.NORMALIZED_PURCHASE_EVENTS_SQL),
    (FD.run_last_purchase_event_per_day, FD.LAST_PURCHASE_EVENT_PER_DAY_SQL),
    (FD.run_latest_item_time_per_day, FD.LATEST_ITEM_TIME_PER_DAY_SQL),
    (FD.run_subsidiary_per_purchase_day, FD.SUBSIDIARY_PER_PURCHASE_DAY_SQL),
    (FD.run_touched_purchases_per_day, FD.TOUCHED_PURCHASES_PER_DAY_SQL),
    (FD.run_source_event_counts_per_day, FD.SOURCE_EVENT_COUNTS_PER_DAY_SQL),
    (FD.run_paid_status_mapping, FD.PAID_STATUS_MAPPING_SQL),
    (FD.run_drop_resent_events, FD.DROP_RESENT_EVENTS_SQL),
    (FD.run_feed_volume_latency_by_day, FD.FEED_VOLUME_LATENCY_BY_DAY_SQL),
    (FD.run_late_event_report, FD.LATE_EVENT_REPORT_SQL),
    (FD.run_orphan_feed_events, FD.ORPHAN_FEED_EVENTS_SQL),
    (FD.run_validate_feeds_quarantine, FD.VALIDATE_FEEDS_QUARANTINE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same(job(spark, tables), tables, sql)


def test_approx_distinct_buyers_within_bounds(spark, sf001):
    got = {(r.transaction_date, r.producer_id): r.buyers
           for r in FD.run_approx_distinct_buyers_by_producer_day(spark, sf001).collect()}
    exact = {(d, p): n for d, p, n in duck_rows(sf001, """
        SELECT transaction_date, producer_id, COUNT(DISTINCT buyer_id) FROM purchase_feed
        WHERE buyer_id IS NOT NULL AND producer_id IS NOT NULL GROUP BY 1, 2""")}
    assert got.keys() == exact.keys()
    for key, n in exact.items():
        assert abs(got[key] - n) <= (1 if n <= 10 else 0.2 * n)

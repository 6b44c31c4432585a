"""Results that involve dates of timestamps do not depend on the session time zone."""

from __future__ import annotations

import pytest

from purchase_analytics.plans import feeds as FD
from purchase_analytics.plans import storage as S
from tests.oracle import normalize, spark_rows


@pytest.mark.parametrize("job", [FD.run_late_event_report, S.run_snapshot_csv_round_trip,
                                 FD.run_feed_volume_latency_by_day])
def test_same_result_in_another_zone(spark, sf0001, job):
    utc = normalize(spark_rows(job(spark, sf0001)))
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        other = normalize(spark_rows(job(spark, sf0001)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == utc

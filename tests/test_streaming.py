"""Streaming jobs: final results against SQL, and restarts over files landing in steps."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from purchase_analytics.plans import feeds as FD
from purchase_analytics.sources.tables import read_table
from purchase_analytics.streaming import feeds as SF
from tests.oracle import assert_same, normalize, spark_rows

CASES = [
    (SF.run_streaming_source_event_counts, SF.STREAMING_SOURCE_EVENT_COUNTS_SQL),
    (SF.run_streaming_dedup_resends, FD.DROP_RESENT_EVENTS_SQL),
    (SF.run_streaming_paid_events_by_day, SF.STREAMING_PAID_EVENTS_BY_DAY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stream_matches_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same(job(spark, tables), tables, sql)


def _land(spark, tables, name, folder, months):
    """Copy the rows of the given landing months of a feed into ``folder`` as new files."""
    df = read_table(spark, tables, name).filter(F.month("transaction_date").isin(months))
    df.coalesce(1).write.mode("append").parquet(folder)


def test_restart_continues_without_double_counting(spark, sf0001, tmp_path):
    landing = {s: str(tmp_path / s) for s in SF.FEED_TABLES}
    table, ck = str(tmp_path / "counts"), str(tmp_path / "ck")
    for step in ([4], [5], [6]):
        for source, (name, _) in SF.FEED_TABLES.items():
            _land(spark, sf0001, name, landing[source], step)
        SF.run_source_event_counts_stream(spark, landing, table, ck, max_files=1)
    got = SF.read_source_event_counts(spark, table)
    assert_same(got, sf0001, SF.STREAMING_SOURCE_EVENT_COUNTS_SQL)


def test_dedup_never_emits_a_late_resend_again(spark, sf0001, tmp_path):
    landing, sink, ck = str(tmp_path / "feed"), str(tmp_path / "sink"), str(tmp_path / "ck")
    for step in ([4], [5], [6]):
        _land(spark, sf0001, "purchase_feed", landing, step)
        SF.run_dedup_resends_stream(spark, landing, sink, ck, max_files=1)
    got = SF.read_dedup_resends(spark, sink)
    assert_same(got, sf0001, FD.DROP_RESENT_EVENTS_SQL)
    # rerunning with nothing new leaves the sink as it is
    before = normalize(spark_rows(got))
    SF.run_dedup_resends_stream(spark, landing, sink, ck, max_files=1)
    assert normalize(spark_rows(SF.read_dedup_resends(spark, sink))) == before
    assert os.path.isdir(os.path.join(ck, "commits"))


def test_paid_events_over_several_batches(spark, sf0001, tmp_path):
    landing, table, ck = str(tmp_path / "feed"), str(tmp_path / "paid"), str(tmp_path / "ck")
    for step in ([4, 5], [6]):
        _land(spark, sf0001, "purchase_feed", landing, step)
        SF.run_paid_events_stream(spark, landing, table, ck, max_files=1)
    assert_same(SF.read_paid_events(spark, table), sf0001, SF.STREAMING_PAID_EVENTS_BY_DAY_SQL)


def test_earliest_landing_day_wins_in_any_order(spark, sf0001, tmp_path):
    landing, sink, ck = str(tmp_path / "feed"), str(tmp_path / "sink"), str(tmp_path / "ck")
    for step in ([6], [4], [5]):
        _land(spark, sf0001, "purchase_feed", landing, step)
        SF.run_dedup_resends_stream(spark, landing, sink, ck, max_files=1)
    assert_same(SF.read_dedup_resends(spark, sink), sf0001, FD.DROP_RESENT_EVENTS_SQL)

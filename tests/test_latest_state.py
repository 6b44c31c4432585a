"""Prior state from the latest-state table gives the same history as prior state from the
whole history, and each run leaves the copy equal to one rebuilt from the history."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from purchase_analytics.plans import consolidation as C
from purchase_analytics.plans.latest_state import latest_state, refresh_state, seeds_from_state
from purchase_analytics.sources.state_store import read_state, state_dates, write_state
from purchase_analytics.sources.tables import empty_history, read_history, read_table
from purchase_analytics.streaming.consolidate import consolidate_stream
from tests.oracle import normalize, spark_rows

FEEDS = ("purchase_feed", "item_feed", "extra_info_feed")
DAY = C.FIRST_DAY
BEFORE = DAY - dt.timedelta(days=1)


def _feeds(spark, tables):
    return [read_table(spark, tables, n) for n in FEEDS]


@pytest.mark.parametrize("mode", C.MODES)
@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_one_day_from_state_equals_one_day_from_history(spark, request, folder, mode):
    tables = request.getfixturevalue(folder)
    history = read_table(spark, tables, "consolidated_purchase_daily")
    want = C.consolidate(*_feeds(spark, tables), history, DAY, DAY, mode)
    # An empty history proves the state alone supplies the prior rows.
    got = C.consolidate(*_feeds(spark, tables), empty_history(spark), DAY, DAY, mode,
                        state=latest_state(history, BEFORE))
    assert normalize(spark_rows(got)) == normalize(spark_rows(want))


@pytest.mark.parametrize("mode", ["changes", "full"])
def test_range_from_state_equals_range_from_history(spark, sf0001, mode):
    history = read_table(spark, sf0001, "consolidated_purchase_daily")
    end = DAY + dt.timedelta(days=6)
    want = C.consolidate(*_feeds(spark, sf0001), history, DAY, end, mode)
    got = C.consolidate(*_feeds(spark, sf0001), empty_history(spark), DAY, end, mode,
                        state=latest_state(history, BEFORE))
    assert normalize(spark_rows(got)) == normalize(spark_rows(want))


def test_seeds_match_with_and_without_broadcast(spark, odd):
    history = read_table(spark, odd, "consolidated_purchase_daily")
    state = latest_state(history, BEFORE)
    keys = read_table(spark, odd, "purchase_feed").select(
        F.col("purchase_id").cast("string").alias("purchase_id")).dropna().distinct()
    for mode in C.MODES:
        broadcast = normalize(spark_rows(seeds_from_state(state, keys, DAY, mode)))
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
        try:
            shuffled = normalize(spark_rows(seeds_from_state(state, keys, DAY, mode)))
        finally:
            spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        assert broadcast == shuffled


def test_daily_runs_keep_the_state_current(spark, sf0001):
    work = tempfile.mkdtemp(prefix="pa-state-")
    with_state, plain, state = (os.path.join(work, n) for n in ("with-state", "plain", "state"))
    history = read_table(spark, sf0001, "consolidated_purchase_daily")
    history.write.partitionBy("snapshot_date").parquet(with_state)
    history.write.partitionBy("snapshot_date").parquet(plain)
    feeds = [f"{sf0001}/{n}.parquet" for n in FEEDS]
    days = [DAY + dt.timedelta(days=k) for k in range(3)]
    for day in days:
        C.consolidate_day(spark, *feeds, with_state, with_state, day, state=state)
        C.consolidate_day(spark, *feeds, plain, plain, day)
        copy = read_state(spark, state, day)
        rebuilt = latest_state(read_history(spark, with_state), day)
        assert normalize(spark_rows(copy)) == normalize(spark_rows(rebuilt))
    # The first run built its copy from the history; the later ones read the previous copy.
    assert state_dates(spark, state) == days
    assert normalize(spark_rows(read_history(spark, with_state))) == \
        normalize(spark_rows(read_history(spark, plain)))
    # A rerun of the last day reads the copy through the day before and gives the same results.
    before = normalize(spark_rows(read_history(spark, with_state)))
    C.consolidate_day(spark, *feeds, with_state, with_state, days[-1], state=state)
    assert normalize(spark_rows(read_history(spark, with_state))) == before


def test_refresh_replaces_only_written_purchases(spark, odd):
    history = read_table(spark, odd, "consolidated_purchase_daily")
    previous = latest_state(history, BEFORE)
    written = C.consolidate(*_feeds(spark, odd), history, DAY, DAY)
    want = latest_state(history.filter(F.col("snapshot_date") <= F.lit(BEFORE)).unionByName(written),
                        DAY)
    assert normalize(spark_rows(refresh_state(previous, written))) == normalize(spark_rows(want))


def test_only_the_exact_copy_is_used(spark, odd):
    state = os.path.join(tempfile.mkdtemp(prefix="pa-state-copy-"), "state")
    history = read_table(spark, odd, "consolidated_purchase_daily")
    assert read_state(spark, state, BEFORE) is None
    write_state(latest_state(history, BEFORE), state, BEFORE)
    assert read_state(spark, state, BEFORE) is not None
    assert read_state(spark, state, DAY) is None
    assert read_state(spark, state, BEFORE - dt.timedelta(days=1)) is None


def test_stream_keeps_the_state_current(spark, sf0001, tmp_path):
    target, state, ck = (str(tmp_path / n) for n in ("history", "state", "ck"))
    read_table(spark, sf0001, "consolidated_purchase_daily").write.partitionBy(
        "snapshot_date").parquet(target)
    landing = {n: str(tmp_path / n) for n in FEEDS}
    for months in ([4], [5], [6]):
        for name in FEEDS:
            (read_table(spark, sf0001, name).filter(F.month("transaction_date").isin(months))
             .coalesce(1).write.mode("append").parquet(landing[name]))
        consolidate_stream(spark, *(landing[n] for n in FEEDS), target, ck, max_files=1, state=state)
    streamed = read_history(spark, target).filter(F.col("snapshot_date") >= F.lit(DAY))
    assert normalize(spark_rows(streamed)) == \
        normalize(spark_rows(C.run_backfill_purchase_history(spark, sf0001)))
    newest = state_dates(spark, state)[-1]
    assert normalize(spark_rows(read_state(spark, state, newest))) == \
        normalize(spark_rows(latest_state(read_history(spark, target), newest)))


def test_late_rebuild_outdates_the_copies_after_it(spark, sf0001, tmp_path):
    """Days 1 to 5, a late buyer change on day 2, a rebuild, then day 5 again: as without state."""
    days = [DAY + dt.timedelta(days=k) for k in range(5)]
    tables = {}
    for use_state in (True, False):
        work = tmp_path / str(use_state)
        target, state = str(work / "history"), str(work / "state") if use_state else None
        feeds = {n: str(work / n) for n in FEEDS}
        for name, path in feeds.items():
            read_table(spark, sf0001, name).filter(F.col("transaction_date") <= F.lit(days[-1])).write.parquet(path)
        for day in days:
            C.consolidate_day(spark, *feeds.values(), target, target, day, state=state)
        late = (read_table(spark, sf0001, "purchase_feed").filter(F.col("transaction_date") == F.lit(days[1]))
                .dropna(subset=["event_ts"]).withColumn("event_id", F.col("event_id") + 10 ** 9)
                .withColumn("event_ts", F.col("event_ts") + F.expr("interval 10 days"))
                .withColumn("buyer_id", F.lit("late-buyer")))
        late.write.mode("append").parquet(feeds["purchase_feed"])
        C.backfill(spark, *feeds.values(), target, target, days[1], days[-1], state=state)
        C.consolidate_day(spark, *feeds.values(), target, target, days[-1], state=state)
        tables[use_state] = normalize(spark_rows(read_history(spark, target)))
        if state:
            assert state_dates(spark, state) == [days[0], days[-1]]
    assert tables[True] == tables[False]
    assert any("late-buyer" in row for row in tables[True])

"""Deliveries of late files against histories rebuilt from all rows known by then."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from purchase_analytics.plans import consolidation as C
from purchase_analytics.plans import late_events, version_store
from purchase_analytics.plans.history import scd2_history
from purchase_analytics.sources.history_store import write_history
from purchase_analytics.sources.tables import read_table
from tests.oracle import normalize, spark_rows

FEEDS = late_events.FEEDS


@pytest.fixture(scope="module")
def merged(spark, odd, tmp_path_factory):
    """The report, the changes, and the histories rebuilt in full: {delivery or None: rows}."""
    tables, work = odd, str(tmp_path_factory.mktemp("late"))
    feeds = [read_table(spark, tables, n) for n in FEEDS]
    late = [read_table(spark, tables, f"late_{n}") for n in FEEDS]
    earlier = read_table(spark, tables, "consolidated_purchase_daily").filter(F.col("snapshot_date") < F.lit(C.FIRST_DAY))
    target, changes = f"{work}/history", f"{work}/changes"
    days = sorted({r[0] for rows in late for r in rows.select("arrived_on").distinct().collect()})
    full = {}
    for day in [None, *days]:
        known = [f.unionByName(rows.filter(F.col("arrived_on") <= F.lit(day or dt.date(2000, 1, 1))).drop("arrived_on"))
                 for f, rows in zip(feeds, late)]
        rebuilt = C.consolidate(*known, earlier, C.FIRST_DAY, C.LAST_DAY)
        if day is None:
            write_history(rebuilt, target)
        full[day] = set(spark_rows(earlier.unionByName(rebuilt)))
    report = late_events.merge_deliveries(spark, feeds, late, earlier, target, changes).collect()
    again = late_events.merge_deliveries(spark, feeds, late, earlier, target, f"{work}/again", since=days[-2]).collect()
    stored = set(spark_rows(earlier.unionByName(late_events.read_history(spark, target))))
    versions = late_events.bitemporal_history(
        spark.createDataFrame(list(full[None]), late_events.SNAPSHOT_SCHEMA), late_events.read_changes(spark, changes))
    return report, again, stored, versions, full, late


def paid(rows):
    latest = {}
    for r in rows:
        if r[0] not in latest or latest[r[0]][1] < r[1]:
            latest[r[0]] = r
    return defaultdict(int, {p: r[9] or 0 for p, r in latest.items() if r[5] is not None and r[7]})


def test_report_matches_full_rebuilds(merged):
    report, _, stored, _, full, late = merged
    days = list(full)
    assert [r["backfill_date"] for r in report] == days[1:]
    for old, row in zip(days, report):
        before, after = ({r[:2]: r for r in full[d]} for d in (old, row["backfill_date"]))
        added = after.keys() - before.keys()
        changed = {k for k in after.keys() & before.keys() if after[k] != before[k]}
        was, now = paid(full[old]), paid(full[row["backfill_date"]])
        assert (row["rows_added"], row["rows_changed"]) == (len(added), len(changed))
        assert row["first_date"] == min((k[1] for k in added | changed), default=None)
        assert (row["paid_gmv_before"], row["paid_gmv_after"]) == (sum(was.values()), sum(now.values()))
        assert row["paid_gmv_moved"] == sum(abs(now[p] - was[p]) for p in was.keys() | now.keys())
    assert sum(r["late_rows"] for r in report) == sum(rows.count() for rows in late)
    assert stored == full[days[-1]]


def test_a_second_merge_of_a_delivery_changes_nothing(merged):
    report, again, *_ = merged
    assert [(r["rows_added"], r["rows_changed"], r["first_date"], r["paid_gmv_moved"]) for r in again] == [(0, 0, None, 0)]
    assert again[0]["paid_gmv_before"] == again[0]["paid_gmv_after"] == report[-1]["paid_gmv_after"]


def test_versions_give_every_history_as_it_was_known(merged):
    *_, versions, full, _ = merged
    rows = [r.asDict() for r in versions.collect()]
    columns = late_events.SNAPSHOT_COLUMNS
    for known, want in full.items():
        got = {tuple(r[c] for c in columns) for r in rows
               if (r["known_from"] is None or known and r["known_from"] <= known)
               and (r["known_to"] is None or not known or r["known_to"] > known)}
        assert got == want
    day, known = dt.date(2023, 5, 15), list(full)[2]
    state = {r[0]: r for r in spark_rows(late_events.state_known_on(versions, day, known))}
    latest = {}
    for r in sorted(full[known], key=lambda r: r[1]):
        if r[1] <= day:
            latest[r[0]] = r
    assert state == latest


def test_merged_versions_equal_a_rebuild(spark, odd):
    tables = odd
    names = ("purchase_feed", "extra_info_feed")
    known = [read_table(spark, tables, n).unionByName(read_table(spark, tables, f"late_{n}").drop("arrived_on")) for n in names]
    want = normalize(spark_rows(scd2_history(*known)))
    assert normalize(spark_rows(version_store.run_merge_late_events_into_versions(spark, tables))) == want


def test_a_merge_rewrites_only_the_parts_it_must(spark, sf0001, tmp_path):
    table = str(tmp_path / "versions")
    feeds = [read_table(spark, sf0001, n) for n in ("purchase_feed", "extra_info_feed")]
    version_store.write_versions(scd2_history(*feeds), table)
    before = {str(p): p.stat().st_mtime_ns for p in (tmp_path / "versions").glob("part=*/*.parquet")}
    rows = normalize(spark_rows(version_store.read_versions(spark, table)))
    one = feeds[0].select("purchase_id").dropna().limit(1)
    assert len(version_store.merge_events(spark, table, *feeds, one)) == 1
    after = {str(p): p.stat().st_mtime_ns for p in (tmp_path / "versions").glob("part=*/*.parquet")}
    assert len(before.items() - after.items()) == 1
    assert normalize(spark_rows(version_store.read_versions(spark, table))) == rows
    assert version_store.merge_events(spark, table, *feeds, one.limit(0)) == []


def test_all_deliveries_rewrite_the_history_once(spark, sf0001, tmp_path, monkeypatch):
    written = []
    monkeypatch.setattr(late_events, "write_history", lambda rows, *args, **named: written.append(rows.count()))
    feeds, late = ([read_table(spark, sf0001, prefix + n) for n in FEEDS] for prefix in ("", "late_"))
    earlier = read_table(spark, sf0001, "consolidated_purchase_daily")
    report = late_events.merge_deliveries(spark, feeds, late, earlier, str(tmp_path / "none"), str(tmp_path / "changes"))
    assert report.count() > 1 and len(written) == 1 and written[0] > 0


def test_each_date_of_the_merged_history_is_written_once(spark, sf0001, monkeypatch):
    dates, tables = [], []

    def write(rows, table, *args, **named):
        dates.extend(r[0] for r in rows.select("snapshot_date").distinct().collect())
        tables.append(table)
        return write_history(rows, table, *args, **named)

    monkeypatch.setattr(late_events, "write_history", write)
    _, earlier, rebuilt, changes = late_events._merge_tables(spark, sf0001)
    assert len(dates) == len(set(dates)) > 0
    merged = late_events.read_history(spark, tables[0])
    newest = {r[:2]: r for r in spark_rows(rebuilt)}
    for r in sorted(late_events.read_changes(spark, changes).collect(), key=lambda r: r["known_from"]):
        newest[r[:2]] = r[:-1]
    assert normalize(spark_rows(merged)) == normalize(newest.values())


@pytest.mark.parametrize("late_rows", [0, 1])
def test_a_given_history_is_merged_into_a_new_table(spark, sf0001, tmp_path, late_rows):
    """Dates that no delivery changes are in the new table as well."""
    feeds = [read_table(spark, sf0001, n) for n in FEEDS]
    late = [read_table(spark, sf0001, f"late_{n}").limit(late_rows if n == FEEDS[0] else 0) for n in FEEDS]
    earlier = read_table(spark, sf0001, "consolidated_purchase_daily").filter(F.col("snapshot_date") < F.lit(C.FIRST_DAY))
    rebuilt = C.run_backfill_purchase_history(spark, sf0001)
    write_history(rebuilt, str(tmp_path / "in_place"))
    late_events.merge_deliveries(spark, feeds, late, earlier, str(tmp_path / "in_place"), str(tmp_path / "a"))
    late_events.merge_deliveries(spark, feeds, late, earlier, str(tmp_path / "new"), str(tmp_path / "b"), history=rebuilt)
    got, want = (normalize(spark_rows(late_events.read_history(spark, str(tmp_path / n)))) for n in ("new", "in_place"))
    assert got == want


def test_versions_of_history_rows_are_dealt_out_once(spark, sf0001):
    first = read_table(spark, sf0001, "consolidated_purchase_daily")
    versions = late_events.bitemporal_history(first, first.withColumn("known_from", F.lit(dt.date(2023, 7, 3))))
    assert versions._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


def test_deliveries_are_merged_from_the_late_purchases_alone(spark, sf0001, monkeypatch):
    names = ("purchase_feed", "extra_info_feed")
    late = {r[0] for n in names for r in read_table(spark, sf0001, f"late_{n}").select("purchase_id").collect()}
    read = []
    monkeypatch.setattr(version_store, "merge_events", lambda spark, table, purchases, extra, changed: read.append(
        {r[0] for rows in (purchases, extra) for r in rows.select("purchase_id").collect()}))
    version_store.run_merge_late_events_into_versions(spark, sf0001)
    assert len(read) > 1 and all(purchases <= late for purchases in read)

"""Versioned history against a plain-Python replay, and the storage jobs' round trips."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
import re

import pytest

from purchase_analytics.plans import history as H
from purchase_analytics.plans import storage as S
from tests.oracle import assert_same, duck_rows, normalize, spark_rows

PAID = {"PAID", "PAGO", "APPROVED", "APROVADO", "SETTLED", "LIQUIDADO"}
MONEY = re.compile(r"^[+-]?[0-9]+(\.[0-9]+)?$")
FIELDS = ["buyer_id", "producer_id", "order_date", "release_date", "status", "gmv", "subsidiary"]


def _money(raw):
    if raw is None or not MONEY.match(raw.strip(" ")):
        return None
    return decimal.Decimal(raw.strip(" ")).quantize(decimal.Decimal("0.01"),
                                                    rounding=decimal.ROUND_HALF_UP)


def replay_versions(tables: str) -> list[tuple]:
    """Plain-Python replay of the event feeds into versions."""
    purchases = duck_rows(tables, """
        SELECT DISTINCT purchase_id, event_ts, event_id, buyer_id, producer_id, order_date,
               release_date, status, purchase_value FROM purchase_feed
        WHERE purchase_id IS NOT NULL AND event_ts IS NOT NULL""")
    extra = duck_rows(tables, """
        SELECT DISTINCT purchase_id, ingestion_ts, event_id, subsidiaria FROM extra_info_feed
        WHERE purchase_id IS NOT NULL AND ingestion_ts IS NOT NULL""")
    return replay_events(purchases, extra)


def replay_events(purchases, extra) -> list[tuple]:
    """Versions from distinct purchase and extra-info events, one purchase at a time."""
    events = {}
    for pid, ts, eid, buyer, producer, od, rd, status, value in purchases:
        events.setdefault(pid, []).append(
            (ts, eid, 0, {"buyer_id": buyer, "producer_id": producer, "order_date": od,
                          "release_date": rd, "status": status, "gmv": _money(value),
                          "subsidiary": None}))
    for pid, ts, eid, sub in extra:
        events.setdefault(pid, []).append((ts, eid, 1, {**{f: None for f in FIELDS},
                                                         "subsidiary": sub}))

    def sort_key(e):
        ts, eid, src, vals = e
        return (ts, eid, src, tuple((vals[f] is not None, vals[f] or 0) if f in ("gmv",)
                                    else (vals[f] is not None, str(vals[f] or "")) for f in FIELDS))

    out = []
    for pid, evs in events.items():
        state = {f: None for f in FIELDS}
        versions = []
        for k, (ts, _, _, vals) in enumerate(sorted(evs, key=sort_key)):
            new = {f: vals[f] if vals[f] is not None else state[f] for f in FIELDS}
            if k == 0 or new != state:
                if versions and versions[-1][0] == ts:
                    versions.pop()
                versions.append((ts, dict(new)))
            state = new
        for j, (ts, st) in enumerate(versions):
            nxt = versions[j + 1][0] if j + 1 < len(versions) else None
            paid = None if st["status"] is None else st["status"].upper() in PAID
            out.append((pid, ts, nxt, nxt is None, st["buyer_id"], st["producer_id"],
                        st["order_date"], st["release_date"], st["status"], paid,
                        st["subsidiary"], st["gmv"]))
    return out


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_scd2_matches_replay(spark, request, folder):
    tables = request.getfixturevalue(folder)
    got = normalize(spark_rows(H.run_scd2_purchase_history(spark, tables)))
    want = normalize(replay_versions(tables))
    assert len(got) == len(want)
    assert got == want


@pytest.mark.parametrize("events_per_task", [H.EVENTS_PER_TASK, 5, 0], ids=["none crowded", "some", "all"])
def test_scd2_carries_state_across_days(spark, tmp_path, monkeypatch, events_per_task):
    """One purchase spread over several days: carried fields, a day without a
    change, events at one instant, resends, an invalid value and NULL keys."""
    monkeypatch.setattr(H, "EVENTS_PER_TASK", events_per_task)
    from purchase_analytics.sources.schemas import EXTRA_FEED_SCHEMA, PURCHASE_FEED_SCHEMA

    def ts(day, h, m=0, s=0, us=0):
        return dt.datetime(2024, 3, day, h, m, s, us)
    d = dt.date
    # Made-up feed rows built for this test.
    purchases = [
        (1, "P1", d(2024, 3, 1), ts(1, 10), "B1", "X", d(2024, 3, 1), None, "PENDING", "10.00"),
        (2, "P1", d(2024, 3, 1), ts(1, 10), None, None, None, None, "PAID", None),
        (3, "P1", d(2024, 3, 2), ts(2, 9), None, None, None, None, "PAID", None),
        (4, "P1", d(2024, 3, 3), ts(3, 8), None, None, None, None, "REFUNDED", "abc"),
        (4, "P1", d(2024, 3, 4), ts(3, 8), None, None, None, None, "REFUNDED", "abc"),
        (5, "P1", d(2024, 3, 5), ts(5, 1), None, None, None, d(2024, 3, 5), None, " 7.5 "),
        (6, "P2", d(2024, 3, 2), ts(2, 23, 59, 59, 999999), "B2", "Y", None, None, "PAID", "1"),
        (7, "P2", d(2024, 3, 3), ts(3, 0), "B2", "Y", None, None, "PAID", "1"),
        (8, "P2", d(2024, 3, 4), ts(4, 0), "B3", None, None, None, None, None),
        (9, None, d(2024, 3, 1), ts(1, 1), "B9", "Z", None, None, "PAID", "3"),
        (10, "P4", d(2024, 3, 1), None, "B9", "Z", None, None, "PAID", "3"),
    ]
    extra = [
        (20, "P1", d(2024, 3, 1), ts(1, 12), "S1"),
        (21, "P1", d(2024, 3, 2), ts(2, 10), "S1"),
        (22, "P1", d(2024, 3, 3), ts(3, 8), "S2"),
        (23, "P2", d(2024, 3, 3), ts(3, 0), None),
        (24, "P3", d(2024, 3, 6), ts(6, 6), "S3"),
        (24, "P3", d(2024, 3, 7), ts(6, 6), "S3"),
    ]
    folder = str(tmp_path)
    spark.createDataFrame(purchases, PURCHASE_FEED_SCHEMA).write.parquet(
        os.path.join(folder, "purchase_feed.parquet"))
    spark.createDataFrame(extra, EXTRA_FEED_SCHEMA).write.parquet(
        os.path.join(folder, "extra_info_feed.parquet"))
    got = normalize(spark_rows(H.run_scd2_purchase_history(spark, folder)))
    want = normalize(replay_events(
        sorted({(r[1], r[3], r[0], *r[4:]) for r in purchases if r[1] and r[3]}),
        sorted({(r[1], r[3], r[0], r[4]) for r in extra if r[1] and r[3]})))
    assert got == want
    p1 = [r for r in want if r[0] == "P1"]
    assert len(p1) == 4


def test_events_of_a_purchase_are_dealt_out_once(spark, sf0001):
    from purchase_analytics.sources.tables import read_table
    versions = H.scd2_history(*[read_table(spark, sf0001, n) for n in ("purchase_feed", "extra_info_feed")])
    assert versions._jdf.queryExecution().executedPlan().toString().count("hashpartitioning(purchase_id") == 1


STORAGE = [
    (S.run_read_snapshot_partition, S.READ_SNAPSHOT_PARTITION_SQL),
    (S.run_compact_snapshot_files, S.COMPACT_SNAPSHOT_FILES_SQL),
    (S.run_snapshot_csv_round_trip, S.SNAPSHOT_CSV_ROUND_TRIP_SQL),
    (S.run_register_fact_table, S.REGISTER_FACT_TABLE_SQL),
]


@pytest.mark.parametrize("job,sql", STORAGE, ids=[c[0].__name__ for c in STORAGE])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_storage_matches_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same(job(spark, tables), tables, sql)


def test_compaction_writes_one_file_per_date(spark, sf001, tmp_path):
    from purchase_analytics.sources.tables import read_table
    target = str(tmp_path / "history")
    S.compact_history(read_table(spark, sf001, "consolidated_purchase_daily"), target)
    dirs = glob.glob(os.path.join(target, "snapshot_date=*"))
    assert len(dirs) == 90
    for d in dirs:
        assert len(glob.glob(os.path.join(d, "*.parquet"))) == 1


def test_csv_dialect(spark, tmp_path):
    from purchase_analytics.sources.schemas import SNAPSHOT_SCHEMA
    from purchase_analytics.sources.snapshot_csv import read_csv, write_csv
    row = ("55", dt.date(2023, 1, 20), "B001", None, dt.date(2023, 1, 20), None, " PAID", True,
           "NATIONAL", decimal.Decimal("100.00"), dt.datetime(2023, 1, 20, 10, 5), None, None)
    df = spark.createDataFrame([row], SNAPSHOT_SCHEMA).coalesce(1)
    path = str(tmp_path / "csv")
    write_csv(df, path)
    (part,) = glob.glob(os.path.join(path, "part-*"))
    raw = open(part, "rb").read()
    assert raw.startswith("﻿purchase_id;snapshot_date;".encode())
    assert b'55;20/01/2023;B001;;20/01/2023;;" PAID";true;NATIONAL;100.00;2023-01-20T10:05:00Z;;\n' in raw
    assert spark_rows(read_csv(spark, path)) == [row]


def test_csv_keeps_any_text(spark, tmp_path):
    from purchase_analytics.sources.schemas import SNAPSHOT_SCHEMA
    from purchase_analytics.sources.snapshot_csv import read_csv, write_csv
    # Made-up statuses with every character that the dialect uses itself.
    texts = ["a\nb", "\n", "a\n\n\nb", "\r\nx\r", "c\rd", 'say "x";', '"', '""', "", " ", "\ta ", "a\\", '\\"', "#x", None, "é;\n\"\n"]
    rows = [(str(i), dt.date(2023, 1, 20), "#" if i % 2 else None, None, None, None, t, None, t, None, None, None, None)
            for i, t in enumerate(texts)]
    path = str(tmp_path / "csv")
    write_csv(spark.createDataFrame(rows, SNAPSHOT_SCHEMA).repartition(3), path)
    assert sorted(spark_rows(read_csv(spark, path)), key=lambda r: int(r[0])) == rows

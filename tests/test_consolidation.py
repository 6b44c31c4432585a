"""Daily consolidation: single days against plain SQL, ranges against a day-by-day
brute force, and the hand-made scenarios of the documented behaviour."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from purchase_analytics.plans import consolidation as C
from purchase_analytics.sources.schemas import SNAPSHOT_COLUMNS, SNAPSHOT_SCHEMA
from purchase_analytics.sources.tables import read_history, read_table
from tests.oracle import TABLES, assert_same, normalize, spark_rows

SINGLE_DAY = [
    (C.run_consolidate_purchase_day, C.CONSOLIDATE_PURCHASE_DAY_SQL),
    (C.run_consolidate_purchase_day_full, C.CONSOLIDATE_PURCHASE_DAY_FULL_SQL),
    (C.run_consolidate_purchase_day_adjacent, C.CONSOLIDATE_PURCHASE_DAY_ADJACENT_SQL),
    (C.run_consolidate_purchase_day_from_state, C.CONSOLIDATE_PURCHASE_DAY_SQL),
    (C.run_bootstrap_first_day, C.BOOTSTRAP_FIRST_DAY_SQL),
]


@pytest.mark.parametrize("job,sql", SINGLE_DAY, ids=[c[0].__name__ for c in SINGLE_DAY])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_single_day_matches_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same(job(spark, tables), tables, sql)


def day_by_day(tables: str, mode: str, start: dt.date, end: dt.date) -> list[tuple]:
    """Run the one-day SQL for every day in order, each day reading the days before it."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables}/{name}.parquet')")
    con.execute("CREATE TABLE hist AS SELECT * FROM consolidated_purchase_daily")
    day = start
    while day <= end:
        con.execute(f"INSERT INTO hist {C.consolidate_day_sql(day.isoformat(), mode, 'hist')}")
        day += dt.timedelta(days=1)
    cols = ", ".join(SNAPSHOT_COLUMNS)
    return con.execute(f"SELECT {cols} FROM hist WHERE snapshot_date >= DATE '{start}'").fetchall()


@pytest.mark.parametrize("folder,mode", [("sf0001", "changes"), ("odd", "changes"),
                                         ("sf0001", "full")])
def test_range_equals_day_after_day(spark, request, folder, mode):
    tables = request.getfixturevalue(folder)
    job = C.run_backfill_purchase_history if mode == "changes" else C.run_build_full_history
    got = normalize(spark_rows(job(spark, tables)))
    want = normalize(day_by_day(tables, mode, C.FIRST_DAY, C.LAST_DAY))
    assert len(got) == len(want)
    assert got == want


def test_forward_fill_share_consistent(spark, sf0001):
    share = {r.snapshot_date: r for r in C.run_forward_fill_share_by_day(spark, sf0001).collect()}
    rows = {r.snapshot_date: r["count"] for r in
            C.run_backfill_purchase_history(spark, sf0001).groupBy("snapshot_date").count().collect()}
    assert {d: r.rows for d, r in share.items()} == rows
    for r in share.values():
        assert 0 <= r.carried_values <= r.filled_values <= 8 * r.rows


# Hand-made scenarios ------------------------------------------------------------

P_DDL = ("event_id long, purchase_id string, transaction_date date, event_ts timestamp, "
         "buyer_id string, producer_id string, order_date date, release_date date, status string, "
         "purchase_value string")
I_DDL = "event_id long, purchase_id string, transaction_date date, event_ts timestamp"
E_DDL = "event_id long, purchase_id string, transaction_date date, event_ts timestamp, subsidiary string"


def _d(s):
    return dt.date.fromisoformat(f"2023-{s}")


def _t(s):
    return dt.datetime.fromisoformat(f"2023-{s}")


def golden(spark):
    """Three made-up purchases whose events reproduce the documented example rows."""
    purchases = spark.createDataFrame([
        (1, "55", _d("01-20"), _t("01-20 10:05"), "B001", "P010", _d("01-20"), _d("01-20"), "PAID", "100.00"),
        (2, "55", _d("02-05"), _t("02-05 09:15"), "B002", None, None, None, None, None),
        (3, "55", _d("07-15"), _t("07-15 16:30"), None, None, None, None, None, "80.00"),
        (4, "56", _d("01-20"), _t("01-20 11:20"), "B010", "P020", _d("01-20"), None, "PENDING", "150.00"),
        (5, "57", _d("01-21"), _t("01-21 14:00"), "B050", "P030", _d("01-21"), _d("01-22"), "APPROVED", "200.00"),
    ], P_DDL)
    items = spark.createDataFrame([
        (11, "55", _d("01-20"), _t("01-20 10:10")), (12, "56", _d("01-20"), _t("01-25 07:00")),
        (13, "56", _d("01-26"), _t("01-25 07:00")), (14, "57", _d("01-21"), _t("01-21 14:05")),
    ], I_DDL)
    extra = spark.createDataFrame([
        (21, "55", _d("01-20"), _t("01-23 08:00"), "NATIONAL"),
        (22, "56", _d("01-20"), _t("01-26 12:00"), None),
        (23, "56", _d("01-26"), _t("01-26 12:00"), "INTERNATIONAL"),
        (24, "57", _d("01-21"), _t("01-23 09:00"), "NATIONAL"),
    ], E_DDL)
    return purchases, items, extra


def test_golden_scenario_changes(spark):
    p, i, e = golden(spark)
    history = spark.createDataFrame([], SNAPSHOT_SCHEMA)
    rows = {(r.purchase_id, r.snapshot_date): r
            for r in C.consolidate(p, i, e, history, _d("01-20"), _d("07-15")).collect()}
    assert len(rows) == 6
    last = rows[("55", _d("07-15"))]
    assert (last.buyer_id, last.producer_id, last.status, last.is_paid, last.subsidiary, last.gmv) == \
        ("B002", "P010", "PAID", True, "NATIONAL", decimal.Decimal("80.00"))
    assert last.src_items_ts is None and last.src_extra_ts is None
    assert rows[("56", _d("01-26"))].subsidiary == "INTERNATIONAL"
    assert rows[("56", _d("01-26"))].src_purchase_ts is None
    assert rows[("56", _d("01-20"))].subsidiary is None
    assert rows[("57", _d("01-21"))].is_paid is True


def test_golden_scenario_full_and_adjacent(spark):
    p, i, e = golden(spark)
    history = spark.createDataFrame([], SNAPSHOT_SCHEMA)
    full = C.consolidate(p, i, e, history, _d("01-20"), _d("07-15"), "full")
    counts = {r.purchase_id: r["count"] for r in full.groupBy("purchase_id").count().collect()}
    assert counts == {"55": 177, "56": 177, "57": 176}
    paid = (full.filter((F.col("snapshot_date") == _d("07-15")) & F.col("is_paid")
                        & F.col("release_date").isNotNull())
            .agg(F.sum("gmv")).first()[0])
    assert paid == decimal.Decimal("280.00")
    adjacent = {(r.purchase_id, r.snapshot_date): r for r in
                C.consolidate(p, i, e, history, _d("01-20"), _d("07-15"), "adjacent").collect()}
    r = adjacent[("55", _d("02-05"))]
    assert (r.buyer_id, r.producer_id, r.gmv) == ("B002", None, None)
    r = adjacent[("55", _d("07-15"))]
    assert (r.buyer_id, r.gmv) == (None, decimal.Decimal("80.00"))
    assert adjacent[("56", _d("01-26"))].buyer_id is None


def _one_day(spark, purchases, items=None, extra=None, history=None, day="03-01"):
    items = items if items is not None else spark.createDataFrame([], I_DDL)
    extra = extra if extra is not None else spark.createDataFrame([], E_DDL)
    history = history if history is not None else spark.createDataFrame([], SNAPSHOT_SCHEMA)
    return {r.purchase_id: r for r in C.consolidate(purchases, items, extra, history, _d(day)).collect()}


def _prior(spark, **values):
    row = {c: None for c in SNAPSHOT_COLUMNS}
    row.update(purchase_id="1", snapshot_date=_d("02-01"), **values)
    return spark.createDataFrame([tuple(row[c] for c in SNAPSHOT_COLUMNS)], SNAPSHOT_SCHEMA)


def test_last_event_wins_whole_then_prior_fills(spark):
    purchases = spark.createDataFrame([
        (1, "1", _d("03-01"), _t("03-01 08:00"), "EARLY", None, None, None, "PAID", "1.00"),
        (2, "1", _d("03-01"), _t("03-01 09:00"), None, None, None, None, None, None),
    ], P_DDL)
    out = _one_day(spark, purchases, history=_prior(spark, buyer_id="PRIOR", is_paid=False,
                                                     status="PENDING"))
    r = out["1"]
    assert (r.buyer_id, r.status, r.is_paid, r.gmv) == ("PRIOR", "PENDING", False, None)


def test_equal_times_pick_larger_event_id_in_any_order(spark):
    rows = [(7, "1", _d("03-01"), _t("03-01 08:00"), "SEVEN", None, None, None, None, None),
            (9, "1", _d("03-01"), _t("03-01 08:00"), "NINE", None, None, None, None, None),
            (8, "1", _d("03-01"), None, "NULL-TIME", None, None, None, None, None)]
    for order in (rows, rows[::-1]):
        assert _one_day(spark, spark.createDataFrame(order, P_DDL))["1"].buyer_id == "NINE"


@pytest.mark.parametrize("status,expected", [("pago", True), ("PENDING", False), (" PAID", False),
                                             (None, True)])
def test_status_to_paid_flag(spark, status, expected):
    purchases = spark.createDataFrame(
        [(1, "1", _d("03-01"), _t("03-01 08:00"), None, None, None, None, status, None)], P_DDL)
    assert _one_day(spark, purchases, history=_prior(spark, is_paid=True))["1"].is_paid is expected


@pytest.mark.parametrize("raw,expected", [("1.005", "1.01"), (" 97.00 ", "97.00"), ("97,00", "5.00"),
                                          ("x", "5.00"), ("", "5.00"), ("N/A", "5.00")])
def test_money_parsing_falls_back_to_prior(spark, raw, expected):
    purchases = spark.createDataFrame(
        [(1, "1", _d("03-01"), _t("03-01 08:00"), None, None, None, None, None, raw)], P_DDL)
    prior = _prior(spark, gmv=decimal.Decimal("5.00"))
    assert _one_day(spark, purchases, history=prior)["1"].gmv == decimal.Decimal(expected)


def test_item_before_purchase_gives_key_only_row(spark):
    items = spark.createDataFrame([(1, "9", _d("03-01"), _t("03-01 07:00"))], I_DDL)
    purchases = spark.createDataFrame([], P_DDL)
    r = _one_day(spark, purchases, items=items)["9"]
    assert r.src_items_ts == _t("03-01 07:00")
    assert all(r[c] is None for c in ("buyer_id", "status", "is_paid", "gmv", "src_purchase_ts"))


def test_feed_without_time_column_uses_end_of_landing_day(spark):
    purchases = spark.createDataFrame(
        [(1, "1", _d("03-01"), "B", None, None, None, None, None)],
        "event_id long, purchase_id string, transaction_date date, buyer_id string, "
        "producer_id string, order_date date, release_date date, status string, purchase_value string")
    r = _one_day(spark, purchases)["1"]
    assert r.src_purchase_ts == _t("03-01 23:59:59")


def test_subsidiary_spellings(spark):
    purchases = spark.createDataFrame([], P_DDL)
    extra = spark.createDataFrame([(1, "1", _d("03-01"), _t("03-01 07:00"), "NATIONAL")],
                                  "event_id long, purchase_id string, transaction_date date, "
                                  "ingestion_ts timestamp, subsidiaria string")
    assert _one_day(spark, purchases, extra=extra)["1"].subsidiary == "NATIONAL"
    bare = spark.createDataFrame([(1, "1", _d("03-01"), _t("03-01 07:00"))],
                                 "event_id long, purchase_id string, transaction_date date, "
                                 "ingestion_ts timestamp")
    assert _one_day(spark, purchases, extra=bare)["1"].subsidiary is None


def test_rerun_is_idempotent_and_empty_rerun_clears_the_day(spark, sf0001):
    work = tempfile.mkdtemp(prefix="pa-rerun-")
    target = os.path.join(work, "history")
    hist = read_table(spark, sf0001, "consolidated_purchase_daily")
    hist.write.partitionBy("snapshot_date").parquet(target)
    feeds = [f"{sf0001}/{n}.parquet" for n in ("purchase_feed", "item_feed", "extra_info_feed")]
    before = normalize(spark_rows(read_history(spark, target)))
    C.consolidate_day(spark, *feeds, target, target, C.FIRST_DAY)
    once = normalize(spark_rows(read_history(spark, target)))
    C.consolidate_day(spark, *feeds, target, target, C.FIRST_DAY)
    twice = normalize(spark_rows(read_history(spark, target)))
    assert once == twice
    assert len(once) > len(before)
    assert [r for r in once if r[1] != C.FIRST_DAY] == before
    empty_feeds = []
    for name, path in zip(("purchase_feed", "item_feed", "extra_info_feed"), feeds):
        out = os.path.join(work, name)
        read_table(spark, sf0001, name).filter(F.lit(False)).write.parquet(out)
        empty_feeds.append(out)
    C.consolidate_day(spark, *empty_feeds, target, target, C.FIRST_DAY)
    cleared = read_history(spark, target)
    assert cleared.filter(F.col("snapshot_date") == C.FIRST_DAY).count() == 0
    assert normalize(spark_rows(cleared)) == before


def test_unreadable_history_is_an_error(spark, sf0001):
    work = tempfile.mkdtemp(prefix="pa-corrupt-")
    broken = os.path.join(work, "history")
    os.makedirs(os.path.join(broken, "snapshot_date=2023-03-01"))
    # A deliberately corrupt data file, made up for the test.
    with open(os.path.join(broken, "snapshot_date=2023-03-01", "part-0.parquet"), "wb") as fh:
        fh.write(b"made up for the test: not a parquet file")
    feeds = [f"{sf0001}/{n}.parquet" for n in ("purchase_feed", "item_feed", "extra_info_feed")]
    with pytest.raises(Exception):
        C.consolidate_day(spark, *feeds, broken, os.path.join(work, "out"), C.FIRST_DAY)


# The six history rows the golden scenario must produce in ``changes`` mode, in the
# semicolon CSV dialect of the history export.
GOLDEN_CSV = """\
55;20/01/2023;B001;P010;20/01/2023;20/01/2023;PAID;true;NATIONAL;100.00;2023-01-20T10:05:00Z;2023-01-20T10:10:00Z;2023-01-23T08:00:00Z
55;05/02/2023;B002;P010;20/01/2023;20/01/2023;PAID;true;NATIONAL;100.00;2023-02-05T09:15:00Z;;
55;15/07/2023;B002;P010;20/01/2023;20/01/2023;PAID;true;NATIONAL;80.00;2023-07-15T16:30:00Z;;
56;20/01/2023;B010;P020;20/01/2023;;PENDING;false;;150.00;2023-01-20T11:20:00Z;2023-01-25T07:00:00Z;2023-01-26T12:00:00Z
56;26/01/2023;B010;P020;20/01/2023;;PENDING;false;INTERNATIONAL;150.00;;2023-01-25T07:00:00Z;2023-01-26T12:00:00Z
57;21/01/2023;B050;P030;21/01/2023;22/01/2023;APPROVED;true;NATIONAL;200.00;2023-01-21T14:00:00Z;2023-01-21T14:05:00Z;2023-01-23T09:00:00Z
"""


def test_golden_scenario_exports_the_example_rows(spark, tmp_path):
    import glob

    from purchase_analytics.sources.snapshot_csv import write_csv
    p, i, e = golden(spark)
    history = spark.createDataFrame([], SNAPSHOT_SCHEMA)
    rows = C.consolidate(p, i, e, history, _d("01-20"), _d("07-15"))
    path = str(tmp_path / "csv")
    write_csv(rows, path)
    lines = []
    for part in glob.glob(os.path.join(path, "part-*")):
        body = open(part, encoding="utf-8-sig").read().splitlines()
        assert body[0] == ";".join(SNAPSHOT_COLUMNS)
        lines += body[1:]
    assert sorted(lines) == sorted(GOLDEN_CSV.splitlines())


def test_forward_fill_share_matches_day_values(spark, sf0001):
    """Carried values recounted from the rebuilt rows and each day's own last events."""
    got = normalize(spark_rows(C.run_forward_fill_share_by_day(spark, sf0001)))
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{sf0001}/{name}.parquet')")
    rebuilt = day_by_day(sf0001, "changes", C.FIRST_DAY, C.LAST_DAY)
    con.execute("CREATE TABLE rebuilt (" + ", ".join(
        f"{f.name} {'VARCHAR' if f.dataType.simpleString() == 'string' else f.dataType.simpleString().upper()}"
        for f in SNAPSHOT_SCHEMA.fields) + ")")
    con.executemany("INSERT INTO rebuilt VALUES (" + ", ".join("?" * 13) + ")", rebuilt)
    fields = ["buyer_id", "producer_id", "order_date", "release_date", "status", "is_paid",
              "subsidiary", "gmv"]
    raw = {"buyer_id": "p.buyer_id", "producer_id": "p.producer_id", "order_date": "p.order_date",
           "release_date": "p.release_date", "status": "p.status",
           "is_paid": "upper(p.status) IN ('PAID','PAGO','APPROVED','APROVADO','SETTLED','LIQUIDADO')",
           "subsidiary": "e.subsidiaria",
           "gmv": "CASE WHEN regexp_full_match(trim(p.purchase_value), '[+-]?[0-9]+([.][0-9]+)?') "
                  "THEN TRY_CAST(trim(p.purchase_value) AS DECIMAL(18,2)) END"}
    filled = " + ".join(f"(r.{f} IS NOT NULL)::INT" for f in fields)
    carried = " + ".join(f"(r.{f} IS NOT NULL AND ({raw[f]}) IS NULL)::INT" for f in fields)
    want = con.execute(f"""
        WITH p AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY purchase_id, transaction_date
                     ORDER BY event_ts DESC NULLS LAST, event_id DESC, buyer_id DESC NULLS LAST,
                              producer_id DESC NULLS LAST, order_date DESC NULLS LAST,
                              release_date DESC NULLS LAST, status DESC NULLS LAST,
                              purchase_value DESC NULLS LAST) AS rn
                   FROM purchase_feed WHERE purchase_id IS NOT NULL) WHERE rn = 1),
             e AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY purchase_id, transaction_date
                     ORDER BY ingestion_ts DESC NULLS LAST, event_id DESC, subsidiaria DESC NULLS LAST) AS rn
                   FROM extra_info_feed WHERE purchase_id IS NOT NULL) WHERE rn = 1)
        SELECT r.snapshot_date, COUNT(*), SUM({filled}), SUM({carried}),
               CASE WHEN SUM({filled}) > 0 THEN SUM({carried}) / SUM({filled}) END
        FROM rebuilt r
        LEFT JOIN p ON p.purchase_id = r.purchase_id AND p.transaction_date = r.snapshot_date
        LEFT JOIN e ON e.purchase_id = r.purchase_id AND e.transaction_date = r.snapshot_date
        GROUP BY r.snapshot_date""").fetchall()
    assert got == normalize(want)


def test_full_partitions_are_written_by_neighbouring_purchases(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(C, "DAYS_PER_TASK", 3)
    monkeypatch.setattr(C, "ROWS_PER_TASK", 60)
    start, end = dt.date(2023, 3, 1), dt.date(2023, 3, 8)
    names = [f"p{k:03}" for k in range(40)]
    versions = [(p, start + dt.timedelta(days=d), f"b{d}") for k, p in enumerate(names) for d in (-5, k % 8) if d >= 0 or k % 2]
    rows = spark.createDataFrame(versions, "purchase_id string, snapshot_date date, buyer_id string").select(
        *[F.col(f.name) if f.name in ("purchase_id", "snapshot_date", "buyer_id") else F.lit(None).cast(f.dataType).alias(f.name)
          for f in C.SNAPSHOT_SCHEMA])
    table = str(tmp_path / "full")
    C.write_history(C.expand_full(rows, start, end), table, balance=False)
    days = [start + dt.timedelta(days=d) for d in range(8)]
    want = {(p, day, max((d, b) for q, d, b in versions if q == p and d <= day)[1])
            for p in names for day in days if any(q == p and d <= day for q, d, _ in versions)}
    stored = C.read_history(spark, table)
    found = [tuple(r) for r in stored.select("purchase_id", "snapshot_date", "buyer_id").collect()]
    assert len(found) == len(want) and set(found) == want
    files = stored.groupBy("snapshot_date", F.input_file_name().alias("file")).agg(
        F.min("purchase_id").alias("low"), F.max("purchase_id").alias("high")).orderBy("snapshot_date", "low").collect()
    assert len(files) > len(days)
    assert all(a["high"] < b["low"] for a, b in zip(files, files[1:]) if a["snapshot_date"] == b["snapshot_date"])


def test_events_are_dealt_out_once_for_the_last_event_and_the_fill(spark, sf0001):
    feeds = [read_table(spark, sf0001, n) for n in ("purchase_feed", "item_feed", "extra_info_feed")]
    events = C.day_events(C.tag_feeds(*feeds, C.FIRST_DAY, C.LAST_DAY))
    no_history = F.broadcast(read_history(spark, None))
    filled = C.carry_forward(events, no_history, "changes").filter(~F.col("_seed"))
    assert filled._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert filled.count() == events.count() > 0

"""Feeds under other column names, and days that come out empty, through the daily job."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from purchase_analytics.plans import consolidation as C
from purchase_analytics.sources.history_store import partition_dates
from purchase_analytics.sources.tables import read_history, read_path, read_table
from tests.oracle import normalize, spark_rows

FEEDS = ("purchase_feed", "item_feed", "extra_info_feed")
DAY = C.FIRST_DAY


def test_other_column_names_give_the_same_history(spark, sf0001, tmp_path):
    feeds = [f"{sf0001}/{n}.parquet" for n in FEEDS]
    C.consolidate_day(spark, *feeds, None, str(tmp_path / "plain"), DAY)
    renamed = str(tmp_path / "extra")
    (read_table(spark, sf0001, "extra_info_feed").withColumnRenamed("subsidiaria", "subsidiary")
     .withColumnRenamed("ingestion_ts", "event_ts").write.parquet(renamed))
    C.consolidate_day(spark, *feeds[:2], renamed, None, str(tmp_path / "other"), DAY)
    plain, other = (read_history(spark, str(tmp_path / n)) for n in ("plain", "other"))
    assert plain.filter("subsidiary is not null").count() > 0
    assert normalize(spark_rows(other)) == normalize(spark_rows(plain))


@pytest.mark.parametrize("missing", ["status", "purchase_id", "transaction_date"])
def test_a_missing_column_raises(spark, sf0001, tmp_path, missing):
    feeds = [f"{sf0001}/{n}.parquet" for n in FEEDS]
    short = str(tmp_path / "purchases")
    read_table(spark, sf0001, "purchase_feed").write.parquet(short)
    read_table(spark, sf0001, "purchase_feed").drop(missing).write.mode("append").parquet(short)
    with pytest.raises(ValueError, match=missing):
        C.consolidate_day(spark, short, *feeds[1:], None, str(tmp_path / "history"), DAY)


def test_a_feed_without_subsidiary_has_none(spark, sf0001, tmp_path):
    feeds = [f"{sf0001}/{n}.parquet" for n in FEEDS]
    short, target = str(tmp_path / "extra"), str(tmp_path / "history")
    read_table(spark, sf0001, "extra_info_feed").drop("subsidiaria").write.parquet(short)
    C.consolidate_day(spark, *feeds[:2], short, None, target, DAY)
    rows = read_history(spark, target)
    assert rows.filter("src_extra_ts is not null").count() > 0 and rows.filter("subsidiary is not null").count() == 0


EVENTS = "event_id bigint, purchase_id string, transaction_date date, {time} timestamp, {subsidiary} string"


@pytest.mark.parametrize("order", [0, 1])
def test_files_of_one_folder_may_name_columns_differently(spark, tmp_path, order):
    path, at = str(tmp_path / "feed"), dt.datetime(2023, 4, 1, 12)
    # Whichever file comes first, neither loses its times.
    kinds = [("ingestion_ts", "subsidiaria"), ("transaction_ts", "subsidiary")]
    for i in (order, 1 - order):
        rows = [(i, f"p{i}", DAY, at + dt.timedelta(hours=i), f"S{i}")]
        spark.createDataFrame(rows, EVENTS.format(time=kinds[i][0], subsidiary=kinds[i][1])) \
            .coalesce(1).write.mode("append").parquet(path)
    spark.createDataFrame([(2, "p2", DAY)], "event_id bigint, purchase_id string, transaction_date date") \
        .write.mode("append").parquet(path)
    got = {r["purchase_id"]: (r["ingestion_ts"], r["subsidiaria"]) for r in read_path(spark, path, "extra_info_feed").collect()}
    assert got == {"p0": (at, "S0"), "p1": (at + dt.timedelta(hours=1), "S1"), "p2": (dt.datetime(2023, 4, 1, 23, 59, 59), None)}


def test_the_first_known_name_counts_even_where_it_is_null(spark, tmp_path):
    path, at = str(tmp_path / "feed"), dt.datetime(2023, 4, 1, 12)
    both = EVENTS.format(time="ingestion_ts", subsidiary="subsidiaria") + ", event_ts timestamp, subsidiary string"
    spark.createDataFrame([(1, "p", DAY, at, "old", None, None)], both).write.parquet(path)
    row = read_path(spark, path, "extra_info_feed").first()
    assert (row["ingestion_ts"], row["subsidiaria"]) == (None, None)


def test_files_in_folders_by_day_keep_the_day(spark, sf0001, tmp_path):
    path = str(tmp_path / "feed")
    feed = read_table(spark, sf0001, "extra_info_feed")
    early = F.col("transaction_date") < F.lit(dt.date(2023, 5, 1))
    feed.filter(early).write.partitionBy("transaction_date").parquet(path)
    feed.filter(~early).withColumnRenamed("ingestion_ts", "event_ts").write.mode("append") \
        .partitionBy("transaction_date").parquet(path)
    assert normalize(spark_rows(read_path(spark, path, "extra_info_feed"))) == normalize(spark_rows(feed))


def test_an_empty_rerun_removes_the_day(spark, sf0001, tmp_path):
    target = str(tmp_path / "history")
    feeds = [f"{sf0001}/{n}.parquet" for n in FEEDS]
    end = DAY + dt.timedelta(days=1)
    C.backfill(spark, *feeds, None, target, DAY, end)
    assert partition_dates(spark, target) == [DAY, end]
    later = []
    for name in FEEDS:
        later.append(str(tmp_path / name))
        read_table(spark, sf0001, name).filter(F.col("transaction_date") > F.lit(DAY)).write.parquet(later[-1])
    C.consolidate_day(spark, *later, None, target, DAY)
    assert partition_dates(spark, target) == [end]
    assert not os.path.exists(f"{target}/snapshot_date={DAY}")

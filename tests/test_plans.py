"""Plan shape: filters reach the scans, only needed columns are read, no Python UDFs."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from purchase_analytics.plans import consolidation as C
from purchase_analytics.plans import feeds as FD
from purchase_analytics.plans import rankings as R
from purchase_analytics.plans import reports as RP
from purchase_analytics.sources.history_store import write_history
from purchase_analytics.sources.tables import read_snapshot_partition, read_table


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_ranking_scan_is_pruned_and_filtered(spark, sf001):
    text = plan(R.run_top_producers_by_revenue(spark, sf001))
    assert "GreaterThanOrEqual(order_date,2021-01-01)" in text
    assert "IsNotNull(release_date)" in text
    assert "ReadSchema: struct<producer_id:bigint,prod_item_id:bigint,order_date:date,release_date:date>" in text
    assert "TakeOrderedAndProject" in text


def test_top_n_per_group_limits_before_the_shuffle(spark, sf001):
    text = plan(R.run_top_products_per_producer(spark, sf001))
    assert text.count("WindowGroupLimit") >= 2


def test_feed_day_filter_is_pushed(spark, sf001):
    text = plan(FD.run_purchase_feed_day(spark, sf001))
    assert "EqualTo(transaction_date,2023-05-15)" in text


@pytest.mark.parametrize("job", [R.run_top_products_per_producer, FD.run_last_purchase_event_per_day,
                                 C.run_forward_fill_share_by_day, RP.run_purchase_state_changes,
                                 FD.run_normalized_purchase_events])
def test_no_python_udf(spark, sf001, job):
    text = plan(job(spark, sf001))
    assert "EvalPython" not in text and "ArrowEvalPython" not in text


def test_partition_read_prunes_to_one_date(spark, sf0001, tmp_path):
    target = str(tmp_path / "history")
    write_history(read_table(spark, sf0001, "consolidated_purchase_daily"), target)
    df = read_snapshot_partition(spark, target, "2023-03-30")
    text = plan(df)
    assert "PartitionFilters: [isnotnull(snapshot_date" in text and "2023-03-30" in text
    assert df.count() == read_table(spark, sf0001, "consolidated_purchase_daily") \
        .filter("snapshot_date = date'2023-03-30'").count()
    assert len(os.listdir(target)) > 1

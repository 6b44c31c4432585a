"""Operators against brute-force answers on small, awkward inputs."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from purchase_analytics.operators.events import drop_resent, last_row_per_key
from purchase_analytics.operators.quantiles import exact_quantiles
from purchase_analytics.operators.ranking import global_rank, top_n_per_group


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_global_rank_matches_counting(spark, seed):
    rng = random.Random(seed)
    values = [rng.choice([None, 1, 2, 2, 3, 5, 5, 5, 8, 13]) for _ in range(300)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v long")
    got = {r.id: r.rank for r in global_rank(df, "v", "rank", partitions=4).collect()}
    non_null = [v for v in values if v is not None]
    for i, v in enumerate(values):
        expected = 1 + (len(non_null) if v is None else sum(x > v for x in non_null))
        assert got[i] == expected


@pytest.mark.parametrize("seed", [1, 2])
def test_exact_quantiles_match_linear_interpolation(spark, seed):
    rng = random.Random(seed)
    values = [rng.choice([None, 0.5, 1.0, 1.0, 2.5, 10.0, 1000.0]) if rng.random() < 0.5
              else rng.uniform(-5, 50) for _ in range(501)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    row = exact_quantiles(df, "v", [0.25, 0.5, 0.75], ["q1", "q2", "q3"], partitions=5).first()
    present = np.array([v for v in values if v is not None])
    for name, p in (("q1", 0.25), ("q2", 0.5), ("q3", 0.75)):
        assert row[name] == pytest.approx(np.percentile(present, p * 100), rel=1e-12)


def test_top_n_per_group_ties_never_add_rows(spark):
    df = spark.createDataFrame([(1, 5, 1), (1, 5, 2), (1, 5, 3), (2, None, 4), (2, 1, 5)],
                               "g long, v long, id long")
    out = top_n_per_group(df, ["g"], [F.col("v").desc_nulls_last(), F.col("id").asc()], 2, "r")
    got = sorted((r.g, r.r, r.id) for r in out.collect())
    assert got == [(1, 1, 1), (1, 2, 2), (2, 1, 5), (2, 2, 4)]


def test_last_row_per_key_keeps_the_row_whole(spark):
    df = spark.createDataFrame([
        ("a", 1, None, "x"),      # NULL time never wins over a time
        ("a", 2, 10, None),       # latest time wins, its NULL included
        ("a", 3, 5, "y"),
        ("b", 4, None, "p"),
        ("b", 5, None, "q"),      # all times NULL: larger id wins
    ], "k string, id long, ts long, val string")
    got = {r.k: (r.id, r.val) for r in
           last_row_per_key(df, ["k"], F.col("ts"), F.col("id")).collect()}
    assert got == {"a": (2, None), "b": (5, "q")}


def test_drop_resent_keeps_earliest_arrival_and_null_equal(spark):
    df = spark.createDataFrame([
        (1, None, "2023-01-03"), (1, None, "2023-01-01"), (1, "x", "2023-01-02"),
    ], "id long, v string, day string")
    got = sorted((tuple(r) for r in drop_resent(df, "day").collect()), key=lambda r: r[2])
    assert got == [(1, None, "2023-01-01"), (1, "x", "2023-01-02")]

"""Source mixing against targets worked out one round at a time."""

from __future__ import annotations

import random

import pytest

from purchase_analytics.llm import source_mixing
from purchase_analytics.llm.source_mixing import mix_sources

DOCS = "doc_id bigint, source string, text string, size string"


def round_by_round(sizes, weights=(5, 2, 1), share=1.5, most=2):
    """Targets by handing out what is left over until no source has too much."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    budget, targets = share * sum(sizes.values()), {}
    while True:
        open_ = [s for s in names if s not in targets]
        level = budget / sum(weight[s] for s in open_) if open_ else 0
        over = [s for s in open_ if weight[s] * level >= most * sizes[s]]
        if not over:
            return targets | {s: weight[s] * level for s in open_}
        targets |= {s: most * sizes[s] for s in over}
        budget -= sum(most * sizes[s] for s in over)


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(5)
    sources = ["web"] * 12 + ["Books", "news", "é", "", None]
    rows = [(i, rng.choice(sources), " ".join(["w"] * rng.choice([0, 1, 5, 40, 40, 40, 900])), "clash")
            for i in range(4_000)]
    return spark.createDataFrame([*rows, (None, "web", None, ""), (7, "web", rows[7][2], ""), (7, "web", rows[7][2], "")], DOCS)


@pytest.mark.parametrize("last_range", [1_024, 8])
def test_each_source_meets_its_target(docs, monkeypatch, last_range):
    monkeypatch.setattr(source_mixing, "LAST_RANGE", last_range)
    rows = mix_sources(docs).collect()
    assert len(rows) == docs.count()
    sizes, taken = {}, {}
    for r in rows:
        sizes[r["source"]] = sizes.get(r["source"], 0) + r["size"]
        taken[r["source"]] = taken.get(r["source"], 0) + r["size"] * r["copies"]
        assert 0 <= r["copies"] <= 2
    targets = round_by_round(sizes)
    for r in rows:
        assert r["source_size"] == sizes[r["source"]]
        assert r["target"] == pytest.approx(targets[r["source"]])
    for source, target in targets.items():
        assert abs(taken[source] - target) <= (20 if last_range > 1_000 else 450)
    again = mix_sources(docs.repartition(5)).collect()
    key = lambda r: (str(r["source"]), r["doc_id"] or -1, r["size"], r["copies"])
    assert sorted(map(key, rows)) == sorted(map(key, again))


def test_larger_budgets_take_what_smaller_ones_take(docs):
    few = {r["doc_id"]: r["copies"] for r in mix_sources(docs, [1], share=0.2).collect()}
    more = {r["doc_id"]: r["copies"] for r in mix_sources(docs, [1], share=0.4).collect()}
    lost = sum(1 for d, n in few.items() if n > more[d])
    assert sum(few.values()) > 300 and lost < 12


def test_empty_and_wordless_tables(spark, docs):
    assert mix_sources(docs.limit(0)).count() == 0
    blank = spark.createDataFrame([(1, "a", " \n", ""), (2, None, None, "")], DOCS)
    assert [(r["size"], r["target"], r["copies"]) for r in mix_sources(blank).collect()] == [(0, 0, 0)] * 2

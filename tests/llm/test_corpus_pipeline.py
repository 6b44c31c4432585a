"""The corpus pipeline on small made-up tables: each stage takes what it should and leaves the rest."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.test_scoring import prose

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, bitmap string, toxic int, found string"


def test_stages_keep_clean_documents(spark, tmp_path):
    rng = random.Random(9)
    shared = "This very same line stands below many texts."
    clean = {i: f"{prose(rng, 60)}\n{prose(rng, 30)}" for i in range(40)}
    # "grumbly" stands for an insult in this made-up corpus.
    toxic = {100 + i: f"{prose(rng, 30)} grumbly {prose(rng, 30)}" for i in range(40)}
    copies = {200 + i: clean[1].replace("\n", f" x{i} ") for i in range(3)}
    item = prose(rng, 50)
    leaks = {300: f"{prose(rng, 20)} {item} {prose(rng, 20)}"}
    lined = {400 + i: f"{prose(rng, 40)}\n{shared}" for i in range(4)}
    rows = {**clean, **toxic, **copies, **leaks, **lined, 500: shared, 501: None, 502: ""}
    docs = spark.createDataFrame([(i, t, "en", "web", len(t or ""), "b", 7, "f") for i, t in rows.items()], DOCS)
    tables = str(tmp_path)
    spark.createDataFrame([(i, 1, int(i in toxic)) for i in rows if i % 2 == 0], "doc_id bigint, quality int, toxic int") \
        .write.parquet(f"{tables}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tables}/benchmark.parquet")

    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables).cache()
        assert docs.columns == [c.split()[0] for c in DOCS.split(", ")]
        left[name] = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert set(rows) - set(left["toxicity"]) == set(toxic)
    lines = left["line dedup"]
    assert [shared in (lines.get(i) or "") for i in (400, 401, 402, 403)] == [False] * 4 and lines[500] == shared
    assert set(left["near-duplicate removal"]) & ({1} | set(copies)) == {1}
    last = left["benchmark decontamination"]
    assert 300 not in last and all(last[i] == clean[i] for i in clean)
    assert stage(spark, docs.limit(0), tables).count() == 0


def test_encoding_samples_several_segmentations(spark, tmp_path):
    docs = spark.createDataFrame([(1, "several ways to cut a text into pieces", "en", "web", 38, "b", 7, "f")], DOCS)
    rows = corpus_pipeline.encode(spark, docs, str(tmp_path)).collect()
    assert [r["sample"] for r in rows] == [1, 2] and rows[0]["ids"] != rows[1]["ids"]

"""Quality rules, toxicity, licences, benchmark leaks, archives and segmentations on made-up rows."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import random
from collections import Counter

import pytest

from purchase_analytics.llm import (decontamination, license_scan, quality_rules, segmentation,
                                    toxicity, warc)

DOCS = "doc_id bigint, text string, score string"


def prose(rng, n):
    return " ".join("".join(rng.choices("aeioulnrst", k=rng.randint(2, 8))) for _ in range(n))


def test_rules_learn_what_marks_poor_texts(spark):
    rng = random.Random(1)
    # Poor texts are made up of capitals and marks.
    texts = [prose(rng, 60) if i % 3 else prose(rng, 60).upper().replace(" ", "!! ") for i in range(240)]
    docs = spark.createDataFrame([*((i, t, "") for i, t in enumerate(texts)), (998, None, ""), (999, "", "")], DOCS)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(0, 240, 2)], "doc_id bigint, quality int")
    found = {r["doc_id"]: r for r in quality_rules.judge_quality(docs, labels).collect()}
    assert all(found[i]["kept"] == (i % 3 > 0) for i in range(240))
    assert found[998]["base_failed"] and found[999]["base_failed"]
    assert quality_rules.judge_quality(docs, labels.limit(0)).where("kept").count() == 240


def test_repeated_words_are_counted_once(spark):
    words = [f"w{i}" for i in range(10)]
    docs = spark.createDataFrame([(1, " ".join(words + ["x"] + words), ""), (2, "a " * 12, "")], DOCS)
    found = {r["doc_id"]: r["n_repeat_words"] for r in quality_rules.text_statistics(docs).collect()}
    assert found == {1: 20, 2: 12}


def test_nearest_examples_match_a_full_search():
    rng = random.Random(2)
    idf = {f"s{i}": 1 + rng.random() for i in range(30)}
    rows = [(i, i % 2, toxicity.vector(" ".join(rng.choices(list(idf), k=rng.randint(1, 6))), idf)) for i in range(900)]
    index = toxicity.BlockMaxIndex(rows, idf, 0.1)
    weights = {r[0]: r[2] for r in rows}
    for _ in range(50):
        query = toxicity.vector(" ".join(rng.choices(list(idf), k=4)), idf)
        _, cosines = index.nearest(query, 10)
        full = sorted((sum(w * v.get(s, 0) for s, w in query.items()) for v in weights.values()), reverse=True)[:10]
        assert cosines == pytest.approx(full)


def test_toxic_words_are_learned(spark):
    rng = random.Random(3)
    # "grumbly" stands for an insult in this made-up corpus.
    texts = [prose(rng, 50) + (" grumbly " if i % 5 == 0 else " ") + prose(rng, 20) for i in range(300)]
    docs = spark.createDataFrame([*((i, t, "") for i, t in enumerate(texts)), (None, None, "")], DOCS)
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(200)], "doc_id bigint, toxic int")
    scored = toxicity.score_texts(docs, toxicity.fit_index(docs, labels))
    found = {r["doc_id"]: r["toxicity"]["score"] for r in scored.collect()}
    assert all((found[i] >= 0.5) == (i % 5 == 0) for i in range(200, 300))
    assert found[None] < 0.5
    # Other columns may have the names that the labels use.
    clashing = docs.withColumnsRenamed({"score": "toxic"})
    assert toxicity.fit_index(clashing, labels).idf == toxicity.fit_index(docs, labels).idf


def test_the_search_does_not_slow_down_with_more_examples():
    rng = random.Random(8)
    idf = {f"s{i}": 1 + rng.random() for i in range(40)}
    rows = [(i, i % 2, toxicity.vector(" ".join(rng.choices(list(idf), k=12)), idf)) for i in range(8_000)]
    index = toxicity.BlockMaxIndex(rows, idf, 0.1)
    # No block can be ruled out for a text that has all stems.
    query = toxicity.vector(" ".join(idf), idf)
    places, cosines = index.nearest(query, 10)
    full = sorted((sum(w * r[2].get(s, 0) for s, w in query.items()) for r in rows), reverse=True)[:10]
    assert cosines == pytest.approx(full) and len(set(places)) == 10


def test_weak_stems_stay_out_however_many_labels(spark):
    counts = [("trash", 500, 1, 90), ("thing", 9000, 3000, 420), ("mild", 900, 300, 41)]
    for times in (1, 100):
        rows = spark.createDataFrame([(s, n, clean * times, toxic * times) for s, n, clean, toxic in counts],
                                     "stem string, n bigint, clean bigint, toxic bigint")
        assert set(toxicity.indexed_stems(rows, 10_000, 9_000 * times, 1_000 * times)) == {"trash"}


def test_toxic_words_may_occur_in_clean_texts_and_their_copies(spark):
    rng = random.Random(7)
    # "grumbly" and "snarky" stand for insults in this made-up corpus.
    texts = [f"{prose(rng, 5)} grumbly {prose(rng, 5)} snarky {prose(rng, 5)}" for _ in range(200)]
    texts += [prose(rng, 5) + (" grumbly " if i < 1100 else " ") + prose(rng, 5) for i in range(1800)]
    texts += [f"{prose(rng, 5)} snarky {prose(rng, 5)}"] * 1500
    docs = spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], DOCS)
    labels = spark.createDataFrame([(i, int(i < 200)) for i in range(len(texts))], "doc_id bigint, toxic int")
    assert {"grumb", "snark"} <= set(toxicity.fit_index(docs, labels).idf)


def test_licences_by_family(spark):
    rng = random.Random(4)
    lines = {1: "Released under the MIT License.", 2: "Licensed under CC BY-NC 4.0.", 3: prose(rng, 30), 4: None}
    docs = spark.createDataFrame([(i, t and f"{prose(rng, 20)}\n{t}", "") for i, t in lines.items()], DOCS)
    found = license_scan.find_licences(docs, license_scan.train_classifier(docs)).collect()
    assert {(r["doc"], r["line"], r["family"]) for r in found} == {(1, 1, "mit"), (2, 1, "cc-by-nc")}


@pytest.fixture(scope="module")
def notices():
    rng = random.Random(5)
    return license_scan.ParagraphClassifier([prose(rng, 40) for _ in range(1000)])


@pytest.mark.parametrize("text, family", [
    ("This program is made available under the terms of the Eclipse Public License v2.0", "epl"),
    ("This library is licensed under the GNU Lesser General Public License, version 2.1.", "lgpl"),
    ("# SPDX-License-Identifier: LGPL-2.1-only", "lgpl"),
    ("SPDX-License-Identifier: ISC", "isc"),
    ("SPDX-License-Identifier: CC0-1.0", "cc0"),
    ("Licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License", "cc-by-sa"),
    ("Copyright 2020 Jane Roe. All rights reserved.", "proprietary"),
    ("Licensed under the Acme Source License 1.1.", "unknown"),
    ("SPDX-License-Identifier: OFL-1.1", "unknown"),
    ("He lost his driving license in the city", None),
    ("The band released the album under the stars.", None),
    ("license", None),
    ("He studied at MIT before that.", None),
    ("", None)])
def test_licence_family_of_a_paragraph(notices, text, family):
    found = notices.classify(text)
    assert (found and found[0]) == family


def test_licences_of_different_wording_than_in_training(notices):
    """Held-out phrases around every listed name."""
    for phrase in ("Its source code has been under the {} since March.",
                   "You can use it under the terms of the {} as well."):
        wrong = [(family, name) for family, names in license_scan.NAMES.items() for name in names
                 if (notices.classify(phrase.format(name)) or [None])[0] != family]
        assert len(wrong) <= 3, wrong


def test_wrapped_notice_is_one_statement(notices):
    text = """Copyright 2021 Jane Roe

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files, to deal in the Software
without restriction.

Released under the Apache License.
Text and pictures: CC BY 4.0"""
    assert [(line, family) for line, family, *_ in notices.statements(text)] == [
        (2, "mit"), (6, "apache-2.0"), (7, "cc-by")]


def test_no_licences_in_an_empty_table(spark, notices):
    assert license_scan.find_licences(spark.createDataFrame([], DOCS), notices).count() == 0
    assert license_scan.train_classifier(spark.createDataFrame([], DOCS)).classify("MIT License")[0] == "mit"


def test_leaks_of_at_least_the_threshold(spark):
    rng = random.Random(6)
    item = prose(rng, 50).split()
    changed = [*item[:25], "other", *item[26:]]
    half = [*item[:25], *prose(rng, 25).split()]
    docs = spark.createDataFrame(
        [(i, " ".join([prose(rng, 30), *part, prose(rng, 30)]), "") for i, part in enumerate([item, changed, half])]
        + [(3, None, ""), (4, "", "")], DOCS)
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None)], "item_id bigint, text string")
    found = {r["doc"]: r for r in decontamination.contaminated_passages(docs, benchmark).collect()}
    assert set(found) == {0, 1}
    assert found[0]["similarity"] == 1 and found[0]["first_word"] == 30
    assert found[1]["similarity"] == pytest.approx(41 / 51)


def test_archives_store_payloads_once(spark, tmp_path):
    html = "<p>é\r\n\r\nWARC/1.1\r\n</p>"
    pages = spark.createDataFrame([(3, "u3", html), (1, "u\n1", html), (2, None, None), (5, "u5", "")],
                                  "page_id bigint, url string, html string")
    warc.write_archives(pages, str(tmp_path / "all"))
    found = {r["page_id"]: r for r in warc.read_archives(spark, str(tmp_path / "all")).collect()}
    assert {i: (r["record_type"], r["refers_to"], r["payload_bytes"]) for i, r in found.items()} == {
        1: ("response", None, len(html.encode())), 3: ("revisit", 1, len(html.encode())),
        2: ("response", None, 0), 5: ("revisit", 2, 0)}
    assert found[1]["intact"] and found[2]["intact"]
    warc.write_archives(pages, str(tmp_path / "large"), min_bytes=10)
    found = warc.read_archives(spark, str(tmp_path / "large")).where("record_type = 'revisit'").collect()
    assert [r["page_id"] for r in found] == [3]


def test_archives_match_a_plain_count_of_payloads(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "BYTES_PER_FILE", 4_000)  # many small archives
    rng = random.Random(8)
    bodies = [None, "", "é" * 700, *(prose(rng, rng.randint(1, 60)) + "\r\n\r\n" for _ in range(20))]
    rows = [(i, f"u{i}", rng.choice(bodies)) for i in rng.sample(range(1000), 200)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    warc.write_archives(pages, str(tmp_path / "pages"))
    assert len(list((tmp_path / "pages").glob("*.gz"))) > 10
    first = {}
    for page, _, html in sorted(rows):
        first.setdefault(html or "", page)
    expected = set()
    for page, url, html in rows:
        payload, original = (html or "").encode(), first[html or ""]
        expected.add((page, url, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                      "response" if page == original else "revisit", None if page == original else original))
    found = warc.read_archives(spark, str(tmp_path / "pages")).drop("intact").collect()
    assert len(found) == len(rows) and set(map(tuple, found)) == expected


def test_archive_of_no_pages(spark, tmp_path):
    warc.write_archives(spark.createDataFrame([], "page_id bigint, url string, html string"), str(tmp_path / "none"))
    assert warc.read_archives(spark, str(tmp_path / "none")).count() == 0


@pytest.fixture(scope="module")
def pieces():
    return segmentation.Pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_segmentations_decode_to_the_text(spark, pieces):
    texts = ["two  spaces\nand\tmore ", "日本語 ▁ ☃\U0001F600\0", "x" * 500, "", None, "a"]
    docs = spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], DOCS)
    rows = segmentation.encode_texts(docs, pieces, samples=3).collect()
    assert all(r["exact"] for r in rows)
    assert all(pieces.decode(r["ids"]) == (texts[r["doc_id"]] or "").encode() for r in rows)
    assert len({(r["doc_id"], tuple(r["ids"])) for r in rows}) == len(rows)
    assert Counter(r["doc_id"] for r in rows)[0] == 3


def test_samples_follow_the_lattice_without_replacement(pieces):
    n, text = 40_000, "thndtion ou"
    batch = segmentation.Batch(list(range(n)), [text] * n, pieces)
    drawn = [([tuple(r) for r in sizes.reshape(n, -1).tolist()], logs) for sizes, _, logs, _ in batch.sample(2)]
    chance = {s: math.exp(v) for found, logs in drawn for s, v in zip(found, logs)}
    first, second = Counter(drawn[0][0]), Counter(drawn[1][0])
    assert all(a != b for a, b in zip(drawn[0][0], drawn[1][0]))
    for path, p in chance.items():
        after = sum(q * p / (1 - q) for other, q in chance.items() if other != path)
        assert first[path] / n == pytest.approx(p, abs=0.01)
        assert second[path] / n == pytest.approx(after, abs=0.01)

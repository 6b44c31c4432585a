"""Whole result rows of the corpus jobs against plain searches over small made-up tables."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest

from purchase_analytics.llm import decontamination, line_dedup, quality_rules, substring_dedup, suffix_dedup

WORD = re.compile("[^\x20\x09-\x0D]+")


def made_up_words(rng, n):
    return ["".join(rng.choices("abcdeñß中", k=rng.randint(1, 8))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Invented prose with repeated phrases, lines and passages, marks, odd blanks and odd rows."""
    rng = random.Random(12)
    words = made_up_words(rng, 300)
    passage = " ".join(rng.choices(words, k=130))
    out: list[str | None] = [None, "", " ", "\n\n", "\x0b\x0c\r\t", "one", " ", "a b c", "#*$ %&|<> #", "x" * 3000]
    for i in range(60):
        phrase = rng.choices(words, k=rng.randint(6, 14))
        parts = rng.choices(words, k=rng.randint(1, 60)) + phrase + rng.choices(words, k=i % 7) + phrase
        lines = [" ".join(parts), "A line | of its own", " ".join(rng.choices(words, k=5)), "  ", "A line | of its own"]
        out.append("\n".join(lines[:1 + i % 5]) + (passage if i % 6 == 0 else ""))
    return out + [passage + passage, "same " * 40, out[12], out[12]]


@pytest.fixture(scope="module")
def tables(spark, texts, tmp_path_factory) -> str:
    """A folder with these texts as documents, and labels that mark none of them as poor."""
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3).write.parquet(
        f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1) for i in range(20)], "doc_id bigint, quality int").write.parquet(
        f"{folder}/labels.parquet")
    return folder


def repeated_words(words: list[str], size: int = 8) -> int:
    windows = [tuple(words[i:i + size]) for i in range(len(words) - size + 1)]
    counts = Counter(windows)
    return len({i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(size)})


def test_statistics_of_every_text(spark, tables, texts):
    want = {}
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        repeats = repeated_words(words)
        failed = len(words) < 20 or 100 * repeats > 30 * len(words)
        want[i] = (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")),
                   len(lines) - len(set(lines)), repeats, failed, not failed)
    found = quality_rules.run_quality_rules(spark, tables)
    assert {r[0]: tuple(r[1:8]) for r in found.collect()} == want
    assert {w[5] for w in want.values()} == {True, False} and sum(w[3] for w in want.values()) > 5


def test_repeated_strings_row_by_row(spark, tables, texts):
    length, bodies = 400, [(t or "").encode() for t in texts]
    counts = Counter(b[i:i + length] for b in bodies for i in range(len(b) - length + 1))
    want = {}
    for doc, body in enumerate(bodies):
        gone = bytearray(len(body))
        for i in range(len(body) - length + 1):
            if counts[body[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        left = bytes(b for b, g in zip(body, gone) if not g)
        want[doc] = (len(body), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(left).hexdigest())
    found = {r[0]: tuple(r[1:5]) for r in suffix_dedup.run_suffix_dedup(spark, tables).collect()}
    assert found == want
    assert sum(w[2] for w in want.values()) > 10


def test_shared_lines_row_by_row(spark, tables, texts):
    blanks = " \t\n\x0b\x0c\r"
    keys = [[re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(blanks)) for line in (t or "").split("\n")]
            for t in texts]
    holders = {}
    for i, found in enumerate(keys):
        for key in found:
            holders.setdefault(key, set()).add(i)
    want = {}
    for i, text in enumerate(texts):
        stay = [line for line, key in zip((text or "").split("\n"), keys[i])
                if len(key) < 20 or len(holders[key]) < 3 or max(holders[key]) == i]
        want[i] = (len(keys[i]), len(keys[i]) - len(stay), hashlib.sha256("\n".join(stay).encode()).hexdigest())
    assert {r[0]: tuple(r[1:4]) for r in line_dedup.run_line_dedup(spark, tables).collect()} == want


def test_removed_copies_occur_in_an_earlier_place(spark, tables, texts):
    """Every removed byte lies in a string found in an earlier text, or earlier in its own."""
    size = 24  # the smallest chunk; only the last one of a text may be shorter
    found = substring_dedup.drop_repeated_chunks(
        spark.read.parquet(f"{tables}/documents.parquet")).where("n_removed > 0").collect()
    assert len(found) > 5
    for row in found:
        body = (texts[row["doc"]] or "").encode()
        assert bytes(row["kept"]).decode("utf-8") is not None  # characters stay whole
        before = b"\0".join((t or "").encode() for t in texts[:row["doc"]])
        seen = bytearray(len(body))
        for at in range(len(body) - size + 1):
            part = body[at:at + size]
            if part in before or body.find(part) < at:
                seen[at:at + size] = b"\1" * size
        for start, stop in zip(row["starts"], row["stops"]):
            assert all(seen[start:min(stop, len(body) - size)])


def test_every_leaked_item_is_found(spark):
    rng = random.Random(31)
    words = made_up_words(rng, 4000)
    items = [rng.choices(words, k=rng.randint(14, 60)) for _ in range(25)] + [["two", "words"], []]
    docs = []
    for i in range(150):
        part = list(items[i % 25])
        for _ in range(i // 40):  # words replaced by invented ones
            part[rng.randrange(len(part))] = f"new{rng.randrange(10 ** 6)}"
        docs.append([*rng.choices(words, k=rng.randint(0, 50)), *part, *rng.choices(words, k=rng.randint(0, 50))])
    docs += [["two", "words"], [], ["two", "words", "more"]]

    def shingles(text):
        return Counter(tuple(text[i:i + 5]) for i in range(max(1, len(text) - 4)))
    want = {}
    for d, doc in enumerate(docs):
        for j, item in enumerate(items):
            if not item or not doc:
                continue
            whole = shingles(item)
            for start in range(max(1, len(doc) - len(item) + 1)):
                part = shingles(doc[start:start + len(item)] if len(doc) >= 5 else doc)
                shared = (part & whole).total()
                likeness = shared / (part.total() + whole.total() - shared)
                if likeness >= 0.8:
                    want[d, j] = max(want.get((d, j), 0), likeness)
    found = decontamination.contaminated_passages(
        spark.createDataFrame([(i, " ".join(d)) for i, d in enumerate(docs)], "doc_id bigint, text string"),
        spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id bigint, text string"))
    assert {(r["doc"], r["item_id"]): round(r["similarity"], 9) for r in found.collect()} == {
        k: round(v, 9) for k, v in want.items()}
    assert len(want) > 50
    none = spark.createDataFrame([], "doc_id bigint, text string")
    assert decontamination.contaminated_passages(none, none.withColumnRenamed("doc_id", "item_id")).count() == 0

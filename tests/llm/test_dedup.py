"""Deduplication operators against brute-force versions, on small made-up texts."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from purchase_analytics.llm import common, line_dedup, near_dedup, substring_dedup, suffix_dedup
from purchase_analytics.llm.common import original_id

SCHEMA = "doc_id bigint, text string, n_lines string, kept string"


def made_up_texts() -> list[tuple[int, str | None]]:
    """Invented words with shared lines and passages, copies, near copies, and odd rows."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 7))) for _ in range(400)]

    def prose(n):
        return " ".join(rng.choices(words, k=n))
    line, passage = "  A Line That Many Share Here\t", prose(160)
    texts: list = [prose(rng.randint(3, 300)) for _ in range(30)]
    texts += [f"{prose(30)}\n{line}\n{prose(9)}\n{line.lower()}" for _ in range(6)]
    texts += [prose(40) + passage + prose(40) for _ in range(3)] + [passage * 2]
    base = prose(200).split()
    for i in range(12):
        texts.append(" ".join([*base[:i * 9], "changed", *base[i * 9 + 1:]]))
    texts += [texts[0], texts[0], None, "", " \n\t ", "\n\n", "one", "ONE", "two words", "x" * 5000, "ab" * 900]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark):
    # Extra columns whose names the operators use themselves.
    return spark.createDataFrame([(i, t, "a", "b") for i, t in made_up_texts()], SCHEMA).repartition(4)


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def kept(found) -> dict:
    return {r["doc_id"]: (bytes(r["kept"]), r[1]) for r in found.collect()}


def test_shared_lines_stay_in_the_last_document(docs):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    rows = made_up_texts()
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    want = {}
    for i, text in rows:
        lines = (text or "").split("\n")
        stay = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == i]
        want[i] = ("\n".join(stay).encode(), len(lines) - len(stay))
    found = line_dedup.drop_shared_lines(docs)
    assert kept(found.select(original_id(found["doc"]).alias("doc_id"), "n_dropped", "kept")) == want
    assert sum(n for _, n in want.values()) > 5


def test_frequent_lines_are_settled_across_partitions(docs, monkeypatch):
    monkeypatch.setattr(line_dedup, "HELD_ROWS", 0)
    found = line_dedup.drop_shared_lines(docs)
    assert found.agg({"n_dropped": "sum"}).first()[0] > 5


@pytest.mark.parametrize("keep_first", [False, True])
@pytest.mark.parametrize("crowd", [10_000, 1])
def test_repeated_strings(docs, keep_first, crowd, monkeypatch):
    # Small limits let these few texts take the way of very frequent ones.
    monkeypatch.setattr(suffix_dedup, "CROWD", crowd)
    monkeypatch.setattr(common, "ROWS_TOGETHER", crowd)
    length, rows = 400, [(i, (t or "").encode()) for i, t in made_up_texts()]
    counts, seen, want = Counter(b[i:i + length] for _, b in rows for i in range(len(b) - length + 1)), set(), {}
    for doc, body in rows:
        gone = bytearray(len(body))
        for i in range(len(body) - length + 1):
            part = body[i:i + length]
            if (part in seen) if keep_first else counts[part] > 1:
                gone[i:i + length] = b"\1" * length
            seen.add(part)
        want[doc] = (bytes(b for b, g in zip(body, gone) if not g), sum(gone))
    found = suffix_dedup.remove_repeated_strings(docs, length, keep_first)
    assert kept(found.select(original_id(found["doc"]).alias("doc_id"), "n_removed", "kept")) == {
        k: (t, n) for k, (t, n) in want.items()}


@pytest.mark.parametrize("crowd", [10_000, 1])
def test_a_repeated_row_is_no_second_copy(spark, crowd, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "CROWD", crowd)
    text = " ".join(f"word{i * 7919 % 1000}" for i in range(90))
    # Made-up texts that differ after 300 characters, so no string of 400 bytes is in both.
    rows = [(1, text), (1, text), (2, text[:300] + text[300:].upper())]
    found = suffix_dedup.remove_repeated_strings(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert [r["n_removed"] or 0 for r in found.collect()] == [0, 0, 0]


def test_frequent_keys_are_dealt_out(spark, monkeypatch):
    monkeypatch.setattr(common, "ROWS_TOGETHER", 5)
    rows = spark.range(1000).selectExpr("id", "if(id < 900, 0, id) as key")
    keys = rows.where("key % 2 = 0").groupBy("key").count()
    found = common.join_spread(rows, keys, ["key"], "count")
    assert sorted(map(tuple, found.select("id", "key", "count").collect())) == sorted(
        (i, 0, 900) if i < 900 else (i, i, 1) for i in range(1000) if i < 900 or i % 2 == 0)
    assert common.join_spread(rows, keys.limit(0), ["key"], "count").count() == 0


def test_chunks_survive_an_insertion_and_first_copies_stay(docs):
    passage = " ".join(f"word{i * 7919 % 1000}" for i in range(300)).encode()
    ends = substring_dedup.chunk_ends(passage, 32, 48, 2048)
    moved = substring_dedup.chunk_ends(b"inserted" + passage, 32, 48, 2048)
    assert len({e + 8 for e in ends} & set(moved)) > 0.8 * len(ends)
    found = {r["doc"]: r for r in substring_dedup.drop_repeated_chunks(docs).collect()}
    texts = dict(made_up_texts())
    assert found[0]["n_removed"] in (0, None)
    copies = [i for i, t in texts.items() if t == texts[0] and i]
    assert all(found[i]["n_removed"] == len(texts[0].encode()) for i in copies)
    for i, text in texts.items():
        assert len(found[i]["kept"]) + (found[i]["n_removed"] or 0) == len((text or "").encode())


def test_short_passages_go_to_their_true_ends(spark):
    """Passages of 51 to 60 words in unrelated made-up texts, against a search of every start."""
    rng = random.Random(21)
    words = ["".join(rng.choices("abcdefghiké", k=rng.randint(2, 9))) for _ in range(3000)]
    passages = [" ".join(rng.choices(words, k=rng.randint(51, 60))) for _ in range(40)]
    texts = []
    for i in range(160):
        around = [" ".join(rng.choices(words, k=rng.randint(5, 90))) for _ in range(2)]
        texts.append(f"{around[0]} {passages[i % 40]} {around[1]}")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    least, seen, want = 160, set(), {}
    for i, text in enumerate(texts):
        body = text.encode()
        parts = [body[k:k + least] for k in range(len(body) - least + 1)]
        gone = bytearray(len(body))
        for k, part in enumerate(parts):
            if part in seen:
                gone[k:k + least] = b"\1" * least
        seen.update(parts)
        want[i] = sum(gone)
    found = {r["doc"]: r["n_removed"] or 0 for r in substring_dedup.drop_repeated_chunks(docs, least).collect()}
    assert all(found[i] == 0 for i in range(40))
    # The surroundings of an earlier copy than the one compared may agree by chance a little further.
    assert all(want[i] - 4 <= found[i] <= want[i] for i in want if found[i])
    assert sum(found[i] > 0 for i in range(40, 160)) >= 117


def test_a_chunk_found_everywhere_is_linked_across_partitions(spark):
    # A made-up passage in every text; each partition of the sorted chunks ends inside its copies.
    passage = " ".join(f"word{i * 7919 % 1000}" for i in range(80))
    rows = [(i, f"{i * 31337} {passage} {i * 27644437}") for i in range(300)]
    found = {r["doc"]: r for r in substring_dedup.drop_repeated_chunks(
        spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert not found[0]["n_removed"]
    assert all(found[i]["n_removed"] >= len(passage) for i in range(1, 300))


def test_near_copies_form_the_exact_components(docs):
    sets, parent = {}, {}
    for i, text in made_up_texts():
        words = re.findall("[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
        parent[i] = i
    for a in sets:
        for b in sets:
            if b < a and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(parent[a], parent[b]), min(parent[a], parent[b])
                parent = {k: new if v == old else v for k, v in parent.items()}
    found = near_dedup.near_duplicates(docs, words_each=4)
    assert {r["doc"]: (r["n_shingles"], r["component"]) for r in found.collect()} == {
        i: (len(sets[i]), parent[i]) for i in sets}


@pytest.mark.parametrize("block", [300_000, 4_000])
def test_copies_meet_through_their_original(spark, monkeypatch, block):
    monkeypatch.setattr(common, "ROWS_TOGETHER", block // 1_000)
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", block)
    rng = random.Random(8)
    # Made-up copies, each like the original but not like one another.
    original = [f"w{rng.randrange(10 ** 6)}" for _ in range(300)]
    texts = []
    for i in range(120):
        copy = list(original)
        for at in range(i % 40, 300, 43):
            copy[at] = f"new{i}x{at}"
        texts.append(" ".join(copy))
    texts[60] = " ".join(original)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = near_dedup.near_duplicates(docs, words_each=4)
    assert {r["component"] for r in found.collect()} == {0}


def test_empty_tables_and_null_ids(spark):
    none = spark.createDataFrame([], SCHEMA)
    odd = spark.createDataFrame([(None, "a b c", "", ""), (None, None, "", ""), (1, "a b c", "", "")], SCHEMA)
    for run in (line_dedup.drop_shared_lines, suffix_dedup.remove_repeated_strings,
                substring_dedup.drop_repeated_chunks, near_dedup.near_duplicates):
        assert run(none).count() == 0
        assert run(odd).count() == 3

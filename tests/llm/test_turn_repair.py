"""Repairs of made-up conversations against a search through all edits."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from purchase_analytics.llm import turn_repair
from purchase_analytics.llm.turn_repair import Parser, repair_turns, report_repairs

TURNS = "conv_id bigint, turn bigint, role string, text string, fault string"


def every_repair(turns, costs, inserts):
    """All edits that leave a sound conversation: cost, letters, and the turns left."""
    gaps = [g for n in range(inserts + 1) for g in itertools.product(("user", "assistant"), repeat=n)]
    choices = [[("D", None), ("K", role), ("R", "user"), ("R", "assistant")] if fault not in ("blank", "duplicate")
               else [("D", None)] for role, _, fault in turns]
    for edits in itertools.product(*choices):
        for added in itertools.product(gaps, repeat=len(turns) + 1):
            cost, letters, left = 0, "", []
            for at, gap in enumerate(added):
                for role in gap:
                    cost, letters, left = cost + costs["I"], letters + "I", left + [(role, "")]
                if at < len(turns):
                    edit, role = edits[at]
                    cost, letters = cost + costs[edit], letters + edit
                    if edit != "D":
                        cost += 5 * (turns[at][2] == "truncated")
                        left.append((role, turns[at][1]))
            if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or " " for role, _ in left)):
                yield cost, letters, left


@pytest.mark.parametrize("insert_cost", [5, 1])
def test_cheapest_edits_match_a_full_search(monkeypatch, insert_cost):
    costs = {**turn_repair.COSTS, "I": insert_cost}
    monkeypatch.setattr(turn_repair, "COSTS", costs)
    rng = random.Random(insert_cost)
    for _ in range(60):
        turns = [(rng.choice(["user", "assistant", "system", "tool", ""]), f"t{i}.",
                  rng.choice([None, None, None, "blank", "duplicate", "truncated"])) for i in range(rng.randint(0, 3))]
        want = min(every_repair(turns, costs, 6 - insert_cost if len(turns) < 2 else 1 + (insert_cost == 1)))
        parser = Parser()
        got = [s for i, (role, text, fault) in enumerate(turns) for s in parser.read(i, role, text, fault)]
        got += parser.finish()
        assert "".join(e[0] for e in got) == want[1]
        assert [(e[2], e[3]) for e in got if e[0] != "D"] == want[2]


def test_settled_edits_leave_memory():
    parser, most = Parser(), 0
    for i in range(2_000):
        assert sum(1 for _ in parser.read(i, "user" if i % 2 else "assistant", "Yes.", None)) >= 0
        most = max(most, len(parser.waiting))
    assert most < 10


def test_faults_and_report(spark):
    # Chat turns made up for this test.
    rows = [(1, 0, "system", "Be kind.", 7), (1, 1, "user", "Hi there.", 7), (1, 2, "assistant", "Hello!", 7),
            (1, 2, "assistant", "Hello!", 7), (1, 5, "user", " \t", 7), (1, 6, "user", "And then", 7),
            (1, 7, "assistant", "The end.  ", 7),
            (2, None, None, None, 7), (2, 1, "assistant", "Alone.", 7),
            (None, 3, "user", "A?", 7), (None, 4, "user", "B\x85", 7), (3, 1, "user", "x" * 300_000 + ".", 7)]
    turns = spark.createDataFrame(rows, TURNS.replace("fault string", "fault int"))
    got = {r["conv_id"]: r for r in report_repairs(repair_turns(turns)).collect()}
    first = got[1]
    assert (first["gaps"], first["blank"], first["duplicate"], first["truncated"], first["illegal"]) == (2, 1, 1, 1, 2)
    assert (first["audit"], first["cost"]) == ("KKDDDDK", 8)
    left = "system:Be kind.\nuser:Hi there.\nassistant:The end.  "
    assert first["repaired_sha256"] == hashlib.sha256(left.encode()).hexdigest()
    assert (got[2]["gaps"], got[2]["blank"], got[2]["audit"], got[2]["cost"]) == (0, 1, "DD", 4)
    assert (got[None]["truncated"], got[None]["audit"]) == (1, "DD")
    assert got[3]["audit"] == "D"
    assert report_repairs(repair_turns(turns.limit(0))).count() == 0


def test_turns_spread_over_partitions_meet_again(spark):
    rows = [(i % 40, i // 40, ("user", "assistant")[i // 40 % 2], f"Turn {i}.", None) for i in range(1_600)]
    random.Random(1).shuffle(rows)
    got = report_repairs(repair_turns(spark.createDataFrame(rows, TURNS).repartition(7))).collect()
    assert len(got) == 40
    assert all((r["audit"], r["cost"], r["gaps"], r["illegal"]) == ("K" * 40, 0, 0, 0) for r in got)

"""Conversation repair against an exhaustive search; all turns are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from kioskpulse.llm.conversation_repair import lightest_repairs, repair_report, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, digest string"
WHOLE = re.compile(r"(s?(ua)+)?")


def cheapest(rows: list[tuple[str, bool, int]]) -> tuple[int, str]:
    """Try every way of keeping, renaming and deleting the turns, with up to three insertions anywhere."""
    options = []
    for initial, cut, doomed in rows:
        extra = 3 if cut else 0
        options.append([(4, "D", "")] if doomed else [(4, "D", ""), (extra, "K", initial), (3 + extra, "R", "u"), (3 + extra, "R", "a")])
    best = None
    for edits in itertools.product(*options):
        for inserted in range(4):
            for places in itertools.combinations_with_replacement(range(len(rows) + 1), inserted):
                for roles in itertools.product("ua", repeat=inserted):
                    steps = []
                    for at in range(len(rows) + 1):
                        steps += [(3, "I", r) for p, r in zip(places, roles) if p == at]
                        steps += [edits[at]] if at < len(rows) else []
                    if WHOLE.fullmatch("".join(s[2] for s in steps)):
                        found = (sum(s[0] for s in steps), "".join(s[1] for s in steps))
                        best = found if best is None else min(best, found)
    return best


def test_lightest_repair_equals_exhaustive_search():
    rng = random.Random(5)
    for _ in range(60):
        rows = [(rng.choice("suaat"), rng.random() < 0.3, int(rng.random() < 0.2)) for _ in range(rng.randrange(5))]
        assert lightest_repairs(rows)[""] == cheapest(rows), rows


def report(spark, rows, **options):
    return {r.conv_id: r for r in repair_report(spark.createDataFrame(rows, SCHEMA), **options).collect()}


def test_faults_and_repairs(spark):
    rows = [
        (1, 0, "system", "Be brief.", "x"), (1, 1, "user", "Hello?", "x"), (1, 2, "assistant", "Hi.", "x"),
        (2, 3, "user", "One.", "x"), (2, 3, "user", "One.", "x"), (2, 5, "assistant", "cut off", "x"), (2, 6, "user", " \t", "x"),
        (3, None, None, None, None), (3, None, "user", "Alone!", None),
    ]
    found = report(spark, rows)
    assert tuple(found[1])[1:8] == (0, 0, 0, 0, 0, 0, "KKK")
    assert found[1].repaired_sha256 == hashlib.sha256(b"system:Be brief.\nuser:Hello?\nassistant:Hi.").hexdigest()
    assert tuple(found[2])[1:8] == (1, 1, 1, 1, 1, 11, "KDKD")
    assert tuple(found[3])[1:8] == (0, 1, 0, 0, 1, 7, "DKI")
    assert found[3].repaired_sha256 == hashlib.sha256(b"user:Alone!\nassistant:").hexdigest()
    mended = sorted(tuple(r) for r in repaired_turns(spark.createDataFrame(rows, SCHEMA)).filter("conv_id = 3").collect())
    assert mended == [(3, 1, "K", "user", "Alone!"), (3, 2, "I", "assistant", "")]


def test_conversations_without_turns(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert report(spark, []) == {}
    known = spark.createDataFrame([(7,), (7,)], "conv_id long")
    [row] = repair_report(empty, known).collect()
    assert tuple(row) == (7, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())


@pytest.mark.parametrize("most", [1, 7])
def test_long_conversations_are_solved_in_segments(spark, most):
    rng = random.Random(most)
    texts = ["Yes.", "No", "", "Again!"]
    rows = [(1, t, rng.choice(["user", "assistant", "system", "tool"]), rng.choice(texts) or f"{t}?", "x") for t in range(60)]
    rows += [(c, t, rng.choice(["user", "assistant"]), f"{t}.", "x") for c in range(2, 30) for t in range(5)]
    rows += [(30, 1, "user", "Same.", "x")] * 1000
    whole, pieces = report(spark, rows), report(spark, rows, most=most)
    assert whole == pieces
    assert whole[30].audit == "K" + "D" * 999 + "I"

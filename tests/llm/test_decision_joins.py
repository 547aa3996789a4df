"""Decisions reach the documents alike whether their table is broadcast or shuffled."""

from __future__ import annotations

import pytest

from kioskpulse.llm import tables
from kioskpulse.llm.exact_dedup import drop_exact_duplicates


@pytest.mark.parametrize("most", [0, tables.MOST_BROADCAST])
def test_copies_go_by_either_join(spark, monkeypatch, most):
    monkeypatch.setattr(tables, "MOST_BROADCAST", most)
    rows = [(1, "One text"), (2, "one text"), (3, None), (4, ""), (5, "another"), (5, "another"), (None, "no id")]
    kept = drop_exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(2, "one text"), (4, ""), (5, "another"), (None, "no id")], key=str)


def test_only_small_tables_are_marked_for_broadcasting(spark):
    table = spark.range(10)
    marked = [tables.broadcast_up_to(table, most)._jdf.queryExecution().logical().toString() for most in (9, 10)]
    assert ["broadcast" in plan for plan in marked] == [False, True]

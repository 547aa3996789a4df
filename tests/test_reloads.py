"""Reloads, merges and incremental runs on small landed tables with results stated by hand."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from builders import land, page, record, run, session
from pyspark.sql import functions as F

from kioskpulse import schemas
from kioskpulse.functions import text
from kioskpulse.plans import daily
from kioskpulse.streaming import IncrementalJob, Layout

DAY = "2024-06-12"


def test_link_list_keeps_unusual_line_breaks(spark):
    links = ["a\u2028b", "c\u2029d", "e\u0085f", 'say "x"', None]
    rows = spark.createDataFrame([(links,), ([],), (None,)], "urls array<string>")
    found = [r[0] for r in rows.select(text.json_string_list("urls")).collect()]
    assert [json.loads(f) for f in found] == [links, [], []]
    assert found[0].startswith('["a\u2028b", "c')


def test_an_emptied_day_replaces_its_rows(spark):
    out = tempfile.mkdtemp(prefix="reload-")
    full = land(spark, [session("a", "AAAAAA"), session("b", "BBBBBB", "2024-06-13", 2)],
                [page(1, None, status=500, error="made-up failure")], [run(1, DAY), run(2, "2024-06-13", "2024-06-14T00:30:00")])
    emptied = land(spark, [], [page(2, [])], [run(1, DAY)])
    daily.run_daily(spark, full, DAY, out, "replace")
    daily.run_daily(spark, full, "2024-06-13", out, "replace")
    after = daily.run_daily(spark, emptied, DAY, out, "replace")
    assert after.quarantine.count() == 0
    assert [r.dt for r in spark.read.parquet(f"{out}/session_table").select("dt").collect()] == [dt.date(2024, 6, 13)]


def test_a_backfill_hands_each_day_its_own_rows(spark, monkeypatch):
    days = [DAY, "2024-06-13", "2024-06-14"]
    folder = land(spark, [session("a", "AAAAAA", amount=1), session("b", "BBBBBB", days[1], 2, amount=2)],
                  [page(1, [record("AAAAAA_1")]), page(2, [record("AAAAAA_2")], days[2], 3)],
                  [run(i + 1, d) for i, d in enumerate(days)])
    read, build = {}, daily.build_session_table

    def noting(landed, d, *args):
        read[d.isoformat()] = [sorted(r.dt.isoformat() for r in t.select("dt").collect()) for t in (landed.session_docs(), landed.asset_pages())]
        return build(landed, d, *args)

    monkeypatch.setattr(daily, "build_session_table", noting)
    found = daily.daily_summary_backfill(spark, folder).collect()
    assert sorted((r.dt.isoformat(), r.transaction_amount) for r in found) == [(DAY, 1), (days[1], 2)]
    assert read == {DAY: [[DAY], [DAY]], days[1]: [[days[1]], []], days[2]: [[], [days[2]]]}


def test_merge_keeps_updates_and_ignores(spark):
    out = tempfile.mkdtemp(prefix="merge-")

    def load(*docs):
        folder = land(spark, list(docs), [page(1, [])], [run(1, DAY)])
        return {r.id: r.transaction_amount for r in daily.session_table_upsert(spark, folder, out).collect()}

    late, early = "2024-06-14T01:00:00", "2024-06-12T01:00:00"
    assert load(session("a", "AAAAAA", amount=1), session("b", "BBBBBB", amount=2)) == {"a": 1, "b": 2}
    assert load(session("b", "BBBBBB", amount=3, fetched=late), session("c", "CCCCCC", amount=4)) == {"a": 1, "b": 3, "c": 4}
    assert load(session("c", "CCCCCC", amount=5, fetched=early)) == {"a": 1, "b": 3, "c": 4}


class Landing:
    """Landing folders of an incremental job, with a table of runs that can change."""

    def __init__(self, spark):
        self.spark, self.root = spark, tempfile.mkdtemp(prefix="stream-")
        self.layout = Layout(*(os.path.join(self.root, n) for n in ("docs", "pages", "runs", "out")))

    def add(self, docs, pages):
        for rows, schema, path in ((docs, schemas.SESSION_DOCS, self.layout.landing_sessions),
                                   (pages, schemas.ASSET_PAGES, self.layout.landing_pages)):
            self.spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)

    def runs(self, *runs):
        self.spark.createDataFrame(list(runs), schemas.EXTRACT_RUNS).write.mode("overwrite").parquet(self.layout.runs)

    def results(self):
        job = IncrementalJob(self.spark, self.layout)
        job.run()
        return ({r.session_id: r.total_images for r in job.rollup().collect()},
                {r.id: r.total_images for r in job.session_table().collect()},
                {r.date: r.total_transactions for r in job.daily_summary().collect()})


def test_run_that_finishes_after_its_files_were_read(spark):
    landing = Landing(spark)
    landing.add([session("a", "AAAAAA")], [page(1, [record("AAAAAA_01_x"), record("AAAAAA_02_x")])])
    landing.runs(run(1, DAY, finished=None))
    assert landing.results() == ({}, {}, {})
    landing.runs(run(1, DAY))
    assert landing.results() == ({"AAAAAA": 2}, {"a": 2}, {dt.date(2024, 6, 12): 1})


@pytest.mark.parametrize("step", ["days_with_keys", "update_sessions", "update_summary"])
def test_stop_in_the_middle_of_a_batch(spark, monkeypatch, step):
    """A later run no longer lists BBBBBB's image; the batch that brings it stops before one of its writes."""
    landing = Landing(spark)
    landing.add([session("a", "AAAAAA"), session("b", "BBBBBB")], [page(1, [record("AAAAAA_01_x"), record("BBBBBB_01_x")])])
    landing.runs(run(1, DAY))
    assert landing.results()[0] == {"AAAAAA": 1, "BBBBBB": 1}
    landing.add([session("a", "AAAAAA", run_id=2), session("b", "BBBBBB", run_id=2)], [page(2, [record("AAAAAA_01_x")], run_id=2)])
    landing.runs(run(1, DAY), run(2, DAY, "2024-06-14T00:30:00", trigger="manual"))
    with monkeypatch.context() as patched:
        patched.setattr(IncrementalJob, step, lambda *args: 1 / 0)
        with pytest.raises(Exception, match="division by zero"):
            landing.results()
    rollup, sessions, summary = landing.results()
    assert rollup == {"AAAAAA": 1}
    assert {k: v or 0 for k, v in sessions.items()} == {"a": 1, "b": 0}
    assert summary == {dt.date(2024, 6, 12): 2}


def test_later_images_leave_the_stored_rollup_of_other_days_alone(spark):
    landing = Landing(spark)
    landing.add([session("a", "AAAAAA"), session("b", "BBBBBB")], [page(1, [record("AAAAAA_01_x", 100), record("BBBBBB_01_x", 50)])])
    landing.runs(run(1, DAY))
    assert landing.results()[0] == {"AAAAAA": 1, "BBBBBB": 1}
    stored = os.path.join(landing.layout.table("rollup_partials"), f"dt={DAY}")
    files = sorted(os.listdir(stored))
    landing.add([], [page(2, [record("AAAAAA_02_x", 300)], day="2024-06-13", run_id=2)])
    landing.runs(run(1, DAY), run(2, "2024-06-13", "2024-06-14T00:30:00"))
    assert landing.results()[:2] == ({"AAAAAA": 2, "BBBBBB": 1}, {"a": 2, "b": 1})
    assert sorted(os.listdir(stored)) == files
    sizes = {r.session_id: (r.total_bytes, r.avg_bytes) for r in IncrementalJob(spark, landing.layout).rollup().collect()}
    assert sizes == {"AAAAAA": (400, 200.0), "BBBBBB": (50, 50.0)}


def test_a_day_in_many_files_is_recomputed_a_few_times(spark, monkeypatch):
    landing = Landing(spark)
    landing.runs(run(1, DAY))
    for i in range(9):
        landing.add([session(f"s{i}", "AAAAAA")], [page(i, [record(f"AAAAAA_0{i}_x")])])
    refreshed = []
    update = IncrementalJob.update_rollup
    monkeypatch.setattr(IncrementalJob, "update_rollup", lambda job, *args: refreshed.append(1) or update(job, *args))
    IncrementalJob(spark, landing.layout, max_files_per_trigger=1).run()
    assert len(refreshed) == 5  # after 1, 2, 4 and 8 batches and at the end
    assert landing.results() == ({"AAAAAA": 9}, {f"s{i}": 9 for i in range(9)}, {dt.date(2024, 6, 12): 9})
    assert len(refreshed) == 5


def test_rows_landed_before_a_stop_are_counted_once(spark, monkeypatch):
    """The job stops when its third batch is landed and not yet in the outputs."""
    landing = Landing(spark)
    landing.runs(run(1, DAY))
    for i in range(4):
        landing.add([session(f"s{i}", "AAAAAA")], [page(i, [record(f"AAAAAA_0{i}_x")])])
    land_batch = IncrementalJob.process_batch
    with monkeypatch.context() as patched:
        patched.setattr(IncrementalJob, "process_batch", lambda job, rows, n: land_batch(job, rows, n) or (n == 2 and 1 / 0))
        with pytest.raises(Exception, match="division by zero"):
            IncrementalJob(spark, landing.layout, max_files_per_trigger=1).run()
    assert {r.total_images for r in IncrementalJob(spark, landing.layout).rollup().collect()} == {2}
    assert landing.results()[:2] == ({"AAAAAA": 4}, {f"s{i}": 4 for i in range(4)})


def test_an_unchanged_listing_leaves_the_sessions_of_other_days_alone(spark):
    landing, later = Landing(spark), "2024-06-13"
    landing.add([session("a", "AAAAAA"), session("b", "AAAAAA", later, 2)], [page(1, [record("AAAAAA_01_x")])])
    landing.runs(run(1, DAY), run(2, later))
    assert landing.results()[1] == {"a": 1, "b": 1}
    stored = os.path.join(landing.layout.table("session_table"), f"dt={later}")
    files = sorted(os.listdir(stored))
    landing.add([session("a", "AAAAAA", run_id=3)], [page(2, [record("AAAAAA_01_x")], run_id=3)])
    landing.runs(run(1, DAY), run(2, later), run(3, DAY, "2024-06-14T00:30:00", trigger="manual"))
    assert landing.results()[1] == {"a": 1, "b": 1}
    assert sorted(os.listdir(stored)) == files


def test_images_of_a_shared_code_leave_the_stored_sessions_of_other_days_alone(spark):
    landing, later = Landing(spark), "2024-06-13"
    landing.add([session("a", "AAAAAA")], [page(1, [record("AAAAAA_01_x", 100)])])
    landing.runs(run(1, DAY))
    assert landing.results()[1] == {"a": 1}
    stored = os.path.join(landing.layout.table("session_table"), f"dt={DAY}")
    files = sorted(os.listdir(stored))
    landing.add([session("b", "AAAAAA", later, 2)], [page(2, [record("AAAAAA_02_x", 300)], day=later, run_id=2)])
    landing.runs(run(1, DAY), run(2, later, "2024-06-14T00:30:00"))
    assert landing.results()[1] == {"a": 2, "b": 2}
    assert sorted(os.listdir(stored)) == files
    summary = {r.date: r.total_bytes for r in IncrementalJob(spark, landing.layout).daily_summary().collect()}
    assert summary == {dt.date(2024, 6, 12): 800}  # both sessions started on that day


def test_strict_read_of_good_pages(spark):
    from kioskpulse.sources.landed import Landed

    folder = land(spark, [], [page(1, [record("AAAAAA_01_x")]), page(2, None, run_id=9, status=500, error="made-up failure")],
                  [run(1, DAY), run(9, DAY, "2024-06-12T00:30:00")])
    assert [r.public_id for r in Landed(spark, folder).assets(DAY, DAY, strict=True).select(F.col("public_id")).collect()] == ["AAAAAA_01_x"]


def test_stored_sessions_count_later_images(spark):
    """A document that a later load no longer brings still gets the images uploaded since."""
    out = tempfile.mkdtemp(prefix="measures-")
    first = land(spark, [session("a", "AAAAAA")], [page(1, [record("AAAAAA_1")])], [run(1, DAY)])
    later = land(spark, [session("b", "BBBBBB")], [page(1, [record("AAAAAA_1"), record("AAAAAA_2"), record("AAAAAA_3")])], [run(1, DAY)])
    images = [{r.id: r.total_images for r in daily.session_table_upsert(spark, folder, out).collect()} for folder in (first, later)]
    assert images == [{"a": 1.0}, {"a": 3.0, "b": 0.0}]

"""Sinks and loads: JSON formats, snapshots and partition-exact replacement."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
import tempfile

from compare import assert_same_rows, spark_rows
from pyspark.sql import functions as F

from kioskpulse import schemas
from kioskpulse.plans import daily, sessions, weekly
from kioskpulse.sources import snapshots, warehouse
from kioskpulse.sources.landed import Landed


def fresh() -> str:
    return tempfile.mkdtemp(prefix="kioskpulse-sink-")


def test_range_union_law(spark, small_dir):
    whole = sessions.filter_date_range(spark, small_dir, "2024-06-01", "2024-06-20")
    a = sessions.filter_date_range(spark, small_dir, "2024-06-01", "2024-06-09")
    b = sessions.filter_date_range(spark, small_dir, "2024-06-10", "2024-06-20")
    assert_same_rows(spark_rows(a.unionByName(b)), spark_rows(whole), "ranges")
    assert sessions.filter_date_range(spark, small_dir, "2024-06-20", "2024-06-01").count() == 0


def test_raw_snapshot_round_trips_both_extracts(spark, small_dir):
    out = fresh()
    landed = Landed(spark, small_dir)
    pages = landed.asset_pages().where(F.col("dt").between("2024-06-10", "2024-06-16"))
    docs = landed.scan_sessions("2024-06-10", "2024-06-16")
    snapshots.write_raw_snapshot(spark, docs, pages, out, "2024-06-10", "2024-06-16")
    back_docs, back_pages, rng = snapshots.read_raw_snapshot(spark, out)
    assert_same_rows(spark_rows(back_docs.select(*docs.columns)), spark_rows(docs), "sessions")
    assert_same_rows(spark_rows(back_pages.select(*pages.columns)), spark_rows(pages), "pages")
    assert [tuple(r) for r in rng.collect()] == [(dt.date(2024, 6, 10), dt.date(2024, 6, 16))]
    assert sorted(os.path.basename(p) for p in glob.glob(f"{out}/session_docs/dt=*")) == [
        f"dt=2024-06-{d}" for d in range(10, 17)
    ]


def test_replace_touches_only_its_day(spark, small_dir):
    out = fresh()
    table = f"{out}/session_table"
    landed = Landed(spark, small_dir)
    for day in [dt.date(2024, 6, 12), dt.date(2024, 6, 13)]:
        warehouse.load_day(sessions.build_session_table(landed, day, day), table, day, "append")
    before = {p: os.stat(p).st_mtime_ns for p in glob.glob(f"{table}/dt=2024-06-13/*")}
    x = dt.date(2024, 6, 12)
    for _ in range(2):
        warehouse.load_day(sessions.build_session_table(landed, x, x), table, x, "replace")
    after = {p: os.stat(p).st_mtime_ns for p in glob.glob(f"{table}/dt=2024-06-13/*")}
    assert before == after
    once = sessions.build_session_table(landed, x, x).count()
    assert warehouse.read_table(spark, table).where(F.col("dt") == x).count() == once


def test_json_lines_write_every_column_and_nulls(spark, small_dir):
    out = fresh()
    back = daily.jsonl_roundtrip(spark, small_dir, "2024-06-12", out)
    lines = [json.loads(line) for f in glob.glob(f"{out}/session_table/*.json") for line in open(f)]
    assert lines and all(list(obj) == schemas.SESSION_COLUMNS for obj in lines)
    assert all(obj["start_time"] is None or obj["start_time"].endswith("Z") for obj in lines)
    assert back.count() == len(lines)
    summary = [json.loads(line) for f in glob.glob(f"{out}/daily_summary/*.json") for line in open(f)]
    assert all(list(obj) == schemas.DAILY_SUMMARY.fieldNames() for obj in summary)


def test_weekly_metrics_written_as_one_array(spark, small_dir):
    out = fresh()
    weekly.weekly_daily_metrics(spark, small_dir, "2024-07-01", out)
    files = glob.glob(f"{out}/metrics/part-*")
    assert len(files) == 1
    records = json.load(open(files[0]))
    assert isinstance(records, list) and [r["date"] for r in records] == sorted(r["date"] for r in records)


def test_json_lines_keep_nulls_and_microseconds(spark):
    out = fresh()
    df = spark.createDataFrame(
        [("a", None, dt.datetime(2024, 6, 12, 1, 2, 3, 456789, tzinfo=dt.timezone.utc), "é")],
        "k string, n double, t timestamp, u string",
    )
    snapshots.write_json_lines(df, out)
    text = "".join(open(f, encoding="utf-8").read() for f in glob.glob(f"{out}/*.json"))
    assert '"n":null' in text and '"t":"2024-06-12T01:02:03.456789Z"' in text and '"u":"é"' in text

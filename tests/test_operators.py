"""Operators on small hand-made landed tables with odd rows."""

from __future__ import annotations

import datetime as dt

import pytest
from builders import land, page, record, run, session
from pyspark.sql import functions as F

from kioskpulse.operators import metrics
from kioskpulse.plans import sessions, star, summaries


@pytest.fixture(scope="module")
def landed(spark):
    docs = [
        session("d1", "abc123", amount=35000),
        session("d1", "abc123", amount=35000),  # the same response ingested twice
        session("d2", "def456", page="result"),
        session("d3", "ghi789", page="Result "),
        session("d4", "jkl012", paid=False),
        session("d5", "mno345", paid=None),
        session("d6", "pqr678", payment_missing=True),
        session("d7", "stu901", start="10:00:00"),
        session("d8", "vwx234", start="junk", amount=None),
        session("d9", "def456", run_id=9),  # a superseded run of the same day
    ]
    pages = [
        page(1, [record("abc123_01_a", 100), record("gif/abc123_b", None), record("abc123_def456_c", 300)],
             next_cursor="c1"),
        page(2, None, cursor="c1", status=420, error="slow down"),
        page(3, [record("abc123_01_a", 100), record(None), record("ab")], cursor="c1"),
    ]
    runs = [run(1, "2024-06-12", started="2024-06-13T00:30:00"), run(9, "2024-06-12", started="2024-06-12T23:00:00")]
    return land(spark, docs, pages, runs)


def test_paid_filter_is_exact(spark, landed):
    ids = sorted(r["_id"] for r in sessions.filter_paid_results(spark, landed).collect())
    assert ids == ["d1", "d1", "d7", "d8"]


def test_rollup_skip_and_zero(spark, landed):
    skip = {r["session_id"]: r for r in sessions.asset_rollup(spark, landed).collect()}
    zero = {r["session_id"]: r for r in sessions.asset_rollup(spark, landed, null_bytes="zero").collect()}
    # abc123 has records 100, 300 and the copy 100 (the gif record's key is gif/ab).
    assert skip["abc123"]["total_images"] == 3 and skip["abc123"]["avg_bytes"] == pytest.approx(500 / 3)
    assert skip["gif/ab"]["total_bytes"] == 0 and skip["gif/ab"]["avg_bytes"] is None
    assert zero["gif/ab"]["avg_bytes"] == 0.0
    assert None not in skip and "ab" in skip


def test_session_table_keeps_every_paid_row(spark, landed):
    rows = sessions.session_table(spark, landed).collect()
    assert len(rows) == 4
    d7 = [r for r in rows if r["id"] == "d7"][0]
    assert d7["start_time"] is None and d7["duration"] is None and d7["total_images"] == 0.0
    d1 = [r for r in rows if r["id"] == "d1"]
    assert len(d1) == 2 and d1[0]["total_images"] == 3.0 and d1[0]["uploaded_images"] == "[]"


def test_substring_match_pairs_each_copy_once(spark, landed):
    pairs = star.join_assets_contains(spark, landed).collect()
    d1 = [p for p in pairs if p["_id"] == "d1"]
    # Two session rows x four records containing abc123 (incl. gif/ and the repeated copy).
    assert len(d1) == 8
    no_match = [p for p in pairs if p["_id"] == "d7"]
    assert len(no_match) == 1 and no_match[0]["page_id"] is None


def test_semi_join_lists_records_once(spark, landed):
    kept = star.semi_join_assets(spark, landed).collect()
    assert sorted((r["page_id"], r["position"]) for r in kept) == [(1, 0), (1, 1), (1, 2), (3, 0)]


def test_nested_table_lists_and_stats(spark, landed):
    rows = {r["id"]: r for r in star.nested_session_table(spark, landed).collect()}
    d1 = rows["d1"]
    assert [a["public_id"] for a in d1["uploaded_images"]] == sorted(
        ["abc123_01_a", "gif/abc123_b", "abc123_def456_c", "abc123_01_a"],
        key=lambda p: f"asset-{p}",
    )
    assert d1["total_bytes"] == 500.0 and d1["avg_bytes"] == pytest.approx(500 / 3)
    assert rows["d7"]["uploaded_images"] == [] and rows["d7"]["total_bytes"] == 0.0
    assert rows["d7"]["use_retry"] is False


def test_combined_summary_equals_three_way_join(spark, landed):
    one = summaries_rows(star.combined_summary(spark, landed))
    nested = star.build_nested(sessions.Landed(spark, landed))
    from kioskpulse.operators import star as star_ops

    parts = [star_ops.sales_summary(nested), star_ops.behavior_summary(nested), star_ops.operations_summary(nested)]
    three = parts[0].join(parts[1], "date", "full").join(parts[2], "date", "full")
    assert one == summaries_rows(three)


def summaries_rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_daily_revenue_law(spark, landed):
    table = sessions.session_table(spark, landed)
    dated = table.where(F.col("start_time").isNotNull()).agg(F.sum("transaction_amount")).first()[0]
    summary = summaries.daily_summary(spark, landed).agg(F.sum("transaction_amount")).first()[0]
    assert dated == summary


def test_rolling_and_kpis_count_rows_not_days(spark):
    days = [dt.date(2024, 6, 1) + dt.timedelta(days=2 * i) for i in range(8)]
    m = spark.createDataFrame(
        [(d, i + 1, 1, 1.0, 1.0, 1) for i, d in enumerate(days)],
        "date date, daily_revenue bigint, total_transactions bigint, total_duration double, daily_images double, "
        "total_discounts bigint",
    )
    rolled = metrics.rolling_averages(m).orderBy("date").collect()
    assert rolled[-1]["daily_revenue_7day_avg"] == 5.0
    kpis = metrics.last_week_kpis(metrics.last_n_days(m)).collect()
    assert (kpis[0]["metric"], kpis[0]["total"], kpis[0]["daily_average"]) == ("daily_revenue", 35.0, 5.0)


def test_avg_bytes_are_unweighted_means(spark):
    rows = spark.createDataFrame(
        [("2024-06-12T10:00:00Z", 400.0, 200.0, 2.0), ("2024-06-12T11:00:00Z", 0.0, 0.0, 0.0)],
        "s string, total_bytes double, avg_bytes double, total_images double",
    ).select(
        F.to_timestamp("s").alias("start_time"), "total_bytes", "avg_bytes", "total_images",
        F.lit(1).cast("bigint").alias("transaction_amount"), F.lit(0).cast("bigint").alias("discount"),
        F.lit(1.0).alias("duration"), F.lit(1).cast("bigint").alias("copies"), F.lit(0.0).alias("total_pixels"),
        F.lit(0.0).alias("avg_pixels"),
    )
    s = metrics.daily_summary(rows).first()
    m = metrics.daily_metrics(rows).first()
    assert s["avg_bytes"] == 100.0 and m["avg_bytes_per_session"] == 200.0


def test_preview_rows_is_an_ordered_top_n(spark, landed):
    from kioskpulse.operators.quality import preview_rows

    rows = preview_rows(sessions.session_table(spark, landed), ["id"], 2).collect()
    assert [r["id"] for r in rows] == ["d1", "d1"]


def test_a_hot_code_holding_a_third_of_all_rows(spark):
    # Made-up landed day: one session code carries a third of the sessions and
    # of the assets; results must stay whole and exact.
    docs = [session(f"h{i}", "hot001", amount=1000) for i in range(300)]
    docs += [session(f"c{i}", f"c{i:05d}", amount=10) for i in range(600)]
    records = [record(f"hot001_{i:02d}_x", 1) for i in range(200)] + [record(f"c{i:05d}_01_y", 2) for i in range(400)]
    pages = [page(p + 1, records[p * 50:(p + 1) * 50], next_cursor=None) for p in range(12)]
    folder = land(spark, docs, pages, [run(1, "2024-06-12")])
    table = sessions.session_table(spark, folder)
    hot = table.where(F.col("session_id") == "hot001").agg(F.count("*"), F.min("total_images"), F.max("total_images"))
    assert tuple(hot.first()) == (300, 200.0, 200.0)
    stats = star.matched_asset_stats(spark, folder).agg(F.sum("total_bytes")).first()[0]
    assert stats == 300 * 200 * 1 + 400 * 2
    pairs = star.join_assets_contains(spark, folder).count()
    assert pairs == 300 * 200 + 400 + 200


def test_a_code_twice_in_one_public_id_pairs_once(spark):
    # Made-up record whose public id holds the session code twice.
    folder = land(spark, [session("t1", "zz9zz9")], [page(1, [record("zz9zz9_zz9zz9_a", 7)])], [run(1, "2024-06-12")])
    pairs = star.join_assets_contains(spark, folder).collect()
    assert [(p["_id"], p["page_id"], p["position"]) for p in pairs] == [("t1", 1, 0)]
    assert star.matched_asset_stats(spark, folder).first()["total_bytes"] == 7.0

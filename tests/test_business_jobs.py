"""Jobs on payments, files, usage and history over small made-up tables, with results stated by hand."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from builders import land, page, record, run, session, ts
from conftest import data_dir
from pyspark.sql import functions as F

from kioskpulse.operators import matching, ownership, usage
from kioskpulse.plans import history, media, payments, summaries
from kioskpulse.plans import usage as usage_jobs
from kioskpulse.streaming.sales import SalesMonitor

DAY = "2024-06-12"
NEXT = "2024-06-13"


def at(clock: str, day: str = DAY) -> str:
    return f"{day}T{clock}:00Z"


def rows(df, *columns):
    return sorted(tuple(r) for r in (df.select(*columns) if columns else df).collect())


def test_files_belong_to_the_latest_session_of_their_code(spark):
    folder = land(
        spark,
        [session("early", "AAAAAA", start=at("10:00")), session("late", "AAAAAA", start=at("15:00"), paid=None, page="Home"),
         session("twin", "AAAAAA", start=at("15:00")), session("other", "BBBBBB", start=at("16:00"))],
        [page(1, [record("AAAAAA_1", created=at("14:00")), record("gif/AAAAAA_2", created="2024-06-12T15:00:02.500Z"),
                  record("AAAAAA_3", created=at("09:59")), record("AAAAAA_BBBBBB", created=at("17:00")),
                  record(None, created=at("17:00")), record("AAAAAA_5", created="undefined"), record("AAAAAA_6", created=at("03:00", NEXT))])],
        [run(1, DAY)])
    found = rows(media.asset_attribution(spark, folder), "position", "document_id", "session_code", "delay_seconds")
    assert found == [(0, "early", "AAAAAA", 14400.0), (1, "late", "AAAAAA", 2.5), (2, None, None, None), (3, "other", "BBBBBB", 3600.0),
                     (4, None, None, None), (5, None, None, None), (6, "late", "AAAAAA", 43200.0)]


def test_a_code_in_constant_use_is_divided_by_time(spark):
    base = 1_718_150_400
    seconds = spark.range(0, 40_000, 7).select(F.lit("000000").alias("code"), F.timestamp_seconds(F.col("id") + base).alias("at"), F.col("id").cast("string").alias("value"))
    moments = spark.range(0, 50_000, 3).select(F.lit("000000").alias("code"), F.timestamp_seconds(F.col("id") + base).alias("at"))
    found = ownership.latest_before(seconds, moments).select((F.unix_seconds("at") - base).alias("at"), F.col("value").cast("long")).collect()
    assert len(found) == 16_667
    assert all(r.value == min(r.at // 7 * 7, 39_998) for r in found)


def test_storage_counts_a_file_once_under_its_first_listing(spark):
    folder = land(
        spark, [session("a", "AAAAAA"), session("b", "BBBBBB", paid=False, day=NEXT, run_id=2)],
        [page(1, [record("gif/AAAAAA_1", 10, asset_id="x"), record("CCCCCC_1", None, asset_id="y")]),
         page(2, [record("BBBBBB_1", 99, asset_id="x"), record("BBBBBB_2", 5, asset_id="z")], day=NEXT, run_id=2)],
        [run(1, DAY), run(2, NEXT)])
    first, second = dt.date(2024, 6, 12), dt.date(2024, 6, 13)
    assert rows(media.storage_growth(spark, folder)) == [
        (first, "none", 1, 0, 1, 0), (first, "paid", 1, 10, 1, 10), (first, "unpaid", 0, 0, 0, 0),
        (second, "none", 0, 0, 1, 0), (second, "paid", 0, 0, 1, 10), (second, "unpaid", 1, 5, 1, 5)]


def test_only_texts_that_could_be_codes_are_matched(spark):
    codes = spark.createDataFrame([("AB12",), ("ABC",), ("é1A",), ("",), (None,)], "id string")
    form = matching.code_form(codes)
    assert form == matching.CodeForm((3, 4), "12ABCé")
    files = spark.createDataFrame([("x/AB12_ABC-é1A",), ("AB",), (None,)], "public_id string")
    assert rows(matching.asset_candidates(files, form), "code") == [("AB1",), ("AB12",), ("ABC",), ("B12",), ("é1A",)]


def test_reported_revenue_against_payments(spark):
    folder = land(
        spark,
        [session("a", "AAAAAA", amount=10), session("a", "AAAAAA", amount=10), session("b", "BBBBBB", amount=5, start="junk"),
         session("c", "CCCCCC", amount=7, page="Result "), session("d", "DDDDDD", amount=100, paid=False), session("e", "EEEEEE", amount=None)],
        [page(1, [])], [run(1, DAY), run(2, NEXT)])
    assert rows(payments.revenue_reconciliation(spark, folder)) == [
        (dt.date(2024, 6, 12), 25, 10, 5, 7, 22), (dt.date(2024, 6, 13), 0, 0, 0, 0, 0)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_revenue_laws(spark, scale):
    folder = data_dir(scale)
    days = payments.revenue_reconciliation(spark, folder).collect()
    assert all(d.collected == d.reported - d.repeated + d.not_completed for d in days)
    reported = summaries.daily_summary(spark, folder).agg(F.sum("transaction_amount")).first()[0]
    assert sum(d.reported - d.undated for d in days) == reported


def test_missing_photos(spark):
    links = ["u1", "u2", "u3", "u3", None]
    folder = land(
        spark,
        [session("a", "AAAAAA", urls=links), session("b", "BBBBBB", urls=["u1"]), session("c", "CCCCCC"),
         session("d", "DDDDDD", urls=["u1", "u2"]), session("d", "DDDDDD", urls=["u1"], fetched="2024-06-12T01:00:00")],
        [page(1, [record("AAAAAA_1", asset_id="x"), record("AAAAAA_2", asset_id="y"), record("AAAAAA_1", asset_id="x"),
                  record("AAAAAA_3", asset_id="v", kind="video"), record("gif/AAAAAA", asset_id="g"), record("BBBBBB_1")])],
        [run(1, DAY)])
    assert rows(payments.delivery_gaps(spark, folder), "_id", "order_id", "links", "photos", "missing") == [
        ("a", "ORD-AAAAAA", 3, 2, 1), ("d", "ORD-DDDDDD", 2, 0, 2)]


def test_refund_reasons(spark):
    failed = {"startTime": at("10:00"), "errorMsg": ""}
    folder = land(
        spark,
        [session("a", "AAAAAA", page="Payment"), session("b", "AAAAAA", progress=failed), session("c", "CCCCCC", page=None),
         session("d", "AAAAAA"), session("e", "EEEEEE", paid=False), session("f", None)],
        [page(1, [record("AAAAAA_1")])], [run(1, DAY)])
    assert rows(payments.refund_candidates(spark, folder), "_id", "reasons") == [
        ("a", ["not_completed"]), ("b", ["error"]), ("c", ["not_completed", "no_photos"]), ("f", ["no_photos"])]


def test_preference_subtotals(spark):
    folder = land(
        spark,
        [session("a", "AAAAAA", lang="EN", look="Sépia", amount=10, copies=2), session("b", "BBBBBB", lang="en ", look="sepia", amount=None),
         session("c", "CCCCCC", lang=None, look="\tSépia", amount=1, start=at("10:00", "2024-06-17")), session("d", "DDDDDD", start=None)],
        [page(1, [])], [run(1, DAY)])
    cube = {tuple(r)[:3]: tuple(r)[3:] for r in usage_jobs.preference_cube(spark, folder).collect()}
    one, two = dt.date(2024, 6, 10), dt.date(2024, 6, 17)
    assert cube[one, "en", "sepia"] == (2, 10, 3) and cube[two, "unknown", "sepia"] == (1, 1, 1)
    assert cube[None, None, "sepia"] == cube[None, None, None] == (3, 11, 4)
    assert len(cube) == 2 * 4 + 2 * 2 + 2  # all with both keys or one of them, and the two without week and language
    assert usage.preference_cube(spark.createDataFrame([], "start_time timestamp, lang string, filter_fn string, transaction_amount long, copies long")).count() == 0


def test_way_to_the_result(spark):
    folder = land(
        spark,
        [session("a", "AAAAAA", page=" result", amount=5), session("b", "BBBBBB", page="Payment", paid=None, amount=9),
         session("c", "CCCCCC", page="Home", payment_missing=True), session("d", "000000"), session("e", "EEEEEE", page="Menu"), session("f", "FFFFFF", start=None)],
        [page(1, [])], [run(1, DAY)])
    found = rows(usage_jobs.checkout_funnel(spark, folder), "position", "screen", "reached", "reached_share", "stopped", "paid", "unpaid_amount")
    assert found == [(1, "Home", 3, 1.0, 1, 0, 0), (2, "Capture", 2, 2 / 3, 0, 0, 0), (3, "Filter", 2, 2 / 3, 0, 0, 0),
                     (4, "Payment", 2, 2 / 3, 1, 0, 9), (5, "Result", 1, 1 / 3, 1, 1, 0)]


def test_kiosks_busy_at_one_time(spark):
    spans = [("10:00", "10:10"), ("10:05", "10:20"), ("10:10", "10:15"), ("12:30", "14:00"), ("11:00", "11:00")]
    folder = land(spark, [session(str(i), f"AAAAA{i}", start=at(a), end=at(b)) for i, (a, b) in enumerate(spans)], [page(1, [])], [run(1, DAY)])
    hours = {r.hour.hour: (r.peak, r.peak_at and r.peak_at.strftime("%H:%M"), r.average) for r in usage_jobs.kiosks_in_use(spark, folder).collect()}
    assert len(hours) == 24
    assert hours[10] == (2, "10:05", 0.5) and hours[11] == (0, None, 0.0)
    assert hours[12] == (1, "12:30", 0.5) and hours[13] == (1, "13:00", 1.0) and hours[14] == (0, None, 0.0)


def test_merges_are_logged_and_continued(spark):
    out = tempfile.mkdtemp(prefix="merge-log-")
    docs = [session("a", "AAAAAA", amount=10), session("b", "BBBBBB", amount=20),
            session("b", "BBBBBB", amount=25, run_id=2, fetched="2024-06-14T01:00:00"), session("c", "CCCCCC", amount=1, run_id=2),
            session("a", "AAAAAA", amount=99, run_id=3, fetched="2024-06-11T01:00:00"), session("d", "DDDDDD", run_id=4)]
    runs = [run(1, DAY), run(2, DAY, "2024-06-14T00:30:00"), run(3, DAY, "2024-06-15T00:30:00"), run(4, NEXT, finished=None)]
    columns = ("run_id", "incoming", "inserted", "updated", "ignored", "table_rows", "table_revenue")
    expected = [(1, 2, 2, 0, 0, 2, 30), (2, 2, 1, 1, 0, 3, 36), (3, 1, 0, 0, 1, 3, 36)]
    first = land(spark, docs, [page(1, [])], runs[:1])
    assert rows(history.session_merge_log(spark, first, out), *columns) == expected[:1]
    every = land(spark, docs, [page(1, [])], runs)
    assert rows(history.session_merge_log(spark, every, out), *columns) == expected
    assert rows(history.session_merge_log(spark, every, out), *columns) == expected
    assert rows(history.session_merge_log(spark, every, out, runs=[3]), *columns) == [*expected, expected[2]]
    assert rows(history.session_merge_log(spark, every), *columns) == expected


def test_document_states_over_time(spark):
    out = tempfile.mkdtemp(prefix="history-")
    moved = {"endTime": at("10:05"), "startTime": at("10:00")}
    turned = dict(reversed(moved.items()))
    docs = [session("a", "AAAAAA", progress=moved), session("a", "AAAAAA", progress=moved),
            session("a", "AAAAAA", progress=turned, run_id=2, fetched="2024-06-14T01:00:00"),
            session("a", "AAAAAA", page="result", progress=moved, run_id=3, fetched="2024-06-15T01:00:00"),
            session("b", "BBBBBB", payment_missing=True),
            session("a", "AAAAAA", page="Home", progress=moved, run_id=4, fetched="2024-06-13T12:00:00")]
    runs = [run(i, DAY, f"2024-06-1{i + 2}T00:30:00") for i in (1, 2, 3, 4)]

    def versions(*known, into=None):
        found = history.session_history(spark, land(spark, docs, [page(1, [])], list(known)), into)
        return rows(found, "_id", "version", "page", F.day("valid_from"), F.day("valid_to"), "runs")

    three = [("a", 1, "Result", 13, 15, 2), ("a", 2, "result", 15, None, 1), ("b", 1, "Result", 13, None, 1)]
    assert versions(*runs[:1], into=out) == [("a", 1, "Result", 13, None, 1), ("b", 1, "Result", 13, None, 1)]
    assert versions(*runs[:3], into=out) == three
    late = [("a", 1, "Result", 13, 13, 1), ("a", 2, "Home", 13, 14, 1), ("a", 3, "Result", 14, 15, 1), ("a", 4, "result", 15, None, 1), three[2]]
    assert versions(*runs, into=out) == late == versions(*runs)


def test_restated_summaries(spark):
    docs = [session("a", "AAAAAA", amount=100), session("b", "BBBBBB", NEXT, 2, amount=30),
            session("a", "AAAAAA", run_id=3, amount=90), session("x", "XXXXXX", run_id=4, amount=1)]
    runs = [run(1, DAY), run(2, NEXT, "2024-06-14T00:30:00", "2024-06-14T01:30:00"), run(3, DAY, "2024-06-15T00:30:00", "2024-06-15T01:30:00"),
            run(4, DAY, "2024-06-12T00:30:00", "2024-06-16T01:30:00")]
    found = history.summary_restatements(spark, land(spark, docs, [page(1, [])], runs))
    assert rows(found, "run_id", "revenue", "transactions", "revenue_change", "transactions_change") == [(1, 100, 1, 100, 1), (2, 130, 2, 30, 1), (3, 120, 2, -10, 0)]


def test_sales_anomalies_are_exact(spark):
    hours = spark.createDataFrame([(ts("2024-05-06T10:00:00") + dt.timedelta(weeks=w),) for w in range(4)], "hour timestamp")
    for last, expected in ((4, False), (5, True)):
        sales = spark.createDataFrame([(ts("2024-05-13T10:00:00"), 1), (ts("2024-05-20T10:00:00"), 2), (ts("2024-05-27T10:00:00"), last)], "hour timestamp, sales long")
        found = usage.sales_anomalies(sales, hours).orderBy("hour").collect()
        assert [tuple(r)[1:] for r in found] == [(0, 0, None, False), (1, 1, 0.0, False), (2, 2, 0.5, False), (last, 3, 1.0, expected)]


def test_sales_check_revises_hours(spark):
    """A late document and a repeated extract change hours that were judged before."""
    out = tempfile.mkdtemp(prefix="sales-")

    def step(docs, runs):
        folder = land(spark, docs, [page(1, [])], runs)
        spark.read.parquet(f"{folder}/session_docs.parquet").write.mode("append").parquet(f"{out}/landing")
        found = SalesMonitor(spark, f"{out}/landing", f"{folder}/extract_runs.parquet", out).run()
        return {r.hour.hour: r.sales for r in found.where("sales > 0").collect()}

    assert step([session("a", "AAAAAA"), session("a", "AAAAAA"), session("b", "BBBBBB")], [run(1, DAY, finished=None)]) == {}
    assert step([session("c", "CCCCCC", NEXT, 2)], [run(1, DAY), run(2, NEXT)]) == {10: 3}
    assert step([session("a", "AAAAAA", run_id=3, start=at("11:00"))], [run(1, DAY), run(2, NEXT), run(3, DAY, "2024-06-15T00:30:00")]) == {10: 1, 11: 1}


def test_demand_forecast_learns_from_the_past_only(spark):
    folder = data_dir("sf0.01")
    found = usage_jobs.hourly_demand_forecast(spark, folder).collect()
    real = {r.hour: r.sales for r in usage.hourly_sales(usage_jobs.paid_sessions(usage_jobs.Landed(spark, folder))).collect()}
    assert len(found) == 168 and min(r.predicted_sales for r in found) >= 0
    errors = [sum((real.get(r.hour, 0) - r[c]) ** 2 for r in found) for c in ("predicted_sales", "week_before")]
    assert errors[0] < 0.6 * errors[1]
    docs = [session(str(i), f"{i:06}", day, start=at("10:00", day)) for i, day in enumerate(["2024-06-12", "2024-06-19", "2024-06-20", "2024-06-26"])]
    small = land(spark, docs, [page(1, [])], [run(1, d) for d in ("2024-06-10", "2024-06-12", "2024-06-19", "2024-06-20", "2024-06-26")])
    week = {(r.hour.isoweekday(), r.hour.hour): (r.predicted_sales, r.week_before) for r in usage_jobs.hourly_demand_forecast(spark, small, "2024-06-24").collect()}
    assert week[3, 10] == pytest.approx((2, 1)) and week[4, 10] == pytest.approx((1, 1)) and week[1, 10] == (0, 0)

"""Single steps of the kiosk jobs on one small made-up day, with results stated by hand."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from builders import land, page, record, run, session

from kioskpulse import schemas
from kioskpulse.functions import format_date
from kioskpulse.operators import forecast, metrics, quality, reports
from kioskpulse.plans import daily, sessions, star

DAY = dt.date(2024, 6, 12)


@pytest.fixture(scope="module")
def landed(spark):
    """a: two images, one of unknown size; b: a session ending before it starts; c: no payment fields; d: no valid start."""
    docs = [
        session("a", "AAAAAA", amount=100, discount=10, copies=2, retry=True, retry_count=3, urls=["u"]),
        session("b", "BBBBBB", amount=50, discount=None, copies=None, retry=False, retry_count=3, start="2024-06-12T11:00:00Z", end="2024-06-12T10:59:58.500Z"),
        session("c", "CCCCCC", amount=None, copies=4, retry=None, retry_count=None, end=None),
        session("d", "DDDDDD", amount=7, start="12:00:00"),
    ]
    pages = [page(1, [record("AAAAAA_1", 300, 40), record("gif/AAAAAA_2", None, 20), record(None, 5, 5), record("BBBBBB_1", 100, None)])]
    return land(spark, docs, pages, [run(1, "2024-06-12")])


def by_id(df, key="_id"):
    return {r[key]: tuple(v for c, v in r.asDict().items() if c != key) for r in df.collect()}


def test_options_and_retries(spark, landed):
    found = by_id(sessions.flatten_options(spark, landed))
    assert found == {"a": ("id", "none", 2, True, 3), "b": ("id", "none", None, False, 0), "c": ("id", "none", 4, False, 0), "d": ("id", "none", 1, False, 0)}
    assert by_id(sessions.flatten_options(spark, landed, missing_retry=None))["c"] == ("id", "none", 4, None, 0)


def test_payments(spark, landed):
    found = by_id(sessions.flatten_payment(spark, landed))
    assert [found[i][:4] for i in "abc"] == [(True, 100, "ORD-AAAAAA", 10), (True, 50, "ORD-BBBBBB", 0), (True, None, "ORD-CCCCCC", 0)]


def test_asset_nulls_are_filled_after_the_key_is_taken(spark, landed):
    found = sorted(tuple(r)[2:] for r in sessions.fill_asset_nulls(spark, landed).collect() if r.public_id in ("unknown", "gif/AAAAAA_2"))
    assert found == [("gif/AAAAAA_2", "gif/AA", 0, 20), ("unknown", None, 5, 5)]


def test_facts_and_dimensions(spark, landed):
    facts = by_id(star.fact_sessions(spark, landed), "session_id")
    start = dt.datetime(2024, 6, 12, 10)
    assert facts["AAAAAA"] == (start, 300.0, 100, 10, 3, 2, 300.0, 300.0, 60.0, 30.0)
    assert facts["BBBBBB"][1:] == (-1.5, 50, 0, 0, None, 100.0, 100.0, 0.0, None)
    assert facts["DDDDDD"][:2] == (None, None) and facts["DDDDDD"][6:] == (0.0, 0.0, 0.0, 0.0)
    dims = {r.session_id: r for r in star.dim_sessions(spark, landed).collect()}
    assert dims["AAAAAA"].app_start_time == dt.datetime(2024, 6, 12, 9, 55) and dims["AAAAAA"].expiry_time == dt.datetime(2024, 6, 12, 10, 15)
    assert [i.public_id for i in dims["AAAAAA"].uploaded_images] == ["AAAAAA_1", "gif/AAAAAA_2"]
    assert dims["CCCCCC"].use_retry is None and dims["CCCCCC"].uploaded_images == []


def test_summaries_of_one_day(spark, landed):
    sales, behaviour = (DAY, 150, 10, 2), (DAY, 298.5, 149.25, 6, 3.0)
    assert tuple(star.sales_summary(spark, landed).first()) == sales
    assert tuple(star.behavior_summary(spark, landed).first()) == behaviour
    [row] = star.operations_summary(spark, landed).collect()
    assert (row.date, row.total_bytes, row.total_pixels, row.avg_pixels) == (DAY, 400.0, 60.0, 15.0) and row.avg_bytes == pytest.approx(400 / 3)
    combined = [tuple(r) for r in star.combined_summary(spark, landed).collect()]
    assert combined == [sales + behaviour[1:] + tuple(row)[1:]]
    assert [tuple(r) for r in star.star_schema_refresh(spark, landed, "2024-06-17", tempfile.mkdtemp(prefix="star-")).collect()] == combined


def test_daily_report_text(spark, landed):
    [row] = daily.daily_report(spark, landed).collect()
    # The animation belongs to another key in the daily table, so only two files count.
    assert tuple(row) == ("2024-06-12", "2024-06-12", "150", "10", "2", "298.50", "149.25", "6", "3.00", "400.00", "133.33", "40.00", "13.33")


def test_column_profiles(spark):
    rows = spark.createDataFrame([(1.0, "x"), (2.0, None), (4.0, None), (None, "y")], "v double, t string")
    assert [tuple(r) for r in quality.profile_nulls(rows).collect()] == [(1, "v", "DOUBLE", 1, 4), (2, "t", "STRING", 2, 4)]
    [row] = quality.profile_describe(rows, ["v"]).collect()
    assert tuple(row)[:3] == ("v", 3, pytest.approx(7 / 3)) and tuple(row)[4:] == (1.0, 1.5, 2.0, 3.0, 4.0)
    assert row.std == pytest.approx((7 / 3) ** 0.5)
    common = spark.createDataFrame([(5.0,)] * 90 + [(float(i),) for i in range(10)], "v double")
    assert tuple(quality.profile_describe(common, ["v"]).first())[4:] == (0.0, 5.0, 5.0, 5.0, 9.0)
    [sketch] = quality.profile_quantiles_approx(common, ["v"]).collect()
    assert tuple(sketch) == ("v", 100, 5.0, 5.0, 5.0)


def test_quartiles_by_narrowing_gaps(spark):
    # 0, 3, 6, ... 29,997 in mixed order beside a column in which 7 fills all ranks from 1,000 to 8,999.
    rows = spark.range(10_000, numPartitions=7).selectExpr(
        "double(id * 7919 % 10000 * 3) as a", "if(id < 8000, 7D, if(id < 9000, -double(id), double(id))) as b", "double(null) as c")
    found = [tuple(r) for r in quality.profile_describe(rows, ["a", "b", "c"], few=20, accuracy=50).collect()]
    assert found[0][4:] == (0.0, 7499.25, 14998.5, 22497.75, 29997.0)
    assert found[1][4:] == (-8999.0, 7.0, 7.0, 7.0, 9999.0)
    assert found[2] == ("c", 0) + (None,) * 7
    ranks = {0, 999, 1000, 8999, 9000, 9999}
    assert quality.values_at_ranks(rows, {"b": ranks}, {"b": 10_000}, few=5, accuracy=20) == {
        ("b", 0): -8999.0, ("b", 999): -8000.0, ("b", 1000): 7.0, ("b", 8999): 7.0, ("b", 9000): 9000.0, ("b", 9999): 9999.0}


def test_calendar_and_dates(spark):
    days = spark.createDataFrame([(dt.date(2024, 6, 16),), (dt.date(2024, 7, 1),)], "date date")
    assert [tuple(r) for r in metrics.calendar_features(days).orderBy("date").collect()] == [(dt.date(2024, 6, 16), 6, 6, 16, 1), (dt.date(2024, 7, 1), 0, 7, 1, 0)]
    assert [r[0] for r in days.select(format_date("date")).collect()] == ["2024-06-16", "2024-07-01"]


def test_means_fill_gaps_and_last_values_carry_on(spark):
    gaps = spark.createDataFrame([(1.0, None), (None, None), (4.0, None)], "month double, day double")
    assert sorted(tuple(r) for r in forecast.impute_mean(gaps, ["month", "day"]).collect()) == [(1.0, None), (2.5, None), (4.0, None)]
    history = spark.createDataFrame([(dt.date(2024, 6, 29), 1.0, 2.0, 3.0, 4.0), (dt.date(2024, 6, 30), 5.0, 6.0, 7.0, None)],
                                    "date date, " + ", ".join(f"{c} double" for c in schemas.ROLLING_COLUMNS))
    carried = forecast.future_features(spark, dt.date(2024, 7, 1), 2, "last", history).orderBy("date").collect()
    assert [tuple(r) for r in carried] == [(dt.date(2024, 7, 1), 0, 7, 1, 0, 5.0, 6.0, 7.0, None), (dt.date(2024, 7, 2), 1, 7, 2, 0, 5.0, 6.0, 7.0, None)]
    assert tuple(forecast.future_features(spark, dt.date(2024, 7, 6), 1).first())[1:] == (5, 7, 6, 1, 0.0, 0.0, 0.0, 0.0)


def test_weekly_report_texts(spark):
    kpis = spark.createDataFrame([(1, "daily_revenue", 1234567.0, 176366.714), (2, "total_duration", None, None), (3, "total_transactions", 21.0, 3.0)],
                                 "position int, metric string, total double, daily_average double")
    texts = [tuple(r) for r in reports.weekly_kpi_report(kpis).collect()]
    assert texts[0][2:] == ("Rp 1,234,567.00", "Rp 176,366.71") and texts[1] == (2, "Session Duration", "N/A", "N/A")
    assert texts[2] == (3, "Transactions", "21.00", "3.00")
    ahead = spark.createDataFrame([(dt.date(2024, 7, 2), None, 2.0, 0.0, 1.5, 0.0), (dt.date(2024, 7, 1), 1234.125, 1.0, 0.0, 1000.0, 0.0)], schemas.FORECAST)
    assert [tuple(r) for r in reports.weekly_forecast_report(ahead).collect()] == [
        ("2024-07-01", "Rp 1,234.12", "1.00", "1,000.00"), ("2024-07-02", "N/A", "2.00", "1.50")]

"""Jobs over the smallest test tables: loads, restarts, forecasts and plan shape."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from builders import land, page, record, run, session
from compare import assert_same_rows, spark_rows
from pyspark.sql import functions as F

from kioskpulse import schemas
from kioskpulse.plans import daily, sessions, star, weekly
from kioskpulse.sources.landed import Landed

AS_OF = "2024-07-01"


def fresh() -> str:
    return tempfile.mkdtemp(prefix="kioskpulse-job-")


def shape(schema):
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


class Stop(Exception):
    pass


def test_replace_is_idempotent_and_append_duplicates(spark, small_dir):
    appended = daily.session_table_append(spark, small_dir, out=fresh())
    replaced = daily.session_table_replace_day(spark, small_dir, out=fresh())
    x = appended.where(F.col("dt") == dt.date(2024, 6, 12)).count()
    y = replaced.where(F.col("dt") == dt.date(2024, 6, 12)).count()
    assert x == 2 * y


def test_daily_job_on_an_empty_day(spark, small_dir):
    outputs = daily.run_daily(spark, small_dir, "2030-01-01", fresh())
    assert outputs.sessions.count() == 0 and outputs.summary.count() == 0 and outputs.report.count() == 0
    assert shape(outputs.sessions.schema) == shape(schemas.SESSION_TABLE)


def test_weekly_metrics_round_trip_through_json(spark, small_dir):
    direct = weekly.build_weekly_metrics(Landed(spark, small_dir), AS_OF)
    read_back = weekly.weekly_daily_metrics(spark, small_dir, AS_OF, fresh())
    assert shape(read_back.schema) == shape(schemas.WEEKLY_METRICS)
    assert sorted(map(tuple, direct.collect())) == sorted(map(tuple, read_back.collect()))


def test_forecast_laws_and_model_round_trip(spark, small_dir):
    out = weekly.run_weekly(spark, small_dir, AS_OF, fresh())
    pred = out.forecast.orderBy("date").collect()
    assert [r["date"] for r in pred] == [dt.date(2024, 7, 1) + dt.timedelta(days=i) for i in range(7)]
    for t in schemas.TARGETS:
        lo, hi = out.forecasters.ranges[t]
        for r in pred:
            assert r[f"predicted_{t}"] is not None and lo - 1e-9 <= r[f"predicted_{t}"] <= hi + 1e-9
    imp = out.importances.groupBy("target").agg(F.sum("importance").alias("s"), F.min("importance").alias("m"))
    for r in imp.collect():
        assert r["m"] >= 0 and (abs(r["s"] - 1) < 1e-9 or r["s"] == 0)
    again = weekly.model_roundtrip(spark, small_dir, AS_OF, fresh()).orderBy("date").collect()
    assert [tuple(r) for r in again] == [tuple(r) for r in pred]


def test_constant_target_is_predicted_exactly(spark):
    from kioskpulse.operators import forecast as fc

    rows = [
        (dt.date(2024, 6, 1) + dt.timedelta(days=i), i % 7, 6, i + 1, int(i % 7 >= 5), 1.0 * i, 2.0, 3.0, 4.0,
         float(i), 5.0, 0.1, 7.0, 0.3)
        for i in range(14)
    ]
    cols = ["date", *schemas.FEATURES, *schemas.TARGETS]
    train = spark.createDataFrame(rows, cols).select("date", *[F.col(c).cast("double") for c in cols[1:]])
    model = fc.train_forecasters(train)
    ranges = fc.target_ranges(train)
    pred = fc.forecast(model, fc.future_features(spark, dt.date(2024, 6, 15)), ranges).collect()
    assert all(r["predicted_total_transactions"] == 5.0 and r["predicted_avg_transaction_amount"] == 0.3 for r in pred)
    imp = fc.feature_importances(spark, model).where(F.col("target") == "total_transactions").collect()
    assert all(r["importance"] == 0.0 for r in imp)


def test_feature_matrix_names_missing_columns(spark, small_dir):
    from kioskpulse.operators import forecast as fc

    m = weekly.build_weekly_metrics(Landed(spark, small_dir), AS_OF).drop("month", "daily_images")
    with pytest.raises(ValueError, match="month.*daily_images"):
        fc.feature_matrix(m)


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_have_no_python_and_no_nested_loops(spark, small_dir):
    for df in [
        sessions.session_table(spark, small_dir),
        star.nested_session_table(spark, small_dir),
        star.join_assets_contains(spark, small_dir),
    ]:
        text = plan_text(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
        assert "NestedLoopJoin" not in text and "CartesianProduct" not in text


def test_day_range_reaches_the_scan(spark, small_dir):
    df = sessions.filter_date_range(spark, small_dir)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(dt,2024-06-17)" in text and "LessThanOrEqual(dt,2024-06-30)" in text


def test_forecast_errors_match_a_direct_computation(spark):
    from kioskpulse.plans.weekly import forecast_errors

    # Made-up forecasts and actual values for two weeks and two targets.
    d = [dt.date(2024, 6, 3) + dt.timedelta(days=i) for i in range(4)]
    forecasts = spark.createDataFrame(
        [(d[0], d[0], 10.0, 1.0), (d[0], d[1], 20.0, 2.0), (d[2], d[2], 5.0, None), (d[2], d[3], 0.0, 4.0)],
        "as_of date, date date, predicted_a double, predicted_b double",
    )
    actual = spark.createDataFrame([(d[0], 12, 0.0), (d[1], 18, 4.0), (d[2], 5, 1.0), (d[3], 2, 4.0)],
                                   "date date, a bigint, b double")
    got = {(r["as_of"], r["target"]): r for r in forecast_errors(forecasts, actual, ["a", "b"]).collect()}
    first = got[(d[0], "a")]
    assert first["days"] == 2 and first["mae"] == 2.0 and first["rmse"] == 2.0
    assert first["mape"] == pytest.approx((2 / 12 + 2 / 18) / 2)
    b0 = got[(d[0], "b")]
    assert b0["mae"] == 1.5 and b0["mape"] == 0.5  # the day with actual 0 is left out of the percentage
    assert got[(d[2], "b")]["days"] == 1


def test_scored_days_hold_all_their_sessions(spark):
    """A session counts on the day it started, also when it lands later; sessions of other days do not count."""
    docs = [session("a", "AAAAAA", amount=10), session("b", "BBBBBB", amount=5, day="2024-06-20", run_id=2),
            session("c", "CCCCCC", amount=7, start="2024-06-13T00:00:00Z"), session("d", "DDDDDD", amount=9, start=None)]
    pages = [page(1, [record("AAAAAA_1", 100)]), page(2, [record("BBBBBB_1", 30)], day="2024-06-20", run_id=2)]
    folder = land(spark, docs, pages, [run(1, "2024-06-12"), run(2, "2024-06-20")])
    day = dt.date(2024, 6, 12)
    [row] = weekly.metrics_of_days(Landed(spark, folder), day, day).collect()
    assert (row.date, row.daily_revenue, row.total_transactions) == (day, 15, 2)


def test_forecast_accuracy_scores_every_week(spark, small_dir):
    acc = weekly.forecast_accuracy(spark, small_dir, "2024-06-24", "2024-07-01", fresh())
    rows = acc.collect()
    assert {r["as_of"] for r in rows} == {dt.date(2024, 6, 24), dt.date(2024, 7, 1)}
    assert all(0 < r["days"] <= 7 and 0 <= r["mae"] <= r["rmse"] + 1e-9 for r in rows)


def test_forecast_backfill_laws(spark, small_dir):
    weeks = [dt.date(2024, 6, 24), dt.date(2024, 7, 1)]
    pred = weekly.weekly_forecast_backfill(spark, small_dir, weeks[0], weeks[-1], fresh()).collect()
    history = weekly.backfill_metrics(Landed(spark, small_dir), weeks)
    for week in weeks:
        rows = sorted((r for r in pred if r["as_of"] == week), key=lambda r: r["date"])
        assert [r["date"] for r in rows] == [week + dt.timedelta(days=i) for i in range(7)]
        train = history.where(F.col("as_of") == week)
        for t in schemas.TARGETS:
            lo, hi = train.agg(F.min(t), F.max(t)).first()
            if lo is None:
                continue
            assert all(lo - 1e-6 <= r[f"predicted_{t}"] <= hi + 1e-6 for r in rows)


def test_top_features_dominate_the_rest(spark):
    from kioskpulse.operators import forecast as fc

    # Made-up importances with a tie at the cut-off.
    imp = spark.createDataFrame(
        [("a", f"f{i}", i, v) for i, v in enumerate([0.1, 0.3, 0.3, 0.05, 0.25], start=1)],
        "target string, feature string, position int, importance double",
    )
    top = fc.top_features(imp).orderBy("rank").collect()
    assert [(r["rank"], r["feature"]) for r in top] == [(1, "f2"), (2, "f3"), (3, "f5")]


def test_results_do_not_depend_on_the_session_zone(spark, small_dir):
    from kioskpulse.plans import summaries

    def run():
        return spark_rows(summaries.daily_summary(spark, small_dir)), spark_rows(daily.daily_report(spark, small_dir))

    utc = run()
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        other = run()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_same_rows(other[0], utc[0], "summary")
    assert_same_rows(other[1], utc[1], "report")

"""How kiosks are used: preferences, the way to the result screen, kiosks busy at one time, sales per hour."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kioskpulse.functions import folded, parse_timestamp, utc_date, utc_hour, week_start

IDLE_CODE = "000000"  # the placeholder of idle and test screens
SCREENS = ("Home", "Capture", "Filter", "Payment", "Result")
HOUR_MICROS = 3_600_000_000


def _progress_time(key: str) -> Column:
    return parse_timestamp(F.col("progress")[key])


def preference_cube(session_rows: DataFrame) -> DataFrame:
    """Sessions, revenue and copies by week, language and photo filter, with the subtotals of every smaller combination.

    A null in a key column stands for all of its values: missing languages and
    filters are named ``unknown``, so no group has a null key of its own. Rows are
    first added up per full combination; only those sums are spread over the subtotals.
    """
    keys = ["week", "lang", "filter_fn"]
    dated = session_rows.where(F.col("start_time").isNotNull()).select(
        week_start(utc_date("start_time")).alias("week"), folded("lang").alias("lang"), folded("filter_fn").alias("filter_fn"),
        "transaction_amount", "copies")
    finest = dated.groupBy(*keys).agg(
        F.count("*").alias("sessions"), F.coalesce(F.sum("transaction_amount"), F.lit(0)).alias("revenue"),
        F.coalesce(F.sum("copies"), F.lit(0)).alias("copies"))
    cube = finest.cube(*keys).agg(*(F.sum(c).alias(c) for c in ("sessions", "revenue", "copies")))
    return cube.where("sessions is not null")  # the grand total of no rows


def checkout_funnel(documents: DataFrame) -> DataFrame:
    """Per week and screen: sessions that got there, that stopped there, and money left unpaid.

    ``documents`` holds one row per document. Idle screens, sessions without a valid
    start and unknown screens are left out.
    """
    screen = folded("page")
    position = F.lit(None).cast("int")
    for place, name in enumerate(SCREENS, 1):
        position = F.when(screen == name.lower(), place).otherwise(position)
    paid = F.coalesce(F.col("payment.paid"), F.lit(False))
    steps = documents.where(~F.col("id").eqNullSafe(F.lit(IDLE_CODE))).select(
        week_start(utc_date(_progress_time("startTime"))).alias("week"), position.alias("position"), paid.alias("paid"),
        F.col("payment.amount").alias("amount")).where("week is not null and position is not null")
    stopped = steps.groupBy("week", "position").agg(
        F.count("*").alias("stopped"), F.count_if("paid").alias("paid"), F.sum(F.when(~F.col("paid"), F.col("amount"))).alias("unpaid_amount"))
    screens = F.explode(F.array(*(F.struct(F.lit(i).alias("position"), F.lit(s).alias("screen")) for i, s in enumerate(SCREENS, 1))))
    grid = stopped.select("week").distinct().select("week", screens.alias("s")).select("week", "s.*")
    counts = ("stopped", "paid", "unpaid_amount")
    filled = grid.join(stopped, ["week", "position"], "left").select(
        "week", "position", "screen", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts))
    onwards = Window.partitionBy("week").orderBy(F.desc("position"))  # five rows a week
    reached = filled.withColumn("reached", F.sum("stopped").over(onwards))
    share = F.col("reached") / F.max("reached").over(Window.partitionBy("week"))
    return reached.withColumn("reached_share", share).select("week", "position", "screen", "reached", "reached_share", *counts)


def kiosks_in_use(documents: DataFrame, hours: DataFrame) -> DataFrame:
    """Per hour: the most sessions that ran at one instant, the first such instant, and the average number.

    Starts and ends are first added up per instant. Each hour then counts from the
    number already running when it began, so the hours are worked on apart from each other.
    """
    start, end = _progress_time("startTime"), _progress_time("endTime")
    ran = documents.where(~F.col("id").eqNullSafe(F.lit(IDLE_CODE))).select(start.alias("start"), end.alias("end")).where("start < end")
    changes = ran.select(F.explode(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("change")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("change")))).alias("c"))
    marks = hours.select(F.col("hour").alias("at"), F.lit(0).alias("change"))
    instants = changes.select("c.*").unionByName(marks).groupBy("at").agg(F.sum("change").alias("change")).withColumn("hour", utc_hour("at"))
    before = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)  # one row per hour
    opening = instants.groupBy("hour").agg(F.sum("change").alias("change")).select(
        "hour", F.coalesce(F.sum("change").over(before), F.lit(0)).alias("opening"))
    within = Window.partitionBy("hour").orderBy("at")
    hour_end = F.unix_micros("hour") + HOUR_MICROS
    lasting = F.coalesce(F.lead(F.unix_micros("at")).over(within), hour_end) - F.unix_micros("at")
    counted = instants.select("hour", "at", F.sum("change").over(within).alias("since"), lasting.alias("lasting")).join(opening, "hour")
    running = counted.withColumn("running", F.col("opening") + F.col("since"))
    peak = running.groupBy("hour").agg(
        F.max(F.struct("running", (-F.unix_micros("at")).alias("back"))).alias("top"), F.sum(F.col("running") * F.col("lasting")).alias("total"))
    at = F.when(F.col("top.running") > 0, F.timestamp_micros(-F.col("top.back")))
    return hours.join(peak, "hour").select(
        "hour", F.col("top.running").cast("long").alias("peak"), at.alias("peak_at"), (F.col("total") / HOUR_MICROS).alias("average"))


def hourly_sales(paid: DataFrame) -> DataFrame:
    """Documents sold per UTC clock hour of their start (``hour``, ``sales``); copies count once."""
    started = paid.select("_id", utc_hour(_progress_time("startTime")).alias("hour")).where("hour is not null")
    return started.distinct().groupBy("hour").agg(F.count("*").alias("sales"))


def sales_anomalies(sales: DataFrame, hours: DataFrame, least_weeks: int = 3, deviations: int = 3) -> DataFrame:
    """Hours whose sales depart from the same hour of earlier weeks.

    An hour is an anomaly if at least ``least_weeks`` earlier weeks are known and its sales
    differ from their mean by more than ``deviations`` sample standard deviations. Both
    sides are compared as squares of whole numbers, so a difference of exactly that size is none.
    """
    whole = "decimal(38,0)"
    filled = hours.join(sales, "hour", "left").select("hour", F.coalesce("sales", F.lit(0)).cast("long").alias("sales"))
    hour_of_week = F.pmod(F.unix_seconds("hour") / 3600, F.lit(168)).cast("int")
    earlier = Window.partitionBy(hour_of_week).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)  # one row per week
    exact = F.col("sales").cast("decimal(15,0)")
    known = filled.select(
        "hour", "sales", F.count("*").over(earlier).cast("int").alias("earlier_weeks"), F.avg("sales").over(earlier).alias("expected"),
        F.sum(exact).over(earlier).cast(whole).alias("total"), F.sum((exact * exact).cast("decimal(30,0)")).over(earlier).cast(whole).alias("squares"))
    n = F.col("earlier_weeks").cast("decimal(5,0)")
    # (sales - total/n)^2 > d^2 * (squares - total^2/n) / (n - 1), multiplied by n^2 * (n - 1)
    gap = (n * F.col("sales") - F.col("total")).cast("decimal(18,0)")
    distance = (gap * gap).cast(whole) * (n - 1)
    spread = (n * F.col("squares") - F.col("total").cast("decimal(18,0)") * F.col("total").cast("decimal(18,0)")).cast(whole) * n * deviations**2
    anomaly = (F.col("earlier_weeks") >= least_weeks) & (distance > spread)
    return known.select("hour", "sales", "earlier_weeks", "expected", F.coalesce(anomaly, F.lit(False)).alias("anomaly"))


def demand_forecast(sales: DataFrame, history: DataFrame, as_of: _dt.date) -> DataFrame:
    """Expected sales of each hour of the week from ``as_of``, learned from the whole weeks of ``history`` before it.

    The weekly total follows its linear trend; it is spread by the shares of the
    weekdays and of the hours of a day, which many weeks and days state more steadily
    than the 168 single hours do. ``week_before`` holds the sales one week earlier.
    """
    start = (as_of - _dt.date(1970, 1, 1)).days * 24
    ahead = F.unix_seconds("hour") / 3600 - start  # hours from as_of, negative in the past
    filled = history.join(sales, "hour", "left").select(ahead.cast("long").alias("ahead"), F.coalesce("sales", F.lit(0)).alias("sales"))
    first = filled.agg(F.min("ahead")).first()[0] or 0
    weeks = -min(first, 0) // 168
    known = filled.where((F.col("ahead") < 0) & (F.col("ahead") >= -168 * weeks))
    week, place = F.floor(F.col("ahead") / 168), F.pmod("ahead", F.lit(168))
    cells = known.groupBy(week.alias("week"), F.floor(place / 24).alias("weekday"), (place % 24).alias("clock")).agg(F.sum("sales").alias("sales"))
    totals = cells.groupBy("week").agg(F.sum("sales").alias("total"))
    trend = totals.agg(
        F.greatest(F.coalesce(F.regr_intercept("total", "week"), F.avg("total")), F.lit(0.0)).alias("expected"), F.sum("total").alias("all"))
    weekdays = cells.groupBy("weekday").agg(F.sum("sales").alias("on_weekday"))
    clocks = cells.groupBy("clock").agg(F.sum("sales").alias("on_clock"))
    coming = sales.sparkSession.range(168).select("id", F.floor(F.col("id") / 24).alias("weekday"), (F.col("id") % 24).alias("clock"))
    before = filled.where("ahead between -168 and -1").select((F.col("ahead") + 168).alias("id"), F.col("sales").alias("week_before"))
    share = F.try_divide(F.col("on_weekday") * F.col("on_clock"), F.col("all") * F.col("all"))
    return (
        coming.join(weekdays, "weekday", "left").join(clocks, "clock", "left").join(before, "id", "left").crossJoin(F.broadcast(trend))
        .select(F.timestamp_seconds((F.col("id") + start) * 3600).alias("hour"),
                F.coalesce(F.col("expected") * share, F.lit(0.0)).alias("predicted_sales"),
                F.coalesce("week_before", F.lit(0)).cast("long").alias("week_before")))

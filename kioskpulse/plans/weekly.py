"""The weekly job: daily metrics of the two weeks before a Monday, random-forest
forecasts of the coming week, and the KPI and forecast reports.

``as_of`` is always passed in, never read from the clock. The history is the
14 landing days before it. Backfills compute every week's metrics in one
pass: each session and asset row is routed to the (at most two) weeks whose
history holds its landing day, and everything downstream is keyed by week.
"""

from __future__ import annotations

import datetime as _dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kioskpulse import schemas
from kioskpulse.context import cut_lineage, work_dir
from kioskpulse.functions import parse_timestamp, utc_date
from kioskpulse.operators import forecast as fc
from kioskpulse.operators import metrics, reports
from kioskpulse.operators import sessions as ops
from kioskpulse.plans import sql_parts as sql
from kioskpulse.plans.star import as_of_date, history_days
from kioskpulse.sources import snapshots
from kioskpulse.sources.landed import DateLike, Landed, day_range

HISTORY_DAYS = 14
HORIZON_DAYS = 7

MODEL_LISTS = T.StructType(
    [
        T.StructField("features", T.ArrayType(T.StringType())),
        T.StructField("targets", T.ArrayType(T.StringType())),
        T.StructField("target_min", T.ArrayType(T.DoubleType())),
        T.StructField("target_max", T.ArrayType(T.DoubleType())),
    ]
)


def build_weekly_metrics(landed: Landed, as_of: DateLike) -> DataFrame:
    """The 25-column metrics of the history days of ``as_of`` (null bytes counted as 0)."""
    d1, d2 = history_days(as_of, HISTORY_DAYS)
    paid = ops.filter_paid_results(landed.sessions(d1, d2))
    rows = ops.session_table(paid, landed.assets(d1, d2, fields=ops.ROLLUP_FIELDS), "zero")
    return metrics.with_features(metrics.daily_metrics(rows))


def weekly_daily_metrics(
    spark: SparkSession, root: str, as_of: DateLike = "2024-07-01", out: str | None = None
) -> DataFrame:
    """Weekly transform stage: compute the metrics, write them as one JSON array, read them back."""
    out = out or work_dir(spark, "weekly")
    snapshots.write_json_array(build_weekly_metrics(Landed(spark, root), as_of), f"{out}/metrics")
    return snapshots.read_json_array(spark, f"{out}/metrics", schemas.WEEKLY_METRICS)


def json_array_roundtrip(spark: SparkSession, root: str, as_of: DateLike = "2024-07-01") -> DataFrame:
    """The weekly metrics after a write and read as one JSON array of records."""
    return weekly_daily_metrics(spark, root, as_of)


def last_n_days(spark: SparkSession, root: str, as_of: DateLike = "2024-07-01") -> DataFrame:
    """The seven latest rows of the weekly metrics of ``as_of``."""
    return metrics.last_n_days(build_weekly_metrics(Landed(spark, root), as_of))


def last_week_kpis(spark: SparkSession, root: str, as_of: DateLike = "2024-07-01") -> DataFrame:
    """Totals and daily averages of the five KPIs over the last seven metric days."""
    return metrics.last_week_kpis(metrics.last_n_days(build_weekly_metrics(Landed(spark, root), as_of)))


def weekly_kpi_report(spark: SparkSession, root: str, as_of: DateLike = "2024-07-01") -> DataFrame:
    """The five KPIs of last week as labelled report text."""
    return reports.weekly_kpi_report(last_week_kpis(spark, root, as_of))


def feature_matrix(spark: SparkSession, root: str, as_of: DateLike = "2024-07-01") -> DataFrame:
    """The eight features and five targets of the weekly metrics, as doubles."""
    return fc.feature_matrix(build_weekly_metrics(Landed(spark, root), as_of))


def impute_mean(spark: SparkSession, root: str, as_of: DateLike = "2024-07-01") -> DataFrame:
    """The feature matrix with nulls replaced by column means."""
    return fc.impute_mean(fc.feature_matrix(build_weekly_metrics(Landed(spark, root), as_of)))


def future_features_carry_last(spark: SparkSession, root: str, as_of: DateLike = "2024-07-01") -> DataFrame:
    """The seven future feature rows with rolling features carried from the last history day."""
    history = build_weekly_metrics(Landed(spark, root), as_of)
    return fc.future_features(spark, as_of_date(as_of), HORIZON_DAYS, rolling="last", metrics=history)


# -- models ----------------------------------------------------------------------


@dataclass
class Forecasters:
    """Fitted forests, the training range of every target and the number of training rows."""
    model: PipelineModel
    ranges: dict[str, tuple[float | None, float | None]]
    training_rows: int


def fit_week(metrics_rows: DataFrame, materialize: bool = True) -> Forecasters:
    """Impute and fit the five forests on one week's metrics (one row per day).

    The training rows are read by several jobs, so they are materialised
    first unless ``metrics_rows`` already reads a materialised table.
    """
    train = fc.impute_mean(fc.feature_matrix(metrics_rows))
    if materialize:
        train = cut_lineage(train)
    model = fc.train_forecasters(train)
    return Forecasters(model, fc.target_ranges(train), train.count())


def save_forecasters(spark: SparkSession, f: Forecasters, path: str) -> None:
    """Save the feature assembler, one folder per forest, and the ordered feature and target lists.

    The forests are independent, so they are written concurrently.
    """
    assembler, forests = f.model.stages[0], f.model.stages[1:]
    assembler.write().overwrite().save(f"{path}/assembler")
    with ThreadPoolExecutor(max_workers=max(1, len(forests))) as pool:
        list(pool.map(lambda m: m.write().overwrite().save(f"{path}/forest_{m.getLabelCol()}"), forests))
    targets = list(schemas.TARGETS)
    lists = spark.createDataFrame(
        [(fc.model_features(f.model), targets, [f.ranges[t][0] for t in targets], [f.ranges[t][1] for t in targets])],
        MODEL_LISTS,
    )
    lists.coalesce(1).write.mode("overwrite").json(f"{path}/lists")


def load_forecasters(spark: SparkSession, path: str) -> tuple[Forecasters, list[str], list[str]]:
    """Load saved forecasters with their feature and target lists."""
    row = spark.read.schema(MODEL_LISTS).json(f"{path}/lists").first()
    ranges = {t: (row["target_min"][i], row["target_max"][i]) for i, t in enumerate(row["targets"])}
    fitted = [t for t in row["targets"] if ranges[t][0] is not None]
    assembler = VectorAssembler.load(f"{path}/assembler")
    with ThreadPoolExecutor(max_workers=max(1, len(fitted))) as pool:
        forests = list(pool.map(lambda t: RandomForestRegressionModel.load(f"{path}/forest_{t}"), fitted))
    model = PipelineModel(stages=[assembler, *forests])
    return Forecasters(model, ranges, 0), list(row["features"]), list(row["targets"])


@dataclass
class WeeklyOutputs:
    """What one run of the weekly job produced, and the folder holding it."""
    metrics: DataFrame
    forecast: DataFrame
    importances: DataFrame
    forecasters: Forecasters
    folder: str


def run_weekly(spark: SparkSession, root: str, as_of: DateLike, out: str | None = None) -> WeeklyOutputs:
    """Transform, train, save the models, forecast seven days and record importances."""
    day = as_of_date(as_of)
    out = out or work_dir(spark, "weekly")
    history = weekly_daily_metrics(spark, root, day, out)
    fitted = fit_week(history)
    save_forecasters(spark, fitted, f"{out}/models")
    importances = fc.feature_importances(spark, fitted.model)
    importances.write.mode("overwrite").parquet(f"{out}/feature_importances")
    future = fc.future_features(spark, day, HORIZON_DAYS)
    snapshots.write_json_array(fc.forecast(fitted.model, future, fitted.ranges), f"{out}/forecast")
    forecast = snapshots.read_json_array(spark, f"{out}/forecast", schemas.FORECAST)
    return WeeklyOutputs(history, forecast, spark.read.parquet(f"{out}/feature_importances"), fitted, out)


def weekly_forecast(spark: SparkSession, root: str, as_of: DateLike = "2024-07-01") -> DataFrame:
    """Seven days of forecasts from ``as_of``, one forest per target."""
    return run_weekly(spark, root, as_of).forecast


def weekly_forecast_report(spark: SparkSession, root: str, as_of: DateLike = "2024-07-01") -> DataFrame:
    """The seven-day forecast as report text."""
    return reports.weekly_forecast_report(weekly_forecast(spark, root, as_of))


def feature_importances(spark: SparkSession, root: str, as_of: DateLike = "2024-07-01") -> DataFrame:
    """Impurity importances of the weekly forests."""
    return run_weekly(spark, root, as_of).importances


def top_features(spark: SparkSession, root: str, as_of: DateLike = "2024-07-01") -> DataFrame:
    """The three most important features of each weekly forest."""
    return fc.top_features(feature_importances(spark, root, as_of))


def train_forecasters(spark: SparkSession, root: str, as_of: DateLike = "2024-07-01") -> DataFrame:
    """A description of the fitted forests: one row per target."""
    fitted = fit_week(build_weekly_metrics(Landed(spark, root), as_of))
    rows = [
        (s.getLabelCol(), s.getNumTrees, int(s.getSeed()), fitted.training_rows, s.totalNumNodes, fc.model_features(fitted.model))
        for s in fitted.model.stages[1:]
    ]
    schema = "target string, num_trees int, seed bigint, training_rows bigint, total_nodes int, features array<string>"
    return spark.createDataFrame(rows, schema)


def model_roundtrip(
    spark: SparkSession, root: str, as_of: DateLike = "2024-07-01", out: str | None = None
) -> DataFrame:
    """Save the fitted forecasters with their lists, reload them, and forecast with the reloaded models."""
    day = as_of_date(as_of)
    out = out or work_dir(spark, "models")
    fitted = fit_week(build_weekly_metrics(Landed(spark, root), day))
    save_forecasters(spark, fitted, out)
    loaded, features, targets = load_forecasters(spark, out)
    if features != list(schemas.FEATURES) or targets != list(schemas.TARGETS):
        raise ValueError("reloaded feature or target lists differ from the saved ones")
    future = fc.future_features(spark, day, HORIZON_DAYS)
    return fc.forecast(loaded.model, future, loaded.ranges)


# -- backfills -------------------------------------------------------------------


def mondays(first: DateLike, last: DateLike) -> list[_dt.date]:
    """The Mondays from ``first`` to ``last``, a week apart."""
    a, b = as_of_date(first), as_of_date(last)
    return [a + _dt.timedelta(days=7 * i) for i in range((b - a).days // 7 + 1)]


def route_to_weeks(df: DataFrame, weeks: list[_dt.date], days: int = HISTORY_DAYS) -> DataFrame:
    """Tag each row with every week ``as_of`` whose history days hold its ``dt``."""
    starts = F.array(*[F.lit(w) for w in weeks])
    mine = F.filter(
        starts, lambda w: (F.col("dt") >= F.date_sub(w, days)) & (F.col("dt") <= F.date_sub(w, 1))
    )
    return df.withColumn("as_of", F.explode(mine))


def backfill_metrics(landed: Landed, weeks: list[_dt.date]) -> DataFrame:
    """Every week's 25-column metrics (plus ``as_of``) computed in one pass."""
    first, last = min(weeks) - _dt.timedelta(days=HISTORY_DAYS), max(weeks) - _dt.timedelta(days=1)
    paid = route_to_weeks(ops.filter_paid_results(landed.sessions(first, last)), weeks)
    assets = route_to_weeks(landed.assets(first, last, fields=ops.ROLLUP_FIELDS), weeks)
    rows = ops.session_table(paid, assets, "zero", ["as_of"])
    return metrics.with_features(metrics.daily_metrics(rows, ["as_of"]), ["as_of"])


def weekly_metrics_backfill(
    spark: SparkSession, root: str, first: DateLike = "2024-05-20", last: DateLike = "2024-07-01",
    out: str | None = None,
) -> DataFrame:
    """The weekly metrics of every Monday from ``first`` to ``last``, each week written as its own JSON array."""
    out = out or work_dir(spark, "weekly_backfill")
    weeks = mondays(first, last)
    snapshots.write_json_array(backfill_metrics(Landed(spark, root), weeks), f"{out}/metrics", group_by=["as_of"])
    schema = T.StructType([T.StructField("as_of", T.DateType()), *schemas.WEEKLY_METRICS.fields])
    return snapshots.read_json_array(spark, f"{out}/metrics", schema).select(*schema.fieldNames())


def weekly_forecast_backfill(
    spark: SparkSession, root: str, first: DateLike = "2024-05-20", last: DateLike = "2024-07-01",
    out: str | None = None, parallel_weeks: int = 4,
) -> DataFrame:
    """Fit and forecast every week from ``first`` to ``last``; each week's models are saved apart.

    The metrics of all weeks come from one pass and are materialised once;
    the weeks are then fitted concurrently, since each fit is a series of
    small Spark jobs.
    """
    out = out or work_dir(spark, "forecast_backfill")
    weeks = mondays(first, last)
    all_metrics = cut_lineage(backfill_metrics(Landed(spark, root), weeks))

    def one_week(week: _dt.date) -> None:
        fitted = fit_week(all_metrics.where(F.col("as_of") == F.lit(week)).drop("as_of"), materialize=False)
        save_forecasters(spark, fitted, f"{out}/models/as_of={week.isoformat()}")
        pred = fc.forecast(fitted.model, fc.future_features(spark, week, HORIZON_DAYS), fitted.ranges)
        pred.withColumn("as_of", F.lit(week)).write.mode("overwrite").parquet(
            f"{out}/forecast/as_of={week.isoformat()}"
        )

    with ThreadPoolExecutor(max_workers=max(1, parallel_weeks)) as pool:
        list(pool.map(one_week, weeks))
    schema = T.StructType([T.StructField("as_of", T.DateType()), *schemas.FORECAST.fields])
    return spark.read.schema(schema).parquet(f"{out}/forecast").select(*schema.fieldNames())


# -- reference SQL (DuckDB) stating what each job returns ---------------------------

WEEKLY_DAILY_METRICS_SQL = sql.weekly_metrics_sql("2024-06-17", "2024-06-30")

JSON_ARRAY_ROUNDTRIP_SQL = WEEKLY_DAILY_METRICS_SQL

LAST_N_DAYS_SQL = f"SELECT * FROM ({WEEKLY_DAILY_METRICS_SQL}) ORDER BY date DESC LIMIT 7"

LAST_WEEK_KPIS_SQL = (
    f"WITH last AS ({LAST_N_DAYS_SQL})\n"
    + "\nUNION ALL\n".join(
        f"SELECT {i + 1}::INTEGER AS position, '{c}' AS metric, sum({c}::DECIMAL(38,6))::DOUBLE AS total, "
        f"sum({c}::DECIMAL(38,6))::DOUBLE / count({c}) AS daily_average FROM last"
        for i, c in enumerate(metrics.KPI_COLUMNS)
    )
)

WEEKLY_KPI_REPORT_SQL = (
    f"WITH k AS ({LAST_WEEK_KPIS_SQL}),\n"
    "u AS (SELECT * FROM (VALUES "
    + ", ".join(f"('{c}', '{name}', '{pre}', '{suf}')" for c, (name, pre, suf) in reports.KPI_LABELS.items())
    + ") AS t(metric, label, pre, suf))\n"
    "SELECT k.position, u.label AS metric, "
    "CASE WHEN k.total IS NULL THEN 'N/A' ELSE u.pre || format('{:,.2f}', k.total) || u.suf END AS total, "
    "CASE WHEN k.daily_average IS NULL THEN 'N/A' ELSE u.pre || format('{:,.2f}', k.daily_average) || u.suf END "
    "AS daily_average FROM k JOIN u USING (metric)"
)

FEATURE_MATRIX_SQL = (
    f"SELECT date, {', '.join(f'{c}::DOUBLE AS {c}' for c in [*schemas.FEATURES, *schemas.TARGETS])} "
    f"FROM ({WEEKLY_DAILY_METRICS_SQL})"
)

IMPUTE_MEAN_SQL = (
    f"SELECT date, {', '.join(f'coalesce({c}, avg({c}) OVER ()) AS {c}' for c in [*schemas.FEATURES, *schemas.TARGETS])} "
    f"FROM ({FEATURE_MATRIX_SQL})"
)

FUTURE_FEATURES_CARRY_LAST_SQL = (
    f"WITH last AS (SELECT * FROM ({WEEKLY_DAILY_METRICS_SQL}) ORDER BY date DESC LIMIT 1),\n"
    "days AS (SELECT (DATE '2024-07-01' + CAST(range AS INTEGER)) AS date FROM range(7))\n"
    "SELECT days.date, (isodow(days.date) - 1)::INTEGER AS day_of_week, month(days.date)::INTEGER AS month, "
    "day(days.date)::INTEGER AS day, (CASE WHEN isodow(days.date) >= 6 THEN 1 ELSE 0 END)::INTEGER AS is_weekend, "
    + ", ".join(f"last.{c}" for c in schemas.ROLLING_COLUMNS)
    + " FROM days LEFT JOIN last ON TRUE"
)

WEEKLY_METRICS_BACKFILL_SQL = "\nUNION ALL\n".join(
    f"SELECT DATE '{w.isoformat()}' AS as_of, * FROM ("
    + sql.weekly_metrics_sql((w - _dt.timedelta(days=14)).isoformat(), (w - _dt.timedelta(days=1)).isoformat())
    + ")"
    for w in mondays("2024-05-20", "2024-07-01")
)


# -- forecast accuracy ----------------------------------------------------------------


def forecast_errors(forecasts: DataFrame, actual: DataFrame, targets: list[str] = schemas.TARGETS) -> DataFrame:
    """Per forecast week and target: days scored, mean absolute error, root mean squared error
    and mean absolute percentage error (over days whose actual value is not 0).

    ``forecasts`` has ``as_of``, ``date`` and ``predicted_<target>``;
    ``actual`` has ``date`` and the targets. Both hold one row per day (and
    week), so the join is small.
    """
    joined = forecasts.join(actual.select("date", *targets), "date", "inner")
    pairs = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(t).alias("target"),
                    F.col(f"predicted_{t}").alias("predicted"),
                    F.col(t).cast("double").alias("actual"),
                )
                for t in targets
            ]
        )
    )
    rows = joined.select("as_of", pairs.alias("p")).select("as_of", "p.*").where(
        F.col("predicted").isNotNull() & F.col("actual").isNotNull()
    )
    err = F.col("predicted") - F.col("actual")
    pct = F.when(F.col("actual") != 0, F.abs(err) / F.abs(F.col("actual")))
    return rows.groupBy("as_of", "target").agg(
        F.count(F.lit(1)).alias("days"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(pct).alias("mape"),
    )


def metrics_of_days(landed: Landed, first: _dt.date, last: _dt.date) -> DataFrame:
    """Daily metrics of the sessions that started from ``first`` to ``last``, whenever they landed.

    Other sessions are dropped before assets are joined and days are summed.
    """
    started = utc_date(parse_timestamp(F.col("progress")["startTime"]))
    paid = ops.filter_paid_results(landed.sessions()).where(day_range(started, first, last))
    return metrics.daily_metrics(ops.session_table(paid, landed.assets(fields=ops.ROLLUP_FIELDS), "zero"))


def forecast_accuracy(
    spark: SparkSession, root: str, first: DateLike = "2024-05-20", last: DateLike = "2024-07-01",
    out: str | None = None,
) -> DataFrame:
    """Held-out accuracy of the weekly forecasters.

    Every Monday from ``first`` to ``last`` is forecast from its own 14-day
    history only; the forecast days are then scored against the actual daily
    metrics of those dates. Nothing from the scored week is used in training.
    """
    forecasts = weekly_forecast_backfill(spark, root, first, last, out)
    weeks = mondays(first, last)
    actual = metrics_of_days(Landed(spark, root), weeks[0], weeks[-1] + _dt.timedelta(days=HORIZON_DAYS - 1))
    return forecast_errors(forecasts, actual).orderBy("as_of", "target")

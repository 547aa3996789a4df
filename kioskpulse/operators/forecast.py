"""Forecasting the coming week from daily metrics with Spark ML random forests.

The training table has one row per day of history, so it is tiny; it is put
in a single sorted partition before fitting, which makes the forests
repeatable for a given seed. One forest is fitted per target, all inside one
``PipelineModel`` behind a single feature vector.
"""

from __future__ import annotations

import datetime as _dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kioskpulse import schemas
from kioskpulse.operators.metrics import calendar_columns

FEATURES = schemas.FEATURES
TARGETS = schemas.TARGETS

NUM_TREES = 100
SEED = 42
MAX_DEPTH = 30  # deepest tree Spark allows; close to growing each tree until its leaves are pure


def feature_matrix(metrics: DataFrame, features: list[str] = FEATURES, targets: list[str] = TARGETS) -> DataFrame:
    """Date, the features and the targets, all as doubles; fails naming every absent column."""
    missing = [c for c in [*features, *targets] if c not in metrics.columns]
    if missing:
        raise ValueError(f"metrics lack columns needed for forecasting: {', '.join(missing)}")
    return metrics.select("date", *[F.col(c).cast("double").alias(c) for c in [*features, *targets]])


def impute_mean(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Replace nulls with the mean of the column's non-null values over all rows.

    The input has one row per day, so the unpartitioned window holds the
    whole (small) table in one task by design.
    """
    cols = columns or [*FEATURES, *TARGETS]
    everything = Window.partitionBy()
    return df.select(
        *[
            F.coalesce(F.col(c), F.avg(F.col(c).cast("double")).over(everything)).alias(c) if c in cols else F.col(c)
            for c in df.columns
        ]
    )


def target_ranges(train: DataFrame, targets: list[str] = TARGETS) -> dict[str, tuple[float | None, float | None]]:
    """Minimum and maximum of each target over the training rows (one small aggregate)."""
    row = train.agg(*[F.min(t).alias(f"lo_{t}") for t in targets], *[F.max(t).alias(f"hi_{t}") for t in targets]).first()
    return {t: (row[f"lo_{t}"], row[f"hi_{t}"]) for t in targets}


def forest(target: str, rows: int) -> RandomForestRegressor:
    """A random forest regressor for one target: 100 trees, seed 42, all features at every split, bootstrapped."""
    return RandomForestRegressor(
        featuresCol="features",
        labelCol=target,
        predictionCol=f"predicted_{target}",
        numTrees=NUM_TREES,
        maxDepth=MAX_DEPTH,
        maxBins=max(32, rows),
        minInstancesPerNode=1,
        featureSubsetStrategy="all",
        subsamplingRate=1.0,
        bootstrap=True,
        seed=SEED,
    )


def train_forecasters(
    train: DataFrame, features: list[str] = FEATURES, targets: list[str] = TARGETS
) -> PipelineModel:
    """Fit one random forest per target on every training row, with no hold-out.

    A target with no non-null value gets no forest; its forecast is null.
    """
    assembler = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="keep")
    ordered = assembler.transform(train.repartition(1).sortWithinPartitions("date")).cache()
    rows = ordered.count()
    ranges = target_ranges(ordered, targets)
    fitted = [t for t in targets if ranges[t][0] is not None]
    # The forests are independent: fit them concurrently (each fit is a chain of small jobs).
    with ThreadPoolExecutor(max_workers=max(1, len(fitted))) as pool:
        forests = list(pool.map(lambda t: forest(t, rows).fit(ordered), fitted))
    ordered.unpersist()
    return PipelineModel(stages=[assembler, *forests])


def model_targets(model: PipelineModel) -> list[str]:
    """The targets of the fitted forests, in stage order."""
    return [s.getLabelCol() for s in model.stages if isinstance(s, RandomForestRegressionModel)]


def model_features(model: PipelineModel) -> list[str]:
    """The ordered feature columns the model assembles."""
    return list(model.stages[0].getInputCols())


def future_dates(spark: SparkSession, as_of: _dt.date, days: int = 7) -> DataFrame:
    """The ``days`` consecutive dates starting at ``as_of``."""
    return spark.range(days).select(F.date_add(F.lit(as_of), F.col("id").cast("int")).alias("date"))


def future_features(
    spark: SparkSession,
    as_of: _dt.date,
    days: int = 7,
    rolling: str = "zero",
    metrics: DataFrame | None = None,
) -> DataFrame:
    """Feature rows for the ``days`` dates from ``as_of``.

    Rolling features are 0 (``rolling='zero'``) or the values of the latest
    history row (``rolling='last'``; null when there is no history).
    """
    if rolling not in ("zero", "last"):
        raise ValueError("rolling must be 'zero' or 'last'")
    values: dict[str, float | None] = {c: 0.0 for c in schemas.ROLLING_COLUMNS}
    if rolling == "last":
        latest = None if metrics is None else metrics.orderBy(F.col("date").desc()).select(*schemas.ROLLING_COLUMNS).first()
        values = {c: (None if latest is None else latest[c]) for c in schemas.ROLLING_COLUMNS}
    dates = future_dates(spark, as_of, days)
    return dates.select(
        "date",
        *calendar_columns(),
        *[F.lit(values[c]).cast("double").alias(c) for c in schemas.ROLLING_COLUMNS],
    )


def forecast(
    model: PipelineModel,
    future: DataFrame,
    ranges: dict[str, tuple[float | None, float | None]] | None = None,
    targets: list[str] = TARGETS,
) -> DataFrame:
    """Each forest's prediction per future row, neither rounded nor clipped.

    Where ``ranges`` shows a target constant over the training rows, that
    constant is returned exactly (an average of equal leaf values can
    otherwise differ from it in the last bit).
    """
    fitted = set(model_targets(model))
    scored = model.transform(future.select("date", *[F.col(c).cast("double").alias(c) for c in FEATURES]))
    cols = []
    for t in targets:
        pred = F.col(f"predicted_{t}") if t in fitted else F.lit(None).cast("double")
        if ranges is not None and ranges[t][0] is not None and ranges[t][0] == ranges[t][1]:
            pred = F.lit(float(ranges[t][0]))
        cols.append(pred.cast("double").alias(f"predicted_{t}"))
    return scored.select("date", *cols).orderBy("date")


def importance_rows(model: PipelineModel) -> list[tuple[str, str, int, float]]:
    """(target, feature, position, importance) for every forest and feature."""
    features = model_features(model)
    out = []
    for stage in model.stages:
        if isinstance(stage, RandomForestRegressionModel):
            imp = stage.featureImportances.toArray()
            out += [(stage.getLabelCol(), f, i + 1, float(imp[i])) for i, f in enumerate(features)]
    return out


def feature_importances(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Impurity importance of every feature in every forest: (target, feature, position, importance)."""
    return spark.createDataFrame(
        importance_rows(model), "target string, feature string, position int, importance double"
    )


def top_features(importances: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most important features per target; ties go to the lower position."""
    w = Window.partitionBy("target").orderBy(F.col("importance").desc(), F.col("position").asc())
    ranked = importances.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("target", "rank", "feature", "importance")

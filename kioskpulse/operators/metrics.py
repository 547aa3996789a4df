"""Per-day summaries and forecasting metrics of the session table.

Every group is a UTC calendar day of ``start_time``; sessions without a valid
start are kept in the session table but belong to no day. Sums over no value
are 0 and means over no value are null. The day groups are aggregated with
partial (map-side) aggregation, so a busy day never gathers its rows in one
task; everything after the group-by has one row per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kioskpulse import schemas
from kioskpulse.functions import utc_date, weekday_monday0


def _sum0(c: str, typ: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0).cast(typ))


# Durations carry microsecond precision. Summing them as exact decimals makes
# totals and means independent of how rows are split across tasks, so a rerun
# on a different partitioning reports the very same numbers.
DURATION_DECIMAL = "decimal(38,6)"


def exact_sum(c: str | Column) -> Column:
    """Sum of a microsecond-precision column, exact and order-independent, as a double (null if none)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col.cast(DURATION_DECIMAL)).cast("double")


def exact_total(c: str | Column) -> Column:
    """:func:`exact_sum`, with 0 over no values."""
    return F.coalesce(exact_sum(c), F.lit(0.0))


def exact_mean(c: str | Column) -> Column:
    """Mean from the exact sum and the count of non-null values."""
    col = F.col(c) if isinstance(c, str) else c
    return exact_sum(col) / F.count(col)


def dated(session_rows: DataFrame) -> DataFrame:
    """Rows with a valid start time, with their UTC ``date``."""
    return session_rows.where(F.col("start_time").isNotNull()).withColumn("date", utc_date("start_time"))


def daily_summary(session_rows: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Revenue, discounts, transactions, duration, copies, bytes and pixels per day.

    ``avg_bytes`` and ``avg_pixels`` are unweighted means of the rows'
    per-session means; ``total_transactions`` counts non-null amounts.
    """
    groups = list(group_cols or [])
    return (
        dated(session_rows)
        .groupBy(*groups, "date")
        .agg(
            _sum0("transaction_amount", "bigint").alias("transaction_amount"),
            _sum0("discount", "bigint").alias("total_discount"),
            F.count("transaction_amount").alias("total_transactions"),
            exact_total("duration").alias("total_duration"),
            exact_mean("duration").alias("avg_duration"),
            _sum0("copies", "bigint").alias("total_copies"),
            F.avg("copies").alias("avg_copies"),
            _sum0("total_bytes", "double").alias("total_bytes"),
            F.avg("avg_bytes").alias("avg_bytes"),
            _sum0("total_pixels", "double").alias("total_pixels"),
            F.avg("avg_pixels").alias("avg_pixels"),
        )
        .select(*groups, *schemas.DAILY_SUMMARY.fieldNames())
    )


def daily_metrics(session_rows: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """The sixteen per-day metrics the forecasters learn from."""
    groups = list(group_cols or [])
    return (
        dated(session_rows)
        .groupBy(*groups, "date")
        .agg(
            _sum0("transaction_amount", "bigint").alias("daily_revenue"),
            F.count("transaction_amount").alias("total_transactions"),
            F.avg("transaction_amount").alias("avg_transaction_amount"),
            exact_total("duration").alias("total_duration"),
            F.count("duration").alias("total_sessions"),
            exact_mean("duration").alias("avg_duration"),
            _sum0("copies", "bigint").alias("total_copies"),
            F.avg("copies").alias("avg_copies"),
            _sum0("total_images", "double").alias("daily_images"),
            F.avg("total_images").alias("avg_images_per_session"),
            _sum0("total_bytes", "double").alias("daily_bytes"),
            F.avg("total_bytes").alias("avg_bytes_per_session"),
            _sum0("total_pixels", "double").alias("daily_pixels"),
            F.avg("total_pixels").alias("avg_pixels_per_session"),
            _sum0("discount", "bigint").alias("total_discounts"),
            F.avg("discount").alias("avg_discount"),
        )
        .select(*groups, *schemas.DAILY_METRICS.fieldNames())
    )


def calendar_columns(date: str = "date") -> list[Column]:
    """Weekday (Monday 0), month, day of month and a 0/1 weekend flag."""
    dow = weekday_monday0(date)
    return [
        dow.alias("day_of_week"),
        F.month(date).cast("int").alias("month"),
        F.dayofmonth(date).cast("int").alias("day"),
        dow.isin(5, 6).cast("int").alias("is_weekend"),
    ]


def calendar_features(days: DataFrame) -> DataFrame:
    """Date and its calendar features."""
    return days.select("date", *calendar_columns())


def rolling_columns(partition_by: list[str] | None = None, n: int = 7) -> list[Column]:
    """Trailing means over the current row and up to ``n - 1`` rows before it, by date.

    Windows count rows, not calendar days. The input holds one row per day
    (per ``partition_by`` group), so each window partition is small.
    """
    w = Window.partitionBy(*(partition_by or [])).orderBy("date").rowsBetween(-(n - 1), 0)
    cols = []
    for c in schemas.ROLLING_SOURCES:
        if c == "total_duration":
            mean = F.sum(F.col(c).cast(DURATION_DECIMAL)).over(w).cast("double") / F.count(c).over(w)
        else:
            mean = F.avg(c).over(w)
        cols.append(mean.alias(f"{c}_7day_avg"))
    return cols


def rolling_averages(metrics: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
    """Date and the four trailing seven-row means."""
    return metrics.select(*(partition_by or []), "date", *rolling_columns(partition_by))


def with_features(metrics: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
    """Daily metrics plus calendar and rolling features: the 25-column weekly metrics."""
    keys = partition_by or []
    return metrics.select(
        *keys,
        *schemas.DAILY_METRICS.fieldNames(),
        *calendar_columns(),
        *rolling_columns(keys),
    )


def last_n_days(metrics: DataFrame, n: int = 7) -> DataFrame:
    """The ``n`` rows with the greatest dates, in ascending date order."""
    return metrics.orderBy(F.col("date").desc()).limit(n).orderBy("date")


KPI_COLUMNS = ["daily_revenue", "total_transactions", "daily_images", "total_duration", "total_discounts"]


def last_week_kpis(last_days: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Total and daily average of each KPI column over the given rows, one row per KPI.

    Columns absent from the input are skipped, keeping the order of the rest.
    The KPI columns are whole numbers or microsecond-precision durations, so
    their sums are taken exactly.
    """
    present = [c for c in (columns or KPI_COLUMNS) if c in last_days.columns]
    aggs = []
    for c in present:
        aggs += [exact_sum(c).alias(f"t_{c}"), exact_mean(c).alias(f"a_{c}")]
    if not aggs:
        return last_days.sparkSession.createDataFrame([], "position int, metric string, total double, daily_average double")
    totals = last_days.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(c).alias("metric"),
                F.col(f"t_{c}").alias("total"),
                F.col(f"a_{c}").alias("daily_average"),
            )
            for i, c in enumerate(present)
        ]
    )
    return totals.select(F.inline(rows))

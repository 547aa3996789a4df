"""Daily summaries and metrics of the session table over a folder of landed extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kioskpulse.functions import format_amount as _format_amount
from kioskpulse.operators import metrics
from kioskpulse.plans import sql_parts as sql
from kioskpulse.plans.sessions import build_session_table
from kioskpulse.sources.landed import DateLike, Landed


def daily_summary(spark: SparkSession, root: str, d1: DateLike = None, d2: DateLike = None) -> DataFrame:
    """The daily summary of the session table of days D1 to D2 (null bytes skipped)."""
    return metrics.daily_summary(build_session_table(Landed(spark, root), d1, d2, "skip"))


def build_daily_metrics(landed: Landed, d1: DateLike = None, d2: DateLike = None) -> DataFrame:
    """The sixteen daily metrics from already opened landed tables."""
    return metrics.daily_metrics(build_session_table(landed, d1, d2, "zero"))


def daily_metrics(spark: SparkSession, root: str, d1: DateLike = None, d2: DateLike = None) -> DataFrame:
    """The sixteen per-day metrics (null bytes counted as 0)."""
    return build_daily_metrics(Landed(spark, root), d1, d2)


def calendar_features(spark: SparkSession, root: str, d1: DateLike = None, d2: DateLike = None) -> DataFrame:
    """Calendar features of every metrics day."""
    return metrics.calendar_features(build_daily_metrics(Landed(spark, root), d1, d2))


def rolling_averages(spark: SparkSession, root: str, d1: DateLike = None, d2: DateLike = None) -> DataFrame:
    """Trailing seven-row means of revenue, transactions, duration and images."""
    return metrics.rolling_averages(build_daily_metrics(Landed(spark, root), d1, d2))


def format_amount(spark: SparkSession, root: str, d1: DateLike = None, d2: DateLike = None) -> DataFrame:
    """Revenue and average amount per day as report text, grouped and plain."""
    m = build_daily_metrics(Landed(spark, root), d1, d2)
    return m.select(
        "date",
        _format_amount("daily_revenue").alias("revenue_grouped"),
        _format_amount("avg_transaction_amount").alias("avg_grouped"),
        _format_amount("avg_transaction_amount", grouping=False, null_text="").alias("avg_plain"),
    )


# -- reference SQL (DuckDB) stating what each job returns ---------------------------

DAILY_SUMMARY_SQL = "WITH " + sql.session_table_ctes() + ",\nd AS (" + sql.daily_summary_over("st") + ")\nSELECT * FROM d"

_METRICS_CTES = "WITH " + sql.session_table_ctes(null_bytes="zero") + ",\nm AS (" + sql.daily_metrics_over("st") + ")"

DAILY_METRICS_SQL = _METRICS_CTES + "\nSELECT * FROM m"

CALENDAR_FEATURES_SQL = _METRICS_CTES + "\nSELECT date, " + sql.CALENDAR_SQL + " FROM m"

ROLLING_AVERAGES_SQL = _METRICS_CTES + "\nSELECT date, " + sql.ROLLING_SQL + " FROM m"

FORMAT_AMOUNT_SQL = (
    _METRICS_CTES
    + """
SELECT date, format('{:,.2f}', daily_revenue::DOUBLE) AS revenue_grouped,
       CASE WHEN avg_transaction_amount IS NULL THEN 'N/A' ELSE format('{:,.2f}', avg_transaction_amount) END AS avg_grouped,
       CASE WHEN avg_transaction_amount IS NULL THEN '' ELSE format('{:.2f}', avg_transaction_amount) END AS avg_plain
FROM m"""
)

"""Display-ready report rows: the daily summary, last week's KPIs and the forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kioskpulse import schemas
from kioskpulse.functions import format_amount, format_date, with_unit

# Report labels and units of the weekly KPIs, by metric column, in report order.
KPI_LABELS = {
    "daily_revenue": ("Revenue", "Rp ", ""),
    "total_transactions": ("Transactions", "", ""),
    "daily_images": ("Images Generated", "", ""),
    "total_duration": ("Session Duration", "", " seconds"),
    "total_discounts": ("Discounts Given", "Rp ", ""),
}


def daily_report(summary: DataFrame) -> DataFrame:
    """The daily summary as text: whole numbers plain, doubles at two decimals, nulls empty.

    ``report_date`` is the earliest summary date; the summary has one row per
    day, so the unpartitioned window is small.
    """
    cols = []
    for f in schemas.DAILY_SUMMARY.fields[1:]:
        if isinstance(f.dataType, T.DoubleType):
            cols.append(format_amount(f.name, grouping=False, null_text="").alias(f.name))
        else:
            cols.append(F.coalesce(F.col(f.name).cast("string"), F.lit("")).alias(f.name))
    first_day = F.min("date").over(Window.partitionBy())
    return summary.select(format_date(first_day).alias("report_date"), format_date("date").alias("date"), *cols)


def weekly_kpi_report(kpis: DataFrame) -> DataFrame:
    """Labelled KPI rows with grouped two-decimal numbers and units; null is ``N/A``."""
    label = F.col("metric")
    prefix = F.lit("")
    suffix = F.lit("")
    for metric, (name, pre, suf) in KPI_LABELS.items():
        is_metric = F.col("metric") == metric
        label = F.when(is_metric, F.lit(name)).otherwise(label)
        prefix = F.when(is_metric, F.lit(pre)).otherwise(prefix)
        suffix = F.when(is_metric, F.lit(suf)).otherwise(suffix)

    def text(c: str):
        n = F.format_number(F.col(c), 2)
        return F.when(n.isNull(), F.lit("N/A")).otherwise(F.concat(prefix, n, suffix))

    return kpis.select(
        F.col("position").cast("int").alias("position"),
        label.alias("metric"),
        text("total").alias("total"),
        text("daily_average").alias("daily_average"),
    ).orderBy("position")


def weekly_forecast_report(forecast: DataFrame) -> DataFrame:
    """Seven forecast rows: date, revenue in rupiah, transactions and images, as text."""
    return forecast.orderBy("date").select(
        format_date("date").alias("date"),
        with_unit(format_amount("predicted_daily_revenue"), prefix="Rp ").alias("revenue"),
        format_amount("predicted_total_transactions").alias("transactions"),
        format_amount("predicted_daily_images").alias("images"),
    )

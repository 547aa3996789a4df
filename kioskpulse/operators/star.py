"""The nested session table and the star schema derived from it.

The nested table holds, per paid session row, the list of substring-matched
asset records and their byte and pixel statistics. The fact and dimension
tables are projections of it at session grain, and the three daily
summaries (sales, behaviour, operations) group its rows by UTC start date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kioskpulse import schemas
from kioskpulse.functions import parse_timestamp
from kioskpulse.operators import matching
from kioskpulse.operators.metrics import daily_summary, dated, exact_mean, exact_total
from kioskpulse.operators.sessions import options_columns, payment_columns, progress_columns

NESTED_COLUMNS = [c for c in schemas.SESSION_COLUMNS if c != "total_images"]

FACT_COLUMNS = [
    "session_id", "start_time", "duration", "transaction_amount", "discount", "retry_attempts", "copies",
    "total_bytes", "avg_bytes", "total_pixels", "avg_pixels",
]


def nested_session_table(paid: DataFrame, assets: DataFrame) -> DataFrame:
    """The 20-column nested session table: matching is by substring, retry mode may be null."""
    flat = paid.select(
        "_id",
        "id",
        *progress_columns(),
        *options_columns(missing_retry=None),
        *payment_columns(),
    )
    per_code = matching.code_matches(paid.select("id"), assets)
    with_matches = matching.attach_matches(flat, per_code)
    return with_matches.select(
        F.col("_id").alias("id"),
        F.col("id").alias("session_id"),
        *[c for c in NESTED_COLUMNS if c not in ("id", "session_id")],
    )


def fact_sessions(nested: DataFrame) -> DataFrame:
    """The measures of each nested session row (session code, times, money, copies, bytes, pixels)."""
    return nested.select(*FACT_COLUMNS)


def dim_sessions(nested: DataFrame) -> DataFrame:
    """Session attributes with all four times parsed as timestamps."""
    return nested.select(
        "session_id",
        parse_timestamp("app_start_time").alias("app_start_time"),
        "start_time",
        "end_time",
        "use_retry",
        "lang",
        "filter_fn",
        "order_id",
        parse_timestamp("expiry_time").alias("expiry_time"),
        "uploaded_images",
    )


def sales_summary(nested: DataFrame) -> DataFrame:
    """Revenue, discounts and transaction count per UTC start date."""
    return (
        dated(nested)
        .groupBy("date")
        .agg(
            F.coalesce(F.sum("transaction_amount"), F.lit(0).cast("bigint")).alias("transaction_amount"),
            F.coalesce(F.sum("discount"), F.lit(0).cast("bigint")).alias("total_discount"),
            F.count("transaction_amount").alias("total_transactions"),
        )
    )


def behavior_summary(nested: DataFrame) -> DataFrame:
    """Session duration and copies, totals and means, per UTC start date."""
    return (
        dated(nested)
        .groupBy("date")
        .agg(
            exact_total("duration").alias("total_duration"),
            exact_mean("duration").alias("avg_duration"),
            F.coalesce(F.sum("copies"), F.lit(0).cast("bigint")).alias("total_copies"),
            F.avg("copies").alias("avg_copies"),
        )
    )


def operations_summary(nested: DataFrame) -> DataFrame:
    """Total bytes and pixels, and means of per-session means, per UTC start date."""
    return (
        dated(nested)
        .groupBy("date")
        .agg(
            F.coalesce(F.sum("total_bytes"), F.lit(0.0)).alias("total_bytes"),
            F.avg("avg_bytes").alias("avg_bytes"),
            F.coalesce(F.sum("total_pixels"), F.lit(0.0)).alias("total_pixels"),
            F.avg("avg_pixels").alias("avg_pixels"),
        )
    )


def combined_summary(nested: DataFrame) -> DataFrame:
    """The sales, behaviour and operations summaries as one table: all three group the same rows by the same day."""
    return daily_summary(nested)

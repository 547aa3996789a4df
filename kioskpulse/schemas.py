"""Declared schemas of the landed extracts and of the tables the jobs produce.

Every reader in this package applies one of these schemas instead of inferring
one from the data, so a day with no rows, or documents that lack a field,
still produce the full column set with the right types.
"""

from __future__ import annotations

from pyspark.sql import types as T

ASSET_RECORD = T.StructType(
    [
        T.StructField("asset_id", T.StringType()),
        T.StructField("public_id", T.StringType()),
        T.StructField("resource_type", T.StringType()),
        T.StructField("secure_url", T.StringType()),
        T.StructField("bytes", T.LongType()),
        T.StructField("width", T.LongType()),
        T.StructField("height", T.LongType()),
        T.StructField("aspect_ratio", T.DoubleType()),
        T.StructField("pixels", T.LongType()),
        T.StructField("created_at", T.StringType()),
    ]
)

ASSET_FIELDS = [f.name for f in ASSET_RECORD.fields]

OPTIONS = T.StructType(
    [
        T.StructField("lang", T.StringType()),
        T.StructField("filterFn", T.StringType()),
        T.StructField("copies", T.LongType()),
        T.StructField("useRetryMode", T.BooleanType()),
        T.StructField("retryCount", T.LongType()),
    ]
)

PAYMENT = T.StructType(
    [
        T.StructField("paid", T.BooleanType()),
        T.StructField("amount", T.LongType()),
        T.StructField("orderId", T.StringType()),
        T.StructField("discount", T.LongType()),
        T.StructField("expiryTime", T.StringType()),
    ]
)

RESULT = T.StructType([T.StructField("uploadedImageUrls", T.ArrayType(T.StringType()))])

SESSION_DOCS = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("dt", T.DateType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("id", T.StringType()),
        T.StructField("page", T.StringType()),
        T.StructField("progress", T.MapType(T.StringType(), T.StringType())),
        T.StructField("options", OPTIONS),
        T.StructField("payment", PAYMENT),
        T.StructField("result", RESULT),
    ]
)

ASSET_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("dt", T.DateType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("cursor", T.StringType()),
        T.StructField("next_cursor", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("error", T.StructType([T.StructField("message", T.StringType())])),
        T.StructField("resources", T.ArrayType(ASSET_RECORD)),
        T.StructField("raw_body", T.StringType()),
    ]
)

EXTRACT_RUNS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("run_day", T.DateType()),
        T.StructField("trigger", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("finished_at", T.TimestampType()),
    ]
)

# The flat session table: one row per paid, completed session document.
SESSION_TABLE = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("app_start_time", T.StringType()),
        T.StructField("start_time", T.TimestampType()),
        T.StructField("end_time", T.TimestampType()),
        T.StructField("duration", T.DoubleType()),
        T.StructField("lang", T.StringType()),
        T.StructField("copies", T.LongType()),
        T.StructField("filter_fn", T.StringType()),
        T.StructField("transaction_amount", T.LongType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("discount", T.LongType()),
        T.StructField("expiry_time", T.StringType()),
        T.StructField("use_retry", T.BooleanType()),
        T.StructField("retry_attempts", T.LongType()),
        T.StructField("uploaded_images", T.StringType()),
        T.StructField("total_images", T.DoubleType()),
        T.StructField("total_bytes", T.DoubleType()),
        T.StructField("avg_bytes", T.DoubleType()),
        T.StructField("total_pixels", T.DoubleType()),
        T.StructField("avg_pixels", T.DoubleType()),
    ]
)

SESSION_COLUMNS = [f.name for f in SESSION_TABLE.fields]

# The columns that come from a session's images.
MEASURES = ["total_images", "total_bytes", "avg_bytes", "total_pixels", "avg_pixels"]

# The warehouse table: the session table plus the day it was loaded for.
WAREHOUSE_TABLE = T.StructType(SESSION_TABLE.fields + [T.StructField("dt", T.DateType())])

DAILY_SUMMARY = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("transaction_amount", T.LongType()),
        T.StructField("total_discount", T.LongType()),
        T.StructField("total_transactions", T.LongType()),
        T.StructField("total_duration", T.DoubleType()),
        T.StructField("avg_duration", T.DoubleType()),
        T.StructField("total_copies", T.LongType()),
        T.StructField("avg_copies", T.DoubleType()),
        T.StructField("total_bytes", T.DoubleType()),
        T.StructField("avg_bytes", T.DoubleType()),
        T.StructField("total_pixels", T.DoubleType()),
        T.StructField("avg_pixels", T.DoubleType()),
    ]
)

DAILY_METRICS = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("daily_revenue", T.LongType()),
        T.StructField("total_transactions", T.LongType()),
        T.StructField("avg_transaction_amount", T.DoubleType()),
        T.StructField("total_duration", T.DoubleType()),
        T.StructField("total_sessions", T.LongType()),
        T.StructField("avg_duration", T.DoubleType()),
        T.StructField("total_copies", T.LongType()),
        T.StructField("avg_copies", T.DoubleType()),
        T.StructField("daily_images", T.DoubleType()),
        T.StructField("avg_images_per_session", T.DoubleType()),
        T.StructField("daily_bytes", T.DoubleType()),
        T.StructField("avg_bytes_per_session", T.DoubleType()),
        T.StructField("daily_pixels", T.DoubleType()),
        T.StructField("avg_pixels_per_session", T.DoubleType()),
        T.StructField("total_discounts", T.LongType()),
        T.StructField("avg_discount", T.DoubleType()),
    ]
)

CALENDAR_COLUMNS = ["day_of_week", "month", "day", "is_weekend"]
ROLLING_SOURCES = ["daily_revenue", "total_transactions", "total_duration", "daily_images"]
ROLLING_COLUMNS = [f"{c}_7day_avg" for c in ROLLING_SOURCES]

WEEKLY_METRICS = T.StructType(
    DAILY_METRICS.fields
    + [T.StructField(c, T.IntegerType()) for c in CALENDAR_COLUMNS]
    + [T.StructField(c, T.DoubleType()) for c in ROLLING_COLUMNS]
)

# Forecast inputs and outputs, in the order the models use them.
FEATURES = CALENDAR_COLUMNS + ROLLING_COLUMNS
TARGETS = ["daily_revenue", "total_transactions", "total_duration", "daily_images", "avg_transaction_amount"]

FORECAST = T.StructType(
    [T.StructField("date", T.DateType())] + [T.StructField(f"predicted_{t}", T.DoubleType()) for t in TARGETS]
)

NESTED_ASSETS = T.ArrayType(ASSET_RECORD)

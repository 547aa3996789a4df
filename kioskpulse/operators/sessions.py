"""The flat session table and its parts.

A session document passes when it reached the result screen and was paid.
Its nested progress map, options and payment structs are lifted into typed
columns, and each session code picks up the image statistics of the assets
whose key (first six characters of the public id) equals it. The asset side
is aggregated to one row per key *before* the join, so the join never
multiplies session rows and the shuffle carries one row per key, not one per
image.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kioskpulse import schemas
from kioskpulse.functions import duration_seconds, json_string_list, parse_timestamp, session_key

MEASURES = schemas.MEASURES

# The record fields the rollup reads; the scan reads no other leaf of the listing.
ROLLUP_FIELDS = ["public_id", "bytes", "pixels"]


def filter_paid_results(sessions: DataFrame) -> DataFrame:
    """Keep documents whose page is exactly ``Result`` and whose payment is marked paid."""
    return sessions.where((F.col("page") == F.lit("Result")) & F.coalesce(F.col("payment.paid"), F.lit(False)))


def progress_columns() -> list[Column]:
    """``app_start_time`` (text), ``start_time``, ``end_time`` and ``duration`` from the progress map."""
    start = parse_timestamp(F.col("progress")["startTime"])
    end = parse_timestamp(F.col("progress")["endTime"])
    return [
        F.col("progress")["appStartTime"].alias("app_start_time"),
        start.alias("start_time"),
        end.alias("end_time"),
        duration_seconds(start, end).alias("duration"),
    ]


def options_columns(missing_retry: bool | None = False) -> list[Column]:
    """Kiosk options as columns; ``missing_retry`` is used where retry mode is absent.

    Retry attempts count only when retry mode is on, and are 0 otherwise.
    """
    use_retry = F.coalesce(F.col("options.useRetryMode"), F.lit(missing_retry).cast("boolean"))
    attempts = F.when(use_retry, F.coalesce(F.col("options.retryCount"), F.lit(0).cast("bigint"))).otherwise(
        F.lit(0).cast("bigint")
    )
    return [
        F.col("options.lang").alias("lang"),
        F.col("options.filterFn").alias("filter_fn"),
        F.col("options.copies").alias("copies"),
        use_retry.alias("use_retry"),
        attempts.alias("retry_attempts"),
    ]


def payment_columns() -> list[Column]:
    """Payment fields as columns; a missing or null discount is 0."""
    return [
        F.col("payment.amount").alias("transaction_amount"),
        F.col("payment.orderId").alias("order_id"),
        F.coalesce(F.col("payment.discount"), F.lit(0).cast("bigint")).alias("discount"),
        F.col("payment.expiryTime").alias("expiry_time"),
    ]


def uploaded_urls() -> Column:
    """The uploaded image links, an empty list when missing."""
    return F.coalesce(F.col("result.uploadedImageUrls"), F.array().cast("array<string>"))


def flatten_progress(sessions: DataFrame) -> DataFrame:
    """Document id with its app start text, parsed start and end times and duration."""
    return sessions.select("_id", *progress_columns())


def flatten_options(sessions: DataFrame, missing_retry: bool | None = False) -> DataFrame:
    """Document id with its kiosk options; ``missing_retry`` stands in for an absent retry mode."""
    return sessions.select("_id", *options_columns(missing_retry))


def flatten_payment(sessions: DataFrame) -> DataFrame:
    """Document id with its payment fields; a missing or null discount is 0."""
    return sessions.select("_id", F.col("payment.paid").alias("paid"), *payment_columns())


def with_uploaded_urls(sessions: DataFrame) -> DataFrame:
    """Document id with its uploaded links as a list, as JSON text and as a count."""
    urls = uploaded_urls()
    return sessions.select(
        "_id",
        urls.alias("urls"),
        json_string_list(urls).alias("uploaded_images"),
        F.size(urls).cast("int").alias("url_count"),
    )


def keyed_assets(assets: DataFrame) -> DataFrame:
    """Asset records with their ``session_key``, taken from the stored public id."""
    return assets.withColumn("session_key", session_key("public_id"))


def fill_asset_nulls(assets: DataFrame) -> DataFrame:
    """Take the session key first, then fill null bytes with 0 and null public ids with ``unknown``."""
    keyed = keyed_assets(assets)
    return keyed.select(
        "page_id",
        "asset_id",
        F.coalesce("public_id", F.lit("unknown")).alias("public_id"),
        "session_key",
        F.coalesce("bytes", F.lit(0).cast("bigint")).alias("bytes"),
        "pixels",
    )


def asset_rollup(assets: DataFrame, null_bytes: str = "skip", group_cols: list[str] | None = None) -> DataFrame:
    """Per session key: image count, total and mean bytes, total and mean pixels.

    ``null_bytes='skip'`` leaves null bytes out of the mean; ``'zero'`` counts
    them as 0. ``group_cols`` (such as the landing day ``dt``, or the week
    ``as_of`` of a backfill) extend the key, so one pass serves many
    independent loads.
    """
    if null_bytes not in ("skip", "zero"):
        raise ValueError("null_bytes must be 'skip' or 'zero'")
    groups = list(group_cols or [])
    b = F.col("bytes") if null_bytes == "skip" else F.coalesce(F.col("bytes"), F.lit(0).cast("bigint"))
    keyed = assets.select(*groups, session_key("public_id").alias("session_id"), b.alias("b"), "pixels")
    return (
        keyed.where(F.col("session_id").isNotNull())
        .groupBy(*groups, "session_id")
        .agg(
            F.count(F.lit(1)).alias("total_images"),
            F.coalesce(F.sum("b"), F.lit(0).cast("bigint")).alias("total_bytes"),
            F.avg("b").alias("avg_bytes"),
            F.coalesce(F.sum("pixels"), F.lit(0).cast("bigint")).alias("total_pixels"),
            F.avg("pixels").alias("avg_pixels"),
        )
    )


def join_sessions_assets(paid: DataFrame, rollup: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Left-join session rows to the per-key rollup; every session row is kept once.

    The rollup has one row per key, so AQE can broadcast it when it is small
    at run time and split skewed session keys when it is not.
    """
    right = rollup.withColumnRenamed("session_id", "id")
    return paid.join(right, [*(group_cols or []), "id"], "left")


def shape_sessions(
    paid: DataFrame,
    rollup: DataFrame,
    group_cols: list[str] | None = None,
    carry: list[str] | None = None,
) -> DataFrame:
    """Session-table rows of ``paid`` with the measures of a per-key ``rollup``.

    ``group_cols`` present on both inputs restrict matching to equal values
    (one day, one week) and are kept in front of the output columns;
    ``carry`` names input columns passed through behind them.
    """
    groups = list(group_cols or [])
    extra = list(carry or [])
    joined = join_sessions_assets(paid, rollup, groups)
    out = joined.select(*groups, *_document_columns(), *_filled_measures(), *extra)
    return out.select(*groups, *schemas.SESSION_COLUMNS, *extra)


def _document_columns() -> list[Column]:
    return [
        F.col("_id").alias("id"),
        F.col("id").alias("session_id"),
        *progress_columns(),
        *options_columns(missing_retry=False),
        *payment_columns(),
        json_string_list(uploaded_urls()).alias("uploaded_images"),
    ]


def _filled_measures() -> list[Column]:
    return [F.coalesce(F.col(m).cast("double"), F.lit(0.0)).alias(m) for m in MEASURES]


def shape_documents(paid: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Session-table rows of ``paid`` without the image measures."""
    return paid.select(*_document_columns(), *(carry or []))


def attach_measures(rows: DataFrame, rollup: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Complete rows of :func:`shape_documents` with the image measures of their session code."""
    measured = rows.join(rollup, "session_id", "left").withColumns(dict(zip(MEASURES, _filled_measures())))
    return measured.select(*schemas.SESSION_COLUMNS, *(carry or []))


def session_table(
    paid: DataFrame,
    assets: DataFrame,
    null_bytes: str = "skip",
    group_cols: list[str] | None = None,
    carry: list[str] | None = None,
) -> DataFrame:
    """The 21-column session table of paid, completed session rows.

    ``paid`` holds session documents already filtered by
    :func:`filter_paid_results`; ``assets`` holds asset records. Sessions
    without matching assets, or with a null measure, get 0. See
    :func:`shape_sessions` for ``group_cols`` and ``carry``.
    """
    groups = list(group_cols or [])
    return shape_sessions(paid, asset_rollup(assets, null_bytes, groups), groups, carry)

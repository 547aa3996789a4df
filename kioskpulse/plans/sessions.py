"""Session-level jobs over a folder of landed extracts.

Each function takes a Spark session and the folder holding the landed tables,
plus the day range (both ends included; ``None`` leaves a side open, so the
default covers every landed day) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kioskpulse.functions import drop_error_keys as _drop_error_keys
from kioskpulse.functions import parse_timestamp
from kioskpulse.operators import sessions as ops
from kioskpulse.plans import sql_parts as sql
from kioskpulse.sources.landed import DateLike, Landed


def paid_sessions(landed: Landed, d1: DateLike = None, d2: DateLike = None) -> DataFrame:
    """Paid, completed session rows of days D1 to D2, each day from its current run."""
    return ops.filter_paid_results(landed.sessions(d1, d2))


def scan_sessions(spark: SparkSession, root: str, d1: DateLike = None, d2: DateLike = None) -> DataFrame:
    """Stored session rows of days D1 to D2 from every run, under the declared schema."""
    return Landed(spark, root).scan_sessions(d1, d2)


def filter_date_range(
    spark: SparkSession, root: str, d1: DateLike = "2024-06-17", d2: DateLike = "2024-06-30"
) -> DataFrame:
    """Session rows landed on days D1 to D2, each day from its current run."""
    return Landed(spark, root).sessions(d1, d2)


def filter_paid_results(spark: SparkSession, root: str, d1: DateLike = None, d2: DateLike = None) -> DataFrame:
    """Completed (page exactly ``Result``), paid session rows."""
    return paid_sessions(Landed(spark, root), d1, d2)


def parse_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Start text of every stored session row and its parsed UTC instant."""
    docs = Landed(spark, root).session_docs()
    text = F.col("progress")["startTime"]
    return docs.select("_id", "run_id", text.alias("start_text"), parse_timestamp(text).alias("start_time"))


def flatten_progress(spark: SparkSession, root: str, d1: DateLike = None, d2: DateLike = None) -> DataFrame:
    """Progress times and duration of every session row of days D1 to D2."""
    return ops.flatten_progress(Landed(spark, root).sessions(d1, d2))


def flatten_options(
    spark: SparkSession, root: str, d1: DateLike = None, d2: DateLike = None, missing_retry: bool | None = False
) -> DataFrame:
    """Kiosk options of every session row of days D1 to D2."""
    return ops.flatten_options(Landed(spark, root).sessions(d1, d2), missing_retry)


def flatten_payment(spark: SparkSession, root: str, d1: DateLike = None, d2: DateLike = None) -> DataFrame:
    """Payment fields of every session row of days D1 to D2."""
    return ops.flatten_payment(Landed(spark, root).sessions(d1, d2))


def uploaded_urls(spark: SparkSession, root: str, d1: DateLike = None, d2: DateLike = None) -> DataFrame:
    """Uploaded links of every session row of days D1 to D2, as a list and as JSON text."""
    return ops.with_uploaded_urls(Landed(spark, root).sessions(d1, d2))


def drop_error_keys(spark: SparkSession, root: str, d1: DateLike = None, d2: DateLike = None) -> DataFrame:
    """Progress maps without error entries, with the number of entries removed."""
    sessions = Landed(spark, root).sessions(d1, d2)
    kept = _drop_error_keys("progress")
    removed = F.coalesce(F.size("progress") - F.size(kept), F.lit(0))
    return sessions.select("_id", kept.alias("progress"), removed.cast("int").alias("removed"))


def session_key(spark: SparkSession, root: str, d1: DateLike = None, d2: DateLike = None) -> DataFrame:
    """Every asset record of days D1 to D2 with the session key of its public id."""
    assets = ops.keyed_assets(Landed(spark, root).assets(d1, d2, fields=["asset_id", "public_id"]))
    return assets.select("page_id", "asset_id", "public_id", "session_key")


def fill_asset_nulls(spark: SparkSession, root: str, d1: DateLike = None, d2: DateLike = None) -> DataFrame:
    """Asset records of days D1 to D2 with their key taken first, then null bytes and ids filled."""
    fields = ["asset_id", "public_id", "bytes", "pixels"]
    return ops.fill_asset_nulls(Landed(spark, root).assets(d1, d2, fields=fields))


def asset_rollup(
    spark: SparkSession, root: str, d1: DateLike = None, d2: DateLike = None, null_bytes: str = "skip"
) -> DataFrame:
    """Image count, bytes and pixels per session key over the assets of days D1 to D2."""
    return ops.asset_rollup(Landed(spark, root).assets(d1, d2, fields=ops.ROLLUP_FIELDS), null_bytes)


def join_sessions_assets(spark: SparkSession, root: str, d1: DateLike = None, d2: DateLike = None) -> DataFrame:
    """Paid session rows with the rollup of their key's assets, unfilled."""
    landed = Landed(spark, root)
    joined = ops.join_sessions_assets(paid_sessions(landed, d1, d2), ops.asset_rollup(landed.assets(d1, d2, fields=ops.ROLLUP_FIELDS)))
    return joined.select("_id", "id", *ops.MEASURES)


def build_session_table(landed: Landed, d1: DateLike = None, d2: DateLike = None, null_bytes: str = "skip") -> DataFrame:
    """The session table of days D1 to D2 from already opened landed tables."""
    assets = landed.assets(d1, d2, fields=ops.ROLLUP_FIELDS)
    return ops.session_table(paid_sessions(landed, d1, d2), assets, null_bytes)


def session_table(
    spark: SparkSession, root: str, d1: DateLike = None, d2: DateLike = None, null_bytes: str = "skip"
) -> DataFrame:
    """The 21-column session table of days D1 to D2."""
    return build_session_table(Landed(spark, root), d1, d2, null_bytes)


# -- reference SQL (DuckDB) stating what each job returns ---------------------------

SCAN_SESSIONS_SQL = "SELECT * FROM session_docs"

FILTER_DATE_RANGE_SQL = "WITH " + sql.landed("2024-06-17", "2024-06-30") + "\nSELECT * FROM sess"

FILTER_PAID_RESULTS_SQL = "WITH " + sql.landed() + "\nSELECT * FROM paid"

PARSE_TIMESTAMPS_SQL = (
    "SELECT _id, run_id, progress['startTime'] AS start_text, "
    + sql.parse_ts("progress['startTime']")
    + " AS start_time FROM session_docs"
)

FLATTEN_PROGRESS_SQL = (
    "WITH " + sql.landed() + "," + sql.flat("sess")
    + "\nSELECT _id, app_start_time, start_time, end_time, duration FROM flat"
)

FLATTEN_OPTIONS_SQL = (
    "WITH " + sql.landed() + "," + sql.flat("sess")
    + "\nSELECT _id, lang, filter_fn, copies, use_retry, retry_attempts FROM flat"
)

FLATTEN_PAYMENT_SQL = (
    "WITH " + sql.landed()
    + "\nSELECT _id, payment.paid AS paid, payment.amount AS transaction_amount, payment.orderId AS order_id, "
    "coalesce(payment.discount, 0)::BIGINT AS discount, payment.expiryTime AS expiry_time FROM sess"
)

UPLOADED_URLS_SQL = (
    "WITH " + sql.landed()
    + "\nSELECT _id, coalesce(result.uploadedImageUrls, []::VARCHAR[]) AS urls, "
    + sql.json_list("result.uploadedImageUrls")
    + " AS uploaded_images, len(coalesce(result.uploadedImageUrls, []::VARCHAR[]))::INTEGER AS url_count FROM sess"
)

DROP_ERROR_KEYS_SQL = (
    "WITH " + sql.landed()
    + """,
k AS (SELECT _id, progress AS p0,
             map_from_entries(list_filter(map_entries(progress), lambda e: NOT contains(e.key, 'error'))) AS p1
      FROM sess)
SELECT _id, p1 AS progress, (CASE WHEN p0 IS NULL THEN 0 ELSE cardinality(p0) - cardinality(p1) END)::INTEGER AS removed
FROM k"""
)

SESSION_KEY_SQL = (
    "WITH " + sql.landed() + "\nSELECT page_id, asset_id, public_id, substring(public_id, 1, 6) AS session_key FROM assets"
)

FILL_ASSET_NULLS_SQL = (
    "WITH " + sql.landed()
    + "\nSELECT page_id, asset_id, coalesce(public_id, 'unknown') AS public_id, k AS session_key, "
    "coalesce(bytes, 0)::BIGINT AS bytes, pixels FROM (SELECT *, substring(public_id, 1, 6) AS k FROM assets)"
)

ASSET_ROLLUP_SQL = "WITH " + sql.landed() + "," + sql.rollup() + "\nSELECT * FROM rollup"

JOIN_SESSIONS_ASSETS_SQL = (
    "WITH " + sql.landed() + "," + sql.rollup()
    + "\nSELECT p._id, p.id, r.total_images, r.total_bytes, r.avg_bytes, r.total_pixels, r.avg_pixels "
    "FROM paid p LEFT JOIN rollup r ON p.id = r.session_id"
)

SESSION_TABLE_SQL = sql.session_table_sql()

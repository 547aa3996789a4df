"""Substring matching, the nested session table and the star-schema refresh."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kioskpulse import schemas
from kioskpulse.context import work_dir
from kioskpulse.operators import matching, star
from kioskpulse.operators import sessions as ops
from kioskpulse.plans import sql_parts as sql
from kioskpulse.plans.sessions import paid_sessions
from kioskpulse.sources.landed import DateLike, Landed, as_date

PAIR_FIELDS = ["asset_id", "public_id", "bytes", "pixels"]
STAT_FIELDS = ["public_id", "bytes", "pixels"]


def join_assets_contains(spark: SparkSession, root: str, d1: DateLike = None, d2: DateLike = None) -> DataFrame:
    """Every paid session row paired with every asset record whose public id contains its code."""
    landed = Landed(spark, root)
    paid = paid_sessions(landed, d1, d2).select("_id", "id")
    pairs = matching.join_assets_contains(paid, landed.assets(d1, d2, fields=PAIR_FIELDS))
    return pairs.select("_id", "id", "page_id", "position", *PAIR_FIELDS)


def semi_join_assets(spark: SparkSession, root: str, d1: DateLike = None, d2: DateLike = None) -> DataFrame:
    """Asset records belonging to at least one paid session by the substring rule."""
    landed = Landed(spark, root)
    kept = matching.semi_join_assets(paid_sessions(landed, d1, d2).select("id"), landed.assets(d1, d2))
    return kept.select("page_id", "position", *schemas.ASSET_FIELDS)


def collect_matched_assets(spark: SparkSession, root: str, d1: DateLike = None, d2: DateLike = None) -> DataFrame:
    """Per paid session row, the sorted list of its matched asset records."""
    landed = Landed(spark, root)
    paid = paid_sessions(landed, d1, d2).select("_id", "id")
    per_code = matching.code_matches(paid.select("id"), landed.assets(d1, d2))
    return matching.attach_matches(paid, per_code).select("_id", "id", "uploaded_images", "n_assets")


def matched_asset_stats(spark: SparkSession, root: str, d1: DateLike = None, d2: DateLike = None) -> DataFrame:
    """Per paid session row, total and mean bytes and pixels of its matched assets."""
    landed = Landed(spark, root)
    paid = paid_sessions(landed, d1, d2).select("_id", "id")
    per_code = matching.code_matches(paid.select("id"), landed.assets(d1, d2, fields=STAT_FIELDS), with_list=False)
    stats = matching.attach_matches(paid, per_code, with_list=False)
    return stats.select("_id", "total_bytes", "avg_bytes", "total_pixels", "avg_pixels")


def build_nested(landed: Landed, d1: DateLike = None, d2: DateLike = None) -> DataFrame:
    """The nested session table of days D1 to D2 from already opened landed tables."""
    return star.nested_session_table(paid_sessions(landed, d1, d2), landed.assets(d1, d2))


def nested_session_table(spark: SparkSession, root: str, d1: DateLike = None, d2: DateLike = None) -> DataFrame:
    """Paid session rows of days D1 to D2 with their substring-matched asset records and statistics."""
    return build_nested(Landed(spark, root), d1, d2)


def fact_sessions(spark: SparkSession, root: str, d1: DateLike = None, d2: DateLike = None) -> DataFrame:
    """The fact projection of the nested session table."""
    return star.fact_sessions(build_nested(Landed(spark, root), d1, d2))


def dim_sessions(spark: SparkSession, root: str, d1: DateLike = None, d2: DateLike = None) -> DataFrame:
    """The dimension projection of the nested session table, all four times parsed."""
    return star.dim_sessions(build_nested(Landed(spark, root), d1, d2))


def _nested_for_summaries(spark: SparkSession, root: str, d1: DateLike, d2: DateLike) -> DataFrame:
    # The summaries read no asset list, so matching skips building it.
    landed = Landed(spark, root)
    paid = paid_sessions(landed, d1, d2)
    flat = paid.select("_id", "id", *ops.progress_columns(), *ops.payment_columns(), F.col("options.copies").alias("copies"))
    per_code = matching.code_matches(paid.select("id"), landed.assets(d1, d2, fields=STAT_FIELDS), with_list=False)
    return matching.attach_matches(flat, per_code, with_list=False)


def sales_summary(spark: SparkSession, root: str, d1: DateLike = None, d2: DateLike = None) -> DataFrame:
    """Revenue, discounts and transactions per day of the nested session table."""
    return star.sales_summary(_nested_for_summaries(spark, root, d1, d2))


def behavior_summary(spark: SparkSession, root: str, d1: DateLike = None, d2: DateLike = None) -> DataFrame:
    """Duration and copies per day of the nested session table."""
    return star.behavior_summary(_nested_for_summaries(spark, root, d1, d2))


def operations_summary(spark: SparkSession, root: str, d1: DateLike = None, d2: DateLike = None) -> DataFrame:
    """Bytes and pixels per day of the nested session table."""
    return star.operations_summary(_nested_for_summaries(spark, root, d1, d2))


def combined_summary(spark: SparkSession, root: str, d1: DateLike = None, d2: DateLike = None) -> DataFrame:
    """Sales, behaviour and operations summaries merged by date, from one group-by."""
    return star.combined_summary(_nested_for_summaries(spark, root, d1, d2))


def history_days(as_of: DateLike, days: int = 14) -> tuple[_dt.date, _dt.date]:
    """The ``days`` landing days before ``as_of``: as_of - days to as_of - 1."""
    end = as_of_date(as_of)
    return end - _dt.timedelta(days=days), end - _dt.timedelta(days=1)


def as_of_date(as_of: DateLike) -> _dt.date:
    """``as_of`` as a date; it is required."""
    d = as_date(as_of)
    if d is None:
        raise ValueError("as_of is required")
    return d


def star_schema_refresh(
    spark: SparkSession, root: str, as_of: DateLike = "2024-07-01", out: str | None = None
) -> DataFrame:
    """Build the nested table for the 14 days before ``as_of``, write fact and dimension
    tables, and return the combined daily summary of the same rows.

    The nested table is written once and read back by the three outputs, so
    the substring match runs a single time.
    """
    d1, d2 = history_days(as_of)
    out = out or work_dir(spark, "star_schema")
    build_nested(Landed(spark, root), d1, d2).write.mode("overwrite").parquet(f"{out}/nested_sessions")
    nested = spark.read.parquet(f"{out}/nested_sessions")
    star.fact_sessions(nested).write.mode("overwrite").parquet(f"{out}/fact_sessions")
    star.dim_sessions(nested).write.mode("overwrite").parquet(f"{out}/dim_sessions")
    return star.combined_summary(nested)


# -- reference SQL (DuckDB) stating what each job returns ---------------------------

_STRUCT = (
    "struct_pack(asset_id := asset_id, public_id := public_id, resource_type := resource_type, "
    "secure_url := secure_url, bytes := bytes, width := width, height := height, "
    "aspect_ratio := aspect_ratio, pixels := pixels, created_at := created_at)"
)

JOIN_ASSETS_CONTAINS_SQL = (
    "WITH " + sql.matches_ctes()
    + "\nSELECT _id, id, page_id, position, asset_id, public_id, bytes, pixels FROM pairs"
)

SEMI_JOIN_ASSETS_SQL = (
    "WITH " + sql.landed()
    + "\nSELECT page_id, position, " + sql.ASSET_FIELD_LIST
    + " FROM assets a WHERE EXISTS (SELECT 1 FROM paid p WHERE contains(a.public_id, p.id))"
)

# Per paid session row (numbered, so repeated identical rows stay apart): its matches.
_PER_ROW = (
    "WITH "
    + sql.landed()
    + """,
paid_n AS (SELECT *, row_number() OVER () AS rn FROM paid),
pairs AS (
  SELECT p.rn, p._id, p.id, a.page_id, a.position, a.asset_id, a.public_id, a.resource_type, a.secure_url,
         a.bytes, a.width, a.height, a.aspect_ratio, a.pixels, a.created_at
  FROM paid_n p LEFT JOIN assets a ON contains(a.public_id, p.id)),
per_row AS (
  SELECT rn, _id, id, count(page_id) AS n,
         coalesce(sum(bytes), 0)::DOUBLE AS tb, avg(bytes)::DOUBLE AS ab,
         coalesce(sum(pixels), 0)::DOUBLE AS tp, avg(pixels)::DOUBLE AS ap,
         list_sort(coalesce(list(@S) FILTER (WHERE page_id IS NOT NULL), []), 'ASC', 'NULLS FIRST') AS imgs
  FROM pairs GROUP BY rn, _id, id)""".replace("@S", _STRUCT)
)

MATCHED_ASSET_STATS_SQL = (
    _PER_ROW
    + """
SELECT _id, CASE WHEN n = 0 THEN 0 ELSE tb END::DOUBLE AS total_bytes,
       CASE WHEN n = 0 THEN 0 ELSE ab END::DOUBLE AS avg_bytes,
       CASE WHEN n = 0 THEN 0 ELSE tp END::DOUBLE AS total_pixels,
       CASE WHEN n = 0 THEN 0 ELSE ap END::DOUBLE AS avg_pixels
FROM per_row"""
)

COLLECT_MATCHED_ASSETS_SQL = _PER_ROW + "\nSELECT _id, id, imgs AS uploaded_images, n::INTEGER AS n_assets FROM per_row"

_NESTED_CTES = (
    _PER_ROW
    + ","
    + sql.flat("paid_n", missing_retry="NULL", carry="rn")
    + """,
nested AS (
  SELECT f._id AS id, f.id AS session_id, f.app_start_time, f.start_time, f.end_time, f.duration, f.lang, f.copies,
         f.filter_fn, f.transaction_amount, f.order_id, f.discount, f.expiry_time, f.use_retry, f.retry_attempts,
         r.imgs AS uploaded_images,
         CASE WHEN r.n = 0 THEN 0 ELSE r.tb END::DOUBLE AS total_bytes,
         CASE WHEN r.n = 0 THEN 0 ELSE r.ab END::DOUBLE AS avg_bytes,
         CASE WHEN r.n = 0 THEN 0 ELSE r.tp END::DOUBLE AS total_pixels,
         CASE WHEN r.n = 0 THEN 0 ELSE r.ap END::DOUBLE AS avg_pixels
  FROM flat f JOIN per_row r ON f.rn = r.rn)"""
)

NESTED_SESSION_TABLE_SQL = _NESTED_CTES + "\nSELECT * FROM nested"

FACT_SESSIONS_SQL = _NESTED_CTES + "\nSELECT " + ", ".join(star.FACT_COLUMNS) + " FROM nested"

DIM_SESSIONS_SQL = (
    _NESTED_CTES
    + "\nSELECT session_id, "
    + sql.parse_ts("app_start_time")
    + " AS app_start_time, start_time, end_time, use_retry, lang, filter_fn, order_id, "
    + sql.parse_ts("expiry_time")
    + " AS expiry_time, uploaded_images FROM nested"
)

SALES_SUMMARY_SQL = (
    _NESTED_CTES
    + """
SELECT CAST(start_time AS DATE) AS date, coalesce(sum(transaction_amount), 0)::BIGINT AS transaction_amount,
       coalesce(sum(discount), 0)::BIGINT AS total_discount, count(transaction_amount)::BIGINT AS total_transactions
FROM nested WHERE start_time IS NOT NULL GROUP BY 1"""
)

BEHAVIOR_SUMMARY_SQL = (
    _NESTED_CTES
    + """
SELECT CAST(start_time AS DATE) AS date, coalesce(sum(duration::DECIMAL(38,6))::DOUBLE, 0) AS total_duration,
       (sum(duration::DECIMAL(38,6))::DOUBLE / count(duration)) AS avg_duration,
       coalesce(sum(copies), 0)::BIGINT AS total_copies,
       avg(copies)::DOUBLE AS avg_copies
FROM nested WHERE start_time IS NOT NULL GROUP BY 1"""
)

OPERATIONS_SUMMARY_SQL = (
    _NESTED_CTES
    + """
SELECT CAST(start_time AS DATE) AS date, coalesce(sum(total_bytes), 0)::DOUBLE AS total_bytes,
       avg(avg_bytes)::DOUBLE AS avg_bytes, coalesce(sum(total_pixels), 0)::DOUBLE AS total_pixels,
       avg(avg_pixels)::DOUBLE AS avg_pixels
FROM nested WHERE start_time IS NOT NULL GROUP BY 1"""
)

COMBINED_SUMMARY_SQL = _NESTED_CTES + "\n" + sql.daily_summary_over("nested")

STAR_SCHEMA_REFRESH_SQL = (
    COMBINED_SUMMARY_SQL.replace(sql.landed(), sql.landed("2024-06-17", "2024-06-30"), 1)
)

"""JSON sinks and their readers: raw extract snapshots, JSON Lines and JSON array files.

All writers are distributed Spark writes; readers always apply a declared
schema. Timestamps are written as ISO-8601 text in UTC with microseconds, so
a written table reads back to the same instants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kioskpulse import schemas
from kioskpulse.sources.landed import DateLike, as_date

JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
    "timeZone": "UTC",
}


def write_json_lines(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """One JSON object per row; every column present, nulls written as ``null``."""
    writer = df.write.mode(mode).options(**JSON_OPTIONS).option("ignoreNullFields", False)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.json(path)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON Lines under a declared schema, failing on malformed records."""
    return spark.read.schema(schema).options(**JSON_OPTIONS).option("mode", "FAILFAST").json(path)


def write_raw_snapshot(
    spark: SparkSession,
    session_docs: DataFrame,
    asset_pages: DataFrame,
    path: str,
    d1: DateLike,
    d2: DateLike,
) -> None:
    """Store raw session and asset extracts as JSON, one folder per landing day.

    The day range of the snapshot is recorded beside the data in ``_range``
    (names starting with ``_`` are skipped by the data readers).
    """
    write_json_lines(session_docs, f"{path}/session_docs", partition_by=["dt"])
    write_json_lines(asset_pages, f"{path}/asset_pages", partition_by=["dt"])
    rng = spark.createDataFrame([(as_date(d1), as_date(d2))], "first_day date, last_day date")
    write_json_lines(rng.coalesce(1), f"{path}/_range")


def read_raw_snapshot(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read a snapshot back under the declared schemas: (session_docs, asset_pages, range)."""
    sessions = read_json_lines(spark, f"{path}/session_docs", schemas.SESSION_DOCS)
    pages = read_json_lines(spark, f"{path}/asset_pages", schemas.ASSET_PAGES)
    rng = read_json_lines(spark, f"{path}/_range", T.StructType.fromDDL("first_day date, last_day date"))
    return sessions, pages, rng


def write_json_array(df: DataFrame, path: str, order_by: str = "date", group_by: list[str] | None = None) -> None:
    """Write a day-grain table as one JSON array of records per group, in ``order_by`` order.

    Meant for small tables with one row per day: each group's records are
    gathered into a single text value (one file per group).
    """
    keys = group_by or []
    record = F.struct(*[F.col(c) for c in df.columns if c not in keys])
    ordered = F.transform(
        F.sort_array(F.collect_list(F.struct(F.col(order_by).alias("_k"), record.alias("_r")))), lambda x: x["_r"]
    )
    text = F.to_json(ordered, {"dateFormat": "yyyy-MM-dd", "timestampFormat": JSON_OPTIONS["timestampFormat"]})
    if keys:
        out = df.groupBy(*keys).agg(text.alias("value"))
        out.write.mode("overwrite").partitionBy(*keys).text(path)
    else:
        df.agg(text.alias("value")).coalesce(1).write.mode("overwrite").text(path)


def read_json_array(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON array files back: each array element becomes a row."""
    return spark.read.schema(schema).options(**JSON_OPTIONS).option("multiLine", True).option("mode", "FAILFAST").json(path)

"""The warehouse session table: a ``dt``-partitioned table of fixed schema.

Loads either append (re-running a day duplicates it, as a plain warehouse
append does), replace one day's partition (dynamic partition overwrite:
other days' files are not touched), or merge by document id (later fetched
copies replace earlier ones).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kioskpulse import schemas

MODES = ("append", "replace")


def load_day(df: DataFrame, path: str, day: _dt.date | None = None, mode: str = "append", fmt: str = "parquet") -> None:
    """Load session-table rows under layout column ``dt``.

    ``day`` tags every row with the loaded day; without it the rows must
    already carry ``dt`` (several days in one write). ``mode='replace'``
    overwrites the named day, also when it has no rows any more; without
    ``day``, the partitions present in the written rows.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    rows = df.withColumn("dt", F.lit(day)) if day is not None else df
    rows = rows.select(*schemas.WAREHOUSE_TABLE.fieldNames()).to(schemas.WAREHOUSE_TABLE)
    if mode == "replace" and day is not None:
        replace_day(rows, path, day, fmt)
        return
    writer = rows.write.format(fmt).partitionBy("dt")
    if mode == "append":
        writer.mode("append").save(path)
    else:
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").save(path)


def replace_day(rows: DataFrame, path: str, day: _dt.date, fmt: str = "parquet") -> None:
    """Overwrite one day's partition of a ``dt``-partitioned table; without rows it becomes empty."""
    rows.drop("dt").write.mode("overwrite").format(fmt).save(f"{path}/dt={day.isoformat()}")


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType | str, fmt: str = "parquet") -> DataFrame:
    """The rows at a path, or none if nothing has been written there yet."""
    try:
        return spark.read.format(fmt).schema(schema).load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The table's rows with the fixed schema; an absent table reads as empty."""
    return read_or_empty(spark, path, schemas.WAREHOUSE_TABLE, fmt)


# Keyed table: what a document says of its session, and the fetch time of the copy each row came from.
# Image measures change with later uploads, so they are attached when the table is read.
KEYED_TABLE_COLUMNS = [*(c for c in schemas.SESSION_COLUMNS if c not in schemas.MEASURES), "fetched_at"]


def merge_by_id(existing: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming`` rows into ``existing`` keyed by document id ``id``.

    An incoming row replaces the stored one when its copy was fetched later;
    new ids are inserted, ids absent from ``incoming`` stay, and identical
    repeated rows collapse to one. ``max_by`` aggregates partially per task,
    so a heavily re-extracted id is reduced before the shuffle.
    """
    both = incoming.select(*KEYED_TABLE_COLUMNS, F.lit(False).alias("stored"))
    if existing is not None:
        both = existing.select(*KEYED_TABLE_COLUMNS, F.lit(True).alias("stored")).unionByName(both)
    latest = both.groupBy("id").agg(F.max_by(F.struct(*KEYED_TABLE_COLUMNS), F.struct("fetched_at", "stored")).alias("_row"))
    return latest.select(*[F.col("_row")[c].alias(c) for c in KEYED_TABLE_COLUMNS])


class VersionedTable:
    """A table kept as numbered versions in one folder.

    A write makes a new version and then records it, so a write that stops midway leaves the table as it was.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path, self.record = spark, path, f"{path}_versions"

    def version(self) -> int:
        """The number of the latest recorded version, 0 before the first."""
        return read_or_empty(self.spark, self.record, "version int", "json").agg(F.max("version")).first()[0] or 0

    def read(self, schema: T.StructType | str | None = None) -> DataFrame | None:
        """The latest version; without one, None or an empty table of the given schema."""
        if number := self.version():
            return self.spark.read.parquet(f"{self.path}/version={number}")
        return None if schema is None else self.spark.createDataFrame([], schema)

    def write(self, rows: DataFrame) -> DataFrame:
        """Write and record the next version, and read it back."""
        number = self.version() + 1
        rows.write.mode("overwrite").parquet(f"{self.path}/version={number}")
        self.spark.createDataFrame([(number,)], "version int").coalesce(1).write.mode("append").json(self.record)
        return self.spark.read.parquet(f"{self.path}/version={number}")

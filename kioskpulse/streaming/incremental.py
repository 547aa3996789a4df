"""Incremental upkeep of the asset rollup, the session table and the daily summary
as extract runs land.

Session documents and asset-listing pages arrive as Parquet files in two
landing folders; extract_runs is a table re-read at every micro-batch, since
a run's rows count only once it has finished and then replace those of the
day's earlier runs. One Structured Streaming query reads both folders. Each
micro-batch (``foreachBatch``) puts what the outputs take from its rows (paid
results, and the image measures of good pages) in a bronze store laid out by
landing day and batch id (``dt=.../batch=...``), so a batch replayed after a
failure overwrites itself instead of doubling, and day filters prune folders.

The outputs are refreshed when all landed files are read, and on the way
there each time the number of batches has doubled. A day whose files come in
many batches is so recomputed a few times, not once a batch, and the work
grows with the rows, however many files hold them. A refresh:

1. finds the affected landing days: days with rows landed since the previous
   refresh, and days whose current run changed since;
2. recomputes per-(landing day, key) partial rollups of those days' current
   assets, stored by landing day and sorted by hash bucket of the key. The
   rollup of a key is the sum of its partials, so no other day is rewritten;
3. rewrites the session rows of the affected days, without image measures.
   Codes repeat by chance, and in a large table nearly every day shares one
   with the new images; so measures are attached when the table is read, and
   no session row is written again because of another day's images;
4. recomputes per-(landing day, start date) partial sums of the affected days,
   plus the days holding sessions whose key gained or lost assets, and re-adds
   the (small) partial table into the daily summary.

Every rewrite is a dynamic partition overwrite; a partition that becomes
empty keeps one tombstone row, so an overwrite always replaces its old rows.
The streaming checkpoint records which files each batch consumed, so a
restart resumes after the last committed batch and yields the same tables.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kioskpulse import schemas
from kioskpulse.functions import session_key, utc_date
from kioskpulse.operators import sessions as ops
from kioskpulse.operators.metrics import DURATION_DECIMAL
from kioskpulse.sources.landed import Landed, good_page
from kioskpulse.sources.warehouse import read_or_empty

BUCKETS = 64

# One row a day with a current run, and one without a day, so that the numbers are kept when no run has finished.
STATE = "dt date, run_id bigint, refresh bigint, batch bigint"

ROLLUP_PARTIAL = T.StructType(
    [
        T.StructField("session_id", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("bytes_sum", T.LongType()),
        T.StructField("bytes_n", T.LongType()),
        T.StructField("pixels_sum", T.LongType()),
        T.StructField("pixels_n", T.LongType()),
        T.StructField("live", T.BooleanType()),
        T.StructField("bucket", T.IntegerType()),
        T.StructField("dt", T.DateType()),
    ]
)

# Session rows as stored: without the measures of their images.
DOCUMENT_FIELDS = [f for f in schemas.SESSION_TABLE.fields if f.name not in schemas.MEASURES]
SILVER = T.StructType([*DOCUMENT_FIELDS, T.StructField("live", T.BooleanType()),
                       T.StructField("bucket", T.IntegerType()), T.StructField("dt", T.DateType())])

SUMMARY_PARTIAL = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("amount_sum", T.LongType()),
        T.StructField("amount_n", T.LongType()),
        T.StructField("discount_sum", T.LongType()),
        T.StructField("duration_sum", T.DecimalType(38, 6)),
        T.StructField("duration_n", T.LongType()),
        T.StructField("copies_sum", T.LongType()),
        T.StructField("copies_n", T.LongType()),
        T.StructField("bytes_sum", T.DoubleType()),
        T.StructField("avg_bytes_sum", T.DoubleType()),
        T.StructField("avg_bytes_n", T.LongType()),
        T.StructField("pixels_sum", T.DoubleType()),
        T.StructField("avg_pixels_sum", T.DoubleType()),
        T.StructField("avg_pixels_n", T.LongType()),
        T.StructField("live", T.BooleanType()),
        T.StructField("dt", T.DateType()),
    ]
)


def bucket_of(key: Column) -> Column:
    """The hash bucket (0 to BUCKETS - 1) of a key."""
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")


@dataclass
class Layout:
    """Where the job reads landed files and keeps its state and outputs."""

    landing_sessions: str
    landing_pages: str
    runs: str
    out: str

    @property
    def bronze_sessions(self) -> str:
        return f"{self.out}/bronze/session_docs"

    @property
    def bronze_pages(self) -> str:
        return f"{self.out}/bronze/asset_pages"

    @property
    def checkpoint(self) -> str:
        return f"{self.out}/_checkpoint"

    def table(self, name: str) -> str:
        return f"{self.out}/{name}"


@dataclass
class State:
    """The current run of each day, the number of refreshes and the last batch they cover."""

    runs: dict[_dt.date, int]
    refresh: int
    batch: int


def _overwrite(df: DataFrame, path: str, *partitions: str) -> None:
    # Link signatures are random hex digits, which zstd halves and the default codec leaves as they are.
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
    writer.partitionBy(*partitions).parquet(path)


def _days(df: DataFrame) -> set[_dt.date]:
    """Distinct landing days of a DataFrame (one small value a day)."""
    return {r[0] for r in df.select("dt").distinct().collect() if r[0] is not None}


class IncrementalJob:
    """Keeps the rollup, session table and daily summary current as files land."""

    def __init__(self, spark: SparkSession, layout: Layout, max_files_per_trigger: int = 16):
        self.spark = spark
        self.layout = layout
        self.max_files = max_files_per_trigger

    # -- the stream ---------------------------------------------------------------

    def _stream(self) -> DataFrame:
        read = self.spark.readStream.option("maxFilesPerTrigger", self.max_files)
        docs = read.schema(schemas.SESSION_DOCS).parquet(self.layout.landing_sessions)
        pages = read.schema(schemas.ASSET_PAGES).parquet(self.layout.landing_pages)
        return docs.select(F.lit("doc").alias("kind"), F.struct(*docs.columns).alias("doc")).unionByName(
            pages.select(F.lit("page").alias("kind"), F.struct(*pages.columns).alias("page")),
            allowMissingColumns=True,
        )

    def run(self) -> None:
        """Process every file landed so far, then stop (restartable from the checkpoint)."""
        query = (
            self._stream()
            .writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", self.layout.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
        self.refresh()

    # -- one micro-batch ----------------------------------------------------------------

    def landed(self) -> Landed:
        paths = {
            "session_docs": self.layout.bronze_sessions,
            "asset_pages": self.layout.bronze_pages,
            "extract_runs": self.layout.runs,
        }
        return Landed(self.spark, self.layout.out, paths=paths)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        docs = ops.filter_paid_results(batch.where(F.col("kind") == "doc").select("doc.*"))
        pages = batch.where(F.col("kind") == "page").select("page.*").where(good_page())
        # Of an image, the rollup needs the session key (which is its own key) and the sizes.
        image = F.transform("resources", lambda r: F.struct(session_key(r["public_id"]).alias("public_id"), r["bytes"].alias("bytes"), r["pixels"].alias("pixels")))
        pages = pages.select("page_id", "run_id", "dt", "status", image.alias("resources"))
        for rows, path in [(docs, self.layout.bronze_sessions), (pages, self.layout.bronze_pages)]:
            _overwrite(rows.withColumn("batch", F.lit(batch_id)), path, "dt", "batch")
        if batch_id + 1 >= 2 * (self.state().batch + 1):
            self.refresh()

    def state(self) -> State:
        """What the last complete refresh left: before the first one, no runs and no batch."""
        rows = read_or_empty(self.spark, self.layout.table("state/current_runs"), STATE).collect()
        batches = [r["batch"] for r in rows if r["batch"] is not None]
        return State({r["dt"]: r["run_id"] for r in rows if r["dt"] is not None},
                     max((r["refresh"] for r in rows), default=0), max(batches, default=-1))

    def landed_since(self, batch: int) -> dict[_dt.date, int]:
        """Landing days with bronze rows of later batches than ``batch``, each with its last batch (read from folder names)."""
        found: dict[_dt.date, int] = {}
        for path in (self.layout.bronze_sessions, self.layout.bronze_pages):
            later = read_or_empty(self.spark, path, "dt date, batch bigint").where((F.col("batch") > batch) & F.col("dt").isNotNull())
            for r in later.groupBy("dt").agg(F.max("batch").alias("batch")).collect():
                found[r["dt"]] = max(r["batch"], found.get(r["dt"], -1))
        return found

    def refresh(self) -> None:
        """Bring all outputs in line with the bronze rows landed since the last refresh and with changed current runs.

        The state table is written last and counts the refreshes that ended. An
        interrupted refresh leaves its touched keys under the same number, where
        the next one finds them.
        """
        spark, landed, state = self.spark, self.landed(), self.state()
        current = {r["dt"]: r["run_id"] for r in landed.current_runs().collect()}
        previous, number, new = state.runs, state.refresh, self.landed_since(state.batch)
        days = set(new) | {d for d in set(current) | set(previous) if current.get(d) != previous.get(d)}
        if not days:
            return
        touched_keys = self.update_rollup(landed, days, number)
        self.update_sessions(landed, days)
        self.update_summary(days | self.days_with_keys(touched_keys))
        batch = max(new.values(), default=state.batch)
        rows = [(None, None, number + 1, batch), *((d, r, number + 1, batch) for d, r in sorted(current.items()))]
        spark.createDataFrame(rows, STATE).coalesce(1).write.mode("overwrite").parquet(self.layout.table("state/current_runs"))

    # -- rollup -----------------------------------------------------------------------

    def update_rollup(self, landed: Landed, days: set[_dt.date], refresh: int) -> DataFrame:
        """Rewrite the partial rollups of ``days``, and of no other day.

        Returns the keys whose statistics may have changed.
        """
        spark = self.spark
        partial_path = self.layout.table("rollup_partials")
        old = read_or_empty(spark, partial_path, ROLLUP_PARTIAL).where(F.col("dt").isin(sorted(days)) & F.col("live"))
        first, last = min(days), max(days)
        assets = landed.assets(first, last, fields=ops.ROLLUP_FIELDS).where(F.col("dt").isin(sorted(days)))
        keyed = assets.select("dt", session_key("public_id").alias("session_id"), "bytes", "pixels").where(
            F.col("session_id").isNotNull()
        )
        fresh = keyed.groupBy("dt", "session_id").agg(
            F.count(F.lit(1)).alias("n"),
            F.coalesce(F.sum("bytes"), F.lit(0).cast("bigint")).alias("bytes_sum"),
            F.count("bytes").alias("bytes_n"),
            F.coalesce(F.sum("pixels"), F.lit(0).cast("bigint")).alias("pixels_sum"),
            F.count("pixels").alias("pixels_n"),
        ).select(
            "session_id", "n", "bytes_sum", "bytes_n", "pixels_sum", "pixels_n",
            F.lit(True).alias("live"), bucket_of(F.col("session_id")).alias("bucket"), "dt",
        )
        # A partial that is the same as before comes twice; its key leaves the summary of other days as it is.
        partial = [c for c in ROLLUP_PARTIAL.fieldNames() if c != "live"]
        both = old.select(*partial).unionByName(fresh.select(*partial)).groupBy(*partial).count()
        touched = both.where("count = 1").select("session_id", "bucket")
        # The touched keys come partly from partials about to be overwritten: write them down first,
        # beside those of an interrupted attempt.
        touched_path = self.layout.table(f"state/touched_keys/refresh={refresh}")
        touched.write.mode("append").parquet(touched_path)
        touched = spark.read.schema("session_id string, bucket int").parquet(touched_path)
        tombstones = spark.createDataFrame([(None, 0, 0, 0, 0, 0, False, 0, d) for d in sorted(days)], ROLLUP_PARTIAL)
        # One folder per landing day, a large day split over several tasks; sorted so a bucket filter skips row groups.
        rows = fresh.unionByName(tombstones).hint("rebalance", "dt").sortWithinPartitions("dt", "bucket", "session_id")
        _overwrite(rows, partial_path, "dt")
        return touched

    def rollup(self) -> DataFrame:
        """The rollup of every key: its partials added up."""
        parts = read_or_empty(self.spark, self.layout.table("rollup_partials"), ROLLUP_PARTIAL).where(F.col("live"))
        return parts.groupBy("session_id").agg(
            F.sum("n").alias("total_images"),
            F.sum("bytes_sum").alias("total_bytes"),
            F.try_divide(F.sum("bytes_sum").cast("double"), F.sum("bytes_n")).alias("avg_bytes"),
            F.sum("pixels_sum").alias("total_pixels"),
            F.try_divide(F.sum("pixels_sum").cast("double"), F.sum("pixels_n")).alias("avg_pixels"),
        )

    # -- sessions ---------------------------------------------------------------------

    def days_with_keys(self, keys: DataFrame) -> set[_dt.date]:
        """Landing days of stored session rows whose key is among ``keys``."""
        buckets = sorted(r[0] for r in keys.select("bucket").distinct().collect())
        silver = read_or_empty(self.spark, self.layout.table("session_table"), SILVER)
        # Session rows are stored sorted by key bucket, so this filter skips row groups.
        candidates = silver.where(F.col("live") & F.col("bucket").isin(buckets)).select("session_id", "dt")
        return _days(candidates.join(keys.select("session_id"), "session_id", "left_semi"))

    def update_sessions(self, landed: Landed, days: set[_dt.date]) -> None:
        """Rewrite the session rows of ``days``, without the measures of their images."""
        first, last = min(days), max(days)
        paid = ops.filter_paid_results(landed.sessions(first, last)).where(F.col("dt").isin(sorted(days)))
        live = ops.shape_documents(paid, carry=["dt"]).select(
            *(f.name for f in DOCUMENT_FIELDS), F.lit(True).alias("live"), bucket_of(F.col("session_id")).alias("bucket"), "dt"
        )
        tombstones = self.spark.createDataFrame([(None,) * len(DOCUMENT_FIELDS) + (False, 0, d) for d in sorted(days)], SILVER)
        # Each bronze file holds one day, so the rows are written where they are read.
        out = live.unionByName(tombstones).sortWithinPartitions("dt", "bucket")
        _overwrite(out, self.layout.table("session_table"), "dt")

    def session_table(self) -> DataFrame:
        """The stored session rows with the measures of their images."""
        silver = read_or_empty(self.spark, self.layout.table("session_table"), SILVER).where(F.col("live"))
        return ops.attach_measures(silver, self.rollup())

    # -- summary ----------------------------------------------------------------------

    def update_summary(self, days: set[_dt.date]) -> None:
        """Rewrite the per-(landing day, start date) partial sums of ``days``."""
        spark = self.spark
        silver = read_or_empty(spark, self.layout.table("session_table"), SILVER)
        rows = silver.where(F.col("dt").isin(sorted(days)) & F.col("live") & F.col("start_time").isNotNull())
        measured = ops.attach_measures(rows, self.rollup(), carry=["dt"])
        partial = measured.groupBy("dt", utc_date("start_time").alias("date")).agg(
            F.coalesce(F.sum("transaction_amount"), F.lit(0).cast("bigint")).alias("amount_sum"),
            F.count("transaction_amount").alias("amount_n"),
            F.coalesce(F.sum("discount"), F.lit(0).cast("bigint")).alias("discount_sum"),
            F.coalesce(F.sum(F.col("duration").cast(DURATION_DECIMAL)), F.lit(0).cast(DURATION_DECIMAL)).alias(
                "duration_sum"
            ),
            F.count("duration").alias("duration_n"),
            F.coalesce(F.sum("copies"), F.lit(0).cast("bigint")).alias("copies_sum"),
            F.count("copies").alias("copies_n"),
            F.coalesce(F.sum("total_bytes"), F.lit(0.0)).alias("bytes_sum"),
            F.coalesce(F.sum("avg_bytes"), F.lit(0.0)).alias("avg_bytes_sum"),
            F.count("avg_bytes").alias("avg_bytes_n"),
            F.coalesce(F.sum("total_pixels"), F.lit(0.0)).alias("pixels_sum"),
            F.coalesce(F.sum("avg_pixels"), F.lit(0.0)).alias("avg_pixels_sum"),
            F.count("avg_pixels").alias("avg_pixels_n"),
        ).withColumn("live", F.lit(True))
        tomb = [tuple([None] * (len(SUMMARY_PARTIAL.fields) - 2)) + (False, d) for d in sorted(days)]
        out = partial.select(*SUMMARY_PARTIAL.fieldNames()).unionByName(spark.createDataFrame(tomb, SUMMARY_PARTIAL))
        _overwrite(out, self.layout.table("summary_partials"), "dt")

    def daily_summary(self) -> DataFrame:
        """The daily summary: the partial sums of every landing day added per start date."""
        parts = read_or_empty(self.spark, self.layout.table("summary_partials"), SUMMARY_PARTIAL).where(F.col("live"))

        def mean(total: str, n: str) -> Column:
            return F.when(F.sum(n) > 0, F.sum(total) / F.sum(n))

        return parts.groupBy("date").agg(
            F.sum("amount_sum").alias("transaction_amount"),
            F.sum("discount_sum").alias("total_discount"),
            F.sum("amount_n").alias("total_transactions"),
            F.sum("duration_sum").cast("double").alias("total_duration"),
            F.when(F.sum("duration_n") > 0, F.sum("duration_sum").cast("double") / F.sum("duration_n")).alias(
                "avg_duration"
            ),
            F.sum("copies_sum").alias("total_copies"),
            mean("copies_sum", "copies_n").alias("avg_copies"),
            F.sum("bytes_sum").alias("total_bytes"),
            mean("avg_bytes_sum", "avg_bytes_n").alias("avg_bytes"),
            F.sum("pixels_sum").alias("total_pixels"),
            mean("avg_pixels_sum", "avg_pixels_n").alias("avg_pixels"),
        ).select(*schemas.DAILY_SUMMARY.fieldNames())

"""A running check of hourly sales as session documents land.

Documents arrive as Parquet files in a landing folder; extract_runs is a table that is
read again with every batch, since a run's rows count only once it has finished and
then replace those of the day's earlier runs. The job keeps three things beside the
stream's checkpoint:

* the sold documents of every run, reduced to their id and hour and laid out by landing
  day and batch, so a batch that is replayed overwrites itself;
* the sales of every hour. Only hours that occur in changed landing days are counted again;
* the verdict on every hour, judged anew when its own or an earlier week's sales changed.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kioskpulse import schemas
from kioskpulse.functions import parse_timestamp, utc_hour
from kioskpulse.operators.sessions import filter_paid_results
from kioskpulse.operators.usage import sales_anomalies
from kioskpulse.sources.landed import Landed
from kioskpulse.sources.warehouse import VersionedTable, read_or_empty

SOLD = "_id string, run_id bigint, hour timestamp, dt date, batch bigint"


@dataclass
class SalesMonitor:
    """Keeps the hourly sales and their anomalies current; ``runs`` is the path of the extract_runs table."""

    spark: SparkSession
    landing: str
    runs: str
    out: str
    max_files_per_trigger: int = 16

    def __post_init__(self) -> None:
        self.sales = VersionedTable(self.spark, f"{self.out}/hourly_sales")
        self.verdicts = VersionedTable(self.spark, f"{self.out}/hourly_anomalies")
        self.counted = VersionedTable(self.spark, f"{self.out}/counted_runs")

    def run(self) -> DataFrame:
        """Take in every file landed so far, then stop; a later call goes on from the checkpoint. Returns the verdicts."""
        stream = self.spark.readStream.option("maxFilesPerTrigger", self.max_files_per_trigger).schema(schemas.SESSION_DOCS).parquet(self.landing)
        query = (
            stream.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", f"{self.out}/_checkpoint")
            .trigger(availableNow=True).start())
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
        self.refresh(set())  # a run may have finished since its files were read
        return self.verdicts.read("hour timestamp, sales bigint, earlier_weeks int, expected double, anomaly boolean")

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Store the batch's sold documents and bring the hours that they touch up to date."""
        path = f"{self.out}/sold"
        hour = utc_hour(parse_timestamp(F.col("progress")["startTime"])).alias("hour")
        sold = filter_paid_results(batch).select("_id", "run_id", hour, "dt", F.lit(batch_id).alias("batch")).where("hour is not null")
        sold.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("dt", "batch").parquet(path)
        stored = read_or_empty(self.spark, path, SOLD).where(F.col("batch") == batch_id)
        self.refresh({r["dt"] for r in stored.select("dt").distinct().collect()})

    def refresh(self, new_days: set[_dt.date]) -> None:
        """Count and judge again what changed: hours of ``new_days``, and of days whose current run is another one now.

        The runs that were counted are recorded last, so an interrupted refresh is done again.
        """
        landed = Landed(self.spark, self.out, paths={"extract_runs": self.runs})
        current = landed.current_runs()
        now = {r["dt"]: r["run_id"] for r in current.collect()}  # one row per landing day
        before = {r["dt"]: r["run_id"] for r in self.counted.read("dt date, run_id bigint").collect()}
        days = new_days | {d for d in now.keys() | before.keys() if now.get(d) != before.get(d)}
        if not days:
            return
        sold = read_or_empty(self.spark, f"{self.out}/sold", SOLD)
        touched = sold.where(F.col("dt").isin(sorted(days))).select("hour").distinct()
        span = touched.agg(F.min("hour").alias("first"), F.max("hour").alias("last")).first()
        counting = sold.where(F.col("hour").between(span["first"], span["last"])).join(current, ["dt", "run_id"], "left_semi")
        fresh = counting.join(touched, "hour", "left_semi").select("hour", "_id").distinct().groupBy("hour").agg(F.count("*").alias("sales"))
        kept = self.sales.read("hour timestamp, sales bigint").join(touched, "hour", "left_anti")
        sales = self.sales.write(kept.unionByName(fresh))
        self.verdicts.write(sales_anomalies(sales, landed.calendar("hour")))
        self.counted.write(current.select("dt", "run_id"))

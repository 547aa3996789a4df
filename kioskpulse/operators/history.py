"""What changed from one extract run to the next: stored rows, document states, reported figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kioskpulse import schemas
from kioskpulse.functions import parse_timestamp, utc_date
from kioskpulse.operators.sessions import filter_paid_results

STATE = ["id", "page", "progress", "options", "payment", "result"]
COPIES = "copies array<struct<fetched_at:timestamp,run_id:bigint>>"
_FIELDS = {f.name: f.dataType.simpleString() for f in schemas.SESSION_DOCS.fields}
HISTORY = ", ".join(["_id string", "version int", "valid_from timestamp", "valid_to timestamp", "runs bigint",
                     *(f"`{c}` {_FIELDS[c]}" for c in STATE)])


def merge_log(stored: DataFrame, copies: DataFrame, runs: DataFrame) -> DataFrame:
    """What merging ``runs`` one after the other into a stored table inserts, updates and ignores.

    ``stored`` holds (id, fetched_at, amount) before the first merge, ``copies`` (run_id,
    id, fetched_at, amount) of the rows the runs bring, ``runs`` (run_id, place) in the order of merging.
    A row replaces a stored one that was fetched earlier. All merges are worked out
    in one pass: what is stored before a run is the latest copy of the runs before it.
    """
    order = F.struct("fetched_at", "amount")
    brought = copies.join(runs, "run_id").groupBy("place", "id").agg(F.max(order).alias("copy"))
    events = stored.select(F.lit(0).alias("place"), "id", order.alias("copy")).unionByName(brought)
    # Of copies fetched at the same moment, the one merged first stays.
    ranked = F.struct(F.col("copy.fetched_at").alias("fetched_at"), (-F.col("place")).alias("back"), F.col("copy.amount").alias("amount"))
    earlier = Window.partitionBy("id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    seen = events.withColumn("before", F.max(ranked).over(earlier)).where("place > 0")
    new = F.col("before").isNull()
    later = ~new & (F.col("before.fetched_at") < F.col("copy.fetched_at"))
    amount, replaced = (F.coalesce(c, F.lit(0)) for c in ("copy.amount", "before.amount"))
    per_run = seen.groupBy("place").agg(
        F.count("*").alias("incoming"), F.count_if(new).alias("inserted"), F.count_if(later).alias("updated"),
        F.count_if(~new & ~later).alias("ignored"), F.sum(F.when(new, amount).when(later, amount - replaced).otherwise(0)).alias("revenue"))
    start = stored.agg(F.count("*").alias("rows"), F.coalesce(F.sum("amount"), F.lit(0)).alias("sum"))
    so_far = Window.orderBy("place")  # one row per run
    counts = ("incoming", "inserted", "updated", "ignored")
    every = runs.join(per_run, "place", "left").select("run_id", "place", *(F.coalesce(c, F.lit(0)).alias(c) for c in (*counts, "revenue")))
    return every.crossJoin(F.broadcast(start)).select(
        "run_id", *counts, (F.col("rows") + F.sum("inserted").over(so_far)).alias("table_rows"),
        (F.col("sum") + F.sum("revenue").over(so_far)).alias("table_revenue"))


def document_versions(copies: DataFrame) -> DataFrame:
    """The states each document went through: one row per run of equal neighbouring copies.

    ``copies`` holds session documents; repeated rows count once. Copies are ordered by
    fetch time, then run. Values are compared as stored, maps without regard to their
    order. Column ``copies`` lists the copies of each version, so later ones can be
    put in their place by :func:`with_new_copies`.
    """
    comparable = F.struct("id", "page", F.array_sort(F.map_entries("progress")).alias("progress"), "options", "payment", "result")
    once = copies.groupBy("_id", "fetched_at", "run_id").agg(F.min_by(F.struct(*STATE), comparable).alias("state"))
    rows = once.select("_id", "fetched_at", "run_id", "state.*").withColumn("compared", comparable)
    along = Window.partitionBy("_id").orderBy("fetched_at", "run_id")  # at most one row per run
    changed = ~F.lag("compared").over(along).eqNullSafe(F.col("compared")) | (F.row_number().over(along) == 1)
    numbered = rows.withColumn("changed", changed).withColumn("version", F.sum(F.col("changed").cast("int")).over(along).cast("int"))
    copy = F.struct("fetched_at", "run_id")
    versions = numbered.groupBy("_id", "version").agg(
        F.min("fetched_at").alias("valid_from"), F.min_by(F.struct(*STATE), copy).alias("state"), F.array_sort(F.collect_list(copy)).alias("copies"))
    following = F.lead("valid_from").over(Window.partitionBy("_id").orderBy("version"))
    return versions.select("_id", "version", "valid_from", following.alias("valid_to"), F.size("copies").cast("long").alias("runs"), "state.*", "copies")


def with_new_copies(stored: DataFrame, copies: DataFrame) -> DataFrame:
    """A stored history brought up to date with further copies; documents without one stay as they are."""
    columns = ["_id", "fetched_at", "run_id", *STATE]
    touched = copies.select("_id").distinct()
    known = stored.join(touched, "_id", "left_semi").select("_id", *STATE, F.inline("copies"))
    renewed = document_versions(known.select(*columns).unionByName(copies.select(*columns)))
    return stored.join(touched, "_id", "left_anti").unionByName(renewed)


def summary_restatements(sessions: DataFrame, runs: DataFrame) -> DataFrame:
    """How each date's reported revenue and transactions changed as extract runs finished.

    Every run's rows are added up per date once. A run that becomes its day's current one
    then adds its own figures and takes back those of the run it replaces.
    """
    finished = runs.where(F.col("finished_at").isNotNull()).select("run_id", "run_day", "started_at", "finished_at")
    so_far = Window.partitionBy("run_day").orderBy("finished_at", "run_id").rowsBetween(Window.unboundedPreceding, -1)
    latest = F.max(F.struct("started_at", "run_id")).over(so_far)
    taken = finished.withColumn("replaced", latest).where(F.col("replaced").isNull() | (F.col("started_at") > F.col("replaced.started_at")))
    parts = taken.select("run_id", "run_day", "finished_at", F.explode(F.array(
        F.struct(F.col("run_id").alias("source"), F.lit(1).alias("sign")),
        F.struct(F.col("replaced.run_id").alias("source"), F.lit(-1).alias("sign")))).alias("part")).select("run_id", "run_day", "finished_at", "part.*")
    date = utc_date(parse_timestamp(F.col("progress")["startTime"]))
    per_run = (
        filter_paid_results(sessions).select(F.col("run_id").alias("source"), F.col("dt").alias("run_day"), date.alias("date"), "payment.amount")
        .where("date is not null").groupBy("source", "run_day", "date")
        .agg(F.coalesce(F.sum("amount"), F.lit(0)).alias("revenue"), F.count("amount").alias("transactions")))
    figures = ("revenue", "transactions")
    changes = parts.join(per_run, ["source", "run_day"]).groupBy("date", "run_id", "finished_at").agg(
        *(F.sum(F.col(c) * F.col("sign")).alias(f"{c}_change") for c in figures)).where("revenue_change <> 0 or transactions_change <> 0")
    known = Window.partitionBy("date").orderBy("finished_at", "run_id")  # at most one row per run
    return changes.select(
        "date", "run_id", F.col("finished_at").alias("known_at"), *(F.sum(f"{c}_change").over(known).alias(c) for c in figures),
        *(f"{c}_change" for c in figures))

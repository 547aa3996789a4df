"""Which session made a media file, and who owns the files on the media host.

Session codes repeat, so a code names several sessions over time. A file belongs to
the latest of them that had started when it was made.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kioskpulse.functions import duration_seconds, parse_timestamp
from kioskpulse.operators.matching import asset_candidates, code_form

SLOT_MICROS = 600_000_000  # ten minutes


def _slot(at: str) -> Column:
    return F.floor(F.unix_micros(at) / F.lit(SLOT_MICROS))


def latest_before(starts: DataFrame, moments: DataFrame) -> DataFrame:
    """For each (code, at) of ``moments``, the latest of ``starts`` (code, at, value) with the same code, not later than it.

    Both inputs hold a (code, at) once. A code's rows are divided into slots of time,
    and only a slot's last start is handed on to the later ones, so a code that is used
    all the time is worked on in many tasks. Moments without a start are left out.
    """
    hit = F.struct("at", "value")
    events = starts.select("code", "at", F.lit(0).alias("kind"), hit.alias("hit")).unionByName(
        moments.select("code", "at", F.lit(1).alias("kind"), F.lit(None).cast(starts.select(hit.alias("h")).schema["h"].dataType).alias("hit")))
    events = events.withColumn("slot", _slot("at"))
    inside = Window.partitionBy("code", "slot").orderBy("at", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy("code").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    found = events.withColumn("found", F.last("hit", ignorenulls=True).over(inside)).where("kind = 1")
    handed_on = events.groupBy("code", "slot").agg(F.max("hit").alias("hit")).select(
        "code", "slot", F.last("hit", ignorenulls=True).over(earlier).alias("before"))
    joined = found.join(handed_on, ["code", "slot"]).select("code", "at", F.coalesce("found", "before").alias("hit"))
    return joined.where(F.col("hit").isNotNull()).select("code", "at", F.col("hit.at").alias("start"), F.col("hit.value").alias("value"))


def attribute_assets(sessions: DataFrame, assets: DataFrame) -> DataFrame:
    """Every asset record with the session that made it: document_id, session_code and delay_seconds.

    Candidates are the sessions whose code occurs anywhere in the public id and that
    started not later than the file was created; the latest start wins, then the
    smallest document id. Records without a candidate keep nulls, so the result has
    one row per record.
    """
    started = sessions.select(F.col("id").alias("code"), parse_timestamp(F.col("progress")["startTime"]).alias("at"), "_id")
    starts = started.where(F.col("code").isNotNull() & F.col("at").isNotNull()).groupBy("code", "at").agg(F.min("_id").alias("value"))
    records = assets.select("page_id", "position", "asset_id", "public_id", parse_timestamp("created_at").alias("created"))
    made = records.where(F.col("created").isNotNull()).select("page_id", "position", "public_id", F.col("created").alias("at"))
    named = asset_candidates(made, code_form(sessions)).select("page_id", "position", "code", "at")
    named = named.join(starts.select("code").distinct(), "code", "left_semi")
    owners = latest_before(starts, named.select("code", "at").distinct())
    # The latest start is the least number of microseconds counted backwards.
    best = F.min(F.struct((-F.unix_micros("start")).alias("back"), F.col("value").alias("_id"), "code", "start")).alias("best")
    per_record = named.join(owners, ["code", "at"]).groupBy("page_id", "position").agg(best)
    return records.join(per_record, ["page_id", "position"], "left").select(
        "page_id", "position", "asset_id", F.col("best._id").alias("document_id"), F.col("best.code").alias("session_code"),
        duration_seconds("best.start", "created").alias("delay_seconds"))


def first_listings(assets: DataFrame) -> DataFrame:
    """One row per file (asset_id): its earliest listing, with the day, public id and bytes stated there."""
    order = F.struct("fetched_at", "page_id", "position")
    first = assets.where(F.col("asset_id").isNotNull()).groupBy("asset_id").agg(
        F.min_by(F.struct("dt", "public_id", "bytes"), order).alias("listing"))
    return first.select("asset_id", "listing.*")


def file_owners(files: DataFrame, sessions: DataFrame) -> DataFrame:
    """Files with ``owner``: ``paid`` if a paid session's code occurs in the public id, ``unpaid`` if only others do, else ``none``."""
    paid = F.coalesce(F.col("payment.paid"), F.lit(False))
    codes = sessions.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("code")).agg(F.bool_or(paid).alias("paid"))
    named = asset_candidates(files.select("asset_id", "public_id"), code_form(sessions))
    owned = named.select("asset_id", "code").join(codes, "code").groupBy("asset_id").agg(F.bool_or("paid").alias("paid"))
    owner = F.when(F.col("paid"), "paid").when(~F.col("paid"), "unpaid").otherwise("none")
    return files.join(owned, "asset_id", "left").withColumn("owner", owner).drop("paid")


def storage_growth(files: DataFrame, days: DataFrame) -> DataFrame:
    """Files and bytes added and stored per day and owner; days and owners without files included."""
    added = files.groupBy(F.col("dt").alias("day"), "owner").agg(
        F.count("*").alias("files_added"), F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes_added"))
    grid = days.select("day", F.explode(F.array(*map(F.lit, ("paid", "unpaid", "none")))).alias("owner"))
    so_far = Window.partitionBy("owner").orderBy("day")  # one row per day
    columns = ("files_added", "bytes_added")
    filled = grid.join(added, ["day", "owner"], "left").select(
        "day", "owner", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in columns))
    return filled.select("*", F.sum("files_added").over(so_far).alias("files_stored"), F.sum("bytes_added").over(so_far).alias("bytes_stored"))

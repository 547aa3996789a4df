"""What customers paid for: payments against reported revenue, and against photos delivered.

Everything is grouped by document first, so repeated copies are folded on each task
before anything is shuffled by day or code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kioskpulse.functions import parse_timestamp, session_key
from kioskpulse.operators.quality import latest_copies
from kioskpulse.operators.sessions import filter_paid_results

ERROR_KEYS = ("errorCode", "errorMsg", "printError")


def _start() -> Column:
    return parse_timestamp(F.col("progress")["startTime"]).alias("start_time")


def _is_paid() -> Column:
    return F.coalesce(F.col("payment.paid"), F.lit(False))


def _completed() -> Column:
    return F.coalesce(F.col("page") == "Result", F.lit(False))


def revenue_reconciliation(sessions: DataFrame, days: DataFrame) -> DataFrame:
    """Per landing day, the revenue its load reports and the payments customers made.

    ``reported`` adds the amounts of completed, paid rows, each copy of a document again;
    ``repeated`` is the part of further copies and ``undated`` the part without a valid
    start, which daily summaries leave out. ``collected`` adds every paid document once,
    ``not_completed`` the part of those that did not reach the result screen. Each day of
    ``days`` (column ``dt``) gets a row.
    """
    rows = sessions.where(_is_paid()).select(
        "dt", "_id", F.coalesce("payment.amount", F.lit(0)).alias("amount"), _completed().alias("completed"), _start())
    amount, completed = F.col("amount"), F.col("completed")
    documents = rows.groupBy("dt", "_id").agg(
        F.sum(F.when(completed, amount)).alias("reported"),
        F.max(F.when(completed, amount)).alias("once"),
        F.sum(F.when(completed & F.col("start_time").isNull(), amount)).alias("undated"),
        F.max(F.when(~completed, amount)).alias("unfinished"))
    # A document seen on both screens in one load counts as completed.
    not_completed = F.when(F.col("once").isNull(), F.col("unfinished"))
    parts = {
        "reported": F.sum("reported"),
        "repeated": F.sum(F.col("reported") - F.col("once")),
        "undated": F.sum("undated"),
        "not_completed": F.sum(not_completed),
        "collected": F.sum(F.coalesce("once", "unfinished")),
    }
    per_day = documents.groupBy("dt").agg(*(total.alias(name) for name, total in parts.items()))
    return days.select("dt").join(per_day, "dt", "left").select("dt", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in parts))


def photos_per_code(assets: DataFrame) -> DataFrame:
    """Distinct photos (``photos``) per session code; copies are removed before codes are gathered."""
    images = assets.where((F.col("resource_type") == "image") & F.col("asset_id").isNotNull())
    return images.select(session_key("public_id").alias("id"), "asset_id").distinct().groupBy("id").agg(F.count("*").alias("photos"))


def delivery_gaps(sessions: DataFrame, assets: DataFrame) -> DataFrame:
    """Completed, paid documents whose customers were given more photo links than there are photos under their code."""
    links = F.size(F.array_distinct(F.filter("result.uploadedImageUrls", lambda url: url.isNotNull()))).cast("long")
    paid = latest_copies(filter_paid_results(sessions).select("_id", "id", "fetched_at", "progress", "payment", "result"))
    given = paid.select("_id", "id", F.col("payment.orderId").alias("order_id"), _start(), links.alias("links")).where("links > 0")
    counted = given.join(photos_per_code(assets), "id", "left").withColumn("photos", F.coalesce("photos", F.lit(0)).cast("long"))
    return counted.where("links > photos").select(
        "_id", F.col("id").alias("session_id"), "order_id", "start_time", "links", "photos", (F.col("links") - F.col("photos")).alias("missing"))


def refund_candidates(documents: DataFrame, assets: DataFrame) -> DataFrame:
    """Paid documents that did not finish, reported an error or left no photo, with the reasons that apply.

    ``documents`` holds one row per document, its latest copy.
    """
    pictured = assets.where(F.col("resource_type") == "image").select(session_key("public_id").alias("id")).where("id is not null").distinct()
    paid = documents.where(_is_paid()).join(pictured.withColumn("pictured", F.lit(True)), "id", "left")
    failed = F.lit(False)
    for key in ERROR_KEYS:
        failed = failed | F.col("progress")[key].isNotNull()
    applies = {"not_completed": ~_completed(), "error": F.coalesce(failed, F.lit(False)), "no_photos": F.col("pictured").isNull()}
    reasons = F.array_compact(F.array(*(F.when(holds, name) for name, holds in applies.items())))
    return paid.select(
        "_id", F.col("id").alias("session_id"), F.col("payment.orderId").alias("order_id"), _start(), F.col("payment.amount").alias("amount"),
        reasons.alias("reasons")).where(F.size("reasons") > 0)

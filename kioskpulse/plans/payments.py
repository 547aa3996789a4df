"""Checks of the money customers paid, over a folder of landed extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kioskpulse.operators import payments
from kioskpulse.plans import quality
from kioskpulse.plans import sql_parts as sql
from kioskpulse.sources.landed import DateLike, Landed

PHOTO_FIELDS = ["asset_id", "public_id", "resource_type"]


def revenue_reconciliation(spark: SparkSession, root: str, d1: DateLike = None, d2: DateLike = None) -> DataFrame:
    """Reported revenue of each landing day against the payments customers made."""
    landed = Landed(spark, root)
    return payments.revenue_reconciliation(landed.sessions(d1, d2), landed.current_runs(d1, d2))


def delivery_gaps(spark: SparkSession, root: str, d1: DateLike = None, d2: DateLike = None) -> DataFrame:
    """Paid sessions whose customers were given more photo links than there are photos."""
    landed = Landed(spark, root)
    return payments.delivery_gaps(landed.sessions(d1, d2), landed.assets(d1, d2, fields=PHOTO_FIELDS))


def refund_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Payments taken for sessions that did not finish, failed or left no photo."""
    return payments.refund_candidates(quality.latest_session_docs(spark, root), Landed(spark, root).assets(fields=PHOTO_FIELDS))


# -- reference SQL (DuckDB) stating what each job returns ---------------------------

REVENUE_RECONCILIATION_SQL = (
    "WITH "
    + sql.landed()
    + f""",
p AS (
  SELECT *, coalesce(payment.amount, 0) AS amount, {sql.parse_ts("progress['startTime']")} AS st,
         row_number() OVER (PARTITION BY dt, _id ORDER BY coalesce(page = 'Result', false) DESC) AS copy
  FROM sess WHERE payment.paid)
SELECT c.dt, coalesce(sum(amount) FILTER (page = 'Result'), 0)::BIGINT AS reported,
       coalesce(sum(amount) FILTER (page = 'Result' AND copy > 1), 0)::BIGINT AS repeated,
       coalesce(sum(amount) FILTER (page = 'Result' AND st IS NULL), 0)::BIGINT AS undated,
       coalesce(sum(amount) FILTER (coalesce(page <> 'Result', true) AND copy = 1), 0)::BIGINT AS not_completed,
       coalesce(sum(amount) FILTER (copy = 1), 0)::BIGINT AS collected
FROM cur c LEFT JOIN p USING (dt) GROUP BY c.dt"""
)

DELIVERY_GAPS_SQL = (
    "WITH "
    + sql.landed()
    + f""",
latest AS (
  SELECT *, row_number() OVER (PARTITION BY _id ORDER BY fetched_at DESC) AS place FROM paid),
counted AS (
  SELECT _id, id AS session_id, payment.orderId AS order_id, {sql.parse_ts("progress['startTime']")} AS start_time,
         len(list_distinct(coalesce(result.uploadedImageUrls, []::VARCHAR[])))::BIGINT AS links,
         (SELECT count(DISTINCT asset_id) FROM assets a
          WHERE a.resource_type = 'image' AND substring(a.public_id, 1, 6) = latest.id)::BIGINT AS photos
  FROM latest WHERE place = 1)
SELECT *, links - photos AS missing FROM counted WHERE links > photos"""
)

REFUND_CANDIDATES_SQL = (
    "WITH "
    + sql.landed()
    + f""",
latest AS ({quality.LATEST_SESSION_DOCS_SQL}),
r AS (
  SELECT _id, id AS session_id, payment.orderId AS order_id, {sql.parse_ts("progress['startTime']")} AS start_time,
         payment.amount AS amount,
         list_filter([CASE WHEN page IS NULL OR page <> 'Result' THEN 'not_completed' END,
           CASE WHEN coalesce(progress['errorCode'], progress['errorMsg'], progress['printError']) IS NOT NULL THEN 'error' END,
           CASE WHEN NOT EXISTS (SELECT 1 FROM assets a WHERE a.resource_type = 'image' AND substring(a.public_id, 1, 6) = l.id)
             THEN 'no_photos' END], lambda x: x IS NOT NULL) AS reasons
  FROM latest l WHERE payment.paid)
SELECT * FROM r WHERE len(reasons) > 0"""
)

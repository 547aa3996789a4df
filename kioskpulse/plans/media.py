"""Who made and who owns the files on the media host, over a folder of landed extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kioskpulse.operators import ownership
from kioskpulse.plans import sql_parts as sql
from kioskpulse.sources.landed import DateLike, Landed


def asset_attribution(spark: SparkSession, root: str, d1: DateLike = None, d2: DateLike = None) -> DataFrame:
    """Every asset record of days D1 to D2 with the session that made it, although session codes repeat."""
    landed = Landed(spark, root)
    return ownership.attribute_assets(landed.sessions(d1, d2), landed.assets(d1, d2, fields=["asset_id", "public_id", "created_at"]))


def storage_growth(spark: SparkSession, root: str) -> DataFrame:
    """Files and bytes on the media host per day, split by whether a paying customer owns them."""
    landed = Landed(spark, root)
    assets = landed.assets(fields=["asset_id", "public_id", "bytes"], page_columns=("fetched_at",))
    files = ownership.file_owners(ownership.first_listings(assets), landed.sessions())
    return ownership.storage_growth(files, landed.calendar())


# -- reference SQL (DuckDB) stating what each job returns ---------------------------

ASSET_ATTRIBUTION_SQL = (
    "WITH "
    + sql.landed()
    + f""",
s AS (SELECT _id, id, {sql.parse_ts("progress['startTime']")} AS start_time FROM sess),
a AS (SELECT page_id, position, asset_id, public_id, {sql.parse_ts('created_at')} AS created FROM assets),
m AS (
  SELECT a.page_id, a.position, s._id, s.id, {sql.duration('s.start_time', 'a.created')} AS delay,
         row_number() OVER (PARTITION BY a.page_id, a.position ORDER BY s.start_time DESC, s._id) AS place
  FROM a JOIN s ON contains(a.public_id, s.id) AND s.start_time <= a.created)
SELECT a.page_id, a.position, a.asset_id, m._id AS document_id, m.id AS session_code, m.delay AS delay_seconds
FROM a LEFT JOIN m ON a.page_id = m.page_id AND a.position = m.position AND m.place = 1"""
)

STORAGE_GROWTH_SQL = (
    "WITH "
    + sql.landed()
    + """,
listed AS (
  SELECT a.*, row_number() OVER (PARTITION BY asset_id ORDER BY p.fetched_at, a.page_id, a.position) AS place
  FROM assets a JOIN asset_pages p USING (page_id) WHERE asset_id IS NOT NULL),
files AS (
  SELECT l.dt, l.bytes,
         CASE WHEN EXISTS (SELECT 1 FROM sess s WHERE contains(l.public_id, s.id) AND s.payment.paid) THEN 'paid'
              WHEN EXISTS (SELECT 1 FROM sess s WHERE contains(l.public_id, s.id)) THEN 'unpaid' ELSE 'none' END AS owner
  FROM listed l WHERE place = 1),
days AS (SELECT unnest(generate_series(min(run_day), max(run_day), INTERVAL 1 DAY))::DATE AS day FROM extract_runs),
grid AS (SELECT day, owner FROM days, (VALUES ('paid'), ('unpaid'), ('none')) o(owner)),
added AS (
  SELECT g.day, g.owner, count(f.dt) AS n, coalesce(sum(f.bytes), 0) AS b
  FROM grid g LEFT JOIN files f ON f.dt = g.day AND f.owner = g.owner GROUP BY ALL)
SELECT day, owner, n::BIGINT AS files_added, b::BIGINT AS bytes_added, (sum(n) OVER w)::BIGINT AS files_stored,
       (sum(b) OVER w)::BIGINT AS bytes_stored
FROM added WINDOW w AS (PARTITION BY owner ORDER BY day)"""
)

"""Logs of what extract runs changed, over a folder of landed extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kioskpulse.context import work_dir
from kioskpulse.operators import history
from kioskpulse.operators import sessions as ops
from kioskpulse.plans import sql_parts as sql
from kioskpulse.sources.landed import Landed
from kioskpulse.sources.warehouse import VersionedTable, merge_by_id, read_or_empty

MERGE_LOG = "run_id bigint, incoming bigint, inserted bigint, updated bigint, ignored bigint, table_rows bigint, table_revenue bigint"


def session_merge_log(spark: SparkSession, root: str, out: str | None = None, runs: list[int] | None = None) -> DataFrame:
    """Merge extract runs in the order they started into the session table kept in ``out``; log what each merge changed.

    Without ``runs``, the finished runs that the log does not name yet are merged, so a
    later call continues from the stored table; ``runs`` names runs to merge (again).
    Returns the whole log, a row for each merge. The entries of a call are written
    before its version of the table is recorded, and count from then on.
    """
    out = out or work_dir(spark, "merge_log")
    landed = Landed(spark, root)
    table = VersionedTable(spark, f"{out}/session_table")
    version = table.version()
    logged = read_or_empty(spark, f"{out}/merge_log", f"{MERGE_LOG}, version int").where(F.col("version") <= version)
    wanted = landed.finished_runs()
    wanted = wanted.where(F.col("run_id").isin(runs)) if runs is not None else wanted.join(logged, "run_id", "left_anti")
    order = wanted.select("run_id", F.row_number().over(Window.orderBy("started_at", "run_id")).alias("place"))
    if not order.isEmpty():
        paid = ops.filter_paid_results(landed.session_docs()).join(order.select("run_id"), "run_id", "left_semi")
        incoming = ops.shape_documents(paid, carry=["fetched_at", "run_id"])
        stored = table.read()
        held = [F.col("id"), F.col("fetched_at"), F.col("transaction_amount").alias("amount")]
        before = stored.select(*held) if stored is not None else spark.createDataFrame([], "id string, fetched_at timestamp, amount bigint")
        entries = history.merge_log(before, incoming.select("run_id", *held), order)
        entries.write.mode("overwrite").parquet(f"{out}/merge_log/version={version + 1}")
        table.write(merge_by_id(stored, incoming))
    written = spark.read.schema(f"{MERGE_LOG}, version int").parquet(f"{out}/merge_log")
    return written.where(F.col("version") <= version + 1).drop("version")


def session_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every state a session document has had across finished runs, with the period in which it was current.

    The history is kept in ``out``; a later call adds the runs that it does not hold yet.
    """
    out = out or work_dir(spark, "session_history")
    landed = Landed(spark, root)
    table = VersionedTable(spark, f"{out}/session_history")
    stored = table.read(f"{history.HISTORY}, {history.COPIES}")
    held = stored.select(F.explode("copies.run_id").alias("run_id")).distinct()
    new = landed.finished_runs().select("run_id").join(held, "run_id", "left_anti")
    copies = landed.session_docs().join(new, "run_id", "left_semi")
    return table.write(history.with_new_copies(stored, copies)).drop("copies")


def summary_restatements(spark: SparkSession, root: str) -> DataFrame:
    """How each date's reported revenue and transactions changed as late documents and repeated extracts came in."""
    landed = Landed(spark, root)
    return history.summary_restatements(landed.session_docs(), landed.extract_runs())


# -- reference SQL (DuckDB) stating what each job returns ---------------------------

SESSION_MERGE_LOG_SQL = """
WITH runs AS (SELECT run_id, row_number() OVER (ORDER BY started_at, run_id) AS place FROM extract_runs WHERE finished_at IS NOT NULL),
brought AS (
  SELECT place, _id, max(fetched_at) AS fetched_at, arg_max(coalesce(payment.amount, 0), fetched_at) AS amount
  FROM session_docs JOIN runs USING (run_id) WHERE page = 'Result' AND payment.paid GROUP BY ALL),
merged AS (
  SELECT *, max(fetched_at) OVER w AS before, arg_max(amount, fetched_at) OVER w AS held
  FROM brought WINDOW w AS (PARTITION BY _id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
counted AS (
  SELECT run_id, r.place, count(_id) AS incoming, count(_id) FILTER (before IS NULL) AS inserted,
         count(_id) FILTER (before < fetched_at) AS updated, count(_id) FILTER (before >= fetched_at) AS ignored,
         coalesce(sum(CASE WHEN before IS NULL THEN amount WHEN before < fetched_at THEN amount - held ELSE 0 END), 0) AS revenue
  FROM runs r LEFT JOIN merged USING (place) GROUP BY ALL)
SELECT run_id, incoming, inserted, updated, ignored, (sum(inserted) OVER (ORDER BY place))::BIGINT AS table_rows,
       (sum(revenue) OVER (ORDER BY place))::BIGINT AS table_revenue
FROM counted"""

_STATE = (
    "id, page, CASE WHEN progress IS NOT NULL THEN list_sort(map_entries(progress)) END AS entries, options, payment, result")

SESSION_HISTORY_SQL = f"""
WITH copies AS (
  SELECT _id, fetched_at, run_id, any_value(progress) AS progress, {_STATE}
  FROM session_docs WHERE run_id IN (SELECT run_id FROM extract_runs WHERE finished_at IS NOT NULL)
  GROUP BY _id, fetched_at, run_id, id, page, entries, options, payment, result),
marked AS (
  SELECT *, row_number() OVER w = 1 OR lag({{s: row(id, page, entries, options, payment, result)}}) OVER w
            IS DISTINCT FROM {{s: row(id, page, entries, options, payment, result)}} AS changed
  FROM copies WINDOW w AS (PARTITION BY _id ORDER BY fetched_at, run_id)),
numbered AS (SELECT *, (sum(changed::INTEGER) OVER (PARTITION BY _id ORDER BY fetched_at, run_id))::INTEGER AS version FROM marked),
starts AS (
  SELECT _id, version, fetched_at AS valid_from, lead(fetched_at) OVER (PARTITION BY _id ORDER BY version) AS valid_to,
         id, page, progress, options, payment, result FROM numbered WHERE changed)
SELECT _id, version, valid_from, valid_to, (SELECT count(*) FROM numbered n WHERE n._id = s._id AND n.version = s.version)::BIGINT AS runs,
       id, page, progress, options, payment, result
FROM starts s"""

SUMMARY_RESTATEMENTS_SQL = f"""
WITH finished AS (SELECT *, row_number() OVER (ORDER BY finished_at, run_id) AS place FROM extract_runs WHERE finished_at IS NOT NULL),
known AS (
  SELECT k.place, k.run_id AS known_run, k.finished_at AS known_at, r.run_day, arg_max(r.run_id, r.started_at) AS run_id
  FROM finished k JOIN finished r ON r.place <= k.place GROUP BY ALL),
per_run AS (
  SELECT run_id, dt AS run_day, CAST({sql.parse_ts("progress['startTime']")} AS DATE) AS date, coalesce(sum(payment.amount), 0) AS revenue,
         count(payment.amount) AS transactions
  FROM session_docs WHERE page = 'Result' AND payment.paid GROUP BY ALL),
dates AS (SELECT DISTINCT date FROM per_run WHERE date IS NOT NULL),
figures AS (
  SELECT d.date, f.place, f.run_id, f.finished_at AS known_at, coalesce(x.revenue, 0) AS revenue, coalesce(x.transactions, 0) AS transactions
  FROM dates d CROSS JOIN finished f LEFT JOIN (
    SELECT date, place, sum(revenue) AS revenue, sum(transactions) AS transactions
    FROM known JOIN per_run USING (run_id, run_day) GROUP BY ALL) x ON x.date = d.date AND x.place = f.place),
changes AS (
  SELECT *, revenue - coalesce(lag(revenue) OVER w, 0) AS revenue_change, transactions - coalesce(lag(transactions) OVER w, 0) AS transactions_change
  FROM figures WINDOW w AS (PARTITION BY date ORDER BY place))
SELECT date, run_id, known_at, revenue::BIGINT AS revenue, transactions::BIGINT AS transactions, revenue_change::BIGINT AS revenue_change,
       transactions_change::BIGINT AS transactions_change
FROM changes WHERE revenue_change <> 0 OR transactions_change <> 0"""

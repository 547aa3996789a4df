"""The daily job and the loads built on it.

The daily job builds the session table of one landed day from that day's
current extract run, appends it to the warehouse table under ``dt``, records
the day's bad asset pages, and writes the day's summary (JSON Lines) and
report. The backfill runs it over a range of days and can be stopped and
restarted any number of times without losing or doubling a day.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, as_completed
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kioskpulse import schemas
from kioskpulse.context import cut_lineage, work_dir
from kioskpulse.operators import metrics, quality, reports
from kioskpulse.operators import sessions as ops
from kioskpulse.plans import sql_parts as sql
from kioskpulse.plans.sessions import build_session_table
from kioskpulse.sources import snapshots, warehouse
from kioskpulse.sources.landed import DateLike, Landed, as_date, day_range


QUARANTINE_SCHEMA = "page_id bigint, run_id bigint, status int, reason string, message string, dt date"


@dataclass
class DailyOutputs:
    """What one run of the daily job produced, and the folder holding it."""
    sessions: DataFrame
    summary: DataFrame
    report: DataFrame
    quarantine: DataFrame
    folder: str


def _required(d: DateLike, name: str) -> _dt.date:
    value = as_date(d)
    if value is None:
        raise ValueError(f"{name} is required")
    return value


def run_daily(
    spark: SparkSession,
    root: str,
    day: DateLike,
    out: str | None = None,
    mode: str = "append",
    fmt: str = "parquet",
    landed: Landed | None = None,
) -> DailyOutputs:
    """Run the daily job for ``day`` (passed in, never read from the clock).

    ``landed`` stands in for the tables under ``root``, such as a copy divided by day.
    """
    d = _required(day, "day")
    out = out or work_dir(spark, "daily")
    landed = landed or Landed(spark, root)
    bad_pages = quality.asset_page_quarantine(landed.current_pages(d, d))
    warehouse.replace_day(bad_pages, f"{out}/asset_page_quarantine", d)
    # The day's rows feed three outputs; materialise them once in the shared checkpoint folder.
    rows = cut_lineage(build_session_table(landed, d, d, "skip"))
    warehouse.load_day(rows, f"{out}/session_table", d, mode, fmt)
    summary = metrics.daily_summary(rows)
    snapshots.write_json_lines(summary, f"{out}/daily_summary/dt={d.isoformat()}")
    report = reports.daily_report(summary)
    report.write.mode("overwrite").parquet(f"{out}/daily_report/dt={d.isoformat()}")
    quarantine = (
        spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{out}/asset_page_quarantine").where(F.col("dt") == F.lit(d))
    )
    return DailyOutputs(rows, summary, report, quarantine, out)


def daily_session_etl(spark: SparkSession, root: str, day: DateLike = "2024-06-12", out: str | None = None) -> DataFrame:
    """The daily job's session rows for ``day``."""
    return run_daily(spark, root, day, out).sessions


def daily_report(spark: SparkSession, root: str, day: DateLike = "2024-06-12") -> DataFrame:
    """The daily summary of ``day`` as display-ready text rows."""
    d = _required(day, "day")
    return reports.daily_report(metrics.daily_summary(build_session_table(Landed(spark, root), d, d, "skip")))


def jsonl_roundtrip(spark: SparkSession, root: str, day: DateLike = "2024-06-12", out: str | None = None) -> DataFrame:
    """Write a day's session table and summary as JSON Lines; read the session table back."""
    d = _required(day, "day")
    out = out or work_dir(spark, "jsonl")
    rows = cut_lineage(build_session_table(Landed(spark, root), d, d, "skip"))
    snapshots.write_json_lines(rows, f"{out}/session_table")
    snapshots.write_json_lines(metrics.daily_summary(rows), f"{out}/daily_summary")
    return snapshots.read_json_lines(spark, f"{out}/session_table", schemas.SESSION_TABLE)


def raw_snapshot_roundtrip(
    spark: SparkSession, root: str, d1: DateLike = "2024-06-10", d2: DateLike = "2024-06-16", out: str | None = None
) -> DataFrame:
    """Store the raw extracts of days D1 to D2 (every run) as JSON per day and read the sessions back."""
    out = out or work_dir(spark, "raw_snapshot")
    landed = Landed(spark, root)
    pages = landed.asset_pages().where(day_range("dt", d1, d2))
    snapshots.write_raw_snapshot(spark, landed.scan_sessions(d1, d2), pages, out, d1, d2)
    sessions, _, _ = snapshots.read_raw_snapshot(spark, out)
    return sessions.select(*schemas.SESSION_DOCS.fieldNames())


def _load_sequence(
    spark: SparkSession, root: str, loads: list[tuple[DateLike, str]], out: str | None, fmt: str
) -> DataFrame:
    out = out or work_dir(spark, "warehouse")
    landed = Landed(spark, root)
    table = f"{out}/session_table"
    for day, mode in loads:
        d = _required(day, "day")
        warehouse.load_day(build_session_table(landed, d, d, "skip"), table, d, mode, fmt)
    return warehouse.read_table(spark, table, fmt)


def session_table_append(
    spark: SparkSession, root: str, x: DateLike = "2024-06-12", y: DateLike = "2024-06-13",
    out: str | None = None, fmt: str = "parquet",
) -> DataFrame:
    """Load X, Y, then X again in append mode: X's rows end up twice."""
    return _load_sequence(spark, root, [(x, "append"), (y, "append"), (x, "append")], out, fmt)


def session_table_replace_day(
    spark: SparkSession, root: str, x: DateLike = "2024-06-12", y: DateLike = "2024-06-13",
    out: str | None = None, fmt: str = "parquet",
) -> DataFrame:
    """Load X and Y, then reload X in replace mode: only X's partition is rewritten."""
    return _load_sequence(spark, root, [(x, "append"), (y, "append"), (x, "replace")], out, fmt)


def session_table_upsert(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge the rows of every finished run into the table kept in ``out``, keyed by document id.

    The copy fetched last wins, so re-extracts update rows instead of
    duplicating them, and runs that stopped early are never merged. Documents
    stored by earlier loads stay. Every row gets the measures of all current
    images, also of those uploaded after its document was stored.
    """
    landed = Landed(spark, root)
    table = warehouse.VersionedTable(spark, f"{out or work_dir(spark, 'upsert')}/session_table")
    docs = landed.session_docs().join(landed.finished_runs().select("run_id"), "run_id", "left_semi")
    incoming = ops.shape_documents(ops.filter_paid_results(docs), carry=["fetched_at"])
    stored = table.write(warehouse.merge_by_id(table.read(), incoming))
    return ops.attach_measures(stored, ops.asset_rollup(landed.assets(fields=ops.ROLLUP_FIELDS)))


# -- backfill ------------------------------------------------------------------


def completed_days(spark: SparkSession, progress: str) -> set[_dt.date]:
    """Days recorded as loaded in the progress ledger (one small row per day)."""
    return {r["dt"] for r in warehouse.read_or_empty(spark, progress, "dt date", "json").distinct().collect()}


def run_backfill(
    spark: SparkSession,
    root: str,
    out: str,
    d1: DateLike = None,
    d2: DateLike = None,
    days_at_once: int = 4,
    on_day_done: Callable[[_dt.date], None] | None = None,
    fmt: str = "parquet",
    again: bool = False,
) -> DataFrame:
    """Run the daily job for every day from D1 to D2 into ``out`` exactly once, resuming after a stop.

    Days start in order, a few at a time; each is recorded in a progress ledger
    as soon as all its outputs are written. When a day fails, the others that
    were running end and are recorded first. A restart skips recorded days and
    replaces whatever an interrupted day had written; ``again`` runs and
    replaces recorded days, too. The landed rows of the days to run are first
    divided by day, so that no day's job reads those of the others.
    """
    first, last = as_date(d1), as_date(d2)
    if first is None or last is None:
        lo, hi = Landed(spark, root).landed_days()
        first, last = first or lo, last or hi
    progress = f"{out}/_progress"
    done = set() if again else completed_days(spark, progress)
    todo = [d for i in range((last - first).days + 1) if (d := first + _dt.timedelta(days=i)) not in done]
    one_day = Landed(spark, root).split_by_day(todo, work_dir(spark, "landed_days")) if len(todo) > 1 else lambda d: None
    with ThreadPoolExecutor(days_at_once) as pool:
        for start in range(0, len(todo), days_at_once):
            running = {pool.submit(run_daily, spark, root, d, out, "replace", fmt, one_day(d)): d for d in todo[start : start + days_at_once]}
            failed = None
            for ended in as_completed(running):
                if ended.exception() is not None:
                    failed = failed or ended.exception()
                    continue
                d = running[ended]
                spark.createDataFrame([(d,)], "dt date").coalesce(1).write.mode("append").json(progress)
                if on_day_done is not None:
                    on_day_done(d)
            if failed is not None:
                raise failed
    return warehouse.read_table(spark, f"{out}/session_table", fmt)


def daily_backfill_restart(
    spark: SparkSession, root: str, d1: DateLike = None, d2: DateLike = None, out: str | None = None
) -> DataFrame:
    """Backfill the daily load over D1 to D2 (default: every landed day)."""
    return run_backfill(spark, root, out or work_dir(spark, "backfill"), d1, d2)


def daily_summary_backfill(
    spark: SparkSession, root: str, d1: DateLike = None, d2: DateLike = None, out: str | None = None, again: bool = False
) -> DataFrame:
    """Run the daily job for every day from D1 to D2 and return the stored summaries, each with its landing day ``dt``.

    Late documents can give one landing day several dates, and one date rows of
    several landing days; each stays as its own day's job wrote it.
    """
    out = out or work_dir(spark, "backfill")
    run_backfill(spark, root, out, d1, d2, again=again)
    days = day_range("dt", d1, d2)
    stored = snapshots.read_json_lines(spark, f"{out}/daily_summary", T.StructType([*schemas.DAILY_SUMMARY.fields, T.StructField("dt", T.DateType())]))
    return stored.where(days).select("dt", *schemas.DAILY_SUMMARY.fieldNames())


# -- reference SQL (DuckDB) stating what each job returns ---------------------------


def _day_table(day: str) -> str:
    return f"(SELECT *, DATE '{day}' AS dt FROM ({sql.session_table_sql(day, day)}))"


DAILY_SESSION_ETL_SQL = sql.session_table_sql("2024-06-12", "2024-06-12")

JSONL_ROUNDTRIP_SQL = DAILY_SESSION_ETL_SQL

DAILY_REPORT_SQL = (
    "WITH "
    + sql.session_table_ctes("2024-06-12", "2024-06-12")
    + ",\nd AS ("
    + sql.daily_summary_over("st")
    + ")\nSELECT strftime(min(date) OVER (), '%Y-%m-%d') AS report_date, strftime(date, '%Y-%m-%d') AS date, "
    + ", ".join(
        f"coalesce(CAST({f.name} AS VARCHAR), '') AS {f.name}"
        if f.dataType.simpleString() == "bigint"
        else f"CASE WHEN {f.name} IS NULL THEN '' ELSE format('{{:.2f}}', {f.name}) END AS {f.name}"
        for f in schemas.DAILY_SUMMARY.fields[1:]
    )
    + " FROM d"
)

RAW_SNAPSHOT_ROUNDTRIP_SQL = "SELECT * FROM session_docs WHERE dt BETWEEN DATE '2024-06-10' AND DATE '2024-06-16'"

SESSION_TABLE_APPEND_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM {_day_table(d)}" for d in ["2024-06-12", "2024-06-13", "2024-06-12"]
)

SESSION_TABLE_REPLACE_DAY_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM {_day_table(d)}" for d in ["2024-06-12", "2024-06-13"]
)

_PER_DAY_CTES = (
    sql.landed()
    + ","
    + sql.flat()
    + ","
    + sql.rollup(group="dt")
    + f""",
st AS (SELECT {sql.SESSION_COLUMNS_SQL}, f.dt FROM flat f LEFT JOIN rollup r ON f.id = r.session_id AND f.dt = r.dt)"""
)

DAILY_BACKFILL_RESTART_SQL = "WITH " + _PER_DAY_CTES + "\nSELECT * FROM st"

DAILY_SUMMARY_BACKFILL_SQL = (
    "WITH " + _PER_DAY_CTES + "\n" + sql.SUMMARY_SELECT.replace("SELECT ", "SELECT dt, ", 1) + "\n  FROM st WHERE start_time IS NOT NULL GROUP BY dt, date"
)

SESSION_TABLE_UPSERT_SQL = (
    "WITH "
    + sql.landed()
    + """,
fin AS (SELECT s.* FROM session_docs s WHERE run_id IN (SELECT run_id FROM extract_runs WHERE finished_at IS NOT NULL)),
paid_all AS (SELECT * FROM fin WHERE page = 'Result' AND coalesce(payment.paid, false)),"""
    + sql.flat("paid_all")
    + ","
    + sql.rollup()
    + f""",
st AS (SELECT {sql.SESSION_COLUMNS_SQL}, f.fetched_at FROM flat f LEFT JOIN rollup r ON f.id = r.session_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS rk FROM st)
SELECT * EXCLUDE (rk, fetched_at) FROM ranked WHERE rk = 1"""
)

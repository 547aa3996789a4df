"""Readers for the landed extracts: session documents, asset pages and runs.

Each extract run lands the documents and media listing of one day. The
readers apply the declared schemas, restrict by the landing day ``dt`` with
predicates on the bare column (so Parquet row groups, or ``dt=`` folders when
the data is laid out that way, are skipped), and keep only the rows of each
day's *current* run: the latest-started run of that day that finished.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kioskpulse import schemas
from kioskpulse.sources.warehouse import read_or_empty

DateLike = _dt.date | str | None

def as_date(d: DateLike) -> _dt.date | None:
    """A date from a date, ISO text or None."""
    if d is None or isinstance(d, _dt.date):
        return d
    return _dt.date.fromisoformat(d)


def day_range(col: Column | str, d1: DateLike = None, d2: DateLike = None) -> Column:
    """Both ends included; a missing end leaves that side open."""
    c = F.col(col) if isinstance(col, str) else col
    cond = F.lit(True)
    if as_date(d1) is not None:
        cond = cond & (c >= F.lit(as_date(d1)))
    if as_date(d2) is not None:
        cond = cond & (c <= F.lit(as_date(d2)))
    return cond


def good_page(probe_field: str | None = None) -> Column:
    """A page whose listing can be used: status 200, no error, valid JSON, records present.

    ``probe_field`` tests the listing for null through one of its record
    fields (an array of that field is null exactly when the listing is), so
    the scan need not read the other leaves of the listing.
    """
    listing = F.col("resources") if probe_field is None else F.col(f"resources.{probe_field}")
    return (F.col("status") == 200) & F.col("error").isNull() & F.col("raw_body").isNull() & listing.isNotNull()


@dataclass
class Landed:
    """The three landed tables under one folder (``<name>.parquet`` each).

    Each table may be a single Parquet file or a folder of files, optionally
    laid out in ``dt=`` sub-folders; the declared schema is applied either way.
    """

    spark: SparkSession
    root: str
    paths: dict[str, str] | None = None
    may_lack: tuple[str, ...] = ()  # tables that are empty where their folder is missing

    def _read(self, name: str, schema) -> DataFrame:
        """Read one table; ``paths`` may point a table at any folder of Parquet files."""
        path = (self.paths or {}).get(name) or f"{self.root.rstrip('/')}/{name}.parquet"
        # Folder layouts may add partition columns of their own; keep the declared ones.
        rows = read_or_empty(self.spark, path, schema) if name in self.may_lack else self.spark.read.schema(schema).parquet(path)
        return rows.select(*schema.fieldNames())

    def session_docs(self) -> DataFrame:
        return self._read("session_docs", schemas.SESSION_DOCS)

    def asset_pages(self) -> DataFrame:
        return self._read("asset_pages", schemas.ASSET_PAGES)

    def extract_runs(self) -> DataFrame:
        return self._read("extract_runs", schemas.EXTRACT_RUNS)

    def split_by_day(self, days: list[_dt.date], folder: str) -> Callable[[_dt.date], Landed]:
        """Copy the documents and pages of ``days`` into one folder a day, and return how to read a single day.

        Jobs that take many days one by one then read every row twice, not once a day.
        """
        for name, rows in (("session_docs", self.session_docs()), ("asset_pages", self.asset_pages())):
            wanted = rows.where(day_range("dt", min(days), max(days)) & F.col("dt").isin(days))
            wanted.withColumn("day", F.col("dt")).write.partitionBy("day").parquet(f"{folder}/{name}")

        def one_day(d: _dt.date) -> Landed:
            paths = {name: f"{folder}/{name}/day={d.isoformat()}" for name in ("session_docs", "asset_pages")}
            return Landed(self.spark, self.root, {**(self.paths or {}), **paths}, may_lack=tuple(paths))

        return one_day

    # -- runs ---------------------------------------------------------------

    def current_runs(self, d1: DateLike = None, d2: DateLike = None) -> DataFrame:
        """One row per run day in range: the latest-started finished run (``run_id``, ``dt``)."""
        runs = self.extract_runs().where(F.col("finished_at").isNotNull() & day_range("run_day", d1, d2))
        return runs.groupBy(F.col("run_day").alias("dt")).agg(
            F.max_by("run_id", "started_at").alias("run_id")
        )

    def finished_runs(self) -> DataFrame:
        return self.extract_runs().where(F.col("finished_at").isNotNull())

    def landed_days(self) -> tuple[_dt.date | None, _dt.date | None]:
        """First and last landing day named by the extract runs."""
        row = self.extract_runs().agg(F.min("run_day").alias("a"), F.max("run_day").alias("b")).first()
        return row["a"], row["b"]

    def calendar(self, unit: str = "day") -> DataFrame:
        """Every ``day`` of the landed span as a date, or every ``hour`` of it as a UTC timestamp."""
        first, last = self.landed_days()
        if first is None:
            return self.spark.createDataFrame([], f"{unit} {'date' if unit == 'day' else 'timestamp'}")
        days = (last - first).days + 1
        if unit == "day":
            return self.spark.range(days).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("day"))
        start = (first - _dt.date(1970, 1, 1)).days * 24
        return self.spark.range(start, start + days * 24).select(F.timestamp_seconds(F.col("id") * 3600).alias("hour"))

    # -- sessions -------------------------------------------------------------

    def scan_sessions(self, d1: DateLike = None, d2: DateLike = None) -> DataFrame:
        """Every stored session row landed on days D1 to D2, all runs and copies."""
        return self.session_docs().where(day_range("dt", d1, d2))

    def sessions(self, d1: DateLike = None, d2: DateLike = None) -> DataFrame:
        """Session rows of days D1 to D2, each day taken from its current run only."""
        current = self.current_runs(d1, d2)
        docs = self.scan_sessions(d1, d2)
        return docs.join(current, ["run_id", "dt"], "left_semi").select(*docs.columns)

    # -- assets -----------------------------------------------------------------

    def current_pages(self, d1: DateLike = None, d2: DateLike = None) -> DataFrame:
        """All asset pages (good and bad) of the current runs of days D1 to D2."""
        current = self.current_runs(d1, d2)
        pages = self.asset_pages().where(day_range("dt", d1, d2))
        return pages.join(current, ["run_id", "dt"], "left_semi").select(*pages.columns)

    def assets(
        self,
        d1: DateLike = None,
        d2: DateLike = None,
        strict: bool = False,
        fields: list[str] | None = None,
        page_columns: tuple[str, ...] = (),
    ) -> DataFrame:
        """One row per asset record of the good pages of the current runs of D1 to D2.

        Columns: ``page_id``, ``position`` (index within the page), ``dt`` and
        the record fields as stored (all ten, or only ``fields``). Nothing is
        de-duplicated. With ``strict`` the read fails on the first bad page it
        meets, naming it. Naming ``fields`` lets the Parquet scan read just
        those leaves of the nested listing. ``page_columns`` of the page are
        kept with each of its records.
        """
        wanted = list(fields) if fields is not None else list(schemas.ASSET_FIELDS)
        pages = self.asset_pages().where(day_range("dt", d1, d2))
        current = self.current_runs(d1, d2)
        if strict:
            # Only pages of current runs can fail the read.
            pages = pages.join(current, ["run_id", "dt"], "left_semi")
            ok = good_page(wanted[0])
            bad = F.raise_error(F.concat(F.lit("bad asset page in range: page_id="), F.col("page_id").cast("string")))
            listing = [F.when(ok, F.col(f"resources.{f}")).otherwise(bad).alias(f) for f in wanted]
        else:
            pages = pages.where(good_page(wanted[0]))
            listing = [F.col(f"resources.{f}").alias(f) for f in wanted]
        # Project the wanted leaves before the run join so the scan reads only them.
        pages = pages.select("page_id", "run_id", "dt", *page_columns, *listing)
        if not strict:
            pages = pages.join(current, ["run_id", "dt"], "left_semi")
        zipped = F.arrays_zip(*[F.col(f) for f in wanted])
        records = pages.select("page_id", "dt", *page_columns, F.posexplode(zipped).alias("position", "r"))
        return records.select(
            "page_id",
            F.col("position").cast("int").alias("position"),
            "dt",
            *page_columns,
            *[F.col("r")[f].alias(f) for f in wanted],
        )

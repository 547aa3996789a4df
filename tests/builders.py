"""Builders of small landed tables for tests.

All ids, codes, amounts and links here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from kioskpulse import schemas

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def session(
    _id: str,
    code: str,
    day: str = "2024-06-12",
    run_id: int = 1,
    page: str = "Result",
    paid: bool | None = True,
    amount: int | None = 35000,
    discount: int | None = 0,
    start: str | None = "2024-06-12T10:00:00.000Z",
    end: str | None = "2024-06-12T10:05:00.000Z",
    copies: int | None = 1,
    retry: bool | None = False,
    retry_count: int | None = 0,
    urls: list[str] | None = None,
    fetched: str = "2024-06-13T01:00:00",
    payment_missing: bool = False,
    progress: dict | None = None,
    lang: str | None = "id",
    look: str | None = "none",
):
    prog = progress if progress is not None else {
        k: v for k, v in {"appStartTime": "2024-06-12T09:55:00.000Z", "startTime": start, "endTime": end}.items()
        if v is not None
    }
    pay = None if payment_missing else (paid, amount, f"ORD-{code}", discount, "2024-06-12T10:15:00.000Z")
    return (
        _id, run_id, dt.date.fromisoformat(day), ts(fetched), code, page, prog,
        (lang, look, copies, retry, retry_count), pay, (urls if urls is not None else [],),
    )


def record(public_id: str | None, nbytes: int | None = 100, pixels: int | None = 1000, asset_id: str | None = None,
           kind: str = "image", created: str | None = "2024-06-12T10:10:00Z"):
    return (asset_id or f"asset-{public_id}", public_id, kind, f"https://img.test/{public_id}", nbytes, 10, 100, 0.1,
            pixels, created)


def page(page_id: int, records: list | None, day: str = "2024-06-12", run_id: int = 1, page_no: int = 0,
         cursor: str | None = None, next_cursor: str | None = None, status: int = 200, error: str | None = None,
         raw_body: str | None = None):
    return (page_id, run_id, dt.date.fromisoformat(day), ts("2024-06-13T01:00:00"), page_no, cursor, next_cursor,
            status, (error,) if error else None, records, raw_body)


def run(run_id: int, day: str, started: str = "2024-06-13T00:30:00", finished: str | None = "2024-06-13T01:30:00",
        trigger: str = "schedule"):
    return (run_id, dt.date.fromisoformat(day), trigger, ts(started), ts(finished) if finished else None)


def land(spark, sessions: list, pages: list, runs: list, folder: str | None = None) -> str:
    """Write the three tables as Parquet under a new folder and return it."""
    folder = folder or tempfile.mkdtemp(prefix="kioskpulse-landed-")
    spark.createDataFrame(sessions, schemas.SESSION_DOCS).write.mode("overwrite").parquet(
        os.path.join(folder, "session_docs.parquet"))
    spark.createDataFrame(pages, schemas.ASSET_PAGES).write.mode("overwrite").parquet(
        os.path.join(folder, "asset_pages.parquet"))
    spark.createDataFrame(runs, schemas.EXTRACT_RUNS).write.mode("overwrite").parquet(
        os.path.join(folder, "extract_runs.parquet"))
    return folder

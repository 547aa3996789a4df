"""Helpers comparing a Spark result with the rows of a DuckDB statement."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb
from pyspark.sql import Row

TABLES = ["session_docs", "asset_pages", "extract_runs"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v, digits: int | None = None):
    """A hashable, comparable form of a value from either engine."""
    if v is None:
        return None
    if isinstance(v, Row):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((norm(k, digits), norm(x, digits)) for k, x in v.items())) if not _struct_like(v) else tuple(
            norm(x, digits) for x in v.values()
        )
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        if f == 0 or digits is None or math.isinf(f):
            return f + 0.0
        return round(f, digits - 1 - int(math.floor(math.log10(abs(f)))))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


_STRUCT_KEYS: set[frozenset] = set()


def _struct_like(d: dict) -> bool:
    return frozenset(d.keys()) in _STRUCT_KEYS


def register_struct(*fields: str) -> None:
    """Mark dictionaries with exactly these keys as structs (compared by value order)."""
    _STRUCT_KEYS.add(frozenset(fields))


def spark_rows(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in con.sql(sql).fetchall()]


def close(a, b, rel: float = 1e-9, abs_tol: float = 1e-9) -> bool:
    """Equality with a tolerance for floating-point values, recursively."""
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple], label: str = "") -> None:
    """Multiset equality, doubles compared with a relative tolerance."""

    def key(r):
        return repr(norm(r, 4))

    a = sorted(actual, key=key)
    e = sorted(expected, key=key)
    bad = [(x, y) for x, y in zip(a, e) if not close(x, y)]
    if len(a) != len(e) or bad:
        raise AssertionError(f"{label}: {len(a)} rows vs {len(e)} expected; first differences: {bad[:3]}")


def _register_known_structs() -> None:
    from kioskpulse import schemas

    for st in [schemas.OPTIONS, schemas.PAYMENT, schemas.RESULT, schemas.ASSET_RECORD]:
        register_struct(*st.fieldNames())
    register_struct("message")


_register_known_structs()

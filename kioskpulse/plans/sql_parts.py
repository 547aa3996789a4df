"""Shared pieces of the reference SQL that states what each job returns.

The SQL is written for DuckDB over the landed tables registered as views
under their own names (``session_docs``, ``asset_pages``, ``extract_runs``).
Tests run it beside the Spark jobs and compare the results; it is a
statement of the expected output, never used by the jobs themselves.
"""

from __future__ import annotations

TIMESTAMP_PATTERN = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(?:\.(\d{1,6}))?(Z|[+-]\d{2}:\d{2})?$"

_PARSE = (
    "CASE WHEN regexp_full_match(@E, '@P') THEN timezone('UTC', try_strptime("
    "regexp_extract(@E, '@P', 1) || 'T' || regexp_extract(@E, '@P', 2) || '.' || "
    "rpad(regexp_extract(@E, '@P', 3), 6, '0') || "
    "CASE WHEN regexp_extract(@E, '@P', 4) IN ('', 'Z') THEN '+00:00' ELSE regexp_extract(@E, '@P', 4) END, "
    "'%Y-%m-%dT%H:%M:%S.%f%z')) END"
)


def parse_ts(expr: str) -> str:
    """SQL parsing kiosk time text into a UTC timestamp, null for anything else."""
    return _PARSE.replace("@P", TIMESTAMP_PATTERN).replace("@E", expr)


def json_list(expr: str) -> str:
    """SQL writing a list of strings as JSON text with ``", "`` between items."""
    return (
        f"('[' || array_to_string(list_transform(coalesce({expr}, []::VARCHAR[]), "
        "lambda x: coalesce(to_json(x)::VARCHAR, 'null')), ', ') || ']')"
    )


def duration(start: str, end: str) -> str:
    """SQL for the seconds between two timestamps, with the fraction."""
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def day_filter(col: str, d1: str | None, d2: str | None) -> str:
    """SQL restricting a date column to D1..D2 (open where an end is missing)."""
    parts = ["TRUE"]
    if d1:
        parts.append(f"{col} >= DATE '{d1}'")
    if d2:
        parts.append(f"{col} <= DATE '{d2}'")
    return " AND ".join(parts)


ASSET_FIELD_LIST = (
    "asset_id, public_id, resource_type, secure_url, bytes, width, height, aspect_ratio, pixels, created_at"
)


def landed(d1: str | None = None, d2: str | None = None, finished_runs: bool = False) -> str:
    """CTEs: ``cur`` (current run per day), ``sess``, ``paid``, ``good_pages`` and ``assets`` of D1 to D2."""
    return f"""
cur AS (
  SELECT run_day AS dt, arg_max(run_id, started_at) AS run_id
  FROM extract_runs WHERE finished_at IS NOT NULL AND {day_filter('run_day', d1, d2)} GROUP BY run_day),
sess AS (SELECT s.* FROM session_docs s JOIN cur USING (run_id, dt)),
paid AS (SELECT * FROM sess WHERE page = 'Result' AND coalesce(payment.paid, false)),
good_pages AS (
  SELECT p.* FROM asset_pages p JOIN cur USING (run_id, dt)
  WHERE status = 200 AND error IS NULL AND raw_body IS NULL AND resources IS NOT NULL),
assets AS (
  SELECT page_id, dt, position::INTEGER AS position,
         r.asset_id, r.public_id, r.resource_type, r.secure_url, r.bytes, r.width, r.height,
         r.aspect_ratio, r.pixels, r.created_at
  FROM (SELECT page_id, dt, unnest(range(len(resources))) AS position, unnest(resources) AS r FROM good_pages))"""


def flat(source: str = "paid", missing_retry: str = "false", name: str = "flat", carry: str = "") -> str:
    """CTE ``name``: the lifted session columns of ``source`` rows (before asset statistics)."""
    retry = f"coalesce(options.useRetryMode, {missing_retry})"
    carry = f"{carry}, " if carry else ""
    start = parse_ts("progress['startTime']")
    end = parse_ts("progress['endTime']")
    return f"""
{name}0 AS (
  SELECT {carry}_id, id, dt, fetched_at, progress['appStartTime'] AS app_start_time,
         {start} AS start_time, {end} AS end_time,
         options.lang AS lang, options.copies AS copies, options.filterFn AS filter_fn,
         payment.amount AS transaction_amount, payment.orderId AS order_id,
         coalesce(payment.discount, 0)::BIGINT AS discount, payment.expiryTime AS expiry_time,
         {retry} AS use_retry,
         (CASE WHEN {retry} THEN coalesce(options.retryCount, 0) ELSE 0 END)::BIGINT AS retry_attempts,
         {json_list('result.uploadedImageUrls')} AS uploaded_images
  FROM {source}),
{name} AS (SELECT *, {duration('start_time', 'end_time')} AS duration FROM {name}0)"""


def rollup(source: str = "assets", null_bytes: str = "skip", group: str = "", name: str = "rollup") -> str:
    """CTE ``name``: the per-key asset rollup of ``source``."""
    b = "bytes" if null_bytes == "skip" else "coalesce(bytes, 0)"
    g = f"{group}, " if group else ""
    return f"""
{name} AS (
  SELECT {g}substring(public_id, 1, 6) AS session_id, count(*)::BIGINT AS total_images,
         coalesce(sum({b}), 0)::BIGINT AS total_bytes, avg({b})::DOUBLE AS avg_bytes,
         coalesce(sum(pixels), 0)::BIGINT AS total_pixels, avg(pixels)::DOUBLE AS avg_pixels
  FROM {source} WHERE public_id IS NOT NULL GROUP BY ALL)"""


SESSION_COLUMNS_SQL = (
    "f._id AS id, f.id AS session_id, f.app_start_time, f.start_time, f.end_time, f.duration, f.lang, f.copies, "
    "f.filter_fn, f.transaction_amount, f.order_id, f.discount, f.expiry_time, f.use_retry, f.retry_attempts, "
    "f.uploaded_images, coalesce(r.total_images, 0)::DOUBLE AS total_images, "
    "coalesce(r.total_bytes, 0)::DOUBLE AS total_bytes, coalesce(r.avg_bytes, 0)::DOUBLE AS avg_bytes, "
    "coalesce(r.total_pixels, 0)::DOUBLE AS total_pixels, coalesce(r.avg_pixels, 0)::DOUBLE AS avg_pixels"
)


def session_table_ctes(d1: str | None = None, d2: str | None = None, null_bytes: str = "skip") -> str:
    """CTEs ending in ``st``: the 21-column session table of D1 to D2."""
    return (
        landed(d1, d2)
        + ","
        + flat()
        + ","
        + rollup(null_bytes=null_bytes)
        + f""",
st AS (SELECT {SESSION_COLUMNS_SQL} FROM flat f LEFT JOIN rollup r ON f.id = r.session_id)"""
    )


def session_table_sql(d1: str | None = None, d2: str | None = None, null_bytes: str = "skip") -> str:
    """The session table of D1 to D2 as one statement."""
    return "WITH " + session_table_ctes(d1, d2, null_bytes) + "\nSELECT * FROM st"


SUMMARY_SELECT = """
  SELECT CAST(start_time AS DATE) AS date,
         coalesce(sum(transaction_amount), 0)::BIGINT AS transaction_amount,
         coalesce(sum(discount), 0)::BIGINT AS total_discount,
         count(transaction_amount)::BIGINT AS total_transactions,
         coalesce(sum(duration::DECIMAL(38,6))::DOUBLE, 0) AS total_duration,
         (sum(duration::DECIMAL(38,6))::DOUBLE / count(duration)) AS avg_duration,
         coalesce(sum(copies), 0)::BIGINT AS total_copies, avg(copies)::DOUBLE AS avg_copies,
         coalesce(sum(total_bytes), 0)::DOUBLE AS total_bytes, avg(avg_bytes)::DOUBLE AS avg_bytes,
         coalesce(sum(total_pixels), 0)::DOUBLE AS total_pixels, avg(avg_pixels)::DOUBLE AS avg_pixels"""


def daily_summary_over(source: str) -> str:
    """The daily-summary aggregate over the rows of ``source``."""
    return SUMMARY_SELECT + f"\n  FROM {source} WHERE start_time IS NOT NULL GROUP BY 1"


METRICS_SELECT = """
  SELECT CAST(start_time AS DATE) AS date,
         coalesce(sum(transaction_amount), 0)::BIGINT AS daily_revenue,
         count(transaction_amount)::BIGINT AS total_transactions,
         avg(transaction_amount)::DOUBLE AS avg_transaction_amount,
         coalesce(sum(duration::DECIMAL(38,6))::DOUBLE, 0) AS total_duration, count(duration)::BIGINT AS total_sessions,
         (sum(duration::DECIMAL(38,6))::DOUBLE / count(duration)) AS avg_duration,
         coalesce(sum(copies), 0)::BIGINT AS total_copies, avg(copies)::DOUBLE AS avg_copies,
         coalesce(sum(total_images), 0)::DOUBLE AS daily_images, avg(total_images)::DOUBLE AS avg_images_per_session,
         coalesce(sum(total_bytes), 0)::DOUBLE AS daily_bytes, avg(total_bytes)::DOUBLE AS avg_bytes_per_session,
         coalesce(sum(total_pixels), 0)::DOUBLE AS daily_pixels, avg(total_pixels)::DOUBLE AS avg_pixels_per_session,
         coalesce(sum(discount), 0)::BIGINT AS total_discounts, avg(discount)::DOUBLE AS avg_discount"""


def daily_metrics_over(source: str) -> str:
    """The sixteen daily metrics over the rows of ``source``."""
    return METRICS_SELECT + f"\n  FROM {source} WHERE start_time IS NOT NULL GROUP BY 1"


CALENDAR_SQL = (
    "(isodow(date) - 1)::INTEGER AS day_of_week, month(date)::INTEGER AS month, day(date)::INTEGER AS day, "
    "(CASE WHEN isodow(date) >= 6 THEN 1 ELSE 0 END)::INTEGER AS is_weekend"
)

_W = "OVER (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)"
ROLLING_SQL = ", ".join(
    f"(sum({c}::DECIMAL(38,6)) {_W})::DOUBLE / count({c}) {_W} AS {c}_7day_avg"
    if c == "total_duration"
    else f"avg({c}) {_W}::DOUBLE AS {c}_7day_avg"
    for c in ["daily_revenue", "total_transactions", "total_duration", "daily_images"]
)


def weekly_metrics_sql(d1: str, d2: str) -> str:
    """The 25-column weekly metrics over landing days D1 to D2."""
    return (
        "WITH "
        + session_table_ctes(d1, d2, "zero")
        + ",\nm AS ("
        + daily_metrics_over("st")
        + ")\nSELECT m.*, "
        + CALENDAR_SQL
        + ", "
        + ROLLING_SQL
        + " FROM m"
    )


def matches_ctes(d1: str | None = None, d2: str | None = None) -> str:
    """CTEs ``pairs``: paid session rows left-joined to the assets containing their code."""
    return (
        landed(d1, d2)
        + """,
pairs AS (
  SELECT p._id, p.id, a.page_id, a.position, a.asset_id, a.public_id, a.resource_type, a.secure_url,
         a.bytes, a.width, a.height, a.aspect_ratio, a.pixels, a.created_at
  FROM paid p LEFT JOIN assets a ON contains(a.public_id, p.id))"""
    )

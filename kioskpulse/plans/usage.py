"""How kiosks are used, over a folder of landed extracts."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from kioskpulse.operators import usage
from kioskpulse.operators.sessions import options_columns, payment_columns, progress_columns
from kioskpulse.plans import quality
from kioskpulse.plans import sql_parts as sql
from kioskpulse.plans.sessions import paid_sessions
from kioskpulse.plans.star import as_of_date
from kioskpulse.sources.landed import DateLike, Landed


def preference_cube(spark: SparkSession, root: str, d1: DateLike = None, d2: DateLike = None) -> DataFrame:
    """Paid sessions, revenue and copies by week, language and photo filter, with every subtotal."""
    paid = paid_sessions(Landed(spark, root), d1, d2)
    return usage.preference_cube(paid.select(*progress_columns(), *options_columns(), *payment_columns()))


def checkout_funnel(spark: SparkSession, root: str) -> DataFrame:
    """How far sessions get per week, from the home screen to the result."""
    return usage.checkout_funnel(quality.latest_session_docs(spark, root))


def kiosks_in_use(spark: SparkSession, root: str) -> DataFrame:
    """How many sessions ran at the same time in every hour."""
    return usage.kiosks_in_use(quality.latest_session_docs(spark, root), Landed(spark, root).calendar("hour"))


def hourly_demand_forecast(spark: SparkSession, root: str, as_of: DateLike = "2024-07-01") -> DataFrame:
    """Expected sales of every hour of the week from Monday ``as_of``, from documents landed before it."""
    monday = as_of_date(as_of)
    landed = Landed(spark, root)
    sales = usage.hourly_sales(paid_sessions(landed, None, monday - _dt.timedelta(days=1)))
    return usage.demand_forecast(sales, landed.calendar("hour"), monday)


# -- reference SQL (DuckDB) stating what each job returns ---------------------------


def _folded(expr: str) -> str:
    return f"coalesce(nullif(regexp_replace(lower(strip_accents({expr})), '^\\s+|\\s+$', '', 'g'), ''), 'unknown')"


PREFERENCE_CUBE_SQL = (
    "WITH "
    + sql.session_table_ctes()
    + f""",
rows AS (SELECT date_trunc('week', CAST(start_time AS DATE))::DATE AS week, {_folded('lang')} AS lang, {_folded('filter_fn')} AS filter_fn,
                transaction_amount, copies FROM st WHERE start_time IS NOT NULL)
SELECT week, lang, filter_fn, count(*)::BIGINT AS sessions, coalesce(sum(transaction_amount), 0)::BIGINT AS revenue,
       coalesce(sum(copies), 0)::BIGINT AS copies
FROM rows GROUP BY CUBE (week, lang, filter_fn)"""
)

CHECKOUT_FUNNEL_SQL = f"""
WITH latest AS ({quality.LATEST_SESSION_DOCS_SQL}),
screens AS (SELECT unnest(['Home', 'Capture', 'Filter', 'Payment', 'Result']) AS screen, unnest(range(1, 6))::INTEGER AS position),
s AS (
  SELECT date_trunc('week', CAST({sql.parse_ts("progress['startTime']")} AS DATE))::DATE AS week, position,
         coalesce(payment.paid, false) AS paid, payment.amount AS amount
  FROM latest JOIN screens ON lower(trim(page)) = lower(screen) WHERE id IS DISTINCT FROM '000000'),
grid AS (SELECT DISTINCT week, screens.* FROM s, screens WHERE week IS NOT NULL)
SELECT g.week, g.position, g.screen, count(s.week) FILTER (s.position >= g.position)::BIGINT AS reached,
       count(s.week) FILTER (s.position >= g.position) / count(s.week) AS reached_share,
       count(s.week) FILTER (s.position = g.position)::BIGINT AS stopped,
       count(s.week) FILTER (s.position = g.position AND paid)::BIGINT AS paid,
       coalesce(sum(amount) FILTER (s.position = g.position AND NOT paid), 0)::BIGINT AS unpaid_amount
FROM grid g JOIN s ON s.week = g.week GROUP BY ALL"""

KIOSKS_IN_USE_SQL = f"""
WITH latest AS ({quality.LATEST_SESSION_DOCS_SQL}),
ran AS (
  SELECT {sql.parse_ts("progress['startTime']")} AS st, {sql.parse_ts("progress['endTime']")} AS en
  FROM latest WHERE id IS DISTINCT FROM '000000'),
hours AS (SELECT unnest(generate_series(min(run_day)::TIMESTAMPTZ, max(run_day)::TIMESTAMPTZ + INTERVAL 23 HOUR, INTERVAL 1 HOUR)) AS hour
          FROM extract_runs),
inside AS (SELECT h.hour, greatest(st, hour) AS a, least(en, hour + INTERVAL 1 HOUR) AS b
           FROM hours h JOIN ran ON st < en AND st < hour + INTERVAL 1 HOUR AND en > hour),
counts AS (SELECT x.hour, x.a AS instant, count(*) AS running
           FROM (SELECT DISTINCT hour, a FROM inside) x JOIN inside y ON x.hour = y.hour AND y.a <= x.a AND y.b > x.a GROUP BY ALL),
most AS (SELECT hour, max(running) AS peak FROM counts GROUP BY hour),
peaks AS (SELECT hour, peak, min(instant) AS peak_at FROM most JOIN counts USING (hour) WHERE running = peak GROUP BY ALL),
means AS (SELECT hour, sum(epoch_us(b) - epoch_us(a)) / 3.6e9 AS average FROM inside GROUP BY hour)
SELECT h.hour, coalesce(peak, 0)::BIGINT AS peak, peak_at, coalesce(average, 0)::DOUBLE AS average
FROM hours h LEFT JOIN peaks USING (hour) LEFT JOIN means USING (hour)"""

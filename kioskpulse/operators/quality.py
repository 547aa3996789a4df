"""Data-quality checks of the landed extracts and profiles of the session table."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kioskpulse.context import work_dir
from kioskpulse.functions import parse_timestamp
from kioskpulse.sources.landed import good_page

NUMERIC_PROFILE_COLUMNS = [
    "duration", "copies", "transaction_amount", "discount", "retry_attempts",
    "total_images", "total_bytes", "avg_bytes", "total_pixels", "avg_pixels",
]


def asset_page_quarantine(pages: DataFrame) -> DataFrame:
    """Every bad asset page with the reason it was rejected."""
    reason = (
        F.when(F.col("error").isNotNull() | (F.col("status") != 200), F.lit("error"))
        .when(F.col("raw_body").isNotNull(), F.lit("malformed"))
        .otherwise(F.lit("missing_resources"))
    )
    return pages.where(~good_page("asset_id")).select(
        "page_id", "run_id", "dt", "status", reason.alias("reason"), F.col("error.message").alias("message")
    )


def run_completeness(runs: DataFrame, pages: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per extract run: finished flag, good and bad page counts, session rows and dangling cursors.

    A dangling cursor is a good page's ``next_cursor`` that no good page of
    the same run was fetched with: the chain stopped before its end. Each
    input is aggregated per run before the joins, so the joins carry one row
    per run (or per cursor) rather than one per record.
    """
    good = good_page("asset_id")  # one leaf of the listing tells whether it is there
    page_counts = pages.groupBy("run_id").agg(
        F.count_if(good).alias("good_pages"), F.count_if(~good).alias("bad_pages")
    )
    good_pages = pages.where(good)
    fetched = good_pages.where(F.col("cursor").isNotNull()).select("run_id", F.col("cursor").alias("next_cursor")).distinct()
    dangling = (
        good_pages.where(F.col("next_cursor").isNotNull())
        .select("run_id", "next_cursor")
        .join(fetched, ["run_id", "next_cursor"], "left_anti")
        .groupBy("run_id")
        .agg(F.count(F.lit(1)).alias("dangling"))
    )
    session_rows = sessions.groupBy("run_id").agg(F.count(F.lit(1)).alias("session_rows"))
    zero = F.lit(0).cast("bigint")
    out = (
        runs.join(page_counts, "run_id", "left")
        .join(session_rows, "run_id", "left")
        .join(dangling, "run_id", "left")
        .select(
            "run_id",
            "run_day",
            F.col("finished_at").isNotNull().alias("finished"),
            F.coalesce("good_pages", zero).alias("good_pages"),
            F.coalesce("bad_pages", zero).alias("bad_pages"),
            F.coalesce("session_rows", zero).alias("session_rows"),
            F.coalesce("dangling", zero).alias("dangling"),
        )
    )
    return out.withColumn("complete", F.col("finished") & (F.col("dangling") == 0))


def invalid_session_docs(sessions: DataFrame) -> DataFrame:
    """Rows breaking at least one validity rule, with the broken rules in a fixed order."""
    start = parse_timestamp(F.col("progress")["startTime"])
    end = parse_timestamp(F.col("progress")["endTime"])
    checks = [
        ("missing_payment", F.col("payment").isNull()),
        ("missing_options", F.col("options").isNull()),
        ("missing_progress", F.col("progress").isNull()),
        ("missing_result", F.col("result").isNull()),
        ("bad_start_time", F.col("progress").isNotNull() & start.isNull()),
        ("end_before_start", F.coalesce(end < start, F.lit(False))),
    ]
    rules = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda r: r.isNotNull()
    )
    return sessions.select("_id", "run_id", "dt", "id", rules.alias("rules")).where(F.size("rules") > 0)


def latest_copies(sessions: DataFrame, key: str = "_id", order: str = "fetched_at") -> DataFrame:
    """One row per ``key``: its copy with the greatest ``order`` value.

    ``max_by`` is aggregated partially on each task before the shuffle, so a
    key with very many copies is reduced where it lies instead of being
    gathered in one task.
    """
    cols = sessions.columns
    latest = sessions.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(order)).alias("_row"))
    return latest.select(*[F.col("_row")[c].alias(c) for c in cols])


def preview_rows(df: DataFrame, order_by: list[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in an explicit order (a top-n, so only ``n`` rows per task move)."""
    return df.orderBy(*order_by).limit(n)


def profile_nulls(df: DataFrame) -> DataFrame:
    """Per column: position, SQL type name, null count and row count, from one aggregate pass."""
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"_n{i}") for i, f in enumerate(fields)],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(f.name).alias("column"),
                F.lit(f.dataType.simpleString().upper()).alias("dtype"),
                F.col(f"_n{i}").alias("nulls"),
                F.col("_rows").alias("rows"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return counts.select(F.inline(rows))


def values_at_ranks(
    df: DataFrame, ranks: dict[str, set[int]], sizes: dict[str, int], few: int = 50_000, accuracy: int = 10_000
) -> dict[tuple[str, int], float]:
    """The exact values at 0-based ranks among the non-null values of each column, without sorting the column.

    ``sizes`` holds the number of those values. A wanted rank is known to lie in a gap
    between two values. A sketch of the gap proposes values close to either side of the
    rank, and counting the rows below them shows which smaller gap holds it. Only a gap of
    at most ``few`` rows is sorted. Each step leaves about 4 / ``accuracy`` of a gap; rows
    that share one value never count as a gap, however many they are.
    """
    found: dict[tuple[str, int], float] = {}
    # Per wanted rank: the gap's two values (None: no bound), rows up to the lower and rows below the upper one.
    gaps = {(c, r): (None, None, 0, sizes[c]) for c, wanted in ranks.items() for r in wanted}
    while gaps:
        shared: dict[tuple, list[int]] = {}
        for (c, r), gap in gaps.items():
            shared.setdefault((c, *gap), []).append(r)
        looks = []
        for (c, low, high, before, upto), wanted in shared.items():
            inside = F.col(c)
            if low is not None:
                inside = F.when(F.col(c) > low, inside)
            if high is not None:
                inside = F.when(F.col(c) < high, inside)
            rows = upto - before
            if rows <= few:
                ordered = F.sort_array(F.collect_list(inside))
                looks.append(F.array(*[F.get(ordered, F.lit(r - before)) for r in wanted]))
            else:
                shares = [(r - before + 0.5) / rows + side * 2 / accuracy for r in wanted for side in (-1, 1)]
                looks.append(F.percentile_approx(inside, [min(max(s, 0.0), 1.0) for s in shares], accuracy))
        seen = df.agg(*[look.alias(f"g{i}") for i, look in enumerate(looks)]).first()
        points: set[tuple[str, float]] = set()
        for ((c, _, _, before, upto), wanted), values in zip(shared.items(), seen):
            if upto - before <= few:
                for r, value in zip(wanted, values):
                    found[c, r] = value
                    del gaps[c, r]
            else:
                points |= {(c, v) for v in values}
        if not points:
            continue
        listed = sorted(points)
        below = df.agg(*[
            F.count_if(test).alias(f"{side}{i}") for i, (c, v) in enumerate(listed)
            for side, test in (("below", F.col(c) < v), ("upto", F.col(c) <= v))]).first()
        for i, (c, v) in enumerate(listed):
            less, most = below[f"below{i}"], below[f"upto{i}"]
            for (column, r), (low, high, before, upto) in list(gaps.items()):
                if column != c:
                    continue
                if less <= r < most:
                    found[c, r] = v
                    del gaps[c, r]
                elif most <= r and most > before:
                    gaps[c, r] = (v, high, most, upto)
                elif r < less < upto:
                    gaps[c, r] = (low, v, before, less)
    return found


def profile_describe(df: DataFrame, columns: list[str] | None = None, **selection: int) -> DataFrame:
    """Count, mean, sample deviation, extremes and exact interpolated quartiles per column.

    The columns are written once; the statistics are one aggregate over them. The
    quartiles (linear between ranks, at p * (n - 1)) come from :func:`values_at_ranks`,
    which ``selection`` sets.
    """
    cols = columns or NUMERIC_PROFILE_COLUMNS
    path = f"{work_dir(df.sparkSession, 'profile')}/values"
    df.select(*[F.col(c).cast("double").alias(f"v{i}") for i, c in enumerate(cols)]).write.parquet(path)
    values = df.sparkSession.read.parquet(path)
    measures = {"count": F.count, "mean": F.avg, "std": F.stddev_samp, "min": F.min, "max": F.max}
    stats = values.agg(*[f(v).alias(f"{name}_{v}") for v in values.columns for name, f in measures.items()]).first()
    places = {
        v: [p * (stats[f"count_{v}"] - 1) for p in (0.25, 0.5, 0.75)] for v in values.columns if stats[f"count_{v}"]
    }
    at = values_at_ranks(
        values, {v: {f(p) for p in where for f in (math.floor, math.ceil)} for v, where in places.items()},
        {v: stats[f"count_{v}"] for v in places}, **selection)
    rows = []
    for c, v in zip(cols, values.columns):
        quartiles = [None] * 3
        if v in places:
            quartiles = [
                at[v, math.floor(p)] + (p - math.floor(p)) * (at[v, math.ceil(p)] - at[v, math.floor(p)]) for p in places[v]]
        count, mean, std, least, most = (stats[f"{name}_{v}"] for name in measures)
        rows.append((c, count, mean, std, least, *quartiles, most))
    schema = (
        "column string, count bigint, mean double, std double, min double, q25 double, q50 double, "
        "q75 double, max double"
    )
    return df.sparkSession.createDataFrame(rows, schema)


def profile_quantiles_approx(df: DataFrame, columns: list[str] | None = None, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles per column from mergeable sketches (rank error about 1/accuracy).

    Each task builds a small sketch and only the sketches are merged, so the
    cost does not grow with the number of distinct values.
    """
    cols = columns or NUMERIC_PROFILE_COLUMNS
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"c{i}"), F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy).alias(f"q{i}")]
    stats = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column"),
                F.col(f"c{i}").alias("count"),
                F.col(f"q{i}")[0].alias("q25"),
                F.col(f"q{i}")[1].alias("q50"),
                F.col(f"q{i}")[2].alias("q75"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return stats.select(F.inline(rows))

"""Matching assets to sessions by substring: a session owns every asset whose
public id contains its code anywhere.

A join on ``contains`` would be planned as a nested-loop join costing
sessions × assets. Instead each asset is expanded into the distinct
substrings of its public id that have the length of some session code, and
those are equi-joined to the codes: a hash-partitioned join whose size grows
linearly with the data. Matching depends only on the session code, so the
matched lists and statistics are computed once per distinct code and then
attached to every session row carrying that code.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kioskpulse import schemas


@dataclass(frozen=True)
class CodeForm:
    """The lengths that session codes have, and every character that occurs in one."""

    lengths: tuple[int, ...]
    characters: str


def code_form(sessions: DataFrame) -> CodeForm:
    """The form of the session codes: no more values than lengths times characters."""
    codes = sessions.where(F.length("id") > 0).select("id", F.length("id").alias("n"))
    places = codes.select("id", "n", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("at"))
    rows = places.select("n", F.substring(F.col("id"), F.col("at"), F.lit(1)).alias("character")).distinct().collect()
    return CodeForm(tuple(sorted({r["n"] for r in rows})), "".join(sorted({r["character"] for r in rows})))


def asset_candidates(assets: DataFrame, form: CodeForm) -> DataFrame:
    """One row per asset record and candidate code: each substring of its public id that has the form of a code.

    A substring with a character that no code has, such as a separator, equals no
    code; it is left out here, before the join moves the candidates.

    One pass serves all lengths. Start positions are generated with
    ``explode(sequence(...))`` and cut with ``substring``, all plain
    (code-generated) expressions. Only the first occurrence of a substring is
    kept, so each (record, code) pair appears once without a de-duplicating shuffle.
    """
    if not form.lengths:
        return assets.withColumn("code", F.lit(None).cast("string")).where(F.lit(False))
    pid, n, start = F.col("public_id"), F.col("_length"), F.col("_start")
    sized = assets.select("*", F.explode(F.array(*map(F.lit, form.lengths))).alias("_length")).where(F.length(pid) >= n)
    rows = sized.select("*", F.explode(F.sequence(F.lit(1), F.length(pid) - n + 1)).alias("_start"))
    cut = rows.withColumn("code", F.substring(pid, start, n))
    possible = F.translate("code", form.characters, "") == ""
    return cut.where(possible & (F.position(F.col("code"), pid) == start)).drop("_start", "_length")


def session_codes(sessions: DataFrame) -> DataFrame:
    """The distinct session codes, as column ``code``."""
    return sessions.where(F.col("id").isNotNull()).select(F.col("id").alias("code")).distinct()


def matched_records(sessions: DataFrame, assets: DataFrame) -> DataFrame:
    """Asset records paired with each distinct session code they contain (column ``code``).

    Candidates are matched as narrow references (code, page id, position):
    a public id yields one candidate per substring, so shuffling whole
    records at that stage would multiply the shuffled bytes. The hits are
    joined back to their records on the unique (page id, position) of each
    record.
    """
    refs = asset_candidates(assets.select("page_id", "position", "public_id"), code_form(sessions))
    hits = refs.select("code", "page_id", "position").join(session_codes(sessions), "code", "left_semi")
    return hits.join(assets, ["page_id", "position"], "inner")


def join_assets_contains(sessions: DataFrame, assets: DataFrame) -> DataFrame:
    """Left theta join: every session row with every asset record containing its code.

    A session row with no match gives one row with null asset columns.
    Repeated session rows and repeated records each form their own pairs.
    """
    pairs = matched_records(sessions, assets).withColumnRenamed("code", "id")
    return sessions.join(pairs, "id", "left")


def semi_join_assets(sessions: DataFrame, assets: DataFrame) -> DataFrame:
    """Asset records that contain the code of at least one session, each record once."""
    return matched_records(sessions, assets).drop("code").dropDuplicates(["page_id", "position"])


def _asset_struct() -> Column:
    return F.struct(*[F.col(c) for c in schemas.ASSET_FIELDS])


def code_matches(sessions: DataFrame, assets: DataFrame, with_list: bool = True) -> DataFrame:
    """Per distinct session code: matched records (sorted) and byte/pixel statistics.

    Statistics skip null values; a code whose matched values are all null
    gets total 0 and a null mean. Without the list, bytes and pixels travel in
    the candidate rows, so the assets are read once and no record is joined back.
    """
    aggs = [
        F.count(F.lit(1)).alias("n_assets"),
        F.coalesce(F.sum("bytes").cast("double"), F.lit(0.0)).alias("total_bytes"),
        F.avg("bytes").alias("avg_bytes"),
        F.coalesce(F.sum("pixels").cast("double"), F.lit(0.0)).alias("total_pixels"),
        F.avg("pixels").alias("avg_pixels"),
    ]
    if with_list:
        matched = matched_records(sessions, assets)
        aggs.append(F.sort_array(F.collect_list(_asset_struct())).alias("uploaded_images"))
    else:
        measured = asset_candidates(assets.select("public_id", "bytes", "pixels"), code_form(sessions))
        matched = measured.select("code", "bytes", "pixels").join(session_codes(sessions), "code", "left_semi")
    return matched.groupBy(F.col("code").alias("id")).agg(*aggs)


def attach_matches(sessions: DataFrame, per_code: DataFrame, with_list: bool = True) -> DataFrame:
    """Attach per-code matches to every session row; unmatched rows get an empty list and zeros."""
    joined = sessions.join(per_code, "id", "left")
    matched = F.col("n_assets").isNotNull()
    cols = [
        F.coalesce("n_assets", F.lit(0)).cast("int").alias("n_assets"),
        F.when(matched, F.col("total_bytes")).otherwise(F.lit(0.0)).alias("total_bytes"),
        F.when(matched, F.col("avg_bytes")).otherwise(F.lit(0.0)).alias("avg_bytes"),
        F.when(matched, F.col("total_pixels")).otherwise(F.lit(0.0)).alias("total_pixels"),
        F.when(matched, F.col("avg_pixels")).otherwise(F.lit(0.0)).alias("avg_pixels"),
    ]
    if with_list:
        empty = F.array().cast(schemas.NESTED_ASSETS)
        cols.append(F.coalesce("uploaded_images", empty).alias("uploaded_images"))
    keep = [c for c in sessions.columns]
    return joined.select(*keep, *cols)

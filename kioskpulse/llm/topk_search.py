"""Exact top-k inner-product search by no-random-access aggregation.

Vectors meet queries in groups of bounded size and are read block by block. Within a
block every dimension is a list sorted by component, read from the end that helps a
query. What has been read, plus the best and worst that the unread part can add, bounds
each score from above and below. Reading stops for a query when no outsider can reach its
k-th score, and only then are the remaining scores completed. The k-th score found so
far is carried from block to block; a block that cannot reach it is not read at all.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kioskpulse.llm.tables import written

RESULT = "query_row long, query_id long, vec_id long, score long"
BLOCK = 4096  # vectors in the sorted lists of a block
TOGETHER = 512  # queries that read a block at once
LEAST = -(1 << 62)


def _exact(*tables: np.ndarray) -> tuple[np.ndarray, ...]:
    """The tables as floats where their inner products stay exact, else as they are."""
    most = math.prod(float(np.abs(t).max(initial=0)) for t in tables) * tables[0].shape[1]
    return tuple(t.astype(np.float64) for t in tables) if most < 1 << 52 else tables


def best_by_sorted_lists(
    rows: np.ndarray, queries: np.ndarray, floor: np.ndarray, k: int, shares: tuple[int, ...] = (8, 2, 1)
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, row and score of all pairs that can be among a query's k best and reach its ``floor``, ties included.

    The lists are read to an eighth, to half and to the end, each time for the queries still open.
    """
    n, lists = len(rows), np.sort(rows, axis=0)
    least, most = lists[0], lists[-1]
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    reading = np.flatnonzero(up @ most + down @ least >= floor)
    found = [(np.zeros(0, dtype=np.int64),) * 3]
    for share in shares:
        depth = -(-n // share)
        high, low = lists[n - depth], lists[depth - 1]  # the last component read from either end
        helps, harms, bar = up[reading], down[reading], floor[reading]
        upper = helps @ np.maximum(rows, high).T + harms @ np.minimum(rows, low).T
        if n >= k:
            lower = helps @ np.where(rows >= high, rows, least).T + harms @ np.where(rows <= low, rows, most).T
            bar = np.maximum(bar, np.partition(lower, n - k, axis=1)[:, n - k])
        able = upper >= bar[:, None]
        done = (able.sum(axis=1) <= max(4 * k, n // 64)) | (depth == n)
        query, row = np.nonzero(able & done[:, None])
        scores = upper[query, row] if depth == n else np.einsum("ij,ij->i", queries[reading[query]], rows[row])
        found.append((reading[query], row, scores.astype(np.int64)))
        reading = reading[~done]
        if not len(reading):
            break
    return tuple(np.concatenate(part) for part in zip(*found))


def _first(hits: np.ndarray, k: int) -> np.ndarray:
    """The k first hits (query, vec_id, score) of each query: by score, then by vec_id."""
    hits = hits[np.lexsort((hits[:, 1], -hits[:, 2], hits[:, 0]))]
    return hits[np.arange(len(hits)) - np.searchsorted(hits[:, 0], hits[:, 0]) < k]


def _search(candidates: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    best = np.zeros((0, 3), dtype=np.int64)
    if len(candidates) and len(queries):
        width = max(1, candidates["vector"].map(len).max(), queries["vector"].map(len).max())
        rows, wanted = _exact(*(
            np.array([np.pad(v, (0, width - len(v))) for v in t["vector"]], dtype=np.int64) for t in (candidates, queries)))
        ids, keys, own = candidates["vec_id"].to_numpy(), candidates["row"].to_numpy(), queries["row"].to_numpy()
        floor = np.full(len(wanted), LEAST)
        for start in range(0, len(rows), BLOCK):
            for first in range(0, len(wanted), TOGETHER):
                asked = slice(first, first + TOGETHER)
                # One more than k, as the query itself may be among them.
                query, row, scores = best_by_sorted_lists(rows[start : start + BLOCK], wanted[asked], floor[asked], k + 1)
                query, row = query + first, row + start
                other = keys[row] != own[query]
                best = np.concatenate([best, _first(np.stack([query, ids[row], scores], axis=1)[other], k)])
            best = _first(best, k)
            full = np.bincount(best[:, 0], minlength=len(wanted)) == k
            last = np.full(len(wanted), 1 << 62)
            np.minimum.at(last, best[:, 0], best[:, 2])
            floor = np.where(full, last, LEAST)
    return pd.DataFrame({
        "query_row": queries["row"].to_numpy()[best[:, 0]], "query_id": queries["vec_id"].to_numpy()[best[:, 0]],
        "vec_id": best[:, 1], "score": best[:, 2]}, dtype="int64")


def top_k(vectors: DataFrame, k: int = 5, query_step: int = 50, scale: int = 256, group: int = 65_536) -> DataFrame:
    """The k highest integer inner products of each query with every other row: query_id, rank, vec_id, score.

    Components become floor(scale * x). Queries are the rows whose vec_id is
    divisible by ``query_step``; ties go to the smaller vec_id. Rows with a null
    vec_id, vector or component, or a non-finite component, take no part; a
    shorter vector counts as padded with zeros; repeated rows stay candidates.
    Query rows that share a vec_id each get a result list of their own.
    Each task holds one group of candidates and one of queries, of about ``group`` rows at most.
    """
    x = F.col("embedding")
    sound = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    clean = written(
        vectors.select("vec_id", "embedding").filter(F.col("vec_id").isNotNull() & x.isNotNull() & sound).select(
            F.col("vec_id").cast("long").alias("vec_id"), F.monotonically_increasing_id().alias("row"),
            F.transform(x, lambda v: F.floor(v.cast("double") * scale)).alias("vector")),
        "vectors",
    )
    queries = clean.filter(F.col("vec_id") % query_step == 0)
    across, down = (max(1, math.ceil(t.count() / group)) for t in (clean, queries))
    across = max(across, vectors.sparkSession.sparkContext.defaultParallelism)
    place = F.xxhash64("row")
    candidates = clean.withColumns({
        "a": F.pmod(place, F.lit(across)), "b": F.explode(F.sequence(F.lit(0), F.lit(down - 1)))})
    asked = queries.withColumns({
        "b": F.pmod(place, F.lit(down)).cast("int"), "a": F.explode(F.sequence(F.lit(0).cast("long"), F.lit(across - 1).cast("long")))})
    slots = across * down  # fixed, so that small groups are not merged into few tasks
    best = candidates.repartition(slots, "a", "b").groupBy("a", "b").cogroup(
        asked.repartition(slots, "a", "b").groupBy("a", "b")).applyInPandas(lambda c, q: _search(c, q, k), RESULT)
    rank = F.row_number().over(Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

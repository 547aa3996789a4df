"""Hard-negative mining over Hilbert-ordered blocks with zone maps.

Vectors are sorted along a Hilbert curve and written in blocks of neighbours; a
zone map holds the least and greatest component of each block in every dimension.
Interval arithmetic on a zone map bounds the inner products of a query with the
whole block, so a search for scores in a window reads only blocks whose interval
meets it. Positives are searched first, then one window per positive.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from kioskpulse.llm.tables import written

BLOCK_BITS = 10  # 1,024 vectors to a block
HILBERT_BITS = 4  # a dimension is cut into 16 steps along the curve
LEAST, MOST = -(1 << 62), 1 << 62
HITS = "request long, vec_id long, row long, score long"
FEW = 2048  # queries multiplied with a block at once


def hilbert_keys(grid: np.ndarray, bits: int) -> np.ndarray:
    """Place of each row of whole numbers below 2**bits on the Hilbert curve through them, as sortable bytes."""
    x = grid.astype(np.int64).T.copy()
    bit = 1 << (bits - 1)
    while bit > 1:  # undo the rotations and reflections of the larger cubes
        low = bit - 1
        for axis in x:
            upper = (axis & bit) != 0
            swap = np.where(upper, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(upper, low, swap)
            axis ^= swap
        bit >>= 1
    np.bitwise_xor.accumulate(x, axis=0, out=x)
    turn = np.zeros_like(x[0])
    for place in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> place & 1, (1 << place) - 1, 0)
    x ^= turn
    planes = [(x >> place & 1).T for place in range(bits - 1, -1, -1)]
    return np.packbits(np.concatenate(planes, axis=1).astype(np.uint8), axis=1)


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), dtype=np.int64)
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    return out


def interval(queries: np.ndarray, least: np.ndarray, greatest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of each query's inner products with any vector between ``least`` and ``greatest`` (blocks by row)."""
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    return up @ least.T + down @ greatest.T, up @ greatest.T + down @ least.T


def _products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products: in floating point where it is exact, else in whole numbers."""
    if np.abs(queries).max(initial=0) * np.abs(rows).max(initial=0) * rows.shape[1] < 1 << 53:
        return (queries.astype(np.float64) @ rows.T.astype(np.float64)).astype(np.int64)
    return queries @ rows.T


def _first(hits: np.ndarray, k: int) -> np.ndarray:
    """The k first hits (request, vec_id, row, score) of each request: by score, then by vec_id."""
    hits = hits[np.lexsort((hits[:, 2], hits[:, 1], -hits[:, 3], hits[:, 0]))]
    starts = np.flatnonzero(np.r_[True, hits[1:, 0] != hits[:-1, 0]]) if len(hits) else np.array([], dtype=int)
    place = np.arange(len(hits)) - np.repeat(starts, np.diff(np.r_[starts, len(hits)]))
    return hits[place < k]


def _search_blocks(rows: pd.DataFrame, requests: pd.DataFrame, k: int, width: int) -> pd.DataFrame:
    """The k first vectors in each request's window among some blocks, read one after the other."""
    found = np.empty((0, 4), dtype=np.int64)
    if len(rows) and len(requests):
        requests = requests.sort_values("row").reset_index(drop=True)
        wanted = _matrix(requests["vector"].groupby(requests["row"]).first(), width)
        query = requests.groupby("row").ngroup().to_numpy()
        own, label, same, low, high = (requests[c].to_numpy() for c in ("row", "label", "same", "low", "high"))
        low = low.copy()
        for _, block in rows.groupby("block"):
            vectors, ids, keys, labels = _matrix(block["vector"], width), *(block[c].to_numpy() for c in ("vec_id", "row", "label"))
            bottom, top = interval(wanted, vectors.min(0, keepdims=True), vectors.max(0, keepdims=True))
            meeting = np.flatnonzero((top[query, 0] >= low) & (bottom[query, 0] <= high))
            for start in range(0, len(meeting), FEW):
                asked = meeting[start : start + FEW]
                needed, at = np.unique(query[asked], return_inverse=True)
                scores = _products(wanted[needed], vectors)[at]
                fits = (scores >= low[asked, None]) & (scores <= high[asked, None])
                fits &= (labels == label[asked, None]) == same[asked, None]
                fits &= keys != own[asked, None]
                r, c = np.nonzero(fits)
                found = _first(np.concatenate([found, np.stack([asked[r], ids[c], keys[c], scores[r, c]], axis=1)]), k)
            counts = np.bincount(found[:, 0], minlength=len(requests))
            last = np.full(len(requests), MOST)
            np.minimum.at(last, found[:, 0], found[:, 3])
            low = np.where(counts == k, np.maximum(low, last), low)  # later hits must reach the k-th
        found[:, 0] = requests["request"].to_numpy()[found[:, 0]]
    return pd.DataFrame(found, columns=["request", "vec_id", "row", "score"])


def hilbert_blocks(vectors: DataFrame, scale: int) -> DataFrame:
    """Sound vectors as floor(scale * x), written in Hilbert order with the ``block`` and ``row`` of each."""
    x = F.col("embedding")
    sound = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    whole = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & x.isNotNull() & sound).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
        F.transform(x, lambda v: F.floor(v.cast("double") * scale)).alias("vector"))
    span = whole.agg(F.min(F.array_min("vector")), F.max(F.array_max("vector")), F.max(F.size("vector"))).first()
    least, greatest, width = (v or 0 for v in span)

    @pandas_udf("binary")
    def place(vector: pd.Series) -> pd.Series:
        steps = (_matrix(vector, max(width, 1)) - least) * (1 << HILBERT_BITS) // (greatest - least + 1)
        keys = hilbert_keys(np.clip(steps, 0, (1 << HILBERT_BITS) - 1), HILBERT_BITS)
        return pd.Series([key.tobytes() for key in keys])

    placed = written(whole.withColumn("place", place("vector")), "placed")
    ordered = placed.repartitionByRange("place", "vec_id").sortWithinPartitions("place", "vec_id")
    numbered = ordered.select("vec_id", "label", "vector", F.monotonically_increasing_id().alias("row"))
    return written(numbered.withColumn("block", F.shiftright("row", BLOCK_BITS)), "blocks")


def _zone_maps(blocks: DataFrame, width: int) -> DataFrame:
    """The least and greatest component of each block in every dimension; missing components count as 0."""
    part = [F.coalesce(F.get("vector", F.lit(d)), F.lit(0)) for d in range(width)]
    return blocks.groupBy("block").agg(F.array(*map(F.min, part)).alias("least"), F.array(*map(F.max, part)).alias("greatest"))


def _own_block_floor(batches, k: int, width: int):
    """For each query, the k-th best score among same-label rows of its own block: no better rows are lost below it."""
    for batch in batches:
        for _, block in batch.groupby("block"):
            asked = block[block["asked"]]
            if len(asked):
                requests = pd.DataFrame({"request": asked["row"], "row": asked["row"], "vector": asked["vector"],
                                         "label": asked["label"], "same": True, "low": LEAST, "high": MOST})
                found = _search_blocks(block, requests, k, width)
                scores = found.groupby("request")["score"].agg(["size", "min"])
                floor = scores["min"].where(scores["size"] == k, LEAST).reindex(asked["row"], fill_value=LEAST)
                yield asked[["row", "vec_id", "label", "vector"]].assign(low=floor.to_numpy())


def search_windows(blocks: DataFrame, zones: DataFrame, requests: DataFrame, k: int, width: int, group: int = 65_536) -> DataFrame:
    """The k first vectors with a score between ``low`` and ``high`` for each request: request, rank, vec_id, row, score.

    Requests carry the query's row, vector and label and whether hits share that
    label (``same``). A group of requests reads the blocks whose interval meets
    one of its windows; every task holds one such group and a bounded set of blocks.
    """
    chunks, maps, tasks = (max(1, math.ceil(t.count() / size)) for t, size in ((requests, group), (zones, 4096), (blocks, group)))
    tasks = max(tasks, blocks.sparkSession.sparkContext.defaultParallelism)
    requests = requests.withColumn("chunk", F.pmod(F.xxhash64("row"), F.lit(chunks)))

    def spread(table: DataFrame, name: str, count: int) -> DataFrame:
        return table.withColumn(name, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long"))))

    def meeting(zone: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(zone) or not len(asked):
            return pd.DataFrame({"chunk": [], "block": []}, dtype="int64")
        bottom, top = np.full(len(zone), False), np.stack(zone["greatest"])
        least = np.stack(zone["least"])
        low, high = asked["low"].to_numpy()[:, None], asked["high"].to_numpy()[:, None]
        queries = _matrix(asked["vector"], width)
        for start in range(0, len(queries), FEW):
            part = slice(start, start + FEW)
            under, over = interval(queries[part], least, top)
            bottom |= ((over >= low[part]) & (under <= high[part])).any(axis=0)
        return pd.DataFrame({"chunk": asked["chunk"].iloc[0], "block": zone["block"][bottom]})

    keyed = spread(zones, "chunk", chunks).withColumn("part", F.pmod(F.xxhash64("block"), F.lit(maps)))
    reads = keyed.groupBy("chunk", "part").cogroup(spread(requests, "part", maps).groupBy("chunk", "part")).applyInPandas(
        meeting, "chunk long, block long")
    read = blocks.join(reads, "block").withColumn("task", F.pmod(F.xxhash64("block"), F.lit(tasks)))
    keys = ("chunk", "task")
    slots = chunks * tasks  # fixed, so that small groups are not merged into few tasks
    hits = (
        read.repartition(slots, *keys).groupBy(*keys)
        .cogroup(spread(requests, "task", tasks).repartition(slots, *keys).groupBy(*keys))
        .applyInPandas(lambda r, q: _search_blocks(r, q, k, width), HITS))
    rank = F.row_number().over(Window.partitionBy("request").orderBy(F.desc("score"), "vec_id", "row"))
    return hits.withColumn("rank", rank).filter(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, k: int = 5, step: int = 100, scale: int = 256, share: int = 80) -> DataFrame:
    """The k hardest negatives of each anchor and positive.

    Anchors are the rows whose vec_id is divisible by ``step``; their positives are the
    k best inner products among other rows of the same label. A positive's negatives are
    the k best rows of other labels that score from ``share`` percent of its score up to
    all of it. Components count as floor(scale * x); ties go to the smaller vec_id.
    Columns: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    Rows with a null vec_id, label, vector or component, or a non-finite component, take
    no part; shorter vectors count as padded with zeros. Repeated rows are candidates
    and anchors of their own. Positives without a fitting row give no result.
    """
    blocks = hilbert_blocks(vectors.select("vec_id", "label", "embedding"), scale)
    width = max(blocks.agg(F.max(F.size("vector"))).first()[0] or 0, 1)
    zones = written(_zone_maps(blocks, width), "zones")
    anchors = written(
        blocks.withColumn("asked", F.col("vec_id") % step == 0).mapInPandas(
            lambda batches: _own_block_floor(batches, k, width), "row long, vec_id long, label long, vector array<long>, low long"),
        "anchors")
    asked = anchors.select(F.col("row").alias("request"), "row", "vector", "label", F.lit(True).alias("same"), "low",
                           F.lit(MOST).alias("high"))
    positives = search_windows(blocks, zones, asked, k, width).select(
        F.col("request").alias("anchor"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"), "rank")
    pairs = written(
        positives.join(anchors.drop("low"), F.col("anchor") == F.col("row")).select(
            F.monotonically_increasing_id().alias("request"), "row", "vector", "label", F.col("vec_id").alias("anchor_id"), "positive_id", "positive_score"),
        "positives")
    score = F.col("positive_score")
    least = score * share  # in hundredths, brought up to the next whole score
    windows = pairs.select(
        "request", "row", "vector", "label", F.lit(False).alias("same"),
        ((least + F.pmod(-least, F.lit(100))) / 100).cast("long").alias("low"), score.alias("high")).filter("low <= high")
    negatives = search_windows(blocks, zones, windows, k, width)
    return negatives.select("request", "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score")).join(
        pairs.select("request", "anchor_id", "positive_id", "positive_score"), "request").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")

"""Near-duplicate detection with BagMinHash signatures, banding and exact verification.

A text is the multiset of its five-word shingles. Its signature comes from
Poisson processes over the shingles' weights, in dyadic weight intervals: two
texts agree in a component with the probability of their weighted Jaccard
similarity. Texts that agree in a whole band are compared on their multisets;
links of at least the threshold join documents into classes.

Within a band bucket most texts are joined through one pivot, so large groups
of copies cost a number of comparisons in proportion to their size. Pairs that
the pivots leave apart are then compared unless their parity prints, which never
overstate a difference, rule a link out: no link is lost.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kioskpulse.llm.tables import keep_marked, text_digest, written

SHINGLE = 5
THRESHOLD = 0.8
BANDS, BAND_ROWS = 25, 5
PRINT_WORDS = 16  # 64-bit words of a parity print


def _mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes about half of the output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_bag(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of the lower-cased text, ascending, with their counts; a shorter text is one shingle."""
    words = (text or "").lower().split()
    if not words:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    width = min(SHINGLE, len(words))
    total = np.zeros(len(words) - width + 1, dtype=np.uint64)
    for k in range(width):
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[k : len(words) - width + 1 + k]
    return np.unique(_mix(total), return_counts=True)


def signatures(bags: list[tuple[np.ndarray, np.ndarray]], size: int = BANDS * BAND_ROWS) -> np.ndarray:
    """One row per non-empty bag: for each component, the hash of the earliest Poisson point within the weights.

    Weight interval (w, 2w] of a shingle has its own process of rate w; each
    point falls on one component and one unit of the interval, and counts if
    the shingle's weight covers that unit. Only points early enough to matter
    are drawn, for all texts at once.
    """
    shingles, weights = (np.concatenate(x) for x in zip(*bags))
    owners = np.repeat(np.arange(len(bags)), [len(b[0]) for b in bags])
    levels, base = [(np.arange(len(shingles)), 0, 1)], 1
    while len(own := np.flatnonzero(weights > base)):
        levels.append((own, base, base))
        base *= 2
    at = np.concatenate([own for own, _, _ in levels])
    start, width = (np.repeat([level[k] for level in levels], [len(level[0]) for level in levels]) for k in (1, 2))
    seeds = _mix(shingles[at] + np.uint64(0x632BE59BD9B4E019) * (start + 1).astype(np.uint64))
    owner, weight = owners[at], weights[at]
    horizon = (np.log(size) + 4) / np.bincount(owners, weights=weights)
    result, open_bags = np.zeros((len(bags), size), np.uint64), np.ones(len(bags), bool)
    while open_bags.any():
        alive = np.flatnonzero(open_bags[owner])
        time, drawn, draw = np.zeros(len(alive)), [], 0
        while len(alive):
            draw += 1
            point = _mix(seeds[alive] + np.uint64(draw * 0xD1342543DE82EF95 % 2**64))
            time = time - np.log(((point >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53) / (size * width[alive])
            early = time <= horizon[owner[alive]]
            alive, time, point = alive[early], time[early], point[early]
            place = _mix(point)
            unit = (place >> np.uint64(32)).astype(np.int64) % width[alive]
            inside = start[alive] + unit < weight[alive]
            component = (place & np.uint64(0xFFFFFFFF)).astype(np.int64) % size
            drawn.append((time[inside], point[inside], (owner[alive] * size + component)[inside]))
        times, marks, slots = (np.concatenate(x) for x in zip(*drawn))
        latest_first = np.argsort(-times, kind="stable")
        result.reshape(-1)[slots[latest_first]] = marks[latest_first]
        filled = np.zeros(result.size, bool)
        filled[slots] = True
        open_bags &= ~filled.reshape(result.shape).all(axis=1)
        horizon *= 2  # for the few texts with a component that no point has reached
    return result


@F.arrow_udf(T.StructType([T.StructField("bag", T.BinaryType()), T.StructField("buckets", T.ArrayType(T.LongType()))]))
def sketch(texts: pa.Array) -> pa.Array:
    """Digest of the shingle multiset, and the hash of each signature band; null without any word."""
    digests: list[bytes | None] = []
    buckets: list[np.ndarray | None] = []
    waiting: list[tuple[np.ndarray, np.ndarray]] = []

    def finish() -> None:
        """Fill in the buckets of the texts that wait for them."""
        if waiting:
            bands = signatures(waiting).reshape(len(waiting), BANDS, BAND_ROWS)
            total = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), bands.shape[:2])
            for k in range(BAND_ROWS):
                total = _mix(total * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, k])
            buckets.extend(total.view(np.int64))
            waiting.clear()

    held = 0
    for text in texts:
        shingles, counts = shingle_bag(text.as_py())
        if len(shingles):
            digests.append(xxhash.xxh3_128_digest(shingles.tobytes() + counts.tobytes()))
            waiting.append((shingles, counts))
            held += len(shingles)
        if not len(shingles) or held > 200_000:
            finish()
            held = 0
        if not len(shingles):
            digests.append(None)
            buckets.append(None)
    finish()
    return pa.StructArray.from_arrays([pa.array(digests, pa.binary()), pa.array(buckets, pa.list_(pa.int64()))], ["bag", "buckets"])


@F.arrow_udf(T.StructType([T.StructField("items", T.ArrayType(T.LongType())), T.StructField("parity", T.ArrayType(T.LongType()))]))
def shingle_items(texts: pa.Array) -> pa.Array:
    """The shingle multiset as a set, and its parity print.

    The second, third ... occurrence of a shingle is an item of its own. Bit i of
    the print tells whether an odd number of items falls on cell i. Two prints
    differ in at most as many bits as the sets differ in items.
    """
    bags, prints = [], []
    for text in texts:
        shingles, counts = shingle_bag(text.as_py())
        occurrence = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        items = _mix(np.repeat(shingles, counts) + occurrence.astype(np.uint64))
        cells = np.bincount((items % np.uint64(64 * PRINT_WORDS)).astype(np.int64), minlength=64 * PRINT_WORDS)
        bags.append(items.view(np.int64))
        prints.append(np.packbits((cells % 2).astype(np.uint8)).view(np.int64))
    lists = pa.list_(pa.int64())
    return pa.StructArray.from_arrays([pa.array(bags, lists), pa.array(prints, lists)], ["items", "parity"])


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node: columns node, label, from undirected edges a, b.

    Every step takes the smallest label among neighbours and then the label of
    that label, which shortens chains; it ends when nothing changes.
    """
    both = written(edges.union(edges.select("b", "a")).distinct().toDF("node", "other"), "edges")
    labels, total, before = both.groupBy("node").agg(F.least("node", F.min("other")).alias("label")), None, None
    while True:
        seen = Observation()
        labels = written(labels.observe(seen, F.sum(F.col("label").cast("decimal(38,0)")).alias("total")), "labels")
        total, before = seen.get["total"], total
        if total == before:  # labels only ever fall
            return labels
        near = both.join(labels.withColumnRenamed("node", "other"), "other").select("node", "label")
        least = near.union(labels).groupBy("node").agg(F.min("label").alias("near"))
        labels = least.join(labels.withColumnRenamed("node", "near"), "near").select("node", F.least("near", "label").alias("label"))


def _compared(pairs: DataFrame, bags: DataFrame) -> DataFrame:
    """The pairs (a, b) with the weighted Jaccard similarity of their multisets."""
    items = bags.select("node", "items")
    sides = pairs.join(items.toDF("a", "items_a"), "a").join(items.toDF("b", "items_b"), "b")
    shared = F.size(F.array_intersect("items_a", "items_b"))
    return sides.select("a", "b", (shared / (F.size("items_a") + F.size("items_b") - shared)).alias("similarity"))


def link_classes(members: DataFrame, bags: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Label (node, label) of every node that a link joins to another of its buckets.

    members: node, bucket; bags: node, items, parity. First every node is compared
    with the pivot of each of its buckets: the member that meets most others, in
    a group of copies mostly the original. Then all pairs of a bucket that are
    still in different classes are compared, unless their prints differ in more
    bits than two linked sets of their sizes may differ in items.
    """
    sizes = members.groupBy("bucket").agg(F.count("*").alias("n"))
    reach = written(members.join(sizes, "bucket").groupBy("node").agg(F.sum("n").alias("reach")), "reach")
    pivots = written(
        members.join(reach, "node").groupBy("bucket").agg(F.max_by("node", F.struct("reach", "node")).alias("pivot")), "pivots")
    pairs = members.join(pivots, "bucket").filter("node != pivot").select(F.col("node").alias("a"), F.col("pivot").alias("b"))
    compared = written(_compared(pairs.distinct(), bags), "compared")
    linked = F.col("similarity") >= threshold
    labels = connected_components(compared.filter(linked).select("a", "b"))

    def classes_by_bucket() -> DataFrame:
        return written(
            members.join(labels, "node", "left").select("node", "bucket", F.coalesce("label", "node").alias("label")), "state")

    # A second pivot from the class of the first takes in most of what the first has missed.
    state = classes_by_bucket()
    taken = pivots.join(state.withColumnRenamed("node", "pivot"), ["bucket", "pivot"]).select("bucket", F.col("label").alias("taken"))
    joined = state.join(written(taken, "taken"), "bucket")
    second = joined.filter("label = taken").groupBy("bucket").agg(F.max_by("node", F.xxhash64("node")).alias("second"))
    outside = joined.filter("label != taken").join(written(second, "second"), "bucket")
    links = _compared(outside.select(F.col("node").alias("a"), F.col("second").alias("b")).distinct(), bags).filter(linked)
    kept_links = labels.filter("node != label").select("node", "label")
    labels = connected_components(links.select("a", "b").union(kept_links))

    state = classes_by_bucket()
    apart = written(
        state.groupBy("bucket").agg(F.min("label").alias("least"), F.max("label").alias("most"))
        .filter("least != most").select("bucket"), "apart")
    if apart.isEmpty():
        return labels
    words = [f"p{i}" for i in range(PRINT_WORDS)]
    prints = bags.select("node", F.size("items").alias("size"), *(F.col("parity")[i].alias(w) for i, w in enumerate(words)))
    left = written(state.join(apart, "bucket").join(prints, "node"), "left")
    first, second = (
        left.select("bucket", *(F.col(c).alias(f"{c}_{side}") for c in ("node", "label", "size", *words))) for side in "ab")
    allowed = (F.col("size_a") + F.col("size_b")) * ((1 - threshold) / (1 + threshold)) + 1e-9
    differing = [F.bit_count(F.col(f"{w}_a").bitwiseXOR(F.col(f"{w}_b"))) for w in words]
    # Cheapest first: the sizes alone, then a quarter of the print, then all of it.
    possible = (F.abs(F.col("size_a") - F.col("size_b")) <= allowed) & (sum(differing[::4]) <= allowed) & (sum(differing) <= allowed)
    pairs = first.join(second, (first["bucket"] == second["bucket"]) & (F.col("label_a") < F.col("label_b")) & possible)
    pairs = pairs.select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct()
    links = _compared(pairs, bags).filter(linked).select("a", "b")
    return connected_components(links.union(labels.filter("node != label").select("node", "label")))


def near_duplicates(docs: DataFrame, threshold: float = THRESHOLD, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document row: doc_id, class_id, class_size, kept, text_sha256.

    Documents linked directly or through others form a class, named by the
    largest doc_id in it, which is the one that stays. A text without words
    (null or blank) is alone; repeated rows and equal texts share a class.
    """
    body = docs[text_col]
    rows = written(
        docs.select(docs[id_col].alias("doc_id"), F.monotonically_increasing_id().alias("row"),
                    text_digest(body).alias("text_sha256"), sketch(body).alias("sketch"))
        .select("doc_id", "row", "text_sha256", "sketch.bag", "sketch.buckets"),
        "sketches",
    )
    first = F.min(F.struct("row", "doc_id", "text_sha256", "buckets"))
    nodes = written(
        rows.filter("bag is not null").groupBy("bag").agg(first.alias("first"))
        .select("bag", F.col("first.row").alias("node"), "first.doc_id", "first.text_sha256", "first.buckets"),
        "nodes",
    )
    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared = written(members.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1").select("bucket"), "shared")
    members = written(members.join(shared, "bucket").select("node", "bucket"), "members")
    wanted = nodes.join(members.select("node").distinct(), "node").select(
        "node", F.col("doc_id").alias("wanted_id"), F.col("text_sha256").alias("wanted_sha"))
    wanted = written(wanted, "wanted")
    texts = docs.select(docs[id_col].alias("doc_id"), body.alias("body"), text_digest(body).alias("sha"))
    bags = written(
        texts.join(wanted, texts["doc_id"].eqNullSafe(wanted["wanted_id"]) & (texts["sha"] == wanted["wanted_sha"]))
        .select("node", shingle_items("body").alias("bag")).select("node", "bag.items", "bag.parity"),
        "bags",
    )
    labels = link_classes(members, bags, threshold)
    named = written(nodes.join(labels, "node", "left").select("bag", F.coalesce("label", "node").alias("label")), "named")
    placed = written(
        rows.join(named, "bag", "left").select("doc_id", "row", "text_sha256", F.coalesce("label", "row").alias("label")), "placed")
    classes = written(
        placed.groupBy("label").agg(F.max(F.struct("doc_id", "row")).alias("keeper"), F.count("*").alias("class_size")), "classes")
    return placed.join(classes, "label").select(
        "doc_id", F.col("keeper.doc_id").alias("class_id"), "class_size", (F.col("keeper.row") == F.col("row")).alias("kept"),
        "text_sha256")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with one of each near-duplicate class, columns unchanged."""
    return keep_marked(docs, near_duplicates(docs, id_col=id_col, text_col=text_col), id_col, text_col)

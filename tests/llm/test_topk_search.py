"""Vector search against brute force, and when query rows share an id."""

from __future__ import annotations

import numpy as np
import pytest

from kioskpulse.llm.topk_search import BLOCK, best_by_sorted_lists, top_k


def test_query_rows_with_one_id_are_ranked_apart(spark):
    rows = [(0, [1.0, 0.0]), (0, [0.0, 1.0]), (1, [3.0, 0.0]), (2, [2.0, 0.0]), (3, [0.0, 3.0]), (4, [0.0, 2.0])]
    found = top_k(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), k=2, scale=1).collect()
    assert sorted(map(tuple, found)) == [(0, 1, 1, 3), (0, 1, 3, 3), (0, 2, 2, 2), (0, 2, 4, 2)]


@pytest.mark.parametrize("spread", [1, 40])
def test_sorted_lists_lose_no_row_that_can_be_among_the_best(spread):
    rng = np.random.default_rng(spread)
    rows, queries = rng.integers(-spread, spread + 1, (700, 6)), rng.integers(-spread, spread + 1, (30, 6))
    queries[0] = 0
    scores = queries @ rows.T
    kth = np.sort(scores, axis=1)[:, -5]
    floor = np.where(np.arange(30) % 3 == 0, kth + 1, -(10**9))
    query, row, found = best_by_sorted_lists(rows, queries, floor, 5)
    assert np.array_equal(found, scores[query, row])
    wanted = {(q, r) for q, r in zip(*np.nonzero(scores >= np.maximum(kth, floor)[:, None]))}
    assert wanted <= set(zip(query.tolist(), row.tolist()))


def test_best_rows_of_several_blocks(spark):
    # Clusters, one vector repeated in a third of all rows, and more rows than one block holds.
    rng = np.random.default_rng(2)
    n = 2 * BLOCK + 100
    vectors = (rng.normal(size=(20, 8))[rng.integers(0, 20, n)] + rng.normal(size=(n, 8)) / 4).astype(np.float32)
    vectors[::3] = vectors[0]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found = sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in top_k(table.coalesce(1), query_step=500).collect())
    whole = np.floor(vectors.astype(np.float64) * 256).astype(np.int64)
    expected = []
    for query in range(0, n, 500):
        scores = whole @ whole[query]
        order = [i for i in np.lexsort((np.arange(n), -scores)) if i != query][:5]
        expected += [(query, rank, i, scores[i]) for rank, i in enumerate(order, 1)]
    assert found == expected

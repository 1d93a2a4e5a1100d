"""Vector searches against brute force on random vectors with odd rows."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerline.llm.inner_product import top_inner_products
from ledgerline.llm.learned_neighbours import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, score string"


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(9)
    rows = [(k, rng.normal(size=12).astype("f4").tolist(), "x") for k in range(900)]
    rows += [(900 + k, rows[0][1], None) for k in range(25)]  # ties
    odd = [(2000, None, None), (2100, [1.0, None] * 6, None), (2200, [float("nan")] * 12, None),
           (2300, [0.0] * 12, None), (2400, [], None), (None, rows[1][1], None), (2500, [1.0, 2.0], None)]
    return spark.createDataFrame(rows + odd, SCHEMA), rows


def test_inner_products_match_brute_force(spark, vectors):
    table, rows = vectors
    rows = [*rows, (2300, [0.0] * 12, None)]
    ids = np.array([row[0] for row in rows])
    whole = np.floor(np.array([row[1] for row in rows]) * 1024).astype(int)
    want = set()
    for k in np.flatnonzero(ids % 100 == 0):
        scores = whole @ whole[k]
        order = [j for j in np.lexsort((ids, -scores)) if j != k][:10]
        want |= {(ids[k], rank, ids[j], scores[j]) for rank, j in enumerate(order, 1)}
    assert {tuple(row) for row in top_inner_products(table).collect()} == want
    assert top_inner_products(table.limit(0)).count() == 0


def test_neighbours_reach_nine_tenths_recall(spark, vectors):
    table, rows = vectors
    ids = np.array([row[0] for row in rows])
    points = np.array([row[1] for row in rows])
    got = nearest_neighbours(table).collect()
    hits = []
    for k in np.flatnonzero(ids % 100 == 0):
        distance = np.sqrt(((points - points[k]) ** 2).sum(1))
        want = {ids[j] for j in [j for j in np.lexsort((ids, distance)) if j != k][:10]}
        mine = sorted((row.rank, row.vec_id, row.score) for row in got if row.query_id == ids[k])
        assert [row[0] for row in mine] == list(range(1, 11))
        assert all(score == pytest.approx(distance[list(ids).index(v)], rel=1e-12)
                   for _, v, score in mine)
        hits.append(len(want & {v for _, v, _ in mine}) / 10)
    assert np.mean(hits) >= 0.9
    assert nearest_neighbours(table.limit(0)).count() == 0


def test_large_components_are_summed_exactly(spark):
    rng = np.random.default_rng(1)
    points = rng.choice([-1, 1], (120, 6)) * rng.uniform(39_000, 41_000, (120, 6)).astype("f4")
    table = spark.createDataFrame([(k, [float(x) for x in point]) for k, point in enumerate(points)],
                                  "vec_id long, embedding array<float>")
    whole = [[int(np.floor(1024 * float(x))) for x in point] for point in points]
    want = set()
    for query in (0, 100):
        scores = [(-sum(a * b for a, b in zip(whole[query], other)), k)
                  for k, other in enumerate(whole) if k != query]
        want |= {(query, rank, k, -score) for rank, (score, k) in enumerate(sorted(scores)[:10], 1)}
    assert {tuple(row) for row in top_inner_products(table).collect()} == want


def test_uneven_clusters_fill_every_query(spark):
    rng = np.random.default_rng(6)
    sizes = [4, 5, 6, 8, 17, 60, 100]
    points = np.concatenate([50 * rng.normal(size=8) + rng.normal(size=(n, 8)) for n in sizes])
    table = spark.createDataFrame([(k, [float(x) for x in point]) for k, point in enumerate(points)],
                                  "vec_id long, embedding array<float>")
    found = nearest_neighbours(table, query_step=1)
    counts = {row["query_id"]: row["count"] for row in found.groupBy("query_id").count().collect()}
    assert counts == {k: 10 for k in range(sum(sizes))}

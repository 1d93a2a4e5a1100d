"""Near-duplicate vectors against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerline.llm import range_graph
from ledgerline.llm.range_graph import audited_recall, near_duplicates, pruned_graph, units, walk

SCHEMA = "vec_id long, embedding array<float>, label int, id string, links int"


def all_pairs(rows: list[tuple], least: float) -> set:
    """Links and groups by comparing every pair of vectors."""
    near = {row[0]: set() for row in rows}
    usable = [(i, np.array(v, float), label) for i, v, label, *_ in rows
              if v and label is not None and None not in v and np.isfinite(np.array(v, float)).all()
              and any(v)]
    for k, (i, v, label) in enumerate(usable):
        for j, w, other in usable[k + 1:]:
            if label == other and len(v) == len(w) and \
                    v @ w / np.sqrt((v @ v) * (w @ w)) >= least:
                near[i].add(j)
                near[j].add(i)
    found = set()
    for i in near:
        group, left = {i}, [i]
        while left:
            new = near[left.pop()] - group
            group |= new
            left += new
        found.add((i, len(near[i]), min(group), i == min(group)))
    return found


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(4)
    rows = []
    for centre in rng.normal(size=(60, 12)):
        for size in [1, 1, 2, 5, 30][:int(rng.integers(1, 6))]:
            label = int(rng.integers(0, 3))
            rows += [(centre + 0.05 * rng.normal(size=12), label) for _ in range(size)]
            centre = centre + rng.normal(size=12)
    rows += [(rows[3][0], rows[3][1])] * 40  # copies
    ids = rng.permutation(len(rows)) * 3
    found = [(int(i), [float(x) for x in np.float32(v)], label, "x", 1)
             for i, (v, label) in zip(ids, rows)]
    one = found[0][1]
    odd = [None, [], [0.0] * 12, [None, *one[1:]], [float("nan"), *one[1:]], [float("inf"), *one[1:]],
           one[:5], one[:5], [1e-30 * x for x in one], one]
    return found + [(10_000 + k, v, None if k == len(odd) - 1 else found[0][2], None, None)
                    for k, v in enumerate(odd)]


def test_links_equal_all_pairs(spark, vectors):
    found = near_duplicates(spark.createDataFrame(vectors, SCHEMA), 0.98)
    assert {tuple(row) for row in found.collect()} == all_pairs(vectors, 0.98)
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_many_clusters_and_slices(spark, vectors, monkeypatch):
    monkeypatch.setattr(range_graph, "GRAPH_ROWS", 64)
    found = {tuple(row) for row in near_duplicates(spark.createDataFrame(vectors, SCHEMA)).collect()}
    exact = all_pairs(vectors, 0.98)
    assert sum(row[1] for row in found) >= 0.95 * sum(row[1] for row in exact)
    counts = {row[0]: row[1] for row in exact}
    assert all(row[1] <= counts[row[0]] for row in found)


def test_walk_finds_whole_ranges():
    rng = np.random.default_rng(8)
    rows = np.concatenate([rng.normal(size=(500, 16)),
                           rng.normal(size=16) + 0.02 * rng.normal(size=(300, 16))])
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    graph = pruned_graph(rows, 24, 1.2)
    pairs = {(int(a), int(b)) for q, r in walk(rows, np.full(len(rows), -1), rows, graph, 16, 0.98)
             for a, b in zip(q, r)}
    exact = set(zip(*np.nonzero(rows @ rows.T >= 0.98)))
    assert pairs <= exact and len(pairs) >= 0.95 * len(exact)


def test_audit_notices_missing_links(spark):
    rows = spark.createDataFrame([("a", k, 1, [1.0, k / 100]) for k in range(8)],
                                 "label string, id long, copies long, vector array<double>")
    links = spark.createDataFrame([(k, 0, 7) for k in range(4)], "id long, other long, links long")
    assert audited_recall(rows, links, 0.98) == 0.5
    assert np.allclose(units(rows.toArrow()["vector"])[0], [1, 0])

"""Approximate nearest neighbours with a learned partition of the vectors.

The neighbour graph of a sample is cut into parts of equal size with few edges
between them, and a small classifier learns which parts hold a vector's
neighbours. It sends every vector to its most probable part and every query to
several, where exact distances decide.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import materialized
from .vector_scan import best_matches, first_k, usable_vectors


def neighbour_graph(sample: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` nearest other rows of each row, by brute force in blocks."""
    squares = (sample ** 2).sum(1)
    near = []
    for start in range(0, len(sample), 256):
        block = sample[start:start + 256]
        distance = squares - 2 * block @ sample.T
        distance[np.arange(len(block)), np.arange(start, start + len(block))] = np.inf
        near.append(np.argpartition(distance, min(k, len(sample) - 1) - 1, axis=1)[:, :k])
    return np.concatenate(near)


def balanced_parts(sample: np.ndarray, near: np.ndarray, parts: int, rounds: int = 25) -> np.ndarray:
    """A part for each row: equal sizes, and few graph edges between parts.

    Starts from slices along the main direction of the data. In each round, all
    rows count their neighbours in each part, and those with the clearest
    preference choose first, until a part is full.
    """
    _, axes = np.linalg.eigh(np.cov(sample.T))
    part = np.empty(len(sample), int)
    part[np.argsort(sample @ axes[:, -1], kind="stable")] = \
        np.arange(len(sample)) * parts // len(sample)
    room = -(-len(sample) // parts)
    for _ in range(rounds):
        votes = np.zeros((len(sample), parts))
        for column in near.T:
            votes[np.arange(len(sample)), part[column]] += 1
            np.add.at(votes, (column, part), 1)
        votes[np.arange(len(sample)), part] += 0.5
        ranked = np.sort(votes, axis=1)
        free, new = np.full(parts, room), np.empty_like(part)
        for row in np.argsort(ranked[:, -2] - ranked[:, -1], kind="stable"):
            choice = int(np.argmax(np.where(free > 0, votes[row], -1)))
            new[row] = choice
            free[choice] -= 1
        if (new == part).all():
            break
        part = new
    return part


@dataclass
class Router:
    """A softmax classifier from vectors to parts, and how many parts a query searches."""

    weights: np.ndarray
    bias: np.ndarray
    probes: int

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        return vectors @ self.weights + self.bias


def fit_router(sample: np.ndarray, parts: int, neighbours: int, target_recall: float,
               steps: int = 400) -> Router:
    """Learn the parts from ``sample`` and take as many probes as its own rows need."""
    near = neighbour_graph(sample, neighbours)
    part = balanced_parts(sample, near, parts)
    wanted = np.zeros((len(sample), parts))
    for column in near.T:
        wanted[np.arange(len(sample)), part[column]] += 1
    wanted[np.arange(len(sample)), part] += 1
    wanted /= wanted.sum(1, keepdims=True)
    router = Router(np.zeros((sample.shape[1], parts)), np.zeros(parts), parts)
    moments = [np.zeros_like(router.weights), np.zeros_like(router.bias)]
    squares = [np.zeros_like(router.weights), np.zeros_like(router.bias)]
    for step in range(1, steps + 1):  # Adam on the cross entropy
        scores = router.scores(sample)
        odds = np.exp(scores - scores.max(1, keepdims=True))
        error = (odds / odds.sum(1, keepdims=True) - wanted) / len(sample)
        for k, (value, slope) in enumerate(((router.weights, sample.T @ error),
                                            (router.bias, error.sum(0)))):
            moments[k] = 0.9 * moments[k] + 0.1 * slope
            squares[k] = 0.99 * squares[k] + 0.01 * slope ** 2
            value -= 0.1 * (moments[k] / (1 - 0.9 ** step)) / (
                np.sqrt(squares[k] / (1 - 0.99 ** step)) + 1e-9)
    scores = router.scores(sample)
    order = np.argsort(np.argsort(-scores, axis=1), axis=1)  # the turn at which a part is searched
    turn = np.stack([order[np.arange(len(sample)), scores.argmax(1)[column]] for column in near.T])
    reached = [(turn < probes).mean() for probes in range(1, parts + 1)]
    router.probes = 1 + int(np.argmax(np.array(reached) >= target_recall))
    return router


def nearest_in_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray,
                     vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` nearest vectors of each query in one shard, by exact Euclidean distance."""
    squares = (vectors ** 2).sum(1)
    found_q, found_v, found_s = [], [], []
    for row, (query_id, query) in enumerate(zip(query_ids, queries)):
        others = np.flatnonzero(ids != query_id)
        if not len(others):
            continue
        about = (squares - 2 * (vectors @ query) + query @ query)[others]
        if len(others) > k:  # rounding can't move a vector by more than this margin
            margin = 1e-9 * (1 + np.abs(about).max() + squares.max())
            others = others[about <= np.partition(about, k - 1)[k - 1] + margin]
        distance = np.sqrt(((vectors[others] - query) ** 2).sum(1))
        best = first_k(distance, ids[others], k)
        found_q.append(np.full(len(best), row))
        found_v.append(others[best])
        found_s.append(distance[best])
    if not found_q:
        return np.empty(0, int), np.empty(0, int), np.empty(0)
    return np.concatenate(found_q), np.concatenate(found_v), np.concatenate(found_s)


def nearest_neighbours(vectors: DataFrame, k: int = 10, query_step: int = 100, parts: int = 16,
                       sample_rows: int = 4096, target_recall: float = 0.97) -> DataFrame:
    """About the ``k`` nearest vectors of each query by Euclidean distance.

    Queries are the rows whose ``vec_id`` is divisible by ``query_step``,
    candidates all rows but the query's own. Returns ``query_id, rank, vec_id,
    score`` with the exact distance as score, ties to the smaller id. The index
    is fitted to ``sample_rows`` vectors (those with the lowest hash of their
    id) and holds every vector. A query searches as many of the ``parts`` as
    the sample's own neighbours need for ``target_recall``, and further ones until
    they hold ``k`` others. Rows without an id and
    vectors that are null, empty, zero or hold null or non-finite components
    take no part; of rows with the same id, the smallest vector counts; vectors
    of another length than the sample's most common one are compared among
    themselves; an empty table gives an empty result.
    """
    rows = materialized(usable_vectors(vectors).where(F.exists("vector", lambda x: x != 0)),
                        "vectors")
    sample = [row["vector"] for row in
              rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).collect()]
    lengths = [len(vector) for vector in sample]
    dims = max(set(lengths), key=lambda n: (lengths.count(n), n), default=0)
    fitted = np.array([vector for vector in sample if len(vector) == dims])
    router = (fit_router(fitted, parts, k, target_recall) if len(fitted) > 10 * parts
              else Router(np.zeros((dims, 1)), np.zeros(1), 1))
    others = router.weights.shape[1]  # the part of vectors of other lengths

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def likely_parts(column: pd.Series) -> pd.Series:
        same = column.map(len) == dims
        found = pd.Series([[others]] * len(column), index=column.index)
        if same.any():
            scores = router.scores(np.stack(column[same].to_list()))
            ranked = np.argsort(-scores, axis=1, kind="stable")
            found[same] = pd.Series(ranked.tolist(), index=column.index[same])
        return found

    placed = materialized(rows.withColumn("parts", likely_parts("vector")), "placed-vectors")
    home = placed.select(F.col("parts")[0].alias("part"), "vec_id", "vector")
    held = {row["part"]: row["count"] for row in home.groupBy("part").count().collect()}
    sizes = F.array(*[F.lit(held.get(part, 0)) for part in range(others + 1)])  # a number for each part
    # The first parts that are too small together, the query itself included.
    short = F.expr(f"""size(filter(transform(sequence(1, size(parts)), n -> aggregate(
        slice(parts, 1, n), 0L, (held, part) -> held + sizes[part])), held -> held <= {k}))""")
    queries = (placed.where(F.col("vec_id") % query_step == 0).withColumn("sizes", sizes)
               .withColumn("searched", F.greatest(short + 1, F.lit(router.probes)))
               .select(F.explode(F.slice("parts", F.lit(1), F.col("searched"))).alias("part"),
                       "vec_id", "vector"))
    return best_matches(home, queries, lambda *block: nearest_in_block(*block, k), k,
                        "double", highest=False)

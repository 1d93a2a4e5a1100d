"""Exact search for the highest inner products, with MaxScore pruning."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .vector_scan import best_matches, first_k, usable_vectors

# Dimensions that are probed between two looks at which vectors still compete.
PROBED = 8


def max_score_search(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray,
                     vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` highest inner products of whole-number vectors in one shard, per query.

    Dimensions are the terms, and a posting list holds all vectors' components
    in one dimension. In a shard, a dimension adds between ``low`` and ``high``
    to a score. Dimensions are ordered by that range. The last ones are
    non-essential: a vector at its lowest in all others can't reach the score
    to beat even at its highest in these. Essential lists are read for all
    vectors, the others only for those whose bound still competes. Sums are exact:
    in double precision below 2**53, which is fastest, else in 64-bit integers.
    """
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0))
    number = np.float64 if largest * vectors.shape[1] < 2 ** 53 else np.int64
    lists = np.ascontiguousarray(vectors.T, dtype=number)
    least, most = lists.min(1), lists.max(1)
    found_q, found_v, found_s = [], [], []
    for row, (query_id, query) in enumerate(zip(query_ids, queries.astype(number))):
        ends = np.stack((query * least, query * most))
        low, high = ends.min(0), ends.max(0)
        order = np.argsort(low - high, kind="stable")
        ahead = np.append(np.cumsum(high[order][::-1])[::-1], number(0))  # the most that is to come
        behind = np.append(number(0), np.cumsum(low[order]))
        others = ids != query_id
        wanted = min(k, int(others.sum()))
        if not wanted:
            continue
        start = order[:PROBED]
        scores = query[start] @ lists[start]
        # The score to beat: the k-th of the vectors that begin best.
        seeds = first_k(np.where(others, -scores, np.inf), ids, wanted)
        to_beat = (query @ lists[:, seeds]).min()
        essential = max(PROBED, int(np.argmax(behind + ahead < to_beat))
                        if (behind + ahead < to_beat).any() else len(order))
        rest = order[PROBED:essential]
        if len(rest):
            scores = scores + query[rest] @ lists[rest]
        alive = np.flatnonzero(others & (scores + ahead[min(essential, len(order))] >= to_beat))
        scores = scores[alive]
        for at in range(essential, len(order), PROBED):
            probed = order[at:at + PROBED]
            scores = scores + query[probed] @ lists[np.ix_(probed, alive)]
            competing = scores + ahead[min(at + PROBED, len(order))] >= to_beat
            alive, scores = alive[competing], scores[competing]
        best = first_k(-scores, ids[alive], k)
        found_q.append(np.full(len(best), row))
        found_v.append(alive[best])
        found_s.append(scores[best])
    if not found_q:
        return np.empty(0, int), np.empty(0, int), np.empty(0, np.int64)
    return (np.concatenate(found_q), np.concatenate(found_v),
            np.concatenate(found_s).astype(np.int64))


def top_inner_products(vectors: DataFrame, k: int = 10, scale: int = 1024,
                       query_step: int = 100) -> DataFrame:
    """The ``k`` vectors with the highest inner product with each query.

    Each component x counts as floor(scale * x). Queries are the rows whose
    ``vec_id`` is divisible by ``query_step``, candidates all rows but the
    query's own. Returns ``query_id, rank, vec_id, score``, ties to the smaller
    id, all candidates if there are fewer than ``k``. Rows without an id and
    vectors that are null, empty or hold null or non-finite components take no
    part; of rows with the same id, the smallest vector counts; vectors of
    different length never match; an empty table gives an empty result.
    """
    whole = F.transform("vector", lambda x: F.floor(x * F.lit(float(scale))))
    rows = usable_vectors(vectors).select(F.lit(0).alias("part"), "vec_id", whole.alias("vector"))
    queries = rows.where(F.col("vec_id") % query_step == 0)
    return best_matches(rows, queries, lambda *block: max_score_search(*block, k), k,
                        "long", highest=True)

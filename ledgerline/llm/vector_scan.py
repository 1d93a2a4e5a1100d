"""Scans of queries against all vectors, in blocks that fit a task."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

# Most vectors of a shard and most queries of a block, which meet in one task.
SHARD_ROWS = 4096
BLOCK_ROWS = 1024

# (query ids, queries, vector ids, vectors) -> (query row numbers, vector row numbers, scores)
Kernel = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray],
                  tuple[np.ndarray, np.ndarray, np.ndarray]]


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) of the rows that can be compared.

    Rows without an id and vectors that are null, empty or hold null or
    non-finite components are left out. Of rows that share an id, the smallest
    vector counts.
    """
    values = F.col("embedding").cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return (vectors.select(F.col("vec_id").cast("long"), values.alias("vector"))
            .where(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & finite)
            .groupBy("vec_id").agg(F.min("vector").alias("vector")))


def _dealt(key: Column, parts: Column) -> Column:
    return F.pmod(F.xxhash64(key), parts).cast("int")


def matrix(table: pa.Table, column: str) -> np.ndarray:
    """The equally long arrays of a column as rows of a matrix."""
    values = table[column].combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def best_matches(candidates: DataFrame, queries: DataFrame, kernel: Kernel, k: int,
                 score_type: str, highest: bool) -> DataFrame:
    """The ``k`` best candidates of each query: ``query_id, rank, vec_id, score``.

    Both tables have ``part`` (int), ``vec_id`` and ``vector``; a query has a
    row for each part to search. Candidates of a part are dealt to shards and
    queries to blocks; each task scores one block against one shard with
    ``kernel``, which returns at least the ``k`` best of each query there, and
    the shards' results are merged by rank. Only vectors of equal length meet.
    Ties go to the smaller ``vec_id``, and a query never finds its own id.
    """
    spark = candidates.sparkSession
    sizes = {row["part"]: row["count"] for row in candidates.groupBy("part").count().collect()}
    blocks = max(1, -(-queries.select("vec_id").distinct().count() // BLOCK_ROWS))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shard_rows = max(32, min(SHARD_ROWS, sum(sizes.values()) // tasks))
    shards = spark.createDataFrame(
        [(part, -(-size // shard_rows)) for part, size in sizes.items()],
        "part int, shards int")  # a row for each part
    left = (candidates.join(F.broadcast(shards), "part")
            .withColumn("shard", _dealt(F.col("vec_id"), F.col("shards")))
            .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
            .select("part", "shard", "block", F.size("vector").alias("dims"), "vec_id", "vector"))
    right = (queries.join(F.broadcast(shards), "part")
             .withColumn("block", _dealt(F.col("vec_id"), F.lit(blocks)))
             .withColumn("shard", F.explode(F.expr("sequence(0, shards - 1)")))
             .select(F.col("part").alias("q_part"), F.col("shard").alias("q_shard"),
                     F.col("block").alias("q_block"), F.size("vector").alias("q_dims"),
                     F.col("vec_id").alias("query_id"), F.col("vector").alias("query")))
    kind = pa.int64() if score_type == "long" else pa.float64()

    def score(vectors: pa.Table, asked: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not len(vectors) or not len(asked):
            return pa.table([pa.array([], pa.int64()), pa.array([], pa.int64()),
                             pa.array([], kind)], names)
        query_ids, ids = asked["query_id"].to_numpy(), vectors["vec_id"].to_numpy()
        q, v, scores = kernel(query_ids, matrix(asked, "query"), ids, matrix(vectors, "vector"))
        return pa.table([pa.array(query_ids[q]), pa.array(ids[v]), pa.array(scores, kind)], names)

    keys = ["part", "shard", "block", "dims"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*(f"q_{key}" for key in keys))).applyInArrow(
        score, f"query_id long, vec_id long, score {score_type}")
    order = F.col("score").desc() if highest else F.col("score").asc()
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(order, "vec_id"))
    return (found.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def first_k(order: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` smallest values of ``order``, ties by smaller id."""
    if len(order) > k:
        kept = np.flatnonzero(order <= np.partition(order, k - 1)[k - 1])
    else:
        kept = np.arange(len(order))
    return kept[np.lexsort((ids[kept], order[kept]))[:k]]

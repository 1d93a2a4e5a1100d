"""Mixing the sources of a corpus to target weights.

Words are counted per source, the targets follow from the weights, and each
document is repeated at its source's rate: the whole part of the rate always,
the fraction by a coin that a hash of the document decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ..session import materialized


def word_count(text: str) -> Column:
    """How many runs of characters other than ASCII white space the text has; 0 for null."""
    count = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    return F.coalesce(count, F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """``sources`` (one row per source) with the weights dealt in turn by code point, null last."""
    order = W.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn)
                              .cast("double"))


def source_targets(sources: DataFrame, max_rate: float) -> DataFrame:
    """Adds ``target``: each source's words in the mix.

    ``sources`` has one row per source with ``source_size`` and ``weight``.
    The targets add up to all words and are proportional to the weights, but
    none exceeds ``max_rate`` times its source's size; what a source cannot
    take is shared out among the others by weight. Sources reach their limit
    in the order of limit to weight, so running sums over that order find the
    one level at which all targets add up. A source without words or with no
    weight gets 0. If even all limits stay below the total, each source gets
    its limit.
    """
    limit = F.col("source_size") * F.lit(float(max_rate))
    fullness = F.when(F.col("weight") > 0, F.col("limit") / F.col("weight"))
    order = W.orderBy(F.col("fullness").asc_nulls_last(), F.col("source").asc_nulls_last())
    before = order.rowsBetween(W.unboundedPreceding, -1)
    onward = order.rowsBetween(0, W.unboundedFollowing)
    everything = W.rowsBetween(W.unboundedPreceding, W.unboundedFollowing).partitionBy()
    level = ((F.sum("source_size").over(everything)
              - F.coalesce(F.sum(F.when(F.col("weight") > 0, F.col("limit"))
                                 .otherwise(0.0)).over(before), F.lit(0.0)))
             / F.sum("weight").over(onward))
    with_level = (sources.withColumn("limit", limit).withColumn("fullness", fullness)
                  .withColumn("level", F.when(F.col("weight") > 0, level)))
    # The first source that the level at its place does not fill sets the level for all others.
    common = F.min(F.when(F.col("level") <= F.col("fullness"),
                          F.struct("fullness", "source", "level"))).over(everything)["level"]
    target = F.when(F.col("weight") > 0,
                    F.least("limit", F.coalesce(common * F.col("weight"), F.col("limit"))))
    return (with_level.withColumn("target", F.coalesce(target, F.lit(0.0)))
            .drop("limit", "fullness", "level"))


def source_rates(docs: DataFrame, weights: DataFrame | tuple[float, ...],
                 max_rate: float = 3.0) -> DataFrame:
    """One row per source: ``source``, ``source_size``, ``weight``, ``target`` and ``rate``.

    ``weights`` is a table of ``source`` and ``weight`` (missing sources weigh
    0) or a tuple that is dealt to the sources in turn by name.
    """
    sources = (docs.select("source", word_count("text").alias("size"))
               .groupBy("source").agg(F.sum("size").alias("source_size")))
    if isinstance(weights, tuple):
        sources = cyclic_weights(sources, weights)
    else:
        given = weights.select(F.col("source").alias("named"), F.col("weight").cast("double"))
        sources = (sources.join(given, F.col("source").eqNullSafe(F.col("named")), "left")
                   .drop("named").fillna(0.0, ["weight"]))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    return source_targets(sources, max_rate).withColumn("rate", rate)


def with_copies(docs: DataFrame, weights: DataFrame | tuple[float, ...],
                max_rate: float = 3.0, seed: int = 0) -> DataFrame:
    """``docs`` with ``mix_source_size``, ``mix_target`` and ``mix_copies``.

    ``mix_copies`` is the whole part of target / source size, plus one with a
    probability equal to the fraction; a hash of the seed, doc_id and text
    decides, so reruns agree and equal rows get equal copies. The table of
    sources, one short row each, is written first: Spark then knows its size
    when it chooses the join, broadcasts a small one and shuffles a large one,
    splitting hot sources.
    """
    rates = materialized(source_rates(docs, weights, max_rate).select(
        F.col("source").alias("mix_source"), F.col("source_size").alias("mix_source_size"),
        F.col("target").alias("mix_target"), F.col("rate").alias("mix_rate")), "source-rates")
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 52)) / F.lit(float(1 << 52))
    whole = F.floor("mix_rate")
    extra = F.when(draw < F.col("mix_rate") - whole, 1).otherwise(0)
    return (docs.join(rates, F.col("source").eqNullSafe(F.col("mix_source")))
            .withColumn("mix_copies", (whole + extra).cast("long"))
            .drop("mix_source", "mix_rate"))


def mixed_documents(docs: DataFrame, weights: DataFrame | tuple[float, ...],
                    max_rate: float = 3.0, seed: int = 0) -> DataFrame:
    """What the mix takes of each document, one row per row of ``docs``.

    Returns ``doc_id``, ``size`` (words), ``source_size`` and ``target`` (words
    of its source in the corpus and in the mix) and ``taken`` (words the mix
    takes of the document, repeats counted). Null texts have size 0, the null
    source is a source of its own, other columns are ignored, and an empty
    table gives an empty result.
    """
    needed = docs.select("doc_id", "text", "source")
    return with_copies(needed, weights, max_rate, seed).select(
        "doc_id", word_count("text").alias("size"), F.col("mix_source_size").alias("source_size"),
        F.col("mix_target").alias("target"),
        (word_count("text") * F.col("mix_copies")).alias("taken"))


def repeated_documents(docs: DataFrame, weights: DataFrame | tuple[float, ...],
                       max_rate: float = 3.0, seed: int = 0) -> DataFrame:
    """The mix itself: the rows of ``docs`` with all their columns, each as often as it is taken.

    A source without words is not in the mix. Column names starting with
    ``mix_`` are reserved.
    """
    mixed = with_copies(docs, weights, max_rate, seed).where("mix_copies > 0")
    return (mixed.withColumn("mix_copy", F.explode(F.expr("sequence(1L, mix_copies)")))
            .select(*[F.col(f"`{name}`") for name in docs.columns]))

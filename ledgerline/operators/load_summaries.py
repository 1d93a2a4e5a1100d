"""Small summaries stored with each load, from which the profile of any period follows.

A summary has exact counts and two mergeable sketches per column: one of the distinct
values, one of the distribution of amounts. Its size doesn't depend on the load's rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ..functions.parsing import parse_amount
from ..session import materialized
from ..sources.sinks import overwrite_partitions

# Sizes of the sketches: distinct counts err by about 1%, ranks by less than 1%.
DISTINCT_LG_SIZE = 14
RANK_SIZE = 800


def summaries_by_load(rows: DataFrame, columns: Sequence[str], amount: str = "amount") -> DataFrame:
    """One row per ``load_date`` and column: counts, sketches and a hash of the load's ``content``."""
    def summary(i: int, name: str) -> Column:
        return F.struct(F.lit(name).alias("column_name"), F.col("row_count"), F.col("content"),
                        F.col(f"nulls_{i}").alias("null_count"),
                        F.col(f"values_{i}").alias("distinct_values"),
                        (F.col("amounts") if name == amount else F.lit(None).cast("binary"))
                        .alias("amounts"))

    measures = []
    for i, name in enumerate(columns):
        value = F.concat(F.lit("="), F.col(name))  # sketches pass over empty strings
        measures += [F.count_if(F.col(name).isNull()).alias(f"nulls_{i}"),
                     F.hll_sketch_agg(value, F.lit(DISTINCT_LG_SIZE)).alias(f"values_{i}")]
    content = F.sum(F.xxhash64(*columns).cast("decimal(38,0)")).cast("string").alias("content")
    number = parse_amount(amount).cast("double")
    return (rows.groupBy("load_date")
            .agg(F.count("*").alias("row_count"), content, *measures,
                 F.kll_sketch_agg_double(number, F.lit(RANK_SIZE)).alias("amounts"))
            .select("load_date", F.inline(F.array(*[summary(i, n) for i, n in enumerate(columns)]))))


def store_summaries(spark: SparkSession, rows: DataFrame, columns: Sequence[str], path: str) -> None:
    """Store the summary of every load in ``rows``, replacing that of an earlier delivery.

    A load whose rows are the same as before keeps its stored summary.
    """
    new = summaries_by_load(rows, columns)
    try:
        stored = spark.read.parquet(path).select("load_date", "column_name", "content", "row_count")
    except AnalysisException:
        stored = None
    if stored is not None:
        new = new.join(materialized(stored, "stored-summaries"), stored.columns, "left_anti")
    overwrite_partitions(materialized(new, "load-summaries"), path, ["load_date"])


def period_profile(summaries: DataFrame, period: Column) -> DataFrame:
    """Counts, distinct values and median amount per ``period`` and column, from summaries alone.

    ``period`` is computed from ``load_date``. Row and null counts are exact; distinct
    counts are within 5%, and exact up to 100; at least 48% of the amounts lie on either
    side of the median, which is null without amounts and for other columns.
    """
    merged = summaries.groupBy(period.alias("period"), "column_name").agg(
        F.sum("row_count").alias("row_count"), F.sum("null_count").alias("null_count"),
        F.hll_sketch_estimate(F.hll_union_agg("distinct_values")).alias("approx_distinct"),
        F.kll_merge_agg_double("amounts").alias("amounts"))
    # An empty sketch has no median, and asking it for one is an error.
    median = F.when(F.kll_sketch_get_n_double("amounts") > 0,
                    F.kll_sketch_get_quantile_double("amounts", F.lit(0.5)))
    return merged.select("period", "column_name", "row_count", "null_count", "approx_distinct",
                         median.alias("approx_median"))

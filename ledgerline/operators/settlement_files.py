"""Checks of gateway settlement files before they are reconciled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_faults(settlements: DataFrame, feed: DataFrame) -> DataFrame:
    """Each settlement row with ``faults``, the names of all that apply.

    ``repeated_key``: its transaction id and gateway occur more than once, in
    whichever file. ``null_amount``: it has no amount. ``unknown_id``: no
    transaction of ``feed`` has its id.
    """
    repeated = (settlements.groupBy(F.col("transaction_id").alias("_id"),
                                    F.col("gateway").alias("_gateway"))
                .count().where(F.col("count") > 1))
    known = feed.select(F.col("transaction_id").alias("_known")).distinct()
    same_key = (F.col("transaction_id").eqNullSafe(F.col("_id"))
                & F.col("gateway").eqNullSafe(F.col("_gateway")))
    marked = (settlements.join(repeated, same_key, "left")
              .join(known, F.col("transaction_id") == F.col("_known"), "left"))
    faults = F.array_compact(F.array(
        F.when(F.col("count").isNotNull(), F.lit("repeated_key")),
        F.when(F.col("amount").isNull(), F.lit("null_amount")),
        F.when(F.col("_known").isNull(), F.lit("unknown_id"))))
    return marked.select(*[settlements[c] for c in settlements.columns], faults.alias("faults"))


def file_gate(marked: DataFrame, max_pct: float = 5.0) -> DataFrame:
    """Counts of faults per settlement file, and whether the file may be reconciled.

    ``marked`` comes from :func:`with_faults`. A file is held back (HALT) when
    more than ``max_pct`` % of its rows have a fault.
    """
    def having(fault: str):
        return F.count_if(F.array_contains("faults", fault))

    counts = marked.groupBy("settlement_file").agg(
        F.count(F.lit(1)).alias("row_count"), having("repeated_key").alias("repeated_keys"),
        having("null_amount").alias("null_amounts"), having("unknown_id").alias("unknown_ids"),
        F.count_if(F.size("faults") > 0).alias("rejected_rows"))
    halted = F.col("rejected_rows") * 100 > F.col("row_count") * F.lit(max_pct)
    return counts.withColumn("verdict", F.when(halted, "HALT").otherwise("PASS"))


def split_by_gate(marked: DataFrame, gate: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of passed files, as delivered, and rows of halted files with their faults."""
    halted = gate.where(F.col("verdict") == "HALT").select(F.col("settlement_file").alias("_file"))
    same_file = F.col("settlement_file").eqNullSafe(F.col("_file"))
    return (marked.join(halted, same_file, "left_anti").drop("faults"),
            marked.join(halted, same_file, "left_semi"))

"""Which text columns refer to columns of other tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def column_links(tables: Mapping[str, DataFrame], min_values: int = 10,
                 min_pct: float = 90) -> DataFrame:
    """Pairs of string columns of different tables where the second has most values of the first.

    Values are compared exactly; null and blank ones don't count. Each distinct value is
    reduced to the set of columns that hold it, and equal sets are counted together
    before columns are paired, so pairs cost nothing per row.
    """
    columns = [(table, name) for table, df in tables.items()
               for name, kind in df.dtypes if kind == "string"]

    def values(table: str, df: DataFrame) -> DataFrame:
        cells = [F.struct(F.lit(number).alias("column"), F.col(f"`{name}`").alias("value"))
                 for number, (owner, name) in enumerate(columns) if owner == table]
        return df.select(F.inline(F.array(*cells))).where(F.col("value").rlike(r"\S")).distinct()

    held = reduce(DataFrame.union, [values(table, df) for table, df in tables.items()
                                    if any(owner == table for owner, _ in columns)])
    sets = (held.groupBy("value").agg(F.sort_array(F.collect_set("column")).alias("columns"))
            .groupBy("columns").agg(F.count("*").alias("n")))
    pairs = (sets.select("columns", "n", F.explode("columns").alias("from"))
             .select("from", "n", F.explode("columns").alias("to"))
             .groupBy("from", "to").agg(F.sum("n").alias("found_values")))
    itself = F.when(F.col("from") == F.col("to"), F.col("found_values"))
    names = F.array(*[F.struct(F.lit(table).alias("table"), F.lit(name).alias("column"))
                      for table, name in columns])
    links = pairs.select(names[F.col("from")].alias("from"), names[F.col("to")].alias("to"), "found_values",
                         F.max(itself).over(Window.partitionBy("from")).alias("distinct_values"))
    pct = 100 * F.col("found_values") / F.col("distinct_values")
    return (links.where((F.col("from.table") != F.col("to.table")) & (F.col("distinct_values") >= min_values)
                        & (F.col("found_values") * 100 >= F.col("distinct_values") * min_pct))
            .select(F.col("from.table").alias("from_table"), F.col("from.column").alias("from_column"),
                    F.col("to.table").alias("to_table"), F.col("to.column").alias("to_column"),
                    "distinct_values", "found_values", pct.alias("found_pct")))

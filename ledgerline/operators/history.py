"""Type 2 history of customer spend segments.

A customer's trailing-window spend changes only on days when a completed
transaction enters the window (its date) or leaves it (its date plus the
window length). The history is therefore built from those events alone: a
running sum per customer in event order gives the spend on every event day,
and a version starts wherever the segment differs from the previous event
day. No customer x day grid is materialized, and each customer's events are
at most two per business day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import COMPLETED, MONEY
from ..session import materialized
from .feeds import segment_of


def segment_history(silver: DataFrame, start: dt.date, end: dt.date,
                    days: int = 30) -> DataFrame:
    """Versions of each customer's segment over daily snapshots ``start..end``.

    A customer enters the snapshots on the first date with any Silver row
    (never before ``start``); a day without completed spend in the window is
    Low. ``valid_to`` is the next version's ``valid_from`` (exclusive) and
    null for the current version.
    """
    first, last = F.lit(start).cast("date"), F.lit(end).cast("date")
    rows = materialized(silver.where(F.col("customer_id").isNotNull())
                        .select("customer_id", "status", "amount", "transaction_date"), "spend")
    spend = (rows.where(F.col("status") == COMPLETED)
                 .groupBy("customer_id", "transaction_date")
                 .agg(F.sum("amount").alias("amt")))
    enters = spend.select("customer_id", F.col("transaction_date").alias("day"), F.col("amt"))
    leaves = spend.select("customer_id", F.date_add("transaction_date", days).alias("day"),
                          (-F.col("amt")).alias("amt"))
    appear = (rows.groupBy("customer_id").agg(F.min("transaction_date").alias("first_seen"))
                  .where(F.col("first_seen") <= last)
                  .select("customer_id", F.greatest("first_seen", first).alias("day"),
                          F.lit(0).cast(MONEY).alias("amt")))
    deltas = (enters.unionByName(leaves).unionByName(appear)
                    .where(F.col("day") <= last)
                    .groupBy("customer_id", "day").agg(F.sum("amt").alias("delta")))
    by_day = Window.partitionBy("customer_id").orderBy("day")
    running = deltas.withColumn(
        "spend", F.sum("delta").over(by_day.rowsBetween(Window.unboundedPreceding, 0)))
    starts = (running.join(appear.select("customer_id", F.col("day").alias("_entry")),
                           "customer_id", "inner")
                     .where(F.col("day") >= F.col("_entry"))
                     .withColumn("segment", segment_of(F.col("spend")))
                     .withColumn("_prev", F.lag("segment").over(by_day))
                     .where(F.col("_prev").isNull() | (F.col("_prev") != F.col("segment"))))
    return (starts.withColumn("valid_to", F.lead("day").over(by_day))
                  .select("customer_id", "segment", F.col("day").alias("valid_from"),
                          "valid_to", F.col("valid_to").isNull().alias("is_current")))


def extend_history(history: DataFrame, silver: DataFrame, start: dt.date, last: dt.date,
                   end: dt.date, days: int = 30, restated: DataFrame | None = None) -> DataFrame:
    """``history``, made for the snapshots ``start..last``, with those up to ``end`` added.

    Only transactions of the new days, and those that leave the window on them, are
    read. Of the stored versions only the current ones of customers with such
    transactions can change: one is closed where the segment changes, and goes on where
    it doesn't. Customers in ``restated`` (``customer_id``), whose transactions up to
    ``last`` were corrected since, get a whole new history.
    """
    kept = history
    if restated is not None:
        restated = restated.select("customer_id").distinct()
        kept = history.join(restated, "customer_id", "left_anti")
    day = last + dt.timedelta(days=1)
    recent = silver.where(F.col("transaction_date").between(day - dt.timedelta(days=days), end))
    if restated is not None:
        recent = recent.join(restated, "customer_id", "left_anti")
    fresh = materialized(segment_history(recent, day, end, days), "new-versions")

    touched = fresh.select("customer_id").distinct()
    current = kept.where("is_current")
    by_start = Window.partitionBy("customer_id").orderBy("valid_from")
    versions = ["customer_id", "segment", "valid_from"]
    merged = (current.join(touched, "customer_id", "left_semi").select(*versions)
              .unionByName(fresh.select(*versions))
              .withColumn("_prev", F.lag("segment").over(by_start))
              .where("_prev IS NULL OR _prev != segment")
              .withColumn("valid_to", F.lead("valid_from").over(by_start))
              .select(*versions, "valid_to", F.col("valid_to").isNull().alias("is_current")))
    result = (kept.where("NOT is_current").unionByName(current.join(touched, "customer_id", "left_anti"))
              .unionByName(merged))
    if restated is not None:
        result = result.unionByName(
            segment_history(silver.join(restated, "customer_id", "left_semi"), start, end, days))
    return result

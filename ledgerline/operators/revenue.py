"""Revenue over time: weekly briefing, category dashboard and restatements."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ..functions.metrics import count_status, failed_count, pct_half_up, pct_raw, revenue
from ..schemas import COMPLETED, MONEY
from .silver import LINEAGE_TIE_BREAKERS, SILVER_TIE_BREAKERS, filter_valid, with_parsed


def _money_sum(name: str) -> Column:
    return F.coalesce(F.sum(name), F.lit(0)).cast(MONEY)


def weekly_briefing(silver: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per week (Monday to Sunday) with transactions up to ``as_of``.

    Revenue is compared with the calendar week before; a week whose
    predecessor had no revenue has no change. The top merchant has the most
    completed revenue, ties going to the lowest id.
    """
    week = F.date_trunc("week", "transaction_date").cast("date")
    # Summing per merchant first spreads a busy week over many tasks.
    by_merchant = (silver.where(F.col("transaction_date") <= F.lit(as_of))
                   .groupBy(week.alias("week_start"), "merchant_id")
                   .agg(revenue().alias("revenue"), F.count(F.lit(1)).alias("txns"),
                        failed_count().alias("failed")))
    leader = F.min(F.when((F.col("revenue") > 0) & F.col("merchant_id").isNotNull(),
                          F.struct(-F.col("revenue"), "merchant_id")))
    weeks = by_merchant.groupBy("week_start").agg(
        _money_sum("revenue").alias("total_revenue"), F.sum("txns").alias("txn_count"),
        F.sum("failed").alias("failed"), leader["merchant_id"].alias("top_merchant_id"))
    # The calendar bounds this window: 52 rows a year.
    in_order = W.orderBy("week_start")
    week_before = F.lag("week_start").over(in_order) == F.date_sub("week_start", 7)
    before = F.when(week_before, F.lag("total_revenue").over(in_order))
    reliability = (F.when(F.col("txn_count") == 1, "UNRELIABLE")
                   .when(F.col("txn_count") == 2, "WEAK").otherwise("ACCEPTABLE"))
    return weeks.withColumn("before", before).select(
        "week_start", "total_revenue", "txn_count",
        pct_half_up("failed", "txn_count").alias("failure_rate_pct"),
        pct_raw(F.col("total_revenue") - F.col("before"), "before").alias("revenue_change_pct"),
        "top_merchant_id", reliability.alias("reliability"))


def category_dashboard(silver: DataFrame, category: str) -> DataFrame:
    """Revenue, completed count and failure rate of one merchant category.

    ``level`` tells rows per month and payment method, per month, and the
    total, which is there even if the category has no transactions. Every
    rate is taken from counts of transactions, never averaged from rates.
    """
    month = F.trunc("transaction_date", "month")
    methods = (silver.where(F.col("category") == F.lit(category))
               .groupBy(month.alias("month"), "payment_method")
               .agg(revenue().alias("revenue"), count_status(COMPLETED).alias("completed"),
                    failed_count().alias("failed"), F.count(F.lit(1)).alias("txns")))
    sums = [_money_sum("revenue").alias("revenue"),
            *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("completed", "failed", "txns")]]
    levels = [methods.withColumn("level", F.lit("method")),
              methods.groupBy("month").agg(*sums).withColumn("level", F.lit("month")),
              methods.agg(*sums).withColumn("level", F.lit("total"))]
    rows = levels[0]
    for level in levels[1:]:
        rows = rows.unionByName(level, allowMissingColumns=True)
    return rows.select("level", "month", "payment_method", F.col("revenue").alias("total_revenue"),
                       pct_half_up("failed", "txns").alias("failure_rate_pct"),
                       F.col("completed").alias("completed_transaction_count"))


def revenue_restatements(bronze: DataFrame) -> DataFrame:
    """Every change that a load made to a business date's completed revenue.

    A transaction counts with its latest valid version loaded so far, so a
    load can add to a date, correct it, or move revenue to another date. A
    date's changes add up to its revenue after all loads.
    """
    valid = filter_valid(with_parsed(bronze))
    # The smallest struct is the version that Silver keeps.
    version = F.struct((-F.unix_micros("ingestion_timestamp")).alias("newest"),
                       *SILVER_TIE_BREAKERS, *LINEAGE_TIE_BREAKERS)
    loaded = valid.groupBy("transaction_id", "load_date").agg(F.min(version).alias("version"))
    loads = W.partitionBy("transaction_id").orderBy("load_date")
    kept = loaded.withColumn("after", F.min("version").over(
        loads.rowsBetween(W.unboundedPreceding, W.currentRow)))
    replaced = kept.withColumn("before", F.lag("after").over(loads))

    def counted(name: str, sign: int) -> Column:
        amount = F.when(F.col(name)["status"] == COMPLETED, F.col(name)["amount"] * sign)
        return F.struct(F.col(name)["transaction_date"].alias("transaction_date"),
                        amount.cast(MONEY).alias("amount"))

    moves = replaced.select("load_date", F.inline(F.array(counted("before", -1),
                                                          counted("after", 1))))
    changes = (moves.where(F.col("amount").isNotNull())
               .groupBy("transaction_date", "load_date")
               .agg(F.sum("amount").cast(MONEY).alias("change")).where(F.col("change") != 0))
    so_far = (W.partitionBy("transaction_date").orderBy("load_date")
              .rowsBetween(W.unboundedPreceding, W.currentRow))
    after = F.sum("change").over(so_far).cast(MONEY)
    return changes.withColumn("revenue_after", after).select(
        "transaction_date", "load_date",
        (F.col("revenue_after") - F.col("change")).cast(MONEY).alias("revenue_before"),
        "revenue_after", "change")

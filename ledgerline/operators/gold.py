"""Silver -> Gold aggregates.

Each Gold table is a single ``groupBy().agg()``: Spark computes partial
aggregates before the shuffle, so a merchant or day holding a large share of
the rows is combined map-side instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.metrics import (count_status, failed_count, pct_half_up, revenue,
                                 round_money, total_amount)
from ..schemas import COMPLETED, FAILED, MONEY

MERCHANT_ATTRS = ["merchant_id", "merchant_name", "category", "city"]


def merchant_performance(silver: DataFrame) -> DataFrame:
    """All-time performance per merchant id (null ids form one group).

    Name, category and city depend only on the id, so grouping by them adds
    no groups.
    """
    return (silver.groupBy(*MERCHANT_ATTRS)
                  .agg(revenue().alias("total_revenue"),
                       F.count(F.lit(1)).alias("txn_count"),
                       failed_count().alias("_failed"))
                  .withColumn("failure_rate_pct", pct_half_up("_failed", "txn_count"))
                  .drop("_failed"))


def merchant_performance_daily(silver: DataFrame) -> DataFrame:
    """Merchant performance per merchant and business date (``report_date``)."""
    return (silver.groupBy(*MERCHANT_ATTRS, F.col("transaction_date").alias("report_date"))
                  .agg(revenue().alias("total_revenue"),
                       F.count(F.lit(1)).alias("txn_count"),
                       failed_count().alias("_failed"))
                  .withColumn("failure_rate_pct", pct_half_up("_failed", "txn_count"))
                  .select(*MERCHANT_ATTRS, "report_date", "total_revenue", "txn_count",
                          "failure_rate_pct"))


def daily_summary(silver: DataFrame) -> DataFrame:
    """One row per business date with revenue, counts and exact distinct counts."""
    return (silver.groupBy(F.col("transaction_date").alias("report_date"))
                  .agg(revenue().alias("total_revenue"),
                       F.count(F.lit(1)).alias("total_txns"),
                       F.count_distinct("customer_id").alias("unique_customers"),
                       F.count_distinct("merchant_id").alias("unique_merchants"),
                       failed_count().alias("_failed"))
                  .withColumn("failure_rate_pct", pct_half_up("_failed", "total_txns"))
                  .drop("_failed"))


def customer_spend(silver: DataFrame, *by: str) -> DataFrame:
    """COMPLETED spend per customer and payment method, and per ``by`` if given."""
    completed = silver.where(F.col("status") == COMPLETED)
    return (completed.groupBy("customer_id", "payment_method", *by)
                     .agg(F.sum("amount").alias("spent"),
                          F.count(F.lit(1)).alias("n"),
                          F.min("transaction_date").alias("first_date"),
                          F.max("transaction_date").alias("last_date")))


def ltv_from_spend(spend: DataFrame) -> DataFrame:
    """Lifetime value per customer from one row per customer and payment method."""
    # Highest count first, then the lowest method name: min over (-n, method).
    best = F.min(F.when(F.col("payment_method").isNotNull(),
                        F.struct((-F.col("n")).alias("neg_n"), F.col("payment_method"))))
    return (spend.groupBy("customer_id")
                 .agg(F.sum("spent").cast(MONEY).alias("total_spent"),
                      F.sum("n").alias("total_txns"),
                      F.min("first_date").alias("first_txn_date"),
                      F.max("last_date").alias("last_txn_date"),
                      best.alias("_best"))
                 .select("customer_id", "total_spent", "total_txns",
                         (F.col("total_spent").cast("double") / F.col("total_txns"))
                         .alias("avg_txn_value"),
                         "first_txn_date", "last_txn_date",
                         F.col("_best.payment_method").alias("preferred_payment_method")))


def customer_ltv(silver: DataFrame) -> DataFrame:
    """Lifetime value per customer over COMPLETED rows only.

    Rows are first reduced to one per (customer, payment method); the second
    aggregate per customer adds them up and picks the preferred method, the
    most frequent non-null one with ties going to the alphabetically lowest.
    No customer's rows are ever collected together.
    """
    return ltv_from_spend(customer_spend(silver))


def merchant_daily_metrics(silver: DataFrame) -> DataFrame:
    """Per business date and merchant over every status: counts and amounts."""
    return (silver.groupBy(F.col("transaction_date").alias("metric_date"), "merchant_id")
                  .agg(F.count(F.lit(1)).alias("total_txns"),
                       total_amount().alias("total_amount"),
                       failed_count().alias("failed_txns"))
                  .withColumn("avg_txn_value",
                              round_money(F.col("total_amount") / F.col("total_txns"))))


def headline_kpis(silver: DataFrame) -> DataFrame:
    """One row: total, failed and completed counts and revenue."""
    return silver.agg(F.count(F.lit(1)).alias("total_txns"),
                      count_status(FAILED).alias("failed_txns"),
                      count_status(COMPLETED).alias("completed_txns"),
                      revenue().alias("total_revenue"))

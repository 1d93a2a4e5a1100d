"""Monthly releases of Silver and Gold."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.metrics import revenue
from ..operators import gold
from ..operators.silver import enrich_merchants, filter_valid, latest_first, with_parsed
from ..schemas import MONEY, SILVER_COLUMNS
from ..session import dropping_copies, materialized, new_work_dir
from ..sources.releases import publish_release, published, released_table
from . import inputs


def monthly_versions(valid: DataFrame) -> DataFrame:
    """The versions of transactions that are the latest at the end of some month.

    ``since`` is the month that brought a version and ``until`` the month that brought a
    better one, null if none did. All months come from one sort of each transaction's
    versions, so the rows are shuffled once, however many releases there are.
    """
    better = (Window.partitionBy("transaction_id").orderBy(*latest_first(valid))
              .rowsBetween(Window.unboundedPreceding, -1))
    return (valid.where("load_date IS NOT NULL").repartition("transaction_id")
            .withColumn("since", F.trunc("load_date", "month"))
            .withColumn("until", F.min("since").over(better))
            .where("until IS NULL OR since < until"))


def publish_months(spark: SparkSession, base_dir: str, root: str, months: Iterable[dt.date]) -> None:
    """Release Silver and the three Gold tables over all loads up to the end of each month."""
    raw_dim = inputs.table(spark, base_dir, "merchant_dim")
    versions = monthly_versions(filter_valid(with_parsed(inputs.transactions_feed(spark, base_dir))))
    with dropping_copies(spark):
        versions = materialized(
            enrich_merchants(versions, inputs.load_merchant_dim(raw_dim), raw_dim)
            .select(*SILVER_COLUMNS, "since", "until"), "versions")
        for month in months:
            silver = (versions.where((F.col("since") <= F.lit(month))
                                     & (F.col("until").isNull() | (F.col("until") > F.lit(month))))
                      .select(*SILVER_COLUMNS))
            publish_release(spark, root, month, {
                "silver_build": silver,
                "gold_merchant_daily": gold.merchant_performance_daily(silver),
                "gold_customer_ltv": gold.customer_ltv(silver),
                "gold_daily_summary": gold.daily_summary(silver)})


def release_totals(spark: SparkSession, root: str) -> DataFrame:
    """Rows and completed revenue of every table of every release, read back."""
    amounts = {"silver_build": revenue(), "gold_merchant_daily": F.sum("total_revenue"),
               "gold_customer_ltv": F.sum("total_spent"), "gold_daily_summary": F.sum("total_revenue")}
    releases = published(spark, root)
    rows = None
    for record in releases:
        for name in record["tables"]:
            totals = released_table(spark, root, name, record["release"]).agg(
                F.count("*").alias("row_count"),
                F.coalesce(amounts[name], F.lit(0)).cast(MONEY).alias("completed_revenue"))
            row = totals.select(F.lit(record["release"]).alias("release_month"),
                                F.lit(name).alias("table_name"), "*",
                                F.lit(record is releases[-1]).alias("is_current"))
            rows = row if rows is None else rows.unionByName(row)
    if rows is None:
        return spark.createDataFrame([], "release_month date, table_name string, row_count long,"
                                         f" completed_revenue {MONEY.simpleString()}, is_current boolean")
    return rows


def gold_releases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish a release for every month with a load, in order, and compare their totals."""
    root = new_work_dir(spark, "releases")
    months = (inputs.transactions_feed(spark, base_dir)
              .select(F.trunc("load_date", "month").alias("month")).distinct().orderBy("month"))
    publish_months(spark, base_dir, root, [row["month"] for row in months.collect()])
    return release_totals(spark, root)

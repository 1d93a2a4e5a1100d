"""The three layers as named catalog tables, and totals that show whether they agree."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.metrics import revenue
from ..operators import gold
from ..operators.column_links import column_links
from ..schemas import MONEY
from ..session import materialized, new_work_dir
from ..sources.sinks import switch_table
from . import core, inputs

log = logging.getLogger(__name__)

DATABASE = "ledgerline"
# The tables whose text columns are compared with each other.
LINKED_TABLES = ("txn_feed", "merchant_dim", "customer_dim", "promotions", "settlements",
                 "fraud_reviews", "job_runs", "error_events")


def publish_layers(spark: SparkSession, bronze: DataFrame, silver: DataFrame,
                   database: str = DATABASE) -> None:
    """Register Bronze, Silver and two Gold tables in ``database``, replacing earlier ones.

    Gold is computed from the published Silver table. A database that doesn't
    exist yet is created below the session's shared folder; create it
    beforehand to choose its place.
    """
    if not spark.catalog.databaseExists(database):
        spark.sql(f"CREATE DATABASE {database} LOCATION '{new_work_dir(spark, 'catalog')}'")

    bronze = switch_table(bronze, f"{database}.bronze_transactions")
    silver = switch_table(silver, f"{database}.silver_transactions")
    log.info("rows dropped between Bronze and Silver: %d", bronze.count() - silver.count())
    switch_table(gold.merchant_performance(silver), f"{database}.gold_merchant_performance")
    switch_table(gold.daily_summary(silver), f"{database}.gold_daily_summary")


def control_totals(spark: SparkSession, database: str = DATABASE) -> DataFrame:
    """Rows, transactions accounted for and completed revenue of each published table."""
    published_revenue = F.coalesce(F.sum("total_revenue"), F.lit(0))
    totals = {
        "bronze_transactions": (F.lit(None), F.lit(None)),
        "silver_transactions": (F.count("*"), revenue()),
        "gold_merchant_performance": (F.coalesce(F.sum("txn_count"), F.lit(0)), published_revenue),
        "gold_daily_summary": (F.coalesce(F.sum("total_txns"), F.lit(0)), published_revenue),
    }
    rows = None
    for name, (transactions, completed) in totals.items():
        row = (spark.table(f"{database}.{name}")
               .agg(F.count("*").alias("row_count"),
                    transactions.cast("long").alias("transactions"),
                    completed.cast(MONEY).alias("completed_revenue"))
               .select(F.lit(name).alias("table_name"), "*"))
        rows = row if rows is None else rows.unionByName(row)
    return rows


def layer_control_totals(spark: SparkSession, base_dir: str,
                         max_reject_pct: float = 5.0) -> DataFrame:
    """Publish the layers, then compare their totals as read back by name.

    The totals are stored, so publishing again doesn't change them afterwards.
    """
    publish_layers(spark, inputs.transactions_feed(spark, base_dir),
                   core.silver_build(spark, base_dir, max_reject_pct))
    return materialized(control_totals(spark), "control-totals")


def join_discovery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which text columns refer to which columns of other tables, and how completely."""
    return column_links({name: inputs.table(spark, base_dir, name) for name in LINKED_TABLES})

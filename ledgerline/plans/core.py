"""Silver and Gold jobs over the stored transaction feed.

Each function takes a session and the folder holding the tables, and
returns the job's result as a DataFrame; nothing is collected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import gold, silver as silver_ops
from ..schemas import SILVER_COLUMNS
from ..sources import sinks
from . import defaults, inputs


def silver_build(spark: SparkSession, base_dir: str, max_reject_pct: float = 5.0) -> DataFrame:
    """Typed, validated, deduplicated and enriched Silver rows.

    The rejection gate runs first (one aggregate pass) and raises before any
    Silver row is produced when more than ``max_reject_pct`` % are rejected.
    """
    bronze = inputs.transactions_feed(spark, base_dir)
    silver_ops.quality_gate(bronze, max_reject_pct)
    raw_dim = inputs.table(spark, base_dir, "merchant_dim")
    silver = silver_ops.build_silver(bronze, silver_ops.load_merchant_dim(raw_dim),
                                     merchants_source=raw_dim)
    return silver.select(*SILVER_COLUMNS)


def silver_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every Bronze row Silver rejects, with all its reasons."""
    return silver_ops.quarantine(inputs.transactions_feed(spark, base_dir))


def load_merchant_dim(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per merchant id, the latest version of a repeated key."""
    return inputs.merchants(spark, base_dir)


def gold_merchant_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gold merchant performance per merchant and business date."""
    return gold.merchant_performance_daily(inputs.silver(spark, base_dir))


def gold_customer_ltv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gold lifetime value per customer from completed Silver rows."""
    return gold.customer_ltv(inputs.silver(spark, base_dir))


def gold_daily_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gold summary per business date: revenue, counts, distinct customers and
    merchants, failure rate."""
    return gold.daily_summary(inputs.silver(spark, base_dir))


def merchant_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """All-time revenue, transaction count and failure rate per merchant."""
    return gold.merchant_performance(inputs.silver(spark, base_dir))


def merchant_daily_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily count, gross amount, failures and mean amount per merchant over every status."""
    return gold.merchant_daily_metrics(inputs.silver(spark, base_dir))


def headline_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row of headline figures: total, failed and completed rows and revenue."""
    return gold.headline_kpis(inputs.silver(spark, base_dir))


def _split_at_cutoff(spark: SparkSession, base_dir: str, cutoff: dt.date
                     ) -> tuple[DataFrame, DataFrame]:
    feed = inputs.transactions_feed(spark, base_dir)
    loaded = F.col("load_date") <= F.lit(cutoff)
    return feed.where(loaded), feed.where(~loaded)


def incremental_new_rows(spark: SparkSession, base_dir: str,
                         cutoff: dt.date = defaults.LOAD_CUTOFF) -> DataFrame:
    """Silver of the loads up to ``cutoff`` plus unseen ids dated after it.

    The target is Silver over loads up to the cutoff; the batch is Silver over
    later loads, restricted to business dates after the cutoff. Only ids not
    already in the target are appended, so existing rows win and a rerun of
    the same batch adds nothing.
    """
    old, new = _split_at_cutoff(spark, base_dir, cutoff)
    dim = inputs.merchants(spark, base_dir)
    cols = ["transaction_id", "amount", "status", "merchant_id", "customer_id",
            "transaction_date", "payment_method", "quality_flag", "ingestion_timestamp"]
    target = silver_ops.build_silver(old, dim).select(*cols)
    batch = (silver_ops.build_silver(new, dim)
             .where(F.col("transaction_date") > F.lit(cutoff)).select(*cols))
    return sinks.insert_if_absent_frame(target, batch, "transaction_id")


def key_conflicts(spark: SparkSession, base_dir: str,
                  cutoff: dt.date = defaults.LOAD_CUTOFF) -> DataFrame:
    """Batch ids that would break the primary key of the Silver target."""
    old, new = _split_at_cutoff(spark, base_dir, cutoff)
    target = silver_ops.build_silver(old, inputs.merchants(spark, base_dir))
    batch = new.where(F.col("transaction_id").isNotNull() & (F.col("transaction_id") != ""))
    return sinks.key_conflicts(target, batch, "transaction_id")

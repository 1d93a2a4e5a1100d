"""Loading the stored tables a job reads, and the Silver rows most jobs share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.silver import build_silver, load_merchant_dim
from ..sources.tables import read_table


def transactions_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw landed transaction rows (the Bronze table)."""
    return read_table(spark, base_dir, "txn_feed")


def merchants(spark: SparkSession, base_dir: str) -> DataFrame:
    """The merchant dimension, one row per merchant id (latest version)."""
    return load_merchant_dim(read_table(spark, base_dir, "merchant_dim"))


def silver(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver rows built from the Bronze table and the merchant dimension.

    The raw merchant table bounds the loaded dimension's size, which decides
    whether it is broadcast.
    """
    raw_dim = read_table(spark, base_dir, "merchant_dim")
    return build_silver(transactions_feed(spark, base_dir), load_merchant_dim(raw_dim),
                        merchants_source=raw_dim)


def customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The customer dimension (one row per customer id)."""
    return read_table(spark, base_dir, "customer_dim")


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Any stored table of ``base_dir`` by name."""
    return read_table(spark, base_dir, name)

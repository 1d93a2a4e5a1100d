"""Reading stored tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan a whole Parquet table ``<base_dir>/<name>.parquet``.

    Filters and column selections applied later are pushed into the scan.
    """
    return spark.read.parquet(table_path(base_dir, name))


def read_partition(spark: SparkSession, path: str, column: str,
                   value: str | dt.date) -> DataFrame:
    """Read one value of a partition column; Spark prunes the other folders."""
    return spark.read.parquet(path).where(F.col(column) == F.lit(value))

"""Releases: several tables published together, of which readers see all or none.

Each release is written to a folder of its own below ``root``. A last, single file in
``root/published`` then names that folder, which switches readers to all its tables at
once. A publication that fails before leaves no such file, so readers stay where they
were. Earlier releases are never changed and stay readable.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from .sinks import write_run_metadata

RECORD = "release date, number int, folder string, tables array<string>"


def published(spark: SparkSession, root: str) -> list:
    """The releases in force by their date: the last publication of each."""
    try:
        records = spark.read.schema(RECORD).json(f"{root}/published")
        latest = F.max_by(F.struct("number", "folder", "tables"), "number").alias("latest")
        return (records.groupBy("release").agg(latest).select("release", "latest.*")
                .orderBy("release").collect())
    except AnalysisException:
        return []


def publish_release(spark: SparkSession, root: str, release: dt.date,
                    tables: Mapping[str, DataFrame]) -> None:
    """Publish ``tables`` as the release of a date, replacing an earlier publication of it."""
    folder = f"{root}/{release:%Y-%m-%d}-{uuid.uuid4().hex}"
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}")
    number = 1 + max((row["number"] for row in published(spark, root)), default=0)
    write_run_metadata(spark, [{"release": release, "number": number, "folder": folder,
                                "tables": list(tables)}], f"{root}/published")


def released_table(spark: SparkSession, root: str, name: str,
                   release: dt.date | None = None) -> DataFrame:
    """A table of the release of a date, by default of the latest one."""
    records = published(spark, root)
    chosen = [row for row in records if release is None or row["release"] == release]
    if not chosen or name not in chosen[-1]["tables"]:
        raise LookupError(f"no release of {name} " + (f"for {release}" if release else "yet"))
    return spark.read.parquet(f"{chosen[-1]['folder']}/{name}")

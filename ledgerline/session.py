"""Session defaults and shared working folders."""

from __future__ import annotations

import re
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC business dates, adaptive execution for
# runtime re-planning (partition coalescing, skew splitting, broadcast
# conversion), dynamic partition overwrite so a rerun replaces only its dates.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "ledgerline",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the defaults above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that persist intermediate tables or cut lineage write below it, so
    the files survive the loss of any executor. A session with a local master
    has all its tasks on this machine, so there an unset folder is replaced by
    a temporary one; on a cluster an unset folder is an error.
    """
    base = (spark.conf.get("spark.checkpoint.dir", None)
            or spark.sparkContext.getCheckpointDir())
    if not base:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise RuntimeError("spark.checkpoint.dir is not set; jobs that write "
                               "intermediate tables need a folder that all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerline-shared-"))
        base = spark.sparkContext.getCheckpointDir()
    return base.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{name}/{uuid.uuid4().hex}"


# Copies made by this thread within each open dropping_copies block.
_OPEN_BLOCKS = threading.local()


def _file_system(spark: SparkSession, path: str):
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark._jsc.hadoopConfiguration())


def materialized(df: DataFrame, name: str = "staged") -> DataFrame:
    """``df`` computed once, written as Parquet below the shared folder and read back.

    This cuts the lineage of a result that a job reads several times, so it
    is neither recomputed nor lost with an executor, and gives the planner its
    true size. The copy is removed when the application ends, since the
    returned DataFrame may be read until then, or with the block of
    :func:`dropping_copies` that it was made in.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    folder, files = _file_system(spark, path)
    files.deleteOnExit(folder)
    for made in getattr(_OPEN_BLOCKS, "made", [])[-1:]:
        made.append(path)
    return spark.read.parquet(path)


@contextmanager
def dropping_copies(spark: SparkSession) -> Iterator[None]:
    """A block whose :func:`materialized` copies are removed at its end.

    For work that repeats while the application runs, like micro-batches.
    """
    blocks = _OPEN_BLOCKS.__dict__.setdefault("made", [])
    blocks.append([])
    try:
        yield
    finally:
        for path in blocks.pop():
            folder, files = _file_system(spark, path)
            files.delete(folder, True)

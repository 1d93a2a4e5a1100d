"""Continuous Bronze ingest of arriving landing CSV files.

Each delivery lands in its own folder ``<watched>/delivery=<id>/<landing
path>``, so a file delivered again is a new file and its lines are ingested
again, as they were delivered. ``source_file`` is the landing path below the
delivery folder.

Micro-batches are written with ``foreachBatch`` into the Bronze table
partitioned by ``load_date`` and ``batch_id``; each batch overwrites only its
own partition, so a micro-batch replayed after a failure writes nothing
twice. The stream's checkpoint records which files were read, so a stopped
stream resumes where it left off and no line is lost or read twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..schemas import BRONZE_BUSINESS_COLUMNS
from ..sources.landing import find_headers, match_headers, text_lines
from .batches import start

DELIVERY_PATH = r"^.*/delivery=[^/]+/(.*)$"
STREAM_BRONZE_COLUMNS = BRONZE_BUSINESS_COLUMNS + [
    "source_file", "ingestion_timestamp", "load_date", "batch_id"]


def bronze_writer(bronze_path: str):
    """The ``foreachBatch`` function writing one micro-batch into Bronze.

    ``ingestion_timestamp`` comes from the stream, where Spark fixes it for each
    micro-batch, so a batch replayed on a later day replaces the same partition.
    A file outside a delivery folder has its whole path as ``source_file``.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        first = batch.select("ingestion_timestamp").first()
        if first is None:
            return
        now = F.lit(first["ingestion_timestamp"])
        # A batch has a bounded number of bytes, hence of headers.
        headers = F.broadcast(find_headers(batch, BRONZE_BUSINESS_COLUMNS))
        rows = match_headers(batch, headers, BRONZE_BUSINESS_COLUMNS)
        landed = F.regexp_extract("_file_path", DELIVERY_PATH, 1)
        out = rows.select(
            *BRONZE_BUSINESS_COLUMNS,
            F.when(landed != "", landed).otherwise(F.col("_file_path")).alias("source_file"),
            now.alias("ingestion_timestamp"),
            F.to_date(now).alias("load_date"),
            F.lit(batch_id).cast("long").alias("batch_id"))
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("load_date", "batch_id").parquet(bronze_path))

    return write


def start_bronze_stream(spark: SparkSession, watched: str, bronze_path: str,
                        checkpoint: str, max_bytes_per_batch: int = 1 << 30,
                        available_now: bool = True) -> StreamingQuery:
    """Start ingesting CSV files arriving below ``watched`` into ``bronze_path``.

    With ``available_now`` the stream processes what has arrived and stops;
    otherwise it keeps watching. Either way it resumes from ``checkpoint``. A
    micro-batch is bounded by its bytes, so many small files don't make many batches.
    """
    reader = (spark.readStream.option("maxBytesPerTrigger", max_bytes_per_batch)
              .option("recursiveFileLookup", True))
    lines = text_lines(reader, watched).withColumn("ingestion_timestamp", F.current_timestamp())
    return start(lines, bronze_writer(bronze_path), checkpoint, available_now)

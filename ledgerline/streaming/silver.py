"""Silver on a stream: validation, quarantine, enrichment, first arrival wins.

Rows arrive in order of ``ingestion_timestamp``, ``source_file`` and
``row_in_file``. The first valid arrival of every transaction id is kept in
Spark's state store, so a repeat is never inserted however late it arrives, and
a micro-batch costs work in proportion to its own rows, not to all rows stored
so far. The store is RocksDB, which keeps the ids on disk: executors need no memory
for all transactions that ever arrived.

Rejected rows go to the quarantine table through a query of their own. Writes
are partitioned by ``batch_id`` and overwrite only that partition, so a
replayed micro-batch produces exactly the same partition again.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.silver import (SILVER_TIE_BREAKERS, enrich_merchants, filter_valid, quarantine,
                                with_parsed)
from ..schemas import SILVER_COLUMNS
from .batches import start, write_batch

STREAM_SILVER_COLUMNS = [c for c in SILVER_COLUMNS if c != "pipeline_run_id"]

# Arrival order of Bronze rows; copies that agree in it are ordered by their values.
ARRIVAL_ORDER = ["ingestion_timestamp", "source_file", "row_in_file"]

# Only changes are saved after a micro-batch, not all ids again.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """A block in which streams start with a state store on disk.

    A stream keeps the settings it was started with, and a resumed one its first store.
    """
    before = {key: spark.conf.get(key, None) for key in STATE_ON_DISK}
    for key, value in STATE_ON_DISK.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def first_valid_arrivals(bronze_stream: DataFrame) -> DataFrame:
    """Per transaction id of a micro-batch: its first valid arrival, and whether it is ``fresh``.

    ``seen_at`` is the time of the micro-batch, which Spark fixes for all its
    rows and for replays. An id is fresh if no earlier micro-batch had it. To be
    run in update mode.
    """
    valid = filter_valid(with_parsed(bronze_stream)).withColumn("seen_at", F.current_timestamp())
    arrival = F.struct("seen_at", *ARRIVAL_ORDER,
                       *[c for c in SILVER_TIE_BREAKERS if c not in ARRIVAL_ORDER])
    return (valid.groupBy("transaction_id")
            .agg(F.min(arrival).alias("first"), F.max("seen_at").alias("last_seen"))
            .select("transaction_id", "first.*", (F.col("first.seen_at") == F.col("last_seen"))
                    .alias("fresh")))


def start_silver_stream(source: DataFrame, merchants: DataFrame, silver_path: str,
                        quarantine_path: str, checkpoint: str,
                        available_now: bool = True) -> list[StreamingQuery]:
    """Start the Silver stream over a streaming DataFrame of Bronze rows.

    ``merchants`` is the loaded merchant dimension (static); it is joined to
    each micro-batch. Returns the query that writes Silver and the one that
    writes the quarantine table.
    """
    def write_silver(batch: DataFrame, batch_id: int) -> None:
        fresh = enrich_merchants(batch.where("fresh"), merchants)
        write_batch(fresh.select(*STREAM_SILVER_COLUMNS), silver_path, batch_id)

    def write_quarantine(batch: DataFrame, batch_id: int) -> None:
        write_batch(quarantine(batch), quarantine_path, batch_id)

    folder = checkpoint.rstrip("/")
    with state_on_disk(source.sparkSession):
        silver = start(first_valid_arrivals(source), write_silver, f"{folder}/silver", available_now,
                       "update")
    return [silver, start(source, write_quarantine, f"{folder}/quarantine", available_now)]

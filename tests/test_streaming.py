"""Streams across restarts: Silver keeps first arrivals, Gold follows later versions."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from ledgerline.operators.silver import (build_silver, dedup_first, enrich_merchants, filter_valid,
                                         with_parsed)
from ledgerline.operators.gold import merchant_performance_daily
from ledgerline.streaming.silver import STREAM_SILVER_COLUMNS, start_silver_stream
from oracle_compare import normalized

import fixtures


def _arrivals(spark):
    """The sample lines arriving as three files, a later file
    repeating ids with other values."""
    base = fixtures.feed(spark)
    later = (base.where("row_in_file in (1, 2, 3, 16)")
                 .withColumn("amount", F.lit("777.00"))
                 .withColumn("ingestion_timestamp",
                             F.col("ingestion_timestamp") + F.expr("INTERVAL 1 DAY")))
    return [base.where("row_in_file <= 10"), base.where("row_in_file > 10"), later]


def _phases(spark, watched, files):
    """A stream over the files that have arrived, after each arrival."""
    for i, part in enumerate(files):
        part.coalesce(1).write.parquet(os.path.join(watched, f"arrival={i}"))
        yield (spark.readStream.schema(files[0].schema).option("maxFilesPerTrigger", 1)
               .option("recursiveFileLookup", True).parquet(watched))


def test_silver_stream_keeps_first_arrival(spark, scratch_dir):
    watched, silver, quar, ckpt = (os.path.join(scratch_dir, n)
                                   for n in ("watched", "silver", "quarantine", "ckpt"))
    files, merchants = _arrivals(spark), fixtures.merchant_dim(spark)
    for source in _phases(spark, watched, files):
        for query in start_silver_stream(source, merchants, silver, quar, ckpt):
            query.awaitTermination()
    got = normalized(spark.read.parquet(silver).select(*STREAM_SILVER_COLUMNS).collect())
    everything = files[0].unionByName(files[1]).unionByName(files[2])
    first = enrich_merchants(dedup_first(filter_valid(with_parsed(everything))), merchants)
    # 18 valid ids, plus TXN011 whose only valid version arrives in the later file.
    assert got == normalized(first.select(*STREAM_SILVER_COLUMNS).collect()) and len(got) == 19
    rejected = everything.count() - filter_valid(with_parsed(everything)).count()
    assert spark.read.parquet(quar).count() == rejected


def test_silver_stream_keeps_its_ids_on_disk(spark, scratch_dir):
    watched, silver, quar, ckpt = (os.path.join(scratch_dir, n)
                                   for n in ("watched", "silver", "quarantine", "ckpt"))
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    for source in _phases(spark, watched, _arrivals(spark)[:1]):
        for query in start_silver_stream(source, fixtures.merchant_dim(spark), silver, quar, ckpt):
            query.awaitTermination()
    with open(os.path.join(ckpt, "silver", "offsets", "0")) as settings:
        assert "RocksDBStateStoreProvider" in settings.read()
    assert spark.conf.get(provider) == before

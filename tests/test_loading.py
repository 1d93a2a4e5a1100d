"""Landing files with drifting headers, keyed loads, schema policy and stream replays.

All files and rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators import quality
from ledgerline.operators.evolution import (SchemaHalt, append_evolved, load_evolved,
                                            migration_notes, read_evolved)
from ledgerline.streaming.bronze import bronze_writer, start_bronze_stream

COLUMNS = ["transaction_id", "amount", "status"]


def _file(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    with open(path, "w") as f:
        f.write(text)
    return path


def test_uniqueness_over_several_columns(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "b"), (1, "b"), (2, None), (2, None)], "x int, y string")
    result = quality.run_checks(rows, [quality.unique(["x", "y"]), quality.unique("x")]).collect()
    assert [r["observed"] for r in sorted(result, key=lambda r: r["check_name"], reverse=True)] == [1, 3]


EXPECTED = T.StructType([T.StructField("id", T.LongType()), T.StructField("price", T.DoubleType())])


@pytest.mark.parametrize("sql, action", [
    ("1L AS id, 2.0D AS price, true AS flag", "ADD_TO_SCHEMA"),
    ("1L AS id, 2.0D AS price, 0.5D AS rate", "FLAG_ANOMALY"),
    ("1.5D AS id, 2.0D AS price", "ADD_TO_SCHEMA"),
    ("1L AS id, 2 AS price", "FLAG_ANOMALY")])
def test_changes_that_load(spark, scratch_dir, sql, action):
    changes = append_evolved(spark.sql(f"SELECT {sql}"), EXPECTED, scratch_dir + "/t")
    assert [c.action for c in changes] == [action]
    flagged = [c for c in read_evolved(spark, scratch_dir + "/t").columns if c.endswith("_anomaly")]
    assert bool(flagged) == (action == "FLAG_ANOMALY")


@pytest.mark.parametrize("sql", ["1L AS id", "'x' AS id, 2.0D AS price"])
def test_changes_that_halt_write_nothing(spark, scratch_dir, sql):
    with pytest.raises(SchemaHalt):
        append_evolved(spark.sql(f"SELECT {sql}"), EXPECTED, scratch_dir + "/t")
    assert not os.path.exists(scratch_dir + "/t")


def test_later_batches_widen_the_table(spark, scratch_dir):
    append_evolved(spark.sql("SELECT 1L AS id, 2.0D AS price"), EXPECTED, scratch_dir + "/t")
    append_evolved(spark.sql("SELECT 2L AS id, 2.0D AS price, 'n' AS note"), EXPECTED, scratch_dir + "/t")
    assert sorted((r.id, r.note) for r in read_evolved(spark, scratch_dir + "/t").collect()) == [
        (1, None), (2, "n")]


def test_loading_again_in_any_order_changes_nothing(spark, scratch_dir):
    table, notes = scratch_dir + "/t", scratch_dir + "/notes"
    old = spark.sql("SELECT 1L AS id, 2.0D AS price, DATE'2024-02-01' AS day")
    new = spark.sql("SELECT 2L AS id, 2.0D AS price, CAST(NULL AS DOUBLE) AS rate, DATE'2024-03-01' AS day")
    expected = T.StructType([*EXPECTED.fields, T.StructField("day", T.DateType())])
    for batch in (new, old, new):
        load_evolved(batch, expected, table, notes, "day")
    with pytest.raises(SchemaHalt, match="price"):
        load_evolved(old.drop("price"), expected, table, notes, "day")
    rows = read_evolved(spark, table).select("id", "rate", "rate_anomaly").orderBy("id").collect()
    assert [tuple(row) for row in rows] == [(1, None, None), (2, None, True)]
    found = migration_notes(spark, notes, "day").collect()
    assert [(str(r["day"]), r["column_name"], r["action"]) for r in found] == [
        ("2024-03-01", "rate", "FLAG_ANOMALY")]


def test_replayed_stream_batch_writes_nothing_twice(spark, scratch_dir):
    watched = scratch_dir + "/watched"
    os.makedirs(watched)
    path = _file(watched, "day.csv", "transaction_id,amount,note\nA,1,x\nB,2,y\n")
    bronze = scratch_dir + "/bronze"
    start_bronze_stream(spark, watched, bronze, scratch_dir + "/ckpt").awaitTermination()
    rows = spark.read.parquet(bronze)
    assert rows.count() == 2
    assert {os.path.basename(r.source_file) for r in rows.collect()} == {"day.csv"}
    # Replaying a batch with the time that the stream recorded replaces its partition.
    lines = spark.read.text(path).select("value", F.lit("f").alias("_file_path"),
                                         F.lit(dt.datetime(2024, 1, 5)).alias("ingestion_timestamp"))
    for _ in range(2):
        bronze_writer(scratch_dir + "/again")(lines, 7)
    assert spark.read.parquet(scratch_dir + "/again").count() == 2

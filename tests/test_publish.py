"""The publishing jobs write tables that equal the jobs' DataFrames, and
rerunning them changes nothing."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import gold
from ledgerline.plans import feeds, inputs, publish, reports
from ledgerline.plans.defaults import NOW
from ledgerline.session import dropping_copies, materialized
from oracle_compare import normalized


def test_publish_round_trip(spark, sf_tiny, scratch_dir):
    root = os.path.join(scratch_dir, "lake")
    counts = publish.publish_silver(spark, sf_tiny, root, max_reject_pct=100.0)
    assert counts["input"] >= counts["after_filter"] >= counts["after_dedup"] == counts["output"]
    publish.publish_gold(spark, root)
    publish.publish_feeds(spark, sf_tiny, root, salt="made up for the test")
    silver = inputs.silver(spark, sf_tiny)
    written = spark.read.parquet(os.path.join(root, "gold/daily_summary"))
    expected = gold.daily_summary(silver)
    assert normalized(written.select(*expected.columns).collect()) == normalized(expected.collect())
    churn = spark.read.parquet(os.path.join(root, "feeds/churn_risk"))
    assert normalized(churn.collect()) == normalized(feeds.churn_risk(spark, sf_tiny).collect())
    publish.publish_gold(spark, root)
    again = spark.read.parquet(os.path.join(root, "gold/daily_summary"))
    assert normalized(again.select(*expected.columns).collect()) == normalized(expected.collect())
    for now in (NOW, NOW, NOW + dt.timedelta(days=1)):
        publish.append_merchant_flags(spark, root, now)
        report = publish.append_morning_report(spark, root, now)
    flags = spark.read.parquet(os.path.join(root, "merchant_flags"))
    assert flags.count() == 2 * reports.flag_merchants(spark, sf_tiny).count()
    assert spark.read.json(os.path.join(root, "morning_reports")).count() == 2
    assert report.first()["silver_rows"] == silver.count()


def test_gold_forgets_a_date_that_lost_its_rows(spark, sf_tiny, scratch_dir):
    root = os.path.join(scratch_dir, "lake")
    silver = inputs.silver(spark, sf_tiny)
    silver.write.parquet(os.path.join(root, "silver"))
    publish.publish_gold(spark, root)
    day = dt.date(2024, 2, 10)
    silver.where(F.col("transaction_date") != F.lit(day)).write.mode("overwrite").parquet(
        os.path.join(root, "silver"))
    before = {r[0] for r in spark.read.parquet(os.path.join(root, "gold/daily_summary"))
              .select("report_date").collect()}
    publish.publish_gold(spark, root)
    for name in ("daily_summary", "merchant_daily"):
        after = {r[0] for r in spark.read.parquet(os.path.join(root, "gold", name))
                 .select("report_date").collect()}
        assert before - after == {day}


def test_settlements_are_passed_or_quarantined(spark, sf_tiny, scratch_dir):
    root = os.path.join(scratch_dir, "lake")
    for _ in range(2):
        gate = publish.publish_settlement_files(spark, sf_tiny, root)
    rows = {r["verdict"]: r["rows"] for r in
            gate.groupBy("verdict").agg(F.sum("row_count").alias("rows")).collect()}
    assert spark.read.parquet(os.path.join(root, "settlements")).count() == rows.get("PASS", 0)
    held = spark.read.parquet(os.path.join(root, "settlements_quarantine"))
    assert held.count() == rows.get("HALT", 0)


def _failing(spark):
    """Rows of which the last ones can't be computed."""
    return spark.range(0, 1000, 1, 4).select(
        F.when(F.col("id") == 999, F.raise_error(F.lit("broken for the test")).cast("long"))
        .otherwise(F.col("id")).alias("id"))


def test_copies_go_with_their_block(spark):
    with dropping_copies(spark):
        copy = materialized(spark.range(3))
        folder = os.path.dirname(copy.inputFiles()[0].removeprefix("file://"))
        assert os.path.isdir(folder)
    assert not os.path.exists(folder)
    assert materialized(spark.range(3)).count() == 3

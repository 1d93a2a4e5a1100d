"""Profiles from stored summaries, releases of several tables, and rankings over many tasks."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.load_summaries import period_profile, store_summaries, summaries_by_load
from ledgerline.operators.reports import top_merchants_by_revenue
from ledgerline.operators.silver import dedup_latest
from ledgerline.plans import core
from ledgerline.plans.releases import gold_releases, monthly_versions
from ledgerline.sources.releases import publish_release, published, released_table
from oracle_compare import normalized

COLUMNS = ["transaction_id", "amount", "status"]


def _loads(spark):
    """Made-up rows of ten loads in two months."""
    rng = random.Random(2)
    rows = []
    for k in range(20_000):
        day = dt.date(2024, 1 + k % 2, 1 + k % 5)
        amount = rng.choice([None, "N/A", "", *[f"{rng.lognormvariate(5, 2):.2f}"] * 9])
        rows.append((f"T{rng.randrange(9000)}", amount, rng.choice(["", "A", None, *map(str, range(90))]), day))
    return rows, spark.createDataFrame(rows, "transaction_id string, amount string, status string, load_date date")


def test_period_profiles_keep_their_bounds(spark, scratch_dir):
    path = os.path.join(scratch_dir, "summaries")
    rows, frame = _loads(spark)
    store_summaries(spark, frame, COLUMNS, path)
    got = {(r["period"].month, r["column_name"]): r for r in
           period_profile(spark.read.parquet(path), F.trunc("load_date", "month")).collect()}
    assert len(got) == 6
    for (month, name), row in got.items():
        values = [r[COLUMNS.index(name)] for r in rows if r[3].month == month]
        exact = len(set(values) - {None})
        assert (row["row_count"], row["null_count"]) == (len(values), values.count(None))
        assert abs(row["approx_distinct"] - exact) <= (0.05 * exact if exact > 100 else 0)
        if name != "amount":
            assert row["approx_median"] is None
            continue
        amounts = [float(v) for v in values if v and v != "N/A"]
        for side in (sum(v <= row["approx_median"] for v in amounts),
                     sum(v >= row["approx_median"] for v in amounts)):
            assert side >= 0.48 * len(amounts)


def test_storing_a_load_again_changes_nothing(spark, scratch_dir):
    path = os.path.join(scratch_dir, "summaries")
    _, frame = _loads(spark)
    store_summaries(spark, frame, COLUMNS, path)
    before = normalized(spark.read.parquet(path).collect())
    store_summaries(spark, frame.where(F.col("load_date") < "2024-01-03"), COLUMNS, path)
    assert normalized(spark.read.parquet(path).collect()) == before
    store_summaries(spark, frame.where("load_date = '2024-01-01'").limit(10), COLUMNS, path)
    counts = spark.read.parquet(path).where("column_name = 'amount'").groupBy("load_date").agg(
        F.sum("row_count").alias("n"))
    assert counts.where("n = 10").count() == 1 and counts.count() == 10
    empty = period_profile(summaries_by_load(frame.where("amount = 'N/A'"), COLUMNS), F.lit(1))
    assert empty.where("approx_median IS NOT NULL").isEmpty()


def test_a_release_is_seen_whole_or_not_at_all(spark, scratch_dir):
    first, second = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    with pytest.raises(LookupError):
        released_table(spark, scratch_dir, "a")
    publish_release(spark, scratch_dir, first, {"a": spark.range(1), "b": spark.range(10)})
    broken = spark.range(2).select(F.raise_error(F.lit("broken for the test")).cast("long").alias("id"))
    with pytest.raises(Exception, match="broken for the test"):
        publish_release(spark, scratch_dir, second, {"a": spark.range(2), "b": broken})
    assert [released_table(spark, scratch_dir, name).count() for name in "ab"] == [1, 10]
    publish_release(spark, scratch_dir, second, {"a": spark.range(2), "b": spark.range(20)})
    publish_release(spark, scratch_dir, first, {"a": spark.range(1), "b": spark.range(10)})
    assert [released_table(spark, scratch_dir, name).count() for name in "ab"] == [2, 20]
    assert released_table(spark, scratch_dir, "b", first).count() == 10
    assert [row["release"] for row in published(spark, scratch_dir)] == [first, second]


def test_monthly_releases_agree_on_revenue(spark, sf_tiny):
    rows = gold_releases(spark, sf_tiny).collect()
    months = sorted({r["release_month"] for r in rows})
    for month in months:
        of_month = [r for r in rows if r["release_month"] == month]
        assert len(of_month) == 4 and len({r["completed_revenue"] for r in of_month}) == 1
        assert all(r["is_current"] == (month == months[-1]) for r in of_month)
    last = {r["table_name"]: r["row_count"] for r in rows if r["is_current"]}
    assert last["gold_merchant_daily"] == core.gold_merchant_daily(spark, sf_tiny).count()


def test_one_pass_finds_the_versions_of_every_month(spark):
    # Made-up versions: loads come out of order, some agree in their time, one has no load date.
    rng = random.Random(5)
    rows = [(f"T{rng.randrange(60)}", rng.randrange(3), dt.datetime(2024, 1, rng.randrange(1, 9)), k,
             dt.date(2024, rng.randrange(1, 5), rng.randrange(1, 29)) if k else None) for k in range(400)]
    names = ["amount", "status", "merchant_id", "customer_id", "transaction_date", "payment_method"]
    valid = spark.createDataFrame(rows, "transaction_id string, amount int, ingestion_timestamp timestamp,"
                                        " row_in_file int, load_date date").withColumns(
        {name: F.lit("x") for name in names[1:]})
    found = monthly_versions(valid)
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    for month in range(1, 5):
        first = F.lit(dt.date(2024, month, 1))
        got = found.where((F.col("since") <= first) & (F.col("until").isNull() | (F.col("until") > first)))
        want = dedup_latest(valid.where(F.col("load_date") <= F.last_day(first)))
        assert normalized(got.select(*want.columns).collect()) == normalized(want.collect())


def test_full_ranking_needs_no_single_task(spark):
    perf = spark.range(5000).selectExpr("concat('M', id) AS merchant_id", "'n' AS merchant_name",
                                        "cast(id % 700 AS decimal(18,2)) AS total_revenue",
                                        "id AS txn_count")
    ranked = top_merchants_by_revenue(perf, n=None)
    assert "Window" not in ranked._jdf.queryExecution().executedPlan().toString()
    want = sorted(((-(k % 700), f"M{k}") for k in range(5000)))
    got = sorted((r["rank"], r["merchant_id"]) for r in ranked.collect())
    assert got == [(k, merchant) for k, (_, merchant) in enumerate(want, 1)]
    assert top_merchants_by_revenue(perf.limit(0), n=None).count() == 0

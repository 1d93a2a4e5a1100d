"""Known answers on the hand-built 21-line fixture."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import fixtures
from ledgerline.operators import gold, quality, reports
from ledgerline.operators.silver import (QualityGateError, build_silver, load_merchant_dim,
                                         quality_gate, quarantine)


@pytest.fixture(scope="module")
def dim(spark):
    return load_merchant_dim(fixtures.merchant_dim(spark))


@pytest.fixture(scope="module")
def clean(spark, dim):
    return build_silver(fixtures.feed(spark, clean_only=True), dim)


@pytest.fixture(scope="module")
def full(spark, dim):
    return build_silver(fixtures.feed(spark), dim)


def test_clean_silver_counts(clean):
    assert clean.count() == 14
    by_status = {r["status"]: r["count"] for r in clean.groupBy("status").count().collect()}
    assert by_status == {"COMPLETED": 11, "FAILED": 2, "PENDING": 1}
    stats = clean.agg(F.min("amount"), F.max("amount"),
                      (F.sum("amount") / F.count("amount")).alias("m")).first()
    assert stats[0] == Decimal("65.00") and stats[1] == Decimal("3400.00")
    assert round(float(stats["m"]), 2) == 1002.86


def test_clean_merchant_performance(clean):
    perf = {r["merchant_id"]: (r["total_revenue"], r["txn_count"], r["failure_rate_pct"])
            for r in gold.merchant_performance(clean).collect()}
    assert perf == {
        "M001": (Decimal("1010.00"), 3, 0.0), "M002": (Decimal("2090.50"), 2, 0.0),
        "M003": (Decimal("0.00"), 1, 100.0), "M004": (Decimal("3980.00"), 2, 0.0),
        "M005": (Decimal("175.50"), 1, 0.0), "M006": (Decimal("990.00"), 2, 50.0),
        "M007": (Decimal("65.00"), 1, 0.0), "M008": (Decimal("4850.00"), 2, 0.0),
    }
    health = reports.gold_health_summary(gold.merchant_performance(clean)).first()
    assert health["merchant_count"] == 8
    assert health["total_revenue"] == Decimal("13161.00")
    assert health["mean_failure_rate_pct"] == pytest.approx(18.75)
    assert health["max_failure_rate_pct"] == 100.0
    assert health["worst_merchant_id"] == "M003"


def test_clean_positive_amounts_and_flags(clean):
    positive = reports.mean_amount_by(clean, "merchant_id", positive_only=True)
    assert positive.agg(F.sum("total_amount")).first()[0] == Decimal("14040.00")
    import datetime as dt
    flagged = reports.flag_merchants(gold.merchant_performance(clean), dt.datetime(2024, 2, 1))
    assert sorted(r["merchant_id"] for r in flagged.collect()) == ["M001", "M006"]
    assert flagged.first()["reason"] == (
        "Transaction count >= 2 and average transaction amount < 1000")


def test_clean_daily_summary(clean):
    daily = {r["report_date"].isoformat(): r for r in gold.daily_summary(clean).collect()}
    assert len(daily) == 9
    assert daily["2024-01-25"]["total_txns"] == 1
    assert daily["2024-01-25"]["total_revenue"] == Decimal("3400.00")
    assert daily["2024-01-15"]["unique_customers"] == 2


def test_full_fixture_rules(spark, full):
    assert full.count() == 18
    assert full.where(F.col("quality_flag") == "UNMATCHED").count() == 1
    perf = gold.merchant_performance(full)
    assert perf.count() == 9
    assert perf.agg(F.sum("total_revenue")).first()[0] == Decimal("113160.99")
    results = {r["check_name"]: r for r in
               quality.run_checks(full, quality.silver_suite()).collect()}
    assert sum(r["passed"] for r in results.values()) == 9
    assert not results["mean_amount_between"]["passed"]
    assert results["mean_amount_between"]["observed"] == pytest.approx(6350.555, abs=0.01)


def test_gate_halts_on_fixture(spark):
    with pytest.raises(QualityGateError):
        quality_gate(fixtures.feed(spark), max_pct=5.0)
    assert quality_gate(fixtures.feed(spark), max_pct=10.0)["rows_rejected"] == 2


def test_quarantine_plus_kept_equals_input(spark):
    bronze = fixtures.feed(spark)
    rejected = quarantine(bronze).collect()
    reasons = sorted(tuple(r["reasons"]) for r in rejected)
    assert reasons == [("negative_amount",), ("null_id",)]

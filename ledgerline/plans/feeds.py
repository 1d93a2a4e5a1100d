"""Daily business feed jobs: CRM, fraud, marketing, compliance, partners,
pricing, reconciliation and fraud-threshold analysis."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import feeds, settlement_files
from ..schemas import COMPLETED
from . import defaults, inputs


def churn_risk(spark: SparkSession, base_dir: str, as_of: dt.date = defaults.AS_OF,
               days: int = 14) -> DataFrame:
    """Recency, frequency and completed spend per customer, flagging customers
    idle for ``days`` days."""
    return feeds.churn_risk(inputs.silver(spark, base_dir), as_of, days)


def merchant_risk_scores(spark: SparkSession, base_dir: str, pct: float = 30) -> DataFrame:
    """Failure rate per merchant-day with a suspicious flag above `pct` and a confidence level."""
    return feeds.merchant_risk_scores(inputs.silver(spark, base_dir), pct)


def marketing_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed revenue, promotion cost and return per marketing channel."""
    return feeds.marketing_attribution(inputs.silver(spark, base_dir),
                                       inputs.table(spark, base_dir, "promotions"))


def customer_segments(spark: SparkSession, base_dir: str, as_of: dt.date = defaults.AS_OF,
                      days: int = 30) -> DataFrame:
    """Trailing 30-day completed spend, frequency and VIP/High/Mid/Low segment per customer."""
    return feeds.customer_segments(inputs.silver(spark, base_dir), as_of, days)


def compliance_daily_summary(spark: SparkSession, base_dir: str,
                             now: dt.datetime = defaults.NOW, limit: float = 50000) -> DataFrame:
    """Daily totals per payment method with the rows and amounts that require review."""
    return feeds.compliance_daily_summary(inputs.silver(spark, base_dir), now, limit)


def partner_feed(spark: SparkSession, base_dir: str,
                 salt: str = defaults.PARTNER_SALT) -> DataFrame:
    """Each partner's merchants' transactions with customer ids replaced by a salted hash."""
    return feeds.partner_feed(inputs.silver(spark, base_dir),
                              inputs.table(spark, base_dir, "merchant_dim"), salt)


def fee_analysis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily volume, revenue, processing fee and revenue after fees per payment method."""
    return feeds.fee_analysis(inputs.silver(spark, base_dir))


def quality_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per load day: null rate, duplicate rate, schema match and an overall score."""
    return feeds.quality_scorecard(inputs.transactions_feed(spark, base_dir))


def _ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    return inputs.silver(spark, base_dir).where(F.col("status") == COMPLETED)


def reconcile_settlements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed ledger rows against gateway settlements: matched, disputed, missing, unexpected."""
    return feeds.reconcile(_ledger(spark, base_dir), inputs.table(spark, base_dir, "settlements"))


def reconciliation_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reconciliation class counts and net settled variance per gateway."""
    return feeds.reconciliation_summary(reconcile_settlements(spark, base_dir))


def threshold_impact(spark: SparkSession, base_dir: str,
                     thresholds: Sequence[float] = (0.5, 0.6, 0.7, 0.8, 0.9)) -> DataFrame:
    """Transactions, fraud and legitimate customers blocked at each fraud-score threshold."""
    return feeds.threshold_impact(inputs.table(spark, base_dir, "fraud_reviews"), thresholds)


def gateway_settlement_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Settlement delay per gateway and settlement day: count, median, p95 and
    maximum hours from a completed transaction's load to its settlement."""
    return feeds.settlement_lag(_ledger(spark, base_dir),
                                inputs.table(spark, base_dir, "settlements"))


def settlement_file_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Faults per gateway settlement file, and which files to hold back from reconciliation."""
    return settlement_files.file_gate(settlement_files.with_faults(
        inputs.table(spark, base_dir, "settlements"), inputs.transactions_feed(spark, base_dir)))

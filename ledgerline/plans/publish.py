"""Scheduled jobs that persist Silver, Gold and the daily feeds.

The report functions elsewhere in :mod:`ledgerline.plans` return DataFrames;
these jobs write them. Every write is safe to rerun: tables computed from all
transactions are fully refreshed, so a date that lost its rows leaves none
behind, and merchant flags and morning reports replace those of the same run.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import feeds as feed_ops
from ..operators import gold, quality, reports as report_ops, settlement_files
from ..operators.silver import StageCounts, quality_gate, quarantine
from ..schemas import COMPLETED
from ..session import materialized
from ..sources.sinks import materialize, overwrite_partitions, write_run_metadata
from . import defaults, feeds, inputs, learned
from . import quality as quality_jobs

log = logging.getLogger(__name__)


def _path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def publish_silver(spark: SparkSession, base_dir: str, root: str,
                   max_reject_pct: float = 5.0) -> dict[str, int]:
    """Gate, quarantine and write Silver; returns the logged stage row counts.

    The gate runs first and raises before anything is written when more than
    ``max_reject_pct`` % of the rows are rejected. Rejected rows are written
    beside Silver with their reasons, partitioned by load date.
    """
    bronze = inputs.transactions_feed(spark, base_dir)
    quality_gate(bronze, max_reject_pct)
    overwrite_partitions(quarantine(bronze, ["load_date"]), _path(root, "quarantine"),
                         ["load_date"])
    stages = StageCounts()
    raw_dim = inputs.table(spark, base_dir, "merchant_dim")
    silver = stages.build_silver(bronze, inputs.load_merchant_dim(raw_dim))
    # Silver keeps the gateway and load date beside its columns for
    # reconciliation and lineage.
    silver.write.mode("overwrite").parquet(_path(root, "silver"))
    counts = stages.counts()
    log.info("silver stage row counts: %s", counts)
    return counts


def publish_gold(spark: SparkSession, root: str) -> None:
    """The three Gold tables from the written Silver table."""
    silver = spark.read.parquet(_path(root, "silver"))
    materialize(gold.merchant_performance_daily(silver), _path(root, "gold/merchant_daily"),
                ["report_date"])
    materialize(gold.daily_summary(silver), _path(root, "gold/daily_summary"), ["report_date"])
    materialize(gold.customer_ltv(silver), _path(root, "gold/customer_ltv"))


def publish_feeds(spark: SparkSession, base_dir: str, root: str, salt: str,
                  as_of: dt.date = defaults.AS_OF, now: dt.datetime = defaults.NOW) -> None:
    """The daily business feeds, each as its own table below ``root/feeds``.

    ``salt`` is the deployment's secret for the customer hashes of the partner
    feed: whoever knows it can find the customers by trying all ids.
    """
    silver = spark.read.parquet(_path(root, "silver"))
    out = _path(root, "feeds")
    materialize(feed_ops.churn_risk(silver, as_of), _path(out, "churn_risk"))
    materialize(feed_ops.merchant_risk_scores(silver), _path(out, "merchant_risk_scores"))
    materialize(feed_ops.marketing_attribution(silver, inputs.table(spark, base_dir, "promotions")),
                _path(out, "marketing_attribution"))
    materialize(feed_ops.customer_segments(silver, as_of), _path(out, "customer_segments"))
    materialize(feed_ops.compliance_flags(silver), _path(out, "compliance_flag"),
                ["transaction_date"])
    materialize(feed_ops.compliance_daily_summary(silver, now),
                _path(out, "compliance_daily_summary"))
    # One output folder per partner.
    materialize(feed_ops.partner_feed(silver, inputs.table(spark, base_dir, "merchant_dim"), salt),
                _path(out, "partner_feed"), ["partner_id"])
    materialize(feed_ops.fee_analysis(silver), _path(out, "fee_analysis"))
    materialize(feeds.quality_scorecard(spark, base_dir), _path(out, "data_quality_scorecard"))
    ledger = silver.where(F.col("status") == COMPLETED)
    recon = materialized(feed_ops.reconcile(ledger, inputs.table(spark, base_dir, "settlements")),
                         "reconciliation")
    materialize(recon, _path(out, "reconciliation_detail"))
    materialize(feed_ops.reconciliation_summary(recon), _path(out, "reconciliation_summary"))


def publish_settlement_files(spark: SparkSession, base_dir: str, root: str,
                             max_pct: float = 5.0) -> DataFrame:
    """Write the settlements of passed files for reconciliation and quarantine the rest.

    Held-back rows keep their faults. Returns the verdict of every file.
    """
    marked = materialized(settlement_files.with_faults(
        inputs.table(spark, base_dir, "settlements"), inputs.transactions_feed(spark, base_dir)),
        "settlement-faults")
    gate = materialized(settlement_files.file_gate(marked, max_pct), "settlement-gate")
    passed, held = settlement_files.split_by_gate(marked, gate)
    materialize(passed, _path(root, "settlements"))
    materialize(held, _path(root, "settlements_quarantine"))
    return gate


def append_merchant_flags(spark: SparkSession, root: str, now: dt.datetime = defaults.NOW) -> None:
    """Add this run's flagged merchants to the merchant flag table, once."""
    silver = spark.read.parquet(_path(root, "silver"))
    flags = report_ops.flag_merchants(gold.merchant_performance(silver), now)
    overwrite_partitions(flags.withColumn("flag_run", F.lit(f"{now:%Y%m%dT%H%M%S}")),
                         _path(root, "merchant_flags"), ["flag_run"])


def append_morning_report(spark: SparkSession, root: str,
                          now: dt.datetime = defaults.NOW) -> DataFrame:
    """Write the morning health report on the written Silver table as JSON, once a run.

    Reports of other runs are kept.
    """
    report = quality_jobs.health_report(spark.read.parquet(_path(root, "silver"))).withColumn(
        "generated_at", F.lit(now).cast("timestamp"))
    (report.withColumn("report_run", F.lit(f"{now:%Y%m%dT%H%M%S}")).coalesce(1)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("report_run").json(_path(root, "morning_reports")))
    return report


def run_checks_or_fail(spark: SparkSession, root: str) -> DataFrame:
    """The Silver check suite over the written Silver table; raises when a
    blocking check fails, after the results are available to report."""
    silver = spark.read.parquet(_path(root, "silver"))
    suite = quality.silver_suite()
    results = materialized(quality.run_checks(silver, suite), "check-results")
    quality.enforce(results, suite)
    return results


def publish_models(spark: SparkSession, base_dir: str, root: str, run_id: str) -> dict[str, float | None]:
    """Learn all models, and save each with its results and its quality on held-out labels.

    Models are kept by run below ``root/models``; the latest results are tables there.
    Returns the measured qualities.
    """
    jobs = {"merchant_categories": (learned.merchant_category_model, learned.category_accuracy),
            "fraud_scores": (learned.fraud_detector, learned.fraud_ranking_quality),
            "incident_summaries": (learned.incident_summaries, learned.summary_agreement)}
    found = {}
    for name, (job, quality_of) in jobs.items():
        folder = _path(root, f"models/{name}")
        materialize(job(spark, base_dir, f"{folder}/run={run_id}"), _path(root, name))
        found[name] = quality_of(spark, base_dir, spark.read.parquet(_path(root, name)))
        log.info("%s: %s on held-out labels", name, found[name])
    write_run_metadata(spark, [{"run_id": run_id, **found}], _path(root, "models/quality"))
    return found

"""Data-quality, profiling, drift and monitoring jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import gold, monitoring, profile, quality, reports
from ..operators.load_summaries import period_profile, store_summaries
from ..schemas import SILVER_COLUMNS
from ..session import materialized, new_work_dir
from . import defaults, inputs

JANUARY = (dt.date(2024, 1, 1), dt.date(2024, 1, 31))
PROFILED_COLUMNS = ["transaction_id", "amount", "status", "merchant_id", "customer_id",
                    "transaction_date", "payment_method"]
MARCH = (dt.date(2024, 3, 1), dt.date(2024, 3, 31))


def _period(df: DataFrame, bounds: tuple[dt.date, dt.date]) -> DataFrame:
    return df.where(F.col("transaction_date").between(F.lit(bounds[0]), F.lit(bounds[1])))


def quality_suite_silver(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten declared Silver checks, one row each, from one aggregate pass."""
    return quality.run_checks(inputs.silver(spark, base_dir), quality.silver_suite())


def promotion_contract_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The promotions data contract, one result row per check."""
    return quality.run_checks(inputs.table(spark, base_dir, "promotions"),
                              quality.promotion_suite())


def orphan_merchant_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merchant ids in Silver that the merchant dimension lacks, with their row counts."""
    return quality.relationship_orphans(inputs.silver(spark, base_dir), "merchant_id",
                                        inputs.table(spark, base_dir, "merchant_dim"),
                                        "merchant_id")


def freshness_check(spark: SparkSession, base_dir: str,
                    now: dt.datetime = defaults.NOW) -> DataFrame:
    """Hours since the latest Bronze load, with PASS, WARN or FAIL."""
    return quality.freshness(inputs.transactions_feed(spark, base_dir),
                             "ingestion_timestamp", now)


def quality_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw row count, null ids, negative amounts and surplus duplicate ids."""
    return quality.quality_snapshot(inputs.transactions_feed(spark, base_dir))


def anomaly_scan(spark: SparkSession, base_dir: str, as_of: dt.date = defaults.AS_OF) -> DataFrame:
    """Raw-data anomalies with counts, example ids and severity."""
    return quality.anomaly_scan(inputs.transactions_feed(spark, base_dir), as_of)


def domain_violations(spark: SparkSession, base_dir: str,
                      as_of: dt.date = defaults.AS_OF) -> DataFrame:
    """Silver rows breaking payment domain rules, one row per rule broken."""
    return quality.domain_violations(inputs.silver(spark, base_dir), as_of)


def repair_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver rows and revenue before and after the idempotent clean-up fixes."""
    return quality.repair_impact(inputs.transactions_feed(spark, base_dir),
                                 inputs.merchants(spark, base_dir), new_work_dir(spark, "repaired"))


def null_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null count and percentage for every raw column."""
    return profile.null_rates(inputs.transactions_feed(spark, base_dir))


def profile_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per Silver column: type, counts, exact distinct count, minimum, maximum and mean."""
    return profile.profile_table(inputs.silver(spark, base_dir).select(*SILVER_COLUMNS))


def period_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """A profile of each month's raw loads, from the small summaries stored per load."""
    path = new_work_dir(spark, "load-summaries")
    store_summaries(spark, inputs.transactions_feed(spark, base_dir), PROFILED_COLUMNS, path)
    return (period_profile(spark.read.parquet(path), F.trunc("load_date", "month"))
            .withColumnRenamed("period", "month"))


def profile_distinct_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch-based distinct counts for every raw column, exact when small."""
    return profile.approx_distinct_profile(inputs.transactions_feed(spark, base_dir))


def value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per raw value of the categorical transaction columns."""
    return profile.value_counts(inputs.transactions_feed(spark, base_dir),
                                ["status", "payment_method", "payment_gateway"])


def column_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlations between run metrics of the job history."""
    runs = inputs.table(spark, base_dir, "job_runs").withColumn(
        "runtime_minutes", monitoring.minutes_between("started_at", "ended_at"))
    return profile.column_correlations(
        runs, ["rows_input", "rows_output", "rows_unmatched", "runtime_minutes"])


def distribution_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """March against January: KS on amount, chi-square on three categories."""
    silver = inputs.silver(spark, base_dir).where(
        F.col("transaction_date").between(F.lit(JANUARY[0]), F.lit(MARCH[1])))
    d = F.col("transaction_date")
    side = (F.when(d.between(F.lit(JANUARY[0]), F.lit(JANUARY[1])), F.lit(0))
             .when(d.between(F.lit(MARCH[0]), F.lit(MARCH[1])), F.lit(1)))
    return profile.distribution_drift_by(silver, side, numeric=["amount"],
                                         categorical=["status", "payment_method", "category"])


SILVER_STRING_COLUMNS = ["transaction_id", "status", "merchant_id", "customer_id",
                         "payment_method", "merchant_name", "category", "city",
                         "quality_flag", "pipeline_run_id"]


def value_set_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """String columns whose set of values differs between January and March."""
    silver = inputs.silver(spark, base_dir)
    return profile.value_set_drift(_period(silver, JANUARY), _period(silver, MARCH),
                                   SILVER_STRING_COLUMNS)


def new_payment_methods(spark: SparkSession, base_dir: str,
                        since: dt.date = dt.date(2024, 3, 1)) -> DataFrame:
    """Payment methods first seen on or after `since`."""
    return profile.new_values(inputs.silver(spark, base_dir), "payment_method",
                              "transaction_date", since)


def evaluate_slos(spark: SparkSession, base_dir: str,
                  now: dt.datetime = defaults.SLO_NOW) -> DataFrame:
    """Service-level results per run and a freshness result per job."""
    return monitoring.evaluate_slos(inputs.table(spark, base_dir, "job_runs"), now)


def evaluate_alerts(spark: SparkSession, base_dir: str,
                    now: dt.datetime = defaults.SLO_NOW) -> DataFrame:
    """Alerts raised from service levels, merchant failure rates and new payment methods."""
    silver = inputs.silver(spark, base_dir)
    slos = monitoring.evaluate_slos(inputs.table(spark, base_dir, "job_runs"), now)
    return monitoring.evaluate_alerts(slos, gold.merchant_performance(silver), silver)


def morning_health_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """One summary row: Silver profile, status mix, Gold health, drift, checks."""
    return health_report(materialized(inputs.silver(spark, base_dir), "silver"))


def health_report(silver: DataFrame) -> DataFrame:
    """The morning report on stored Silver rows, which it reads several times."""
    status = F.col("status")
    stats = silver.agg(F.count(F.lit(1)).alias("silver_rows"),
                       F.count_if(status == "COMPLETED").alias("completed_rows"),
                       F.count_if(status == "FAILED").alias("failed_rows"),
                       F.count_if(status == "PENDING").alias("pending_rows"),
                       F.min("amount").alias("min_amount"), F.max("amount").alias("max_amount"),
                       (F.sum("amount").cast("double") / F.count("amount"))
                       .alias("mean_amount")).first()
    health = reports.gold_health_summary(gold.merchant_performance(silver)).first()
    drift = profile.value_set_drift(_period(silver, JANUARY), _period(silver, MARCH),
                                    SILVER_STRING_COLUMNS).select("dataset_drifted").first()
    checks = quality.check_totals(quality.run_checks(silver, quality.silver_suite())).first()
    row = {**stats.asDict(),
           "merchant_count": health["merchant_count"], "total_revenue": health["total_revenue"],
           "mean_failure_rate_pct": health["mean_failure_rate_pct"],
           "max_failure_rate_pct": health["max_failure_rate_pct"],
           "dataset_drifted": bool(drift["dataset_drifted"]) if drift else False,
           "checks_passed": checks["checks_passed"], "checks_failed": checks["checks_failed"]}
    return silver.sparkSession.createDataFrame([row], MORNING_REPORT_SCHEMA)


MORNING_REPORT_SCHEMA = (
    "silver_rows bigint, completed_rows bigint, failed_rows bigint, pending_rows bigint, "
    "min_amount decimal(18,2), max_amount decimal(18,2), mean_amount double, "
    "merchant_count bigint, total_revenue decimal(18,2), mean_failure_rate_pct double, "
    "max_failure_rate_pct double, dataset_drifted boolean, checks_passed bigint, "
    "checks_failed bigint")

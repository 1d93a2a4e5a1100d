"""Jobs over operational logs: errors, fixes, audit log, reviews and traces."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parsing import parse_date
from ..operators import oplogs, report_search, traces
from . import inputs


def error_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Job errors grouped by the fingerprint of their last meaningful lines."""
    return oplogs.error_fingerprints(inputs.table(spark, base_dir, "error_events"))


def match_known_fixes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each job error with the newest successful remembered fix for its fingerprint."""
    return oplogs.match_known_fixes(inputs.table(spark, base_dir, "error_events"),
                                    inputs.table(spark, base_dir, "fix_history"))


def run_incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failed and halted job runs: their latest error, a known fix and the time to recover."""
    return oplogs.run_incidents(inputs.table(spark, base_dir, "job_runs"),
                                inputs.table(spark, base_dir, "error_events"),
                                inputs.table(spark, base_dir, "fix_history"))


def ingest_review_replies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The issues in the raw JSON replies of SQL reviews, one row each."""
    return oplogs.review_issues(inputs.table(spark, base_dir, "review_replies"))


def query_audit_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit-log entries and rows returned per outcome."""
    return oplogs.query_audit_summary(inputs.table(spark, base_dir, "query_audit"))


def parse_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """The SQL extracted from each raw model reply of the audit log."""
    return oplogs.parse_responses(inputs.table(spark, base_dir, "query_audit"))


def finding_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Code-review findings per file and severity, per file, and in total."""
    return oplogs.finding_counts(inputs.table(spark, base_dir, "code_reviews"))


def span_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trace spans per kind: counts, errors, traces, latency and tokens."""
    return oplogs.span_summary(inputs.table(spark, base_dir, "llm_spans"))


def trace_bottlenecks(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long every traced question took, its tokens, and the step that held it up."""
    return traces.trace_bottlenecks(inputs.table(spark, base_dir, "llm_spans"))


def similar_incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three incident reports that read most like each job error."""
    return report_search.similar_reports(inputs.table(spark, base_dir, "error_events"),
                                         inputs.table(spark, base_dir, "incident_reports"))


def delivery_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Settlement file deliveries per gateway and ISO week.

    Every gateway is expected to deliver one settlement file for each day on
    which any gateway delivered one; a week is complete when all of its
    expected daily files arrived, partial when some did, missing when none.
    """
    settlements = inputs.table(spark, base_dir, "settlements")
    day = parse_date(F.regexp_extract("settlement_file", r"(\d{4}-\d{2}-\d{2})", 1))
    files = (settlements.select(F.col("gateway").alias("owner"), "settlement_file",
                                day.alias("day"))
             .where(F.col("day").isNotNull()).distinct())
    week = F.date_trunc("week", F.col("day")).cast("date")
    delivered = files.select("owner", week.alias("period"),
                             F.col("settlement_file").alias("file_path"))
    manifest = (files.select("day").distinct()
                     .select(week.alias("period"),
                             F.concat(F.lit("settlements/{owner}/settle_"),
                                      F.date_format("day", "yyyy-MM-dd"), F.lit(".csv"))
                             .alias("file_path"),
                             F.lit(True).alias("core")))
    owners = files.select("owner").distinct()
    return oplogs.delivery_status(owners, manifest, delivered)

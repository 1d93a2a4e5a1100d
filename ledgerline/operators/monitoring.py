"""Service levels and alert rules over run history and Gold tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Service levels of the daily jobs.
FRESHNESS_HOURS = 24.0
QUALITY_MIN_PCT = 99.9
ROW_COUNT_MIN, ROW_COUNT_MAX = 17, 25
RUNTIME_MAX_MINUTES = 120.0

# Alert thresholds derived from the service levels.
QUALITY_CRITICAL_PCT = 99.85
RUNTIME_WARN_MINUTES = 108.0        # within 10% of the runtime limit
ROW_COUNT_NEAR_LOW = 18.7           # within 10% of the lower bound
ROW_COUNT_NEAR_HIGH = 22.5          # within 10% of the upper bound
MERCHANT_FAILURE_WARN_PCT = 30.0
KNOWN_METHODS = ["UPI", "CREDIT_CARD", "DEBIT_CARD"]


def minutes_between(start: str | Column, end: str | Column) -> Column:
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return (F.unix_micros(e) - F.unix_micros(s)) / 6.0e7


def evaluate_slos(runs: DataFrame, now: dt.datetime) -> DataFrame:
    """Three rows per run (quality, row count, runtime) and one freshness row per job.

    An observation that needs a missing value is null, and so is its verdict.
    """
    quality = F.try_divide((F.col("rows_after_filter") - F.col("rows_unmatched")) * 100.0,
                           F.col("rows_input").cast("double"))
    rows_out = F.col("rows_output").cast("double")
    runtime = minutes_between("started_at", "ended_at")
    per_run = runs.select("job_name", "run_id", F.inline(F.array(
        F.struct(F.lit("quality").alias("slo"), quality.alias("observed"),
                 (quality >= QUALITY_MIN_PCT).alias("met")),
        F.struct(F.lit("row_count").alias("slo"), rows_out.alias("observed"),
                 rows_out.between(ROW_COUNT_MIN, ROW_COUNT_MAX).alias("met")),
        F.struct(F.lit("runtime").alias("slo"), runtime.alias("observed"),
                 (runtime <= RUNTIME_MAX_MINUTES).alias("met")),
    )))
    last_success = F.max(F.when(F.col("status") == "SUCCESS", F.col("ended_at")))
    hours = (F.unix_micros(F.lit(now).cast("timestamp")) - F.unix_micros(last_success)) / 3.6e9
    fresh = (runs.groupBy("job_name")
                 .agg(hours.alias("observed"))
                 .select("job_name", F.lit(None).cast("string").alias("run_id"),
                         F.lit("freshness").alias("slo"), "observed",
                         (F.col("observed") <= FRESHNESS_HOURS).alias("met")))
    return per_run.unionByName(fresh)


def evaluate_alerts(slos: DataFrame, perf: DataFrame, silver: DataFrame) -> DataFrame:
    """One row per firing rule and subject, with severity and the observed value."""
    def fire(severity: str, rule: str, cond: Column, subject: Column) -> DataFrame:
        return slos.where(cond & F.col("observed").isNotNull()).select(
            F.lit(severity).alias("severity"), F.lit(rule).alias("rule"),
            subject.cast("string").alias("subject"), F.col("observed"))

    slo, obs = F.col("slo"), F.col("observed")
    run, job = F.col("run_id"), F.col("job_name")
    parts = [
        fire("CRITICAL", "stale", (slo == "freshness") & (obs > FRESHNESS_HOURS), job),
        fire("CRITICAL", "low_quality", (slo == "quality") & (obs < QUALITY_CRITICAL_PCT), run),
        fire("CRITICAL", "row_count", (slo == "row_count")
             & ~obs.between(ROW_COUNT_MIN, ROW_COUNT_MAX), run),
        fire("WARNING", "runtime_near_limit", (slo == "runtime") & (obs >= RUNTIME_WARN_MINUTES), run),
        fire("WARNING", "quality_degraded", (slo == "quality") & (obs >= QUALITY_CRITICAL_PCT)
             & (obs < QUALITY_MIN_PCT), run),
        fire("INFO", "row_count_near_bounds", (slo == "row_count")
             & (obs.between(ROW_COUNT_MIN, ROW_COUNT_NEAR_LOW)
                | obs.between(ROW_COUNT_NEAR_HIGH, ROW_COUNT_MAX)), run),
    ]
    merchants = perf.where(F.col("failure_rate_pct") > MERCHANT_FAILURE_WARN_PCT).select(
        F.lit("WARNING").alias("severity"), F.lit("merchant_failure_rate").alias("rule"),
        F.col("merchant_id").alias("subject"), F.col("failure_rate_pct").alias("observed"))
    methods = (silver.where(F.col("payment_method").isNotNull()
                            & ~F.col("payment_method").isin(*KNOWN_METHODS))
                     .groupBy("payment_method").agg(F.count(F.lit(1)).cast("double").alias("observed"))
                     .select(F.lit("INFO").alias("severity"), F.lit("new_payment_method").alias("rule"),
                             F.col("payment_method").alias("subject"), "observed"))
    out = parts[0]
    for p in parts[1:] + [merchants, methods]:
        out = out.unionByName(p)
    return out

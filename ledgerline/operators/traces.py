"""Where traced questions spend their time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def self_times(spans: DataFrame) -> DataFrame:
    """``spans`` with the microseconds of each span that none of its children covers.

    ``spans`` has ``trace_id, span_id, parent_span_id, start, end`` in microseconds.
    Children may overlap each other and reach beyond their parent.
    """
    children = spans.select("trace_id", F.col("parent_span_id").alias("span_id"),
                            F.col("start").alias("child_start"), F.col("end").alias("child_end"))
    inside = (spans.join(children, ["trace_id", "span_id"])
              .withColumn("child_start", F.greatest("child_start", "start"))
              .withColumn("child_end", F.least("child_end", "end"))
              .where("child_end > child_start"))
    earlier = (Window.partitionBy("trace_id", "span_id").orderBy("child_start", "child_end")
               .rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.greatest(F.lit(0), F.col("child_end") - F.greatest(
        "child_start", F.coalesce(F.max("child_end").over(earlier), "child_start")))
    covered = (inside.withColumn("fresh", fresh).groupBy("trace_id", "span_id")
               .agg(F.sum("fresh").alias("covered")))
    own = F.col("end") - F.col("start") - F.coalesce("covered", F.lit(0))
    return spans.join(covered, ["trace_id", "span_id"], "left").withColumn("self_us", own)


def trace_bottlenecks(spans: DataFrame) -> DataFrame:
    """Per trace: spans, errors, tokens, latency, and the span with the most time of its own.

    A span without an end, or with one before its start, counts for ``spans``,
    ``error_spans`` and ``tokens`` only.
    """
    tokens = F.coalesce("prompt_tokens", F.lit(0)) + F.coalesce("completion_tokens", F.lit(0))
    totals = spans.groupBy("trace_id").agg(
        F.count("*").alias("spans"), F.count_if(F.col("status") == "ERROR").alias("error_spans"),
        F.sum(tokens).cast("long").alias("tokens"))
    closed = spans.where("end_time >= start_time").select(
        "trace_id", "span_id", "parent_span_id", "name", F.unix_micros("start_time").alias("start"),
        F.unix_micros("end_time").alias("end"))
    slowest = F.min(F.struct((-F.col("self_us")).alias("rank"), "span_id", "name"))
    times = self_times(closed).groupBy("trace_id").agg(
        ((F.max("end") - F.min("start")) / 1000).alias("latency_ms"), slowest.alias("slowest"))
    return totals.join(times, "trace_id", "left").select(
        "trace_id", "spans", "error_spans", "tokens", "latency_ms",
        F.col("slowest.span_id").alias("slowest_span_id"), F.col("slowest.name").alias("slowest_name"),
        (-F.col("slowest.rank") / 1000).alias("slowest_ms"))

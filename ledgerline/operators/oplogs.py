"""Analytics over operational logs: job errors, fixes, audit logs, reviews, traces."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.hashing import error_fingerprint, last_line
from .joins import broadcast_if_bounded
from .silver import dedup_by_order

# A fenced block: three backticks, an optional language word, a line break,
# the content (shortest match), and three closing backticks.
FENCED_BLOCK = r"```[A-Za-z0-9_+\-]*[ \t]*\r?\n([\s\S]*?)```"
SURROUNDING_SPACE = r"^\s+|\s+$"


def with_fingerprint(errors: DataFrame, text_col: str = "error_text") -> DataFrame:
    return errors.withColumn("fingerprint", error_fingerprint(text_col))


def error_fingerprints(errors: DataFrame) -> DataFrame:
    """Errors grouped by fingerprint: count, first and last time, last line.

    The last line is the same for every text of a fingerprint whenever the
    text has at most three meaningful lines; otherwise the latest error's is
    reported.
    """
    fp = with_fingerprint(errors).withColumn("_last", last_line("error_text"))
    latest = F.max_by(F.col("_last"), F.struct("occurred_at", "error_id"))
    return fp.groupBy("fingerprint").agg(F.count(F.lit(1)).alias("error_count"),
                                         F.min("occurred_at").alias("first_seen"),
                                         F.max("occurred_at").alias("last_seen"),
                                         latest.alias("last_line"))


def match_known_fixes(errors: DataFrame, fixes: DataFrame) -> DataFrame:
    """Each error with the newest successful fix for its fingerprint, if any."""
    best = dedup_by_order(fixes.where(F.col("success") == 1), ["error_fingerprint"],
                          [F.col("created_at").desc(), F.col("id").desc()])
    fixes_by_fp = best.select(F.col("error_fingerprint").alias("fingerprint"),
                              F.col("id").alias("fix_id"), "fixed_code", "fix_rationale")
    return (with_fingerprint(errors).select("error_id", "fingerprint")
            .join(fixes_by_fp, "fingerprint", "left")
            .select("error_id", "fingerprint", "fix_id", "fixed_code", "fix_rationale"))


def run_incidents(runs: DataFrame, errors: DataFrame, fixes: DataFrame) -> DataFrame:
    """Failed and halted runs with their latest error, its known fix and the recovery.

    A run has recovered with the next successful run of its job, if there is one.
    """
    latest = F.struct("occurred_at", "error_id")
    per_run = errors.where(F.col("run_id").isNotNull()).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("error_count"), F.max(latest)["error_id"].alias("error_id"),
        F.max_by("error_text", latest).alias("error_text"))
    with_fix = per_run.select("run_id", "error_count", "error_id").join(
        match_known_fixes(per_run, fixes).select("error_id", "fingerprint", "fix_id"), "error_id")
    started = F.unix_micros("started_at")
    # From the newest run back, so that the frame only ever grows.
    later = (Window.partitionBy("job_name").orderBy(-started)
             .rangeBetween(Window.unboundedPreceding, -1))
    success = F.when(F.col("status") == "SUCCESS", F.struct(started.alias("at"), "run_id"))
    incidents = (runs.withColumn("next", F.min(success).over(later))
                 .where(F.col("status").isin("FAILED", "HALTED")))
    return incidents.join(with_fix, "run_id", "left").select(
        "run_id", "job_name", "run_date", "status", "error_message",
        F.coalesce("error_count", F.lit(0)).alias("error_count"), "fingerprint", "fix_id",
        F.col("next.run_id").alias("recovered_run_id"),
        ((F.col("next.at") - started) / 3.6e9).alias("recovery_hours"))


def query_audit_summary(log: DataFrame) -> DataFrame:
    """Entries per outcome and rows returned by generated queries."""
    return log.groupBy("status").agg(
        F.count(F.lit(1)).alias("entries"),
        F.coalesce(F.sum("row_count"), F.lit(0)).cast("long").alias("rows_returned"))


def parse_responses(log: DataFrame, col: str = "sql") -> DataFrame:
    """The SQL inside each raw model reply, fences and prose stripped.

    The first fenced block wins; without one the whole reply is kept, with
    surrounding white space removed. The raw text is kept beside it.
    """
    raw = F.col(col)
    fenced = F.coalesce(raw.rlike(FENCED_BLOCK), F.lit(False))
    inner = F.regexp_extract(raw, FENCED_BLOCK, 1)
    extracted = F.when(fenced, inner).otherwise(raw)
    return log.select("timestamp", "question", raw.alias("raw"), fenced.alias("fenced"),
                      F.regexp_replace(extracted, SURROUNDING_SPACE, "").alias("extracted_sql"))


ISSUE_FIELDS = ("severity", "category", "title", "line", "problem", "fix")


def _issues_of_reply(raw: str | None) -> list[dict] | None:
    """The issues in a model's JSON reply; None if it is not one whole object in standard JSON."""
    text = (raw or "").strip()
    if text.startswith("```"):
        text = text.partition("\n")[2]
        text = text.rpartition("```")[0] if "```" in text else text

    def refuse(name: str) -> None:
        raise ValueError(f"{name} is not standard JSON")

    def as_text(value: object) -> str | None:
        if value is None:
            return None
        found = value if isinstance(value, str) else json.dumps(value, ensure_ascii=False)
        # Half a surrogate pair can be written in JSON but not stored as text.
        return found.encode("utf-16", "surrogatepass").decode("utf-16", "replace")

    try:
        reply = json.loads(text, parse_constant=refuse)
    except (ValueError, RecursionError):
        return None
    if not isinstance(reply, dict):
        return None
    issues = [] if reply.get("issues") is None else reply["issues"]
    if not isinstance(issues, list) or not all(isinstance(issue, dict) for issue in issues):
        return None
    return [{field: as_text(issue.get(field)) for field in ISSUE_FIELDS} for issue in issues]


def review_issues(replies: DataFrame) -> DataFrame:
    """One row per issue in the JSON replies of SQL reviews, numbered from 1.

    White space and a code fence around the object are ignored. A reply
    without issues gives one row with nulls, and so does one that can't be
    read, with ``parsed`` false.
    """
    fields = ", ".join(f"{field}: string" for field in ISSUE_FIELDS)

    @F.pandas_udf(f"array<struct<{fields}>>")
    def issues_of(raw: pd.Series) -> pd.Series:
        return raw.map(_issues_of_reply)

    read = replies.select("reply_id", "target", issues_of("raw").alias("issues"))
    return read.select("reply_id", "target", F.col("issues").isNotNull().alias("parsed"),
                       F.posexplode_outer("issues").alias("place", "issue")).select(
        "reply_id", "target", "parsed", (F.col("place") + 1).alias("issue_no"), "issue.*")


def finding_counts(reviews: DataFrame) -> DataFrame:
    """Findings per file and severity, per file, and in total.

    Severity is trimmed and upper-cased, null becoming UNKNOWN. Reviews with
    no findings still give their file a row with 0, and the total has a row
    even without any review.
    """
    exploded = reviews.select("file_path", F.explode_outer("findings").alias("f"))
    sev = F.when(F.col("f").isNotNull(),
                 F.coalesce(F.upper(F.trim(F.col("f.severity"))), F.lit("UNKNOWN")))
    rolled = (exploded.withColumn("severity", sev)
                      .rollup("file_path", "severity")
                      .agg(F.count("f").alias("findings"), F.grouping_id().alias("_g")))
    level = F.when(F.col("_g") == 0, "file_severity").otherwise("file")
    per_file = (rolled.where((F.col("_g") == 1) | ((F.col("_g") == 0) & F.col("severity").isNotNull()))
                      .select(level.alias("level"), "file_path", "severity", "findings"))
    nothing = F.lit(None).cast("string")
    total = reviews.where("findings IS NOT NULL").agg(F.coalesce(F.sum(F.size(F.filter("findings", lambda f: f.isNotNull()))), F.lit(0))
                        .alias("findings"))
    return per_file.unionByName(total.select(
        F.lit("total").alias("level"), nothing.alias("file_path"), nothing.alias("severity"),
        "findings"))


def span_summary(spans: DataFrame) -> DataFrame:
    """Per span kind: counts, errors, traces, latency and token totals."""
    latency = (F.unix_micros("end_time") - F.unix_micros("start_time")) / 1000.0
    return spans.groupBy("span_kind").agg(
        F.count(F.lit(1)).alias("spans"),
        F.count_if(F.col("status") == "ERROR").alias("error_spans"),
        F.count_distinct("trace_id").alias("traces"),
        F.avg(latency).alias("avg_latency_ms"),
        F.max(latency).alias("max_latency_ms"),
        F.coalesce(F.sum("prompt_tokens"), F.lit(0)).cast("long").alias("prompt_tokens"),
        F.coalesce(F.sum("completion_tokens"), F.lit(0)).cast("long").alias("completion_tokens"))


# Delivery statuses from worst to best; the rank orders owners.
DELIVERY_RANK = {"missing": 0, "partial": 1, "complete": 2, "master": 3}


def delivery_status(owners: DataFrame, manifest: DataFrame, files: DataFrame,
                    overrides: DataFrame | None = None) -> DataFrame:
    """Per owner and period: missing, partial, complete or master.

    ``owners`` has ``owner``; ``manifest`` has ``period, file_path, core``
    (core files are required, the rest are extras), where ``{owner}`` in a
    path stands for the owner's name in lower case; ``files`` has ``owner,
    period, file_path`` as delivered. Paths match case-insensitively.
    ``overrides`` (``owner, period, status``) set a period's status by hand.
    ``owner_rank`` orders owners by worst status, then completed periods
    (more first), then name.

    The report has one row per owner and period by definition; it is built by
    exploding the short list of manifest periods onto each owner, then
    equi-joining the manifest and the delivered files.
    """
    norm = F.lower(F.trim(F.col("file_path")))
    period_list = sorted(r["period"] for r in manifest.select("period").distinct().collect())
    expected = broadcast_if_bounded(
        manifest.select("period", norm.alias("path"), F.col("core").cast("boolean")).distinct())
    delivered = files.select("owner", "period", norm.alias("path"), F.lit(True).alias("_got")) \
        .distinct()
    grid = (owners.select("owner").distinct()
                  .withColumn("period", F.explode(F.array(*[F.lit(p) for p in period_list])))
                  .join(expected, "period", "inner")
                  .withColumn("path", F.replace(F.col("path"), F.lit("{owner}"),
                                                F.lower(F.col("owner")))))
    marked = (grid.join(delivered, ["owner", "period", "path"], "left")
                  .withColumn("_got", F.coalesce("_got", F.lit(False))))
    per = marked.groupBy("owner", "period").agg(
        F.bool_and(F.when(F.col("core"), F.col("_got"))).alias("_all_core"),
        F.bool_or(F.when(F.col("core"), F.col("_got"))).alias("_any_core"),
        F.bool_and(F.when(~F.col("core"), F.col("_got"))).alias("_all_extra"),
        F.count_if(~F.col("core")).alias("_extras"))
    status = (F.when(~F.coalesce("_any_core", F.lit(False)), "missing")
               .when(~F.col("_all_core"), "partial")
               .when((F.col("_extras") > 0) & F.coalesce("_all_extra", F.lit(False)), "master")
               .otherwise("complete"))
    result = per.select("owner", "period", status.alias("status"))
    if overrides is not None:
        manual = overrides.select("owner", "period", F.col("status").alias("_manual"))
        result = (result.join(manual, ["owner", "period"], "left")
                        .select("owner", "period", F.coalesce("_manual", "status").alias("status")))
    rank = F.create_map(*[x for k, v in DELIVERY_RANK.items() for x in (F.lit(k), F.lit(v))])
    scored = result.withColumn("status_rank", rank[F.col("status")])
    per_owner = scored.groupBy("owner").agg(
        F.min("status_rank").alias("_worst"),
        F.count_if(F.col("status").isin("complete", "master")).alias("completed_periods"))
    # One row per owner: ranking this small table in one window is cheap.
    order = Window.orderBy(F.col("_worst"), F.col("completed_periods").desc(), F.col("owner"))
    ranked = per_owner.withColumn("owner_rank", F.row_number().over(order))
    return (scored.join(ranked, "owner", "inner")
                  .select("owner", "period", "status", "completed_periods", "owner_rank"))

"""Declarative data-quality checks, evaluated in one aggregate pass.

A check is a named aggregate (the observed value) plus a verdict on it.
:func:`run_checks` evaluates every single-table check of a suite in one
``agg`` over the table, then turns the one wide row into one row per check
with ``inline``. Results are an ordinary DataFrame with the columns
``check_name, column_name, observed, passed`` that gates and reports consume.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.parsing import is_blank_id, parse_amount, parse_date
from ..schemas import COMPLETED, FAILED, PENDING, REFUNDED, UNMATCHED
from ..session import materialized
from .silver import (dedup_by_order, enrich_merchants, filter_valid, latest_first,
                     with_parsed)


class CheckFailed(RuntimeError):
    """Raised when a blocking check fails."""


@dataclass(frozen=True)
class Check:
    """One check: an aggregate producing ``observed`` and a verdict on it.

    ``verdict`` receives the observed column and returns a boolean column;
    a null observation fails unless the verdict says otherwise.
    """

    name: str
    column: str | None
    observed: Callable[[], Column]
    verdict: Callable[[Column], Column]
    blocking: bool = True


def _col(name: str) -> Column:
    return F.col(name)


def row_count_between(lo: int, hi: int, name: str = "row_count_between") -> Check:
    return Check(name, None, lambda: F.count(F.lit(1)),
                 lambda o: o.between(lo, hi))


def row_count_positive(name: str = "row_count_positive") -> Check:
    return Check(name, None, lambda: F.count(F.lit(1)), lambda o: o > 0)


def not_null(column: str, name: str | None = None) -> Check:
    return Check(name or f"not_null_{column}", column,
                 lambda: F.count_if(_col(column).isNull()), lambda o: o == 0)


def unique(column: str | Sequence[str], name: str | None = None) -> Check:
    """Surplus rows among keys of one or several columns; a key with a null in it is left out."""
    columns = [column] if isinstance(column, str) else list(column)

    def surplus() -> Column:
        keys = [_col(c) for c in columns]
        filled = F.when(~F.exists(F.array(*[key.isNull() for key in keys]), lambda x: x), 1)
        return F.count(filled) - F.count_distinct(*keys)

    return Check(name or f"{'_'.join(columns)}_unique", ",".join(columns), surplus, lambda o: o == 0)


def non_negative(column: str, name: str | None = None) -> Check:
    return Check(name or f"{column}_non_negative", column,
                 lambda: F.count_if(_col(column) < 0), lambda o: o == 0)


def in_range(column: str, lo: float, hi: float, name: str | None = None) -> Check:
    """Rows outside ``lo..hi`` inclusive; nulls pass."""
    return Check(name or f"{column}_range", column,
                 lambda: F.count_if(~_col(column).between(lo, hi)), lambda o: o == 0)


def accepted_values(column: str, values: Sequence[str], name: str | None = None) -> Check:
    """Rows whose value is outside ``values``; nulls pass, as with ``NOT IN``."""
    return Check(name or f"{column}_accepted", column,
                 lambda: F.count_if(~_col(column).isin(*values)), lambda o: o == 0)


def forbidden_values(column: str, values: Sequence[str], name: str | None = None) -> Check:
    return Check(name or f"{column}_forbidden", column,
                 lambda: F.count_if(_col(column).isin(*values)), lambda o: o == 0)


def mean_between(column: str, lo: float, hi: float, name: str | None = None) -> Check:
    """The column mean within ``lo..hi``; a null mean fails."""
    return Check(name or f"mean_{column}_between", column,
                 lambda: F.sum(_col(column)).cast("double") / F.count(_col(column)),
                 lambda o: F.coalesce(o.between(lo, hi), F.lit(False)))


def min_between(column: str, lo: float, hi: float, name: str | None = None) -> Check:
    return Check(name or f"min_{column}_between", column,
                 lambda: F.min(_col(column)),
                 lambda o: F.coalesce(o.between(lo, hi), F.lit(False)))


def length_equals(column: str, length: int, name: str | None = None) -> Check:
    """Rows whose text length differs from ``length``; nulls pass."""
    return Check(name or f"{column}_length", column,
                 lambda: F.count_if(F.length(_col(column)) != length), lambda o: o == 0)


def length_between(column: str, lo: int, hi: int, name: str | None = None) -> Check:
    return Check(name or f"{column}_length", column,
                 lambda: F.count_if(~F.length(_col(column)).between(lo, hi)), lambda o: o == 0)


def run_checks(df: DataFrame, suite: Sequence[Check]) -> DataFrame:
    """Evaluate ``suite`` over ``df`` in one pass; one row per check."""
    observed = df.agg(*[c.observed().cast("double").alias(f"_o{i}") for i, c in enumerate(suite)])
    rows = [F.struct(F.lit(c.name).alias("check_name"),
                     F.lit(c.column).cast("string").alias("column_name"),
                     F.col(f"_o{i}").alias("observed"),
                     F.coalesce(c.verdict(F.col(f"_o{i}")), F.lit(False)).alias("passed"))
            for i, c in enumerate(suite)]
    return observed.select(F.inline(F.array(*rows)))


def check_totals(results: DataFrame) -> DataFrame:
    """Pass and fail totals of a result table, as one row."""
    return results.agg(F.count_if(F.col("passed")).alias("checks_passed"),
                       F.count_if(~F.col("passed")).alias("checks_failed"))


def enforce(results: DataFrame, suite: Sequence[Check]) -> None:
    """Raise :class:`CheckFailed` when a blocking check of ``suite`` failed."""
    blocking = [c.name for c in suite if c.blocking]
    failed = (results.where(~F.col("passed") & F.col("check_name").isin(*blocking))
                     .select("check_name").collect())
    if failed:
        raise CheckFailed("failed checks: " + ", ".join(r["check_name"] for r in failed))


def silver_suite(row_lo: int = 10, row_hi: int = 30, mean_lo: float = 100,
                 mean_hi: float = 5000) -> list[Check]:
    """The ten declared checks on Silver."""
    return [
        row_count_between(row_lo, row_hi),
        not_null("transaction_id"),
        not_null("amount"),
        not_null("status"),
        not_null("transaction_date"),
        non_negative("amount", name="amount_non_negative"),
        unique("transaction_id", name="transaction_id_unique"),
        accepted_values("status", [COMPLETED, FAILED, PENDING], name="status_accepted"),
        accepted_values("quality_flag", ["CLEAN", "UNMATCHED"], name="quality_flag_accepted"),
        mean_between("amount", mean_lo, mean_hi, name="mean_amount_between"),
    ]


def promotion_suite() -> list[Check]:
    """The data contract of the promotions table."""
    return [
        row_count_positive(),
        not_null("promo_id", name="promo_id_not_null"),
        not_null("customer_id", name="customer_id_not_null"),
        unique("promo_id", name="promo_id_unique"),
        in_range("discount_pct", 0, 100, name="discount_pct_range"),
        accepted_values("channel", ["Email", "SMS", "Push"], name="channel_accepted"),
        length_equals("customer_id", 10, name="customer_id_length"),
    ]


def relationship_orphans(child: DataFrame, column: str, parent: DataFrame,
                         key: str) -> DataFrame:
    """Non-null child keys absent from the parent, with their row counts.

    The child is aggregated per key first, so the anti join only sees one
    row per distinct key.
    """
    counts = (child.where(F.col(column).isNotNull())
                   .groupBy(column).agg(F.count(F.lit(1)).alias("row_count")))
    keys = parent.select(F.col(key).alias(column)).where(F.col(column).isNotNull())
    return counts.join(keys, column, "left_anti")


def freshness(df: DataFrame, column: str, now: dt.datetime, warn_hours: float = 12,
              fail_hours: float = 24) -> DataFrame:
    """Hours since the latest ``column`` value; PASS, WARN or FAIL."""
    latest = F.max(column)
    hours = (F.unix_micros(F.lit(now).cast("timestamp")) - F.unix_micros(latest)) / 3.6e9
    return (df.agg(latest.alias("latest_ingestion"), hours.alias("hours_since"))
              .withColumn("status",
                          F.when(F.col("hours_since") <= warn_hours, "PASS")
                           .when(F.col("hours_since") <= fail_hours, "WARN")
                           .otherwise("FAIL")))


def quality_snapshot(bronze: DataFrame) -> DataFrame:
    """One row: rows, null ids, negative parsed amounts, surplus duplicate ids."""
    tid = F.col("transaction_id")
    present = F.when(~is_blank_id(tid), tid)
    return bronze.agg(F.count(F.lit(1)).alias("row_count"),
                      F.count_if(is_blank_id(tid)).alias("null_ids"),
                      F.count_if(parse_amount("amount") < 0).alias("negative_amounts"),
                      (F.count(present) - F.count_distinct(present)).alias("duplicate_ids"))


ANOMALY_SEVERITY = {
    "null_values": "HIGH",
    "negative_amount": "HIGH",
    "duplicate_id": "MEDIUM",
    "high_amount": "LOW",
    "future_date": "MEDIUM",
}


def anomaly_scan(bronze: DataFrame, as_of: str | dt.date, examples: int = 5) -> DataFrame:
    """Five rows: null values, negatives, duplicates, extreme amounts, future dates.

    ``affected_rows`` counts the rows; ``examples`` holds up to ``examples``
    distinct ids of affected rows (the smallest ones); ``severity`` is the
    anomaly's fixed level, or OK when nothing is affected. The mean amount is
    a one-row aggregate; examples are limited per anomaly before they are
    collected, so no group is gathered whole.
    """
    parsed = materialized(bronze.select("transaction_id", parse_amount("amount").alias("amt"),
                                        F.col("status"),
                                        parse_date("transaction_date").alias("dt")), "parsed")
    mean = parsed.agg(F.sum("amt").cast("double") / F.count("amt")).first()[0]
    tid = F.col("transaction_id")
    flags = {
        "null_values": (is_blank_id(tid) | F.col("amt").isNull() | F.col("status").isNull()
                        | F.col("dt").isNull()),
        "negative_amount": F.coalesce(F.col("amt") < 0, F.lit(False)),
        "high_amount": (F.coalesce(F.col("amt") > F.lit(3 * mean), F.lit(False))
                        if mean is not None else F.lit(False)),
        "future_date": F.coalesce(F.col("dt") > F.lit(as_of).cast("date"), F.lit(False)),
    }
    row_flags = parsed.select(tid, *[c.alias(k) for k, c in flags.items()])
    counts = row_flags.agg(*[F.count_if(F.col(k)).alias(k) for k in flags])
    flagged = row_flags.select(tid, F.explode(F.array(*[
        F.when(F.col(k), F.lit(k)) for k in flags])).alias("anomaly")).where(
        F.col("anomaly").isNotNull() & ~is_blank_id(tid))
    # Duplicates: rows beyond the first of each non-empty id.
    per_id = (parsed.where(~is_blank_id(tid)).groupBy("transaction_id")
                    .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1))
    dup_count = per_id.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("duplicate_id"))
    dup_examples = per_id.select(tid, F.lit("duplicate_id").alias("anomaly"))
    candidates = flagged.select("anomaly", "transaction_id").distinct().unionByName(dup_examples)
    w = Window.partitionBy("anomaly").orderBy("transaction_id")
    picked = (candidates.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= examples)
                        .groupBy("anomaly")
                        .agg(F.array_sort(F.collect_list("transaction_id")).alias("examples")))
    count_row = counts.first().asDict()
    count_row["duplicate_id"] = dup_count.first()[0]
    order = ["null_values", "negative_amount", "duplicate_id", "high_amount", "future_date"]
    spark = bronze.sparkSession
    base = spark.createDataFrame(
        [(name, int(count_row[name] or 0), ANOMALY_SEVERITY[name]) for name in order],
        "anomaly string, affected_rows bigint, level string")
    return (base.join(picked, "anomaly", "left")
                .select("anomaly", "affected_rows",
                        F.coalesce(F.col("examples"), F.array().cast("array<string>"))
                        .alias("examples"),
                        F.when(F.col("affected_rows") == 0, F.lit("OK"))
                         .otherwise(F.col("level")).alias("severity")))


def domain_violations(silver: DataFrame, as_of: str | dt.date) -> DataFrame:
    """One row per Silver row and payment domain rule it breaks."""
    rules = F.array_compact(F.array(
        F.when((F.col("payment_method") == "UPI") & (F.col("amount") > 100000),
               F.lit("upi_over_limit")),
        F.when(F.col("transaction_date") > F.lit(as_of).cast("date"), F.lit("future_date")),
        F.when(~F.coalesce(F.col("status").isin(COMPLETED, FAILED, PENDING, REFUNDED),
                           F.lit(False)), F.lit("unknown_status")),
        F.when(F.col("quality_flag") == UNMATCHED, F.lit("unknown_merchant")),
        F.when((F.col("status") == COMPLETED) & (F.col("amount") == 0), F.lit("zero_completed")),
    ))
    return (silver.withColumn("_rules", rules).where(F.size("_rules") > 0)
                  .select("transaction_id", F.explode("_rules").alias("rule"), "amount",
                          "status", "merchant_id", "transaction_date"))


def strip_upper(c: str) -> Column:
    """Surrounding white space removed and the text upper-cased."""
    return F.upper(F.regexp_replace(F.col(c), r"^\s+|\s+$", ""))


# Neither a transaction's id nor whether Silver accepts it depends on these columns' spelling.
REPAIRED_COLUMNS = ("status", "payment_method", "merchant_id")


def repair_raw(bronze: DataFrame, columns: Sequence[str] = REPAIRED_COLUMNS) -> DataFrame:
    """Idempotent clean-up: the given columns stripped and upper-cased."""
    return bronze.withColumns({c: strip_upper(c) for c in columns})


def _snapshot_stats(label: str) -> Column:
    """Figures of the Silver rows whose ``snapshot`` is ``label``."""
    here = F.col("snapshot") == label
    completed = here & (F.col("status") == COMPLETED)
    return F.struct(F.lit(label).alias("snapshot"),
                    F.count_if(here).alias("silver_rows"),
                    F.count_if(here & (F.col("quality_flag") == "CLEAN")).alias("clean_rows"),
                    F.count_if(completed).alias("completed_rows"),
                    F.coalesce(F.sum(F.when(completed, F.col("amount"))), F.lit(0))
                    .cast("decimal(18,2)").alias("revenue"))


def repair_impact(bronze: DataFrame, merchants: DataFrame,
                  snapshot_path: str | None = None) -> DataFrame:
    """Silver rows and revenue before and after the clean-up fixes.

    The raw table is never changed; when ``snapshot_path`` is given the
    repaired rows are written there as a new snapshot. Valid rows are dealt by
    id once, as they were given; each task then builds Silver from both versions.
    """
    if snapshot_path is not None:
        repair_raw(bronze).write.mode("errorifexists").parquet(snapshot_path)
    dealt = filter_valid(with_parsed(bronze)).repartition("transaction_id")
    both = dealt.withColumn("snapshot", F.explode(F.array(F.lit("before"), F.lit("after"))))
    both = both.withColumns({c: F.when(F.col("snapshot") == "after", strip_upper(c)).otherwise(F.col(c))
                             for c in REPAIRED_COLUMNS})
    latest = dedup_by_order(both, ["transaction_id", "snapshot"], latest_first(both))
    stats = enrich_merchants(latest, merchants).agg(
        F.array(_snapshot_stats("before"), _snapshot_stats("after")).alias("stats"))
    return stats.select(F.inline("stats"))

"""Bronze -> Silver: parse, validate, quarantine, deduplicate and enrich.

The order matters and is fixed: rows are parsed, invalid rows are rejected
(with every reason that applies), the survivors are deduplicated per
transaction id, and only then enriched with the merchant dimension. Rejecting
before deduplicating means a broken late copy can never displace a good row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.hashing import surrogate_key
from ..functions.parsing import is_blank_id, parse_amount, parse_date
from ..schemas import CLEAN, QUARANTINE_COLUMNS, SILVER_COLUMNS, UNMATCHED
from .joins import broadcast_if_bounded


class QualityGateError(RuntimeError):
    """Raised when too many rows are rejected for Silver to be written."""


# Columns that break ties between versions of one transaction, after the
# latest ingest time: the business columns ascending, nulls first.
SILVER_TIE_BREAKERS = ["amount", "status", "merchant_id", "customer_id",
                       "transaction_date", "payment_method"]
# Final tie-breakers that make the surviving row unique even among copies.
LINEAGE_TIE_BREAKERS = ["source_file", "row_in_file", "pipeline_run_id"]


def load_dimension(dim: DataFrame, key: str, order: Sequence[Column]) -> DataFrame:
    """One row per non-null ``key``: the first row in ``order``; rows unchanged.

    Works for a dimension read from CSV, Parquet or made from rows alike.
    """
    return dedup_by_order(dim.where(F.col(key).isNotNull()), [key], order)


def cast_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns of ``schema`` cast with ``try_cast``: text that does not fit
    becomes null instead of failing the job. Other columns are kept."""
    casts = {f.name: F.col(f.name).try_cast(f.dataType) for f in schema.fields
             if f.name in df.columns}
    return df.withColumns(casts)


def filter_after_cutoff(df: DataFrame, column: str, cutoff) -> DataFrame:
    """Rows strictly after ``cutoff`` (an incremental load's lower bound)."""
    return df.where(F.col(column) > F.lit(cutoff))


def quarantine_split(df: DataFrame, rules: dict[str, Column]) -> tuple[DataFrame, DataFrame]:
    """Split rows into (good, rejected); each rule is a name and a condition
    that is true for a bad row. Rejected rows carry ``reasons``, the names of
    every rule they break, in rule order; a null condition does not reject."""
    reasons = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()]))
    marked = df.withColumn("reasons", reasons)
    good = marked.where(F.size("reasons") == 0).drop("reasons")
    return good, marked.where(F.size("reasons") > 0)


def load_merchant_dim(dim: DataFrame) -> DataFrame:
    """One row per non-null merchant id: the latest ``onboarded_date`` wins.

    Rows tied on the date are ordered by name, category, city and partner
    ascending with nulls last; rows are returned unchanged.
    """
    order = [F.col("onboarded_date").desc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in ("merchant_name", "category", "city", "partner_id")]
    return dedup_by_order(dim.where(F.col("merchant_id").isNotNull()), ["merchant_id"], order)


def dedup_by_order(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key in ``order``.

    ``row_number() == 1`` lets Spark insert a partial group limit before the
    shuffle, so each map task sends at most one row per key even when a single
    key holds a large share of the data.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rank", F.row_number().over(w))
              .where(F.col("_rank") == 1).drop("_rank"))


def with_parsed(bronze: DataFrame) -> DataFrame:
    """Add ``amount_value`` (decimal) and ``date_value`` (date) parsed from text."""
    return bronze.withColumns({
        "amount_value": parse_amount("amount"),
        "date_value": parse_date("transaction_date"),
    })


def reject_reasons() -> Column:
    """Array of every rule a parsed row breaks, in a fixed order; empty if none."""
    return F.array_compact(F.array(
        F.when(is_blank_id("transaction_id"), F.lit("null_id")),
        F.when(F.col("amount_value").isNull(), F.lit("null_amount")),
        F.when(F.col("amount_value") < 0, F.lit("negative_amount")),
        F.when(F.col("status").isNull(), F.lit("null_status")),
        F.when(F.col("date_value").isNull(), F.lit("null_date")),
    ))


def is_valid() -> Column:
    """True for a parsed row that Silver accepts.

    Zero amounts, future dates, PENDING and unknown statuses are accepted.
    """
    return (~is_blank_id("transaction_id") & F.col("amount_value").isNotNull()
            & (F.col("amount_value") >= 0) & F.col("status").isNotNull()
            & F.col("date_value").isNotNull())


def quarantine(bronze: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Every Bronze row that Silver rejects, with its raw values and reasons.

    ``row_in_file`` is null for sources that carry no line number.
    """
    parsed = with_parsed(bronze)
    present = set(parsed.columns)
    cols = [F.col(c) if c in present else F.lit(None).cast("bigint").alias(c)
            for c in QUARANTINE_COLUMNS if c != "reasons"]
    return (parsed.where(~is_valid())
                  .select(*cols, reject_reasons().alias("reasons"), *extra_columns))


def filter_valid(parsed: DataFrame) -> DataFrame:
    """Drop rejected rows and replace the raw text by the parsed values."""
    return (parsed.where(is_valid())
                  .withColumn("amount", F.col("amount_value"))
                  .withColumn("transaction_date", F.col("date_value"))
                  .drop("amount_value", "date_value"))


def latest_first(df: DataFrame, order: Sequence[str] = SILVER_TIE_BREAKERS) -> list[Column]:
    """Version order: latest ingest time, then ``order`` ascending, nulls first,
    then lineage columns so that exactly one row comes first."""
    cols = set(df.columns)
    spec = [F.col("ingestion_timestamp").desc()]
    spec += [F.col(c).asc_nulls_first() for c in order]
    spec += [F.col(c).asc_nulls_first() for c in LINEAGE_TIE_BREAKERS if c in cols]
    return spec


def dedup_latest(df: DataFrame, key: str | Sequence[str] = "transaction_id",
                 order: Sequence[str] = SILVER_TIE_BREAKERS) -> DataFrame:
    """One row per key: the latest version (see :func:`latest_first`).

    Nearly every row is the only version of its key, so rows are dealt by key before
    they are sorted: a task sorts one shuffle partition, not a whole split of the input.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return dedup_by_order(df.repartition(*keys), keys, latest_first(df, order))


def dedup_first(df: DataFrame, key: str = "transaction_id",
                arrival: Sequence[str] = ("ingestion_timestamp", "source_file", "row_in_file")
                ) -> DataFrame:
    """One row per key: the first arrival in ``arrival`` order wins."""
    cols = set(df.columns)
    spec = [F.col(c).asc_nulls_last() for c in arrival if c in cols]
    spec += [F.col(c).asc_nulls_first() for c in SILVER_TIE_BREAKERS]
    return dedup_by_order(df, [key], spec)


def enrich_merchants(txns: DataFrame, merchants: DataFrame,
                     merchants_source: DataFrame | None = None) -> DataFrame:
    """Left join to the loaded merchant dimension, adding name, category, city.

    ``quality_flag`` is CLEAN exactly when the merchant id (case-sensitive)
    is in the dimension, else UNMATCHED; the row count never changes because
    the dimension has one row per id. The dimension is broadcast only after
    its size is checked, so the hot merchant never lands in one shuffle task;
    ``merchants_source`` is the raw table it was loaded from, whose row count
    bounds it.
    """
    dim = merchants.select(
        "merchant_id", "merchant_name", "category", "city",
        F.lit(True).alias("_matched"))
    joined = txns.join(broadcast_if_bounded(dim, source=merchants_source), "merchant_id", "left")
    return (joined
            .withColumn("quality_flag",
                        F.when(F.col("_matched"), F.lit(CLEAN)).otherwise(F.lit(UNMATCHED)))
            .drop("_matched"))


def build_silver(bronze: DataFrame, merchants: DataFrame,
                 extra_columns: Sequence[str] = ("payment_gateway", "load_date"),
                 merchants_source: DataFrame | None = None) -> DataFrame:
    """Parse, validate, deduplicate (latest wins) and enrich Bronze rows.

    ``merchants`` is the output of :func:`load_merchant_dim`. The result holds
    the Silver columns plus ``extra_columns`` that downstream jobs may use;
    unused columns are pruned by the optimizer.
    """
    valid = filter_valid(with_parsed(bronze))
    latest = dedup_latest(valid)
    enriched = enrich_merchants(latest, merchants, merchants_source)
    present = set(enriched.columns)
    keep = SILVER_COLUMNS + [c for c in extra_columns if c in present]
    return enriched.select(*keep)


def rejected_share(bronze: DataFrame) -> DataFrame:
    """One row: input rows, rejected rows and the rejected percentage."""
    parsed = with_parsed(bronze)
    return (parsed.agg(F.count(F.lit(1)).alias("rows_input"),
                       F.count_if(~is_valid()).alias("rows_rejected"))
                  .withColumn("rejected_pct",
                              F.try_divide(F.col("rows_rejected") * 100.0, F.col("rows_input"))))


def quality_gate(bronze: DataFrame, max_pct: float = 5.0) -> dict:
    """Raise :class:`QualityGateError` when over ``max_pct`` % of rows are rejected.

    One aggregate pass over the input; run it before anything is written.
    """
    row = rejected_share(bronze).first()
    stats = {"rows_input": row["rows_input"], "rows_rejected": row["rows_rejected"],
             "rejected_pct": row["rejected_pct"] or 0.0}
    if stats["rejected_pct"] > max_pct:
        raise QualityGateError(
            f"{stats['rejected_pct']:.2f}% of rows rejected (limit {max_pct}%)")
    return stats


class StageCounts:
    """Row counts at input, after filter, after dedup and at output.

    Counts are gathered with ``DataFrame.observe`` while the Silver rows are
    computed, so logging them costs no extra pass over the data.
    """

    STAGES = ("input", "after_filter", "after_dedup", "output")

    def __init__(self) -> None:
        self.observations = {s: Observation(f"rows_{s}") for s in self.STAGES}

    def _observe(self, df: DataFrame, stage: str) -> DataFrame:
        return df.observe(self.observations[stage], F.count(F.lit(1)).alias("rows"))

    def build_silver(self, bronze: DataFrame, merchants: DataFrame) -> DataFrame:
        observed = self._observe(bronze, "input")
        valid = self._observe(filter_valid(with_parsed(observed)), "after_filter")
        latest = self._observe(dedup_latest(valid), "after_dedup")
        enriched = enrich_merchants(latest, merchants)
        present = set(enriched.columns)
        keep = SILVER_COLUMNS + [c for c in ("payment_gateway", "load_date") if c in present]
        return self._observe(enriched.select(*keep), "output")

    def counts(self) -> dict[str, int]:
        """The counts; call only after an action has run on the result."""
        return {s: int(o.get.get("rows", 0)) for s, o in self.observations.items()}


def add_surrogate_key(df: DataFrame, cols: Sequence[str], name: str = "surrogate_key",
                      sep: str = "-") -> DataFrame:
    """Add a stable hash key over ``cols`` (see :func:`functions.hashing.surrogate_key`)."""
    return df.withColumn(name, surrogate_key(cols, sep))

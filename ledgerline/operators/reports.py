"""Business reports over Silver and Gold.

Silver rows already carry the merchant's name, category and city from the
loaded dimension, and ``quality_flag = 'CLEAN'`` marks exactly the rows whose
merchant is in it. Reports that inner-join to the merchant dimension
therefore filter on the flag instead of joining again.

Global figures that every output row carries (a mean, a median, overall
revenue) are computed as one-row aggregates and attached as literals; they
are a handful of numbers, never a table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.metrics import (count_status, failed_count, pct_half_up, pct_raw, revenue,
                                 round_money, total_amount)
from ..functions.parsing import parse_amount, parse_date
from ..schemas import CLEAN, COMPLETED, FAILED, MONEY
from ..session import materialized
from .joins import broadcast_if_bounded


def _date(value: str | dt.date) -> Column:
    return F.lit(value).cast("date")


def _rank_top(df: DataFrame, order: Sequence[Column], n: int | None) -> DataFrame:
    """Add ``rank`` from 1 in ``order`` and keep the first ``n`` rows.

    With ``n`` the ordering is a distributed top-k and only ``n`` rows are
    ranked; ``order`` must end with a unique key so ranks are deterministic.
    """
    if n is None:
        return _rank_all(df, order)
    return df.orderBy(*order).limit(n).withColumn(
        "rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def _rank_all(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Add ``rank`` from 1 in ``order`` to all rows, over many tasks.

    The rows are dealt to partitions by ranges of ``order`` and numbered there; a row's
    rank is its number plus the rows of the partitions before its own.
    """
    place = F.monotonically_increasing_id()  # the partition, then 33 bits for the row in it
    placed = materialized(df.repartitionByRange(*order).sortWithinPartitions(*order)
                          .withColumn("_place", place), "ranked")
    part = F.shiftright("_place", 33)
    before, offsets = 0, []
    for row in placed.groupBy(part.alias("part")).count().orderBy("part").collect():
        offsets.append((row["part"], before))
        before += row["count"]
    parts = df.sparkSession.createDataFrame(offsets, "_part long, _before long")  # one row each
    return (placed.join(F.broadcast(parts), part == F.col("_part"))
            .withColumn("rank", (F.col("_before") + F.col("_place").bitwiseAND((1 << 33) - 1) + 1)
                        .cast("int"))
            .drop("_place", "_part", "_before"))


def _number_text(value: float) -> str:
    """A parameter as written in a message: whole numbers without a fraction."""
    number = float(value)
    return str(int(number)) if number.is_integer() else repr(number)


# --- simple lookups -----------------------------------------------------------------


def merchants_by_category(dim: DataFrame, category: str) -> DataFrame:
    """Merchant rows whose category equals ``category`` exactly.

    The value is bound as a literal, never spliced into query text, so any
    text (quotes included) is only compared.
    """
    return dim.where(F.col("category") == F.lit(category))


def staging_transactions(bronze: DataFrame, now: dt.datetime) -> DataFrame:
    """Typed, lower-cased rows without test merchants, stamped with ``now``.

    Drops null merchant ids and ids starting with the literal ``TEST_``
    (case-sensitive, so ``_`` is not a wildcard); nothing else is filtered.
    """
    kept = bronze.where(F.col("merchant_id").isNotNull()
                        & ~F.col("merchant_id").startswith("TEST_"))
    return kept.select(
        F.lower("transaction_id").alias("transaction_id"),
        parse_amount("amount").alias("amount"),
        F.lower("status").alias("status"),
        F.lower("merchant_id").alias("merchant_id"),
        F.lower("customer_id").alias("customer_id"),
        parse_date("transaction_date").alias("transaction_date"),
        F.lower("payment_method").alias("payment_method"),
        F.lit(now).cast("timestamp").alias("loaded_at"))


# --- merchant reports ---------------------------------------------------------------


def revenue_by_merchant(silver: DataFrame, since: str | dt.date) -> DataFrame:
    """Completed revenue and count per merchant name since ``since``.

    Only merchants in the dimension count (CLEAN rows); merchants sharing a
    name merge into one row.
    """
    rows = silver.where((F.col("status") == COMPLETED) & (F.col("quality_flag") == CLEAN)
                        & (F.col("transaction_date") >= _date(since)))
    return rows.groupBy("merchant_name").agg(
        F.sum("amount").cast(MONEY).alias("revenue"),
        F.count(F.lit(1)).alias("txn_count"))


def merchant_status_summary(silver: DataFrame) -> DataFrame:
    """Per known merchant: total, completed and failed counts, rate, revenue."""
    rows = silver.where(F.col("quality_flag") == CLEAN)
    return (rows.groupBy("merchant_id", "merchant_name", "category")
                .agg(F.count(F.lit(1)).alias("total_txns"),
                     count_status(COMPLETED).alias("completed_txns"),
                     failed_count().alias("failed_txns"),
                     revenue().alias("revenue"))
                .withColumn("failure_rate_pct", pct_half_up("failed_txns", "total_txns"))
                .select("merchant_id", "merchant_name", "category", "total_txns",
                        "completed_txns", "failed_txns", "failure_rate_pct", "revenue"))


def monthly_merchant_report(silver: DataFrame) -> DataFrame:
    """Revenue, count and failure rate per merchant id and calendar month."""
    return (silver.groupBy("merchant_id", "merchant_name",
                           F.trunc("transaction_date", "month").alias("month"))
                  .agg(revenue().alias("revenue"),
                       F.count(F.lit(1)).alias("txn_count"),
                       failed_count().alias("_failed"))
                  .withColumn("failure_rate_pct", pct_half_up("_failed", "txn_count"))
                  .drop("_failed"))


def top_merchants_by_revenue(perf: DataFrame, n: int | None = 10) -> DataFrame:
    """Merchants by completed revenue, highest first; ``n=None`` ranks all."""
    rows = perf.where(F.col("merchant_id").isNotNull()).select(
        "merchant_id", "merchant_name", "total_revenue", "txn_count")
    ranked = _rank_top(rows, [F.col("total_revenue").desc(), F.col("merchant_id").asc()], n)
    return ranked.select("rank", "merchant_id", "merchant_name", "total_revenue", "txn_count")


def failing_merchants(perf: DataFrame) -> DataFrame:
    """Merchants with a non-zero failure rate, worst first, with estimated failures."""
    rows = perf.where((F.col("failure_rate_pct") > 0) & F.col("merchant_id").isNotNull())
    estimate = F.round(F.col("txn_count").cast("decimal(20,0)")
                       * F.col("failure_rate_pct").cast("decimal(20,2)") / 100, 0)
    return (rows.select("merchant_id", "merchant_name", "txn_count", "failure_rate_pct",
                        estimate.cast("long").alias("failed_txns"))
                .orderBy(F.col("failure_rate_pct").desc(), F.col("merchant_id")))


def flag_merchants(perf: DataFrame, now: dt.datetime, min_txns: int = 2,
                   max_avg: float = 1000) -> DataFrame:
    """Merchants with at least ``min_txns`` rows and revenue per row below ``max_avg``."""
    avg = F.col("total_revenue").cast("double") / F.col("txn_count")
    reason = (f"Transaction count >= {_number_text(min_txns)} and average transaction "
              f"amount < {_number_text(max_avg)}")
    return (perf.where(F.col("merchant_id").isNotNull()
                       & (F.col("txn_count") >= min_txns) & (avg < max_avg))
                .select("merchant_id", "txn_count", "total_revenue",
                        avg.alias("avg_revenue_per_txn"),
                        F.lit(reason).alias("reason"),
                        F.lit(now).cast("timestamp").alias("flagged_at")))


def category_revenue(perf: DataFrame) -> DataFrame:
    """Per category (null is one group): merchants, revenue, transactions, mean."""
    return (perf.groupBy("category")
                .agg(F.count(F.lit(1)).alias("merchants"),
                     F.sum("total_revenue").cast(MONEY).alias("total_revenue"),
                     F.sum("txn_count").alias("total_txns"))
                .withColumn("avg_revenue_per_merchant",
                            F.col("total_revenue").cast("double") / F.col("merchants")))


def gold_health_summary(perf: DataFrame) -> DataFrame:
    """One row: merchant count, revenue, mean and max failure rate, worst merchant.

    The worst merchant has the highest rate; ties go to the lowest id, a null
    id last. ``min`` over a struct picks it in the same aggregate pass.
    """
    worst = F.min(F.struct((-F.col("failure_rate_pct")).alias("neg_rate"),
                           F.col("merchant_id").isNull().alias("id_null"),
                           F.col("merchant_id"), F.col("merchant_name")))
    return (perf.agg(F.count(F.lit(1)).alias("merchant_count"),
                     F.coalesce(F.sum("total_revenue"), F.lit(0)).cast(MONEY).alias("total_revenue"),
                     F.avg("failure_rate_pct").alias("mean_failure_rate_pct"),
                     F.max("failure_rate_pct").alias("max_failure_rate_pct"),
                     worst.alias("_worst"))
                .select("merchant_count", "total_revenue", "mean_failure_rate_pct",
                        "max_failure_rate_pct",
                        F.col("_worst.merchant_id").alias("worst_merchant_id"),
                        F.col("_worst.merchant_name").alias("worst_merchant_name")))


def recent_high_failure_merchants(silver: DataFrame, as_of: str | dt.date, days: int = 7,
                                  pct: float = 20) -> DataFrame:
    """Merchants whose failure rate over ``(as_of - days, as_of]`` exceeds ``pct``."""
    end = _date(as_of)
    rows = silver.where((F.col("transaction_date") > F.date_sub(end, days))
                        & (F.col("transaction_date") <= end)
                        & F.col("merchant_id").isNotNull())
    agg = rows.groupBy("merchant_id").agg(F.count(F.lit(1)).alias("txn_count"),
                                          failed_count().alias("failed_txns"))
    return (agg.where(F.col("failed_txns") * 100 > F.col("txn_count") * F.lit(float(pct)))
               .withColumn("failure_rate_pct", pct_half_up("failed_txns", "txn_count")))


def top_refund_rate(silver: DataFrame, as_of: str | dt.date, n: int = 5,
                    refund_status: str = "REFUNDED") -> DataFrame:
    """Merchants with the highest year-to-date refund share, CLEAN rows only.

    The share is refunds over rows that are refunded, completed or failed.
    """
    end = _date(as_of)
    rows = silver.where((F.col("quality_flag") == CLEAN)
                        & (F.col("transaction_date") >= F.trunc(end, "year"))
                        & (F.col("transaction_date") <= end))
    base_status = F.col("status").isin(refund_status, COMPLETED, FAILED)
    agg = (rows.groupBy("merchant_id", "merchant_name")
               .agg(count_status(refund_status).alias("refunds"),
                    F.count_if(base_status).alias("base"))
               .where(F.col("base") > 0)
               .withColumn("_rate", F.col("refunds").cast("double") / F.col("base")))
    ranked = _rank_top(agg, [F.col("_rate").desc(), F.col("merchant_id").asc()], n)
    return ranked.select("rank", "merchant_id", "merchant_name", "refunds", "base",
                         pct_half_up("refunds", "base").alias("refund_rate_pct"))


def suspicious_merchants(silver: DataFrame, n: int = 3) -> DataFrame:
    """High-volume merchants whose mean amount is most unusual (|z| highest).

    Eligible merchants have a count at or above the median count. The
    population mean and deviation of the merchant means and the median are
    one-row aggregates over the per-merchant table.
    """
    per = (silver.where(F.col("merchant_id").isNotNull())
                 .groupBy("merchant_id")
                 .agg(F.count(F.lit(1)).alias("txn_count"),
                      (F.sum("amount").cast("double") / F.count(F.lit(1))).alias("mean_amount")))
    per = materialized(per, "merchant-means")
    stats = per.agg(F.avg("mean_amount").alias("m"),
                    F.stddev_pop("mean_amount").alias("s"),
                    F.percentile("txn_count", 0.5).alias("median")).first()
    if stats is None or stats["m"] is None:
        return per.select(F.lit(None).cast("int").alias("rank"), "merchant_id", "txn_count",
                          "mean_amount", F.lit(None).cast("double").alias("z_score")).limit(0)
    z = F.try_divide(F.col("mean_amount") - F.lit(stats["m"]), F.lit(stats["s"]))
    eligible = per.where(F.col("txn_count") >= F.lit(stats["median"])).withColumn("z_score", z)
    ranked = _rank_top(eligible, [F.abs("z_score").desc_nulls_last(), F.col("merchant_id").asc()], n)
    return ranked.select("rank", "merchant_id", "txn_count", "mean_amount", "z_score")


def mean_amount_by(silver: DataFrame, key: str, positive_only: bool = False) -> DataFrame:
    """Count, total and mean amount per ``key``; optionally positive amounts only."""
    rows = silver.where(F.col("amount") > 0) if positive_only else silver
    return (rows.groupBy(key)
                .agg(F.count(F.lit(1)).alias("txn_count"),
                     total_amount().alias("total_amount"))
                .withColumn("mean_amount",
                            F.col("total_amount").cast("double") / F.col("txn_count")))


def failure_rate_by_method(silver: DataFrame) -> DataFrame:
    """Rows, failures and failure rate per payment method as given, worst first."""
    agg = (silver.groupBy("payment_method")
                 .agg(F.count(F.lit(1)).alias("total_txns"), failed_count().alias("failed_txns"))
                 .withColumn("failure_rate_pct", pct_half_up("failed_txns", "total_txns")))
    return agg.orderBy(F.col("failure_rate_pct").desc(), F.col("payment_method").asc_nulls_last())


# --- daily reports ------------------------------------------------------------------


def daily_failure_rate(silver: DataFrame) -> DataFrame:
    """Failed count, total and failure rate for each business day."""
    return (silver.groupBy("transaction_date")
                  .agg(failed_count().alias("failed_txns"),
                       F.count(F.lit(1)).alias("total_txns"))
                  .withColumn("failure_rate_pct", pct_half_up("failed_txns", "total_txns")))


def daily_method_trend(silver: DataFrame, method: str = "UPI") -> DataFrame:
    """Daily count of rows paid with ``method`` (exact match)."""
    return (silver.where(F.col("payment_method") == F.lit(method))
                  .groupBy("transaction_date").agg(F.count(F.lit(1)).alias("txn_count")))


def revenue_trend(daily: DataFrame, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Daily revenue and count between ``start`` and ``end`` inclusive, in date order."""
    return (daily.where(F.col("report_date").between(_date(start), _date(end)))
                 .select("report_date", "total_revenue", "total_txns")
                 .orderBy("report_date"))


def sample_size_reliability(daily: DataFrame) -> DataFrame:
    """Revenue per transaction per day, labelled by how many rows it rests on."""
    label = (F.when(F.col("total_txns") == 1, "UNRELIABLE")
              .when(F.col("total_txns") == 2, "WEAK").otherwise("ACCEPTABLE"))
    return daily.select("report_date", "total_revenue", "total_txns",
                        round_money(F.col("total_revenue") / F.col("total_txns"))
                        .alias("revenue_per_txn"),
                        label.alias("reliability"))


def period_summary(daily: DataFrame, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """One row over the days of a period; the mean failure rate is unweighted."""
    rows = daily.where(F.col("report_date").between(_date(start), _date(end)))
    return rows.agg(F.count(F.lit(1)).alias("days"),
                    F.sum("total_revenue").cast(MONEY).alias("total_revenue"),
                    F.sum("total_txns").alias("total_txns"),
                    F.min("total_revenue").alias("min_daily_revenue"),
                    F.max("total_revenue").alias("max_daily_revenue"),
                    F.avg("failure_rate_pct").alias("avg_failure_rate_pct"))


def day_drilldown(silver: DataFrame, daily: DataFrame, perf: DataFrame,
                  dates: Sequence[str | dt.date]) -> DataFrame:
    """Transactions on chosen days beside the day's and the merchant's totals.

    Both totals tables hold one row per day or per merchant, and are joined
    after filtering to the chosen days.
    """
    wanted = [_date(d) for d in dates]
    rows = silver.where(F.col("transaction_date").isin(*wanted) & F.col("merchant_id").isNotNull())
    days = daily.where(F.col("report_date").isin(*wanted)).select(
        F.col("report_date").alias("transaction_date"),
        F.col("total_revenue").alias("day_revenue"), F.col("total_txns").alias("day_txns"))
    merchants = perf.where(F.col("merchant_id").isNotNull()).select(
        "merchant_id", F.col("total_revenue").alias("merchant_revenue"),
        F.col("txn_count").alias("merchant_txns"))
    return (rows.join(days, "transaction_date", "inner")
                .join(merchants, "merchant_id", "inner")
                .select("transaction_id", "transaction_date", "merchant_id", "amount", "status",
                        "day_revenue", "day_txns", "merchant_revenue", "merchant_txns"))


def payment_method_growth(silver: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Percent change in amount per method from last calendar month to this one.

    Both months come from one filtered scan and one aggregate; methods need
    rows in both months, and a zero base gives 0.
    """
    this_start = F.trunc(_date(as_of), "month")
    last_start = F.add_months(this_start, -1)
    next_start = F.add_months(this_start, 1)
    d = F.col("transaction_date")
    in_last = (d >= last_start) & (d < this_start)
    in_this = (d >= this_start) & (d < next_start)
    rows = silver.where(F.col("payment_method").isNotNull() & (d >= last_start) & (d < next_start))
    agg = (rows.groupBy("payment_method")
               .agg(F.sum(F.when(in_last, F.col("amount"))).cast(MONEY).alias("last_month_amount"),
                    F.sum(F.when(in_this, F.col("amount"))).cast(MONEY).alias("this_month_amount"),
                    F.count_if(in_last).alias("_n_last"), F.count_if(in_this).alias("_n_this"))
               .where((F.col("_n_last") > 0) & (F.col("_n_this") > 0)))
    last = F.col("last_month_amount").cast("double")
    this = F.col("this_month_amount").cast("double")
    change = F.when(last == 0, F.lit(0.0)).otherwise((this - last) * 100 / last)
    return agg.select("payment_method", "last_month_amount", "this_month_amount",
                      change.alias("pct_change"))


# --- customer reports ---------------------------------------------------------------


def high_value_customers(silver: DataFrame, customers: DataFrame,
                         min_spend: float = 1000) -> DataFrame:
    """Customers whose completed spend is above ``min_spend``, with their name.

    Email is never selected. Spend is aggregated first, so only the
    qualifying customers meet the customer table in the join.
    """
    spend = (silver.where(F.col("status") == COMPLETED)
                   .groupBy("customer_id")
                   .agg(F.sum("amount").cast(MONEY).alias("total_spend"),
                        F.count(F.lit(1)).alias("order_count"))
                   .where(F.col("total_spend") > F.lit(min_spend)))
    names = customers.select("customer_id", "customer_name")
    return (spend.join(names, "customer_id", "inner")
                 .select("customer_id", "customer_name", "total_spend", "order_count")
                 .orderBy(F.col("total_spend").desc(), F.col("customer_id")))


def top_by_txn_count(df: DataFrame, key: str, n: int | None = 10,
                     where: Column | None = None) -> DataFrame:
    """The ``n`` busiest values of ``key`` (most rows first, then ``key``)."""
    rows = df.where(where) if where is not None else df
    counts = (rows.where(F.col(key).isNotNull())
                  .groupBy(key).agg(F.count(F.lit(1)).alias("txn_count")))
    ranked = _rank_top(counts, [F.col("txn_count").desc(), F.col(key).asc()], n)
    return ranked.select("rank", key, "txn_count")


def busiest_customers(silver: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers with the most rows of any status."""
    return top_by_txn_count(silver, "customer_id", n)


def repeat_failure_customers(silver: DataFrame, n: int = 3) -> DataFrame:
    """Customers with more than ``n`` FAILED rows."""
    return (silver.where(F.col("customer_id").isNotNull() & (F.col("status") == FAILED))
                  .groupBy("customer_id").agg(F.count(F.lit(1)).alias("failed_txns"))
                  .where(F.col("failed_txns") > n))


def dormant_customers(silver: DataFrame, customers: DataFrame, as_of: str | dt.date,
                      days: int = 30, tier: str = "GOLD", city: str | None = None) -> DataFrame:
    """Customers of a tier (and city) with no row in ``(as_of - days, as_of]``.

    One aggregate over Silver gives each customer's recent count and last
    date on or before ``as_of``; customers are then left-joined to it.
    """
    end = _date(as_of)
    d = F.col("transaction_date")
    activity = (silver.where(F.col("customer_id").isNotNull() & (d <= end))
                      .groupBy("customer_id")
                      .agg(F.max(d).alias("last_txn_date"),
                           F.count_if(d > F.date_sub(end, days)).alias("_recent")))
    wanted = customers.where(F.col("tier") == F.lit(tier))
    if city is not None:
        wanted = wanted.where(F.col("city") == F.lit(city))
    return (wanted.select("customer_id", "customer_name", "tier", "city")
                  .join(activity, "customer_id", "left")
                  .where(F.coalesce(F.col("_recent"), F.lit(0)) == 0)
                  .select("customer_id", "customer_name", "tier", "city", "last_txn_date"))


# --- sampling -----------------------------------------------------------------------


def sample_rows(df: DataFrame, n: int, key: str, seed: int | str) -> DataFrame:
    """A repeatable sample of ``min(n, rows)`` rows, each equally likely.

    Rows are ranked by a seeded hash of their unique ``key``; the ``n``
    smallest are a distributed top-k, independent of partitioning and order.
    """
    score = F.xxhash64(F.lit(str(seed)), F.col(key))
    return df.withColumn("_score", score).orderBy("_score", key).limit(n).drop("_score")


# --- marts --------------------------------------------------------------------------


def merchant_kpi_mart(staged: DataFrame, merchants: DataFrame) -> DataFrame:
    """Every dimension merchant with KPIs over completed and failed staged rows.

    Staged ids and statuses are lower-case, so merchants match case-
    insensitively. PENDING is left out of the rate's denominator here, and
    inactive merchants are zero-filled.
    """
    facts = staged.where(F.col("status").isin("completed", "failed"))
    is_completed = F.col("status") == "completed"
    agg = (facts.groupBy("merchant_id")
                .agg(F.sum(F.when(is_completed, F.col("amount"))).alias("_revenue"),
                     F.count(F.lit(1)).alias("_total"),
                     F.count_if(F.col("status") == "failed").alias("_failed"),
                     (F.sum(F.when(is_completed, F.col("amount"))).cast("double")
                      / F.count(F.when(is_completed, F.col("amount")))).alias("_avg"),
                     F.count_distinct("customer_id").alias("_customers"),
                     F.min("transaction_date").alias("first_txn_date"),
                     F.max("transaction_date").alias("last_txn_date"))
                .withColumnRenamed("merchant_id", "_key"))
    dim = merchants.withColumn("_key", F.lower("merchant_id"))
    joined = dim.join(agg, "_key", "left")
    total = F.coalesce(F.col("_total"), F.lit(0))
    return joined.select(
        "merchant_id", "merchant_name", "category", "city", "onboarded_date",
        F.coalesce(F.col("_revenue"), F.lit(0)).cast(MONEY).alias("total_revenue"),
        total.alias("total_transactions"),
        F.coalesce(F.col("_failed"), F.lit(0)).alias("failed_count"),
        F.when(total == 0, F.lit(0.0))
         .otherwise(F.col("_failed").cast("double") * 100 / total).alias("failure_rate_pct"),
        F.coalesce(F.col("_avg"), F.lit(0.0)).alias("avg_transaction_value"),
        F.coalesce(F.col("_customers"), F.lit(0)).alias("unique_customers"),
        "first_txn_date", "last_txn_date")


def transaction_metrics_mart(silver: DataFrame, customers: DataFrame) -> DataFrame:
    """Completed rows of known merchants and customers, with both names and
    three overall figures (revenue, unrounded failure rate, CANCELLED count)."""
    silver = materialized(silver, "silver")
    overall = silver.agg(revenue().alias("total_revenue"),
                         pct_raw(failed_count(), F.count(F.lit(1))).alias("failure_rate_pct"),
                         count_status("CANCELLED").alias("invalid_status_count")).first()
    facts = silver.where((F.col("status") == COMPLETED) & (F.col("quality_flag") == CLEAN))
    names = broadcast_if_bounded(customers.select("customer_id", "customer_name"),
                                 source=customers)
    return (facts.join(names, "customer_id", "inner")
                 .select("transaction_id", "amount", "merchant_id", "merchant_name",
                         "customer_id", "customer_name", "transaction_date", "payment_method",
                         F.lit(overall["total_revenue"]).cast(MONEY).alias("total_revenue"),
                         F.lit(overall["failure_rate_pct"]).cast("double").alias("failure_rate_pct"),
                         F.lit(overall["invalid_status_count"]).cast("long")
                         .alias("invalid_status_count")))


def latest_records(log: DataFrame, n: int, order: Sequence[Column]) -> DataFrame:
    """The newest ``n`` rows of a history table in ``order`` (a distributed top-k)."""
    return log.orderBy(*order).limit(n)


def cohort_retention(silver: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Share of each monthly customer cohort active in each later month.

    A customer's cohort is the month of their first transaction (any status)
    on or before ``as_of``; a customer is active in a month with any
    transaction. Rows are first reduced to one per customer and month, so a
    customer with many transactions costs one row per month.
    """
    months = (silver.where(F.col("customer_id").isNotNull()
                           & (F.col("transaction_date") <= _date(as_of)))
                    .select("customer_id", F.trunc("transaction_date", "month").alias("month"))
                    .distinct())
    per_customer = Window.partitionBy("customer_id")
    with_cohort = months.withColumn("cohort_month", F.min("month").over(per_customer))
    active = with_cohort.groupBy("cohort_month", F.col("month").alias("activity_month")).agg(
        F.count(F.lit(1)).alias("active_customers"))
    sizes = active.where(F.col("cohort_month") == F.col("activity_month")).select(
        "cohort_month", F.col("active_customers").alias("cohort_size"))
    return (active.join(sizes, "cohort_month", "inner")
                  .select("cohort_month", "activity_month",
                          F.months_between("activity_month", "cohort_month").cast("int")
                          .alias("months_since"),
                          "cohort_size", "active_customers",
                          (F.col("active_customers") * 100.0 / F.col("cohort_size"))
                          .alias("retention_pct")))

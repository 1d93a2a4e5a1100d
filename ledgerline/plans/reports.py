"""Report jobs: merchant, customer and daily reports, marts and lookups."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.hashing import surrogate_key
from ..operators import gold, history, reports, revenue, semantic, text
from ..schemas import MERCHANT_COLUMNS
from . import defaults, inputs


def _perf(spark: SparkSession, base_dir: str) -> DataFrame:
    return gold.merchant_performance(inputs.silver(spark, base_dir))


def _daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return gold.daily_summary(inputs.silver(spark, base_dir))


def merchants_by_category(spark: SparkSession, base_dir: str,
                          category: str = "Food Delivery") -> DataFrame:
    """Merchant rows of one category, compared as a value."""
    dim = inputs.table(spark, base_dir, "merchant_dim").select(*MERCHANT_COLUMNS)
    return reports.merchants_by_category(dim, category)


def staging_transactions(spark: SparkSession, base_dir: str,
                         now: dt.datetime = defaults.NOW) -> DataFrame:
    """Typed, lower-cased transactions without test merchants, stamped with `now`."""
    return reports.staging_transactions(inputs.transactions_feed(spark, base_dir), now)


def merchant_kpi_mart(spark: SparkSession, base_dir: str,
                      now: dt.datetime = defaults.NOW) -> DataFrame:
    """Every dimension merchant with KPIs over completed and failed rows, zero-filled."""
    staged = reports.staging_transactions(inputs.transactions_feed(spark, base_dir), now)
    return reports.merchant_kpi_mart(staged, inputs.merchants(spark, base_dir))


def transaction_metrics_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed rows of known merchants and customers with overall figures."""
    return reports.transaction_metrics_mart(inputs.silver(spark, base_dir),
                                            inputs.customers(spark, base_dir))


def revenue_by_merchant(spark: SparkSession, base_dir: str,
                        since: dt.date = defaults.PERIOD_START) -> DataFrame:
    """Completed revenue and count per merchant name since `since`."""
    return reports.revenue_by_merchant(inputs.silver(spark, base_dir), since)


def merchant_status_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per known merchant: total, completed and failed rows, failure rate, revenue."""
    return reports.merchant_status_summary(inputs.silver(spark, base_dir))


def monthly_merchant_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue, count and failure rate per merchant and calendar month."""
    return reports.monthly_merchant_report(inputs.silver(spark, base_dir))


def top_merchants_by_revenue(spark: SparkSession, base_dir: str, n: int | None = 10) -> DataFrame:
    """Merchants ranked by completed revenue, top `n` or all."""
    return reports.top_merchants_by_revenue(_perf(spark, base_dir), n)


def failing_merchants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merchants with failures, worst rate first, with estimated failed counts."""
    return reports.failing_merchants(_perf(spark, base_dir))


def flag_merchants(spark: SparkSession, base_dir: str, now: dt.datetime = defaults.NOW,
                   min_txns: int = 2, max_avg: float = 1000) -> DataFrame:
    """Busy merchants whose revenue per transaction is below `max_avg`, with a reason."""
    return reports.flag_merchants(_perf(spark, base_dir), now, min_txns, max_avg)


def category_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue, transactions and mean revenue per merchant for each category."""
    return reports.category_revenue(_perf(spark, base_dir))


def gold_health_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Health of merchant Gold: count, revenue, mean and max failure rate, worst merchant."""
    return reports.gold_health_summary(_perf(spark, base_dir))


def recent_high_failure_merchants(spark: SparkSession, base_dir: str,
                                  as_of: dt.date = defaults.AS_OF, days: int = 7,
                                  pct: float = 20) -> DataFrame:
    """Merchants above `pct` failures over the trailing `days` days."""
    return reports.recent_high_failure_merchants(inputs.silver(spark, base_dir), as_of, days, pct)


def top_refund_rate(spark: SparkSession, base_dir: str, as_of: dt.date = defaults.AS_OF,
                    n: int = 5, refund_status: str = "REFUNDED") -> DataFrame:
    """Merchants with the highest year-to-date refund share."""
    return reports.top_refund_rate(inputs.silver(spark, base_dir), as_of, n, refund_status)


def suspicious_merchants(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """High-volume merchants with the most unusual mean amount (|z| highest)."""
    return reports.suspicious_merchants(inputs.silver(spark, base_dir), n)


def mean_amount_by_merchant(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, total and mean positive amount per merchant."""
    return reports.mean_amount_by(inputs.silver(spark, base_dir), "merchant_id", positive_only=True)


def mean_amount_by_method(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, total and mean amount per payment method."""
    return reports.mean_amount_by(inputs.silver(spark, base_dir), "payment_method")


def failure_rate_by_method(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, failures and failure rate per payment method, worst first."""
    return reports.failure_rate_by_method(inputs.silver(spark, base_dir))


def daily_failure_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failed count, total and failure rate per business day."""
    return reports.daily_failure_rate(inputs.silver(spark, base_dir))


def daily_method_trend(spark: SparkSession, base_dir: str, method: str = "UPI") -> DataFrame:
    """Daily row count for one payment method."""
    return reports.daily_method_trend(inputs.silver(spark, base_dir), method)


def revenue_trend(spark: SparkSession, base_dir: str, start: dt.date = defaults.PERIOD_START,
                  end: dt.date = defaults.PERIOD_END) -> DataFrame:
    """Daily revenue and count between `start` and `end`, in date order."""
    return reports.revenue_trend(_daily(spark, base_dir), start, end)


def sample_size_reliability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily revenue per transaction labelled by how many rows it rests on."""
    return reports.sample_size_reliability(_daily(spark, base_dir))


def period_summary(spark: SparkSession, base_dir: str, start: dt.date = defaults.PERIOD_START,
                   end: dt.date = defaults.PERIOD_END) -> DataFrame:
    """One-row summary of the daily figures between `start` and `end`."""
    return reports.period_summary(_daily(spark, base_dir), start, end)


def day_drilldown(spark: SparkSession, base_dir: str,
                  dates: Sequence[dt.date] = (dt.date(2024, 1, 15), dt.date(2024, 3, 31))
                  ) -> DataFrame:
    """Transactions on chosen days beside their day's and merchant's totals."""
    silver = inputs.silver(spark, base_dir)
    return reports.day_drilldown(silver, gold.daily_summary(silver),
                                 gold.merchant_performance(silver), dates)


def payment_method_growth(spark: SparkSession, base_dir: str,
                          as_of: dt.date = defaults.AS_OF) -> DataFrame:
    """Percent change in amount per payment method from last month to this month."""
    return reports.payment_method_growth(inputs.silver(spark, base_dir), as_of)


def high_value_customers(spark: SparkSession, base_dir: str, min_spend: float = 1000) -> DataFrame:
    """Customers whose completed spend exceeds `min_spend`, with their names."""
    return reports.high_value_customers(inputs.silver(spark, base_dir),
                                        inputs.customers(spark, base_dir), min_spend)


def busiest_customers(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The `n` customers with the most transactions."""
    return reports.busiest_customers(inputs.silver(spark, base_dir), n)


def repeat_failure_customers(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """Customers with more than `n` failed transactions."""
    return reports.repeat_failure_customers(inputs.silver(spark, base_dir), n)


def dormant_customers(spark: SparkSession, base_dir: str, as_of: dt.date = defaults.AS_OF,
                      days: int = 30, tier: str = "GOLD", city: str | None = None) -> DataFrame:
    """Customers of a tier (and city) with no transaction in the trailing `days` days."""
    return reports.dormant_customers(inputs.silver(spark, base_dir),
                                     inputs.customers(spark, base_dir), as_of, days, tier, city)


def sample_transactions(spark: SparkSession, base_dir: str, n: int = 1000,
                        seed: int = defaults.SAMPLE_SEED) -> DataFrame:
    """A repeatable sample of `n` Silver rows chosen by a seeded hash."""
    cols = ["transaction_id", "amount", "status", "merchant_id", "customer_id",
            "transaction_date", "payment_method", "quality_flag"]
    return reports.sample_rows(inputs.silver(spark, base_dir).select(*cols), n,
                               "transaction_id", seed)


def latest_job_runs(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """The newest `n` entries of the run history."""
    runs = inputs.table(spark, base_dir, "job_runs")
    return reports.latest_records(
        runs, n, [F.col("started_at").desc(), F.col("run_id").desc()]
    ).select("run_id", "job_name", "run_date", "status", "started_at", "ended_at")


def add_surrogate_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each Bronze line with a stable key over file, line and run."""
    cols = ["source_file", "row_in_file", "pipeline_run_id"]
    feed = inputs.transactions_feed(spark, base_dir)
    return feed.select(*cols, "transaction_id", surrogate_key(cols).alias("surrogate_key"))


def segment_history(spark: SparkSession, base_dir: str, start: dt.date = defaults.PERIOD_START,
                    end: dt.date = defaults.PERIOD_END, days: int = 30) -> DataFrame:
    """Type 2 history of 30-day spend segments over daily snapshots."""
    return history.segment_history(inputs.silver(spark, base_dir), start, end, days)


def metric_query(spark: SparkSession, base_dir: str,
                 metrics: Sequence[str] = ("total_revenue", "txn_count", "failure_rate_pct",
                                           "unique_customers"),
                 by: Sequence[str] = ("merchant.category", "payment_method")) -> DataFrame:
    """Named metrics by merchant category and payment method over the
    transaction facts joined to the merchant dimension."""
    facts = inputs.silver(spark, base_dir).select(
        "transaction_id", "amount", "status", "merchant_id", "customer_id", "transaction_date",
        "payment_method")
    raw_dim = inputs.table(spark, base_dir, "merchant_dim")
    merchants = inputs.load_merchant_dim(raw_dim)
    model = semantic.SemanticModel(
        facts, {"merchant": semantic.Dimension(merchants, "merchant_id", "merchant_id", raw_dim)},
        semantic.payment_metrics())
    return semantic.metric_query(model, metrics, by)


# Name keywords that suggest a merchant category.
CATEGORY_KEYWORDS = {
    "Food Delivery": ["foods", "kitchen", "eats"],
    "E-Commerce": ["store", "bazaar", "shop"],
    "Travel": ["travels", "express", "trips"],
    "Grocery": ["mart", "grocer"],
    "Entertainment": ["play", "tickets", "shows"],
}


def enrich_text(spark: SparkSession, base_dir: str, task: str = "classify") -> DataFrame:
    """Classify each merchant's name into a category with the offline keyword
    model, beside the recorded category, once per distinct name."""
    model = text.KeywordModel(labels=CATEGORY_KEYWORDS)
    dim = inputs.table(spark, base_dir, "merchant_dim").select(
        "merchant_id", "merchant_name", "category")
    return text.enrich_text(dim, "merchant_name", task, model, output="predicted_category")


def customer_cohort_retention(spark: SparkSession, base_dir: str,
                              as_of: dt.date = defaults.AS_OF) -> DataFrame:
    """Monthly customer cohorts and the share of each still transacting later."""
    return reports.cohort_retention(inputs.silver(spark, base_dir), as_of)


def weekly_briefing(spark: SparkSession, base_dir: str,
                    as_of: dt.date = defaults.AS_OF) -> DataFrame:
    """Revenue per week, its change on the week before, failure rate and leading merchant."""
    return revenue.weekly_briefing(inputs.silver(spark, base_dir), as_of)


def category_dashboard(spark: SparkSession, base_dir: str, category: str = "Travel") -> DataFrame:
    """Revenue, completed transactions and failure rate of one category, by month and method."""
    return revenue.category_dashboard(inputs.silver(spark, base_dir), category)


def revenue_restatements(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each load changed the completed revenue reported for earlier business dates."""
    return revenue.revenue_restatements(inputs.transactions_feed(spark, base_dir))

"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each statement runs over the same Parquet tables, registered as views under
their table names. Tests compare its rows with the Spark job's result; the
SQL is written independently from the DataFrame code it checks.
"""

from __future__ import annotations

# The Silver rows: parse, validate, keep the latest version of each id,
# enrich from the latest version of each merchant.
SILVER_CTES = r"""
merchants AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY merchant_id
      ORDER BY onboarded_date DESC NULLS LAST, merchant_name ASC NULLS LAST,
               category ASC NULLS LAST, city ASC NULLS LAST, partner_id ASC NULLS LAST) AS rn
    FROM merchant_dim WHERE merchant_id IS NOT NULL)
  WHERE rn = 1),
parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(amount), '-?[0-9]+(\.[0-9]+)?')
         THEN TRY_CAST(trim(amount) AS DECIMAL(18,2)) END AS amount_value,
    CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN TRY_CAST(transaction_date AS DATE) END AS date_value
  FROM txn_feed),
valid AS (
  SELECT * FROM parsed
  WHERE transaction_id IS NOT NULL AND transaction_id <> '' AND amount_value IS NOT NULL
    AND amount_value >= 0 AND status IS NOT NULL AND date_value IS NOT NULL),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY transaction_id
      ORDER BY ingestion_timestamp DESC, amount_value ASC NULLS FIRST, status ASC NULLS FIRST,
               merchant_id ASC NULLS FIRST, customer_id ASC NULLS FIRST,
               date_value ASC NULLS FIRST, payment_method ASC NULLS FIRST,
               source_file ASC NULLS FIRST, row_in_file ASC NULLS FIRST,
               pipeline_run_id ASC NULLS FIRST) AS rn
    FROM valid)
  WHERE rn = 1),
silver AS (
  SELECT l.transaction_id, l.amount_value AS amount, l.status, l.merchant_id, l.customer_id,
         l.date_value AS transaction_date, l.payment_method, m.merchant_name, m.category, m.city,
         CASE WHEN m.merchant_id IS NOT NULL THEN 'CLEAN' ELSE 'UNMATCHED' END AS quality_flag,
         l.ingestion_timestamp, l.pipeline_run_id, l.payment_gateway
  FROM latest l LEFT JOIN merchants m ON l.merchant_id = m.merchant_id)
"""


def over_silver(body: str) -> str:
    """A statement whose body may read the CTEs ``silver`` and ``merchants``."""
    return "WITH " + SILVER_CTES + "\n" + body


def rate(failed: str, total: str) -> str:
    """100 x failed / total rounded half up to two places, exactly."""
    return f"CAST(({failed} * 20000 + {total}) // (2 * {total}) AS DOUBLE) / 100"


SILVER_BUILD_SQL = over_silver("""
SELECT transaction_id, amount, status, merchant_id, customer_id, transaction_date,
       payment_method, merchant_name, category, city, quality_flag,
       timezone('UTC', ingestion_timestamp) AS ingestion_timestamp, pipeline_run_id
FROM silver""")

LOAD_MERCHANT_DIM_SQL = over_silver("SELECT * FROM merchants")

LAYER_CONTROL_TOTALS_SQL = over_silver("""
, totals AS (
  SELECT COUNT(*) AS transactions, COUNT(DISTINCT transaction_date) AS dates,
         COUNT(DISTINCT merchant_id) + MAX(CAST(merchant_id IS NULL AS INT)) AS merchants,
         CAST(COALESCE(SUM(amount) FILTER (WHERE status = 'COMPLETED'), 0) AS DECIMAL(18,2))
           AS completed_revenue
  FROM silver)
SELECT 'bronze_transactions' AS table_name, COUNT(*) AS row_count, NULL AS transactions,
       NULL AS completed_revenue FROM txn_feed
UNION ALL SELECT 'silver_transactions', transactions, transactions, completed_revenue FROM totals
UNION ALL SELECT 'gold_merchant_performance', merchants, transactions, completed_revenue FROM totals
UNION ALL SELECT 'gold_daily_summary', dates, transactions, completed_revenue FROM totals""")

MERCHANT_PERFORMANCE_SQL = over_silver(f"""
SELECT merchant_id, merchant_name, category, city,
       CAST(COALESCE(SUM(amount) FILTER (WHERE status = 'COMPLETED'), 0) AS DECIMAL(18,2))
         AS total_revenue,
       COUNT(*) AS txn_count,
       {rate("COUNT(*) FILTER (WHERE status = 'FAILED')", "COUNT(*)")} AS failure_rate_pct
FROM silver GROUP BY merchant_id, merchant_name, category, city""")

GOLD_MERCHANT_DAILY_SQL = over_silver(f"""
SELECT merchant_id, merchant_name, category, city, transaction_date AS report_date,
       CAST(COALESCE(SUM(amount) FILTER (WHERE status = 'COMPLETED'), 0) AS DECIMAL(18,2))
         AS total_revenue,
       COUNT(*) AS txn_count,
       {rate("COUNT(*) FILTER (WHERE status = 'FAILED')", "COUNT(*)")} AS failure_rate_pct
FROM silver GROUP BY merchant_id, merchant_name, category, city, transaction_date""")

GOLD_DAILY_SUMMARY_SQL = over_silver(f"""
SELECT transaction_date AS report_date,
       CAST(COALESCE(SUM(amount) FILTER (WHERE status = 'COMPLETED'), 0) AS DECIMAL(18,2))
         AS total_revenue,
       COUNT(*) AS total_txns,
       COUNT(DISTINCT customer_id) AS unique_customers,
       COUNT(DISTINCT merchant_id) AS unique_merchants,
       {rate("COUNT(*) FILTER (WHERE status = 'FAILED')", "COUNT(*)")} AS failure_rate_pct
FROM silver GROUP BY transaction_date""")

GOLD_CUSTOMER_LTV_SQL = over_silver("""
, done AS (SELECT * FROM silver WHERE status = 'COMPLETED'),
methods AS (
  SELECT customer_id, payment_method,
         row_number() OVER (PARTITION BY customer_id ORDER BY COUNT(*) DESC, payment_method) AS rn
  FROM done WHERE payment_method IS NOT NULL GROUP BY customer_id, payment_method)
SELECT d.customer_id, CAST(SUM(amount) AS DECIMAL(18,2)) AS total_spent, COUNT(*) AS total_txns,
       CAST(SUM(amount) AS DOUBLE) / COUNT(*) AS avg_txn_value,
       MIN(transaction_date) AS first_txn_date, MAX(transaction_date) AS last_txn_date,
       ANY_VALUE(m.payment_method) AS preferred_payment_method
FROM done d LEFT JOIN methods m
  ON d.customer_id IS NOT DISTINCT FROM m.customer_id AND m.rn = 1
GROUP BY d.customer_id""")

HEADLINE_KPIS_SQL = over_silver("""
SELECT COUNT(*) AS total_txns,
       COUNT(*) FILTER (WHERE status = 'FAILED') AS failed_txns,
       COUNT(*) FILTER (WHERE status = 'COMPLETED') AS completed_txns,
       CAST(COALESCE(SUM(amount) FILTER (WHERE status = 'COMPLETED'), 0) AS DECIMAL(18,2))
         AS total_revenue
FROM silver""")

DAILY_FAILURE_RATE_SQL = over_silver(f"""
SELECT transaction_date, COUNT(*) FILTER (WHERE status = 'FAILED') AS failed_txns,
       COUNT(*) AS total_txns,
       {rate("COUNT(*) FILTER (WHERE status = 'FAILED')", "COUNT(*)")} AS failure_rate_pct
FROM silver GROUP BY transaction_date""")

FAILURE_RATE_BY_METHOD_SQL = over_silver(f"""
SELECT payment_method, COUNT(*) AS total_txns,
       COUNT(*) FILTER (WHERE status = 'FAILED') AS failed_txns,
       {rate("COUNT(*) FILTER (WHERE status = 'FAILED')", "COUNT(*)")} AS failure_rate_pct
FROM silver GROUP BY payment_method
ORDER BY failure_rate_pct DESC, payment_method ASC NULLS LAST""")

MERCHANT_DAILY_METRICS_SQL = over_silver("""
SELECT transaction_date AS metric_date, merchant_id, COUNT(*) AS total_txns,
       CAST(SUM(amount) AS DECIMAL(18,2)) AS total_amount,
       COUNT(*) FILTER (WHERE status = 'FAILED') AS failed_txns,
       CAST(CAST((CAST(SUM(amount) * 100 AS HUGEINT) * 2 + COUNT(*)) // (2 * COUNT(*))
                 AS DECIMAL(38,0)) / 100 AS DECIMAL(18,2)) AS avg_txn_value
FROM silver GROUP BY transaction_date, merchant_id""")

CHURN_RISK_SQL = over_silver("""
SELECT customer_id, MAX(transaction_date) AS last_txn_date,
       CAST(DATE '2024-03-31' - MAX(transaction_date) AS INTEGER) AS recency_days,
       COUNT(*) AS frequency,
       CAST(COALESCE(SUM(amount) FILTER (WHERE status = 'COMPLETED'), 0) AS DECIMAL(18,2))
         AS monetary,
       DATE '2024-03-31' - MAX(transaction_date) >= 14 AS at_risk
FROM silver WHERE customer_id IS NOT NULL AND transaction_date <= DATE '2024-03-31'
GROUP BY customer_id""")

CUSTOMER_SEGMENTS_SQL = over_silver("""
SELECT customer_id,
       CAST(COALESCE(SUM(amount) FILTER (WHERE status = 'COMPLETED'), 0) AS DECIMAL(18,2))
         AS total_spent,
       COUNT(*) FILTER (WHERE status = 'COMPLETED') AS txn_frequency,
       CASE WHEN COALESCE(SUM(amount) FILTER (WHERE status = 'COMPLETED'), 0) > 5000 THEN 'VIP'
            WHEN COALESCE(SUM(amount) FILTER (WHERE status = 'COMPLETED'), 0) >= 1000 THEN 'High'
            WHEN COALESCE(SUM(amount) FILTER (WHERE status = 'COMPLETED'), 0) >= 200 THEN 'Mid'
            ELSE 'Low' END AS segment,
       DATE '2024-03-31' AS segment_updated_date
FROM silver
WHERE customer_id IS NOT NULL AND transaction_date > DATE '2024-03-01'
  AND transaction_date <= DATE '2024-03-31'
GROUP BY customer_id""")

SILVER_QUARANTINE_SQL = over_silver("""
SELECT transaction_id, amount, status, merchant_id, transaction_date, source_file, row_in_file,
       timezone('UTC', ingestion_timestamp) AS ingestion_timestamp,
       list_filter([
         CASE WHEN transaction_id IS NULL OR transaction_id = '' THEN 'null_id' END,
         CASE WHEN amount_value IS NULL THEN 'null_amount' END,
         CASE WHEN amount_value < 0 THEN 'negative_amount' END,
         CASE WHEN status IS NULL THEN 'null_status' END,
         CASE WHEN date_value IS NULL THEN 'null_date' END], lambda x: x IS NOT NULL) AS reasons
FROM parsed
WHERE NOT (transaction_id IS NOT NULL AND transaction_id <> '' AND amount_value IS NOT NULL
           AND amount_value >= 0 AND status IS NOT NULL AND date_value IS NOT NULL)""")

NULL_RATES_SQL = """
SELECT column_name, null_count,
       100.0 * null_count / (SELECT COUNT(*) FROM txn_feed) AS null_pct
FROM (UNPIVOT (SELECT COUNT(*) FILTER (WHERE transaction_id IS NULL) AS transaction_id,
                COUNT(*) FILTER (WHERE amount IS NULL) AS amount,
                COUNT(*) FILTER (WHERE status IS NULL) AS status,
                COUNT(*) FILTER (WHERE merchant_id IS NULL) AS merchant_id,
                COUNT(*) FILTER (WHERE customer_id IS NULL) AS customer_id,
                COUNT(*) FILTER (WHERE transaction_date IS NULL) AS transaction_date,
                COUNT(*) FILTER (WHERE payment_method IS NULL) AS payment_method,
                COUNT(*) FILTER (WHERE payment_gateway IS NULL) AS payment_gateway,
                COUNT(*) FILTER (WHERE discount_amount IS NULL) AS discount_amount,
                COUNT(*) FILTER (WHERE refund_flag IS NULL) AS refund_flag,
                COUNT(*) FILTER (WHERE ingestion_timestamp IS NULL) AS ingestion_timestamp,
                COUNT(*) FILTER (WHERE source_file IS NULL) AS source_file,
                COUNT(*) FILTER (WHERE pipeline_run_id IS NULL) AS pipeline_run_id,
                COUNT(*) FILTER (WHERE row_in_file IS NULL) AS row_in_file,
                COUNT(*) FILTER (WHERE load_date IS NULL) AS load_date
         FROM txn_feed)
ON COLUMNS(*) INTO NAME column_name VALUE null_count)
"""

QUERY_AUDIT_SUMMARY_SQL = """
SELECT status, COUNT(*) AS entries, CAST(COALESCE(SUM(row_count), 0) AS BIGINT) AS rows_returned
FROM query_audit GROUP BY status"""

REV = "CAST(COALESCE(SUM(amount) FILTER (WHERE status = 'COMPLETED'), 0) AS DECIMAL(18,2))"
FAILED_N = "COUNT(*) FILTER (WHERE status = 'FAILED')"

MERCHANT_STATUS_SUMMARY_SQL = over_silver(f"""
SELECT s.merchant_id, m.merchant_name, m.category, COUNT(*) AS total_txns,
       COUNT(*) FILTER (WHERE status = 'COMPLETED') AS completed_txns,
       {FAILED_N} AS failed_txns, {rate(FAILED_N, "COUNT(*)")} AS failure_rate_pct,
       {REV} AS revenue
FROM silver s JOIN merchants m ON s.merchant_id = m.merchant_id
GROUP BY s.merchant_id, m.merchant_name, m.category""")

REVENUE_BY_MERCHANT_SQL = over_silver("""
SELECT m.merchant_name, CAST(SUM(s.amount) AS DECIMAL(18,2)) AS revenue, COUNT(*) AS txn_count
FROM silver s JOIN merchants m ON s.merchant_id = m.merchant_id
WHERE s.status = 'COMPLETED' AND s.transaction_date >= DATE '2024-01-01'
GROUP BY m.merchant_name""")

MONTHLY_MERCHANT_REPORT_SQL = over_silver(f"""
SELECT merchant_id, merchant_name, CAST(date_trunc('month', transaction_date) AS DATE) AS month,
       {REV} AS revenue, COUNT(*) AS txn_count, {rate(FAILED_N, "COUNT(*)")} AS failure_rate_pct
FROM silver GROUP BY merchant_id, merchant_name, date_trunc('month', transaction_date)""")

PERF_CTE = f"""
, perf AS (
  SELECT merchant_id, merchant_name, category, city, {REV} AS total_revenue,
         COUNT(*) AS txn_count, {rate(FAILED_N, "COUNT(*)")} AS failure_rate_pct
  FROM silver GROUP BY merchant_id, merchant_name, category, city)"""

DAILY_CTE = f"""
, daily AS (
  SELECT transaction_date AS report_date, {REV} AS total_revenue, COUNT(*) AS total_txns,
         {rate(FAILED_N, "COUNT(*)")} AS failure_rate_pct
  FROM silver GROUP BY transaction_date)"""

CATEGORY_REVENUE_SQL = over_silver(PERF_CTE + """
SELECT category, COUNT(*) AS merchants, CAST(SUM(total_revenue) AS DECIMAL(18,2)) AS total_revenue,
       SUM(txn_count)::BIGINT AS total_txns,
       CAST(SUM(total_revenue) AS DOUBLE) / COUNT(*) AS avg_revenue_per_merchant
FROM perf GROUP BY category""")

GOLD_HEALTH_SUMMARY_SQL = over_silver(PERF_CTE + """
SELECT COUNT(*) AS merchant_count, CAST(SUM(total_revenue) AS DECIMAL(18,2)) AS total_revenue,
       AVG(failure_rate_pct) AS mean_failure_rate_pct, MAX(failure_rate_pct) AS max_failure_rate_pct,
       (SELECT merchant_id FROM perf
        ORDER BY failure_rate_pct DESC, merchant_id ASC NULLS LAST LIMIT 1) AS worst_merchant_id,
       (SELECT merchant_name FROM perf
        ORDER BY failure_rate_pct DESC, merchant_id ASC NULLS LAST LIMIT 1) AS worst_merchant_name
FROM perf""")

TOP_MERCHANTS_BY_REVENUE_SQL = over_silver(PERF_CTE + """
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, merchant_id) AS INTEGER) AS rank,
       merchant_id, merchant_name, total_revenue, txn_count
FROM perf WHERE merchant_id IS NOT NULL
ORDER BY total_revenue DESC, merchant_id LIMIT 10""")

FAILING_MERCHANTS_SQL = over_silver(PERF_CTE + """
SELECT merchant_id, merchant_name, txn_count, failure_rate_pct,
       CAST(ROUND(CAST(txn_count AS DECIMAL(20,0)) * CAST(failure_rate_pct AS DECIMAL(20,2)) / 100, 0)
            AS BIGINT) AS failed_txns
FROM perf WHERE failure_rate_pct > 0 AND merchant_id IS NOT NULL""")

PERIOD_SUMMARY_SQL = over_silver(DAILY_CTE + """
SELECT COUNT(*) AS days, CAST(SUM(total_revenue) AS DECIMAL(18,2)) AS total_revenue,
       SUM(total_txns)::BIGINT AS total_txns, MIN(total_revenue) AS min_daily_revenue,
       MAX(total_revenue) AS max_daily_revenue, AVG(failure_rate_pct) AS avg_failure_rate_pct
FROM daily WHERE report_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'""")

REVENUE_TREND_SQL = over_silver(DAILY_CTE + """
SELECT report_date, total_revenue, total_txns FROM daily
WHERE report_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'""")

SAMPLE_SIZE_RELIABILITY_SQL = over_silver(DAILY_CTE + """
SELECT report_date, total_revenue, total_txns,
       CAST(CAST((CAST(total_revenue * 100 AS HUGEINT) * 2 + total_txns) // (2 * total_txns)
                 AS DECIMAL(38,0)) / 100 AS DECIMAL(18,2)) AS revenue_per_txn,
       CASE total_txns WHEN 1 THEN 'UNRELIABLE' WHEN 2 THEN 'WEAK' ELSE 'ACCEPTABLE' END
         AS reliability
FROM daily""")

DAILY_METHOD_TREND_SQL = over_silver("""
SELECT transaction_date, COUNT(*) AS txn_count FROM silver WHERE payment_method = 'UPI'
GROUP BY transaction_date""")

REPEAT_FAILURE_CUSTOMERS_SQL = over_silver("""
SELECT customer_id, COUNT(*) AS failed_txns FROM silver
WHERE customer_id IS NOT NULL AND status = 'FAILED' GROUP BY customer_id HAVING COUNT(*) > 3""")

BUSIEST_CUSTOMERS_SQL = over_silver("""
SELECT CAST(row_number() OVER (ORDER BY COUNT(*) DESC, customer_id) AS INTEGER) AS rank,
       customer_id, COUNT(*) AS txn_count
FROM silver WHERE customer_id IS NOT NULL GROUP BY customer_id
ORDER BY txn_count DESC, customer_id LIMIT 10""")

HIGH_VALUE_CUSTOMERS_SQL = over_silver("""
SELECT s.customer_id, c.customer_name, CAST(SUM(s.amount) AS DECIMAL(18,2)) AS total_spend,
       COUNT(*) AS order_count
FROM silver s JOIN customer_dim c ON s.customer_id = c.customer_id
WHERE s.status = 'COMPLETED'
GROUP BY s.customer_id, c.customer_name HAVING SUM(s.amount) > 1000""")

DORMANT_CUSTOMERS_SQL = over_silver("""
SELECT c.customer_id, c.customer_name, c.tier, c.city,
       (SELECT MAX(s.transaction_date) FROM silver s
        WHERE s.customer_id = c.customer_id AND s.transaction_date <= DATE '2024-03-31')
         AS last_txn_date
FROM customer_dim c
WHERE c.tier = 'GOLD' AND NOT EXISTS (
  SELECT 1 FROM silver s WHERE s.customer_id = c.customer_id
    AND s.transaction_date > DATE '2024-03-01' AND s.transaction_date <= DATE '2024-03-31')""")

PAYMENT_METHOD_GROWTH_SQL = over_silver("""
, months AS (
  SELECT payment_method,
         SUM(amount) FILTER (WHERE transaction_date >= DATE '2024-02-01'
                                AND transaction_date < DATE '2024-03-01') AS last_amt,
         SUM(amount) FILTER (WHERE transaction_date >= DATE '2024-03-01'
                                AND transaction_date < DATE '2024-04-01') AS this_amt,
         COUNT(*) FILTER (WHERE transaction_date >= DATE '2024-02-01'
                             AND transaction_date < DATE '2024-03-01') AS n_last,
         COUNT(*) FILTER (WHERE transaction_date >= DATE '2024-03-01'
                             AND transaction_date < DATE '2024-04-01') AS n_this
  FROM silver WHERE payment_method IS NOT NULL GROUP BY payment_method)
SELECT payment_method, CAST(last_amt AS DECIMAL(18,2)) AS last_month_amount,
       CAST(this_amt AS DECIMAL(18,2)) AS this_month_amount,
       CASE WHEN last_amt = 0 THEN 0.0
            ELSE (CAST(this_amt AS DOUBLE) - CAST(last_amt AS DOUBLE)) * 100
                 / CAST(last_amt AS DOUBLE) END AS pct_change
FROM months WHERE n_last > 0 AND n_this > 0""")

MERCHANT_RISK_SCORES_SQL = over_silver(f"""
SELECT merchant_id, transaction_date, COUNT(*) AS txn_count, {FAILED_N} AS failed_count,
       {rate(FAILED_N, "COUNT(*)")} AS failure_rate_pct,
       {FAILED_N} * 100 > COUNT(*) * 30.0 AS suspicious,
       CASE WHEN COUNT(*) <= 2 THEN 'LOW' WHEN COUNT(*) >= 10 THEN 'HIGH' ELSE 'MEDIUM' END
         AS confidence_level
FROM silver GROUP BY merchant_id, transaction_date""")

FEE_ANALYSIS_SQL = over_silver(f"""
, agg AS (
  SELECT transaction_date, payment_method, COUNT(*) AS txn_volume, {REV} AS revenue,
         CASE payment_method WHEN 'CREDIT_CARD' THEN 2.0 WHEN 'DEBIT_CARD' THEN 1.5
                             WHEN 'UPI' THEN 0.0 END AS fee_rate_pct
  FROM silver GROUP BY transaction_date, payment_method)
, cents AS (
  SELECT *, (CAST(revenue * 100 AS HUGEINT) * CAST(fee_rate_pct * 10 AS HUGEINT) * 2 + 1000)
              // 2000 AS fee_cents
  FROM agg)
SELECT transaction_date, payment_method, txn_volume, revenue, fee_rate_pct,
       CAST(CAST(fee_cents AS DECIMAL(38,0)) / 100 AS DECIMAL(18,2)) AS fee,
       CAST(revenue - CAST(fee_cents AS DECIMAL(38,0)) / 100 AS DECIMAL(18,2)) AS effective_revenue
FROM cents""")

COMPLIANCE_DAILY_SUMMARY_SQL = over_silver("""
SELECT transaction_date, payment_method, COUNT(*) AS txn_count,
       CAST(SUM(amount) AS DECIMAL(18,2)) AS total_amount,
       COUNT(*) FILTER (WHERE amount > 50000) AS review_count,
       CAST(COALESCE(SUM(amount) FILTER (WHERE amount > 50000), 0) AS DECIMAL(18,2))
         AS review_amount,
       TIMESTAMP '2024-05-20 00:00:00' AS report_generated_at
FROM silver GROUP BY transaction_date, payment_method""")

RECONCILE_CTE = """
, ledger AS (SELECT transaction_id, amount, payment_gateway FROM silver WHERE status = 'COMPLETED'),
settled AS (
  SELECT transaction_id, COUNT(*) AS settlement_count,
         CAST(SUM(amount) AS DECIMAL(18,2)) AS settled_amount, MIN(gateway) AS gw
  FROM settlements GROUP BY transaction_id),
recon AS (
  SELECT COALESCE(l.transaction_id, s.transaction_id) AS transaction_id,
         COALESCE(s.gw, l.payment_gateway) AS gateway, l.amount AS ledger_amount,
         s.settled_amount, CAST(s.settled_amount - l.amount AS DECIMAL(18,2)) AS difference,
         COALESCE(s.settlement_count, 0) AS settlement_count,
         CASE WHEN s.transaction_id IS NULL THEN 'missing'
              WHEN l.transaction_id IS NULL THEN 'unexpected'
              WHEN abs(s.settled_amount - l.amount) <= 1.00 THEN 'matched'
              ELSE 'disputed' END AS recon_status
  FROM ledger l FULL OUTER JOIN settled s ON l.transaction_id = s.transaction_id)"""

RECONCILE_SETTLEMENTS_SQL = over_silver(RECONCILE_CTE + "\nSELECT * FROM recon")

RECONCILIATION_SUMMARY_SQL = over_silver(RECONCILE_CTE + """
SELECT gateway, COUNT(*) FILTER (WHERE recon_status = 'matched') AS matched_count,
       COUNT(*) FILTER (WHERE recon_status = 'disputed') AS disputed_count,
       COUNT(*) FILTER (WHERE recon_status = 'missing') AS missing_count,
       COUNT(*) FILTER (WHERE recon_status = 'unexpected') AS unexpected_count,
       CAST(COALESCE(SUM(difference), 0) AS DECIMAL(18,2)) AS net_variance
FROM recon GROUP BY gateway""")

QUALITY_SNAPSHOT_SQL = over_silver("""
SELECT COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE transaction_id IS NULL OR transaction_id = '') AS null_ids,
       COUNT(*) FILTER (WHERE amount_value < 0) AS negative_amounts,
       COUNT(*) FILTER (WHERE transaction_id <> '')
         - COUNT(DISTINCT transaction_id) FILTER (WHERE transaction_id <> '') AS duplicate_ids
FROM parsed""")

ORPHAN_MERCHANT_KEYS_SQL = over_silver("""
SELECT merchant_id, COUNT(*) AS row_count FROM silver
WHERE merchant_id IS NOT NULL
  AND merchant_id NOT IN (SELECT merchant_id FROM merchant_dim WHERE merchant_id IS NOT NULL)
GROUP BY merchant_id""")

MEAN_AMOUNT_BY_MERCHANT_SQL = over_silver("""
SELECT merchant_id, COUNT(*) AS txn_count, CAST(SUM(amount) AS DECIMAL(18,2)) AS total_amount,
       CAST(SUM(amount) AS DOUBLE) / COUNT(*) AS mean_amount
FROM silver WHERE amount > 0 GROUP BY merchant_id""")

MEAN_AMOUNT_BY_METHOD_SQL = over_silver("""
SELECT payment_method, COUNT(*) AS txn_count, CAST(SUM(amount) AS DECIMAL(18,2)) AS total_amount,
       CAST(SUM(amount) AS DOUBLE) / COUNT(*) AS mean_amount
FROM silver GROUP BY payment_method""")

RECENT_HIGH_FAILURE_MERCHANTS_SQL = over_silver(f"""
SELECT merchant_id, COUNT(*) AS txn_count, {FAILED_N} AS failed_txns,
       {rate(FAILED_N, "COUNT(*)")} AS failure_rate_pct
FROM silver
WHERE merchant_id IS NOT NULL AND transaction_date > DATE '2024-03-24'
  AND transaction_date <= DATE '2024-03-31'
GROUP BY merchant_id HAVING {FAILED_N} * 100 > COUNT(*) * 20.0""")

TOP_REFUND_RATE_SQL = over_silver("""
, agg AS (
  SELECT merchant_id, merchant_name,
         COUNT(*) FILTER (WHERE status = 'REFUNDED') AS refunds,
         COUNT(*) FILTER (WHERE status IN ('REFUNDED', 'COMPLETED', 'FAILED')) AS base
  FROM silver
  WHERE quality_flag = 'CLEAN' AND transaction_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
  GROUP BY merchant_id, merchant_name HAVING base > 0)
SELECT CAST(row_number() OVER (ORDER BY CAST(refunds AS DOUBLE) / base DESC, merchant_id)
            AS INTEGER) AS rank,
       merchant_id, merchant_name, refunds, base,
       CAST((refunds * 20000 + base) // (2 * base) AS DOUBLE) / 100 AS refund_rate_pct
FROM agg ORDER BY CAST(refunds AS DOUBLE) / base DESC, merchant_id LIMIT 5""")

STAGING_TRANSACTIONS_SQL = over_silver("""
SELECT lower(transaction_id) AS transaction_id, amount_value AS amount, lower(status) AS status,
       lower(merchant_id) AS merchant_id, lower(customer_id) AS customer_id,
       date_value AS transaction_date, lower(payment_method) AS payment_method,
       TIMESTAMP '2024-05-20 00:00:00' AS loaded_at
FROM parsed WHERE merchant_id IS NOT NULL AND NOT starts_with(merchant_id, 'TEST_')""")

VALUE_COUNTS_SQL = """
SELECT column_name, value, COUNT(*) AS value_count FROM (
  SELECT 'status' AS column_name, status AS value FROM txn_feed
  UNION ALL SELECT 'payment_method', payment_method FROM txn_feed
  UNION ALL SELECT 'payment_gateway', payment_gateway FROM txn_feed)
WHERE value IS NOT NULL GROUP BY column_name, value"""

SPAN_SUMMARY_SQL = """
SELECT span_kind, COUNT(*) AS spans, COUNT(*) FILTER (WHERE status = 'ERROR') AS error_spans,
       COUNT(DISTINCT trace_id) AS traces,
       AVG(epoch_us(end_time) - epoch_us(start_time)) / 1000.0 AS avg_latency_ms,
       MAX(epoch_us(end_time) - epoch_us(start_time)) / 1000.0 AS max_latency_ms,
       CAST(COALESCE(SUM(prompt_tokens), 0) AS BIGINT) AS prompt_tokens,
       CAST(COALESCE(SUM(completion_tokens), 0) AS BIGINT) AS completion_tokens
FROM llm_spans GROUP BY span_kind"""

THRESHOLD_IMPACT_SQL = """
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id
                                               ORDER BY reviewed_at DESC, review_id DESC) AS rn
                 FROM fraud_reviews) WHERE rn = 1),
t AS (SELECT unnest([0.5, 0.6, 0.7, 0.8, 0.9]) AS threshold)
SELECT t.threshold,
       COUNT(l.transaction_id) AS blocked_txns,
       COUNT(l.transaction_id) FILTER (WHERE l.verdict = 'FRAUD') AS fraud_blocked,
       COUNT(l.transaction_id) FILTER (WHERE l.verdict = 'LEGITIMATE') AS legit_blocked,
       COUNT(DISTINCT l.customer_id) FILTER (WHERE l.verdict = 'LEGITIMATE')
         AS legit_customers_blocked
FROM t LEFT JOIN latest l ON l.risk_score >= t.threshold
GROUP BY t.threshold"""


def silver_ctes_over(source: str, prefix: str) -> str:
    """The Silver CTEs over ``source`` (a table or subquery), names prefixed."""
    body = SILVER_CTES.replace("FROM txn_feed", f"FROM {source}")
    for name in ("merchants", "parsed", "valid", "latest", "silver"):
        body = body.replace(f"{name} AS (", f"{prefix}{name} AS (")
        body = body.replace(f"FROM {name}", f"FROM {prefix}{name}")
        body = body.replace(f"JOIN {name} ", f"JOIN {prefix}{name} ")
    return body


CUTOFF_SPLIT = (
    "WITH " + silver_ctes_over("(SELECT * FROM txn_feed WHERE load_date <= DATE '2024-02-29')", "t_")
    + ", " + silver_ctes_over("(SELECT * FROM txn_feed WHERE load_date > DATE '2024-02-29')", "b_"))

INCREMENTAL_NEW_ROWS_SQL = CUTOFF_SPLIT + """
SELECT transaction_id, amount, status, merchant_id, customer_id, transaction_date, payment_method,
       quality_flag, timezone('UTC', ingestion_timestamp) AS ingestion_timestamp FROM t_silver
UNION ALL
SELECT transaction_id, amount, status, merchant_id, customer_id, transaction_date, payment_method,
       quality_flag, timezone('UTC', ingestion_timestamp) AS ingestion_timestamp FROM b_silver
WHERE transaction_date > DATE '2024-02-29'
  AND transaction_id NOT IN (SELECT transaction_id FROM t_silver)"""

KEY_CONFLICTS_SQL = CUTOFF_SPLIT + """
, batch AS (
  SELECT transaction_id, COUNT(*) AS batch_count FROM txn_feed
  WHERE load_date > DATE '2024-02-29' AND transaction_id IS NOT NULL AND transaction_id <> ''
  GROUP BY transaction_id)
SELECT b.transaction_id, t.transaction_id IS NOT NULL AS in_target, b.batch_count
FROM batch b LEFT JOIN t_silver t ON b.transaction_id = t.transaction_id
WHERE t.transaction_id IS NOT NULL OR b.batch_count > 1"""

MERCHANT_KPI_MART_SQL = over_silver("""
, staged AS (
  SELECT lower(status) AS status, lower(merchant_id) AS merchant_id,
         lower(customer_id) AS customer_id, amount_value AS amount, date_value AS transaction_date
  FROM parsed WHERE merchant_id IS NOT NULL AND NOT starts_with(merchant_id, 'TEST_')
    AND lower(status) IN ('completed', 'failed')),
agg AS (
  SELECT merchant_id, SUM(amount) FILTER (WHERE status = 'completed') AS revenue,
         COUNT(*) AS total, COUNT(*) FILTER (WHERE status = 'failed') AS failed,
         AVG(CAST(amount AS DOUBLE)) FILTER (WHERE status = 'completed') AS avg_amount,
         COUNT(DISTINCT customer_id) AS customers, MIN(transaction_date) AS first_d,
         MAX(transaction_date) AS last_d
  FROM staged GROUP BY merchant_id)
SELECT m.merchant_id, m.merchant_name, m.category, m.city, m.onboarded_date,
       CAST(COALESCE(a.revenue, 0) AS DECIMAL(18,2)) AS total_revenue,
       COALESCE(a.total, 0) AS total_transactions, COALESCE(a.failed, 0) AS failed_count,
       CASE WHEN COALESCE(a.total, 0) = 0 THEN 0.0
            ELSE CAST(a.failed AS DOUBLE) * 100 / a.total END AS failure_rate_pct,
       COALESCE(a.avg_amount, 0.0) AS avg_transaction_value,
       COALESCE(a.customers, 0) AS unique_customers, a.first_d AS first_txn_date,
       a.last_d AS last_txn_date
FROM merchants m LEFT JOIN agg a ON lower(m.merchant_id) = a.merchant_id""")

TRANSACTION_METRICS_MART_SQL = over_silver("""
, overall AS (
  SELECT CAST(COALESCE(SUM(amount) FILTER (WHERE status = 'COMPLETED'), 0) AS DECIMAL(18,2)) AS rev,
         CAST(COUNT(*) FILTER (WHERE status = 'FAILED') AS DOUBLE) * 100 / COUNT(*) AS rate,
         COUNT(*) FILTER (WHERE status = 'CANCELLED') AS cancelled
  FROM silver)
SELECT s.transaction_id, s.amount, s.merchant_id, s.merchant_name, s.customer_id,
       c.customer_name, s.transaction_date, s.payment_method, o.rev AS total_revenue,
       o.rate AS failure_rate_pct, o.cancelled AS invalid_status_count
FROM silver s JOIN customer_dim c ON s.customer_id = c.customer_id, overall o
WHERE s.status = 'COMPLETED' AND s.quality_flag = 'CLEAN'""")

MARKETING_ATTRIBUTION_SQL = over_silver("""
, promo AS (
  SELECT customer_id, discount_pct,
         CASE lower(trim(channel)) WHEN 'email' THEN 'Email' WHEN 'sms' THEN 'SMS'
                                   WHEN 'push' THEN 'Push' END AS channel
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY promo_id) AS rn
        FROM promotions WHERE customer_id IS NOT NULL) WHERE rn = 1),
tx AS (
  SELECT p.channel, s.customer_id, s.amount, COALESCE(p.discount_pct, 0) AS d
  FROM silver s JOIN promo p ON s.customer_id = p.customer_id WHERE s.status = 'COMPLETED')
SELECT channel, COUNT(DISTINCT customer_id) AS customers,
       CAST(SUM(amount) AS DECIMAL(18,2)) AS revenue,
       SUM(CAST(amount AS DOUBLE) * CAST(d AS DOUBLE) / 100) AS cost,
       CASE WHEN SUM(CAST(amount AS DOUBLE) * CAST(d AS DOUBLE) / 100) = 0 THEN NULL
            ELSE (CAST(SUM(amount) AS DOUBLE) - SUM(CAST(amount AS DOUBLE) * CAST(d AS DOUBLE) / 100))
                 / SUM(CAST(amount AS DOUBLE) * CAST(d AS DOUBLE) / 100) END AS roi
FROM tx GROUP BY channel""")

ADD_SURROGATE_KEY_SQL = """
SELECT source_file, row_in_file, pipeline_run_id, transaction_id,
       md5(concat_ws('-', COALESCE(source_file, '__null__'),
                     COALESCE(CAST(row_in_file AS VARCHAR), '__null__'),
                     COALESCE(pipeline_run_id, '__null__'))) AS surrogate_key
FROM txn_feed"""

DOMAIN_VIOLATIONS_SQL = over_silver("""
SELECT transaction_id, rule, amount, status, merchant_id, transaction_date FROM (
  SELECT *, 'upi_over_limit' AS rule FROM silver WHERE payment_method = 'UPI' AND amount > 100000
  UNION ALL SELECT *, 'future_date' FROM silver WHERE transaction_date > DATE '2024-03-31'
  UNION ALL SELECT *, 'unknown_status' FROM silver
    WHERE status NOT IN ('COMPLETED', 'FAILED', 'PENDING', 'REFUNDED')
  UNION ALL SELECT *, 'unknown_merchant' FROM silver WHERE quality_flag = 'UNMATCHED'
  UNION ALL SELECT *, 'zero_completed' FROM silver WHERE status = 'COMPLETED' AND amount = 0)""")

DAY_DRILLDOWN_SQL = over_silver(PERF_CTE + DAILY_CTE + """
SELECT s.transaction_id, s.transaction_date, s.merchant_id, s.amount, s.status,
       d.total_revenue AS day_revenue, d.total_txns AS day_txns,
       p.total_revenue AS merchant_revenue, p.txn_count AS merchant_txns
FROM silver s JOIN daily d ON s.transaction_date = d.report_date
JOIN perf p ON s.merchant_id = p.merchant_id
WHERE s.transaction_date IN (DATE '2024-01-15', DATE '2024-03-31')""")

NEW_PAYMENT_METHODS_SQL = over_silver("""
SELECT payment_method, MIN(transaction_date) AS first_seen, COUNT(*) AS txn_count
FROM silver WHERE payment_method IS NOT NULL AND transaction_date >= DATE '2024-03-01'
  AND payment_method NOT IN (SELECT payment_method FROM silver
                             WHERE transaction_date < DATE '2024-03-01'
                               AND payment_method IS NOT NULL)
GROUP BY payment_method""")

QUALITY_SCORECARD_SQL = """
SELECT load_date AS run_date, COUNT(*) AS row_count,
       100.0 * (COUNT(*) FILTER (WHERE transaction_id IS NULL) + COUNT(*) FILTER (WHERE amount IS NULL)
         + COUNT(*) FILTER (WHERE status IS NULL) + COUNT(*) FILTER (WHERE merchant_id IS NULL)
         + COUNT(*) FILTER (WHERE customer_id IS NULL)
         + COUNT(*) FILTER (WHERE transaction_date IS NULL)
         + COUNT(*) FILTER (WHERE payment_method IS NULL)) / (7 * COUNT(*)) AS null_rate_pct,
       100.0 * (COUNT(transaction_id) - COUNT(DISTINCT transaction_id)) / COUNT(*)
         AS duplicate_rate_pct,
       1 AS schema_match,
       ((100 - 100.0 * (COUNT(*) FILTER (WHERE transaction_id IS NULL)
           + COUNT(*) FILTER (WHERE amount IS NULL) + COUNT(*) FILTER (WHERE status IS NULL)
           + COUNT(*) FILTER (WHERE merchant_id IS NULL)
           + COUNT(*) FILTER (WHERE customer_id IS NULL)
           + COUNT(*) FILTER (WHERE transaction_date IS NULL)
           + COUNT(*) FILTER (WHERE payment_method IS NULL)) / (7 * COUNT(*)))
        + (100 - 100.0 * (COUNT(transaction_id) - COUNT(DISTINCT transaction_id)) / COUNT(*))
        + 100.0) / 3 AS overall_quality_score
FROM txn_feed GROUP BY load_date"""

FINGERPRINT_CTE = """
fp AS (
  SELECT error_id, occurred_at, lines,
         substr(md5(array_to_string(CASE WHEN len(lines) > 3 THEN lines[len(lines) - 2:]
                                         ELSE lines END, ' ')), 1, 12) AS fingerprint,
         COALESCE(lines[len(lines)], '') AS last_line
  FROM (SELECT error_id, occurred_at,
               list_filter(list_transform(string_split(COALESCE(error_text, ''), chr(10)),
                                          lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g')),
                           lambda x: x <> '') AS lines
        FROM error_events))"""

ERROR_FINGERPRINTS_SQL = "WITH " + FINGERPRINT_CTE + """
SELECT fingerprint, COUNT(*) AS error_count, timezone('UTC', MIN(occurred_at)) AS first_seen,
       timezone('UTC', MAX(occurred_at)) AS last_seen, arg_max(last_line, (occurred_at, error_id)) AS last_line
FROM fp GROUP BY fingerprint"""

MATCH_KNOWN_FIXES_SQL = "WITH " + FINGERPRINT_CTE + """
, best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY error_fingerprint
                                               ORDER BY created_at DESC, id DESC) AS rn
                 FROM fix_history WHERE success = 1) WHERE rn = 1)
SELECT fp.error_id, fp.fingerprint, b.id AS fix_id, b.fixed_code, b.fix_rationale
FROM fp LEFT JOIN best b ON fp.fingerprint = b.error_fingerprint"""

FINDING_COUNTS_SQL = """
WITH f AS (
  SELECT r.file_path, u.f AS finding
  FROM code_reviews r LEFT JOIN LATERAL (SELECT unnest(r.findings) AS f) u ON true),
s AS (SELECT file_path, finding,
             CASE WHEN finding IS NULL THEN NULL
                  ELSE COALESCE(upper(trim(finding.severity)), 'UNKNOWN') END AS severity
      FROM f)
SELECT 'file_severity' AS level, file_path, severity, COUNT(*) AS findings FROM s
WHERE finding IS NOT NULL GROUP BY file_path, severity
UNION ALL SELECT 'file', file_path, NULL, COUNT(finding) FROM s GROUP BY file_path
UNION ALL SELECT 'total', NULL, NULL, COUNT(finding) FROM s"""

EVALUATE_SLOS_SQL = """
SELECT job_name, run_id, 'quality' AS slo,
       CASE WHEN rows_input = 0 THEN NULL
            ELSE (rows_after_filter - rows_unmatched) * 100.0 / rows_input END AS observed,
       CASE WHEN rows_input = 0 THEN NULL
            ELSE (rows_after_filter - rows_unmatched) * 100.0 / rows_input >= 99.9 END AS met
FROM job_runs
UNION ALL SELECT job_name, run_id, 'row_count', CAST(rows_output AS DOUBLE),
       rows_output BETWEEN 17 AND 25 FROM job_runs
UNION ALL SELECT job_name, run_id, 'runtime',
       (epoch_us(ended_at) - epoch_us(started_at)) / 60000000.0,
       (epoch_us(ended_at) - epoch_us(started_at)) / 60000000.0 <= 120 FROM job_runs
UNION ALL SELECT job_name, NULL, 'freshness',
       (epoch_us(TIMESTAMPTZ '2024-04-01 06:00:00+00')
        - epoch_us(MAX(ended_at) FILTER (WHERE status = 'SUCCESS'))) / 3600000000.0,
       (epoch_us(TIMESTAMPTZ '2024-04-01 06:00:00+00')
        - epoch_us(MAX(ended_at) FILTER (WHERE status = 'SUCCESS'))) / 3600000000.0 <= 24
FROM job_runs GROUP BY job_name"""


QUALITY_SUITE_SILVER_SQL = over_silver("""
, o AS (
  SELECT COUNT(*) AS n,
         COUNT(*) FILTER (WHERE transaction_id IS NULL) AS n_id,
         COUNT(*) FILTER (WHERE amount IS NULL) AS n_amount,
         COUNT(*) FILTER (WHERE status IS NULL) AS n_status,
         COUNT(*) FILTER (WHERE transaction_date IS NULL) AS n_date,
         COUNT(*) FILTER (WHERE amount < 0) AS negative,
         COUNT(transaction_id) - COUNT(DISTINCT transaction_id) AS dup,
         COUNT(*) FILTER (WHERE status NOT IN ('COMPLETED', 'FAILED', 'PENDING')) AS bad_status,
         COUNT(*) FILTER (WHERE quality_flag NOT IN ('CLEAN', 'UNMATCHED')) AS bad_flag,
         CAST(SUM(amount) AS DOUBLE) / COUNT(amount) AS mean_amount
  FROM silver)
SELECT 'row_count_between' AS check_name, NULL AS column_name, CAST(n AS DOUBLE) AS observed,
       n BETWEEN 10 AND 30 AS passed FROM o
UNION ALL SELECT 'not_null_transaction_id', 'transaction_id', n_id, n_id = 0 FROM o
UNION ALL SELECT 'not_null_amount', 'amount', n_amount, n_amount = 0 FROM o
UNION ALL SELECT 'not_null_status', 'status', n_status, n_status = 0 FROM o
UNION ALL SELECT 'not_null_transaction_date', 'transaction_date', n_date, n_date = 0 FROM o
UNION ALL SELECT 'amount_non_negative', 'amount', negative, negative = 0 FROM o
UNION ALL SELECT 'transaction_id_unique', 'transaction_id', dup, dup = 0 FROM o
UNION ALL SELECT 'status_accepted', 'status', bad_status, bad_status = 0 FROM o
UNION ALL SELECT 'quality_flag_accepted', 'quality_flag', bad_flag, bad_flag = 0 FROM o
UNION ALL SELECT 'mean_amount_between', 'amount', mean_amount,
                 COALESCE(mean_amount BETWEEN 100 AND 5000, false) FROM o""")

PROMOTION_CONTRACT_CHECKS_SQL = """
WITH o AS (
  SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE promo_id IS NULL) AS n_promo,
         COUNT(*) FILTER (WHERE customer_id IS NULL) AS n_customer,
         COUNT(promo_id) - COUNT(DISTINCT promo_id) AS dup,
         COUNT(*) FILTER (WHERE discount_pct < 0 OR discount_pct > 100) AS out_of_range,
         COUNT(*) FILTER (WHERE channel NOT IN ('Email', 'SMS', 'Push')) AS bad_channel,
         COUNT(*) FILTER (WHERE length(customer_id) <> 10) AS bad_length
  FROM promotions)
SELECT 'row_count_positive' AS check_name, NULL AS column_name, CAST(n AS DOUBLE) AS observed,
       n > 0 AS passed FROM o
UNION ALL SELECT 'promo_id_not_null', 'promo_id', n_promo, n_promo = 0 FROM o
UNION ALL SELECT 'customer_id_not_null', 'customer_id', n_customer, n_customer = 0 FROM o
UNION ALL SELECT 'promo_id_unique', 'promo_id', dup, dup = 0 FROM o
UNION ALL SELECT 'discount_pct_range', 'discount_pct', out_of_range, out_of_range = 0 FROM o
UNION ALL SELECT 'channel_accepted', 'channel', bad_channel, bad_channel = 0 FROM o
UNION ALL SELECT 'customer_id_length', 'customer_id', bad_length, bad_length = 0 FROM o"""

FRESHNESS_CHECK_SQL = """
SELECT timezone('UTC', MAX(ingestion_timestamp)) AS latest_ingestion,
       (epoch_us(TIMESTAMPTZ '2024-05-20 00:00:00+00') - epoch_us(MAX(ingestion_timestamp)))
         / 3600000000.0 AS hours_since,
       CASE WHEN (epoch_us(TIMESTAMPTZ '2024-05-20 00:00:00+00') - epoch_us(MAX(ingestion_timestamp)))
                 / 3600000000.0 <= 12 THEN 'PASS'
            WHEN (epoch_us(TIMESTAMPTZ '2024-05-20 00:00:00+00') - epoch_us(MAX(ingestion_timestamp)))
                 / 3600000000.0 <= 24 THEN 'WARN' ELSE 'FAIL' END AS status
FROM txn_feed"""

MERCHANTS_BY_CATEGORY_SQL = """
SELECT merchant_id, merchant_name, category, city, onboarded_date, partner_id
FROM merchant_dim WHERE category = 'Food Delivery'"""

LATEST_JOB_RUNS_SQL = """
SELECT run_id, job_name, run_date, status, timezone('UTC', started_at) AS started_at,
       timezone('UTC', ended_at) AS ended_at FROM job_runs
ORDER BY started_at DESC, run_id DESC LIMIT 20"""

PARTNER_FEED_SQL = over_silver("""
, pairs AS (SELECT DISTINCT partner_id, merchant_id FROM merchant_dim
            WHERE partner_id IS NOT NULL AND merchant_id IS NOT NULL)
SELECT p.partner_id, s.transaction_id, s.merchant_id, s.transaction_date, s.amount, s.status,
       CASE WHEN s.customer_id IS NULL THEN NULL
            ELSE sha256('partner-feed-salt' || s.customer_id) END AS customer_hash
FROM silver s JOIN pairs p ON s.merchant_id = p.merchant_id""")

FLAG_MERCHANTS_SQL = over_silver(PERF_CTE + """
SELECT merchant_id, txn_count, total_revenue,
       CAST(total_revenue AS DOUBLE) / txn_count AS avg_revenue_per_txn,
       'Transaction count >= 2 and average transaction amount < 1000' AS reason,
       TIMESTAMP '2024-05-20 00:00:00' AS flagged_at
FROM perf WHERE merchant_id IS NOT NULL AND txn_count >= 2
  AND CAST(total_revenue AS DOUBLE) / txn_count < 1000""")


REPAIRED_FEED = """(SELECT * REPLACE (
    upper(regexp_replace(status, '^\\s+|\\s+$', '', 'g')) AS status,
    upper(regexp_replace(payment_method, '^\\s+|\\s+$', '', 'g')) AS payment_method,
    upper(regexp_replace(merchant_id, '^\\s+|\\s+$', '', 'g')) AS merchant_id)
  FROM txn_feed)"""

REPAIR_IMPACT_SQL = ("WITH " + silver_ctes_over("txn_feed", "b_") + ", "
                     + silver_ctes_over(REPAIRED_FEED, "a_") + """
SELECT 'before' AS snapshot, COUNT(*) AS silver_rows,
       COUNT(*) FILTER (WHERE quality_flag = 'CLEAN') AS clean_rows,
       COUNT(*) FILTER (WHERE status = 'COMPLETED') AS completed_rows,
       CAST(COALESCE(SUM(amount) FILTER (WHERE status = 'COMPLETED'), 0) AS DECIMAL(18,2)) AS revenue
FROM b_silver
UNION ALL
SELECT 'after', COUNT(*), COUNT(*) FILTER (WHERE quality_flag = 'CLEAN'),
       COUNT(*) FILTER (WHERE status = 'COMPLETED'),
       CAST(COALESCE(SUM(amount) FILTER (WHERE status = 'COMPLETED'), 0) AS DECIMAL(18,2))
FROM a_silver""")

SEGMENT_HISTORY_SQL = over_silver("""
, days AS (SELECT CAST(d AS DATE) AS d
           FROM generate_series(DATE '2024-01-01', DATE '2024-03-31', INTERVAL 1 DAY) t(d)),
cust AS (SELECT customer_id, MIN(transaction_date) AS first_seen FROM silver
         WHERE customer_id IS NOT NULL GROUP BY customer_id),
done AS (SELECT customer_id, transaction_date, SUM(amount) AS amt FROM silver
         WHERE customer_id IS NOT NULL AND status = 'COMPLETED'
         GROUP BY customer_id, transaction_date),
snap AS (
  SELECT c.customer_id, days.d, COALESCE(SUM(done.amt), 0) AS spend
  FROM cust c JOIN days ON days.d >= c.first_seen
  LEFT JOIN done ON done.customer_id = c.customer_id
       AND done.transaction_date > days.d - 30 AND done.transaction_date <= days.d
  GROUP BY c.customer_id, days.d),
seg AS (
  SELECT customer_id, d, CASE WHEN spend > 5000 THEN 'VIP' WHEN spend >= 1000 THEN 'High'
                              WHEN spend >= 200 THEN 'Mid' ELSE 'Low' END AS segment
  FROM snap),
starts AS (
  SELECT * FROM (SELECT *, lag(segment) OVER (PARTITION BY customer_id ORDER BY d) AS prev
                 FROM seg)
  WHERE prev IS NULL OR prev <> segment)
SELECT customer_id, segment, d AS valid_from,
       lead(d) OVER (PARTITION BY customer_id ORDER BY d) AS valid_to,
       lead(d) OVER (PARTITION BY customer_id ORDER BY d) IS NULL AS is_current
FROM starts""")

METRIC_QUERY_SQL = over_silver(f"""
SELECT m.category AS merchant_category, s.payment_method, {REV} AS total_revenue,
       COUNT(*) AS txn_count, {rate(FAILED_N, "COUNT(*)")} AS failure_rate_pct,
       COUNT(DISTINCT s.customer_id) AS unique_customers
FROM silver s LEFT JOIN merchants m ON s.merchant_id = m.merchant_id
GROUP BY m.category, s.payment_method""")


CUSTOMER_COHORT_RETENTION_SQL = over_silver("""
, months AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month
  FROM silver WHERE customer_id IS NOT NULL AND transaction_date <= DATE '2024-03-31'),
cohorts AS (SELECT customer_id, MIN(month) AS cohort_month FROM months GROUP BY customer_id),
active AS (
  SELECT c.cohort_month, m.month AS activity_month, COUNT(*) AS active_customers
  FROM months m JOIN cohorts c ON m.customer_id = c.customer_id
  GROUP BY c.cohort_month, m.month)
SELECT a.cohort_month, a.activity_month,
       CAST(datediff('month', a.cohort_month, a.activity_month) AS INTEGER) AS months_since,
       s.active_customers AS cohort_size, a.active_customers,
       a.active_customers * 100.0 / s.active_customers AS retention_pct
FROM active a JOIN active s
  ON a.cohort_month = s.cohort_month AND s.activity_month = s.cohort_month""")


VALUE_SET_DRIFT_SQL = over_silver("""
, sides AS (
  SELECT transaction_id, status, merchant_id, customer_id, payment_method, merchant_name,
         category, city, quality_flag, pipeline_run_id,
         CASE WHEN transaction_date BETWEEN DATE '2024-01-01' AND DATE '2024-01-31' THEN 0
              ELSE 1 END AS side
  FROM silver
  WHERE transaction_date BETWEEN DATE '2024-01-01' AND DATE '2024-01-31'
     OR transaction_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'),
vals AS (UNPIVOT sides ON COLUMNS(* EXCLUDE (side)) INTO NAME column_name VALUE value),
per_value AS (
  SELECT column_name, value, bool_or(side = 0) AS in_ref, bool_or(side = 1) AS in_cur
  FROM vals GROUP BY column_name, value),
per_col AS (
  SELECT column_name, COUNT(*) FILTER (WHERE in_ref AND NOT in_cur) AS only_in_reference,
         COUNT(*) FILTER (WHERE in_cur AND NOT in_ref) AS only_in_current
  FROM per_value GROUP BY column_name)
SELECT column_name, only_in_reference, only_in_current,
       only_in_reference > 0 OR only_in_current > 0 AS drifted,
       AVG(CASE WHEN only_in_reference > 0 OR only_in_current > 0 THEN 1.0 ELSE 0.0 END)
         OVER () AS drift_share,
       AVG(CASE WHEN only_in_reference > 0 OR only_in_current > 0 THEN 1.0 ELSE 0.0 END)
         OVER () >= 0.5 AS dataset_drifted
FROM per_col""")


DELIVERY_STATUS_SQL = r"""
WITH files AS (
  SELECT DISTINCT gateway AS owner, settlement_file,
         TRY_CAST(regexp_extract(settlement_file, '(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS day
  FROM settlements),
dated AS (SELECT * FROM files WHERE day IS NOT NULL),
expected AS (
  SELECT DISTINCT CAST(date_trunc('week', day) AS DATE) AS period,
         'settlements/{owner}/settle_' || strftime(day, '%Y-%m-%d') || '.csv' AS path
  FROM dated),
owners AS (SELECT DISTINCT owner FROM dated),
grid AS (
  SELECT o.owner, e.period, replace(lower(trim(e.path)), '{owner}', lower(o.owner)) AS path
  FROM owners o, expected e),
delivered AS (
  SELECT DISTINCT owner, CAST(date_trunc('week', day) AS DATE) AS period,
         lower(trim(settlement_file)) AS path
  FROM dated),
per AS (
  SELECT g.owner, g.period, bool_and(d.path IS NOT NULL) AS all_core,
         bool_or(d.path IS NOT NULL) AS any_core
  FROM grid g LEFT JOIN delivered d
    ON g.owner = d.owner AND g.period = d.period AND g.path = d.path
  GROUP BY g.owner, g.period),
status AS (
  SELECT owner, period, CASE WHEN NOT any_core THEN 'missing' WHEN NOT all_core THEN 'partial'
                             ELSE 'complete' END AS status
  FROM per),
owners_ranked AS (
  SELECT owner, COUNT(*) FILTER (WHERE status IN ('complete', 'master')) AS completed_periods,
         CAST(row_number() OVER (
           ORDER BY MIN(CASE status WHEN 'missing' THEN 0 WHEN 'partial' THEN 1
                                    WHEN 'complete' THEN 2 ELSE 3 END),
                    COUNT(*) FILTER (WHERE status IN ('complete', 'master')) DESC, owner)
              AS INTEGER) AS owner_rank
  FROM status GROUP BY owner)
SELECT s.owner, s.period, s.status, r.completed_periods, r.owner_rank
FROM status s JOIN owners_ranked r ON s.owner = r.owner"""


RUN_INCIDENTS_SQL = "WITH " + FINGERPRINT_CTE + """
, latest AS (
  SELECT e.run_id, COUNT(*) AS error_count, arg_max(fp.fingerprint, (e.occurred_at, e.error_id)) AS fingerprint
  FROM error_events e JOIN fp USING (error_id) WHERE e.run_id IS NOT NULL GROUP BY e.run_id),
best AS (
  SELECT error_fingerprint AS fingerprint, arg_max(id, (created_at, id)) AS fix_id
  FROM fix_history WHERE success = 1 GROUP BY ALL)
SELECT r.run_id, r.job_name, r.run_date, r.status, r.error_message,
       COALESCE(l.error_count, 0) AS error_count, l.fingerprint, b.fix_id,
       (SELECT s.run_id FROM job_runs s WHERE s.status = 'SUCCESS' AND s.job_name = r.job_name
          AND s.started_at > r.started_at ORDER BY s.started_at, s.run_id LIMIT 1) AS recovered_run_id,
       (SELECT MIN(epoch_us(s.started_at)) - epoch_us(r.started_at) FROM job_runs s
        WHERE s.status = 'SUCCESS' AND s.job_name = r.job_name
          AND s.started_at > r.started_at) / 3.6e9 AS recovery_hours
FROM job_runs r LEFT JOIN latest l USING (run_id) LEFT JOIN best b USING (fingerprint)
WHERE r.status IN ('FAILED', 'HALTED')"""

WEEKLY_BRIEFING_SQL = over_silver(f"""
, rows AS (SELECT *, CAST(date_trunc('week', transaction_date) AS DATE) AS week_start
           FROM silver WHERE transaction_date <= DATE '2024-03-31'),
weeks AS (SELECT week_start, {REV} AS revenue, COUNT(*) AS n, {FAILED_N} AS failed
          FROM rows GROUP BY week_start),
leaders AS (
  SELECT week_start, merchant_id FROM (
    SELECT week_start, merchant_id, SUM(amount) AS spent FROM rows
    WHERE status = 'COMPLETED' AND merchant_id IS NOT NULL GROUP BY ALL)
  WHERE spent > 0
  QUALIFY row_number() OVER (PARTITION BY week_start ORDER BY spent DESC, merchant_id) = 1)
SELECT w.week_start, w.revenue AS total_revenue, w.n AS txn_count,
       {rate("w.failed", "w.n")} AS failure_rate_pct,
       100 * CAST(w.revenue - b.revenue AS DOUBLE) / NULLIF(CAST(b.revenue AS DOUBLE), 0)
         AS revenue_change_pct,
       l.merchant_id AS top_merchant_id,
       CASE w.n WHEN 1 THEN 'UNRELIABLE' WHEN 2 THEN 'WEAK' ELSE 'ACCEPTABLE' END AS reliability
FROM weeks w LEFT JOIN weeks b ON b.week_start = w.week_start - 7
LEFT JOIN leaders l ON l.week_start = w.week_start""")

CATEGORY_DASHBOARD_SQL = over_silver(f"""
, rows AS (SELECT *, CAST(date_trunc('month', transaction_date) AS DATE) AS month
           FROM silver WHERE category = 'Travel')
SELECT CASE GROUPING(month, payment_method) WHEN 0 THEN 'method' WHEN 1 THEN 'month'
       ELSE 'total' END AS level, month, payment_method, {REV} AS total_revenue,
       {rate(FAILED_N, "COUNT(*)")} AS failure_rate_pct,
       COUNT(*) FILTER (WHERE status = 'COMPLETED') AS completed_transaction_count
FROM rows GROUP BY ROLLUP (month, payment_method)""")

SETTLEMENT_FILE_GATE_SQL = """
WITH marked AS (
  SELECT settlement_file, COUNT(*) OVER (PARTITION BY transaction_id, gateway) > 1 AS repeated,
         amount IS NULL AS no_amount,
         NOT EXISTS (SELECT 1 FROM txn_feed t WHERE t.transaction_id = s.transaction_id) AS unknown
  FROM settlements s)
SELECT settlement_file, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE repeated) AS repeated_keys,
       COUNT(*) FILTER (WHERE no_amount) AS null_amounts,
       COUNT(*) FILTER (WHERE unknown) AS unknown_ids,
       COUNT(*) FILTER (WHERE repeated OR no_amount OR unknown) AS rejected_rows,
       CASE WHEN COUNT(*) FILTER (WHERE repeated OR no_amount OR unknown) > 0.05 * COUNT(*)
            THEN 'HALT' ELSE 'PASS' END AS verdict
FROM marked GROUP BY settlement_file"""

# Silver's choice of versions is repeated from scratch after every load.
REVENUE_RESTATEMENTS_SQL = over_silver("""
, loads AS (SELECT DISTINCT load_date AS loaded FROM txn_feed),
versions AS (
  SELECT transaction_id, load_date, status, amount_value, date_value, row_number() OVER (
    ORDER BY ingestion_timestamp DESC, amount_value ASC NULLS FIRST, status ASC NULLS FIRST,
             merchant_id ASC NULLS FIRST, customer_id ASC NULLS FIRST,
             date_value ASC NULLS FIRST, payment_method ASC NULLS FIRST,
             source_file, row_in_file, pipeline_run_id) AS place FROM valid),
reported AS (
  SELECT loaded, date_value, SUM(amount_value) AS revenue FROM (
    SELECT loaded, transaction_id, arg_min(status, place) AS status,
           arg_min(amount_value, place) AS amount_value, arg_min(date_value, place) AS date_value
    FROM loads JOIN versions ON load_date <= loaded GROUP BY ALL)
  WHERE status = 'COMPLETED' GROUP BY ALL),
series AS (
  SELECT d.date_value, l.loaded, COALESCE(r.revenue, 0) AS revenue_after,
         lag(COALESCE(r.revenue, 0), 1, 0) OVER (PARTITION BY d.date_value ORDER BY l.loaded) AS revenue_before
  FROM (SELECT DISTINCT date_value FROM reported) d CROSS JOIN loads l
  LEFT JOIN reported r ON r.date_value = d.date_value AND r.loaded = l.loaded)
SELECT date_value AS transaction_date, loaded AS load_date, revenue_before, revenue_after,
       revenue_after - revenue_before AS change
FROM series WHERE revenue_after <> revenue_before""")

TRACE_BOTTLENECKS_SQL = """
WITH closed AS (
  SELECT *, epoch_us(start_time) AS s, epoch_us(end_time) AS e FROM llm_spans
  WHERE end_time >= start_time),
nested AS (
  SELECT p.trace_id, p.span_id, c.s, c.e, greatest(p.s, least(p.e, c.s)) AS cut_s,
         greatest(p.s, least(p.e, c.e)) AS cut_e
  FROM closed p JOIN closed c ON c.trace_id = p.trace_id AND c.parent_span_id = p.span_id),
cuts AS (
  SELECT trace_id, span_id, s AS t FROM closed UNION SELECT trace_id, span_id, e FROM closed
  UNION SELECT trace_id, span_id, cut_s FROM nested UNION SELECT trace_id, span_id, cut_e FROM nested),
pieces AS (
  SELECT *, lead(t) OVER (PARTITION BY trace_id, span_id ORDER BY t) AS u FROM cuts),
own AS (
  SELECT trace_id, span_id, SUM(u - t) AS self FROM pieces p
  WHERE NOT EXISTS (SELECT 1 FROM nested n WHERE n.trace_id = p.trace_id AND n.span_id = p.span_id
                    AND n.s <= p.t AND n.e >= p.u)
  GROUP BY trace_id, span_id),
ranked AS (
  SELECT c.trace_id, c.span_id, c.name, COALESCE(o.self, 0) AS self,
         row_number() OVER (PARTITION BY c.trace_id ORDER BY COALESCE(o.self, 0) DESC, c.span_id) AS rn
  FROM closed c LEFT JOIN own o ON o.trace_id = c.trace_id AND o.span_id = c.span_id),
latency AS (SELECT trace_id, (MAX(e) - MIN(s)) / 1000.0 AS latency_ms FROM closed GROUP BY trace_id)
SELECT a.trace_id, COUNT(*) AS spans, COUNT(*) FILTER (WHERE a.status = 'ERROR') AS error_spans,
       SUM(COALESCE(prompt_tokens, 0) + COALESCE(completion_tokens, 0)) AS tokens,
       any_value(l.latency_ms) AS latency_ms, any_value(r.span_id) AS slowest_span_id,
       any_value(r.name) AS slowest_name, any_value(r.self / 1000.0) AS slowest_ms
FROM llm_spans a LEFT JOIN latency l ON l.trace_id = a.trace_id
LEFT JOIN ranked r ON r.trace_id = a.trace_id AND r.rn = 1
GROUP BY a.trace_id"""

SIMILAR_INCIDENTS_SQL = r"""
WITH texts AS (
  SELECT report_id, [lower(w) FOR w IN regexp_extract_all(body, '[\p{L}\p{Nd}]+')] AS words
  FROM incident_reports WHERE regexp_matches(body, '[\p{L}\p{Nd}]')),
size AS (SELECT COUNT(*) AS n, AVG(len(words)) AS mean FROM texts),
held AS (SELECT report_id, len(words) AS d, unnest(words) AS word FROM texts),
counted AS (SELECT report_id, d, word, COUNT(*) AS f FROM held GROUP BY ALL),
holders AS (SELECT word, COUNT(*) AS nw FROM counted GROUP BY word),
asked AS (
  SELECT DISTINCT error_id, lower(unnest(regexp_extract_all(error_text, '[\p{L}\p{Nd}]+'))) AS word
  FROM error_events),
scored AS (
  SELECT error_id, report_id,
         round(SUM(ln(1 + (n - nw + 0.5) / (nw + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * d / mean)), 6) AS score
  FROM asked JOIN counted USING (word) JOIN holders USING (word), size GROUP BY error_id, report_id)
SELECT * FROM (
  SELECT error_id, row_number() OVER (PARTITION BY error_id ORDER BY score DESC, report_id) AS rank,
         report_id, score FROM scored)
WHERE rank <= 3"""


def gold_days_without(load_date: str) -> str:
    """Gold per merchant and day, over all loads but that of ``load_date``."""
    return GOLD_MERCHANT_DAILY_SQL.replace(
        "FROM txn_feed", f"FROM txn_feed WHERE load_date <> DATE '{load_date}'")


LOAD_ROLLBACK_SQL = f"""
SELECT COALESCE(b.merchant_id, a.merchant_id) AS merchant_id,
       COALESCE(b.report_date, a.report_date) AS report_date,
       COALESCE(b.total_revenue, 0) AS revenue_before, COALESCE(a.total_revenue, 0) AS revenue_after,
       COALESCE(b.txn_count, 0) AS txn_count_before, COALESCE(a.txn_count, 0) AS txn_count_after,
       b.failure_rate_pct AS failure_rate_before, a.failure_rate_pct AS failure_rate_after
FROM ({GOLD_MERCHANT_DAILY_SQL}) b FULL JOIN ({gold_days_without("2024-02-15")}) a
  ON a.merchant_id IS NOT DISTINCT FROM b.merchant_id AND a.report_date = b.report_date
WHERE (b.total_revenue, b.txn_count, b.failure_rate_pct)
  IS DISTINCT FROM (a.total_revenue, a.txn_count, a.failure_rate_pct)"""

REPAIRED_FEED = r"""(
  SELECT * REPLACE (
    CASE WHEN regexp_full_match(bare, '-?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]+)?') THEN replace(bare, ',', '')
         ELSE bare END AS amount,
    CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}/[0-9]{2}/[0-9]{2}')
           THEN replace(transaction_date, '/', '-')
         WHEN regexp_full_match(transaction_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
           THEN concat_ws('-', transaction_date[7:10], transaction_date[4:5], transaction_date[1:2])
         ELSE transaction_date END AS transaction_date)
  FROM (SELECT *, regexp_replace(trim(amount), '^[₹$€]', '') AS bare FROM txn_feed))"""

QUARANTINE_REPLAY_SQL = f"""
SELECT a.transaction_id, CASE WHEN b.transaction_id IS NULL THEN 'ADDED' ELSE 'REPLACED' END AS effect,
       b.amount AS amount_before, a.amount AS amount_after,
       b.transaction_date AS transaction_date_before, a.transaction_date AS transaction_date_after
FROM ({SILVER_BUILD_SQL.replace("FROM txn_feed", "FROM " + REPAIRED_FEED)}) a
LEFT JOIN ({SILVER_BUILD_SQL}) b ON b.transaction_id = a.transaction_id
WHERE (a.amount, a.status, a.merchant_id, a.customer_id, a.transaction_date, a.payment_method,
       a.ingestion_timestamp)
  IS DISTINCT FROM (b.amount, b.status, b.merchant_id, b.customer_id, b.transaction_date, b.payment_method,
                    b.ingestion_timestamp)"""

CUSTOMER_ERASURE_SQL = """
SELECT customer_id,
       (SELECT COUNT(*) FROM txn_feed t WHERE t.customer_id = c.customer_id) AS transactions,
       (SELECT COUNT(*) FROM promotions p WHERE p.customer_id = c.customer_id) AS promotions,
       (SELECT COUNT(*) FROM fraud_reviews f WHERE f.customer_id = c.customer_id) AS reviews
FROM customer_dim c WHERE customer_id LIKE '%7'"""


ORACLE_SQL: dict[str, str] = {
    "silver_build": SILVER_BUILD_SQL,
    "silver_quarantine": SILVER_QUARANTINE_SQL,
    "load_merchant_dim": LOAD_MERCHANT_DIM_SQL,
    "layer_control_totals": LAYER_CONTROL_TOTALS_SQL,
    "merchant_performance": MERCHANT_PERFORMANCE_SQL,
    "gold_merchant_daily": GOLD_MERCHANT_DAILY_SQL,
    "gold_daily_summary": GOLD_DAILY_SUMMARY_SQL,
    "gold_customer_ltv": GOLD_CUSTOMER_LTV_SQL,
    "headline_kpis": HEADLINE_KPIS_SQL,
    "daily_failure_rate": DAILY_FAILURE_RATE_SQL,
    "failure_rate_by_method": FAILURE_RATE_BY_METHOD_SQL,
    "merchant_daily_metrics": MERCHANT_DAILY_METRICS_SQL,
    "churn_risk": CHURN_RISK_SQL,
    "customer_segments": CUSTOMER_SEGMENTS_SQL,
    "query_audit_summary": QUERY_AUDIT_SUMMARY_SQL,
    "merchant_status_summary": MERCHANT_STATUS_SUMMARY_SQL,
    "revenue_by_merchant": REVENUE_BY_MERCHANT_SQL,
    "monthly_merchant_report": MONTHLY_MERCHANT_REPORT_SQL,
    "category_revenue": CATEGORY_REVENUE_SQL,
    "gold_health_summary": GOLD_HEALTH_SUMMARY_SQL,
    "top_merchants_by_revenue": TOP_MERCHANTS_BY_REVENUE_SQL,
    "failing_merchants": FAILING_MERCHANTS_SQL,
    "period_summary": PERIOD_SUMMARY_SQL,
    "revenue_trend": REVENUE_TREND_SQL,
    "sample_size_reliability": SAMPLE_SIZE_RELIABILITY_SQL,
    "daily_method_trend": DAILY_METHOD_TREND_SQL,
    "repeat_failure_customers": REPEAT_FAILURE_CUSTOMERS_SQL,
    "busiest_customers": BUSIEST_CUSTOMERS_SQL,
    "high_value_customers": HIGH_VALUE_CUSTOMERS_SQL,
    "dormant_customers": DORMANT_CUSTOMERS_SQL,
    "payment_method_growth": PAYMENT_METHOD_GROWTH_SQL,
    "merchant_risk_scores": MERCHANT_RISK_SCORES_SQL,
    "fee_analysis": FEE_ANALYSIS_SQL,
    "compliance_daily_summary": COMPLIANCE_DAILY_SUMMARY_SQL,
    "reconcile_settlements": RECONCILE_SETTLEMENTS_SQL,
    "reconciliation_summary": RECONCILIATION_SUMMARY_SQL,
    "quality_snapshot": QUALITY_SNAPSHOT_SQL,
    "orphan_merchant_keys": ORPHAN_MERCHANT_KEYS_SQL,
    "mean_amount_by_merchant": MEAN_AMOUNT_BY_MERCHANT_SQL,
    "mean_amount_by_method": MEAN_AMOUNT_BY_METHOD_SQL,
    "recent_high_failure_merchants": RECENT_HIGH_FAILURE_MERCHANTS_SQL,
    "top_refund_rate": TOP_REFUND_RATE_SQL,
    "staging_transactions": STAGING_TRANSACTIONS_SQL,
    "value_counts": VALUE_COUNTS_SQL,
    "span_summary": SPAN_SUMMARY_SQL,
    "threshold_impact": THRESHOLD_IMPACT_SQL,
    "incremental_new_rows": INCREMENTAL_NEW_ROWS_SQL,
    "key_conflicts": KEY_CONFLICTS_SQL,
    "merchant_kpi_mart": MERCHANT_KPI_MART_SQL,
    "transaction_metrics_mart": TRANSACTION_METRICS_MART_SQL,
    "marketing_attribution": MARKETING_ATTRIBUTION_SQL,
    "add_surrogate_key": ADD_SURROGATE_KEY_SQL,
    "domain_violations": DOMAIN_VIOLATIONS_SQL,
    "day_drilldown": DAY_DRILLDOWN_SQL,
    "new_payment_methods": NEW_PAYMENT_METHODS_SQL,
    "quality_scorecard": QUALITY_SCORECARD_SQL,
    "error_fingerprints": ERROR_FINGERPRINTS_SQL,
    "match_known_fixes": MATCH_KNOWN_FIXES_SQL,
    "finding_counts": FINDING_COUNTS_SQL,
    "evaluate_slos": EVALUATE_SLOS_SQL,
    "quality_suite_silver": QUALITY_SUITE_SILVER_SQL,
    "promotion_contract_checks": PROMOTION_CONTRACT_CHECKS_SQL,
    "freshness_check": FRESHNESS_CHECK_SQL,
    "merchants_by_category": MERCHANTS_BY_CATEGORY_SQL,
    "latest_job_runs": LATEST_JOB_RUNS_SQL,
    "partner_feed": PARTNER_FEED_SQL,
    "flag_merchants": FLAG_MERCHANTS_SQL,
    "repair_impact": REPAIR_IMPACT_SQL,
    "segment_history": SEGMENT_HISTORY_SQL,
    "metric_query": METRIC_QUERY_SQL,
    "customer_cohort_retention": CUSTOMER_COHORT_RETENTION_SQL,
    "value_set_drift": VALUE_SET_DRIFT_SQL,
    "delivery_status": DELIVERY_STATUS_SQL,
    "run_incidents": RUN_INCIDENTS_SQL,
    "weekly_briefing": WEEKLY_BRIEFING_SQL,
    "category_dashboard": CATEGORY_DASHBOARD_SQL,
    "settlement_file_gate": SETTLEMENT_FILE_GATE_SQL,
    "revenue_restatements": REVENUE_RESTATEMENTS_SQL,
    "trace_bottlenecks": TRACE_BOTTLENECKS_SQL,
    "similar_incidents": SIMILAR_INCIDENTS_SQL,
}

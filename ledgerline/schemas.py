"""Column names and types shared by the jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# Money is exact: decimal with two places.
MONEY = T.DecimalType(18, 2)

# Business columns of a landing file, in their canonical order.
BRONZE_BUSINESS_COLUMNS = [
    "transaction_id", "amount", "status", "merchant_id", "customer_id",
    "transaction_date", "payment_method", "payment_gateway",
]

# The seven transaction columns that data-quality scores look at.
TRANSACTION_COLUMNS = [
    "transaction_id", "amount", "status", "merchant_id", "customer_id",
    "transaction_date", "payment_method",
]

BRONZE_STRING_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in BRONZE_BUSINESS_COLUMNS])

BRONZE_COLUMNS = BRONZE_BUSINESS_COLUMNS + [
    "ingestion_timestamp", "source_file", "pipeline_run_id", "load_date"]

SILVER_COLUMNS = [
    "transaction_id", "amount", "status", "merchant_id", "customer_id",
    "transaction_date", "payment_method", "merchant_name", "category", "city",
    "quality_flag", "ingestion_timestamp", "pipeline_run_id",
]

MERCHANT_COLUMNS = ["merchant_id", "merchant_name", "category", "city",
                    "onboarded_date", "partner_id"]

QUARANTINE_COLUMNS = [
    "transaction_id", "amount", "status", "merchant_id", "transaction_date",
    "source_file", "row_in_file", "ingestion_timestamp", "reasons",
]

# Status values with a business meaning.
COMPLETED = "COMPLETED"
FAILED = "FAILED"
PENDING = "PENDING"
REFUNDED = "REFUNDED"
CANCELLED = "CANCELLED"

CLEAN = "CLEAN"
UNMATCHED = "UNMATCHED"

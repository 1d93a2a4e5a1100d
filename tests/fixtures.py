"""Small hand-built inputs with known answers.

The 21 transactions and their merchants are the sample rows listed in section 2
of FIXTURES.md: 14 clean lines and 7 lines that each break one rule.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

# The sample transactions: line, id, amount, status, merchant, customer, date, method.
LINES = [
    (1, "TXN001", "450.00", "COMPLETED", "M001", "C001", "2024-01-15", "UPI"),
    (2, "TXN002", "1200.50", "COMPLETED", "M002", "C002", "2024-01-15", "CREDIT_CARD"),
    (3, "TXN003", "89.00", "FAILED", "M003", "C003", "2024-01-16", "DEBIT_CARD"),
    (4, "TXN004", "3200.00", "COMPLETED", "M004", "C001", "2024-01-16", "CREDIT_CARD"),
    (5, "TXN005", "250.00", "PENDING", "M001", "C004", "2024-01-17", "UPI"),
    (6, "TXN006", "175.50", "COMPLETED", "M005", "C002", "2024-01-17", "UPI"),
    (7, "TXN007", "540.00", "FAILED", "M006", "C005", "2024-01-18", "DEBIT_CARD"),
    (8, "TXN008", "890.00", "COMPLETED", "M002", "C003", "2024-01-18", "CREDIT_CARD"),
    (9, "TXN009", "65.00", "COMPLETED", "M007", "C006", "2024-01-19", "UPI"),
    (10, "TXN010", "1450.00", "COMPLETED", "M008", "C001", "2024-01-19", "CREDIT_CARD"),
    (11, "TXN012", "780.00", "COMPLETED", "M004", "C002", "2024-01-21", "CREDIT_CARD"),
    (12, "TXN014", "990.00", "COMPLETED", "M006", "C003", "2024-01-23", "DEBIT_CARD"),
    (13, "TXN016", "3400.00", "COMPLETED", "M008", "C006", "2024-01-25", "CREDIT_CARD"),
    (14, "TXN018", "560.00", "COMPLETED", "M001", "C007", "2024-01-31", "UPI"),
    (15, None, "320.00", "COMPLETED", "M001", "C004", "2024-01-20", "UPI"),
    (16, "TXN011", "-50.00", "FAILED", "M003", "C007", "2024-01-20", "DEBIT_CARD"),
    (17, "TXN012", "780.00", "COMPLETED", "M004", "C002", "2024-01-21", "CREDIT_CARD"),
    (18, "TXN017", "145.00", "FAILED", "MXXX", "C009", "2024-01-28", "DEBIT_CARD"),
    (19, "TXN019", "0.00", "COMPLETED", "M002", "C001", "2024-01-29", "UPI"),
    (20, "TXN020", "99999.99", "COMPLETED", "M001", "C010", "2099-12-31", "CREDIT_CARD"),
    (21, "TXN015", "125.00", "PENDING", "M007", "C005", "2024-01-24", "UPI"),
]

# Made-up merchants and their categories.
MERCHANTS = [
    ("M001", "Alpha Eats", "Food Delivery"), ("M002", "Beta Shop", "E-Commerce"),
    ("M003", "Gamma Meals", "Food Delivery"), ("M004", "Delta Trips", "Travel"),
    ("M005", "Epsilon Grocer", "Grocery"), ("M006", "Zeta Shows", "Entertainment"),
    ("M007", "Eta Journeys", "Travel"), ("M008", "Theta Store", "E-Commerce"),
]

FEED_SCHEMA = (
    "transaction_id string, amount string, status string, merchant_id string, "
    "customer_id string, transaction_date string, payment_method string, "
    "payment_gateway string, ingestion_timestamp timestamp, source_file string, "
    "pipeline_run_id string, row_in_file bigint, load_date date")


def feed(spark: SparkSession, clean_only: bool = False) -> DataFrame:
    loaded = dt.datetime(2024, 2, 1, 2, 0)
    rows = [(tid, amt, st, m, c, d, pm, "ARCPAY", loaded, "landing/day.csv", "run_1", n,
             dt.date(2024, 2, 1))
            for n, tid, amt, st, m, c, d, pm in LINES if not clean_only or n <= 14]
    return spark.createDataFrame(rows, FEED_SCHEMA)


def merchant_dim(spark: SparkSession) -> DataFrame:
    rows = [(m, name, cat, "Springfield", dt.date(2020, 1, 1), None) for m, name, cat in MERCHANTS]
    return spark.createDataFrame(
        rows, "merchant_id string, merchant_name string, category string, city string, "
              "onboarded_date date, partner_id string")

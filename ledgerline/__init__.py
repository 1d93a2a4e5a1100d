"""ledgerline: payment-transaction analytics and data quality on Spark.

Raw landing rows become typed, deduplicated Silver rows; Silver feeds Gold
tables, business reports, data-quality checks, profiling and drift jobs.
Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark SQL expressions, so Catalyst plans and distributes the work.
"""

__version__ = "0.1.0"

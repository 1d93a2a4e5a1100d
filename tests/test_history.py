"""Extending the segment history by new days gives the history of all days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerline.operators.history import extend_history, segment_history
from ledgerline.plans import inputs
from ledgerline.session import materialized
from oracle_compare import normalized

START, END = dt.date(2024, 1, 10), dt.date(2024, 3, 31)


def test_steps_equal_the_whole(spark, sf_tiny):
    silver = materialized(inputs.silver(spark, sf_tiny).select(
        "customer_id", "status", "amount", "transaction_date"), "silver")
    want = normalized(segment_history(silver, START, END).collect())
    last = dt.date(2024, 2, 8)
    history = segment_history(silver, START, last)
    for end in (dt.date(2024, 2, 9), dt.date(2024, 2, 10), dt.date(2024, 3, 20), END):
        history = materialized(extend_history(history, silver, START, last, end), "history")
        last = end
    assert normalized(history.collect()) == want


def test_corrected_customers_get_a_new_history(spark, sf_tiny):
    silver = materialized(inputs.silver(spark, sf_tiny).select(
        "customer_id", "status", "amount", "transaction_date"), "silver")
    last = dt.date(2024, 3, 1)
    late = F.col("transaction_date") == F.lit(dt.date(2024, 1, 20))  # arrives after the first history
    history = segment_history(silver.where(~late), START, last)
    restated = silver.where(late & F.col("customer_id").isNotNull()).select("customer_id")
    assert restated.count() > 0
    got = extend_history(history, silver, START, last, END, restated=restated)
    assert normalized(got.collect()) == normalized(segment_history(silver, START, END).collect())

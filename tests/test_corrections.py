"""Undone loads, replayed rows and erased customers leave the tables that they should."""

from __future__ import annotations

import datetime as dt
import os
from ledgerline.operators.column_links import column_links
from ledgerline.operators.silver import build_silver
from ledgerline.plans import inputs

DAY = dt.date(2024, 2, 15)


def test_column_links_need_values_in_common(spark):
    ids = [f"K{n}" for n in range(20)]
    orders = spark.createDataFrame([(i, " ", n) for n, i in enumerate(ids + ids)], "buyer string, note string, n int")
    buyers = spark.createDataFrame([(i, i.lower()) for i in ids[:18] + ["other"] * 3], "`the id` string, buyer string")
    assert sorted(map(tuple, column_links({"orders": orders, "buyers": buyers}).collect())) == [
        ("buyers", "the id", "orders", "buyer", 19, 18, 1800 / 19),
        ("orders", "buyer", "buyers", "the id", 20, 18, 90.0)]
    assert column_links({"orders": orders.limit(0), "buyers": buyers}).count() == 0

"""Replies of SQL reviews, held-back settlement files, category figures and filters."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerline.operators.oplogs import review_issues
from ledgerline.operators.revenue import category_dashboard
from ledgerline.operators.semantic import Dimension, SemanticModel, metric_query, payment_metrics
from ledgerline.operators.settlement_files import file_gate, split_by_gate, with_faults

ISSUE = '{"severity": "High", "line": 12, "title": "\\u20b9 sum", "fix": null, "more": [1]}'
# Made-up replies; all but the first five are deliberately not standard JSON objects.
REPLIES = [
    f'  {{"issues": [{ISSUE}, {ISSUE}], "summary": "x"}}\n',
    f'```json\n{{"issues": [{ISSUE}]}}\n```\nDone.',
    '{"issues": []}', '{"issues": null}', '{"summary": "```"}',
    '{"issues": [{"severity": "High"}', "{'issues': []}", 'Here it is: {"issues": []}', "", None,
    '{"issues": {}}', '{"issues": ["text"]}', "[]", '{"issues": NaN}', "```", "[" * 100_000,
]


def test_issues_of_replies(spark):
    replies = spark.createDataFrame([(k, "q.sql", raw) for k, raw in enumerate(REPLIES)],
                                    "reply_id long, target string, raw string")
    rows = {}
    for row in review_issues(replies).collect():
        rows.setdefault(row["reply_id"], []).append(row)
    assert sorted(rows) == list(range(len(REPLIES)))
    assert [row["issue_no"] for row in rows[0]] == [1, 2]
    assert tuple(rows[0][0])[2:] == (True, 1, "High", None, "₹ sum", "12", None, None)
    assert rows[1][0]["severity"] == "High" and len(rows[1]) == 1
    assert all(rows[k][0]["parsed"] and rows[k][0]["issue_no"] is None for k in (2, 3, 4))
    assert not any(rows[k][0]["parsed"] for k in range(5, len(REPLIES)))


def test_settlement_files_are_held_back_by_their_faults(spark):
    rows = [("T1", "A", Decimal(1), "good"), ("T2", "A", Decimal(2), "good"),
            ("T3", "A", None, "bad"), ("T3", "A", Decimal(3), "bad"), ("T9", "A", None, "bad"),
            ("T1", "B", Decimal(1), "bad")]
    settlements = spark.createDataFrame(
        rows, "transaction_id string, gateway string, amount decimal(18,2), settlement_file string")
    feed = spark.createDataFrame([("T1",), ("T1",), ("T2",), ("T3",)], "transaction_id string")
    marked = with_faults(settlements, feed)
    gate = file_gate(marked)
    assert sorted(map(tuple, gate.collect())) == [("bad", 4, 2, 2, 1, 3, "HALT"),
                                                  ("good", 2, 0, 0, 0, 0, "PASS")]
    passed, held = split_by_gate(marked, gate)
    assert sorted(row["transaction_id"] for row in passed.collect()) == ["T1", "T2"]
    assert sorted(row["faults"] for row in held.collect()) == [
        [], ["null_amount", "unknown_id"], ["repeated_key"], ["repeated_key", "null_amount"]]


def test_dashboard_of_an_absent_category_has_its_total(spark):
    silver = spark.createDataFrame(
        [(Decimal(5), "COMPLETED", dt.date(2024, 1, 2), "UPI", "Travel")],
        "amount decimal(18,2), status string, transaction_date date, payment_method string,"
        " category string")
    assert [tuple(row) for row in category_dashboard(silver, "Nothing").collect()] == [
        ("total", None, None, Decimal("0.00"), None, 0)]
    assert category_dashboard(silver, "Travel").count() == 3


def test_metrics_filtered_by_a_dimension_that_is_not_grouped_by(spark):
    fact = spark.createDataFrame(
        [("M1", Decimal(5), "COMPLETED", "UPI"), ("M2", Decimal(7), "COMPLETED", "UPI"),
         ("M1", Decimal(9), "FAILED", "CARD"), (None, Decimal(1), "COMPLETED", "UPI")],
        "merchant_id string, amount decimal(18,2), status string, payment_method string")
    dim = spark.createDataFrame([("M1", "Travel"), ("M2", "Grocery")],
                                "merchant_id string, category string")
    model = SemanticModel(fact, {"merchant": Dimension(dim, "merchant_id", "merchant_id")},
                          payment_metrics())
    travel = {"merchant.category": "Travel"}
    by_method = metric_query(model, ["total_revenue", "txn_count"], ["payment_method"], equal=travel)
    assert sorted(map(tuple, by_method.collect())) == [("CARD", Decimal(0), 1), ("UPI", Decimal(5), 1)]
    assert metric_query(model, ["txn_count"], equal=travel).first()[0] == 2
    assert metric_query(model, ["txn_count"], equal={"payment_method": "UPI"}).first()[0] == 3

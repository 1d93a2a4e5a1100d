"""Column functions and closed-form statistics on edge cases."""

from __future__ import annotations

import hashlib
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.hashing import error_fingerprint, last_line, surrogate_key
from ledgerline.functions.metrics import pct_half_up
from ledgerline.functions.parsing import parse_amount, parse_date
from ledgerline.operators.oplogs import finding_counts
from ledgerline.functions.stats import chi2_upper_tail, ks_critical


def test_rate_rounds_half_up_exactly(spark):
    df = spark.createDataFrame([(1, 32), (1, 3), (2, 3), (0, 5), (1, 8)], "f long, t long")
    got = [r[0] for r in df.select(pct_half_up("f", "t")).collect()]
    assert got == [3.13, 33.33, 66.67, 0.0, 12.5]


def test_amount_parsing(spark):
    raw = ["450.00", "  96.58 ", "-50.00", "0.00", "N/A", "1,250.00", "₹450", "", None,
           "1.2.3", "12"]
    df = spark.createDataFrame([(v,) for v in raw], "a string")
    got = [r[0] for r in df.select(parse_amount("a")).collect()]
    assert got == [Decimal("450.00"), Decimal("96.58"), Decimal("-50.00"), Decimal("0.00"),
                   None, None, None, None, None, None, Decimal("12.00")]


def test_date_parsing(spark):
    raw = ["2024-01-15", "2024/01/15", "15-01-2024", "2024-02-30", None, "2099-12-31"]
    df = spark.createDataFrame([(v,) for v in raw], "d string")
    got = [r[0] for r in df.select(parse_date("d")).collect()]
    assert [str(v) if v else None for v in got] == [
        "2024-01-15", None, None, None, None, "2099-12-31"]


def _fingerprint(text: str) -> str:
    lines = [s.strip() for s in text.split("\n")]
    lines = [s for s in lines if s]
    return hashlib.md5(" ".join(lines[-3:]).encode("utf-8")).hexdigest()[:12]


def test_fingerprint_matches_definition(spark):
    # Made-up error texts with trailing spaces, CRLF endings and blank lines.
    texts = ["Traceback:\r\n  File x\r\n\r\n  line 3  \r\nKeyError: 'M'\r\n",
             "one line", "", "   \n  \n", "a\nb\nc\nd\ne"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(error_fingerprint("t").alias("f"), last_line("t").alias("l")).collect()
    assert [r["f"] for r in got] == [_fingerprint(t) for t in texts]
    assert [r["l"] for r in got] == ["KeyError: 'M'", "one line", "", "", "e"]


def test_surrogate_key_marks_nulls(spark):
    df = spark.createDataFrame([("f", 1, None), ("f", 1, "")], "a string, b long, c string")
    keys = [r[0] for r in df.select(surrogate_key(["a", "b", "c"])).collect()]
    assert keys[0] == hashlib.md5(b"f-1-__null__").hexdigest()
    assert keys[1] == hashlib.md5(b"f-1-").hexdigest()


def test_chi_square_tail_known_values():
    assert chi2_upper_tail(3.841458820694124, 1) == pytest.approx(0.05, abs=1e-9)
    assert chi2_upper_tail(5.991464547107979, 2) == pytest.approx(0.05, abs=1e-9)
    assert chi2_upper_tail(18.307038053275146, 10) == pytest.approx(0.05, abs=1e-9)
    assert chi2_upper_tail(0.0, 3) == 1.0
    assert chi2_upper_tail(200.0, 2) == pytest.approx(math.exp(-100), rel=1e-6)


def test_ks_critical_value():
    assert ks_critical(100, 100) == pytest.approx(1.358 * math.sqrt(0.02))
    assert ks_critical(0, 5) is None


def test_line_breaks_after_dates_and_amounts_are_malformed(spark):
    df = spark.createDataFrame([("2024-01-15", "4.50"), ("2024-01-15\n", "4.50\n")], "d string, a string")
    assert [tuple(map(str, r)) for r in df.select(parse_date("d"), parse_amount("a")).collect()] == \
        [("2024-01-15", "4.50"), ("None", "None")]


def test_finding_counts_have_a_total_without_reviews(spark):
    schema = "file_path string, findings array<struct<severity string, line int>>"
    assert [tuple(r) for r in finding_counts(spark.createDataFrame([], schema)).collect()] == \
        [("total", None, None, 0)]
    rows = finding_counts(spark.createDataFrame(
        [("a.sql", [(" low", 1), (None, None), None]), ("a.sql", None), ("b.sql", [])], schema))
    assert {tuple(r) for r in rows.collect()} == {
        ("file_severity", "a.sql", "LOW", 1), ("file_severity", "a.sql", "UNKNOWN", 1),
        ("file", "a.sql", None, 2), ("file", "b.sql", None, 0), ("total", None, None, 2)}

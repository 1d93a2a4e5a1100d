"""Operators checked against brute-force versions on small made-up inputs."""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal

import pytest

from ledgerline.operators import history, profile
from ledgerline.operators.silver import dedup_latest


def _ks_brute(a, b):
    values = sorted(set(a) | set(b))
    gap = 0.0
    for v in values:
        fa = sum(x <= v for x in a) / len(a)
        fb = sum(x <= v for x in b) / len(b)
        gap = max(gap, abs(fa - fb))
    return gap


def test_ks_distance_matches_brute_force(spark):
    rng = random.Random(7)
    a = [round(rng.gauss(100, 20), 1) for _ in range(400)]
    b = [round(rng.gauss(104, 25), 1) for _ in range(300)] + a[:50]
    left = spark.createDataFrame([(x,) for x in a], "v double")
    right = spark.createDataFrame([(x,) for x in b], "v double")
    stat, n, m = profile.ks_distance(left, right, "v", buckets=16)
    assert (n, m) == (400, 350)
    assert stat == pytest.approx(_ks_brute(a, b), abs=1e-12)


def test_ks_identical_samples_do_not_drift(spark):
    df = spark.createDataFrame([(float(i % 37),) for i in range(500)], "v double")
    stat, _, _ = profile.ks_distance(df, df, "v")
    assert stat == 0.0


def _segment(spend):
    return "VIP" if spend > 5000 else "High" if spend >= 1000 else "Mid" if spend >= 200 else "Low"


def test_segment_history_matches_daily_snapshots(spark):
    rng = random.Random(3)
    start, end = dt.date(2024, 1, 1), dt.date(2024, 2, 29)
    rows = []
    for c in ["C1", "C2", "C3", "C4"]:
        for _ in range(12):
            day = start + dt.timedelta(days=rng.randrange(-10, 70))
            status = rng.choice(["COMPLETED", "COMPLETED", "FAILED"])
            rows.append((c, Decimal(rng.choice(["150.00", "600.00", "2500.00"])), status, day))
    silver = spark.createDataFrame(
        rows, "customer_id string, amount decimal(18,2), status string, transaction_date date")
    expected = []
    for c in ["C1", "C2", "C3", "C4"]:
        mine = [r for r in rows if r[0] == c]
        first_seen = min(r[3] for r in mine)
        prev = None
        day = max(first_seen, start)
        while day <= end:
            spend = sum(r[1] for r in mine if r[2] == "COMPLETED"
                        and day - dt.timedelta(days=30) < r[3] <= day)
            seg = _segment(spend)
            if seg != prev:
                expected.append((c, seg, day))
                prev = seg
            day += dt.timedelta(days=1)
    got = history.segment_history(silver, start, end).collect()
    assert sorted((r["customer_id"], r["segment"], r["valid_from"]) for r in got) == sorted(expected)
    for c in ["C1", "C2", "C3", "C4"]:
        versions = sorted((r for r in got if r["customer_id"] == c), key=lambda r: r["valid_from"])
        for a, b in zip(versions, versions[1:]):
            assert a["valid_to"] == b["valid_from"] and not a["is_current"]
        assert versions[-1]["is_current"] and versions[-1]["valid_to"] is None


def test_dedup_latest_breaks_ties_on_amount(spark):
    ts = dt.datetime(2024, 1, 2, 2, 0)
    df = spark.createDataFrame(
        [("T1", Decimal("10.00"), "COMPLETED", ts), ("T1", Decimal("5.00"), "COMPLETED", ts),
         ("T1", Decimal("1.00"), "PENDING", ts - dt.timedelta(hours=1))],
        "transaction_id string, amount decimal(18,2), status string, ingestion_timestamp timestamp")
    assert dedup_latest(df, order=["amount", "status"]).first()["amount"] == Decimal("5.00")


def test_delivery_status_classes(spark):
    from ledgerline.operators.oplogs import delivery_status

    # Made-up owners, required files and deliveries.
    owners = spark.createDataFrame([("ann",), ("bob",), ("cy",)], "owner string")
    manifest = spark.createDataFrame(
        [("w1", "out/{owner}/a.csv", True), ("w1", "out/{owner}/b.csv", True),
         ("w1", "out/{owner}/extra.md", False), ("w2", "out/{owner}/a.csv", True)],
        "period string, file_path string, core boolean")
    files = spark.createDataFrame(
        [("ann", "w1", "OUT/ann/a.csv"), ("ann", "w1", "out/ann/b.csv "),
         ("ann", "w1", "out/ann/extra.md"), ("ann", "w2", "out/ann/a.csv"),
         ("bob", "w1", "out/bob/a.csv"), ("bob", "w2", "out/bob/a.csv")],
        "owner string, period string, file_path string")
    got = {(r["owner"], r["period"]): (r["status"], r["owner_rank"])
           for r in delivery_status(owners, manifest, files).collect()}
    assert got == {("ann", "w1"): ("master", 3), ("ann", "w2"): ("complete", 3),
                   ("bob", "w1"): ("partial", 2), ("bob", "w2"): ("complete", 2),
                   ("cy", "w1"): ("missing", 1), ("cy", "w2"): ("missing", 1)}


def test_drift_with_an_empty_period(spark):
    cur = spark.createDataFrame([("A", 1.0), ("B", 2.0)], "c string, v double")
    ref = cur.limit(0)
    rows = {r["column_name"]: r for r in profile.distribution_drift(ref, cur, ["v"], ["c"]).collect()}
    assert rows["v"]["statistic"] is None and not rows["v"]["drifted"]
    assert rows["c"]["statistic"] is None and not rows["c"]["drifted"]

"""Jobs without reference SQL, checked by brute force, round trips and laws."""

from __future__ import annotations

import datetime as dt
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.operators import monitoring, quality, reports
from ledgerline.operators.oplogs import FENCED_BLOCK
from ledgerline.operators.silver import build_silver, dedup_latest
from ledgerline.plans import inputs, oplogs, quality as quality_jobs, reports as report_jobs


def test_sample_is_repeatable_and_whole(spark, sf_small):
    a = report_jobs.sample_transactions(spark, sf_small, n=500, seed=7)
    rows = a.collect()
    ids = [r["transaction_id"] for r in rows]
    assert len(ids) == 500 == len(set(ids))
    shuffled = inputs.silver(spark, sf_small).repartition(13)
    cols = a.columns
    b = reports.sample_rows(shuffled.select(*cols), 500, "transaction_id", 7)
    assert sorted(ids) == sorted(r["transaction_id"] for r in b.collect())
    other = {r["transaction_id"] for r in report_jobs.sample_transactions(spark, sf_small, 500, 8).collect()}
    assert other != set(ids)
    total = inputs.silver(spark, sf_small).count()
    assert report_jobs.sample_transactions(spark, sf_small, n=total + 10).count() == total


def test_approx_distinct_within_bounds(spark, sf_small):
    feed = inputs.transactions_feed(spark, sf_small)
    approx = {r["column_name"]: r for r in quality_jobs.profile_distinct_approx(spark, sf_small).collect()}
    exact = feed.agg(*[F.count_distinct(c).alias(c) for c in feed.columns]).first()
    rows = feed.count()
    for c in feed.columns:
        assert approx[c]["row_count"] == rows
        if exact[c] <= 100:
            assert approx[c]["approx_distinct"] == exact[c]
        else:
            assert abs(approx[c]["approx_distinct"] - exact[c]) <= 0.15 * exact[c]


def test_correlations_match_numpy(spark, sf_small):
    runs = inputs.table(spark, sf_small, "job_runs").withColumn(
        "runtime_minutes", monitoring.minutes_between("started_at", "ended_at")).toPandas()
    got = {(r["col_a"], r["col_b"]): r for r in quality_jobs.column_correlations(spark, sf_small).collect()}
    cols = ["rows_input", "rows_output", "rows_unmatched", "runtime_minutes"]
    for i, a in enumerate(cols):
        for b in cols[i + 1:]:
            both = runs[[a, b]].dropna().astype(float)
            assert got[(a, b)]["pairs"] == len(both)
            if len(both) >= 2 and both[a].std() > 0 and both[b].std() > 0:
                assert got[(a, b)]["correlation"] == pytest.approx(np.corrcoef(both[a], both[b])[0, 1])


def test_value_set_drift_matches_sets(spark, sf_small):
    silver = inputs.silver(spark, sf_small).toPandas()
    dates = silver["transaction_date"].astype(str)
    jan = silver[(dates >= "2024-01-01") & (dates <= "2024-01-31")]
    mar = silver[(dates >= "2024-03-01") & (dates <= "2024-03-31")]
    got = {r["column_name"]: r for r in quality_jobs.value_set_drift(spark, sf_small).collect()}
    drifted = 0
    for c in quality_jobs.SILVER_STRING_COLUMNS:
        ref, cur = set(jan[c].dropna()), set(mar[c].dropna())
        assert got[c]["only_in_reference"] == len(ref - cur)
        assert got[c]["only_in_current"] == len(cur - ref)
        drifted += bool(ref ^ cur)
    share = drifted / len(quality_jobs.SILVER_STRING_COLUMNS)
    assert all(r["drift_share"] == pytest.approx(share) for r in got.values())


def test_parse_responses_matches_python(spark, sf_small):
    log = inputs.table(spark, sf_small, "query_audit").toPandas()
    got = oplogs.parse_responses(spark, sf_small).toPandas()
    pattern = re.compile(FENCED_BLOCK)
    for raw, fenced, sql in zip(got["raw"], got["fenced"], got["extracted_sql"]):
        if raw is None:
            assert not fenced and sql is None
            continue
        m = pattern.search(raw)
        assert fenced == bool(m)
        assert sql == (m.group(1) if m else raw).strip()
    assert len(got) == len(log)


def test_repair_is_idempotent(spark, sf_tiny):
    feed = inputs.transactions_feed(spark, sf_tiny)
    dim = inputs.merchants(spark, sf_tiny)
    once = quality.repair_impact(feed, dim).collect()
    twice = quality.repair_impact(quality.repair_raw(feed), dim).collect()
    assert once[1][1:] == twice[0][1:] == twice[1][1:]


def test_repair_reads_the_rows_once(spark, sf_tiny, scratch_dir):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(value):
        read.add(1)
        return value

    feed, dim = inputs.transactions_feed(spark, sf_tiny), inputs.merchants(spark, sf_tiny)
    rows = quality.repair_impact(feed.withColumn("amount", counted.asNondeterministic()("amount")), dim)
    before, after = rows.collect()
    assert read.value == feed.count()
    for row, bronze in ((before, feed), (after, quality.repair_raw(feed))):
        silver = build_silver(bronze, dim)
        assert row["silver_rows"] == silver.count()
        assert row["clean_rows"] == silver.where("quality_flag = 'CLEAN'").count()
        assert row["revenue"] == silver.where("status = 'COMPLETED'").agg(F.sum("amount")).first()[0]
    quality.repair_impact(feed, dim, f"{scratch_dir}/repaired")
    assert spark.read.parquet(f"{scratch_dir}/repaired").count() == feed.count()


def test_alerts_follow_rules(spark, sf_small):
    slos = quality_jobs.evaluate_slos(spark, sf_small).toPandas()
    alerts = quality_jobs.evaluate_alerts(spark, sf_small).toPandas()
    stale = set(alerts[alerts["rule"] == "stale"]["subject"])
    expected = set(slos[(slos["slo"] == "freshness") & (slos["observed"] > 24)]["job_name"])
    assert stale == expected
    low = set(alerts[alerts["rule"] == "low_quality"]["subject"])
    assert low == set(slos[(slos["slo"] == "quality") & (slos["observed"] < 99.85)]["run_id"])


def test_dedup_with_hot_key(spark):
    # Made-up rows: one id holds a third of all rows.
    rows = [("HOT", i % 7, dt.datetime(2024, 1, 1) + dt.timedelta(minutes=i)) for i in range(3000)]
    rows += [(f"T{i}", i, dt.datetime(2024, 1, 1)) for i in range(6000)]
    df = spark.createDataFrame(rows, "transaction_id string, amount long, ingestion_timestamp timestamp")
    out = {r["transaction_id"]: r for r in dedup_latest(df.repartition(8), order=["amount"]).collect()}
    assert len(out) == 6001
    assert out["HOT"]["ingestion_timestamp"] == dt.datetime(2024, 1, 1) + dt.timedelta(minutes=2999)


def test_dedup_deals_rows_by_key_before_sorting(spark, tmp_path):
    # Made-up rows.
    rows = [(f"T{i}", i, dt.datetime(2024, 1, 1)) for i in range(100)]
    spark.createDataFrame(rows, "transaction_id string, amount long, ingestion_timestamp timestamp"
                          ).write.parquet(f"{tmp_path}/rows")
    latest = dedup_latest(spark.read.parquet(f"{tmp_path}/rows"), order=["amount"])
    plan = latest._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "Sort" not in plan.split("Exchange")[1]
    assert latest.count() == 100


def test_suspicious_merchants_brute_force(spark, sf_small):
    silver = inputs.silver(spark, sf_small).toPandas()
    silver = silver[silver["merchant_id"].notna()]
    per = silver.groupby("merchant_id").agg(n=("amount", "size"), s=("amount", lambda x: float(sum(x))))
    per["mean"] = per["s"] / per["n"]
    m, sd = per["mean"].mean(), per["mean"].std(ddof=0)
    per["z"] = (per["mean"] - m) / sd
    eligible = per[per["n"] >= per["n"].median()].copy()
    eligible["absz"] = eligible["z"].abs()
    expected = eligible.reset_index().sort_values(["absz", "merchant_id"], ascending=[False, True])
    got = report_jobs.suspicious_merchants(spark, sf_small).collect()
    assert [r["merchant_id"] for r in got] == list(expected["merchant_id"][:3])
    assert [r["rank"] for r in got] == [1, 2, 3]


def test_table_migration_counts_dropped_values(spark, sf_tiny):
    from ledgerline.operators.evolution import migration_impact
    silver = inputs.silver(spark, sf_tiny)
    rows = migration_impact(silver, "v2", "v3", [("rename", "customer_id", "user_id"),
                                                  ("drop", "payment_method", None)]).collect()
    assert rows[0]["values_lost"] == 0 and rows[0]["breaking"]
    assert rows[1]["values_lost"] == silver.where(F.col("payment_method").isNotNull()).count()


def test_enrich_text_runs_once_per_distinct_input(spark):
    from ledgerline.operators.text import KeywordModel, enrich_text
    df = spark.createDataFrame([("a", "Alpha Foods"), ("b", "Alpha Foods"), ("c", None),
                                ("d", "Beta Store")], "k string, name string")
    model = KeywordModel(labels={"Food": ["foods"], "Shop": ["store"]})
    got = {r["k"]: (r["result"], r["error"]) for r in enrich_text(df, "name", "classify", model).collect()}
    assert got == {"a": ("Food", None), "b": ("Food", None), "c": (None, None), "d": ("Shop", None)}
    failed = enrich_text(df, "name", "translate", model).where(F.col("error").isNotNull()).count()
    assert failed == 3


def test_settlement_lag_against_exact_percentiles(spark, sf_small):
    from ledgerline.plans import feeds as feed_jobs
    got = {(r["gateway"], r["settle_date"]): r
           for r in feed_jobs.gateway_settlement_lag(spark, sf_small).collect()}
    ledger = inputs.silver(spark, sf_small).where("status = 'COMPLETED'").select(
        "transaction_id", "ingestion_timestamp").toPandas()
    settled = inputs.table(spark, sf_small, "settlements").select(
        "transaction_id", "gateway", "settled_at").toPandas()
    both = settled.merge(ledger, on="transaction_id")
    both["lag"] = (both["settled_at"].dt.tz_localize(None) - both["ingestion_timestamp"]
                   ).dt.total_seconds() / 3600
    both["day"] = both["settled_at"].dt.date
    groups = both.groupby(["gateway", "day"])["lag"]
    assert len(got) == groups.ngroups
    for (gw, day), lags in groups:
        row = got[(gw, day)]
        ordered = np.sort(lags.to_numpy())
        assert row["settlements"] == len(ordered)
        assert row["max_lag_hours"] == pytest.approx(ordered[-1])
        rank = np.searchsorted(ordered, row["median_lag_hours"], side="right")
        assert abs(rank - 0.5 * len(ordered)) <= max(1, 0.01 * len(ordered)) + 1

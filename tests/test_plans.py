"""Physical plans: pushdown, pruning, pre-shuffle limits, broadcast, no Python."""

from __future__ import annotations

import contextlib
import io
import os

from ledgerline.plans import core
from ledgerline.sources.tables import read_partition


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_silver_report_plan(spark, sf_small):
    plan = _plan(core.merchant_performance(spark, sf_small))
    assert "PushedFilters: [IsNotNull(transaction_id), Not(EqualTo(transaction_id,))" in plan
    scan = next(line for line in plan.splitlines()
                if line.startswith("ReadSchema") and "transaction_id" in line)
    for unused in ("discount_amount", "refund_flag", "payment_gateway", "load_date"):
        assert unused not in scan
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "BroadcastHashJoin LeftOuter" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_partition_read_prunes(spark, scratch_dir):
    path = os.path.join(scratch_dir, "parts")
    spark.createDataFrame([(1, "2024-01-01"), (2, "2024-01-02")], "v int, d string") \
        .write.partitionBy("d").parquet(path)
    df = read_partition(spark, path, "d", "2024-01-02")
    assert "PartitionFilters: [isnotnull(d" in _plan(df)
    assert [r["v"] for r in df.collect()] == [2]

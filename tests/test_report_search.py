"""Finding similar incident reports, compared with scores computed one by one."""

from __future__ import annotations

import math
import random
import re

from ledgerline.operators import report_search


def _expected(errors, reports, n):
    """``error_id, rank, report_id`` and score, from the formula, without any shortcut."""
    bodies = {key: re.findall(r"\w+", body.lower()) for key, body in reports if body}
    mean = sum(map(len, bodies.values())) / len(bodies)
    rows = {}
    for key, text in errors:
        scores = []
        for report, body in bodies.items():
            common = set(re.findall(r"\w+", text.lower())) & set(body)
            if common:
                total = 0.0
                for word in common:
                    holders = sum(word in other for other in bodies.values())
                    times = body.count(word)
                    total += (math.log(1 + (len(bodies) - holders + 0.5) / (holders + 0.5)) * 2.2 * times
                              / (times + 0.3 + 0.9 * len(body) / mean))
                scores.append((-round(total, 6), report))
        for rank, (score, report) in enumerate(sorted(scores)[:n], 1):
            rows[key, rank] = report, round(-score, 5)
    return rows


def test_reports_found_over_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(report_search, "BLOCK_ROWS", 7)
    # Made-up errors and reports; some reports are equal, one is empty and one null.
    draw = random.Random(5)
    vocabulary = [f"w{i}" for i in range(40)]
    reports = [(i, " ".join(draw.choices(vocabulary, k=draw.randint(3, 12)))) for i in range(50)]
    reports += [(100 + i, body.upper()) for i, body in reports[:10]] + [(200, ""), (201, None)]
    errors = [(i, ", ".join(draw.choices(vocabulary, k=4))) for i in range(20)] + [(20, "unheard of")]
    found = report_search.similar_reports(
        spark.createDataFrame(errors, "error_id long, error_text string"),
        spark.createDataFrame(reports, "report_id long, body string")).collect()
    assert {(r["error_id"], r["rank"]): (r["report_id"], round(r["score"], 5)) for r in found} \
        == _expected(errors, reports, 3)

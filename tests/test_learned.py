"""Learned models: quality on held-out labels, which must not influence them."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from ledgerline.operators import incidents
from ledgerline.operators import learned as operators
from ledgerline.operators.text import KeywordModel
from ledgerline.plans import inputs, learned, publish
from oracle_compare import normalized


def test_categories_of_held_out_names(spark, sf_small, scratch_dir):
    saved = os.path.join(scratch_dir, "categories")
    predicted = learned.merchant_category_model(spark, sf_small, saved)
    assert learned.category_accuracy(spark, sf_small, predicted) >= 0.8
    labels = inputs.table(spark, sf_small, "merchant_labels")
    assert predicted.count() == labels.count()
    model = operators.PipelineModel.load(saved)
    # Made-up names: the same one written in four ways, and none at all.
    names = spark.createDataFrame([("Lulu Greens",), ("LULU GREENS",), ("  lulu greens ",),
                                   ("Lulu Greens\t",), (" ",), (None,)], "merchant_name string")
    found = [row[1] for row in operators.predict_categories(names, model).collect()]
    assert len(set(found[:4])) == 1 and found[0] and found[4:] == [None, None]


def test_names_without_labels_get_the_first_category(spark):
    rows = spark.createDataFrame([("Lulu", "unknown"), (None, "Travel")],
                                 "merchant_name string, category string")
    assert operators.fit_categories(rows) is None
    found = operators.predict_categories(rows, None).select("merchant_name", "predicted_category")
    assert {tuple(row) for row in found.collect()} == {("Lulu", "E-Commerce"), (None, None)}


def test_fraud_scores_ignore_held_out_verdicts(spark, sf_small, scratch_dir, monkeypatch):
    scored = learned.fraud_detector(spark, sf_small)
    assert scored.where("fraud_score between 0 and 1").count() == \
        inputs.silver(spark, sf_small).count()
    assert learned.fraud_ranking_quality(spark, sf_small, scored) > 0.5
    table = inputs.table

    def altered(spark, base_dir, name):
        rows = table(spark, base_dir, name)
        if name != "fraud_reviews":
            return rows
        held_out = F.col("transaction_id").rlike("[05]$")
        return rows.withColumn("verdict", F.when(held_out, "FRAUD").otherwise(F.col("verdict")))

    monkeypatch.setattr(inputs, "table", altered)
    again = learned.fraud_detector(spark, sf_small)
    assert normalized(again.collect()) == normalized(scored.collect())


def test_fraud_scores_without_both_verdicts(spark):
    features = spark.createDataFrame([("T1", 1.0)], "transaction_id string, is_fraud double")
    assert operators.fit_fraud(features) is None
    assert operators.fraud_scores(features, None).first()["fraud_score"] == 0.5


def test_summaries_of_held_out_reports(spark, data_root, scratch_dir, monkeypatch):
    base = os.path.join(data_root, "sf0.1")
    saved = os.path.join(scratch_dir, "summaries")
    found = learned.incident_summaries(spark, base, saved)
    assert learned.summary_agreement(spark, base, found) >= 0.8
    reports = inputs.table(spark, base, "incident_reports")
    rows = found.join(reports.select("report_id", "body"), "report_id")
    assert rows.count() == reports.count()
    assert rows.where("summary IS NULL").where(r"body RLIKE '\\\\S'").isEmpty()
    assert rows.where("NOT contains(body, summary)").isEmpty()
    table = inputs.table
    monkeypatch.setattr(inputs, "table", lambda *args: table(*args).withColumn(
        "marked_sentence", F.when(F.col("report_id") % 5 != 0, F.col("marked_sentence"))))
    assert normalized(learned.incident_summaries(spark, base).collect()) == normalized(found.collect())


def test_sentences_end_where_they_should(spark):
    # Made-up reports.
    rows = spark.createDataFrame([(1, " Version 2.5 ran.  Why?! No idea\nLast one. "), (2, " \n"), (3, None)],
                                 "report_id long, body string")
    found = [r["sentence"] for r in incidents.report_sentences(rows).orderBy("place").collect()]
    assert found == ["Version 2.5 ran.", "Why?!", "No idea", "Last one."]
    assert {tuple(r) for r in incidents.summaries(rows, None).collect()} == \
        {(1, "Version 2.5 ran."), (2, None), (3, None)}


def test_published_models_can_be_loaded(spark, sf_tiny, scratch_dir):
    quality = publish.publish_models(spark, sf_tiny, scratch_dir, "monday")
    assert set(quality) == {"merchant_categories", "fraud_scores", "incident_summaries"}
    assert operators.PipelineModel.load(f"{scratch_dir}/models/incident_summaries/run=monday")
    assert spark.read.json(f"{scratch_dir}/models/quality").first()["run_id"] == "monday"


def test_key_sentence_may_come_last(spark):
    text = ("We had no coffee. The fan was loud. The feed failed at night. The disk was full. "
            "The feed failed at night because the disk was full.")
    assert KeywordModel().run("summarize", text) == "The feed failed at night because the disk was full."
    assert KeywordModel().run("summarize", " \n") == ""

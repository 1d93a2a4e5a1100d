"""Jobs that learn from hand-made labels and apply what they learned to all rows.

Some rows are held out from learning, so that a model's quality can be measured
on labels that it never saw.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import incidents, learned
from ..session import materialized
from . import inputs


def merchant_category_model(spark: SparkSession, base_dir: str,
                            model_path: str | None = None) -> DataFrame:
    """A category for every merchant name, learned from the labelled names.

    Every fifth label is held out. The model is saved to ``model_path``, if given.
    """
    labels = inputs.table(spark, base_dir, "merchant_labels")
    held_out = F.col("label_id") % 5 == 0
    model = learned.fit_categories(labels.where(~held_out))
    if model_path and model:
        model.save(model_path)
    return learned.predict_categories(labels, model).select(
        "label_id", "merchant_name", "predicted_category", held_out.alias("held_out"))


def category_accuracy(spark: SparkSession, base_dir: str, predicted: DataFrame) -> float | None:
    """The share of held-out labelled names whose category ``predicted`` gives."""
    labels = inputs.table(spark, base_dir, "merchant_labels").select(
        "label_id", learned.category_of_label().alias("label"))
    found = F.array_position(F.array(*map(F.lit, learned.CATEGORIES)), F.col("predicted_category"))
    held = predicted.where("held_out").join(labels, "label_id").where(F.col("label").isNotNull())
    right = F.coalesce(found - 1 == F.col("label"), F.lit(False))
    return held.agg(F.avg(right.cast("double"))).first()[0]


def _held_out() -> Column:
    return F.right("transaction_id", F.lit(1)).isin("0", "5")


def fraud_detector(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """A fraud score for every transaction, learned from reviewers' verdicts.

    Transactions whose id ends in 0 or 5 are held out. The model is saved to
    ``model_path``, if given.
    """
    features = materialized(learned.with_fraud_features(inputs.silver(spark, base_dir)),
                            "fraud-features")
    verdicts = learned.latest_verdicts(inputs.table(spark, base_dir, "fraud_reviews"))
    model = learned.fit_fraud(features.where(~_held_out()).join(verdicts, "transaction_id"))
    if model_path and model:
        model.save(model_path)
    return learned.fraud_scores(features, model).withColumn("held_out", _held_out())


def fraud_ranking_quality(spark: SparkSession, base_dir: str, scored: DataFrame) -> float | None:
    """How often a held-out fraudulent transaction scores above a legitimate one, ties half."""
    verdicts = learned.latest_verdicts(inputs.table(spark, base_dir, "fraud_reviews"))
    by_score = (scored.where("held_out").join(verdicts, "transaction_id").groupBy("fraud_score")
                .agg(F.sum("is_fraud").alias("fraud"), F.sum(1 - F.col("is_fraud")).alias("fair"))
                .orderBy("fraud_score").toLocalIterator())
    below = wins = frauds = 0.0
    for row in by_score:
        wins += row["fraud"] * (below + row["fair"] / 2)
        below += row["fair"]
        frauds += row["fraud"]
    return wins / (frauds * below) if frauds and below else None


def incident_summaries(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """The most telling sentence of every incident report, learned from readers' marks.

    Every fifth report is held out. The model is saved to ``model_path``, if given.
    """
    reports = inputs.table(spark, base_dir, "incident_reports")
    held_out = F.col("report_id") % 5 == 0
    model = incidents.fit_summaries(reports.where(~held_out))
    if model_path and model:
        model.save(model_path)
    return incidents.summaries(reports, model).withColumn("held_out", held_out)


def summary_agreement(spark: SparkSession, base_dir: str, summarized: DataFrame) -> float | None:
    """How often the summary of a held-out report is the sentence that a reader marked."""
    marks = inputs.table(spark, base_dir, "incident_reports").where("marked_sentence IS NOT NULL")
    right = F.col("summary").eqNullSafe(incidents.trimmed("marked_sentence"))
    return (summarized.where("held_out").join(marks, "report_id")
            .agg(F.avg(right.cast("double"))).first()[0])

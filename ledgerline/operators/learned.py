"""Models learned from hand-made labels: merchant categories and fraud scores."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, SQLTransformer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import is_blank_id

CATEGORIES = ("E-Commerce", "Entertainment", "Food Delivery", "Grocery", "Travel")

# Every run of 3 to 6 characters of a name, whose ends are marked by spaces.
NAME_PARTS = """
SELECT *, flatten(transform(sequence(3, 6), n -> transform(
  sequence(1, greatest(length(_name) - n + 1, 1)), i -> substring(_name, i, n)))) AS _parts
FROM (SELECT *, concat(' ', regexp_replace(lower(merchant_name), '^\\\\s+|\\\\s+$', ''), ' ') AS _name
      FROM __THIS__)"""


def category_of_label() -> Column:
    """The place in ``CATEGORIES`` of a hand-written category; null if it is none of them."""
    written = F.lower(F.regexp_replace("category", r"^\s+|\s+$", ""))
    place = F.array_position(F.array(*[F.lit(c.lower()) for c in CATEGORIES]), written)
    return F.when(place > 0, (place - 1).cast("double"))


def fit_categories(labelled: DataFrame) -> PipelineModel | None:
    """A model of merchant categories from ``merchant_name`` and ``category``; None without labels.

    Learning only counts parts of names per category, so it takes one pass.
    """
    rows = labelled.withColumn("_label", category_of_label()).where(
        F.col("_label").isNotNull() & F.col("merchant_name").isNotNull())
    if rows.isEmpty():
        return None
    return Pipeline(stages=[
        SQLTransformer(statement=NAME_PARTS),
        HashingTF(inputCol="_parts", outputCol="_features", numFeatures=1 << 16),
        NaiveBayes(featuresCol="_features", labelCol="_label", predictionCol="_predicted",
                   smoothing=0.3),
    ]).fit(rows.select("merchant_name", "_label"))


def predict_categories(names: DataFrame, model: PipelineModel | None) -> DataFrame:
    """``names`` with ``predicted_category``, null for a null or blank ``merchant_name``.

    Without a model, every name gets the first of the categories.
    """
    written = F.element_at(F.array(*[F.lit(c) for c in CATEGORIES]),
                           F.col("_predicted").cast("int") + 1)
    named = F.coalesce(F.col("merchant_name"), F.lit("")).rlike(r"\S")
    if model is None:
        return names.withColumn("predicted_category", F.when(named, F.lit(CATEGORIES[0])))
    scored = model.transform(names.withColumn("_given", F.col("merchant_name"))
                             .withColumn("merchant_name", F.coalesce("merchant_name", F.lit(""))))
    return (scored.withColumn("predicted_category", F.when(named, written))
            .withColumn("merchant_name", F.col("_given")).select(*names.columns,
                                                                 "predicted_category"))


def latest_verdicts(reviews: DataFrame) -> DataFrame:
    """``transaction_id, is_fraud``: 1 or 0 by the latest review, if that decided."""
    latest = F.max_by("verdict", F.struct("reviewed_at", "review_id")).alias("verdict")
    return (reviews.groupBy("transaction_id").agg(latest)
            .where(F.col("verdict").isin("FRAUD", "LEGITIMATE"))
            .select("transaction_id", (F.col("verdict") == "FRAUD").cast("double").alias("is_fraud")))


FRAUD_FEATURES = ("size", "large", "against_merchant", "against_customer", "customer_txns",
                  "same_day", "failed", "refunded", "by_credit_card", "by_upi", "unmatched")


def with_fraud_features(silver: DataFrame) -> DataFrame:
    """Silver's ids with what a transaction shows by itself and beside others like it."""
    size = F.log1p(F.col("amount").cast("double"))
    rows = silver.select(
        "transaction_id", "merchant_id", "customer_id", "transaction_date", size.alias("size"),
        *[F.coalesce(test, F.lit(False)).cast("double").alias(name) for name, test in {
            "failed": F.col("status") == "FAILED",
            "refunded": F.col("status") == "REFUNDED",
            "by_credit_card": F.upper("payment_method") == "CREDIT_CARD",
            "by_upi": F.upper("payment_method") == "UPI",
            "unmatched": F.col("quality_flag") == "UNMATCHED"}.items()])
    merchant = rows.groupBy("merchant_id").agg(F.avg("size").alias("_merchant_size"))
    customer = rows.groupBy("customer_id").agg(F.avg("size").alias("_customer_size"),
                                               F.count(F.lit(1)).alias("_customer_txns"))
    day = rows.groupBy("customer_id", "transaction_date").agg(F.count(F.lit(1)).alias("_same_day"))
    beside = (rows.join(merchant, "merchant_id", "left")
              .join(customer.where(~is_blank_id("customer_id")), "customer_id", "left")
              .join(day.where(~is_blank_id("customer_id")), ["customer_id", "transaction_date"],
                    "left"))
    own = F.col("size")
    return beside.select(
        "transaction_id", "size", (own * own).alias("large"), "failed", "refunded",
        "by_credit_card", "by_upi", "unmatched",
        (own - F.coalesce("_merchant_size", own)).alias("against_merchant"),
        (own - F.coalesce("_customer_size", own)).alias("against_customer"),
        F.log1p(F.coalesce("_customer_txns", F.lit(0))).alias("customer_txns"),
        F.log1p(F.coalesce("_same_day", F.lit(0))).alias("same_day"))


def fit_fraud(labelled: DataFrame) -> PipelineModel | None:
    """A model of ``is_fraud`` from the fraud features; None unless both verdicts occur.

    Only reviewed transactions are labelled, so this is far less than all of Silver.
    """
    counts = {row["is_fraud"]: row["count"] for row in labelled.groupBy("is_fraud").count().collect()}
    if len(counts) < 2:
        return None
    weight = F.when(F.col("is_fraud") == 1, 1 / counts[1.0]).otherwise(1 / counts[0.0])
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(FRAUD_FEATURES), outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True),
        LogisticRegression(featuresCol="_features", labelCol="is_fraud", weightCol="_weight",
                           probabilityCol="_probability", regParam=0.05, maxIter=30),
    ]).fit(labelled.withColumn("_weight", weight * sum(counts.values()) / 2))


def fraud_scores(features: DataFrame, model: PipelineModel | None) -> DataFrame:
    """``transaction_id, fraud_score`` from 0 to 1; 0.5 for all without a model."""
    if model is None:
        return features.select("transaction_id", F.lit(0.5).alias("fraud_score"))
    return model.transform(features).select(
        "transaction_id", vector_to_array("_probability")[1].alias("fraud_score"))

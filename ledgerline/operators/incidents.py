"""Summaries of incident reports, learned from the sentences that readers marked."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The words of a sentence, in lower case and without figures, and all pairs of neighbours,
# between marks for its start and end.
SENTENCE_PARTS = r"""
SELECT *, concat(_words, transform(sequence(1, size(_words) - 1),
                                   i -> concat(_words[i - 1], ' ', _words[i]))) AS _parts
FROM (SELECT *, concat(array('^'), regexp_extract_all(lower(sentence), '\\p{L}+', 0), array('$')) AS _words
      FROM __THIS__)"""


def trimmed(text: str | Column) -> Column:
    """Text without the white space around it."""
    return F.regexp_replace(text, r"^\s+|\s+\z", "")


def report_sentences(reports: DataFrame) -> DataFrame:
    """``report_id, place, sentence`` for every sentence of ``body``.

    A sentence ends at a full stop, exclamation or question mark before white space or
    the end, or at a line break.
    """
    parts = F.split("body", r"(?<=[.!?])\s+|[\r\n]+")
    return (reports.select("report_id", F.posexplode(parts).alias("place", "part"))
            .select("report_id", "place", trimmed("part").alias("sentence")).where("sentence != ''"))


def fit_summaries(reports: DataFrame) -> PipelineModel | None:
    """A model of what marked sentences read like; None if no report has a marked sentence."""
    marked = reports.where("marked_sentence IS NOT NULL")
    sentences = report_sentences(marked).join(
        marked.select("report_id", trimmed("marked_sentence").alias("_mark")), "report_id")
    rows = sentences.withColumn("_label", (F.col("sentence") == F.col("_mark")).cast("double"))
    if rows.where("_label = 1").isEmpty():
        return None
    return Pipeline(stages=[
        SQLTransformer(statement=SENTENCE_PARTS),
        HashingTF(inputCol="_parts", outputCol="_features", numFeatures=1 << 16, binary=True),
        LogisticRegression(featuresCol="_features", labelCol="_label", probabilityCol="_odds",
                           regParam=0.003, maxIter=60),
    ]).fit(rows.select("sentence", "_label"))


def summaries(reports: DataFrame, model: PipelineModel | None) -> DataFrame:
    """``report_id`` and ``summary``, the sentence most like a marked one, for every report.

    Of equally likely sentences the first counts, so without a model it is the first of
    the report. Null and blank reports have no summary.
    """
    sentences = report_sentences(reports)
    if model is None:
        scored = sentences.withColumn("_score", F.lit(0.0))
    else:
        scored = model.transform(sentences).withColumn("_score", vector_to_array("_odds")[1])
    best = scored.groupBy("report_id").agg(
        F.max_by("sentence", F.struct("_score", -F.col("place"))).alias("summary"))
    return reports.select("report_id").join(best, "report_id", "left")

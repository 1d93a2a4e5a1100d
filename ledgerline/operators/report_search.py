"""Finding the incident reports that read most like an error."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialized

# How fast repeats of a word stop counting, and how much the length of a report matters.
REPEATS, LENGTH = 1.2, 0.75
# Reports, and errors with different words, that are compared in one group.
BLOCK_ROWS = 4096


def words(text: str) -> Column:
    """All runs of letters and digits in a text, in lower case."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)), F.lower)


def word_weights(reports: DataFrame) -> DataFrame:
    """``word, report_id, weight``: how much a word speaks for a report that holds it.

    Rare words weigh more, and so do words that a short report repeats.
    """
    texts = (reports.select("report_id", words("body").alias("words")).where(F.size("words") > 0)
             .withColumn("length", F.size("words")))
    size = texts.agg(F.count("*").alias("reports"), F.avg("length").alias("mean_length"))
    counts = (texts.select("report_id", "length", F.explode("words").alias("word"))
              .groupBy("report_id", "length", "word").agg(F.count("*").alias("times")))
    spread = counts.groupBy("word").agg(F.count("*").alias("holders"))
    rarity = F.log(1 + (F.col("reports") - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    damping = REPEATS * (1 - LENGTH) + REPEATS * LENGTH * F.col("length") / F.col("mean_length")
    weight = rarity * (REPEATS + 1) * F.col("times") / (F.col("times") + damping)
    return (counts.join(spread, "word").join(F.broadcast(size))  # one row
            .select("word", "report_id", weight.alias("weight")))


def _best_of_block(n: int):
    """The function that finds the ``n`` reports of a block that are most like each error."""
    def best(asked: pa.Table, weights: pa.Table) -> pa.Table:
        found = []
        if len(asked) and len(weights):
            ids, report = np.unique(weights["report_id"].to_numpy(), return_inverse=True)
            coded = weights["word"].combine_chunks().dictionary_encode()
            code = coded.indices.to_numpy()
            by_word = np.argsort(code, kind="stable")
            report, weight = report[by_word], weights["weight"].to_numpy()[by_word]
            start = np.searchsorted(code[by_word], np.arange(len(coded.dictionary) + 1))
            for error, its_words in zip(asked["error"].to_pylist(), asked["words"].combine_chunks()):
                held = pc.index_in(its_words.values, coded.dictionary).drop_null().to_pylist()
                if not held:
                    continue
                places = [slice(start[word], start[word + 1]) for word in held]
                total = np.bincount(np.concatenate([report[place] for place in places]),
                                    np.concatenate([weight[place] for place in places]), len(ids))
                score = np.where(total > 0, np.round(total, 6), -1)
                for _ in range(min(n, len(ids))):
                    first = score.argmax()  # of equal scores, the lowest id
                    if score[first] < 0:
                        break
                    found.append((error, ids[first], score[first]))
                    score[first] = -1
        columns = zip(*found) if found else ([], [], [])
        return pa.table([pa.array(column, kind) for column, kind in
                         zip(columns, (pa.int64(), pa.int64(), pa.float64()))],
                        ["error", "report_id", "score"])
    return best


def similar_reports(errors: DataFrame, reports: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` reports most like each error: ``error_id, rank, report_id, score``.

    Errors with the same set of words are searched once, so a failure that
    recurs every night costs no more than one. Every block of errors meets every
    block of reports, and only the best reports of each block leave it.
    """
    asked = errors.select("error_id", F.array_sort(F.array_distinct(words("error_text"))).alias("words"))
    searched = materialized(asked.select("words").distinct()
                            .withColumn("error", F.monotonically_increasing_id()), "searched-errors")
    error_blocks, report_blocks = (-(-rows.count() // BLOCK_ROWS) or 1 for rows in (searched, reports))
    weights = (word_weights(reports)
               .join(searched.select(F.explode("words").alias("word")).distinct(), "word", "left_semi")
               .withColumn("report_block", F.pmod(F.xxhash64("report_id"), F.lit(report_blocks)))
               .withColumn("error_block", F.explode(F.sequence(F.lit(0), F.lit(error_blocks - 1)))))
    questions = (searched
                 .withColumn("error_block", F.pmod(F.xxhash64("error"), F.lit(error_blocks)).cast("int"))
                 .withColumn("report_block", F.explode(F.sequence(F.lit(0).cast("long"),
                                                                  F.lit(report_blocks - 1).cast("long")))))
    blocks = ["error_block", "report_block"]
    scores = questions.groupBy(*blocks).cogroup(weights.groupBy(*blocks)).applyInArrow(
        _best_of_block(n), "error long, report_id long, score double")
    best = Window.partitionBy("error").orderBy(F.desc("score"), "report_id")
    top = scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
    return (asked.join(searched, "words").join(top, "error")
            .select("error_id", "rank", "report_id", "score"))

"""Document quality from a conditional random field over lines.

Every line is labelled good or bad by a linear-chain model, from what the line
and its two neighbours look like and from the labels beside it. A document's
score is the share of its text that lies in good lines.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .words import split_words

# What each byte of a text counts as: one class per string, all other bytes none.
BYTE_CLASSES = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789",
                " \t\r", ".,;:'\"?-()", "!", "|/\\<>[]{}=_~^", "#$%&*@+"]
BATCH = 250  # texts whose features are worked out together
LONGEST_TRAINED = 64  # lines of a training sequence; longer documents give several


def split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All lines of all texts, and where each text's lines start; a null text has one empty line."""
    lists = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten(), offsets - offsets[0]


def line_features(lines: pa.Array, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A row of features per line, its neighbours' included, and each line's length in bytes."""
    offsets = np.frombuffer(lines.buffers()[1], np.int32)[lines.offset:lines.offset + len(lines) + 1]
    data = np.frombuffer(lines.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = (offsets - offsets[0]).astype(np.int64)
    length = np.diff(offsets).astype(np.float64)
    columns = [np.log1p(length), length == 0]
    for members in BYTE_CLASSES:
        wanted = np.zeros(256, np.int8)
        wanted[list(members.encode())] = 1
        counts = np.concatenate(([0], np.cumsum(wanted[data], dtype=np.int64)))
        columns.append((counts[offsets[1:]] - counts[offsets[:-1]]) / np.maximum(length, 1))
    words, firsts = split_words(lines)
    codes = words.dictionary_encode().indices.to_numpy()
    again = np.zeros(len(codes) + 1, np.int64)  # words equal to the one before them
    again[2:] = np.cumsum(codes[1:] == codes[:-1])
    count = np.diff(firsts)
    repeated = again[firsts[1:]] - again[np.minimum(firsts[:-1] + 1, firsts[1:])]
    columns += [length / np.maximum(count, 1) / 10, repeated / np.maximum(count, 1)]
    own = np.stack(columns, axis=1)
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[starts[:-1]] = 0
    after[starts[1:] - 1] = 0
    return np.concatenate((own, before, after), axis=1), length


def steps_by_length(starts: np.ndarray) -> list[np.ndarray]:
    """For each place in a sequence, the rows that have it; longest sequence first."""
    lengths = np.diff(starts)
    order = np.argsort(-lengths, kind="stable")
    first, lengths = starts[:-1][order], lengths[order]
    active = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)), "left")
    return [first[:count] + step for step, count in enumerate(active)]


def marginals(good: np.ndarray, change: np.ndarray,
              steps: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over all sequences at once.

    ``good`` is each line's own probability of being good and ``change[i, j]``
    the factor for a line of label i before one of label j. Returns each line's
    probability of being good given its whole document, and the expected number
    of neighbouring lines with each pair of labels.
    """
    own = np.stack((1 - good, good), axis=1)
    forward, backward = own.copy(), np.ones_like(own)
    for earlier, rows in zip(steps, steps[1:]):
        value = (forward[earlier[:len(rows)]] @ change) * own[rows]
        forward[rows] = value / value.sum(1, keepdims=True)
    pairs = np.zeros((2, 2))
    for earlier, rows in zip(steps[-2::-1], steps[:0:-1]):
        ahead = own[rows] * backward[rows]
        earlier = earlier[:len(rows)]
        value = ahead @ change.T
        backward[earlier] = value / value.sum(1, keepdims=True)
        joint = forward[earlier][:, :, None] * change * ahead[:, None, :]
        pairs += (joint / joint.sum((1, 2), keepdims=True)).sum(0)
    both = forward * backward
    return both[:, 1] / both.sum(1), pairs


@dataclass
class LineModel:
    """Weights of the line features and of pairs of neighbouring labels."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    change: np.ndarray

    def own_probability(self, features: np.ndarray) -> np.ndarray:
        scores = (features - self.mean) / self.scale @ self.weights[:-1] + self.weights[-1]
        return 1 / (1 + np.exp(-np.clip(scores, -30, 30)))

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Each text's share of good text, weighted by the lines' lengths."""
        lines, starts = split_lines(texts)
        features, length = line_features(lines, starts)
        good, _ = marginals(self.own_probability(features), np.exp(self.change),
                            steps_by_length(starts))
        weight = length + 1
        total = np.add.reduceat(weight, starts[:-1])
        return np.add.reduceat(good * weight, starts[:-1]) / total


def fit_line_model(texts: list[str | None], labels: list[int], steps: int = 200) -> LineModel:
    """Fit by maximum likelihood, each line taking its document's label."""
    features, lengths = [], []
    for at in range(0, len(texts), BATCH):
        lines, starts = split_lines(pa.array(texts[at:at + BATCH], pa.string()))
        features.append(line_features(lines, starts)[0])
        lengths.append(np.diff(starts))
    features = np.concatenate(features)
    starts = np.concatenate(([0], np.cumsum(np.concatenate(lengths))))
    truth = np.repeat(np.array(labels, float), np.diff(starts))
    cuts = np.concatenate([np.arange(a, b, LONGEST_TRAINED)
                           for a, b in zip(starts[:-1], starts[1:])] + [starts[-1:]])
    order = steps_by_length(cuts)
    inner = np.setdiff1d(np.arange(1, len(truth)), cuts)
    seen = np.zeros((2, 2))
    np.add.at(seen, (truth[inner - 1].astype(int), truth[inner].astype(int)), 1)
    mean, scale = features.mean(0), features.std(0) + 1e-6
    inputs = np.column_stack(((features - mean) / scale, np.ones(len(features))))
    model = LineModel(mean, scale, np.zeros(inputs.shape[1]), np.zeros((2, 2)))
    values = [model.weights, model.change]
    moments, squares = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, steps + 1):  # Adam on the log likelihood
        good, pairs = marginals(model.own_probability(features), np.exp(model.change), order)
        slopes = (inputs.T @ (truth - good) / len(truth) - 1e-4 * model.weights,
                  (seen - pairs) / len(truth) - 1e-3 * model.change)
        for k, slope in enumerate(slopes):
            moments[k] = 0.9 * moments[k] + 0.1 * slope
            squares[k] = 0.99 * squares[k] + 0.01 * slope ** 2
            values[k] += 0.05 * (moments[k] / (1 - 0.9 ** step)) / (
                np.sqrt(squares[k] / (1 - 0.99 ** step)) + 1e-9)
    return model


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: a fifth of them, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def quality_score(docs: DataFrame, labels: DataFrame, sample_rows: int = 2048) -> Column:
    """A column for the quality of ``text``, learned from labelled rows of ``docs``.

    The training sample has at most ``sample_rows`` documents: of those with a
    ``quality`` of 0 or 1 in ``labels`` that are not held out, the ones with
    the lowest hash of their id. If they don't show both labels, all texts
    score 0.5. Only the text decides a score, between 0 and 1; null
    and empty texts are scored as one empty line.
    """
    sample = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
              .groupBy("doc_id").agg(F.min("quality").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    chosen = docs.sparkSession.createDataFrame(sample.collect(), "labelled_id long, label int")
    rows = (docs.select("doc_id", "text")
            .join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id"))
            .orderBy("doc_id", "text").limit(sample_rows).select("text", "label").collect())
    labelled = [row["label"] for row in rows]
    if len(set(labelled)) < 2:
        return F.lit(0.5)
    model = fit_line_model([row["text"] for row in rows], labelled)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([model.scores(texts[at:at + BATCH])
                                        for at in range(0, len(texts), BATCH)] or [np.empty(0)]))

    return score("text")


def scored_documents(docs: DataFrame, labels: DataFrame, least_score: float = 0.3,
                     sample_rows: int = 2048) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``.

    ``predicted`` is 1 from ``least_score`` on. Repeated rows are scored alike,
    a null id counts as not held out, other columns are ignored, and an empty
    table gives an empty result.
    """
    scored = docs.select("doc_id", held_out().alias("held_out"),
                         quality_score(docs, labels, sample_rows).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= least_score).cast("int"))


def good_documents(docs: DataFrame, labels: DataFrame, least_score: float = 0.3,
                   sample_rows: int = 2048) -> DataFrame:
    """The rows of ``docs``, all columns kept, whose quality reaches ``least_score``."""
    return docs.where(quality_score(docs, labels, sample_rows) >= least_score)

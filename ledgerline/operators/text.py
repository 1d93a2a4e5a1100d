"""Batch model inference over a text column.

The model runs inside executors with ``mapInPandas`` over the *distinct*
non-null inputs, so each text is sent to the model once however often it
repeats; results are joined back to every row. A failure of one input is
caught and kept in the ``error`` column of the rows holding it, so one bad
input never fails the job. The caller supplies the model; it must be
picklable, since Spark ships it to the executors.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TASKS = ("complete", "sentiment", "summarize", "translate", "extract", "classify")


class TextModel(Protocol):
    def run(self, task: str, text: str) -> str:
        """The model's answer for one input; raise to report a failure."""


def key_sentence(text: str) -> str:
    """The sentence of a text that shares the most words with its others, for its length.

    Sentences are linked by the words they have in common, and the one with the most
    links counts, wherever it stands; the first of several, and "" for a blank text.
    """
    sentences = [s.strip() for s in re.split(r"(?<=[.!?])\s+|[\r\n]+", text) if s.strip()]
    words = [set(re.findall(r"\w+", s.lower())) for s in sentences]
    found_in = Counter(word for one in words for word in one)
    links = [sum(found_in[word] - 1 for word in one) / math.sqrt(len(one) or 1) for one in words]
    return sentences[links.index(max(links))] if sentences else ""


class KeywordModel:
    """A small offline model: keyword classification, lexicon sentiment,
    the key sentence as summary and pattern extraction. Completion and translation
    need a generative model and raise, so their rows carry an error.
    """

    def __init__(self, labels: dict[str, Sequence[str]] | None = None,
                 positive: Sequence[str] = (), negative: Sequence[str] = (),
                 pattern: str | None = None) -> None:
        self.labels = {k: [w.lower() for w in v] for k, v in (labels or {}).items()}
        self.positive = {w.lower() for w in positive}
        self.negative = {w.lower() for w in negative}
        self.pattern = pattern

    def run(self, task: str, text: str) -> str:
        words = re.findall(r"\w+", text.lower())
        if task == "classify":
            for label, keys in self.labels.items():
                if any(k in words for k in keys):
                    return label
            return "unknown"
        if task == "sentiment":
            pos = sum(w in self.positive for w in words)
            neg = sum(w in self.negative for w in words)
            return str(0.0 if pos + neg == 0 else (pos - neg) / (pos + neg))
        if task == "summarize":
            return key_sentence(text)
        if task == "extract":
            if not self.pattern:
                raise ValueError("no extraction pattern configured")
            found = re.search(self.pattern, text)
            return found.group(0) if found else ""
        raise NotImplementedError(f"task {task!r} needs a generative model")


def enrich_text(df: DataFrame, column: str, task: str, model: TextModel,
                output: str = "result", error: str = "error") -> DataFrame:
    """Add the model's ``task`` answer for ``column`` and an error column."""
    if task not in TASKS:
        raise ValueError(f"unknown task {task!r}")

    def infer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            results, errors = [], []
            for text in batch["_text"]:
                try:
                    results.append(model.run(task, text))
                    errors.append(None)
                except Exception as exc:
                    results.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pd.DataFrame({"_text": batch["_text"], output: results, error: errors})

    inputs = df.select(F.col(column).alias("_text")).where(F.col("_text").isNotNull()).distinct()
    answers = inputs.mapInPandas(infer, f"_text string, {output} string, {error} string")
    return (df.join(answers, df[column] == answers["_text"], "left").drop("_text"))

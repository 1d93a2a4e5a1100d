"""Finding passages that repeat in the corpus, by hashes of all their windows.

Every window of so many words is kept as a hash. Neighbouring windows that share
their lowest seed travel as one row, and as equal windows have equal seeds, all
copies of a window meet. The rows are sorted by seed over the whole cluster.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ..session import materialized
from .words import ngram_hashes, split_words, text_slices, word_hashes

SEED_WORDS = 20  # words of a seed; a window's seed is the one with the lowest hash
MOST_WINDOWS = 64  # windows in a row, so that texts of one repeated word make no long rows
NO_ID = np.iinfo(np.int64).max  # stands for a null doc_id, which comes last


def sliding(values: np.ndarray, window: int, better: np.ufunc) -> np.ndarray:
    """``better`` (minimum or maximum) of every ``window`` values in a row."""
    width = 1
    while width < window:
        step = min(width, window - width)
        values = better(values[:-step], values[step:])
        width += step
    return values


def window_minima(values: np.ndarray, window: int) -> np.ndarray:
    """Positions whose value is the lowest of some ``window`` values in a row.

    Of equal values side by side, the first counts and every ``window``-th after it.
    """
    if not len(values):
        return np.empty(0, np.int64)
    top = np.full(window - 1, np.iinfo(values.dtype).max, values.dtype)
    lows = sliding(np.concatenate((top, values, top)), window, np.minimum)
    chosen = sliding(lows, window, np.maximum) == values
    place = np.arange(len(values))
    changed = np.concatenate(([True], values[1:] != values[:-1]))
    chosen &= (place - np.maximum.accumulate(np.where(changed, place, 0))) % window == 0
    return np.flatnonzero(chosen)


def seeded_windows(docs: DataFrame, min_words: int) -> DataFrame:
    """``seed, doc_id, place, windows``: hashes of all windows of ``min_words`` words.

    ``windows`` has 8 bytes for each window from word ``place`` on.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words, starts = split_words(batch["text"])
            hashes = word_hashes(words)
            windows = ngram_hashes(hashes, min_words)
            if not len(windows):
                continue
            seeds = sliding(ngram_hashes(hashes, SEED_WORDS), min_words - SEED_WORDS + 1, np.minimum)
            text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))[:len(windows)]
            place = np.arange(len(windows))
            whole = place + min_words <= starts[text + 1]
            windows, seeds, text, place = windows[whole], seeds[whole], text[whole], place[whole]
            if not len(windows):
                continue
            changed = np.concatenate(([True], (seeds[1:] != seeds[:-1]) | (text[1:] != text[:-1])))
            at = np.arange(len(windows))
            changed |= (at - np.maximum.accumulate(np.where(changed, at, 0))) % MOST_WINDOWS == 0
            first = np.flatnonzero(changed)
            ends = pa.py_buffer((np.append(first, len(windows)) * 8).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [pa.array(seeds[first].view(np.int64)), batch["doc_id"].take(pa.array(text[first])),
                 pa.array(place[first] - starts[text[first]]),
                 pa.Array.from_buffers(pa.binary(), len(first), [None, ends, pa.py_buffer(windows)])],
                ["seed", "doc_id", "place", "windows"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        rows, "seed long, doc_id long, place long, windows binary")


def joined_spans(ids: np.ndarray, start: np.ndarray, end: np.ndarray, later: np.ndarray) -> list:
    """The same words in fewer spans: those that overlap or touch become one."""
    order = np.lexsort((end, start, ids, later))
    ids, start, end, later = ids[order], start[order], end[order], later[order]
    apart = (ids[1:] != ids[:-1]) | (later[1:] != later[:-1]) | (start[1:] > end[:-1])
    first = np.flatnonzero(np.concatenate(([True], apart)))
    return [ids[first], start[first], np.maximum.reduceat(end, first), later[first]]


def copied_windows(min_words: int):
    """A function over rows sorted by seed: spans of windows that occur more than once.

    The first and the last seed of a partition may go on in others. Of their
    windows, the earliest copy here is returned with its hash in ``window``, and
    with ``later`` null if there is no other copy here.
    """
    def result(ids, start, end, later, window=None) -> pa.RecordBatch:
        hashes = pa.nulls(len(ids), pa.int64()) if window is None else pa.array(window.view(np.int64))
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, mask=ids == NO_ID), pa.array(start), pa.array(end), later, hashes],
            ["doc_id", "start", "end", "later", "window"])

    def matches(batches: list[pa.RecordBatch], shared: list[int]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches)
        windows = np.frombuffer(b"".join(rows["windows"].to_pylist()), np.uint64)
        sizes = pc.binary_length(rows["windows"]).to_numpy() // 8
        row = np.repeat(np.arange(len(sizes)), sizes)
        order = np.argsort(windows)
        equal = windows[order[1:]] == windows[order[:-1]]
        kept = np.concatenate(([False], equal)) | np.concatenate((equal, [False]))
        kept |= np.isin(rows["seed"].to_numpy(), shared)[row[order]]
        order = order[kept]
        if not len(order):
            return
        windows, row, inside = windows[order], row[order], order - (np.cumsum(sizes) - sizes)[row[order]]
        ids = rows["doc_id"].fill_null(NO_ID).to_numpy()[row]
        start = rows["place"].to_numpy()[row] + inside
        open_seed = np.isin(rows["seed"].to_numpy(), shared)[row]
        order = np.lexsort((start, ids, windows))
        windows, ids, start, open_seed = windows[order], ids[order], start[order], open_seed[order]
        head = np.concatenate(([True], windows[1:] != windows[:-1]))
        firsts = np.flatnonzero(head)
        origin = firsts[np.cumsum(head) - 1]
        copies = np.diff(np.append(firsts, len(head)))[np.cumsum(head) - 1]
        later = (ids != ids[origin]) | (start != start[origin])
        # A copy that overlaps the earliest one of its own text begins where that one ends.
        own = later & (ids == ids[origin]) & (ids != NO_ID)
        begin = np.where(own, np.maximum(start, start[origin] + min_words), start)
        known = later | (~open_seed & (copies > 1))
        if known.any():
            *spans, flags = joined_spans(ids[known], begin[known], start[known] + min_words, later[known])
            yield result(*spans, pa.array(flags))
        asked = head & open_seed
        if asked.any():
            yield result(ids[asked], start[asked], start[asked] + min_words,
                         pa.array(np.zeros(asked.sum(), bool), mask=copies[asked] == 1), windows[asked])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        shared: list[int] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            seeds = batch["seed"].to_numpy()
            shared = shared or [seeds[0]]
            last = int(np.searchsorted(seeds, seeds[-1]))
            if last:
                yield from matches([*held, batch.slice(0, last)], shared)
                held = []
            held.append(batch.slice(last))
        if held:
            yield from matches(held, [*shared, held[-1]["seed"][0].as_py()])

    return compared


def repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Passages of ``min_words`` words (20 at least) or more that occur more than once.

    Returns ``doc_id, start, end, later``: the passage is words ``start`` up to
    but not including ``end`` of the text, counted from 0. ``later`` says that
    an equal passage stands earlier (in a smaller doc_id, null last, or further
    up in the same text), so cutting all later ones leaves one copy of
    everything. Overlapping passages of a text are merged if they agree in
    ``later``. Words must be equal, white space may differ. Exact copies of a
    text count as one passage each; rows that share a doc_id are reported
    together, and what stands at the same place in them is not later; null,
    empty and short texts have no passages; other columns are ignored. Sorting
    is by range over seed and place, so a passage in a third of all documents is
    spread over many tasks; of what is shared by several tasks, each sends the
    earliest copy of a window to be compared with those of the others.
    """
    spark = docs.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = materialized(
        seeded_windows(docs, min_words).repartitionByRange(tasks, "seed", "doc_id", "place")
        .sortWithinPartitions("seed").mapInArrow(
            copied_windows(min_words),
            "doc_id long, start long, end long, later boolean, window long"), "copied-windows")
    copies = W.partitionBy("window")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "start")
    later = place > F.col("origin")
    own = later & (F.col("doc_id") == F.col("origin.doc_id"))
    shared = (found.where("window IS NOT NULL")
              .withColumns({"origin": F.min(place).over(copies), "copies": F.count("*").over(copies)})
              .where("copies > 1 OR later IS NOT NULL")
              .select("doc_id", F.when(own, F.greatest("start", F.col("origin.start") + min_words))
                      .otherwise(F.col("start")).alias("start"), "end",
                      F.coalesce(later, F.lit(False)).alias("later")))
    spans = found.where("window IS NULL").drop("window").unionByName(shared)
    by_text = W.partitionBy("doc_id", "later").orderBy("start", "end")
    reached = F.max("end").over(by_text.rowsBetween(W.unboundedPreceding, -1))
    fresh = F.when(F.col("start") <= reached, 0).otherwise(1)
    return (spans.distinct().withColumn("fresh", fresh)
            .withColumn("passage", F.sum("fresh").over(by_text.rowsBetween(W.unboundedPreceding, 0)))
            .groupBy("doc_id", "later", "passage")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"))
            .select("doc_id", "start", "end", "later"))

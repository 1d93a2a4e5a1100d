"""Packing documents into training sequences by patterns of lengths.

Only the histogram of lengths decides how to pack, so the plan is made once,
from at most ``capacity`` counts, however large the corpus is. Patterns of up to
three lengths that fill a sequence are fitted to the histogram by non-negative
least squares and repeated as often as the fit says. What is left over goes
where it fits best. Every document then looks its place up by its length and
its rank among documents of that length.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ..session import materialized
from .tokens import tokenized_pieces

# Into how many lanes the documents of one length are dealt to be numbered.
LANES = 4096


def nonnegative_fit(matrix: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The non-negative x that brings ``matrix @ x`` closest to ``wanted`` (active-set method)."""
    count = matrix.shape[1]
    x, active = np.zeros(count), np.zeros(count, bool)
    tolerance = 1e-9 * max(1.0, float(np.abs(wanted).max(initial=0.0)))
    for _ in range(3 * matrix.shape[0]):
        gain = matrix.T @ (wanted - matrix @ x)
        gain[active] = -np.inf
        best = int(np.argmax(gain))
        if gain[best] <= tolerance:
            break
        active[best] = True
        while True:
            trial = np.zeros(count)
            trial[active] = np.linalg.lstsq(matrix[:, active], wanted, rcond=None)[0]
            falling = active & (trial <= 0)
            if not falling.any():
                break
            steps = x[falling] / np.maximum(x[falling] - trial[falling], 1e-300)
            x = x + min(1.0, float(steps.min())) * (trial - x)
            active &= x > tolerance
            x[~active] = 0.0
            if not active.any():
                trial = np.zeros(count)
                break
        x = trial
    return x


def full_patterns(units: int) -> list[tuple[int, ...]]:
    """All ways to fill ``units`` with one, two or three parts, largest part first."""
    pairs = [(a, units - a) for a in range((units + 1) // 2, units)]
    triples = [(a, b, units - a - b) for a in range(1, units) for b in range(1, a + 1)
               if 1 <= units - a - b <= b]
    return [(units,), *pairs, *triples]


class Plan:
    """Runs of equal sequences: how many, and which lengths each of them holds."""

    def __init__(self, histogram: dict[int, int], capacity: int) -> None:
        self.capacity = capacity
        self.stock = Counter({k: v for k, v in histogram.items() if v > 0})
        self.runs: list[list] = []  # [count, lengths]

    def repeat_patterns(self, unit: int) -> None:
        """Fit patterns to the lengths, rounded up to ``unit``, and take documents for them."""
        units = self.capacity // unit
        patterns = full_patterns(units)
        matrix = np.zeros((units, len(patterns)))
        for k, pattern in enumerate(patterns):
            for part in pattern:
                matrix[part - 1, k] += 1
        bins: dict[int, list[int]] = defaultdict(list)
        wanted = np.zeros(units)
        for length in sorted(self.stock):
            part = -(-length // unit)
            if part <= units:
                bins[part].append(length)
                wanted[part - 1] += self.stock[length]
        repeats = nonnegative_fit(matrix, wanted)
        for k in np.argsort(-repeats, kind="stable"):
            left = int(round(repeats[k]))
            while left > 0:
                took = self._take([bins[part] for part in patterns[k]], left)
                if not took:
                    break
                left -= took

    def _take(self, bins: list[list[int]], most: int) -> int:
        """Take a document from each bin, the same lengths up to ``most`` times.

        For the last bin, the longest document that still fits stands in: that
        makes up for the rounding of the lengths.
        """
        lengths: list[int] = []
        for lengths_here in bins[:-1]:
            free = [x for x in lengths_here if self.stock[x] > lengths.count(x)]
            if not free:
                return 0
            lengths.append(free[-1])
        room = self.capacity - sum(lengths)
        while room > 0 and self.stock[room] <= lengths.count(room):
            room -= 1
        if room < min(bins[-1], default=self.capacity + 1):
            return 0
        lengths.append(room)
        times = min(most, *(self.stock[x] // lengths.count(x) for x in lengths))
        for x in lengths:
            self.stock[x] -= times
        self.runs.append([times, lengths])
        return times

    def place_rest(self) -> None:
        """Put what is left, longest first, where it leaves the least room."""
        open_runs: dict[int, list[int]] = defaultdict(list)
        for k, (_, lengths) in enumerate(self.runs):
            open_runs[self.capacity - sum(lengths)].append(k)
        for length in sorted((x for x in self.stock if self.stock[x] > 0), reverse=True):
            left = self.stock.pop(length)
            while left:
                room = min((x for x, runs in open_runs.items() if runs and x >= length),
                           default=None)
                if room is None:
                    each = min(self.capacity // length, left)
                    times = left // each
                    self.runs.append([times, [length] * each])
                    open_runs[self.capacity - each * length].append(len(self.runs) - 1)
                    left -= times * each
                    continue
                k = open_runs[room].pop()
                count, lengths = self.runs[k]
                times = min(count, left)
                if times < count:
                    self.runs.append([count - times, list(lengths)])
                    open_runs[room].append(len(self.runs) - 1)
                self.runs[k] = [times, [*lengths, length]]
                open_runs[room - length].append(k)
                left -= times

    def places(self) -> list[tuple[int, int, int, int, int]]:
        """``(length, first rank, last rank, first sequence, offset)`` of every run's parts."""
        used: Counter = Counter()
        found, sequence = [], 0
        for count, lengths in self.runs:
            offset = 0
            for length in lengths:
                found.append((length, used[length], used[length] + count - 1, sequence, offset))
                used[length] += count
                offset += length
            sequence += count
        return found


def packing_plan(histogram: dict[int, int], capacity: int, unit: int | None = None) -> Plan:
    """A plan that places every document of ``histogram`` (length to count)."""
    plan = Plan(histogram, capacity)
    plan.repeat_patterns(unit or max(1, capacity // 128))
    plan.place_rest()
    return plan


def document_pieces(docs: DataFrame, tokenizer_path: str, end_id: int = 0,
                    capacity: int = 2048) -> DataFrame:
    """One row per piece of a document: ``doc_id, piece, start, length, ids_crc32``."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for doc_id, piece, start, ids in tokenized_pieces(batches, tokenizer_path, end_id,
                                                          capacity):
            rows.append((doc_id, piece, start, len(ids), zlib.crc32(ids.tobytes())))
            if len(rows) == 10_000:
                yield batch_of(rows)
                rows = []
        if rows:
            yield batch_of(rows)

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays(
            [pa.array(values, kind) for values, kind in zip(zip(*rows), kinds)],
            ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        pieces, "doc_id long, piece int, start long, length long, ids_crc32 long")


def packed_pieces(docs: DataFrame, tokenizer_path: str, end_id: int = 0,
                  capacity: int = 2048) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``,
    one row per piece: ``start`` counts the document's ids before the piece,
    ``offset`` the sequence's ids before it. A null or empty text is a document
    of ``end_id`` alone, repeated rows are documents of their own, other columns
    are ignored, and an empty table gives an empty result. The histogram that
    goes to the driver has at most ``capacity`` rows, and the plan that is
    broadcast a few for each length.
    """
    spark = docs.sparkSession
    lane = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(LANES)).alias("lane")
    pieces = materialized(document_pieces(docs, tokenizer_path, end_id, capacity)
                          .select("*", lane), "pieces")
    lanes = pieces.groupBy("length", "lane").count()
    histogram = {row["length"]: row["n"] for row in
                 lanes.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    places = spark.createDataFrame(
        packing_plan(histogram, capacity).places(),
        "place_length long, first long, last long, sequence long, offset long")
    earlier = W.partitionBy("length").orderBy("lane").rowsBetween(W.unboundedPreceding, -1)
    before = lanes.select("length", "lane", F.coalesce(F.sum("count").over(earlier), F.lit(0))
                          .alias("before"))
    in_lane = W.partitionBy("length", "lane").orderBy("doc_id", "piece", "ids_crc32")
    ranked = (pieces.withColumn("in_lane", F.row_number().over(in_lane) - 1)
              .join(before, ["length", "lane"])
              .withColumn("rank", F.col("before") + F.col("in_lane")))
    here = ((F.col("length") == F.col("place_length"))
            & F.col("rank").between(F.col("first"), F.col("last")))
    return ranked.join(F.broadcast(places), here).select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("sequence") + F.col("rank") - F.col("first")).alias("sequence_id"), "offset")

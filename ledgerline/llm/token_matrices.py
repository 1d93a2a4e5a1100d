"""Packed rows of token ids, ready to be read as training batches.

Texts are tokenized, cut only where they are longer than a row, and packed by
best fit, longest first. Each task packs what it reads, so token ids are never
shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tokens import tokenized_pieces, word_tokenizer

# Ids that a task gathers before it packs them.
WINDOW_TOKENS = 8 << 20


class RoomSearch:
    """A segment tree over the room left in open rows, to find the tightest that fits."""

    def __init__(self, capacity: int) -> None:
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, room: int, row: int) -> None:
        self.rows[room].append(row)
        self._change(room, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """The row with the least room of at least ``size``, and that room."""
        node = size + self.leaves
        while not self.count[node]:
            while node & 1:  # a right child: nothing more below its parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node *= 2
            if not self.count[node]:
                node += 1
        room = node - self.leaves
        self._change(room, -1)
        return self.rows[room].pop(), room

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node >>= 1


def best_fit_rows(sizes: list[int], capacity: int) -> list[list[int]]:
    """Which pieces share a row: each in turn, longest first, goes where it leaves least room."""
    search, rows = RoomSearch(capacity), []
    for piece in sorted(range(len(sizes)), key=lambda k: -sizes[k]):
        found = search.take(sizes[piece])
        row, room = found if found else (len(rows), capacity)
        if not found:
            rows.append([])
        rows[row].append(piece)
        search.add(room - sizes[piece], row)
    return rows


def token_matrices(docs: DataFrame, tokenizer_path: str, end_id: int = 0,
                   capacity: int = 2048) -> DataFrame:
    """All documents as rows of ``capacity`` token ids.

    Returns, for each row: ``sequence_id``; ``token_ids``, little-endian
    unsigned integers of ``id_bytes`` bytes, filled up with ``end_id``, so that
    rows stack to a matrix; ``cumulative_lengths``, from 0 to the number of ids
    in use; ``position_resets``, where positions start again from 0; and
    ``doc_ids`` and ``pieces``, what each segment holds. A document is its ids
    and ``end_id``; the pieces of a longer one, in order, give it back whole. A
    null or empty text is ``end_id`` alone, repeated rows are documents of
    their own, other columns are ignored, and an empty table gives no rows.
    """
    schema = ("sequence_id long, id_bytes int, token_ids binary, cumulative_lengths array<int>,"
              " position_resets array<int>, doc_ids array<long>, pieces array<int>")
    names = [field.split()[0] for field in schema.split(", ")]

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = 2 if word_tokenizer(tokenizer_path).tokenizer.get_vocab_size() <= 1 << 16 else 4
        sequence = TaskContext.get().partitionId() << 33
        gathered, tokens = [], 0
        for piece in tokenized_pieces(batches, tokenizer_path, end_id, capacity):
            gathered.append((piece[0], piece[1], piece[3].astype(f"<u{size}")))
            tokens += len(piece[3])
            if tokens >= WINDOW_TOKENS:
                yield from rows_of(gathered, sequence, size)
                sequence += len(gathered)
                gathered, tokens = [], 0
        yield from rows_of(gathered, sequence, size)

    def rows_of(pieces: list[tuple], sequence: int, size: int) -> Iterator[pa.RecordBatch]:
        rows = best_fit_rows([len(ids) for _, _, ids in pieces], capacity)
        for start in range(0, len(rows), 500):
            found = []
            for number, row in enumerate(rows[start:start + 500], sequence + start):
                parts = [pieces[k] for k in row]
                ends = np.cumsum([0] + [len(ids) for _, _, ids in parts]).tolist()
                matrix_row = np.full(capacity, end_id, f"<u{size}")
                matrix_row[:ends[-1]] = np.concatenate([ids for _, _, ids in parts])
                found.append((number, size, matrix_row.tobytes(), ends, ends[:-1],
                              [doc_id for doc_id, _, _ in parts], [piece for _, piece, _ in parts]))
            kinds = [pa.int64(), pa.int32(), pa.binary(), pa.list_(pa.int32()),
                     pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int32())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, kind) for values, kind in zip(zip(*found), kinds)], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(packed, schema)


def write_token_matrices(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 0,
                         capacity: int = 2048) -> None:
    """Write :func:`token_matrices` of ``docs`` as Parquet files to ``path``."""
    token_matrices(docs, tokenizer_path, end_id, capacity).write.parquet(path)

"""Aligns the tokens that two tokenizers make of the same texts.

Equal texts are brought together first, so that each distinct text is tokenized and
aligned once; its counts are weighted by the number of documents that hold it. Both
token rows are laid over the text's bytes: where a token of each ends at the same byte,
a group ends, and tokens that share a byte are linked.
"""

from __future__ import annotations

import hashlib
import json
import os
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ..session import materialized
from .words import text_slices

# How the byte-level vocabulary cuts a text into parts that no token crosses.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
# Bytes of text that are aligned in one go and ask for their pair counts together.
BLOCK_BYTES = 1 << 20
# Parts of texts whose ids a Python worker remembers; beyond it, the memory starts anew.
REMEMBERED_PARTS = 200_000
MEASURES = ["n_a", "n_b", "n_groups", "n_links"]


class Rows:
    """Many short arrays in one, from which sequences can be joined by their numbers."""

    def __init__(self, values: np.ndarray, sizes: np.ndarray) -> None:
        self.values, self.sizes = values, sizes
        self.starts = np.cumsum(sizes) - sizes

    @classmethod
    def of_bytes(cls, strings: list[bytes]) -> Rows:
        sizes = np.fromiter(map(len, strings), np.int64, len(strings))
        return cls(np.frombuffer(b"".join(strings), np.uint8), sizes)

    def join(self, numbers: np.ndarray) -> np.ndarray:
        """The values of the arrays with these numbers, one after the other."""
        sizes = self.sizes[numbers]
        ends = np.cumsum(sizes)
        total = ends[-1] if len(ends) else 0
        return self.values[np.repeat(self.starts[numbers] - ends + sizes, sizes) + np.arange(total)]

    def and_lists(self, lists: list[list[int]]) -> Rows:
        sizes = np.fromiter(map(len, lists), np.int64, len(lists))
        values = np.fromiter(chain.from_iterable(lists), self.values.dtype, sizes.sum())
        return Rows(np.concatenate((self.values, values)), np.concatenate((self.sizes, sizes)))


def byte_level_alphabet() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes in order for the
    characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(256 + k): byte for k, byte in enumerate(others)}


class ByteTokenizer:
    """A byte-level BPE vocabulary in a tokenizers file; special tokens count as text."""

    def __init__(self, path: str) -> None:
        import tiktoken

        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)
        alphabet = byte_level_alphabet()
        special = {token["content"] for token in vocabulary["added_tokens"] if token["special"]}
        ids = {bytes(alphabet[c] for c in token): number
               for token, number in vocabulary["model"]["vocab"].items() if token not in special}
        strings = [b""] * (1 + max(ids.values()))
        for token, number in ids.items():
            strings[number] = token
        self.tokens = Rows.of_bytes(strings)
        # The ids follow the order of the merges, which is all that joining parts needs.
        self.coder = tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN,
                                       mergeable_ranks=ids, special_tokens={})

    def encode(self, parts: list[str]) -> list[list[int]]:
        """The ids of each part, which begins with a space."""
        return list(map(self.coder.encode_ordinary, parts))


class PieceTokenizer:
    """A sentencepiece model, which itself puts a space before what it encodes."""

    def __init__(self, path: str) -> None:
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = self.model.id_to_piece(list(range(self.model.vocab_size())))
        self.tokens = Rows.of_bytes([
            bytes([int(piece[3:5], 16)]) if self.model.is_byte(k) else piece.replace("▁", " ").encode()
            for k, piece in enumerate(pieces)])
        self.space = self.model.piece_to_id("▁")
        # Only then can texts be cut before a space.
        self.cut_at_spaces = not any("▁" in piece.lstrip("▁") for piece in pieces)

    def encode(self, parts: list[str]) -> list[list[int]]:
        """The ids of each part, which begins with a space."""
        found = self.model.encode([part[1:] for part in parts], num_threads=1)
        return [ids if len(part) > 1 else [self.space] for part, ids in zip(parts, found)]


def parts_of(texts: pa.Array, cut: bool) -> tuple[pa.Array, np.ndarray]:
    """The parts of all texts, a space before each, and the number of parts up to each text's end.

    A part begins at a space after a character that is surely no white space, so no token
    of either tokenizer crosses its border. Without ``cut``, each text is one part.
    """
    spaced = pc.binary_join_element_wise("", texts, " ")
    ends = np.cumsum(pc.binary_length(spaced).to_numpy(), dtype=np.int64)
    data = np.frombuffer("".join(spaced.to_pylist()).encode(), np.uint8)
    starts = np.zeros(len(data) + 1, bool)
    starts[0] = True
    starts[ends] = True
    if cut:
        # After bytes of three, and after U+0085 and U+00A0, a space may continue white space.
        last, second, third = data[2:-1], data[1:-2], data[:-3]
        solid = (last > 0x20) & ~((second == 0xC2) & ((last == 0x85) | (last == 0xA0)))
        solid &= (last < 0x80) | (third < 0xE1) | (third > 0xE3) | (second < 0x80)
        starts[3:-1] |= solid & (data[3:] == 0x20)
    offsets = np.flatnonzero(starts)
    parts = pa.Array.from_buffers(pa.large_string(), len(offsets) - 1,
                                  [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    return parts, np.searchsorted(offsets, ends)


class Aligner:
    """Two tokenizers that remember the ids of the parts they have seen."""

    def __init__(self, byte_path: str, piece_path: str) -> None:
        self.tokenizers = ByteTokenizer(byte_path), PieceTokenizer(piece_path)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = [Rows(np.empty(0, np.int64), np.empty(0, np.int64))] * 2
        self.exact = np.empty(0, bool)

    def _learn(self, parts: list[str]) -> None:
        exact = np.ones(len(parts), bool)
        for side, tokenizer in enumerate(self.tokenizers):
            found = tokenizer.encode(parts)
            self.ids[side] = self.ids[side].and_lists(found)
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            numbers = np.fromiter(chain.from_iterable(found), np.int64, sizes.sum())
            ends = np.append(0, np.cumsum(tokenizer.tokens.sizes[numbers]))[np.cumsum(sizes)].tolist()
            joined = tokenizer.tokens.join(numbers).tobytes()
            exact &= [joined[start:end] == part.encode()
                      for start, end, part in zip([0, *ends], ends, parts)]
        self.exact = np.concatenate((self.exact, exact))
        self.known.update(zip(parts, range(len(self.known), len(self.known) + len(parts))))

    def align(self, texts: pa.Array) -> tuple[np.ndarray, Alignment]:
        """Which of the non-empty ``texts`` both tokenizers give back exactly, and their alignment."""
        parts, ends = parts_of(texts, self.tokenizers[1].cut_at_spaces)
        coded = parts.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        new = [part for part in distinct if part not in self.known]
        if len(self.known) + len(new) > REMEMBERED_PARTS:
            self._forget()
            new = distinct
        if new:
            self._learn(new)
        places = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))
        places = places[coded.indices.to_numpy()]
        counts = np.diff(ends, prepend=0)
        right = np.logical_and.reduceat(self.exact[places], ends - counts)
        if not right.all():
            places = places[np.repeat(right, counts)]
        ids = tuple(side.join(places) for side in self.ids)
        sizes = tuple(one.tokens.sizes[numbers] for one, numbers in zip(self.tokenizers, ids))
        lengths = pc.binary_length(texts).to_numpy()[right].astype(np.int64) + 1
        return right, Alignment(ids, sizes, np.cumsum(lengths))


@lru_cache(maxsize=1)
def _aligner(byte_path: str, piece_path: str) -> Aligner:
    return Aligner(byte_path, piece_path)


@lru_cache(maxsize=2)
def _written_ids(size: int) -> Rows:
    """All ids below ``size`` in decimal, followed by a comma, by a bar and by a semicolon."""
    return Rows.of_bytes([f"{k}{mark}".encode() for mark in ",|;" for k in range(size)])


class Alignment:
    """The aligned tokens of several texts in a row.

    ``ids`` has the token ids of both tokenizers, ``links`` the two ids of each link.
    ``cuts`` has a row of positions for each text's end: in the tokens of both, in the
    groups and in the links.
    """

    def __init__(self, ids: tuple[np.ndarray, np.ndarray], sizes: tuple[np.ndarray, np.ndarray],
                 text_ends: np.ndarray) -> None:
        self.ids = ids
        ends = [np.cumsum(size) for size in sizes]
        here = np.zeros((2, 1 + (text_ends[-1] if len(text_ends) else 0)), bool)
        for side, end in zip(here, ends):
            side[end] = True
        both, any_end = here[0] & here[1], here[0] | here[1]
        # At a byte, the token of each side that covers the byte before it.
        covering = [np.cumsum(side) - side for side in here]
        link_ends = np.flatnonzero(any_end)
        self.links = tuple(one[cover[link_ends]] for one, cover in zip(ids, covering))
        # For each group, the number of tokens of either side up to its end.
        self.closed = [cover[both] + 1 for cover in covering]
        self.group = [(np.cumsum(both) - both)[end] for end in ends]
        self.cuts = np.array([np.cumsum(where)[text_ends] for where in (*here, both, any_end)]).T

    def written_groups(self) -> list[bytes]:
        """The groups of each text as ``a1,a2|b1;a3|b2,b3``."""
        size = 1 << max((int(one.max()) for one in self.ids if len(one)), default=0).bit_length()
        marked = []
        for one, closed, mark in zip(self.ids, self.closed, (1, 2)):
            one = one.copy()
            one[closed - 1] += mark * size
            marked.append(one)
        # Before a token stand its own side's earlier ones and the other's in earlier groups,
        # for those of the second side in their own group too.
        sequence = np.empty(sum(map(len, self.ids)), np.int64)
        before = np.append(0, self.closed[1])[self.group[0]]
        sequence[np.arange(len(before)) + before] = marked[0]
        before = self.closed[0][self.group[1]]
        sequence[np.arange(len(before)) + before] = marked[1]
        written = _written_ids(size)
        text = written.join(sequence).tobytes()
        ends = np.cumsum(written.sizes[sequence])[self.cuts[:, :2].sum(1) - 1].tolist()
        return [text[start:end - 1] for start, end in zip([0, *ends], ends)]


def _aligned_blocks(byte_path: str, piece_path: str):
    """The ``mapInArrow`` function from distinct texts to their measures and links.

    The texts of a block name their links by the number of the pair among the block's
    pairs, which stand in the row of its first text with their links in all documents.
    """
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, max_bytes=BLOCK_BYTES):
            right, found = _aligner(byte_path, piece_path).align(batch["text"])
            if not right.any():
                continue
            rows = batch.filter(pa.array(right))
            counts = np.diff(found.cuts, axis=0, prepend=0)
            coded = pa.array(found.links[0] << 32 | found.links[1]).dictionary_encode()
            pairs, places = coded.dictionary, coded.indices
            copies = np.repeat(rows["copies"].to_numpy(), counts[:, 3])
            uses = pa.array(np.bincount(places, copies, len(pairs)).astype(np.int64))
            hashes = [hashlib.sha256(one).hexdigest() for one in found.written_groups()]
            borders = pa.array(np.append(0, found.cuts[:, 3]), pa.int32())
            others = pa.nulls(len(rows) - 1, pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([
                pa.array([uuid.uuid4().hex] * len(rows)), rows["text_id"],
                *(pa.array(column) for column in counts.T), pa.array(hashes),
                pa.ListArray.from_arrays(borders, places),
                *(pa.concat_arrays([pa.ListArray.from_arrays([0, len(pairs)], values), others])
                  for values in (pairs, uses)),
            ], ["block", "text_id", *MEASURES, "groups_sha256", "links", "pairs", "uses"])
    return align


BLOCK_SCHEMA = (f"block string, text_id binary, {', '.join(f'{name} long' for name in MEASURES)},"
                " groups_sha256 string, links array<int>, pairs array<long>, uses array<long>")


def _link_sums(texts: pa.Table, pairs: pa.Table) -> pa.Table:
    """How many links of each text are their B token's most frequent, and the sum of their counts."""
    pairs = pairs.sort_by("place")
    counts = pairs["pair_count"].to_numpy()
    best = pairs["best"].to_numpy().astype(np.int64)
    links = texts["links"].combine_chunks()
    places, ends = links.flatten().to_numpy(), np.cumsum(pc.list_value_length(links).to_numpy())
    starts = np.append(0, ends[:-1])  # every text has a link
    return pa.table([texts["text_id"], pa.array(np.add.reduceat(best[places], starts)),
                     pa.array(np.add.reduceat(counts[places], starts))],
                    ["text_id", "n_best", "count_sum"])


def pair_counts(blocks: DataFrame) -> DataFrame:
    """``pair``, its links in all documents, and whether no pair of its B token has more."""
    used = blocks.where("pairs IS NOT NULL").select(
        F.explode(F.arrays_zip("pairs", "uses")).alias("used"))
    counts = used.groupBy(F.col("used.pairs").alias("pair")).agg(
        F.sum("used.uses").alias("pair_count"))
    # A B token has at most as many pairs as the other vocabulary has tokens.
    of_b = W.partitionBy(F.col("pair").bitwiseAND((1 << 32) - 1))
    return counts.withColumn("best", F.col("pair_count") == F.max("pair_count").over(of_b))


def token_alignments(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """How the tokens of a byte-level vocabulary (A) and of a piece model (B) meet in each text.

    Both encode the text after one space; special tokens count as text. Returns per
    document ``doc_id``; the token counts ``n_a`` and ``n_b``; ``n_groups``, the
    shortest stretches at whose ends tokens of both end; ``n_links``, the pairs of
    tokens that share a byte; ``n_best``, the links whose pair of ids is the most
    frequent of its B id in the corpus, ties included; ``count_sum``, the corpus-wide
    counts of the links' pairs added up; and ``groups_sha256``, the hash of the groups
    written as ``a1,a2|b1;a3|b2,b3``. Documents whose text is null, empty or not given
    back exactly by both tokenizers have zeros and an empty hash, and don't count.
    Repeated rows are documents of their own, and other columns play no part.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    text_id = F.unhex(F.sha2("text", 256)).alias("text_id")
    distinct = (texts.where("text != ''").groupBy("text").agg(F.count("*").alias("copies"))
                .select("text", "copies", text_id))
    blocks = materialized(
        distinct.mapInArrow(_aligned_blocks(byte_path, piece_path), BLOCK_SCHEMA), "aligned-texts")
    counts = materialized(pair_counts(blocks), "pair-counts")
    asked = (blocks.where("pairs IS NOT NULL").select("block", F.posexplode("pairs"))
             .toDF("of_block", "place", "pair").join(counts, "pair")
             .select("of_block", "place", "pair_count", "best"))
    sums = blocks.select("block", "text_id", "links").groupBy("block").cogroup(
        asked.groupBy("of_block")).applyInArrow(
        _link_sums, "text_id binary, n_best long, count_sum long")
    measures = materialized(blocks.drop("block", "links", "pairs", "uses").join(sums, "text_id"),
                            "text-measures")
    numbers = [*MEASURES, "n_best", "count_sum"]
    return (texts.select("doc_id", text_id).join(measures, "text_id", "left")
            .select("doc_id", *[F.coalesce(name, F.lit(0)).alias(name) for name in numbers],
                    F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256")))

"""Joining documents whose word n-grams overlap, with signature trees.

Documents are sets of word n-grams. Equal sets are joined at once. The others
meet in buckets of equal minimum hashes, and each bucket is searched with
signature trees: a node knows the range of its sets' sizes and the combined
bitmap of their n-grams, and two nodes are compared further only if sets below
them could still overlap enough. Links are always decided on the exact sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ..session import materialized
from .components import connected_components
from .words import ngram_hashes, scrambled, split_words, text_slices, word_hashes

# A bucket key joins ROWS minimum hashes, and there are BUCKETS keys. Two sets of
# Jaccard similarity 0.75 share none with probability (1 - 0.75**4)**44 < 1e-7.
ROWS, BUCKETS = 4, 44
# Sets of one chunk of a bucket; larger buckets are searched chunk against chunk.
CHUNK = 256
# Sets below the lowest inner node of a tree, and children of a higher one.
FANOUT = 8

_MULTIPLIERS = scrambled(np.arange(1, ROWS * BUCKETS + 1, dtype=np.uint64)).astype(np.uint32) | 1

# Most bytes of n-grams that go to the searches in one batch, unless one set has more.
BATCH_BYTES = 64 << 20


def ngram_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's ``n``-word sequences.

    A-Z count as a-z. A text with fewer words is one sequence of all its
    words; one without words has none.
    """
    words, starts = split_words(pc.ascii_lower(texts))
    hashes = word_hashes(words)
    grams = ngram_hashes(hashes, n)
    sets = []
    for a, b in zip(starts[:-1], starts[1:]):
        if b - a >= n:
            sets.append(np.unique(grams[a:b - n + 1]))
        else:
            sets.append(ngram_hashes(hashes[a:b], b - a) if b > a else np.empty(0, np.uint64))
    return sets


def bucket_keys(grams: np.ndarray) -> np.ndarray:
    """The set's bucket keys, from minimum hashes of all its n-grams."""
    short = (grams >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_MULTIPLIERS), np.iinfo(np.uint32).max)
    for start in range(0, len(short), 4096):
        part = short[start:start + 4096]
        least = np.minimum(least, (part[None, :] * _MULTIPLIERS[:, None]).min(1))
    rows = least.astype(np.uint64).reshape(BUCKETS, ROWS)
    keys = np.arange(BUCKETS, dtype=np.uint64)
    for column in rows.T:
        keys = scrambled(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys.view(np.int64)


def digest(grams: np.ndarray) -> tuple[int, int]:
    """128 bits that equal sets share."""
    first = scrambled(grams + np.uint64(1)).sum(dtype=np.uint64)
    return int(grams.sum(dtype=np.uint64).view(np.int64)), int(first.view(np.int64))


def text_hash() -> Column:
    """With doc_id, tells the rows of a table apart."""
    return F.xxhash64("text").alias("text_hash")


def document_sets(docs: DataFrame, n: int) -> DataFrame:
    """``doc_id, text_hash, n_shingles, digest_a, digest_b, keys`` of every document."""

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = ngram_sets(batch["text"], n)
            digests = [digest(grams) for grams in sets]
            keys = [bucket_keys(grams) if len(grams) else None for grams in sets]
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], batch["text_hash"], pa.array(map(len, sets), pa.int64()),
                pa.array([a for a, _ in digests], pa.int64()),
                pa.array([b for _, b in digests], pa.int64()),
                pa.array(keys, pa.list_(pa.int64()))],
                ["doc_id", "text_hash", "n_shingles", "digest_a", "digest_b", "keys"])

    return docs.select(F.col("doc_id").cast("long"), "text", text_hash()).mapInArrow(
        described, "doc_id long, text_hash long, n_shingles long, digest_a long, digest_b long,"
                   " keys array<long>")


class Node:
    """A node of a signature tree: sets of ``low`` to ``high`` n-grams that all lie in ``bits``.

    ``shared`` is the most n-grams that a set below has beyond its number of bits.
    """

    def __init__(self, children: list["Node"], bits: int, low: int, high: int, shared: int,
                 member: int = -1) -> None:
        self.children, self.bits, self.low, self.high = children, bits, low, high
        self.shared, self.member = shared, member

    @staticmethod
    def above(children: list["Node"]) -> "Node":
        bits = 0
        for child in children:
            bits |= child.bits
        return Node(children, bits, min(c.low for c in children), max(c.high for c in children),
                    max(c.shared for c in children))


def signature_tree(sets: list[np.ndarray], members: list[int], width: int) -> Node:
    """A tree over ``sets[m]`` for the given members, similar sizes and contents side by side."""
    nodes = []
    for m in sorted(members, key=lambda m: (len(sets[m]), sets[m][0])):
        marks = np.zeros(width, np.uint8)
        marks[(sets[m] & np.uint64(width - 1)).astype(np.int64)] = 1
        bits = int.from_bytes(np.packbits(marks).tobytes())
        size = len(sets[m])
        nodes.append(Node([], bits, size, size, size - int(marks.sum()), m))
    while len(nodes) > 1:
        nodes = [Node.above(nodes[k:k + FANOUT]) for k in range(0, len(nodes), FANOUT)]
    return nodes[0]


def linked_members(sets: list[np.ndarray], left: list[int], right: list[int] | None,
                   percent: int) -> list[tuple[int, int]]:
    """Links that connect all members whose sets reach ``percent`` similarity.

    Compares ``left`` with ``right``, or ``left`` with itself. A pair that
    earlier links connect already needs no link of its own.
    """
    longest = max(len(sets[m]) for m in [*left, *(right or [])])
    width = max(64, 1 << (2 * longest - 1).bit_length())
    tree = signature_tree(sets, left, width)
    other = signature_tree(sets, right, width) if right is not None else tree
    root = list(range(len(sets)))
    links = []

    def find(m: int) -> int:
        while root[m] != m:
            root[m] = root[root[m]]
            m = root[m]
        return m

    todo = [(tree, other)]
    while todo:
        a, b = todo.pop()
        most = min(a.high, b.high, (a.bits & b.bits).bit_count() + min(a.shared, b.shared))
        # Similarity p needs an overlap of p / (1 + p) of both sizes together.
        if (100 + percent) * most < percent * (a.low + b.low):
            continue
        if a.member >= 0 and b.member >= 0:
            if a.member == b.member or find(a.member) == find(b.member):
                continue
            x, y = sets[a.member], sets[b.member]
            both = len(np.intersect1d(x, y, assume_unique=True))
            if 100 * both >= percent * (len(x) + len(y) - both):
                root[find(a.member)] = find(b.member)
                links.append((a.member, b.member))
        elif a is b:
            parts = a.children
            todo += [(parts[i], parts[j]) for i in range(len(parts)) for j in range(i, len(parts))]
        elif a.member < 0 and (b.member >= 0 or a.high - a.low >= b.high - b.low):
            todo += [(child, b) for child in a.children]
        else:
            todo += [(a, child) for child in b.children]
    return links


def bucket_members(sets: DataFrame) -> DataFrame:
    """``node, bucket, chunk, other_chunk`` for every search a set takes part in.

    Buckets with a single set are left out, and of buckets with the same
    members one is kept. The members of a bucket are dealt to chunks, and every
    two chunks of it, or one with itself, are a search.
    """
    members = sets.select("node", F.explode("keys").alias("bucket"))
    alike = members.groupBy("bucket").agg(
        F.count("*").alias("members"), F.min("node").alias("least"),
        F.expr("bit_xor(xxhash64(node))").alias("crowd_a"),
        F.expr("bit_xor(xxhash64(node, 1))").alias("crowd_b")).where("members > 1")
    chosen = alike.groupBy("members", "least", "crowd_a", "crowd_b").agg(F.min("bucket").alias("bucket"))
    chunks = F.ceil(F.col("members") / CHUNK).cast("int")
    return (members.join(chosen.select("bucket", chunks.alias("chunks")), "bucket")
            .withColumn("own", F.pmod(F.xxhash64("node", F.lit(2)), F.col("chunks")).cast("int"))
            .withColumn("meets", F.explode(F.expr("sequence(0, chunks - 1)")))
            .select("node", "bucket", F.col("own").alias("own_chunk"),
                    F.least("own", "meets").alias("chunk"),
                    F.greatest("own", "meets").alias("other_chunk")))


def similarity_links(docs: DataFrame, sets: DataFrame, n: int, percent: int) -> DataFrame:
    """``a, b``: enough links between different sets to connect all that are similar."""
    searches = (bucket_members(sets).groupBy("node")
                .agg(F.collect_list(F.struct("bucket", "chunk", "other_chunk", "own_chunk"))
                     .alias("searches")))
    wanted = (sets.join(searches, "node")
              .select(F.col("doc_id").alias("set_doc_id"), "node", "digest_a", "digest_b", "searches"))
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(
        wanted, F.col("doc_id").eqNullSafe(F.col("set_doc_id"))).drop("doc_id", "set_doc_id")
    schema = ("bucket long, chunk int, other_chunk int, own_chunk int, node long, grams binary")

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, max_bytes=2 << 20):
            rows = []
            for k, grams in enumerate(ngram_sets(batch["text"], n)):
                # Rows that share a doc_id may hold other texts than the one looked for.
                if digest(grams) == (batch["digest_a"][k].as_py(), batch["digest_b"][k].as_py()):
                    content, node = grams.tobytes(), batch["node"][k].as_py()
                    rows += [(*search.values(), node, content)
                             for search in batch["searches"][k].as_py()]
            largest = max((len(row[-1]) for row in rows), default=0)
            step = max(1, min(1000, BATCH_BYTES // max(largest, 1)))
            for start in range(0, len(rows), step):
                columns = zip(*rows[start:start + step])
                kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, kind) for values, kind in zip(columns, kinds)],
                    [field.split()[0] for field in schema.split(", ")])

    def search(group: pa.Table) -> pa.Table:
        nodes, first = np.unique(group["node"].to_numpy(), return_index=True)
        contents = group["grams"].take(pa.array(first)).to_pylist()
        sets_here = [np.frombuffer(content, np.uint64) for content in contents]
        own = group["own_chunk"].to_numpy()[first]
        chunk, other = group["chunk"][0].as_py(), group["other_chunk"][0].as_py()
        left, right = np.flatnonzero(own == chunk).tolist(), np.flatnonzero(own == other).tolist()
        links = []
        if left and right:
            links = linked_members(sets_here, left, None if chunk == other else right, percent)
        return pa.table({"a": pa.array([nodes[a] for a, _ in links], pa.int64()),
                         "b": pa.array([nodes[b] for _, b in links], pa.int64())})

    return (texts.mapInArrow(spread, schema).groupBy("bucket", "chunk", "other_chunk")
            .applyInArrow(search, "a long, b long"))


def similar_groups(docs: DataFrame, n: int = 5, percent: int = 75) -> DataFrame:
    """Groups of documents connected by a Jaccard similarity of ``percent`` or more.

    Compares the sets of distinct ``n``-word sequences (A-Z as a-z; a text with
    fewer words is one sequence). Returns ``doc_id, n_shingles, component_id``
    for every row: the size of its set and the smallest doc_id that links lead
    to, its own included; then ``text_hash``, which tells rows with the same doc_id
    apart, and ``group_key``, equal for the documents of a group. Documents without
    words are linked with nothing and have no ``group_key``.
    Rows that share a doc_id are documents of their own; a null id counts as
    larger than all others; other columns are ignored; an empty table gives an
    empty result. Two similar sets meet in a bucket with a probability above
    1 - 1e-7; no pair that meets is passed over.
    """
    described = materialized(document_sets(docs, n), "document-sets")
    sets = materialized(
        described.where("n_shingles > 0").groupBy("digest_a", "digest_b", "n_shingles")
        .agg(F.min("doc_id").alias("doc_id"), F.first("keys").alias("keys"))
        .withColumn("node", F.monotonically_increasing_id()), "distinct-sets")
    joined = connected_components(similarity_links(docs, sets, n, percent))
    groups = (sets.select("node", "doc_id", "digest_a", "digest_b", "n_shingles")
              .join(joined, "node", "left")
              .withColumn("component", F.coalesce("component", "node")))
    least = groups.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    known = groups.join(least, "component").select(
        F.col("digest_a").alias("a"), F.col("digest_b").alias("b"), F.col("n_shingles").alias("size"),
        "component_id", F.col("component").alias("group_key"))
    same = ((F.col("digest_a") == F.col("a")) & (F.col("digest_b") == F.col("b"))
            & (F.col("n_shingles") == F.col("size")))
    return described.join(known, same, "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
        .alias("component_id"), "text_hash", "group_key")


def one_of_each_group(docs: DataFrame, n: int = 5, percent: int = 75) -> DataFrame:
    """The rows of ``docs``, all columns kept, with one document of each similar group.

    The one with the smallest doc_id stays. Rows that agree in doc_id and text
    are one document, and one of them stays. Documents without words all stay.
    """
    groups = similar_groups(docs, n, percent)
    own = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    chosen = (groups.where("group_key IS NOT NULL").groupBy("group_key").agg(F.min(own).alias("one"))
              .select("one.doc_id", "one.text_hash")
              .union(groups.where("group_key IS NULL").select("doc_id", "text_hash")))
    stays = chosen.select(F.col("doc_id").alias("staying_id"), F.col("text_hash").alias("staying_hash"))
    rows = docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("document"),
                       "doc_id", F.xxhash64("text").alias("text_hash"))
    copy = F.row_number().over(W.partitionBy("doc_id", "text_hash").orderBy(F.lit(1)))
    return (rows.join(stays, F.col("doc_id").eqNullSafe(F.col("staying_id"))
                      & (F.col("text_hash") == F.col("staying_hash")), "left_semi")
            .withColumn("copy", copy).where("copy = 1").select("document.*"))

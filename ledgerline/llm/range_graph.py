"""Near-duplicate vectors found by range search in a flat proximity graph.

Vectors are dealt to overlapping clusters of bounded size. In each cluster a graph is
built whose edges are pruned so that they lead in different directions; the edges that a
vector got in several clusters are united. Every vector then walks greedily from the
cluster's medoid to its surroundings and from there over all neighbours in range. Exact
cosines decide about links, and a sample of vectors, compared with all others, audits
how many links were found.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialized
from .components import connected_components

log = logging.getLogger(__name__)

# Most vectors of a graph, and queries that walk through one at a time.
GRAPH_ROWS = 4096
WALK_ROWS = 256
# Rows that the cluster centres are fitted to, and most clusters.
SAMPLE_ROWS = 8192
MAX_CLUSTERS = 1024


def units(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Equally long vectors as rows of length one, in double precision."""
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)
    rows = rows / np.abs(rows).max(1, keepdims=True)  # so that squares neither vanish nor overflow
    return rows / np.sqrt((rows ** 2).sum(1, keepdims=True))


def cluster_centres(sample: np.ndarray, clusters: int, rounds: int = 8) -> np.ndarray:
    """Centres of ``clusters`` groups of unit vectors, from evenly spaced rows of the sample on."""
    centres = sample[np.linspace(0, len(sample) - 1, clusters).astype(int)]
    for _ in range(rounds):
        nearest = (sample @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        length = np.sqrt((sums ** 2).sum(1, keepdims=True))
        centres = np.where(length > 0, sums / np.maximum(length, 1e-300), centres)
    return centres


def pruned_graph(rows: np.ndarray, degree: int, stretch: float) -> np.ndarray:
    """Up to ``degree`` neighbours of each row, -1 where there are fewer.

    Of a row's nearest others, one stays only if no closer one that stays is ``stretch``
    times nearer to it than the row itself, so the edges lead in different directions.
    """
    wanted = min(2 * degree, len(rows) - 1)
    graph = np.full((len(rows), degree), -1)
    if wanted < 1:
        return graph
    for start in range(0, len(rows), WALK_ROWS):
        block = np.arange(start, min(start + WALK_ROWS, len(rows)))
        near = rows[block] @ rows.T
        near[np.arange(len(block)), block] = -np.inf
        pool = np.argpartition(-near, wanted - 1, axis=1)[:, :wanted]
        cosine = np.take_along_axis(near, pool, 1)
        order = np.argsort(-cosine, axis=1, kind="stable")
        pool, cosine = np.take_along_axis(pool, order, 1), np.take_along_axis(cosine, order, 1)
        away = np.sqrt(np.maximum(2 - 2 * cosine, 0))
        among = np.sqrt(np.maximum(2 - 2 * rows[pool] @ rows[pool].transpose(0, 2, 1), 0))
        alive, kept = np.ones(pool.shape, bool), np.zeros(len(block), int)
        for k in range(wanted):
            chosen = np.flatnonzero(alive[:, k] & (kept < degree))
            graph[block[chosen], kept[chosen]] = pool[chosen, k]
            kept[chosen] += 1
            alive[chosen] &= stretch * among[chosen, k] > away[chosen]
    return graph


def medoids(rows: np.ndarray, count: int = 32) -> np.ndarray:
    """The rows nearest to the centres of ``count`` clusters, without repeats."""
    return np.unique((cluster_centres(rows, min(count, len(rows))) @ rows.T).argmax(1))


def walk(queries: np.ndarray, own: np.ndarray, rows: np.ndarray, graph: np.ndarray, beam: int,
         least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of queries and rows with a cosine of ``least`` or more that the graph leads to.

    Each query starts from the medoids and, if it is row ``own`` of the graph itself (else
    -1), from its neighbours. It keeps the ``beam`` nearest rows seen and looks at the
    neighbours of the nearest one not yet visited. When none is left, it goes on from all
    rows in range to their neighbours until no further one is in range.
    """
    width, starts = min(beam, len(rows)), medoids(rows)
    for first in range(0, len(queries), WALK_ROWS):
        asked = queries[first:first + WALK_ROWS]
        everyone = np.arange(len(asked))
        seen = np.zeros((len(asked), len(rows)), bool)
        near = np.zeros((len(asked), width), int)
        cosine = np.full(near.shape, -np.inf)
        visited = np.ones(near.shape, bool)
        in_range = []

        def look(active: np.ndarray, after: np.ndarray) -> None:
            """Take the unseen rows among ``after`` into account, a row of them for each active query."""
            new = (after >= 0) & ~seen[active[:, None], after]
            q, r = active[np.nonzero(new)[0]], after[new]
            seen[q, r] = True
            found = np.full(after.shape, -np.inf)
            found[new] = np.einsum("ij,ij->i", asked[q], rows[r])
            in_range.append(np.array([q, r])[:, found[new] >= least])
            merged = np.concatenate((cosine[active], found), 1)
            best = np.argpartition(-merged, width - 1, axis=1)[:, :width]
            for kept, fresh in ((near, after), (visited, ~new), (cosine, found)):
                kept[active] = np.take_along_axis(np.concatenate((kept[active], fresh), 1), best, 1)

        look(everyone, np.tile(starts, (len(asked), 1)))
        own_rows = own[first:first + WALK_ROWS, None]
        look(everyone, np.where(own_rows >= 0, graph[own_rows[:, 0]], -1))
        while not visited.all():
            active = np.flatnonzero(~visited.all(1))
            place = np.where(visited[active], -np.inf, cosine[active]).argmax(1)
            visited[active, place] = True
            look(active, graph[near[active, place]])
        edge = np.concatenate(in_range, 1)
        while edge.size:
            yield edge[0] + first, edge[1]
            after = graph[edge[1]]
            new = np.zeros_like(seen)
            new[np.repeat(edge[0], after.shape[1])[after.ravel() >= 0], after[after >= 0]] = True
            q, r = np.nonzero(new & ~seen)
            seen[q, r] = True
            edge = np.array([q, r])[:, np.einsum("ij,ij->i", asked[q], rows[r]) >= least]


def join_groups(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``root``, the smallest number in each number's group, after linking ``a`` with ``b``."""
    while (root[a] != root[b]).any():
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        np.minimum.at(root, high, low)
        while (root != root[root]).any():
            root = root[root]
    return root


def _placed(rows: DataFrame, overlap: int) -> DataFrame:
    """Every vector in its ``overlap`` nearest clusters: ``graph, slices`` and ``homes`` added.

    A cluster beyond ``GRAPH_ROWS`` is cut into slices, which are compared with each other.
    """
    largest = rows.groupBy("label", F.size("vector")).count().agg(F.max("count")).first()[0] or 1
    clusters = min(MAX_CLUSTERS, -(-2 * overlap * largest // GRAPH_ROWS))
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("vector").toArrow()
    lengths = pc.list_value_length(sample["vector"])
    centres = {size: cluster_centres(units(sample["vector"].filter(pc.equal(lengths, size))),
                                     clusters) for size in lengths.unique().to_pylist()}

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.list_value_length(batch["vector"])
            for size in sizes.unique().to_pylist():
                part = batch.filter(pc.equal(sizes, size))
                homes = np.zeros((len(part), 1), int)  # lengths without a sample have one cluster
                if size in centres:
                    cosine = units(part["vector"]) @ centres[size].T
                    homes = np.sort(np.argsort(-cosine, 1, kind="stable")[:, :overlap], 1)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(homes.tolist(), pa.list_(pa.int32()))],
                    [*part.schema.names, "homes"])

    schema = "label string, id long, copies long, vector array<double>, homes array<int>"
    placed = materialized(rows.mapInArrow(nearest, schema)
                          .withColumn("cluster", F.explode("homes"))
                          .withColumn("dims", F.size("vector")), "clustered-vectors")
    sizes = (placed.groupBy("label", "dims", "cluster").count()
             .withColumn("slices", F.ceil(F.col("count") / GRAPH_ROWS).cast("int")).drop("count"))
    return (placed.join(sizes, ["label", "dims", "cluster"])
            .withColumn("slice", F.pmod(F.xxhash64("id"), F.col("slices")).cast("int")))


GRAPH = ["label", "dims", "cluster", "slice"]


def _with_graph(placed: DataFrame, degree: int, stretch: float) -> DataFrame:
    """The vectors with the ids of their neighbours in all their clusters as ``near``."""
    def build(members: pa.Table) -> pa.Table:
        ids = members["id"].to_numpy()
        graph = pruned_graph(units(members["vector"]), degree, stretch)
        return pa.table([members["id"], pa.array([ids[row[row >= 0]] for row in graph],
                                                 pa.list_(pa.int64()))], ["id", "near"])

    edges = placed.groupBy(*GRAPH).applyInArrow(build, "id long, near array<long>")
    united = edges.groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))
    return materialized(placed.join(united, "id"), "graph-vectors")


def _search(beam: int, least: float):
    """The function that links the vectors of one slice with those of another or its own."""
    def search(asked: pa.Table, members: pa.Table) -> pa.Table:
        names, kinds = ["id", "other", "links"], [pa.int64()] * 3
        if not len(asked) or not len(members):
            return pa.table([pa.array([], kind) for kind in kinds], names)
        members = members.sort_by("id")
        ids, rows = members["id"].to_numpy(), units(members["vector"])
        near = members["near"].combine_chunks()
        sizes = pc.list_value_length(near).to_numpy()
        graph = np.full((len(ids), max(1, sizes.max())), -1)
        ends = near.flatten().to_numpy()
        place = np.minimum(np.searchsorted(ids, ends), len(ids) - 1)
        column = np.arange(len(ends)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        graph[np.repeat(np.arange(len(ids)), sizes), column] = np.where(ids[place] == ends, place, -1)

        query_ids, queries = asked["id"].to_numpy(), units(asked["vector"])
        same = members["slice"][0].as_py() == asked["slice"][0].as_py()
        own = np.searchsorted(ids, query_ids) if same else np.full(len(query_ids), -1)
        homes, query_homes = (np.array(table["homes"].to_pylist()) for table in (members, asked))
        everyone, code = np.unique(np.concatenate((ids, query_ids)), return_inverse=True)
        of_row, of_query = code[:len(ids)], code[len(ids):]
        copies = np.empty(len(everyone), np.int64)
        copies[of_row], copies[of_query] = members["copies"].to_numpy(), asked["copies"].to_numpy()
        links, root = np.zeros(len(everyone), np.int64), np.arange(len(everyone))
        done = np.zeros((len(everyone), len(everyone)) if same else (0, 0), bool)
        for q, r in walk(queries, own, rows, graph, beam, least):
            # Of the clusters that two vectors share, the first one counts their link.
            mine, theirs = query_homes[q], homes[r]
            shared = (mine[:, :, None] == theirs[:, None, :]).any(2)
            first = np.where(shared, mine, np.iinfo(np.int32).max).min(1)
            counted = (first == members["cluster"][0].as_py()) & (ids[r] != query_ids[q])
            a, b = of_query[q[counted]], of_row[r[counted]]
            if same:  # a link may be found from either end
                codes = np.sort(np.minimum(a, b) * len(everyone) + np.maximum(a, b))
                a, b = np.divmod(codes[np.diff(codes, prepend=-1) > 0], len(everyone))
                new = ~done[a, b]
                a, b = a[new], b[new]
                done[a, b] = True
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            root = join_groups(root, a, b)
        linked = links > 0
        return pa.table([everyone[linked], everyone[root[linked]], links[linked]], names)
    return search


def vector_links(rows: DataFrame, least: float, overlap: int, beam: int, degree: int = 24,
                 stretch: float = 1.2) -> DataFrame:
    """``id, other, links`` for linked vectors of ``rows`` (``label, id, copies, vector``).

    A vector may have several rows, whose ``links`` add up and whose ``other`` ids, the
    smallest reachable in one graph, connect all that are linked.
    """
    placed = _with_graph(_placed(rows, overlap), degree, stretch)
    members = placed.withColumn("asking", F.explode(F.expr("sequence(0, slice)")))
    asked = (placed.withColumn("asked", F.explode(F.expr("sequence(slice, slices - 1)")))
             .drop("near"))
    return materialized(
        asked.groupBy("label", "dims", "cluster", "asked", "slice")
        .cogroup(members.groupBy("label", "dims", "cluster", "slice", "asking"))
        .applyInArrow(_search(beam, least), "id long, other long, links long"), "vector-links")


def audited_recall(rows: DataFrame, links: DataFrame, least: float, sample_rows: int = 1024) -> float:
    """The share of the links of ``sample_rows`` vectors that were found.

    The vectors with the lowest hashes of their ids are compared with all ``rows``.
    """
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(sample_rows).toArrow()
    groups = {}
    sizes = pc.list_value_length(sample["vector"])
    for label, size in set(zip(sample["label"].to_pylist(), sizes.to_pylist())):
        chosen = sample.filter(pc.and_(pc.equal(sample["label"], label), pc.equal(sizes, size)))
        groups[label, size] = chosen["id"].to_numpy(), units(chosen["vector"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = pa.table([batch["label"], pc.list_value_length(batch["vector"])],
                            ["label", "size"])
            for key in keys.group_by(["label", "size"]).aggregate([]).to_pylist():
                ids, asked = groups.get((key["label"], key["size"]), (np.empty(0, int), None))
                if len(ids):
                    part = batch.filter(pc.and_(
                        pc.equal(keys["label"].combine_chunks(), key["label"]),
                        pc.equal(keys["size"].combine_chunks(), key["size"])))
                    near = asked @ units(part["vector"]).T >= least
                    near &= ids[:, None] != part["id"].to_numpy()
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids), pa.array(near @ part["copies"].to_numpy())], ["id", "exact"])

    exact = rows.mapInArrow(count, "id long, exact long").groupBy("id").agg(F.sum("exact").alias("exact"))
    found = links.groupBy("id").agg(F.sum("links").alias("links"))
    total = exact.where("exact > 0").join(found, "id", "left").agg(
        F.sum("exact"), F.sum(F.coalesce("links", F.lit(0)))).first()
    return total[1] / total[0] if total[0] else 1.0


def near_duplicates(vectors: DataFrame, least: float = 0.98, overlap: int = 2, beam: int = 16,
                    target_recall: float = 0.95) -> DataFrame:
    """Vectors of equal ``label`` with a cosine of ``least`` or more, as links and groups.

    Returns one row per ``vec_id``: ``n_links``, the other vectors found that it is linked
    with directly; ``component_id``, the smallest id reachable over links; and ``kept``,
    true for one vector of each group. Links are found approximately: if the audit finds
    a smaller share of them than ``target_recall``, the search is repeated with twice the
    ``overlap`` and ``beam``. Null labels, and vectors that are null, empty, zero or hold
    null or non-finite components, link with nothing, and so do vectors of different
    length. Rows without an id are left out; of rows that share one, the smallest label
    and vector count. Equal vectors are searched once, however many there are.
    """
    values = F.col("embedding").cast("array<double>")
    rows = materialized(
        vectors.where("vec_id IS NOT NULL").groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(F.struct(F.col("label").cast("string").alias("label"), values.alias("vector")))
             .alias("row")).select("vec_id", "row.*"), "labelled-vectors")
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = rows.where(F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    distinct = materialized(usable.groupBy("label", "vector").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies")), "distinct-vectors")
    while True:
        links = vector_links(distinct.select("label", "id", "copies", "vector"), least, overlap, beam)
        recall = audited_recall(distinct.select("label", "id", "copies", "vector"), links, least)
        log.info("%.3f of the links found with overlap %d and beam %d", recall, overlap, beam)
        if recall >= target_recall or overlap >= MAX_CLUSTERS:
            break
        overlap, beam = 2 * overlap, 2 * beam

    groups = connected_components(links.select(F.col("id").alias("a"), F.col("other").alias("b")))
    found = (distinct.join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
             .join(groups, F.col("id") == F.col("node"), "left")
             .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1)
                     .alias("n_links"), F.coalesce("component", "id").alias("component")))
    component = F.coalesce("component", "vec_id")
    return rows.join(found, ["label", "vector"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"))

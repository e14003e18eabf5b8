"""Near-duplicate embeddings by small-world graphs per shard.

Vectors with equal labels are dealt into shards, and each shard gets a
navigable graph. The vectors of every shard search its own graph and those of
the later shards of their label, so each pair of shards is searched once. Beams
are widened until audits of made-up and of given vectors find their links.
Links are verified by cosine in double precision and joined into components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.components import connected_components
from postpulse.llm.vector_graph import SmallWorldGraph

SHARD_ROWS = 10_000
FIRST_BEAM = 16
WIDEST_BEAM = 256
# Vectors that each audit of a search draws, and the share of links it must find.
AUDITED = 256
LEAST_RECALL = 0.99
# Pairs that a block of a very large group compares at once.
BLOCK_PAIRS = 4_000_000


def _pack(array: np.ndarray) -> bytes:
    return np.ascontiguousarray(array).tobytes()


def build_shard(table: pa.Table) -> pa.Table:
    """One row per shard: its vectors, their nodes and numbers of copies, and the levels of its graph."""
    table = table.sort_by("node")
    vectors = np.array(table["unit"].to_pylist(), dtype=np.float64)
    graph = SmallWorldGraph(vectors)
    return pa.table({
        "label": table["label"][:1], "shard": table["shard"][:1], "dims": pa.array([vectors.shape[1]], pa.int32()),
        "nodes": [_pack(table["node"].to_numpy())], "copies": [_pack(table["copies"].to_numpy())],
        "vectors": [_pack(vectors)], "levels": [[_pack(level) for level in graph.levels]],
        "widths": pa.array([[level.shape[1] for level in graph.levels]], pa.list_(pa.int32()))})


def search_links(graph: SmallWorldGraph, exact: np.ndarray, queries: np.ndarray, least_cosine: float,
                 beam: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs (query row, graph node) found by the graph whose cosine is at least ``least_cosine``.

    Beams that fill up with links are widened. The third part holds the rows that
    fill even ``WIDEST_BEAM``; none of their pairs are given.
    """
    coarse, rows, width, found = queries.astype(np.float32), np.arange(len(queries)), min(beam, len(exact)), []
    while len(rows):
        ids, sims = graph.search(coarse[rows], width)
        full = (sims[:, -1] >= least_cosine - 1e-4) & (width < len(exact))
        row, place = np.nonzero((sims >= least_cosine - 1e-4) & ~full[:, None])
        found.append((rows[row], ids[row, place]))
        rows = rows[full]
        if width >= WIDEST_BEAM:
            break
        width = min(4 * width, len(exact))
    query, node = (np.concatenate(part) for part in zip(*found))
    true = np.concatenate([np.einsum("ij,ij->i", queries[query[i:i + 65536]], exact[node[i:i + 65536]]) >= least_cosine
                           for i in range(0, len(query), 65536)] or [np.zeros(0, dtype=bool)])
    return query[true], node[true], rows


def audited_beam(graph: SmallWorldGraph, exact: np.ndarray, least_cosine: float) -> int:
    """The first beam at which ``LEAST_RECALL`` of made-up near copies find the vector they come from.

    The copies lie just within ``least_cosine``, where links are hardest to find,
    so the audit holds as many true links in a table with few links as in any other.
    """
    draw = np.random.default_rng(len(exact))
    origin = draw.permutation(len(exact))[:AUDITED]
    aside = draw.normal(size=(len(origin), exact.shape[1]))
    aside -= np.einsum("ij,ij->i", aside, exact[origin])[:, None] * exact[origin]
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    cosine = min(1.0, least_cosine + 1e-6)
    copies, beam = cosine * exact[origin] + np.sqrt(1 - cosine ** 2) * aside, FIRST_BEAM
    while beam < len(exact):
        query, node, dense = search_links(graph, exact, copies, least_cosine, beam)
        if len(dense) + (origin[query] == node).sum() >= LEAST_RECALL * len(origin):
            break
        beam *= 2
    return beam


def find_links(graph: SmallWorldGraph, exact: np.ndarray, queries: np.ndarray,
               least_cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """:func:`search_links` with a beam wide enough for both audits.

    The second audit compares ``AUDITED`` queries, drawn beforehand, with all
    vectors of the graph. Where those are the queries themselves, each finds
    itself, and a link found from one side holds for both.
    """
    own = queries is exact
    audit = np.random.default_rng(len(queries)).permutation(len(queries))[:AUDITED]
    wanted = (queries[audit] @ exact.T >= least_cosine + 1e-12).sum(axis=1)
    beam = audited_beam(graph, exact, least_cosine)
    while True:
        query, node, dense = search_links(graph, exact, queries, least_cosine, beam)
        if own:
            itself = np.arange(len(queries))
            both = np.unique(np.concatenate((query * len(exact) + node, node * len(exact) + query, itself * (len(exact) + 1))))
            query, node = np.divmod(both, len(exact))
        complete = np.bincount(query, minlength=len(queries))[audit] >= wanted
        if beam >= len(exact) or (complete | np.isin(audit, dense)).all():
            return query, node, dense
        beam *= 4


def unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of the places ``a`` and ``b``; ``root`` holds the first place of every place's group."""
    while len(apart := np.flatnonzero(root[a] != root[b])):
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root[:] = root[root]


def count_links(graph: SmallWorldGraph, exact: np.ndarray, queries: np.ndarray, copies: np.ndarray, asking: np.ndarray,
                least_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Number of links of each query and then each graph vector, and the first place of the group each belongs to.

    ``copies`` and ``asking`` say how many rows stand behind each graph vector
    and query. Where both are the same vectors they are counted once. Queries
    within very large groups of near copies are compared in blocks, which give
    counts and groups without a list of pairs.
    """
    own = queries is exact
    shift = 0 if own else len(queries)
    query, node, dense = find_links(graph, exact, queries, least_cosine)
    links, root = np.zeros(shift + len(exact)), np.arange(shift + len(exact))
    compared = np.zeros(len(links), dtype=bool)
    compared[dense] = True
    left = ~compared[query] & ~(own & compared[shift + node])
    query, node = query[left], node[left]
    links += np.bincount(query, weights=copies[node], minlength=len(links))
    if not own:
        links += np.bincount(shift + node, weights=asking[query], minlength=len(links))
    unite(root, query, shift + node)
    step = max(1, BLOCK_PAIRS // len(exact))
    for i in range(0, len(dense), step):
        rows = dense[i:i + step]
        near = queries[rows] @ exact.T >= least_cosine
        links[rows] += near @ copies
        links[shift:] += np.where(own & compared[shift:], 0, asking[rows] @ near)
        row, node = np.nonzero(near)
        unite(root, rows[row], shift + node)
    return links.astype(np.int64), root


def _search_pairs(least_cosine: float):
    """Search the vectors of one shard in another, giving each its number of links and the least node it reaches."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                nodes, copies, asked, asking = (np.frombuffer(row[name], dtype=np.int64)
                                                for name in ("nodes", "copies", "query_nodes", "query_copies"))
                exact = np.frombuffer(row["vectors"]).reshape(len(nodes), -1)
                levels = [np.frombuffer(level, dtype=np.int32).reshape(-1, width)
                          for level, width in zip(row["levels"], row["widths"])]
                own = row["query_shard"] == row["shard"]
                queries = exact if own else np.frombuffer(row["query_vectors"]).reshape(len(asked), -1)
                links, root = count_links(SmallWorldGraph(exact, levels), exact, queries, copies, asking, least_cosine)
                names = nodes if own else np.concatenate((asked, nodes))
                least = names.copy()
                np.minimum.at(least, root, names)
                least = least[root]
                told = (links > 0) | (least < names)
                yield pa.record_batch([pa.array(names[told]), pa.array(links[told]), pa.array(least[told])],
                                      names=["node", "links", "least"])

    return search


def near_vectors(embeddings: DataFrame, least_cosine: float = 0.93) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row.

    Two vectors are linked when their labels are equal and not null and their
    cosine is at least ``least_cosine``. ``n_links`` counts the other vectors
    linked directly, ``component_id`` is the smallest ``vec_id`` reachable.
    Vectors that are null, empty, zero or hold null or non-finite components, and
    rows without an id, link with nothing; so do vectors of different lengths.
    Equal vectors enter the graphs once, with their number. Rows that share an id
    but not their label or vector are linked each for itself.
    """
    values = F.transform("embedding", lambda x: x.cast("double"))
    norm = F.sqrt(F.aggregate("values", F.lit(0.0), lambda total, x: total + x * x))
    rows = embeddings.select("vec_id", "label", values.alias("values")).withColumn("norm", norm)
    finite = (F.col("norm") > 0) & (F.col("norm") < float("inf"))  # false for null and NaN
    usable = F.coalesce(finite & F.col("label").isNotNull() & F.col("vec_id").isNotNull(), F.lit(False))
    unit = F.when(usable, F.transform("values", lambda x: x / F.col("norm")))
    rows = rows.select("vec_id", "label", unit.alias("unit"), F.md5(F.to_json(F.struct(unit.alias("u")))).alias("key")).checkpoint()
    good = rows.where(F.col("unit").isNotNull())
    distinct = (good.groupBy("label", "key").agg(F.count("*").alias("copies"), F.min(F.struct("vec_id", "unit")).alias("first"))
                .select("label", "key", "copies", "first.*", F.size("first.unit").alias("dims"))
                .withColumn("node", F.monotonically_increasing_id()).checkpoint())
    sizes = distinct.groupBy("label", "dims").agg(F.ceil(F.count("*") / SHARD_ROWS).cast("int").alias("shards"))
    dealt = (distinct.join(sizes, ["label", "dims"])
             .withColumn("shard", F.pmod(F.xxhash64("vec_id", "key"), "shards").cast("int"))
             .select(F.col("label").cast("string"), "dims", "shard", "node", "copies", "unit"))
    shards = (dealt.groupBy("label", "dims", "shard").applyInArrow(
        lambda table: build_shard(table), "label string, shard int, dims int, nodes binary, copies binary, vectors binary, "
        "levels array<binary>, widths array<int>").checkpoint())
    asking = shards.select("label", "dims", *[F.col(name).alias(f"query_{name}") for name in ("shard", "nodes", "copies", "vectors")])
    pairs = shards.join(asking, ["label", "dims"]).where("query_shard <= shard").repartition(F.xxhash64("nodes", "query_nodes"))
    found = pairs.mapInArrow(_search_pairs(least_cosine), "node long, links long, least long").checkpoint()
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    components = (connected_components(found.select(F.col("node").alias("a"), F.col("least").alias("b")))
                  .withColumnRenamed("component", "group"))
    grouped = (distinct.select("label", "key", "vec_id", "node").join(counts, "node", "left").join(components, "node", "left")
               .withColumn("group", F.coalesce("group", "node")))
    least = grouped.groupBy("group").agg(F.min("vec_id").alias("component"))
    named = (grouped.join(least, "group")
             .select(F.col("label").alias("of_label"), F.col("key").alias("of_key"), "links", "component"))
    same = (F.col("label") == F.col("of_label")) & (F.col("key") == F.col("of_key")) & F.col("unit").isNotNull()
    return (rows.join(named, same, "left")
            .select("vec_id", F.coalesce(F.col("links") - 1, F.lit(0)).alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))

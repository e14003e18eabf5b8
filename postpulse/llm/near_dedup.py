"""Near-duplicate documents by min-max hashing and exact confirmation.

Each document is a set of word shingles. Under every permutation both the
smallest and the largest hash are kept, which halves the hash evaluations for a
signature of given length. Documents whose signatures agree in a band are
candidates. Within each band's bucket, documents are compared by signature with
a few leaders instead of with each other; the groups so formed are then
confirmed on the full shingle sets, block by block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.components import connected_components, star_links
from postpulse.llm.hashing import mix, word_hashes

# A pair at similarity 0.8 misses all 36 bands of six values once in 60,000 times.
BANDS, BAND_ROWS = 36, 6
PERMUTATIONS = BANDS * BAND_ROWS // 2
# Estimated similarity at which a leader stands for a document, and at which they may share a group.
# The second allows for links of documents that the leader stands for.
COVERED, GROUPED = 0.75, 0.5
BLOCK = 1000

_random = np.random.default_rng(7)
_FACTORS = _random.integers(1, 2**63, PERMUTATIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BAND_FACTORS = _random.integers(1, 2**63, (BANDS, BAND_ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: str, shingle_words: int) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles; a shorter text is one shingle, one without words none."""
    words = word_hashes(text.encode("utf-8", "replace"))
    length = min(shingle_words, len(words))
    if not length:
        return words
    mixed = np.zeros(len(words) - length + 1, dtype=np.uint64)
    for i in range(length):
        mixed = mix(mixed + words[i:len(words) - length + 1 + i])
    return np.unique(mixed)


def signature(shingles: np.ndarray) -> np.ndarray:
    """Smallest and largest hash under each permutation, taken over slices of the set to bound memory."""
    low = np.full(PERMUTATIONS, 2**64 - 1, dtype=np.uint64)
    high = np.zeros(PERMUTATIONS, dtype=np.uint64)
    for i in range(0, len(shingles), 2048):
        hashes = shingles[i:i + 2048, None] * _FACTORS
        np.minimum(low, hashes.min(axis=0), out=low)
        np.maximum(high, hashes.max(axis=0), out=high)
    return np.column_stack((low, high)).ravel()


def _sign(documents: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id``, ``text_key``, ``n_shingles``, ``set_key`` (digest of the set), ``bands`` and ``sketch`` (a byte per value)."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, keys, bands, sketches = [], [], [], []
            for text in batch.column(1):
                shingles = shingle_set(text.as_py() or "", shingle_words)
                values = signature(shingles)
                counts.append(len(shingles))
                keys.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                bands.append(mix((values.reshape(BANDS, BAND_ROWS) * _BAND_FACTORS).sum(axis=1, dtype=np.uint64)))
                sketches.append((values >> np.uint64(24)).astype(np.uint8).tobytes())
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(bands) + 1, dtype=np.int32) * BANDS),
                                             pa.array(np.concatenate(bands).view(np.int64) if bands else [], pa.int64()))
            yield pa.record_batch([batch.column(0), pa.array(counts, pa.int64()), pa.array(keys, pa.binary()), lists,
                                   pa.array(sketches, pa.binary()), batch.column(2)],
                                  names=["doc_id", "n_shingles", "set_key", "bands", "sketch", "text_key"])

    return documents.select(F.col("doc_id").cast("long"), "text", F.md5("text")).mapInArrow(
        sign, "doc_id long, n_shingles long, set_key binary, bands array<long>, sketch binary, text_key string")


def _with_leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group the members of each bucket around leaders, reading buckets in a stream.

    A member that no leader of its bucket stands for becomes a leader. Only
    leaders are kept, so a bucket of any size needs little memory.
    """
    bucket, leaders = None, []
    for batch in batches:
        buckets = batch.column(0).to_numpy(zero_copy_only=False)
        docs = batch.column(1).to_numpy(zero_copy_only=False)
        sketches = np.frombuffer(b"".join(batch.column(2).to_pylist()), dtype=np.uint8).reshape(len(docs), -1)
        bounds = np.concatenate(([0], np.flatnonzero(np.diff(buckets)) + 1, [len(docs)]))
        a, b = [], []
        for start, end in zip(bounds[:-1], bounds[1:]):
            if start == end:
                continue
            if buckets[start] != bucket:
                bucket, leaders = buckets[start], []
            ids, rows = docs[start:end], sketches[start:end]
            open_rows = np.ones(len(ids), dtype=bool)

            def compare(leader: int, sketch: np.ndarray) -> None:
                alike = (rows == sketch).mean(axis=1)
                open_rows[alike >= COVERED] = False
                near = ids[(alike >= GROUPED) & (ids != leader)]
                a.append(near)
                b.append(np.full(len(near), leader))

            for leader in leaders:
                compare(*leader)
            while open_rows.any():
                first = int(open_rows.argmax())
                leaders.append((ids[first], rows[first].copy()))
                open_rows[first] = False
                compare(*leaders[-1])
        if a:
            found = star_links(np.concatenate(a), np.concatenate(b))
            yield pa.record_batch([pa.array(ids, pa.int64()) for ids in found], names=["a", "b"])


def confirmed_links(docs: np.ndarray, blocks: np.ndarray, sets: list[np.ndarray], least_percent: int) -> np.ndarray:
    """For each document, the smallest one it reaches by exact links within these rows.

    Shared shingles of all pairs are counted at once by multiplying the
    document-by-shingle matrix with itself, in slices of shingles that at least
    two documents hold. With rows of two blocks, only links between them count.
    """
    sizes = np.array([len(s) for s in sets])
    shingles, column, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = holders > 1
    place = np.cumsum(shared) - 1
    row, column = row[shared[column]], place[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for first in range(0, int(shared.sum()), 4096):
        part = slice(*np.searchsorted(column, (first, first + 4096)))
        held = np.zeros((len(sets), 4096), dtype=np.float32)
        held[row[part], column[part] - first] = 1
        common += held @ held.T
    linked = 100 * common >= least_percent * (sizes[:, None] + sizes[None, :] - common)
    if blocks.min() != blocks.max():
        linked &= blocks[:, None] != blocks[None, :]
    np.fill_diagonal(linked, True)
    least = docs.copy()
    while True:
        lower = np.where(linked, least[None, :], np.iinfo(np.int64).max).min(axis=1)
        if (lower == least).all():
            return least
        least = lower


def _confirm(groups: DataFrame, documents: DataFrame, shingle_words: int, least_percent: int) -> DataFrame:
    """Links ``(a, b)`` that hold on full sets, between nodes of groups ``(doc_id, set_key, node, component)``.

    A group beyond ``BLOCK`` documents is cut into blocks, and each pair of
    blocks is confirmed by a task of its own.
    """

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set(text.as_py() or "", shingle_words).tobytes() for text in batch.column(4)]
            same = [hashlib.blake2b(s, digest_size=16).digest() == k.as_py() for s, k in zip(found, batch.column(1))]
            yield pa.record_batch([batch.column(2), batch.column(3), pa.array(found, pa.binary())],
                                  names=["node", "component", "shingles"]).filter(pa.array(same, pa.bool_()))

    def confirm(table: pa.Table) -> pa.Table:
        docs = table["node"].to_numpy()
        least = confirmed_links(docs, table["block"].to_numpy(),
                                [np.frombuffer(s, dtype=np.uint64) for s in table["shingles"].to_pylist()], least_percent)
        return pa.table({"a": docs[least < docs], "b": least[least < docs]})

    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("n_blocks"))
    members = (groups.join(documents.select(F.col("doc_id").cast("long"), "text"), "doc_id")
               .select("doc_id", "set_key", "node", "component", "text")
               .mapInArrow(sets, "node long, component long, shingles binary").dropDuplicates(["node"])
               .join(sizes, "component")
               .withColumn("block", F.pmod(F.xxhash64("node"), "n_blocks").cast("int"))
               .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))))
    return (members.groupBy("component", F.least("block", "with"), F.greatest("block", "with"))
            .applyInArrow(lambda table: confirm(table), "a long, b long"))


def _marked(documents: DataFrame, shingle_words: int, least_percent: int) -> DataFrame:
    """The columns of ``near_duplicates``, and ``text_key``.

    Each distinct set is a node of its own, since an id may stand on rows with different texts.
    """
    signed = _sign(documents, shingle_words).checkpoint()
    filled = signed.where("n_shingles > 0 and doc_id is not null")
    classes = filled.groupBy("set_key").agg(F.min("doc_id").alias("least"))
    alone = (filled.join(classes, "set_key").where("doc_id = least").dropDuplicates(["doc_id", "set_key"])
             .select(F.monotonically_increasing_id().alias("node"), "doc_id", "set_key", "bands", "sketch").checkpoint())
    banded = alone.select("node", F.explode("bands").alias("bucket"))
    crowded = banded.groupBy("bucket").count().where("count > 1").select("bucket")
    candidates = (banded.join(crowded, "bucket").join(alone.select("node", "sketch", F.xxhash64("set_key").alias("order")), "node")
                  .select("bucket", "node", "sketch", "order").repartition("bucket")
                  .sortWithinPartitions("bucket", F.xxhash64("bucket", "order")))
    near = _with_heads(connected_components(candidates.mapInArrow(_with_leaders, "a long, b long")))
    groups = alone.select("doc_id", "set_key", "node").join(near, "node")
    linked = _with_heads(connected_components(_confirm(groups, documents, shingle_words, least_percent)))
    members = linked.join(alone.select("node", "doc_id", "set_key"), "node")
    firsts = members.groupBy("component").agg(F.min(F.struct("doc_id", "set_key")).alias("first"))
    named = (classes.join(members.join(firsts, "component").select("set_key", "first"), "set_key", "left")
             .select("set_key", F.coalesce("first.doc_id", "least").alias("component"), F.coalesce("first.set_key", "set_key").alias("first_key")))
    grouped = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    return (signed.select("doc_id", "text_key", "n_shingles", "set_key").join(named, "set_key", "left")
            .select("doc_id", "text_key", "n_shingles", F.when(grouped, F.col("component")).otherwise(F.col("doc_id")).alias("component_id"),
                    (~grouped | (F.col("doc_id") == F.col("component")) & (F.col("set_key") == F.col("first_key"))).alias("kept")))


def _with_heads(components: DataFrame) -> DataFrame:
    """``node`` and ``component``, with a row for the node that names each component."""
    return components.select("node", "component").union(components.select("component", "component").distinct())


def near_duplicates(documents: DataFrame, shingle_words: int = 5, least_percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    Documents are linked when their shingle sets share at least
    ``least_percent`` percent of their union. ``component_id`` is the smallest
    ``doc_id`` reachable by links, and that document is kept; where the id stands
    on several of the group's texts, one of them. Null, empty and
    blank texts have no shingles and link with nothing; a row without an id
    joins no group and is kept. Rows that repeat an id share its component when
    their sets are alike.
    """
    return _marked(documents, shingle_words, least_percent).drop("text_key")


def keep_one_of_each(documents: DataFrame, shingle_words: int = 5, least_percent: int = 80) -> DataFrame:
    """One document of each near-duplicate group, columns unchanged.

    Rows that repeat a kept ``doc_id`` with the same text are reduced to one;
    rows without an id stay.
    """
    dropped = (_marked(documents, shingle_words, least_percent).where("not kept")
               .select(F.col("doc_id").alias("dropped_id"), F.col("text_key").alias("dropped_text")).distinct())
    kept = documents.join(dropped, (F.col("doc_id") == F.col("dropped_id")) & (F.md5("text") == F.col("dropped_text")), "left_anti")
    numbered = kept.withColumn("_row", F.when(F.col("doc_id").isNull(), F.uuid()))
    return numbered.withColumn("_text_key", F.md5("text")).dropDuplicates(["doc_id", "_text_key", "_row"]).drop("_row", "_text_key")

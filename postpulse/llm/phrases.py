"""Phrases: word sequences that stand together far more often than their parts would by chance.

Each shard of the documents is read into a count automaton: its word sequences
are sorted, and walking them in order opens a state wherever a sequence leaves
the path of the one before; a state's weight is the number of sequences that pass
it, so that the path to a state is a phrase and its weight the phrase's count. As
rows ``(lang, phrase, n)``, the automata of all shards are united by adding up the
weights of equal paths, range by range of their prefixes.

Long sequences cost little, because every pair inside a frequent phrase is itself
frequent: a first round counts words and pairs, a second follows longer sequences
only through frequent pairs. Those are kept in a bit table of fixed size, whose
false alarms add rows to the second round but never change a count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.llm.hashing import mix
from postpulse.plans.common import store

LONGEST = 5
WEIGHTS = "lang string, phrase string, n long"

# Words that one automaton takes in, and bits of the table of frequent pairs (8 MB).
SHARD_WORDS = 1 << 21
PAIR_BITS = 1 << 26

# A-Z in lower case, tabs as spaces, and every character that ends a piece as a line feed.
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz \n\n\n\n\n\n\n\n\n")


def _word_ids(texts: list[str]) -> tuple[pa.Array, np.ndarray]:
    """The distinct words of ``texts`` and, word by word, their places in that list; -1 stands between pieces."""
    plain = "\n".join(texts).encode().translate(_PLAIN).replace(b"\n", b" \n ")
    found = pa.array(plain.split(b" "), pa.large_binary()).dictionary_encode()
    ids, words = found.indices.to_numpy(), found.dictionary
    gap = pc.index(words, pa.scalar(b"\n", pa.large_binary())).as_py()
    empty = pc.index(words, pa.scalar(b"", pa.large_binary())).as_py()
    ids = ids[ids != empty]
    return words, np.where(ids == gap, -1, ids)


class Shard:
    """Word sequences of one language, gathered up to a bound and turned into a count automaton."""

    def __init__(self, lang: str):
        self.lang, self.texts, self.size = lang, [], 0

    def add(self, text: str) -> None:
        self.texts.append(text)
        self.size += len(text)

    def automaton(self, frequent_pairs: np.ndarray | None) -> Iterator[pa.RecordBatch]:
        """States of one and two words, or with ``frequent_pairs`` those of three and more words through them."""
        words, ids = _word_ids(self.texts)
        ids = np.concatenate((ids, np.full(LONGEST, -1, ids.dtype)))
        starts = np.flatnonzero(ids >= 0)
        if frequent_pairs is None:
            yield self._rows(pa.array([b""], pa.large_binary()), np.array([len(starts)]))
            reach = np.where(ids[starts + 1] >= 0, 2, 1)
            depths = range(1, 3)
        else:
            hashes = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in words.to_pylist()), np.uint64, len(words))
            pair = (ids[:-1] >= 0) & (ids[1:] >= 0)
            pair[pair] = has_pair(frequent_pairs, pair_slots(hashes[ids[:-1][pair]], hashes[ids[1:][pair]]))
            pair = np.concatenate((pair, np.zeros(LONGEST, bool)))
            reach, open_path = np.ones(len(starts), int), np.ones(len(starts), bool)
            for step in range(LONGEST - 1):
                open_path &= pair[starts + step]
                reach += open_path
            starts, reach = starts[reach > 2], reach[reach > 2]
            depths = range(3, LONGEST + 1)
        # Sequences in order, cut where their path ends.
        paths = np.stack([np.where(reach > k, ids[np.minimum(starts + k, len(ids) - 1)], -1)
                          for k in range(depths[-1])]) if len(starts) else np.empty((depths[-1], 0), int)
        paths = paths[:, np.lexsort(paths[::-1])]
        leaves = np.zeros(paths.shape[1], bool)
        leaves[:1] = True
        for depth in range(1, depths[-1] + 1):
            word = paths[depth - 1]
            leaves[1:] |= word[1:] != word[:-1]
            if depth not in depths:
                continue
            state = np.flatnonzero(leaves)
            weight = np.diff(np.append(state, paths.shape[1]))[word[state] >= 0]
            state = state[word[state] >= 0]
            parts = [words.take(pa.array(paths[k][state])) for k in range(depth)]
            yield self._rows(pc.binary_join_element_wise(*parts, pa.scalar(b" ", pa.large_binary())), weight)

    def _rows(self, phrases: pa.Array, weights: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.repeat(self.lang, len(phrases)), phrases.cast(pa.large_string()).cast(pa.string()),
             pa.array(weights.astype(np.int64))], ["lang", "phrase", "n"])


def pair_slots(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Two places in the bit table for each pair of word hashes."""
    both = mix(first * np.uint64(3) + second)
    return np.stack((both % np.uint64(PAIR_BITS), (both >> np.uint64(32)) % np.uint64(PAIR_BITS))).astype(np.int64)


def has_pair(table: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Whether all places of each pair are set in ``table``."""
    return ((table[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1).all(axis=0)


def shard_weights(documents: DataFrame, shard_words: int, frequent_pairs=None) -> DataFrame:
    """``(lang, phrase, n)``: the states of every shard's automaton (see :meth:`Shard.automaton`). The empty phrase
    stands for the start, whose weight is the number of words. A shard is closed at about ``shard_words`` words."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = None if frequent_pairs is None else np.frombuffer(frequent_pairs.value, np.uint8)
        shards: dict[str, Shard] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                shard = shards.setdefault(lang, Shard(lang))
                shard.add(text)
                if sum(s.size for s in shards.values()) >= 4 * shard_words:
                    for full in shards.values():
                        yield from full.automaton(pairs)
                    shards.clear()
        for shard in shards.values():
            yield from shard.automaton(pairs)

    rows = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(build, WEIGHTS)


def pair_table(frequent: DataFrame) -> bytes:
    """The bit table of all phrases of two words in ``frequent``; its size does not depend on their number."""
    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [p.encode().split(b" ") for p in batch["phrase"].to_pylist()]
            hashes = np.array([[xxhash.xxh3_64_intdigest(w) for w in pair] for pair in words], np.uint64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(pair_slots(hashes[:, 0], hashes[:, 1]).ravel())], ["slot"])

    pairs = frequent.where(F.size(F.split("phrase", " ")) == 2).select("phrase")
    set_bits = (pairs.mapInArrow(slots, "slot long").groupBy(F.expr("slot div 64").alias("at"))
                .agg(F.expr("bit_or(shiftleft(1L, cast(slot % 64 as int)))").alias("bits")).toArrow())
    table = np.zeros(PAIR_BITS // 64, np.int64)
    table[set_bits["at"].to_numpy()] = set_bits["bits"].to_numpy()
    return table.tobytes()


def united(weights: DataFrame, least: int, name: str) -> DataFrame:
    """Add up the weights of equal phrases over all shards, each range of phrases in a task of its own, and store
    those of ``least`` and more, and the start state."""
    spark = weights.sparkSession
    # The shards are stored first: finding the ranges reads them once more.
    total = (store(spark, weights, f"{name}_shards").repartitionByRange("lang", "phrase")
             .groupBy("lang", "phrase").agg(F.sum("n").alias("n")))
    return store(spark, total.where((F.col("n") >= least) | (F.col("phrase") == "")), name)


def frequent_phrases(documents: DataFrame, least: int = 100, shard_words: int = SHARD_WORDS) -> DataFrame:
    """``(lang, phrase, n)``: how often each phrase of up to five words occurs in its language, where at least
    ``least`` times. The empty phrase has the number of all words. Null text is empty and null ``lang`` is "und"."""
    spark = documents.sparkSession
    short = united(shard_weights(documents, shard_words), least, "short_phrases")
    pairs = spark.sparkContext.broadcast(pair_table(short))
    return short.unionByName(united(shard_weights(documents, shard_words, pairs), least, "long_phrases"))


def scored_phrases(frequent: DataFrame) -> DataFrame:
    """Phrases of two and more words with their score, from :func:`frequent_phrases`.

    Cutting a phrase of count a in two parts of counts l and r scores 1000 * a *
    n / (l * r), rounded down, where n counts the language's words; the cut with
    the lowest score counts, the first of equals. Both parts are looked up in the
    counts, where they must be, being at least as frequent as the whole.
    """
    words = F.split("phrase", " ")
    counted = frequent.where("phrase != ''").select("lang", "phrase", "n")
    totals = frequent.where("phrase = ''").groupBy("lang").agg(F.sum("n").alias("n"))
    cut = (counted.withColumnRenamed("n", "a").withColumn("words", words).where(F.size("words") > 1)
           .withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
           .select("lang", "phrase", "a", "k", F.array_join(F.slice("words", 1, F.col("k")), " ").alias("first"),
                   F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ").alias("rest")))
    parts = (cut.join(counted.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
             .join(counted.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
             .join(totals, "lang"))
    exact = "cast(1000 * cast(a as decimal(17,0)) * cast(n as decimal(17,0)) as decimal(38,0)) div " \
            "(cast(l as decimal(18,0)) * cast(r as decimal(18,0)))"
    return (parts.withColumn("score", F.expr(exact)).groupBy("lang", "phrase", "a", "n")
            .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def without_fragments(scored: DataFrame) -> DataFrame:
    """Phrases that also stand outside every longer phrase: those that occur no more often than one holding them go."""
    words = F.split("phrase", " ")
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.size("words") - 1), lambda length: F.transform(
        F.sequence(F.lit(1), F.size("words") - length + 1), lambda at: F.array_join(F.slice("words", at, length), " "))))
    held = (scored.select("lang", "a", words.alias("words")).where(F.size("words") > 2)
            .select("lang", "a", F.explode(inner).alias("phrase")).groupBy("lang", "phrase").agg(F.max("a").alias("held")))
    return (scored.join(held, ["lang", "phrase"], "left")
            .where(F.col("held").isNull() | (F.col("held") < F.col("a"))).drop("held"))


def top_phrases(documents: DataFrame, least: int = 100, top: int = 2000, shard_words: int = SHARD_WORDS) -> DataFrame:
    """The ``top`` phrases of each language by score: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    Words are what stands between spaces and tabs, A-Z in lower case; no phrase
    crosses ``.,;:!?`` or a line end. Repeated rows count again. Equal scores go
    by count, then by phrase. Documents without frequent phrases give no rows.
    """
    scored = scored_phrases(frequent_phrases(documents, least, shard_words))
    best = without_fragments(store(documents.sparkSession, scored, "scored_phrases"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))

"""Token ids in ORC files, ordered by document.

ORC packs the ids with its integer run-length encoding, cuts each file into
stripes that separate tasks can read, and keeps row indexes and a Bloom filter
on ``doc_id``, so a reader looking for some documents skips the rest.
"""

from __future__ import annotations

import functools
import re
import zlib
from array import array
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from postpulse.functions.lookup import broadcast_if_bounded
from postpulse.llm.words import LONGEST_REMEMBERED

SLICE_CHARS = 1_000_000
STRIPE_BYTES = 16 * 1024 * 1024

# Bounds on a task's memory: words that an encoder remembers (about 60 MB) and documents handed over at a time.
WORDS_KEPT = 300_000
BATCH_DOCUMENTS = 1000


# A word of Latin letters, and marks at the end of a word.
PLAIN_WORD = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
END_MARKS = re.compile(rb"([!-/:-@\[-`{-~]+) ")

# The bytes of texts in Latin-1 that hold only ASCII characters and letters, and their lower case with spaces for line breaks.
PLAIN_BYTES = bytes([10, *range(32, 127), *(c for c in range(0xC0, 0x100) if c not in b"\xd7\xf7")])
LOWER_BYTES = bytes(32 if c == 10 else ord(chr(c).lower()) if c in PLAIN_BYTES else c for c in range(256))


class RecentWords(dict):
    """Results of a function of a word, for about the last ``WORDS_KEPT`` words used. When half of them are new, the
    older half goes; very long words are not kept."""

    def __init__(self, function: Callable[[str], bytes]):
        super().__init__()
        self._function, self._older = function, {}

    def __missing__(self, word: str) -> bytes:
        result = self._older.get(word)
        if result is None:
            result = self._function(word)
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= WORDS_KEPT // 2:
                self._older = dict(self)
                self.clear()
            self[word] = result
        return result


class WordEncoder:
    """Encodes texts with a lower-casing tokenizer that keeps words, and the marks after them, apart: each distinct word once.

    Plain words go straight to the tokenizer's model, which saves three quarters
    of the time; everything else takes its whole chain. Plain texts are put in
    lower case, with a space before end marks, so that they hold fewer distinct words.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._model = self._tokenizer.model
        letters = {c: self._tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"}
        self._byte_letters = str.maketrans(letters)
        self._added = [token.content.lower() for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._words = RecentWords(self._word)
        probe = "Some words\nand, Élan (it's)...  'more'?! 4.5% x_ "
        if self.encode(probe) != self._whole_chain(probe):
            raise ValueError("the tokenizer must lower-case, drop white space and keep words and marks apart")

    def _whole_chain(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _word(self, word: str) -> bytes:
        if not PLAIN_WORD.fullmatch(word):
            return self._whole_chain(word)
        tokens = self._model.tokenize(word.lower().translate(self._byte_letters))
        return array("I", [token.id for token in tokens]).tobytes()

    def _with_fewer_words(self, text: str) -> str:
        """A text with the same ids; other than plain texts, and those with one of the tokenizer's added tokens, stay as they are."""
        try:
            packed = text.encode("latin-1")
        except UnicodeEncodeError:
            return text
        if packed.translate(None, PLAIN_BYTES):
            return text
        lowered = packed.translate(LOWER_BYTES)
        if any(token in lowered.decode("latin-1") for token in self._added):
            return text
        return END_MARKS.sub(rb" \1 ", lowered + b" ").decode("latin-1")

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        return b"".join(map(self._words.__getitem__, self._with_fewer_words(text).replace("\n", " ").split(" ")))


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs that run inside hand documents to Python at most ``BATCH_DOCUMENTS`` at a time."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(int(before), BATCH_DOCUMENTS) if int(before) > 0 else BATCH_DOCUMENTS))
    try:
        yield
    finally:
        spark.conf.set(name, before)


@functools.lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> WordEncoder:
    return WordEncoder(tokenizer_json)


def write_token_files(documents: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Write every document's ids, followed by ``end_id``, to ORC files under ``path``.

    Files hold ascending ranges of ``doc_id`` (null first; rows sharing an id in
    the order of their text's hash), numbered by ``shard``. ``shard_start``
    counts the ids before the document in its shard. Null and empty texts give
    the end id alone.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    end = np.array([end_id], dtype="<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, start = _encoder(tokenizer_json), TaskContext.get().partitionId(), 0

        def packed(doc_ids: list, encoded: list[bytes]) -> pa.RecordBatch:
            nonlocal start
            sizes = np.array([len(x) // 4 for x in encoded], dtype=np.int64)
            offsets = np.concatenate(([0], np.cumsum(sizes)))
            lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)),
                                             pa.array(np.frombuffer(b"".join(encoded), dtype="<i4")))
            starts = start + offsets[:-1]
            start += int(offsets[-1])
            return pa.record_batch(
                [pa.array(doc_ids, pa.int64()), pa.array(np.full(len(doc_ids), shard, dtype=np.int32)),
                 pa.array(starts), pa.array(sizes), lists],
                names=["doc_id", "shard", "shard_start", "n_tokens", "ids"])

        for batch in batches:
            doc_ids, encoded, held = [], [], 0
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                text = text.as_py() or ""
                doc_ids.append(doc_id.as_py())
                encoded.append(encoder.encode(text) + end)
                held += len(text)
                if held >= SLICE_CHARS:
                    yield packed(doc_ids, encoded)
                    doc_ids, encoded, held = [], [], 0
            if doc_ids:
                yield packed(doc_ids, encoded)

    order = ["doc_id", "tie"]
    with small_batches(documents.sparkSession):
        (documents.select("doc_id", "text", F.xxhash64("text").alias("tie"))
         .repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text")
         .mapInArrow(encode, "doc_id long, shard int, shard_start long, n_tokens long, ids array<int>")
         .write.option("orc.bloom.filter.columns", "doc_id").option("orc.stripe.size", STRIPE_BYTES)
         .option("compression", "zstd").orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``.

    A filter on ``doc_id`` reaches the files, which skip stripes by their
    indexes and Bloom filters.
    """
    stored = spark.read.schema("doc_id long, shard int, shard_start long, n_tokens long, ids array<int>").orc(path)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = (stored.groupBy("shard").agg(F.sum("n_tokens").alias("tokens"))
              .select("shard", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("before")))
    return stored.join(broadcast_if_bounded(shards), "shard").select("doc_id", (F.col("before") + F.col("shard_start")).alias("start"),
                                               "n_tokens", "ids")


def with_checksums(tokens: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``: the CRC-32 of the ids as little-endian 32-bit integers."""

    def checksum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(3)
            ids = lists.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)
            ends = lists.offsets.to_numpy()
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.record_batch([*batch.columns[:3], pa.array(sums, pa.int64())],
                                  names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.select("doc_id", "start", "n_tokens", "ids").mapInArrow(
        checksum, "doc_id long, start long, n_tokens long, ids_crc32 long")

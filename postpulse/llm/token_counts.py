"""Exact token counts at every prefix of a text.

In byte-pair encoding, the tokens of a text without its last token are the
tokens of the shorter text. The count at a position is therefore one more than
the count where its last token starts, and one pass of dynamic programming
gives the exact count at every prefix. Truncation and budget questions are then
lookups in the stored counts, with no text encoded again.

Pieces never reach past a space, so the pass runs once for each distinct word;
a text's counts are its words' counts added up.
"""

from __future__ import annotations

import functools
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from postpulse.llm.words import LONGEST_REMEMBERED, REMEMBERED, Remembered

SPACE = "▁"
# Characters handed back to Spark at once.
SLICE_CHARS = 2_000_000


class _Neighbours(dict):
    """Whether two pieces, given by their ids, are encoded as just these two when side by side."""

    def __init__(self, model: SentencePieceProcessor):
        super().__init__()
        self._model = model

    def __missing__(self, pair: tuple[int, int]) -> bool:
        if len(self) >= REMEMBERED:
            self.clear()
        # The line break, which never merges, keeps the model's leading space away.
        text = "\n" + "".join(map(self._model.id_to_piece, pair))
        self[pair] = apart = self._model.encode(text)[2:] == [*pair]
        return apart


class PrefixCounter:
    """Token counts of all prefixes under one sentencepiece BPE model."""

    def __init__(self, model: bytes):
        pieces = SentencePieceProcessor(model_proto=model)
        self._ids = {pieces.id_to_piece(i): i for i in range(pieces.vocab_size())
                     if not (pieces.is_byte(i) or pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_unused(i))}
        self._longest: dict[str, int] = {}  # by a piece's last two characters
        for piece in self._ids:
            self._longest[piece[-2:]] = max(len(piece), self._longest.get(piece[-2:], 1))
        if any(SPACE in piece.lstrip(SPACE) for piece in self._ids) or len(pieces.encode("\n\n")) != 3:
            raise ValueError("the model must keep its pieces within words and fall back to bytes")
        self._word = re.compile(f"{SPACE}+[^{SPACE}]*")
        self._apart = _Neighbours(pieces)
        self._words = Remembered(self._word_counts)
        self._prefixes: dict[str, tuple[int, int]] = {}

    def _word_counts(self, word: str) -> bytes:
        """int32 counts for each non-empty prefix of a word that starts with its space.

        Each prefix has its count and last piece (-1: a character outside the
        vocabulary, which never merges). Words share the results of common prefixes.
        """
        ids, apart, known, longest = self._ids.get, self._apart, self._prefixes, self._longest.get
        if len(known) >= REMEMBERED:
            known.clear()
        states = [(0, -1)]
        for end in range(1, len(word) + 1):
            state = known.get(word[:end]) if end <= LONGEST_REMEMBERED else None
            if state is None:
                for start in range(max(0, end - longest(word[max(0, end - 2):end], 1)), end):
                    piece = ids(word[start:end], -1)
                    if piece >= 0:
                        count, last = states[start]
                        if last < 0 or apart[last, piece]:
                            state = count + 1, piece
                            break
                else:
                    state = states[end - 1][0] + len(word[end - 1].encode("utf-8", "replace")), -1
                if end <= LONGEST_REMEMBERED:
                    known[word[:end]] = state
            states.append(state)
        return array("i", [count for count, _ in states[1:]]).tobytes()

    def counts(self, text: str) -> np.ndarray:
        """Element ``i`` is the number of tokens of the first ``i + 1`` characters."""
        if not text:
            return np.zeros(0, dtype=np.int32)
        words = self._word.findall(SPACE + text.replace(" ", SPACE))
        counts = np.frombuffer(b"".join(map(self._words.__getitem__, words)), dtype=np.int32)
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        before = np.concatenate(([0], np.cumsum(counts[np.cumsum(lengths) - 1])[:-1]))
        return (counts + np.repeat(before, lengths).astype(np.int32))[1:]


@functools.lru_cache(maxsize=1)
def _counter(model: bytes) -> PrefixCounter:
    return PrefixCounter(model)


def prefix_token_counts(documents: DataFrame, model_path: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``prefix_tokens`` of every row.

    ``prefix_tokens[i]`` is the exact number of tokens of the text's first
    ``i + 1`` characters, without begin or end tokens. Null and empty texts have
    no prefixes. ``model_path`` is read where this is called and sent to the
    workers, so executors need no copy of it.
    """
    with open(model_path, "rb") as file:
        model = file.read()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(model)

        def packed(ids: list, counted: list[np.ndarray], sizes: list[int]) -> pa.RecordBatch:
            offsets = np.concatenate(([0], np.cumsum([len(x) for x in counted]))).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(counted)))
            return pa.record_batch([pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), lists],
                                   names=["doc_id", "n_bytes", "prefix_tokens"])

        for batch in batches:
            ids, counted, sizes, held = [], [], [], 0
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                text = text.as_py() or ""
                ids.append(doc_id.as_py())
                counted.append(counter.counts(text))
                sizes.append(len(text.encode()))
                held += len(text)
                if held >= SLICE_CHARS:
                    yield packed(ids, counted, sizes)
                    ids, counted, sizes, held = [], [], [], 0
            if ids:
                yield packed(ids, counted, sizes)

    return documents.select("doc_id", "text").mapInArrow(count, "doc_id long, n_bytes long, prefix_tokens array<int>")


def total_tokens(prefix_tokens: Column) -> Column:
    """Tokens of the whole text."""
    return F.coalesce(F.try_element_at(prefix_tokens, F.lit(-1)), F.lit(0)).cast("long")


def longest_prefix_within(prefix_tokens: Column, budget: int) -> Column:
    """Characters of the longest prefix of at most ``budget`` tokens."""
    fits = F.transform(prefix_tokens, lambda tokens, i: F.when(tokens <= budget, i + 1).otherwise(0))
    return F.coalesce(F.array_max(fits), F.lit(0))

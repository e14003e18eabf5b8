"""Word splitting shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Characters between words: ASCII white space, or every ASCII character but letters and digits.
SPACE_GAP = r"[\x20\x09-\x0D]+"
SYMBOL_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Entries that a worker's table may hold before it starts afresh, and the longest word kept in one.
REMEMBERED = 700_000
LONGEST_REMEMBERED = 32


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; letters beyond ASCII keep their case."""
    return F.translate(text, UPPER, UPPER.lower())


def plain_words(text: Column) -> Column:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters, in order.

    Splitting on the gaps is several times faster than extracting each match.
    Null text has no words.
    """
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), SYMBOL_GAP), "")


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


class Remembered(dict):
    """Results of a function of a word; starts afresh when full and keeps no very long word."""

    def __init__(self, function: Callable[[str], bytes]):
        super().__init__()
        self._function = function

    def __missing__(self, word: str) -> bytes:
        result = self._function(word)
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = result
        return result

"""Tokenising post text the way the lexicon scorer matches words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 32 ASCII punctuation characters (POSIX [:punct:]).
ASCII_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
# The ASCII control characters U+0000-U+001F and U+007F (POSIX [:cntrl:]).
CONTROL_CHARACTERS = "".join(chr(c) for c in range(0x20)) + "\x7f"


def strip_punctuation(text: Column) -> Column:
    """Lower-case, then delete every ASCII punctuation and control character.

    Characters are deleted, not replaced: ``good\\nbad`` becomes ``goodbad`` and
    ``#good`` becomes ``good``. Non-ASCII marks such as ``…`` stay attached.
    ``translate`` deletes characters that have no replacement, which is a
    cheaper single pass than a regular expression.
    """
    return F.translate(F.lower(text), ASCII_PUNCTUATION + CONTROL_CHARACTERS, "")


def word_tokens(text: Column) -> Column:
    """Tokens of a string: stripped as above, split on the space character,
    empty tokens dropped. Null stays null; a string with nothing left gives []."""
    return F.array_remove(F.split(strip_punctuation(text), " "), "")

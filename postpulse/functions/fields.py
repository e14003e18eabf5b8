"""Positional fields of delimited lines and id checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def field_at(line: Column, separator: str, position: int) -> Column:
    """Field ``position`` of ``line`` split on the literal ``separator``.

    One-based; a negative position counts from the end. A position that does
    not exist gives null. Empty fields stay empty strings.
    """
    parts = F.split(line, _regex_literal(separator), -1)
    return F.try_element_at(parts, F.lit(position))


def split_fields(line: Column, separator: str) -> Column:
    """All fields of ``line`` split on the literal ``separator``, empty ones kept."""
    return F.split(line, _regex_literal(separator), -1)


def _regex_literal(text: str) -> str:
    return "".join(f"\\x{{{ord(c):x}}}" if not c.isalnum() else c for c in text)


def has_digits(text: Column, digits: int) -> Column:
    """True when the whole string is exactly ``digits`` ASCII digits."""
    return text.rlike(rf"^[0-9]{{{digits}}}$") & (F.length(text) == digits)


def valid_id(post_id: Column, digits: int = 18) -> Column:
    """True when a post id, written in decimal without sign, has exactly ``digits`` digits."""
    return has_digits(post_id.cast("string"), digits)

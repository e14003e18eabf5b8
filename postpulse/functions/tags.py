"""Hashtag list expressions, including the ``{(a),(b)}`` text form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nonempty(array: Column) -> Column:
    """The array itself, or null when it is null or empty."""
    return F.when(F.size(array) > 0, array)


def lower_tags(tags: Column) -> Column:
    """Every tag lower-cased (full Unicode mapping, independent of locale)."""
    return F.transform(tags, lambda t: F.lower(t))


def decode_tag_text(text: Column, empty_as_null: bool = True) -> Column:
    """``{(a),(b)}`` to ``[a, b]``: the strings between each ``(`` and the next ``)``,
    in order with repeats. With ``empty_as_null`` a text without tags gives null;
    otherwise ``{}`` gives an empty list and only an empty field gives null."""
    tags = F.regexp_extract_all(text, F.lit(r"\(([^)]*)\)"), 1)
    if empty_as_null:
        return nonempty(tags)
    return F.when(text != "", tags)


def encode_tag_text(tags: Column) -> Column:
    """``[a, b]`` to ``{(a),(b)}``; an empty list gives ``{}`` and null stays null."""
    inner = F.array_join(
        F.transform(tags, lambda t: F.concat(F.lit("("), F.coalesce(t, F.lit("")), F.lit(")"))), ",")
    return F.when(tags.isNotNull(), F.concat(F.lit("{"), inner, F.lit("}")))

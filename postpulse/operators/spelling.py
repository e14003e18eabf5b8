"""Misspelt and stretched lexicon words among the tokens of posts.

Tokens are counted first, so the search runs over distinct tokens. A stretched
token meets the words that look the same once all repeated letters are cut to
one. For a single wrong letter, tokens and words meet in what is left of them
after taking out one letter: two words that differ by one change always share
such a remainder. Either way the few that meet are then compared exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.lookup import broadcast_if_bounded
from postpulse.functions.text import word_tokens

# Shorter words are too often one letter away from another word.
LEAST_LETTERS = 5


def _squeezed(word: Column) -> Column:
    return F.regexp_replace(word, r"(.)\1+", "$1")


def _remainders(word: Column) -> Column:
    """``word`` and every way to take one letter out of it."""
    shorter = F.transform(F.sequence(F.lit(1), F.length(word)), lambda i: F.concat(
        F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.length(word))))
    return F.array_distinct(F.concat(F.array(word), shorter))


def _swapped(token: Column, word: Column) -> Column:
    """Whether exchanging two neighbouring letters of ``token`` gives ``word``."""
    return (F.length(token) == F.length(word)) & F.exists(F.sequence(F.lit(1), F.length(token) - 1), lambda i: F.concat(
        F.substring(token, F.lit(1), i - 1), F.substring(token, i + 1, F.lit(1)), F.substring(token, i, F.lit(1)),
        F.substring(token, i + 2, F.length(token))) == word)


def misspelt_words(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``(token, word, kind, rating, n)``: text tokens of clean posts that the lexicon lacks, and the words they may mean.

    Only tokens and words made of letters count. A token is 'stretched' if it has
    a letter three or more times in a row, and cutting each such run to one or two
    letters can give the word. It is 'misspelt' if both have at least five letters
    and one letter added, removed, replaced or swapped with its neighbour gives
    the word. ``n`` counts the token's occurrences. Null texts have no tokens.
    """
    known = broadcast_if_bounded(lexicon.select(F.col("word").alias("token")))
    words = lexicon.select("word", "rating").where(F.col("word").rlike(r"^\p{L}+$"))
    tokens = (posts.select(F.explode(word_tokens(F.col("text"))).alias("token")).groupBy("token").agg(F.count("*").alias("n"))
              .where(F.col("token").rlike(r"^\p{L}+$")).join(known, "token", "left_anti"))
    by_shape = broadcast_if_bounded(words.withColumn("shape", _squeezed(F.col("word"))))
    # "goood" asks for "go{1,2}d".
    pattern = F.concat(F.lit("^"), F.regexp_replace("token", r"(.)\1{2,}", "$1{1,2}"), F.lit("$"))
    stretched = (tokens.where(F.col("token").rlike(r"(.)\1{2}")).withColumn("shape", _squeezed(F.col("token")))
                 .join(by_shape, "shape").where(F.rlike("word", pattern))
                 .select("token", "word", F.lit("stretched").alias("kind"), "rating", "n"))
    long_words = words.where(F.length("word") >= LEAST_LETTERS)
    by_remainder = broadcast_if_bounded(long_words.withColumn("left", F.explode(_remainders(F.col("word")))))
    one_change = (F.levenshtein("token", "word") == 1) | _swapped(F.col("token"), F.col("word"))
    misspelt = (tokens.where(F.length("token") >= LEAST_LETTERS).withColumn("left", F.explode(_remainders(F.col("token"))))
                .join(by_remainder, "left").where(one_change)
                .where(~(F.col("token").rlike(r"(.)\1{2}") & F.rlike("word", pattern)))
                .select("token", "word", F.lit("misspelt").alias("kind"), "rating", "n").distinct())
    return stretched.union(misspelt)

"""A text quality classifier trained without labels.

Overlapping heuristics vote on each document, or abstain. Expectation
maximisation over all documents estimates how accurate each heuristic is and
how likely each pattern of votes means good text. These posteriors train a
linear model on hashed words, which then scores every document, also where the
heuristics abstain.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from postpulse.llm.hashing import word_hashes

GOOD, BAD, ABSTAIN = 1, 0, -1
# Frequent function words of the languages most common in web text.
STOP_WORDS = "the of and to in is that it for de la le les des et en que un une el los y der die und den von zu das ist"
FEATURES = 1 << 16
TRAINING_ROWS = 20_000

_STOPS = np.sort(word_hashes(STOP_WORDS.encode()))
# Byte classes: 0 space, 1 symbol, 2 capital, 3 any other letter, digit or byte beyond ASCII.
_CLASS = np.array([0 if c <= 32 else 2 if 65 <= c <= 90 else 3 if chr(c).isalnum() or c > 127 else 1 for c in range(256)],
                  dtype=np.uint8)


def votes(text: str) -> list[int]:
    """What the heuristics say of a text: good, bad, or abstain between their two limits.

    In order: repeated symbols, words in capitals, symbols standing alone,
    function words, ends of sentences, and length of words, each relative to the
    number of words. A text without words is bad.
    """
    raw = text.encode("utf-8", "replace")
    words = word_hashes(raw)
    if not len(words):
        return [BAD] * 6
    data = np.frombuffer(b" " + raw + b" ", dtype=np.uint8)
    kind = _CLASS[data]
    here, after = kind[:-1], kind[1:]
    symbol = here == 1
    shares = np.array([
        (symbol & (data[:-1] == data[1:])).sum(),
        ((here[:-1] == 2) & (after[:-1] == 2) & (np.r_[0, here[:-2]] == 0)).sum(),
        ((kind[:-2] == 0) & (kind[1:-1] == 1) & (kind[2:] == 0)).sum(),
        (_STOPS[np.minimum(np.searchsorted(_STOPS, words), len(_STOPS) - 1)] == words).sum(),
        ((kind[:-2] >= 2) & np.isin(data[1:-1], (33, 46, 63)) & (kind[2:] == 0)).sum(),
        len(raw)]) / len(words)
    few = [GOOD if share < 0.02 else BAD if share > most else ABSTAIN for share, most in zip(shares[:3], (0.2, 0.3, 0.2))]
    return [*few, GOOD if shares[3] > 0.12 else BAD if shares[3] < 0.05 else ABSTAIN,
            GOOD if 0.02 < shares[4] < 0.3 else BAD if shares[4] < 0.005 else ABSTAIN,
            GOOD if 3 <= shares[5] <= 10 else BAD if not 2 <= shares[5] <= 16 else ABSTAIN]


def trigrams(text: str) -> np.ndarray:
    """Hashed features: one number for each three bytes in a row; a shorter text is filled up with spaces."""
    data = np.frombuffer(text.encode("utf-8", "replace").ljust(3), dtype=np.uint8).astype(np.uint32)
    return ((data[:-2] | data[1:-1] << 8 | data[2:] << 16) * np.uint32(2654435761)) >> np.uint32(16)


def posterior_of_patterns(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Probability of good text for each pattern of votes, by expectation maximisation.

    ``patterns`` has a row per distinct pattern and a column per labeller. The
    start trusts the share of good votes; accuracies are smoothed by one vote.
    """
    good, bad = patterns == GOOD, patterns == BAD
    belief = (good.sum(1) + 1) / (good.sum(1) + bad.sum(1) * 2 + 1.5)
    for _ in range(rounds):
        yes, no = counts * belief, counts * (1 - belief)
        prior = (yes.sum() + 1) / (counts.sum() + 2)
        says_good = [(weight @ good + 1) / (weight @ (good | bad) + 2) for weight in (yes, no)]
        odds = (np.log(prior / (1 - prior)) + good @ np.log(says_good[0] / says_good[1])
                + bad @ np.log((1 - says_good[0]) / (1 - says_good[1])))
        updated = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        if np.abs(updated - belief).max() < 1e-9:
            break
        belief = updated
    return belief


def _joined_votes(text: str) -> str:
    return ",".join(map(str, votes(text)))


@F.pandas_udf(StringType())
def _pattern(text: pd.Series) -> pd.Series:
    return text.fillna("").map(_joined_votes)


# One function for both parts, so that a task needs one Python process.
@F.udf(StructType([StructField("features", VectorUDT()), StructField("pattern", StringType())]))
def _example(text: str | None):
    found, counts = np.unique(trigrams(text or ""), return_counts=True)
    return Vectors.sparse(FEATURES, found, counts / counts.sum()), _joined_votes(text or "")


def label_patterns(documents: DataFrame) -> dict[str, float]:
    """Each pattern of votes with its posterior, from the votes on all documents.

    The patterns are at most three to the power of the number of labellers.
    """
    counted = documents.groupBy(_pattern("text").alias("pattern")).count().orderBy("pattern").collect()
    if not counted:
        return {}
    patterns = np.array([[int(v) for v in row["pattern"].split(",")] for row in counted])
    belief = posterior_of_patterns(patterns, np.array([row["count"] for row in counted], dtype=float))
    return {row["pattern"]: float(p) for row, p in zip(counted, belief)}


def train_scorer(documents: DataFrame, training_rows: int = TRAINING_ROWS) -> tuple[np.ndarray, float] | None:
    """Weights and intercept of the hashed linear model, or None where all documents are alike.

    It is fitted on about ``training_rows`` documents at most, chosen by a hash
    of their text. Each counts as good and as bad, weighted by its posterior.
    """
    posterior = label_patterns(documents)
    if not posterior:
        return None
    share = min(1.0, training_rows / max(1, documents.count()))
    chosen = documents.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000))
    belief = F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in posterior.items()))[F.col("example.pattern")]
    ready = (chosen.select(_example("text").alias("example")).checkpoint()
             .select("example.features", belief.alias("belief"))
             .select("features", F.explode(F.array(F.struct(F.lit(1.0).alias("label"), F.col("belief").alias("weight")),
                                                   F.struct(F.lit(0.0).alias("label"), (1 - F.col("belief")).alias("weight")))).alias("target"))
             .select("features", "target.*").where("weight > 0.001"))
    if ready.select("label").distinct().count() < 2:
        return None
    model = LogisticRegression(weightCol="weight", regParam=1e-5, maxIter=50).fit(ready)
    return model.coefficients.toArray(), float(model.intercept)


def scorer(model: tuple[np.ndarray, float]):
    """A column function giving the model's probability of good text."""
    weights, intercept = model

    @F.pandas_udf("double")
    def score(text: pd.Series) -> pd.Series:
        return text.map(lambda t: 1 / (1 + np.exp(-intercept - weights[trigrams(t)].mean()))).astype(float)

    return score


def with_quality(documents: DataFrame, training_rows: int = TRAINING_ROWS, column: str = "quality") -> DataFrame:
    """All columns of ``documents`` and, as ``column``, the model's probability of good text.

    Texts that are null or hold no word score 0. Where all training documents
    are alike, every other text scores 1.
    """
    model = train_scorer(documents.select("text"), training_rows)
    score: Column = scorer(model)(F.coalesce("text", F.lit(""))) if model else F.lit(1.0)
    return documents.withColumn(column, F.when(F.coalesce("text", F.lit("")).rlike(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"), score)
                                .otherwise(0.0))


def keep_good(documents: DataFrame, least_quality: float = 0.5) -> DataFrame:
    """The documents scored at least ``least_quality``, with their columns unchanged, one named ``quality`` included.
    Repeated rows all stay or all go; null, empty and wordless texts go."""
    scored = with_quality(documents, column="_model_quality")
    return scored.where(F.col("_model_quality") >= least_quality).select(*documents.columns)

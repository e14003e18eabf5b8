"""Finding and removing benchmark passages in training documents.

Test items are cut into windows of 13 consecutive words. Each document is
scanned for them in one pass: seeds of seven words, taken at every seventh
position, are looked up in a broadcast hash table. Any occurrence of a window
holds exactly one such seed, so nothing is missed, and each hit is verified by
comparing the whole window. Only built-in column functions run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.lookup import broadcast_if_bounded
from postpulse.llm.words import SYMBOL_GAP, plain_words

WINDOW = 13
SEED = 7


def _slice_words(words: Column, start: Column, length: Column) -> Column:
    return F.slice(words, start + 1, length)


def benchmark_seeds(benchmark: DataFrame) -> DataFrame:
    """Lookup rows ``(seed_hash, seed_offset, window, item_ids)`` of the test items.

    An item shorter than a window is one window of its own length, looked up as
    a whole. Items without words give no rows; equal windows of several items
    share a row.
    """
    items = (benchmark.select("item_id", plain_words(F.col("text")).alias("words"))
             .where(F.size("words") > 0)
             .withColumn("length", F.least(F.size("words"), F.lit(WINDOW))))
    windows = items.select("item_id", "length", F.explode(F.transform(
        F.sequence(F.lit(0), F.size("words") - F.col("length")),
        lambda i: _slice_words(F.col("words"), i, F.col("length")))).alias("window"))
    full = F.col("length") == WINDOW
    return (windows.groupBy("length", "window").agg(F.collect_set("item_id").alias("item_ids"))
            .withColumn("seed_offset", F.explode(F.when(full, F.sequence(F.lit(0), F.lit(SEED - 1)))
                                                 .otherwise(F.array(F.lit(0)))))
            .withColumn("seed", _slice_words(F.col("window"), F.col("seed_offset"),
                                             F.when(full, F.lit(SEED)).otherwise(F.col("length"))))
            .select(F.xxhash64("seed").alias("seed_hash"), "seed_offset", "window", "item_ids"))


def _document_seeds(lengths: list[int]) -> Column:
    """Seeds of a document's ``words`` after a marker with ``at`` -1.

    Each has its place ``at``, its hash, and in ``near`` all words that a window
    around it may cover, of which ``before`` stand before the seed. So the rows of
    a document together hold a fixed multiple of its words, however long it is.
    """
    n = F.size("words")

    def every(step: int, length: int, most_before: int, reach: int) -> Column:
        def seed(i: Column) -> Column:
            before = F.least(i, F.lit(most_before))
            return F.struct(i.alias("at"), F.xxhash64(_slice_words(F.col("words"), i, F.lit(length))).alias("seed_hash"),
                            before.alias("before"), _slice_words(F.col("words"), i - before, before + reach).alias("near"))

        last = n - length
        found = F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0)), F.lit(step)), seed)
        return F.when(last >= 0, found).otherwise(F.array().cast("array<struct<at:int,seed_hash:bigint,before:int,near:array<string>>>"))

    marker = F.array(F.struct(F.lit(-1).alias("at"), F.xxhash64("text_key").alias("seed_hash"), F.lit(0).alias("before"),
                              F.array().cast("array<string>").alias("near")))
    return F.concat(marker, *[every(SEED, SEED, SEED - 1, WINDOW) if k == WINDOW else every(1, k, 0, k) for k in lengths])


def benchmark_hits(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of each document consists of benchmark windows.

    Returns, for each input row, ``doc_id``, ``text_key`` (digest of the text),
    ``n_words``, ``hits`` (ascending positions of words inside any occurrence of
    a window), ``n_hit``, ``n_items`` and ``item_ids`` (sorted as strings).
    Null texts have no words and no hits; repeated rows each get a row; test
    items without an id mark words but are not counted. The scan leaves one
    marker row a document, so documents without hits stay without a second read.
    """
    seeds = benchmark_seeds(benchmark)
    lengths = [r.length for r in seeds.select(F.size("window").alias("length")).distinct().collect()]
    scanned = (documents.select("doc_id", F.md5(F.coalesce("text", F.lit(""))).alias("text_key"),
                                plain_words(F.col("text")).alias("words"))
               .withColumn("size", F.size("words"))  # ahead of the seeds, which would each carry the words otherwise
               .select("doc_id", "text_key", "size", F.explode(_document_seeds(sorted(lengths))).alias("seed"))
               .select("doc_id", "text_key", "size", "seed.*"))
    start = F.col("at") - F.col("seed_offset")
    lookup = broadcast_if_bounded(seeds).withColumnRenamed("seed_hash", "item_seed_hash")
    found = scanned.join(lookup, (F.col("seed_hash") == F.col("item_seed_hash")) & (F.col("at") >= 0) & (start >= 0)
                         & (_slice_words(F.col("near"), F.greatest(F.col("before") - F.col("seed_offset"), F.lit(0)), F.size("window"))
                            == F.col("window")), "left")
    marker = F.col("at") == -1
    by_document = (found.where(marker | F.col("window").isNotNull())
                   .select("doc_id", "text_key", F.when(marker, F.col("size")).alias("n_words"),
                           F.when(~marker, F.sequence(start, start + F.size("window") - 1)).alias("span"), "item_ids")
                   .groupBy("doc_id", "text_key")
                   .agg(F.max("n_words").cast("long").alias("n_words"), F.count("n_words").cast("int").alias("copies"),
                        F.array_sort(F.array_distinct(F.flatten(F.collect_set("span")))).alias("hits"),
                        F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids"))).cast("array<string>"))
                        .alias("item_ids")))
    return (by_document.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
            .select("doc_id", "text_key", "n_words", "hits", F.size("hits").cast("long").alias("n_hit"),
                    F.size("item_ids").cast("long").alias("n_items"), "item_ids"))


def is_contaminated(least_share: float = 0.05) -> Column:
    """Whether at least ``least_share`` of a document's words, and one at least, are hit."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") >= F.col("n_words") * F.lit(str(least_share)).cast("decimal(10,6)"))


def _with_key(documents: DataFrame) -> DataFrame:
    return documents.withColumn("_text_key", F.md5(F.coalesce("text", F.lit(""))))


def _same_row(hits: DataFrame) -> Column:
    return F.col("doc_id").eqNullSafe(hits["hit_doc_id"]) & (F.col("_text_key") == hits["hit_text_key"])


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, least_share: float = 0.05) -> DataFrame:
    """The documents that are not contaminated, with their columns unchanged."""
    hits = (benchmark_hits(documents, benchmark).where(is_contaminated(least_share))
            .select(F.col("doc_id").alias("hit_doc_id"), F.col("text_key").alias("hit_text_key")))
    return _with_key(documents).join(hits, _same_row(hits), "left_anti").drop("_text_key")


def drop_spans(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every document with the hit words, and the gaps before them, cut out of its text.

    Documents without hits keep their text unchanged; other columns stay as they are.
    """
    hits = (benchmark_hits(documents, benchmark).where("n_hit > 0")
            .select(F.col("doc_id").alias("hit_doc_id"), F.col("text_key").alias("hit_text_key"),
                    F.col("hits").alias("_hits")).dropDuplicates(["hit_doc_id", "hit_text_key"]))
    word = SYMBOL_GAP.replace("[", "[^", 1)
    gap = SYMBOL_GAP.replace("+", "*")
    pieces = F.regexp_extract_all("text", F.lit(f"{gap}{word}|{SYMBOL_GAP}$"), F.lit(0))
    places = F.array_except(F.sequence(F.lit(0), F.size("_pieces") - 1), "_hits")
    kept = F.transform(places, lambda i: F.get("_pieces", i))
    joined = _with_key(documents).join(hits, _same_row(hits), "left").withColumn(
        "_pieces", F.when(F.col("_hits").isNotNull(), pieces))
    text = F.when(F.col("_hits").isNull(), F.col("text")).otherwise(F.array_join(kept, ""))
    return joined.withColumn("text", text).select(documents.columns)

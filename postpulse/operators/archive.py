"""Archive lines: period keys from member paths, one copy per line, line classes.

An archive member is a per-minute file ``YYYY/MM/DD/HH/<name>.bz2``; other
members (listings, notes) are ignored. The same (member, line_no) can arrive in
more than one archive (retries) or twice in one; every job counts it once,
taking the copy from the smallest archive name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse import schemas
from postpulse.functions.calendar import day_bucket, epoch_hour_of_day, hour_index, month_name
from postpulse.functions.json import is_one_json_object, top_level_keys
from postpulse.functions.lookup import broadcast_if_bounded
from postpulse.operators.posts import clean_posts, created_ms
from postpulse.schemas import CLEAN_COLUMNS

MEMBER_PATH = r"^([0-9]{4})/([0-9]{2})/([0-9]{2})/([0-9]{2})/[^/]*\.bz2\z"
HOUR_KEYS = ["year", "month", "day", "hour"]
STORE_KEYS = ["year", "month", "bucket", "day", "hour"]

# Lines of one hour that a task takes, about.
TASK_LINES = 5_000_000


def _part(i: int) -> Column:
    return F.regexp_extract(F.col("member"), MEMBER_PATH, i)


def member_keys(lines: DataFrame) -> DataFrame:
    """Lines of ``.bz2`` members with year, month, bucket, day and hour from the path."""
    return lines.where(F.col("member").rlike(MEMBER_PATH)).select(
        "*",
        _part(1).cast("int").alias("year"), _part(2).cast("int").alias("month"),
        day_bucket(_part(3).cast("int")).alias("bucket"),
        _part(3).cast("int").alias("day"), _part(4).cast("int").alias("hour"))


def period_keys(lines: DataFrame) -> DataFrame:
    """One row per ``.bz2`` member: its period keys, the hour label as written in
    the path (``MM-DD-HH``), the month name and the number of archives holding it."""
    members = (lines.where(F.col("member").rlike(MEMBER_PATH))
               .groupBy("member").agg(F.countDistinct("archive").alias("n_archives")))
    keyed = member_keys(members)
    return keyed.select(
        "member", "year", "month", "bucket", "day", "hour",
        F.concat_ws("-", _part(2), _part(3), _part(4)).alias("hour_label"),
        month_name(F.col("month")).alias("month_name"), "n_archives")


def one_copy(lines: DataFrame, *columns: str) -> DataFrame:
    """One row per (member, line_no): ``columns`` from the copy in the smallest archive.

    A min over a struct lets Spark combine copies before the shuffle, and only
    the listed columns travel.
    """
    best = F.min(F.struct("archive", *columns)).alias("copy")
    return (lines.groupBy("member", "line_no").agg(best)
            .select("member", "line_no", "copy.*"))


def line_class(line: Column, lang: Column) -> Column:
    """'broken' unless the whole line is one JSON object; 'notice' without a
    top-level 'id' key; 'no_lang' when lang is missing or null; 'english' for
    exactly 'en'; else 'other_lang'."""
    return (F.when(~F.coalesce(is_one_json_object(line), F.lit(False)), "broken")
            .when(~F.array_contains(top_level_keys(line), "id"), "notice")
            .when(lang.isNull(), "no_lang")
            .when(lang == "en", "english")
            .otherwise("other_lang"))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Lines with their class and the raw post fields (``post``) parsed from them."""
    post = F.from_json(F.col("line"), schemas.RAW_POST)
    return lines.withColumn("post", post).withColumn("class", line_class(F.col("line"), F.col("post.lang")))


def clean_posts_from_lines(lines: DataFrame, single_copies: bool = False) -> DataFrame:
    """Clean English posts from archive lines of ``.bz2`` members, each (member,
    line_no) once. Non-English, notice and broken lines are dropped before the
    copies are reduced, so only clean posts are shuffled. ``single_copies``
    declares that ``lines`` already holds one copy per line (an hourly store),
    which skips that shuffle."""
    parsed = parse_lines(member_keys(lines)).where(F.col("class") == "english")
    if single_copies:
        return clean_posts(parsed.select("post.*"))
    keys = ("archive", "member", "line_no")
    clean = clean_posts(parsed.select(*keys, "post.*"), keep=keys)
    packed = clean.select(*keys, F.struct(*CLEAN_COLUMNS).alias("c"))
    return one_copy(packed, "c").select("c.*")


def deleted_ids(lines: DataFrame) -> DataFrame:
    """The distinct post ids (``id``) that delete notices among the lines of ``.bz2`` members name."""
    notice = F.from_json(F.col("line"), "delete STRUCT<status: STRUCT<id: BIGINT>>")
    named = member_keys(lines).select("line", notice.getField("delete").getField("status").getField("id").alias("id"))
    is_notice = line_class(F.col("line"), F.lit(None).cast("string")) == "notice"
    return named.where(F.col("id").isNotNull() & is_notice).select("id").distinct()


def without_posts(posts: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``posts`` whose ``id`` is not among ``ids``."""
    return posts.join(ids, "id", "left_anti").select(*posts.columns)


def quarantine_lines(lines: DataFrame, single_copies: bool = False) -> DataFrame:
    """Lines of ``.bz2`` members that cannot become clean posts, with the reason
    ('broken', 'notice', 'no_lang', 'not_english'), one row per (member, line_no).
    ``single_copies`` declares one copy per line already, skipping that shuffle."""
    parsed = parse_lines(member_keys(lines)).where(F.col("class") != "english")
    reason = F.when(F.col("class") == "other_lang", "not_english").otherwise(F.col("class"))
    bad = parsed.select("archive", "member", "line_no", reason.alias("reason"), "line")
    if not single_copies:
        bad = one_copy(bad, "reason", "line")
    return bad.select(
        F.col("archive"), "member", F.col("line_no").cast("int").alias("line_no"), "reason", "line")


def line_quality(lines: DataFrame) -> DataFrame:
    """Lines per (hour of the member path, class), each (member, line_no) once."""
    keyed = member_keys(lines)
    lang = F.from_json(F.col("line"), "lang STRING").getField("lang")
    classed = keyed.select("archive", "member", "line_no", *HOUR_KEYS,
                           line_class(F.col("line"), lang).alias("class"))
    return (one_copy(classed, *HOUR_KEYS, "class")
            .groupBy(*HOUR_KEYS, "class").agg(F.count("*").alias("n_lines")))


def late_posts(lines: DataFrame) -> DataFrame:
    """Per arrival hour (the member path's hour): posts with an integer creation
    time, those created in an earlier hour, and the largest lag in hours."""
    keyed = member_keys(lines)
    fields = F.from_json(F.col("line"), "id BIGINT, timestamp_ms STRING")
    is_post = F.array_contains(top_level_keys(F.col("line")), "id") & is_one_json_object(F.col("line"))
    posts = keyed.select("archive", "member", "line_no", *HOUR_KEYS, "line",
                         created_ms(fields.getField("timestamp_ms")).alias("ts")) \
        .where(is_post & F.col("ts").isNotNull())
    arrived = epoch_hour_of_day(F.col("year"), F.col("month"), F.col("day"), F.col("hour"))
    lagged = one_copy(posts.select("archive", "member", "line_no", *HOUR_KEYS,
                                   F.greatest(arrived - hour_index(F.col("ts")), F.lit(0)).alias("lag")),
                      *HOUR_KEYS, "lag")
    return lagged.groupBy(*HOUR_KEYS).agg(
        F.count("*").alias("n_posts"), F.count(F.when(F.col("lag") >= 1, 1)).alias("n_late"),
        F.max("lag").cast("long").alias("max_lag_hours"))


def hours_to_split(lines: DataFrame, task_lines: int = TASK_LINES) -> DataFrame:
    """The hours with more than ``task_lines`` lines, copies included, and in how many ``parts`` to store them."""
    return (member_keys(lines.select("member")).groupBy(*STORE_KEYS).agg(F.ceil(F.count("*") / task_lines).alias("parts"))
            .where("parts > 1"))


def hourly_lines(lines: DataFrame, split: DataFrame | None = None) -> DataFrame:
    """Every line of a ``.bz2`` member, unchanged, once per (member, line_no), with
    the store keys; the rows an hourly store holds.

    The text is shuffled once, by hour, or for the hours in ``split`` (see
    :func:`hours_to_split`) by hour and part: copies of a line share their member,
    so each part drops its own copies and stands ready to be written.
    """
    keyed = member_keys(lines)
    part = F.lit(0).cast("long")
    if split is not None:
        keyed = keyed.join(broadcast_if_bounded(split), STORE_KEYS, "left")
        part = F.pmod(F.xxhash64("member"), F.coalesce("parts", F.lit(1)))
    dealt = keyed.withColumn("part", part).repartition(*STORE_KEYS, "part")
    return (dealt.groupBy(*STORE_KEYS, "part", "member", "line_no").agg(F.min(F.struct("archive", "line")).alias("copy"))
            .select("member", "line_no", "copy.archive", *STORE_KEYS, "copy.line"))


def indexed_members(index: DataFrame) -> DataFrame:
    """``(archive, member, start, size)`` of the ``.bz2`` members that lie whole in their archive."""
    return (index.where(F.col("reason").isNull() & F.col("member").rlike(MEMBER_PATH))
            .select("archive", "member", "start", "size"))


def archive_lines(scan: DataFrame) -> DataFrame:
    """``(archive, member, line_no, line)`` of the ``.bz2`` members in a scan of archives."""
    return (scan.where((F.col("line_no") > 0) & F.col("member").rlike(MEMBER_PATH))
            .select("archive", "member", "line_no", "line"))


def damaged_members(scan: DataFrame) -> DataFrame:
    """``(archive, member, reason)`` of the ``.bz2`` members that cannot be read
    whole, and of archives that cannot be read on (null member)."""
    return (scan.where(F.col("reason").isNotNull()
                       & (F.col("member").isNull() | F.col("member").rlike(MEMBER_PATH)))
            .select("archive", "member", "reason"))


def member_summary(scan: DataFrame) -> DataFrame:
    """Per hour: ``n_members`` that some archive holds whole and ``n_damaged`` that none does."""
    members = (member_keys(scan.where("line_no = 0"))
               .groupBy("member", *STORE_KEYS).agg(F.bool_or(F.col("reason").isNull()).alias("whole")))
    return members.groupBy(*STORE_KEYS).agg(F.count_if("whole").alias("n_members"),
                                            F.count_if(~F.col("whole")).alias("n_damaged"))


def hour_summary(store: DataFrame) -> DataFrame:
    """Members and lines per hour of an hourly store."""
    return store.groupBy(*STORE_KEYS).agg(F.countDistinct("member").alias("n_members"),
                                          F.count("*").alias("n_lines"))

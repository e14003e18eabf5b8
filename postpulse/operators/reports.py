"""Sentiment and activity reports over scored posts.

Posts are placed in a US region by an exact match of their time-zone label in
the zone map (a broadcast lookup), then grouped. Every aggregate is an average
or a count, so Spark combines partial results before the shuffle and a hot
hashtag or author costs no more than a cold one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.calendar import utc_date, utc_month
from postpulse.functions.lookup import broadcast_if_bounded
from postpulse.functions.tags import lower_tags

DEFAULT_TOPICS = ("bitcoin", "etherium", "maga", "netneutrality", "trump")


def region_lookup(zone_regions: DataFrame, us_regions: DataFrame | None = None) -> DataFrame:
    """``(user_tz, region_id[, region_name])``: zone labels, optionally limited to
    regions that exist in the region list and named from it."""
    zones = zone_regions.select(F.col("tz").alias("user_tz"), "region_id")
    if us_regions is not None:
        names = us_regions.select(F.col("id").alias("region_id"), F.col("name").alias("region_name"))
        zones = zones.join(broadcast_if_bounded(names), "region_id").select("user_tz", "region_id", "region_name")
    return zones


def place_posts(posts: DataFrame, zone_regions: DataFrame, us_regions: DataFrame | None = None) -> DataFrame:
    """Posts whose ``user_tz`` equals a zone label exactly (null never matches),
    with the zone's region. With ``us_regions`` the region must also exist there,
    and its name is added."""
    lookup = broadcast_if_bounded(region_lookup(zone_regions, us_regions))
    return posts.join(lookup, "user_tz")


def tag_occurrences(posts: DataFrame, *keep: str, include_untagged: bool = False) -> DataFrame:
    """One row per element of ``hashtags``, lower-cased as ``hashtag``; posts with
    a null or empty list give none, or one row with a null tag when
    ``include_untagged``."""
    explode = F.explode_outer if include_untagged else F.explode
    return posts.select(*keep, explode(lower_tags(F.col("hashtags"))).alias("hashtag"))


def hashtag_sentiment(scored: DataFrame, zone_regions: DataFrame, us_regions: DataFrame,
                      include_untagged: bool = False) -> DataFrame:
    """Mean post rating and tag-occurrence count per (hashtag, UTC month, region).
    With ``include_untagged`` posts without tags form a null-hashtag group."""
    placed = place_posts(scored, zone_regions, us_regions) \
        .withColumn("month", utc_month(F.col("created_ts")))
    occ = tag_occurrences(placed, "month", "region_id", "region_name", "tweet_rating",
                          include_untagged=include_untagged)
    return (occ.groupBy("hashtag", "month", "region_id", "region_name")
            .agg(F.avg("tweet_rating").alias("rating"), F.count("*").alias("count"))
            .select("hashtag", "month", "region_id", "region_name", "rating", "count"))


def _topic_key(tag):
    return F.lower(F.trim(tag))


def hashtag_year_month_sentiment(scored: DataFrame, zone_regions: DataFrame, us_regions: DataFrame) -> DataFrame:
    """The hashtag report keyed by UTC year and month, so posts of different
    years never share a month row."""
    placed = place_posts(scored, zone_regions, us_regions).withColumns({
        "year": F.year(utc_date(F.col("created_ts"))), "month": utc_month(F.col("created_ts"))})
    occ = tag_occurrences(placed, "year", "month", "region_id", "region_name", "tweet_rating")
    return (occ.groupBy("hashtag", "year", "month", "region_id", "region_name")
            .agg(F.avg("tweet_rating").alias("rating"), F.count("*").alias("count"))
            .select("hashtag", "year", "month", "region_id", "region_name", "rating", "count"))


def topic_sentiment(scored: DataFrame, zone_regions: DataFrame, us_regions: DataFrame,
                    topics: tuple[str, ...] | list[str] = DEFAULT_TOPICS) -> DataFrame:
    """Monthly sentiment per region for each topic: a tag belongs to a topic when,
    trimmed of spaces and lower-cased, it equals it. Tags are filtered inside the
    array before exploding, so only topic occurrences become rows."""
    wanted = F.array(*[F.lit(t) for t in topics])
    placed = place_posts(scored.where(F.exists("hashtags", lambda t: F.array_contains(wanted, _topic_key(t)))),
                         zone_regions, us_regions)
    occ = placed.select(
        utc_month(F.col("created_ts")).alias("month"), "region_id", "region_name", "tweet_rating",
        F.explode(F.transform(F.filter("hashtags", lambda t: F.array_contains(wanted, _topic_key(t))), _topic_key)).alias("topic"))
    return (occ.groupBy("topic", "month", "region_id", "region_name")
            .agg(F.avg("tweet_rating").alias("rating"), F.count("*").alias("count"))
            .select("topic", "month", "region_id", "region_name", "rating", "count"))


def search_hashtag(report: DataFrame, hashtag: str) -> DataFrame:
    """Rows of a stored hashtag report for one tag (case-sensitive), by month
    (nulls first) then region name."""
    return (report.where(F.col("hashtag") == F.lit(hashtag))
            .select("hashtag", "month", "region_name", "rating", "count")
            .orderBy(F.asc_nulls_first("month"), F.asc_nulls_first("region_name")))


def hashtag_counts(scored: DataFrame, above: int = 100) -> DataFrame:
    """Occurrences of each lower-cased tag over all posts, kept when strictly
    above ``above``, most frequent first, ties by tag."""
    counts = tag_occurrences(scored).groupBy("hashtag").agg(F.count("*").alias("count"))
    return counts.where(F.col("count") > above).orderBy(F.desc("count"), F.asc("hashtag"))


def timezone_counts(scored: DataFrame) -> DataFrame:
    """Post rows per raw time-zone label; null labels form one group."""
    return scored.groupBy(F.col("user_tz").alias("tz")).agg(F.count("*").alias("cnt"))


def user_counts(scored: DataFrame) -> DataFrame:
    """Post rows per author, most active first, ties by uid."""
    return (scored.groupBy("uid").agg(F.count("*").alias("count"))
            .orderBy(F.desc("count"), F.asc("uid")))


def region_month_sentiment(scored: DataFrame, zone_regions: DataFrame, us_regions: DataFrame,
                           untagged_only: bool = False) -> DataFrame:
    """Mean rating and post count per (UTC month, region) over placed posts; with
    ``untagged_only`` just the posts without hashtags."""
    placed = place_posts(scored, zone_regions, us_regions)
    if untagged_only:
        placed = placed.where(F.coalesce(F.size("hashtags"), F.lit(0)) <= 0)
    return (placed.groupBy(utc_month(F.col("created_ts")).alias("month"), "region_id", "region_name")
            .agg(F.avg("tweet_rating").alias("rating"), F.count("*").alias("count"))
            .select("month", "region_id", "region_name", "rating", "count"))


def hashtag_rating_trend(report: DataFrame) -> DataFrame:
    """Month-to-month change of each (hashtag, region) rating in a hashtag report.
    A window holds one pair's months, at most twelve rows."""
    w = Window.partitionBy("hashtag", "region_id").orderBy("month")
    rows = report.where(F.col("month").isNotNull())
    return (rows.select("hashtag", "region_id", "month", "rating",
                        F.lag("month").over(w).alias("prev_month"),
                        F.lag("rating").over(w).alias("prev_rating"))
            .withColumn("change", F.col("rating") - F.col("prev_rating")))


def unmapped_timezones(scored: DataFrame, zone_regions: DataFrame, us_regions: DataFrame) -> DataFrame:
    """Time-zone labels whose posts cannot be placed, with the reason ('null',
    'no_zone' or 'no_region'), post rows and distinct authors."""
    zones = broadcast_if_bounded(region_lookup(zone_regions))
    known = broadcast_if_bounded(us_regions.select(F.col("id").alias("region_id"), F.lit(True).alias("known")))
    tagged = scored.select("uid", "user_tz").join(zones, "user_tz", "left").join(known, "region_id", "left")
    reason = (F.when(F.col("user_tz").isNull(), "null")
              .when(F.col("region_id").isNull(), "no_zone")
              .when(F.col("known").isNull(), "no_region"))
    return (tagged.select(F.col("user_tz").alias("tz"), reason.alias("reason"), "uid")
            .where(F.col("reason").isNotNull())
            .groupBy("tz", "reason")
            .agg(F.count("*").alias("n_posts"), F.countDistinct("uid").alias("n_users")))


def user_month_activity(scored: DataFrame) -> DataFrame:
    """Per (author, UTC month): post rows, distinct lower-cased tags and mean rating.

    One scan and two combinable aggregates: each post's distinct tags are
    exploded (an untagged post gives one row without a tag) and the first row
    of every post carries its count and rating. The first aggregate is keyed by
    (author, month, tag), the second by (author, month), so no author's tags are
    ever gathered into one row and a hot author is reduced map-side.
    """
    tags = F.array_distinct(F.filter(lower_tags(F.col("hashtags")), lambda t: t.isNotNull()))
    rows = scored.select("uid", utc_month(F.col("created_ts")).alias("month"), "tweet_rating",
                         F.posexplode_outer(tags).alias("pos", "hashtag"))
    first = F.col("pos").isNull() | (F.col("pos") == 0)
    per_tag = rows.groupBy("uid", "month", "hashtag").agg(
        F.count(F.when(first, 1)).alias("posts"),
        F.sum(F.when(first, F.col("tweet_rating"))).alias("rating_sum"),
        F.count(F.when(first, F.col("tweet_rating"))).alias("rated"))
    totals = per_tag.groupBy("uid", "month").agg(
        F.sum("posts").alias("n_posts"), F.count("hashtag").alias("n_tags"),
        F.sum("rating_sum").alias("rating_sum"), F.sum("rated").alias("rated"))
    return totals.select("uid", "month", F.col("n_posts").cast("long").alias("n_posts"),
                         F.col("n_tags").cast("long").alias("n_tags"),
                         F.when(F.col("rated") > 0, F.col("rating_sum") / F.col("rated")).alias("rating"))


def hashtag_cooccurrence(scored: DataFrame) -> DataFrame:
    """Posts holding each unordered pair of different lower-cased tags
    (``tag_a < tag_b``). Pairs are formed inside each post's own tag set."""
    distinct = F.array_sort(F.array_distinct(F.filter(lower_tags(F.col("hashtags")), lambda t: t.isNotNull())))
    tags = F.col("tags")
    pairs = F.flatten(F.transform(
        tags, lambda a, i: F.transform(F.slice(tags, i + 2, F.greatest(F.size(tags) - i - 1, F.lit(0))),
                                        lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b")))))
    return (scored.where(F.size("hashtags") > 1).select(distinct.alias("tags")).select(F.inline(pairs))
            .groupBy("tag_a", "tag_b").agg(F.count("*").alias("n_posts")))


def language_counts(raw: DataFrame) -> DataFrame:
    """Raw rows and distinct authors per (language code, UTC month)."""
    month = utc_month(F.col("timestamp_ms").try_cast("bigint"))
    return (raw.groupBy("lang", month.alias("month"))
            .agg(F.count("*").alias("n_posts"), F.countDistinct("user.id").alias("n_users")))


def polarity_totals(df: DataFrame, column: str) -> DataFrame:
    """``(n, total_neg, total_pos)``: rows with a value, and the sums of negative
    and of non-negative values, each 0.0 when nothing qualifies."""
    c = F.col(column)
    return df.agg(F.count(c).alias("n"),
                  F.coalesce(F.sum(F.when(c < 0, c)), F.lit(0.0)).cast("double").alias("total_neg"),
                  F.coalesce(F.sum(F.when(c >= 0, c)), F.lit(0.0)).cast("double").alias("total_pos"))


def zone_map_gaps(zone_regions: DataFrame, us_regions: DataFrame) -> DataFrame:
    """Zone labels pointing to a missing region, and regions no label reaches."""
    regions = us_regions.select(F.col("id").alias("region_id"), "name")
    missing = (zone_regions.join(regions, "region_id", "left_anti")
               .select(F.lit("zone_without_region").alias("kind"), "tz", "region_id",
                       F.lit(None).cast("string").alias("name")))
    unreached = (regions.join(zone_regions, "region_id", "left_anti")
                 .select(F.lit("region_without_zone").alias("kind"), F.lit(None).cast("string").alias("tz"),
                         "region_id", "name"))
    return missing.unionByName(unreached)

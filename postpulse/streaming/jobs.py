"""Structured Streaming jobs: score, clean, report and count posts as files arrive.

Sources are landing folders read with a file-name filter, so new files are
picked up on the next trigger. Every job keeps its progress (and any running
state) in a checkpoint folder: after a stop it resumes where it left off,
without losing or repeating input. Sinks are either Spark's exactly-once file
sink or ``foreachBatch`` writers that are idempotent per batch id, so a batch
replayed after a failure rewrites the same output instead of adding to it.
No watermark is set anywhere: late posts count in their own period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postpulse import schemas
from postpulse.functions.calendar import hour_start, utc_month
from postpulse.functions.lookup import broadcast_if_bounded
from postpulse.operators import archive as A
from postpulse.operators import posts as P
from postpulse.operators import reports as R
from postpulse.operators import scoring as S
from postpulse.operators.posts import created_ms
from postpulse.sources.sinks import write_parquet
from postpulse.storage import ensure_checkpoint_dir, path_exists

POST_LINES = "archive STRING, member STRING, line_no INT, line STRING"


def read_stream(spark: SparkSession, folder: str, schema, file_glob: str = "*.parquet",
                files_per_batch: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder`` whose names match ``file_glob``, and
    those inside folders that match it, as large tables are stored."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder.rstrip('/')}/{file_glob}")


def read_json_stream(spark: SparkSession, folder: str, file_glob: str = "*",
                     files_per_batch: int | None = None) -> DataFrame:
    """Raw posts arriving as JSON-lines files (plain or bzip2) in ``folder``, read
    with the raw post schema; a line that does not parse gives a row of nulls,
    which the language filter drops."""
    reader = spark.readStream.schema(schemas.RAW_POST).option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.json(folder)


def _run(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
    return query


def score_raw_posts_stream(spark: SparkSession, source: DataFrame, lexicon: DataFrame, sink: str,
                           checkpoint: str, wait: bool = True) -> StreamingQuery:
    """Append scored posts for every arriving batch of raw posts.

    Each micro-batch is scored with the batch scorer and written to its own
    ``batch=<id>`` folder with overwrite, so a replayed batch replaces its own
    output and the union of folders holds every scored row exactly once.
    """
    def score_batch(batch: DataFrame, batch_id: int) -> None:
        scored = S.score_posts(P.clean_posts(batch), lexicon)
        write_parquet(scored, f"{sink}/batch={batch_id}")

    query = (source.writeStream.foreachBatch(score_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return _run(query, wait)


def read_batches(spark: SparkSession, sink: str) -> DataFrame:
    """Everything a per-batch sink holds, without the batch column."""
    return spark.read.parquet(sink).drop("batch")


def clean_lines_stream(spark: SparkSession, source: DataFrame, sink: str, checkpoint: str,
                       wait: bool = True) -> StreamingQuery:
    """Append clean English posts from arriving archive lines.

    Lines of English posts are de-duplicated on (member, line_no) in the
    checkpointed state, so a line arriving again, in a retry archive or as a
    repeated row, yields its post once. The file sink commits each batch once.
    """
    parsed = A.parse_lines(A.member_keys(source)).where(F.col("class") == "english")
    unique = parsed.select("member", "line_no", "post.*").dropDuplicates(["member", "line_no"])
    clean = P.clean_posts(unique)
    query = (clean.writeStream.format("parquet").option("checkpointLocation", checkpoint)
             .outputMode("append").trigger(availableNow=True).start(sink))
    return _run(query, wait)


def hashtag_report_stream(spark: SparkSession, source: DataFrame, zone_regions: DataFrame,
                          us_regions: DataFrame, report: str, checkpoint: str,
                          wait: bool = True) -> StreamingQuery:
    """Keep the stored hashtag report current as scored posts arrive.

    The running averages and counts live in the checkpointed state; after each
    batch the whole (small) report is rewritten, which is idempotent on replay.
    Posts of earlier months update their month's row.
    """
    lookup = broadcast_if_bounded(R.region_lookup(zone_regions, us_regions))
    placed = source.join(lookup, "user_tz").withColumn("month", utc_month(F.col("created_ts")))
    occ = R.tag_occurrences(placed, "month", "region_id", "region_name", "tweet_rating")
    running = (occ.groupBy("hashtag", "month", "region_id", "region_name")
               .agg(F.avg("tweet_rating").alias("rating"), F.count("*").alias("count")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_parquet(batch.select("hashtag", "month", "region_id", "region_name", "rating", "count"), report)

    query = (running.writeStream.outputMode("complete").foreachBatch(publish)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return _run(query, wait)


def hourly_activity_stream(spark: SparkSession, source: DataFrame, sink: str, checkpoint: str,
                           wait: bool = True) -> StreamingQuery:
    """Count English posts and distinct authors per UTC creation hour as raw posts arrive.

    The state holds one running count per (hour, author); each batch appends the
    counts it changed. Counts only grow, so the latest value of a pair is its
    largest, and replaying a batch changes nothing. :func:`hourly_activity`
    turns the sink into the per-hour report.
    """
    ts = created_ms(F.col("timestamp_ms"))
    english = source.where((F.col("lang") == "en") & ts.isNotNull())
    per_author = (english.groupBy(hour_start(ts).alias("hour_start"), F.col("user.id").alias("uid"))
                  .agg(F.count("*").alias("n")))

    def append(batch: DataFrame, batch_id: int) -> None:
        write_parquet(batch, f"{sink}/batch={batch_id}")

    query = (per_author.writeStream.outputMode("update").foreachBatch(append)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return _run(query, wait)


def hourly_activity(spark: SparkSession, sink: str) -> DataFrame:
    """``(hour_start, n_posts, n_users)`` from an hourly activity sink."""
    latest = read_batches(spark, sink).groupBy("hour_start", "uid").agg(F.max("n").alias("n"))
    return latest.groupBy("hour_start").agg(F.sum("n").cast("long").alias("n_posts"),
                                            F.count("uid").alias("n_users"))


def ingest_hours(spark: SparkSession, lines: DataFrame, store: str, force: bool = False) -> None:
    """Add the hours of a batch of archive lines to the hourly store at ``store``.

    Hours already in the store are skipped unless ``force``. Their new lines wait
    in the folder ``<store>-skipped``; a forced hour is rewritten from its stored
    and waiting lines together with the batch's. The store's hour folders are the
    record of hours written. Rows are checkpointed before the write because a
    forced rewrite reads the files it replaces.
    """
    rows = A.hourly_lines(lines)
    skipped = f"{store.rstrip('/')}-skipped"

    def kept(path: str) -> DataFrame:
        return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)

    ensure_checkpoint_dir(spark)
    if path_exists(spark, store):
        rows = rows.checkpoint()
        stored = kept(store)
        if force:
            seen = stored.unionByName(kept(skipped)) if path_exists(spark, skipped) else stored
            old = seen.join(rows.select(*A.STORE_KEYS).distinct(), A.STORE_KEYS, "left_semi")
            rows = A.hourly_lines(old.unionByName(rows).select("archive", "member", "line_no", "line"))
        else:
            written = stored.select(*A.STORE_KEYS).distinct()
            late = (rows.join(written, A.STORE_KEYS, "left_semi")
                    .join(stored, [*A.STORE_KEYS, "member", "line_no"], "left_anti"))
            write_parquet(late.select(*rows.columns), skipped, A.STORE_KEYS, mode="append")
            rows = rows.join(written, A.STORE_KEYS, "left_anti")
    write_parquet(rows.checkpoint().hint("rebalance", *A.STORE_KEYS), store, A.STORE_KEYS, dynamic=True)


def archive_ingest_stream(spark: SparkSession, source: DataFrame, store: str, checkpoint: str,
                          force: bool = False, wait: bool = True) -> StreamingQuery:
    """Feed arriving batches of archive lines to :func:`ingest_hours`, resuming after a stop."""
    def ingest(batch: DataFrame, batch_id: int) -> None:
        ingest_hours(spark, batch, store, force)

    query = (source.writeStream.foreachBatch(ingest)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return _run(query, wait)


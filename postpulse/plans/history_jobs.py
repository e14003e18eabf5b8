"""Jobs over repeated deliveries: duplicates, dedupe, id-keyed merge, author snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators import dedupe as D
from postpulse.operators import posts as P
from postpulse.operators import scoring as S
from postpulse.plans.common import Tables, read_stored
from postpulse.schemas import SCORED_COLUMNS
from postpulse.sources.sinks import write_parquet
from postpulse.storage import ensure_checkpoint_dir, path_exists, run_folder

# Stored tables keyed by id are split into this many hash buckets, so a merge
# rewrites only the buckets its update touches. Size it so a bucket stays a few
# hundred megabytes: thousands of buckets for a table of many terabytes.
ID_BUCKETS = 64


def id_bucket(col: str = "id", buckets: int = ID_BUCKETS) -> F.Column:
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


def _write_buckets(df: DataFrame, path: str, dynamic: bool) -> None:
    """Write rows clustered by bucket (one file per bucket where it fits, hot
    buckets split by adaptive execution)."""
    write_parquet(df.hint("rebalance", "id_bucket"), path, ["id_bucket"], dynamic=dynamic)


def duplicate_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post ids delivered more than once, and whether their copies agree."""
    return D.duplicate_posts(Tables(spark, tables_dir).raw_posts)


def dedupe_raw_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One raw row per post id, keeping the most advanced author state."""
    return D.most_advanced(Tables(spark, tables_dir).raw_posts)


def _create_keyed(rows: DataFrame, path: str) -> None:
    """Write ``rows`` (with ``id_bucket``) as a new id-bucketed table, one row per id."""
    _write_buckets(D.merge_by_id(rows.limit(0), rows), path, dynamic=False)


def merge_into(spark: SparkSession, store_path: str, update: DataFrame, key: str = "id") -> DataFrame:
    """Merge ``update`` into the id-bucketed table at ``store_path`` (created when
    missing) and return the stored table.

    Only the buckets holding an updated id are read, merged and rewritten
    (dynamic partition overwrite). The merged rows are checkpointed first, so the
    rewrite never reads the files it replaces.
    """
    ensure_checkpoint_dir(spark)
    # The update feeds both the touched-bucket list and the merge: compute it once.
    keyed = update.withColumn("id_bucket", id_bucket(key)).checkpoint()
    if not path_exists(spark, store_path):
        _create_keyed(keyed, store_path)
        return read_stored(spark, store_path, keyed)
    stored = read_stored(spark, store_path, keyed)
    touched = keyed.select("id_bucket").distinct()
    current = stored.join(touched, "id_bucket", "left_semi")
    merged = D.merge_by_id(current.select(*keyed.columns), keyed)
    _write_buckets(merged.checkpoint(), store_path, dynamic=True)
    return read_stored(spark, store_path, keyed)


def merge_posts_into(spark: SparkSession, path: str, scored: DataFrame, raw: DataFrame,
                     lexicon: DataFrame) -> DataFrame:
    """Store ``scored`` at ``path`` with one row per id, then upsert the posts of ``raw``, scored."""
    _create_keyed(scored.withColumn("id_bucket", id_bucket()), path)
    return merge_into(spark, path, S.score_posts(P.clean_posts(raw), lexicon))


def merge_scored_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newly scored raw posts upserted by id into a copy of the stored scored posts."""
    t = Tables(spark, tables_dir)
    path = run_folder(spark, "scored_by_id")
    return merge_posts_into(spark, path, t.scored_posts, t.raw_posts, t.lexicon).select(*SCORED_COLUMNS)


def snapshot_into(spark: SparkSession, store_path: str, raw_batch: DataFrame, batch: int) -> DataFrame:
    """Add the author snapshot of a batch of raw posts to the snapshot table at
    ``store_path`` and return the authors with a timed post.

    The table keeps each batch's snapshot in a folder of its own, so the same
    batch arriving again replaces itself, and no write touches earlier batches.
    Authors seen only without a time are kept too: later batches add to their
    post counts."""
    snapshot = D.latest_user_snapshot(raw_batch, timed_only=False)
    write_parquet(snapshot, f"{store_path}/batch={batch}")
    parts = read_stored(spark, store_path, snapshot.withColumn("batch", F.lit(batch)))
    return D.combine_snapshots(parts).where(F.col("last_ts").isNotNull())


def latest_user_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current author profile from each author's latest raw post, kept in a
    snapshot table that later batches add to."""
    return snapshot_into(spark, run_folder(spark, "user_snapshot"), Tables(spark, tables_dir).raw_posts, batch=0)


_RAW_COLS = "lang, timestamp_ms, truncated, text, entities, extended_tweet, \"user\""

DUPLICATE_POSTS_SQL = f"""
SELECT id, count(*) AS n_rows, count(DISTINCT ({_RAW_COLS})) AS n_versions
FROM raw_posts GROUP BY id HAVING count(*) >= 2
"""

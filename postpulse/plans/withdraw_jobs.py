"""Honouring delete notices: posts their authors deleted leave the stored tables and stay out.

A folder holds three tables with one part per batch of archive lines:
``deleted_ids``, ``clean_posts`` and ``scored_posts``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators import archive as A
from postpulse.operators import scoring as S
from postpulse.plans import archive_jobs as AJ
from postpulse.plans.common import Tables, read_stored
from postpulse.schemas import CLEAN_COLUMNS
from postpulse.sources.sinks import write_parquet
from postpulse.storage import ensure_checkpoint_dir, run_folder


def withdraw_from(spark: SparkSession, path: str, deleted: DataFrame) -> None:
    """Remove the posts named in ``deleted`` from the table at ``path``, rewriting only the batches that hold any."""
    ensure_checkpoint_dir(spark)
    stored = spark.read.parquet(path)
    hit = [row["batch"] for row in stored.join(deleted, "id", "left_semi").select("batch").distinct().collect()]
    for batch in hit:
        # Checkpointed, since the write replaces the files that these rows come from.
        kept = A.without_posts(stored.where(F.col("batch") == batch), deleted).drop("batch").checkpoint()
        write_parquet(kept, f"{path}/batch={batch}")


def take_batch(spark: SparkSession, folder: str, lines: DataFrame, lexicon: DataFrame, batch: int) -> DataFrame:
    """Add a batch of archive lines to the tables in ``folder``; returns the clean posts of all batches.

    Deleted ids are kept, so a post that arrives after its notice stays out; posts
    stored by earlier batches are removed. A batch taken again replaces itself.
    """
    write_parquet(A.deleted_ids(lines), f"{folder}/deleted_ids/batch={batch}")
    deleted = spark.read.schema("id BIGINT").parquet(f"{folder}/deleted_ids").select("id").distinct()
    clean = A.without_posts(A.clean_posts_from_lines(lines), deleted)
    write_parquet(clean, f"{folder}/clean_posts/batch={batch}")
    # Scored as read back from the table, whose rows keep their places in a repeated task.
    scored = S.score_posts(read_stored(spark, f"{folder}/clean_posts/batch={batch}", clean), lexicon)
    write_parquet(scored, f"{folder}/scored_posts/batch={batch}")
    for table in ("clean_posts", "scored_posts"):
        withdraw_from(spark, f"{folder}/{table}", deleted)
    return read_stored(spark, f"{folder}/clean_posts", clean)


def withdraw_deleted_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean posts from archive lines that no delete notice names."""
    t = Tables(spark, tables_dir)
    return take_batch(spark, run_folder(spark, "posts"), t.post_lines, t.lexicon, batch=0).select(*CLEAN_COLUMNS)


WITHDRAW_DELETED_POSTS_SQL = f"""
SELECT * FROM ({AJ.CLEAN_POSTS_FROM_LINES_SQL}) WHERE id NOT IN (
    SELECT CAST(json_extract(j, '$.delete.status.id') AS BIGINT) FROM {AJ._CLASSED_SQL}
    WHERE class = 'notice' AND json_type(j, '$.delete.status.id') IN ('BIGINT', 'UBIGINT'))
"""

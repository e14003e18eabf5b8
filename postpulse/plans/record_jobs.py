"""Jobs over the ``\\x0B``-separated clean-post text files (table ``clean_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.calendar import MONTH_NAMES, utc_month
from postpulse.operators import records as RC
from postpulse.operators import scoring as S
from postpulse.plans.common import Tables, read_stored, store
from postpulse.schemas import SCORED_COLUMNS
from postpulse.sources.sinks import write_parquet
from postpulse.storage import run_folder


def repair_clean_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One text record per post, rejoining records split by embedded newlines."""
    return RC.repair_records(Tables(spark, tables_dir).clean_lines)


def read_clean_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed clean posts parsed from the repaired text records."""
    return RC.parse_records(RC.repair_records(Tables(spark, tables_dir).clean_lines))


def quarantine_clean_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repaired records that do not parse, with the reason; written to a stored table."""
    bad = RC.quarantine_records(RC.repair_records(Tables(spark, tables_dir).clean_lines))
    return store(spark, bad, "quarantined_records")


def post_fields_by_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Id, author, tags and text picked by position from lines starting with an 18-digit id."""
    return RC.fields_by_position(Tables(spark, tables_dir).clean_lines)


def _scored_from_lines(lines: DataFrame, lexicon: DataFrame) -> DataFrame:
    posts = RC.parse_records(RC.repair_records(lines), keep=RC.RECORD_KEY)
    return S.score_posts(posts, lexicon, key=list(RC.RECORD_KEY))


def score_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean-post text files scored against the lexicon, stored per UTC month."""
    t = Tables(spark, tables_dir)
    scored = _scored_from_lines(t.clean_lines, t.lexicon).withColumn("month", utc_month(F.col("created_ts")))
    return store(spark, scored, "scored_posts", ["month"]).select(*SCORED_COLUMNS)


def month_files(lines: DataFrame, month_name: str) -> DataFrame:
    """Lines of the files under ``processed/<month_name>/``, re-run files included."""
    return lines.where(F.col("file").startswith(f"processed/{month_name}/"))


def score_month_into(spark: SparkSession, lines: DataFrame, lexicon: DataFrame, month_name: str,
                     store_path: str) -> DataFrame:
    """Score one month's files and replace only that month's partition of the
    stored scored-post table at ``store_path``. A rerun leaves the same rows."""
    if month_name not in MONTH_NAMES:
        raise ValueError(f"not a month name: {month_name!r}")
    scored = _scored_from_lines(month_files(lines, month_name), lexicon)
    month_path = f"{store_path}/month_name={month_name}"  # replaced as a whole, also by an empty result
    write_parquet(scored, month_path)
    return read_stored(spark, month_path, scored).select(*SCORED_COLUMNS)


def score_month(spark: SparkSession, tables_dir: str, month_name: str = "november") -> DataFrame:
    """Score one calendar month's clean-post files into the stored scored posts."""
    t = Tables(spark, tables_dir)
    return score_month_into(spark, t.clean_lines, t.lexicon, month_name, run_folder(spark, "scored_by_month"))


REPAIR_CLEAN_RECORDS_SQL = RC.REPAIRED_RECORDS_SQL
READ_CLEAN_POSTS_SQL = RC.parsed_records_sql(RC.REPAIRED_RECORDS_SQL)
QUARANTINE_CLEAN_RECORDS_SQL = RC.QUARANTINED_RECORDS_SQL
POST_FIELDS_BY_POSITION_SQL = RC.FIELDS_BY_POSITION_SQL
SCORE_POSTS_SQL = S.scored_posts_sql(READ_CLEAN_POSTS_SQL)
SCORE_MONTH_SQL = S.scored_posts_sql(RC.parsed_records_sql(
    RC.REPAIRED_RECORDS_SQL.replace("FROM clean_lines", "FROM clean_lines WHERE starts_with(file, 'processed/november/')")))

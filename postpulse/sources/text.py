"""Readers for the delimited text forms that posts, lexicons and reports take."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse import schemas
from postpulse.functions.fields import field_at
from postpulse.functions.tags import decode_tag_text


def read_posts_json(spark: SparkSession, path: str) -> DataFrame:
    """Nested JSON lines (plain or bzip2, concatenated streams included) with the
    raw post schema. A line that does not parse gives a row of nulls, which the
    language filter drops."""
    return spark.read.schema(schemas.RAW_POST).json(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Physical lines of text files, split on ``\\n`` only (a bare ``\\r`` stays in
    the line), with the file they came from."""
    return (spark.read.option("lineSep", "\n").text(path)
            .select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("line")))


def read_fields(spark: SparkSession, path: str, sep: str, positions: dict[str, int],
                line_filter: str | None = None) -> DataFrame:
    """Fields picked by position from every line of the text files at ``path``.

    ``positions`` maps an output name to a one-based position, negative counting
    from the end; a missing position gives null. ``line_filter`` is an optional
    regular expression a line must match to be kept.
    """
    lines = read_lines(spark, path)
    if line_filter:
        lines = lines.where(F.col("line").rlike(line_filter))
    return lines.select("file", *[field_at(F.col("line"), sep, i).alias(name) for name, i in positions.items()])


def _typed_text(df: DataFrame, schema, tag_column: str | None, empty_tags_as_null: bool = True) -> DataFrame:
    cols = []
    for field in schema.fields:
        c = F.col(field.name)
        if field.name == tag_column:
            cols.append(decode_tag_text(c, empty_tags_as_null).alias(field.name))
        elif field.dataType.simpleString() == "string":
            cols.append(F.when(c != "", c).alias(field.name))
        else:
            cols.append(c.try_cast(field.dataType).alias(field.name))
    return df.select(*cols)


def _raw_string_csv(spark: SparkSession, path: str, schema, sep: str) -> DataFrame:
    as_text = ", ".join(f"`{f.name}` STRING" for f in schema.fields)
    return (spark.read.schema(as_text)
            .options(sep=sep, quote="", escape="", mode="PERMISSIVE", lineSep="\n")
            .csv(path))


def read_clean_text(spark: SparkSession, path: str) -> DataFrame:
    """Clean posts stored as ``\\x0B``-separated text, one repaired record per line.

    Quotes mean nothing; an empty field is null, a bad number is null and the
    tag field ``{(a),(b)}`` becomes an array.
    """
    raw = _raw_string_csv(spark, path, schemas.CLEAN_POST, "\x0b")
    return _typed_text(raw, schemas.CLEAN_POST, "hashtags")


def read_scored_text(spark: SparkSession, path: str) -> DataFrame:
    """Scored posts stored as ``;``-separated text with tags as ``{(a),(b)}``;
    ``{}`` reads as an empty list and an empty field as null."""
    raw = _raw_string_csv(spark, path, schemas.SCORED_POST, ";")
    return _typed_text(raw, schemas.SCORED_POST, "hashtags", empty_tags_as_null=False)


def read_lexicon(spark: SparkSession, path: str) -> DataFrame:
    """Tab-separated word and integer rating."""
    return spark.read.schema(schemas.LEXICON).options(sep="\t", quote="").csv(path)


def read_valences(spark: SparkSession, path: str) -> DataFrame:
    """Tab-separated word and valence for the rule-based scorer."""
    return spark.read.schema(schemas.VALENCES).options(sep="\t", quote="").csv(path)


def read_regions(spark: SparkSession, path: str) -> DataFrame:
    """Headerless ``id,name`` region list."""
    return spark.read.schema(schemas.REGIONS).csv(path)


def read_zone_map(spark: SparkSession, path: str) -> DataFrame:
    """Headerless ``tz,region_id`` zone map."""
    return spark.read.schema(schemas.ZONE_MAP).csv(path)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """A stored report: Parquet keeps its own schema."""
    return spark.read.parquet(path)


def read_features(spark: SparkSession, path: str, mode: str = "DROPMALFORMED") -> DataFrame:
    """User profiles stored as CSV with a header, typed by the profile schema.
    Malformed rows are dropped; with ``mode="FAILFAST"`` they stop the job."""
    return (spark.read.schema(schemas.USER_PROFILE)
            .options(header=True, mode=mode).csv(path))

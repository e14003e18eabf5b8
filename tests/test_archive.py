"""Archive-line jobs against expected-result SQL, plus line classes on made-up lines."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from postpulse.operators import archive as A


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_line_classes(spark):
    lines = {
        '{"id":1,"lang":"en"}': "english",
        '{"id":1,"lang":"es"}': "other_lang",
        '{"id":1,"lang":"EN"}': "other_lang",
        '{"id":1}': "no_lang",
        '{"id":1,"lang":null}': "no_lang",
        '{"delete":{"status":{"id":5}}}': "notice",
        '{"id":1,"lang":"en"': "broken",
        '{"id":1,"lang":"en"} trailing': "broken",
        '{"id":1,"lang":"en"}{"id":2}': "broken",
        '[1,2]': "broken",
        '': "broken",
    }
    df = spark.createDataFrame([(k,) for k in lines], "line string")
    got = {r.line: r["class"] for r in A.parse_lines(df).select("line", "class").collect()}
    assert got == lines


def test_kept_and_quarantined_lines_cover_every_line(spark, tables_dir):
    lines = spark.read.parquet(os.path.join(tables_dir, "post_lines.parquet"))
    kept = A.clean_posts_from_lines(lines).count()
    quarantined = A.quarantine_lines(lines).count()
    distinct = A.member_keys(lines).select("member", "line_no").distinct().count()
    assert kept + quarantined == distinct


def test_quality_sums_to_hour_store(spark, tables_dir):
    lines = spark.read.parquet(os.path.join(tables_dir, "post_lines.parquet"))
    quality = A.line_quality(lines).groupBy(*A.HOUR_KEYS).agg(F.sum("n_lines").alias("n"))
    hours = A.hour_summary(A.hourly_lines(lines)).select(*A.HOUR_KEYS, F.col("n_lines").alias("n"))
    assert quality.exceptAll(hours).count() == 0 and hours.exceptAll(quality).count() == 0

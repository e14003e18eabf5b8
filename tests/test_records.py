"""Clean-post text records: repair, parsing, quarantine and scoring from text."""

from __future__ import annotations

import os

import pytest
from postpulse.plans import record_jobs as J
from tests.oracle import assert_same

JOBS = ["repair_clean_records", "read_clean_posts", "quarantine_clean_records",
        "post_fields_by_position", "score_posts", "score_month"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", JOBS)
def test_matches_expected_sql(spark, tables_dir, name):
    assert_same(getattr(J, name)(spark, tables_dir), getattr(J, name.upper() + "_SQL"), tables_dir)


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file string, line_no bigint, line string")


def brute_force_repair(rows):
    """Records rebuilt by walking each file's lines in order."""
    import re
    out = []
    for file in sorted({r[0] for r in rows}):
        current = None
        for _, no, line in sorted(r for r in rows if r[0] == file):
            if current is None or re.match(r"[0-9]{18}\x0b", line):
                if current:
                    out.append(tuple(current))
                current = [file, no, 1, line]
            else:
                current[2] += 1
                current[3] = current[3] + " " + line
        out.append(tuple(current))
    return sorted(out)


def test_score_month_replaces_only_its_partition(spark, tables_dir, tmp_path):
    lines = spark.read.parquet(os.path.join(tables_dir, "clean_lines.parquet"))
    lexicon = spark.read.parquet(os.path.join(tables_dir, "lexicon.parquet"))
    path = str(tmp_path / "scored")
    nov = J.score_month_into(spark, lines, lexicon, "november", path).count()
    dec = J.score_month_into(spark, lines, lexicon, "december", path).count()
    again = J.score_month_into(spark, lines, lexicon, "november", path).count()
    stored = spark.read.parquet(path)
    assert again == nov
    assert stored.count() == nov + dec

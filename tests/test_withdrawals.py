"""Deleted posts leave the stored tables and stay out."""

from __future__ import annotations

import json
import os

import pytest

from postpulse.plans import withdraw_jobs as J
from postpulse.storage import run_folder
from tests.oracle import assert_same

POST_ID = 900_000_000_000_000_000


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_expected_sql(spark, data_root, folder):
    tables_dir = os.path.join(data_root, folder)
    assert_same(J.withdraw_deleted_posts(spark, tables_dir), J.WITHDRAW_DELETED_POSTS_SQL, tables_dir)


def _lines(spark, hour: int, objects: list[dict]):
    rows = [("a.tar", f"2017/11/01/{hour:02d}/00.json.bz2", i, json.dumps(o)) for i, o in enumerate(objects, 1)]
    return spark.createDataFrame(rows, "archive STRING, member STRING, line_no INT, line STRING")


def test_notices_hold_before_and_after_their_post(spark):
    # Made-up posts and notices.
    def post(n):
        return {"id": POST_ID + n, "lang": "en", "text": "good day", "user": {"id": n}}

    def notice(value):
        return {"delete": {"status": {"id": value}}}

    lexicon = spark.createDataFrame([("good", 3.0)], "word STRING, rating DOUBLE")
    folder = run_folder(spark, "withdrawals")
    first = _lines(spark, 1, [post(1), post(2), post(2), notice(POST_ID + 3), notice(str(POST_ID + 1)), notice(None)])
    second = _lines(spark, 2, [post(3), post(4), notice(POST_ID + 2), notice(7)])
    third = _lines(spark, 3, [notice(POST_ID + 1)])

    def ids(df):
        return sorted(r.id - POST_ID for r in df.collect())

    assert ids(J.take_batch(spark, folder, first, lexicon, 1)) == [1, 2, 2]
    for _ in range(2):  # a batch taken again changes nothing
        assert ids(J.take_batch(spark, folder, second, lexicon, 2)) == [1, 4]
    # The first batch is now empty, and both tables lost its posts.
    assert ids(J.take_batch(spark, folder, third, lexicon, 3)) == [4]
    assert ids(spark.read.parquet(f"{folder}/scored_posts")) == [4]

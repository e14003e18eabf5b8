"""Keys that hold a large share of the rows: map-side reduction in the plans and
correct results on skewed made-up data."""

from __future__ import annotations

from pyspark.sql import functions as F

from postpulse import schemas
from postpulse.operators import archive as A


def _plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def _skewed_scored(spark, n=3000):
    # Made-up posts: author 7 and post id 1 each carry a third of the rows.
    rows = []
    for i in range(n):
        uid = 7 if i % 3 == 0 else 100000 + i
        pid = 1 if i % 3 == 1 else 10 ** 17 + i
        rows.append((pid, uid, i % 50, 1, 1, i, "EST", 1512086400000 + i, float(i % 5 - 2), None,
                     ["Hot", "tag%d" % (i % 7)] if i % 2 else ["hot"]))
    return spark.createDataFrame(rows, schemas.SCORED_POST).repartition(8)


def test_many_copies_of_one_line_count_once(spark):
    # Made-up archive lines: one line delivered in a thousand archives.
    rows = [("a%04d.tar" % i, "2017/11/03/14/05_s0.json.bz2", 1, '{"id":1,"lang":"en"}') for i in range(1000)]
    rows.append(("b.tar", "2017/11/03/14/05_s0.json.bz2", 2, '{"id":2,"lang":"es"}'))
    lines = spark.createDataFrame(rows, "archive string, member string, line_no int, line string").repartition(8)
    assert A.clean_posts_from_lines(lines).count() == 1
    quarantined = A.quarantine_lines(lines).collect()
    assert [(r.archive, r.reason) for r in quarantined] == [("b.tar", "not_english")]
    summary = A.hour_summary(A.hourly_lines(lines)).collect()
    assert [(r.n_members, r.n_lines) for r in summary] == [(1, 2)]

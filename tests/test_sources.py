"""Sources and sinks: archives, numbered lines, delimited text round trips."""

from __future__ import annotations

import bz2
import io
import os
import tarfile

import pytest
from pyspark.sql import functions as F

from postpulse.operators import archive as A
from postpulse.plans import scoring_jobs
from postpulse.sources import files, text
from postpulse.sources.sinks import write_delimited
from postpulse.schemas import CLEAN_POST


def _add(tar, name, data):
    info = tarfile.TarInfo(name)
    info.size = len(data)
    tar.addfile(info, io.BytesIO(data))


def test_read_archives_streams_bz2_members(spark, tmp_path):
    folder = tmp_path / "archives"
    folder.mkdir()
    # Made-up post lines; the second member holds two concatenated bzip2 streams.
    first = b'{"id":1,"lang":"en","text":"hi"}\n{"delete":{}}\n'
    second = bz2.compress(b'{"id":2,"lang":"es"}\r\n') + bz2.compress(b'{"id":3,"lang":"en"')
    with tarfile.open(folder / "stream-2017-11-03-s000.tar", "w") as tar:
        _add(tar, "2017/11/03/14/05_s000.json.bz2", bz2.compress(first))
        _add(tar, "2017/11/03/15/01_s000.json.bz2", second)
        _add(tar, "2017/11/03/README.txt", b"notes\n")
    with tarfile.open(folder / "stream-2017-11-04-s000.tar", "w") as tar:
        _add(tar, "2017/11/04/00/00_s000.json.bz2", bz2.compress(b'{"id":4,"lang":"en"}'))
    rows = sorted(tuple(r) for r in files.read_archives(spark, str(folder)).collect())
    assert rows == [
        ("stream-2017-11-03-s000.tar", "2017/11/03/14/05_s000.json.bz2", 1, '{"id":1,"lang":"en","text":"hi"}'),
        ("stream-2017-11-03-s000.tar", "2017/11/03/14/05_s000.json.bz2", 2, '{"delete":{}}'),
        ("stream-2017-11-03-s000.tar", "2017/11/03/15/01_s000.json.bz2", 1, '{"id":2,"lang":"es"}\r'),
        ("stream-2017-11-03-s000.tar", "2017/11/03/15/01_s000.json.bz2", 2, '{"id":3,"lang":"en"'),
        ("stream-2017-11-03-s000.tar", "2017/11/03/README.txt", 1, "notes"),
        ("stream-2017-11-04-s000.tar", "2017/11/04/00/00_s000.json.bz2", 1, '{"id":4,"lang":"en"}'),
    ]
    clean = A.clean_posts_from_lines(files.read_archives(spark, str(folder)))
    assert sorted(r.id for r in clean.collect()) == [1, 4]


def test_clean_text_round_trip(spark, tmp_path):
    rows = [(1, 2, 3, 4, 5, 6, "EST", 7, 'a "quoted" bio', "text; with, marks", ["x", "Y"]),
            (9, None, None, None, None, None, None, None, None, None, None)]
    df = spark.createDataFrame(rows, CLEAN_POST)
    path = str(tmp_path / "clean")
    write_delimited(df, path, "\x0b", header=False)
    back = text.read_clean_text(spark, path)
    assert sorted(tuple(r) for r in back.collect()) == sorted(
        [tuple(r) for r in df.collect()], key=lambda r: r[0])


def test_scored_text_reader_decodes_tags(spark, tmp_path):
    path = tmp_path / "scored.txt"
    path.write_text("123;7;1;2;3;4;PST;1512086400000;2.5;;{(Bitcoin),(news)}\n"
                    "124;8;x;2;3;4;;;-1.0;0.5;\n")
    rows = {r.id: r for r in text.read_scored_text(spark, str(path)).collect()}
    assert rows[123].hashtags == ["Bitcoin", "news"] and rows[123].user_desc_rating is None
    assert rows[124].user_followers is None and rows[124].user_tz is None and rows[124].hashtags is None


def test_scored_text_export_round_trip(spark, data_root, tmp_path):
    from postpulse.plans import scoring_jobs as J
    from postpulse.sources.sinks import delimited_line, write_text_lines
    tables_dir = os.path.join(data_root, "odd")
    scored = spark.read.parquet(os.path.join(tables_dir, "scored_posts.parquet"))
    assert J.export_scored_posts_text(spark, tables_dir).count() == scored.count()
    marks = "[;(),]"
    # An empty string and null are both an empty field, so an empty label cannot round-trip.
    safe = scored.where(~F.coalesce(F.col("user_tz").rlike(marks) | (F.col("user_tz") == ""), F.lit(False))
                        & ~F.coalesce(F.exists("hashtags", lambda t: t.rlike(marks)), F.lit(False)))
    path = str(tmp_path / "lines")
    write_text_lines(safe.select(delimited_line(safe, ";").alias("line")), path)
    back = text.read_scored_text(spark, path)
    assert back.exceptAll(safe).count() == 0 and safe.exceptAll(back).count() == 0


def test_month_partition_pruning_reaches_the_scan(spark, tmp_path, capsys):
    df = spark.createDataFrame([(1, 11), (2, 12)], "id long, month int")
    df.write.partitionBy("month").parquet(str(tmp_path / "t"))
    spark.read.parquet(str(tmp_path / "t")).where(F.col("month") == 11).explain()
    assert "PartitionFilters: [isnotnull(month" in capsys.readouterr().out


def test_read_fields_by_position(spark, tmp_path):
    path = tmp_path / "lines.txt"
    # Made-up delimited lines.
    path.write_text("123456789012345678\x0b7\x0bhello\x0b{(a)}\nshort\nno id here\x0bx\n")
    rows = text.read_fields(spark, str(path), "\x0b", {"id": 1, "uid": 2, "text": -2, "tags": -1},
                            line_filter=r"^[0-9]{18}").collect()
    assert [(r.id, r.uid, r.text, r.tags) for r in rows] == [("123456789012345678", "7", "hello", "{(a)}")]


def test_read_posts_json_keeps_every_stream(spark, tmp_path):
    from postpulse.operators import posts as P
    # Made-up posts: one broken line, one without a language, two bzip2 streams.
    first = b'{"id": 1, "lang": "en", "text": "a", "truncated": false, "user": {"id": 9}}\n{"id": 2, "lang"\n'
    second = b'{"id": 3, "text": "no lang"}\n{"id": 4, "lang": "en", "text": "b", "truncated": true}\n'
    (tmp_path / "posts.json.bz2").write_bytes(bz2.compress(first) + bz2.compress(second))
    raw = text.read_posts_json(spark, str(tmp_path / "posts.json.bz2"))
    assert sorted(r.id for r in raw.where("id is not null").collect()) == [1, 3, 4]
    clean = {r.id: (r.text, r.uid) for r in P.clean_posts(raw).collect()}
    assert clean == {1: ("a", 9), 4: (None, None)}


def test_command_line_runs_a_job(spark, data_root, tmp_path):
    from postpulse import cli
    out = str(tmp_path / "report")
    cli.main(["hashtag_counts", os.path.join(data_root, "sf0.001"), out])
    assert spark.read.parquet(out).columns == ["hashtag", "count"]


def test_truncated_archive_keeps_lines_before_the_damage(spark, tmp_path):
    folder = tmp_path / "archives"
    folder.mkdir()
    buf = io.BytesIO()
    with tarfile.open(fileobj=buf, mode="w") as tar:
        _add(tar, "2017/11/03/14/05_s000.json.bz2", bz2.compress(b'{"id":1,"lang":"en"}\n'))
        _add(tar, "2017/11/03/14/06_s000.json.bz2", bz2.compress(b'{"id":2,"lang":"en"}\n' * 2000))
    data = buf.getvalue()
    (folder / "cut.tar").write_bytes(data[: len(data) // 2])
    rows = files.read_archives(spark, str(folder)).collect()
    assert ("cut.tar", "2017/11/03/14/05_s000.json.bz2", 1, '{"id":1,"lang":"en"}') in [tuple(r) for r in rows]


def test_failed_read_of_an_archive_is_not_taken_for_damage():
    class Broken:
        def read(self, size=-1):
            raise OSError("connection reset")

    with pytest.raises(files.StorageError):
        files._Raw(Broken()).read(10)


def test_lookup_readers(spark, tmp_path):
    for name, content in (("lexicon", "good\t3\n\"quoted\t-2\n"), ("valences", "good\t1.9\n"), ("regions", "1,West\n"),
                          ("zones", "Pacific Time (US & Canada),1\n")):
        (tmp_path / name).write_text(content)

    def rows(read, name):
        return [tuple(r) for r in read(spark, str(tmp_path / name)).collect()]

    assert rows(text.read_lexicon, "lexicon") == [("good", 3), ('"quoted', -2)]
    assert rows(text.read_valences, "valences") == [("good", 1.9)]
    assert rows(text.read_regions, "regions") == [(1, "West")]
    assert rows(text.read_zone_map, "zones") == [("Pacific Time (US & Canada)", 1)]


def test_search_in_a_report_stored_earlier(spark, data_root, tmp_path):
    tables_dir = os.path.join(data_root, "sf0.01")
    scoring_jobs.hashtag_sentiment(spark, tables_dir).write.parquet(str(tmp_path / "report"))
    found = scoring_jobs.search_stored_report(spark, str(tmp_path / "report")).collect()
    assert found and found == scoring_jobs.search_hashtag(spark, tables_dir).collect()

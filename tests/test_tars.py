"""Tar archives: whole members give lines, damaged ones a reason, and the hourly
store is built from both the table and a folder of tar files."""

from __future__ import annotations

import bz2
import io
import os
import tarfile
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.sql import functions as F

from postpulse.operators import archive as A
from postpulse.sources import files


def tar_of(*members: tuple[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with tarfile.open(fileobj=buf, mode="w") as tar:
        for name, data in members:
            info = tarfile.TarInfo(name)
            info.size = len(data)
            tar.addfile(info, io.BytesIO(data))
    return buf.getvalue()


def minute(n: int) -> str:
    return f"2017/11/03/14/{n:02d}_s000.json.bz2"


def archive_rows(stream) -> list[tuple]:
    index = list(files._index_rows("a.tar", stream))
    return [row for archive, member, start, size, latest, reason in index if latest
            for row in files._member_rows(archive, member, reason, stream, start, size)]


def scan(data: bytes) -> tuple[dict, dict]:
    """Lines and damage reasons per member of one archive."""
    lines, damage = {}, {}
    for _, member, no, line, reason in archive_rows(io.BytesIO(data)):
        if no:
            lines.setdefault(member, []).append(line)
        elif reason is None:
            lines.setdefault(member, [])
        else:
            damage[member] = reason
    return lines, damage


def test_members_are_whole_or_damaged():
    # Deliberately damaged members, made for the test.
    good = bz2.compress(b"a\n\nb")
    flipped = bytearray(bz2.compress(b"text " * 500))
    flipped[len(flipped) // 2] ^= 0xFF
    lines, damage = scan(tar_of(
        (minute(0), good + bz2.compress(b"c\r\n")), (minute(1), good[:-4]), (minute(2), b"plain"),
        (minute(3), bytes(flipped)), (minute(4), good + good[:9]), (minute(5), good + b"junk"), (minute(6), b""),
        (minute(7), bz2.compress(b"") + good), (minute(8), bz2.compress(b"old")), (minute(8), bz2.compress(b"new"))))
    assert lines == {minute(0): ["a", "", "bc\r"], minute(6): [], minute(7): ["a", "", "b"], minute(8): ["new"]}
    assert set(damage) == {minute(n) for n in (1, 2, 3, 4, 5)} and all(damage.values())


def test_tars_that_break_off():
    big = bz2.compress(os.urandom(20_000))
    data = tar_of((minute(0), bz2.compress(b"a")), (minute(1), big))
    lines, damage = scan(data[:10_000])
    assert lines == {minute(0): ["a"]} and set(damage) == {minute(1)}
    first = tar_of((minute(0), bz2.compress(b"a")))[:1024]
    assert scan(first) == ({minute(0): ["a"]}, {})
    lines, damage = scan(first + b"x" * 2000)
    assert lines == {minute(0): ["a"]} and set(damage) == {None}
    assert set(scan(b"")[1]) == set(scan(b"no tar" * 300)[1]) == {None}


def test_failed_read_stops_the_archive():
    class Failing(io.BytesIO):
        def read(self, size=-1):
            if self.tell() >= 1024:
                raise OSError("connection reset")
            return super().read(size)

    with pytest.raises(files.StorageError):
        archive_rows(Failing(tar_of((minute(0), bz2.compress(b"a" * 5000)), (minute(1), b""))))


def unpacked_batches(*members: bytes) -> list[pd.DataFrame]:
    """The batches in which one task hands over the rows of packed members."""
    packed = pd.DataFrame([("a.tar", minute(i), None, data) for i, data in enumerate(members)],
                          columns=["archive", "member", "reason", "data"])
    return files._scan_packed(SimpleNamespace(mapInPandas=lambda unpack, schema: list(unpack(iter([packed])))))


def test_small_members_share_a_batch(monkeypatch):
    members = [bz2.compress(b"line %d\n" % i) for i in range(60)]
    [batch] = unpacked_batches(*members)
    assert list(batch.query("line_no > 0")["line"]) == [f"line {i}" for i in range(60)]
    monkeypatch.setattr(files, "BATCH_BYTES", 100)
    batches = unpacked_batches(*members)
    assert len(batches) == 4 and pd.concat(batches, ignore_index=True).equals(batch)


def test_large_members_are_whole_or_damaged_too():
    # A member beyond what is kept in memory, and a copy that was deliberately cut short.
    text = b"".join(b"%d\n" % i for i in range(300_000))
    assert len(text) > files.BLOCK_BYTES
    packed = bz2.compress(text)
    lines, damage = scan(tar_of((minute(0), packed), (minute(1), packed[:-4])))
    assert lines == {minute(0): text.decode().splitlines()} and list(damage) == [minute(1)]


def test_every_archive_has_its_own_task(spark, tmp_path):
    for n in range(40):
        (tmp_path / f"{n:02d}.tar").write_bytes(b"")
    parts = files._file_paths(spark, str(tmp_path), "*.tar").groupBy(F.spark_partition_id()).count().collect()
    assert [r["count"] for r in parts] == [1] * 40


def test_one_archive_feeds_many_tasks(spark, tmp_path):
    data = tar_of(*[(minute(n), bz2.compress(b"line")) for n in range(60)], (minute(7), bz2.compress(b"again\nand again")))
    (tmp_path / "a.tar").write_bytes(data)
    scan = files.scan_archive_files(spark, str(tmp_path)).withColumn("task", F.spark_partition_id()).where("line_no > 0").collect()
    assert len(scan) == 61 and len({r.task for r in scan}) == spark.sparkContext.defaultParallelism


def test_each_line_is_shuffled_once_also_in_split_hours(spark):
    rows = [(archive, minute(m), n, f"{m} {n}") for archive in "ba" for m in range(20) for n in range(3)]
    lines = spark.createDataFrame(rows, "archive string, member string, line_no int, line string")
    split = A.hours_to_split(lines, task_lines=30)
    assert split.first().parts == 4
    split = spark.createDataFrame(split.collect(), split.schema)
    stored = A.hourly_lines(lines, split)
    assert stored._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert sorted((r.archive, r.member, r.line_no, r.line) for r in stored.collect()) == sorted(r for r in rows if r[0] == "a")

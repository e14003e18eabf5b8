"""Archives and text files read as numbered lines.

A tar archive is first indexed: one task per archive walks its headers, without
unpacking anything, and notes where each member lies. The members are then dealt
out over all tasks, each of which reads just their bytes, so one large archive
keeps a whole cluster busy, and a few members can be read without the rest. A
bzip2 member cannot be split and is streamed by one task, as is a text file. File
contents never pass through the Spark driver, and no task holds more than one
batch of lines in memory. Minute files are many and small, so a batch holds the
rows of as many members as fit.
"""

from __future__ import annotations

import bz2
import io
import os
import tarfile
from collections.abc import Iterable, Iterator
from urllib.parse import unquote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.lookup import broadcast_if_bounded

# What a scan of archives gives: per member a row with line_no 0, whose reason is
# null when the member is whole, and a row per line of each whole member. An
# archive that cannot be read on has a row with a null member and a reason.
ARCHIVE_SCAN = "archive STRING, member STRING, line_no INT, line STRING, reason STRING"
SCAN_COLUMNS = ["archive", "member", "line_no", "line", "reason"]
# Where each regular file lies in its archive: ``start`` counts bytes from 0. A member whose bytes end with the
# archive has a reason, and so has a row with a null member, for an archive that cannot be read on. Of members with
# one path, only the last is the latest.
MEMBER_INDEX = "archive STRING, member STRING, start BIGINT, size BIGINT, latest BOOLEAN, reason STRING"
INDEX_COLUMNS = ["archive", "member", "start", "size", "latest", "reason"]
NUMBERED_LINES = "file STRING, line_no BIGINT, line STRING"
BATCH_ROWS = 10_000
BLOCK_BYTES = 1 << 20

# Bytes of archives that a task unpacks, about, and of lines or packed members handed over at a time.
TASK_BYTES = 128 << 20
BATCH_BYTES = 16 << 20


class StorageError(RuntimeError):
    """Reading an archive's bytes failed; the task must fail, so that Spark tries it again."""


class _Raw:
    """An archive's bytes, whose read errors cannot pass for damaged data."""

    def __init__(self, stream):
        self._stream = stream

    def _checked(self, call, *args):
        try:
            return call(*args)
        except OSError as error:
            raise StorageError(str(error)) from error

    def read(self, size: int = -1) -> bytes:
        return self._checked(self._stream.read, size)

    def seek(self, offset: int, whence: int = 0) -> int:
        return self._checked(self._stream.seek, offset, whence)

    def tell(self) -> int:
        return self._checked(self._stream.tell)


def _open(path: str):
    """Open a path from a file listing on an executor (local, HDFS, S3, ...)."""
    if path.startswith("file:"):
        return open(path[len("file:"):], "rb")
    from pyarrow import fs
    filesystem, inner = fs.FileSystem.from_uri(path)
    return filesystem.open_input_file(inner)


def _lines(chunks: Iterable[bytes]) -> Iterator[str]:
    """Lines split on ``\\n`` only; a ``\\r`` stays part of its line."""
    open_line = []
    for chunk in chunks:
        first, *rest = chunk.split(b"\n")
        open_line.append(first)
        for part in rest:
            yield b"".join(open_line).decode("utf-8", errors="replace")
            open_line = [part]
    last = b"".join(open_line)
    if last:
        yield last.decode("utf-8", errors="replace")


def _blocks(stream) -> Iterator[bytes]:
    while block := stream.read(BLOCK_BYTES):
        yield block


def _part(stream, start: int, size: int) -> Iterator[bytes]:
    stream.seek(start)
    while size > 0:
        block = stream.read(min(size, BLOCK_BYTES))
        if not block:
            raise EOFError("ends with its archive")
        size -= len(block)
        yield block


def _unpacked(blocks: Iterable[bytes]) -> Iterator[bytes]:
    """The content of one or more bzip2 streams, one after another. Unlike
    ``bz2.open``, bytes after a good stream that are not a stream are an error."""
    unpack = None
    for block in blocks:
        while block:
            unpack = unpack or bz2.BZ2Decompressor()
            yield unpack.decompress(block, BLOCK_BYTES)
            while not unpack.needs_input and not unpack.eof:
                yield unpack.decompress(b"", BLOCK_BYTES)
            block = unpack.unused_data
            if unpack.eof:
                unpack = None
    if unpack:
        raise EOFError("ends inside a bzip2 stream")


# What reading a damaged tar or member raises.
DAMAGE = (tarfile.TarError, OSError, EOFError)


def _index_rows(archive: str, stream) -> Iterator[tuple]:
    """Rows of :data:`MEMBER_INDEX` for one archive, from its headers alone. A tar
    that breaks off inside a file is not wrong itself: that file is damaged."""
    raw = _Raw(stream)
    try:
        tar = tarfile.open(fileobj=raw, mode="r:")
    except DAMAGE as error:
        yield archive, None, 0, 0, True, f"not a tar file: {error}"
        return
    found, wrong = [], None
    try:
        while member := tar.next():
            if member.isfile():
                found.append((member.name, member.offset_data, member.size))
    except DAMAGE as error:
        wrong = str(error)
    end = raw.seek(0, 2)
    latest = {name: start for name, start, _ in found}
    for name, start, size in found:
        yield archive, name, start, size, latest[name] == start, "ends with its archive" if start + size > end else None
    if end > tar.offset:
        raw.seek(tar.offset)
        if wrong or raw.read(tarfile.BLOCKSIZE).strip(b"\0"):
            yield archive, None, tar.offset, 0, True, f"no entry at byte {tar.offset}: {wrong or 'unknown bytes'}"


def _member_rows(archive: str, member: str | None, reason: str | None, stream, start: int, size: int) -> Iterator[tuple]:
    """Rows of :data:`ARCHIVE_SCAN` for one row of an index. A member is read
    through to see that it is whole before any of its lines is given; one too
    large to be kept meanwhile is then read again."""
    if reason is None:
        raw = _Raw(stream)
        read = _unpacked if member.endswith(".bz2") and size else iter
        kept, n_bytes = [], 0
        try:
            for chunk in read(_part(raw, start, size)):
                n_bytes += len(chunk)
                if n_bytes <= BLOCK_BYTES:
                    kept.append(chunk)
        except DAMAGE as error:
            reason = str(error) or type(error).__name__
    yield archive, member, 0, None, reason
    if reason is None:
        chunks = kept if n_bytes <= BLOCK_BYTES else read(_part(raw, start, size))
        for no, line in enumerate(_lines(chunks), start=1):
            yield archive, member, no, line, None


def _text_rows(path: str, root: str) -> Iterator[tuple]:
    name = path[len(root):].lstrip("/") if path.startswith(root) else path
    with _open(path) as raw:
        for no, line in enumerate(_lines(_blocks(raw)), start=1):
            yield name, no, line


def _batched(rows: Iterator[tuple], columns: list[str], sized: str | None = None) -> Iterator[pd.DataFrame]:
    """Rows in batches of ``BATCH_ROWS``, or fewer once their values in the column ``sized`` reach ``BATCH_BYTES``."""
    at = columns.index(sized) if sized else None
    chunk, n_bytes = [], 0
    for row in rows:
        chunk.append(row)
        if at is not None:
            n_bytes += len(row[at] or "")
        if len(chunk) >= BATCH_ROWS or n_bytes >= BATCH_BYTES:
            yield pd.DataFrame(chunk, columns=columns)
            chunk, n_bytes = [], 0
    if chunk:
        yield pd.DataFrame(chunk, columns=columns)


def _file_paths(spark: SparkSession, path: str, glob: str) -> DataFrame:
    """One row per file, spread so that every file gets a task of its own.

    Spark's own file listing is used, not a scan, which would leave out empty
    files. Ranges of unique paths, as many as there are files, hold one file
    each; hashing would put several into some tasks and none into others.
    """
    listed = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
              .option("recursiveFileLookup", "true").load(path).inputFiles())
    paths = spark.createDataFrame([(unquote(p),) for p in listed], "path STRING")
    return paths.repartitionByRange(max(1, len(listed)), "path")


def index_archive_files(spark: SparkSession, path: str, glob: str = "*.tar") -> DataFrame:
    """Rows of :data:`MEMBER_INDEX`, and the ``path`` to read from, for the tar archives under ``path``."""
    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for p in pdf["path"]:
                with _open(p) as stream:
                    yield from _batched(((p, *row) for row in _index_rows(os.path.basename(p), stream)), ["path", *INDEX_COLUMNS])
    return _file_paths(spark, path, glob).mapInPandas(index, f"path STRING, {MEMBER_INDEX}")


def index_archive_table(archives: DataFrame) -> DataFrame:
    """Rows of :data:`MEMBER_INDEX` for a table of tar archives (``archive``, ``content``)."""
    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for archive, content in zip(pdf["archive"], pdf["content"]):
                yield from _batched(_index_rows(archive, io.BytesIO(content or b"")), INDEX_COLUMNS)
    return archives.select("archive", "content").mapInPandas(index, MEMBER_INDEX)


def scan_indexed_files(index: DataFrame, n_tasks: int) -> DataFrame:
    """Rows of :data:`ARCHIVE_SCAN` for the rows of an index of files, dealt out over ``n_tasks``."""
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        for pdf in batches:
            for row in pdf.itertuples():
                if row.member is None:
                    yield from _member_rows(row.archive, None, row.reason, None, 0, 0)
                    continue
                with _open(row.path) as stream:
                    yield from _member_rows(row.archive, row.member, row.reason, stream, row.start, row.size)

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _batched(rows(batches), SCAN_COLUMNS, "line")
    return index.where("latest").repartition(n_tasks, "path", "start").mapInPandas(unpack, ARCHIVE_SCAN)


def _scan_packed(members: DataFrame) -> DataFrame:
    """Rows of :data:`ARCHIVE_SCAN` for members with their packed bytes (``archive``, ``member``, ``reason``, ``data``)."""
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        for pdf in batches:
            for row in pdf.itertuples():
                data = row.data or b""
                yield from _member_rows(row.archive, row.member, row.reason, io.BytesIO(data), 0, len(data))

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _batched(rows(batches), SCAN_COLUMNS, "line")
    return members.mapInPandas(unpack, ARCHIVE_SCAN)


def scan_archive_files(spark: SparkSession, path: str, glob: str = "*.tar") -> DataFrame:
    """Rows of :data:`ARCHIVE_SCAN` for the tar archives under ``path``."""
    sizes = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true").load(path)
    total = sizes.agg(F.sum("length")).first()[0] or 0
    n_tasks = max(spark.sparkContext.defaultParallelism, total // TASK_BYTES)
    return scan_indexed_files(index_archive_files(spark, path, glob), n_tasks)


def scan_archive_table(archives: DataFrame) -> DataFrame:
    """Rows of :data:`ARCHIVE_SCAN` for a table of tar archives (``archive``, ``content``). The archives are
    balanced by size over the tasks that index them, however the table is laid out, and the packed members over the
    tasks that unpack them."""
    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        for pdf in batches:
            for archive, content in zip(pdf["archive"], pdf["content"]):
                content = content or b""
                for _, member, start, size, latest, reason in _index_rows(archive, io.BytesIO(content)):
                    if latest:
                        yield archive, member, reason, content[start:start + size]

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _batched(packed(batches), ["archive", "member", "reason", "data"], "data")
    members = archives.select("archive", "content").hint("rebalance", "archive").mapInPandas(pack, "archive STRING, member STRING, reason STRING, data BINARY")
    return _scan_packed(members.hint("rebalance", "archive", "member"))


def scan_indexed_table(archives: DataFrame, index: DataFrame) -> DataFrame:
    """Rows of :data:`ARCHIVE_SCAN` for the members in ``index``, cut from the table of archives without reading others."""
    part = F.substring("content", (F.col("start") + 1).cast("int"), F.col("size").cast("int"))
    members = (archives.select("archive", "content").join(broadcast_if_bounded(index.where("latest")), "archive")
               .select("archive", "member", "reason", part.alias("data")))
    return _scan_packed(members)


def read_archives(spark: SparkSession, path: str, glob: str = "*.tar") -> DataFrame:
    """``(archive, member, line_no, line)`` for every line of every whole regular
    member of the tar archives under ``path``. ``.bz2`` members are decompressed
    (all concatenated streams); other members are read as plain text. Damaged
    members give no lines; :func:`scan_archive_files` also names those."""
    return scan_archive_files(spark, path, glob).where("line_no > 0").drop("reason")


def read_numbered_lines(spark: SparkSession, path: str, glob: str = "*") -> DataFrame:
    """``(file, line_no, line)`` for every line of the text files under ``path``;
    ``file`` is relative to ``path`` and ``line_no`` starts at 1."""
    root = path.rstrip("/")

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for p in pdf["path"]:
                base = p[: p.find(root) + len(root)] if root in p else root
                yield from _batched(_text_rows(p, base), ["file", "line_no", "line"])
    return _file_paths(spark, path, glob).mapInPandas(extract, NUMBERED_LINES)

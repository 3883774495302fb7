"""Rows of the CSV members of ZIP archives, however large.

The directory at the end of each archive lists its members and where they lie; only that is
read ahead. Spark then reads the archives in ranges, each range hands the bytes of a member
that is asked for to that member's task, and the task unpacks them as a stream. So members are
unpacked in parallel, and neither an archive nor a member is held in memory.
"""

from __future__ import annotations

import bz2
import io
import posixpath
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketstar.schemas import ENTITIES, Entity
from marketstar.session import ship_python_code
from marketstar.sources.exact_csv import lines_of_files, parse_records, text_schema, without_header
from marketstar.sources.exports import conform

READ_BYTES = 1 << 16


@dataclass
class Member:
    """A file in an archive: its header begins at byte ``start``, and all its bytes lie before ``end``."""

    archive: str
    name: str
    start: int
    end: int
    packed_bytes: int
    method: int
    checksum: int


class SharedFile(io.RawIOBase):
    """Random access to a file in any store that Spark reads, for a few small parts of it."""

    def __init__(self, spark: SparkSession, path: str):
        name = spark._jvm.org.apache.hadoop.fs.Path(path)
        files = name.getFileSystem(spark._jsc.hadoopConfiguration())
        self.size, self.at, self.stream = files.getFileStatus(name).getLen(), 0, files.open(name)
        self.read_bytes = spark._jvm.org.apache.commons.io.IOUtils.toByteArray

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        self.at = offset + {io.SEEK_SET: 0, io.SEEK_CUR: self.at, io.SEEK_END: self.size}[whence]
        return self.at

    def tell(self) -> int:
        return self.at

    def readinto(self, buffer) -> int:
        n = max(min(len(buffer), self.size - self.at), 0)
        if n:
            self.stream.seek(self.at)
            buffer[:n] = self.read_bytes(self.stream, n)
            self.at += n
        return n

    def close(self) -> None:
        if not self.closed:
            self.stream.close()
        super().close()


def archive_members(spark: SparkSession, folder: str, member: str, archive_glob: str = "*.zip") -> list[Member]:
    """Every file named ``member``, in any folder of any archive of ``folder``."""
    archives = spark.read.format("binaryFile").option("pathGlobFilter", archive_glob).option("recursiveFileLookup", False)
    found = []
    for path, name in archives.load(folder).select("path", "_metadata.file_path").collect():
        with SharedFile(spark, path) as file, zipfile.ZipFile(io.BufferedReader(file)) as archive:
            entries = sorted(archive.infolist(), key=lambda i: i.header_offset)
            ends = [i.header_offset for i in entries[1:]] + [archive.start_dir]
            for i, end in zip(entries, ends):
                if i.is_dir() or posixpath.basename(i.filename) != member:
                    continue
                if i.flag_bits & 1 or i.compress_type not in (zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2):
                    raise ValueError(f"{name}: {i.filename} is encrypted or packed by an unknown method")
                found.append(Member(name, i.filename, i.header_offset, end, i.compress_size, i.compress_type, i.CRC))
    return found


class ByteStream(io.RawIOBase):
    """A file object over pieces of bytes."""

    def __init__(self, parts: Iterable[bytes]):
        self.parts, self.left = iter(parts), b""

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        while not self.left:
            self.left = next(self.parts, None)
            if self.left is None:
                self.left = b""
                return 0
        n = min(len(buffer), len(self.left))
        buffer[:n], self.left = self.left[:n], self.left[n:]
        return n


def unpacked(raw: io.BufferedReader, member: Member) -> Iterator[bytes]:
    """The contents of a member whose header ``raw`` begins with; a wrong checksum is an error."""
    header = raw.read(30)
    raw.read(int.from_bytes(header[26:28], "little") + int.from_bytes(header[28:30], "little"))
    unpack = {zipfile.ZIP_DEFLATED: zlib.decompressobj(-15), zipfile.ZIP_BZIP2: bz2.BZ2Decompressor()}.get(member.method)
    left, checksum = member.packed_bytes, 0
    while left > 0:
        part = raw.read(min(left, READ_BYTES))
        if not part:
            break
        left -= len(part)
        part = unpack.decompress(part) if unpack else part
        checksum = zlib.crc32(part, checksum)
        yield part
    if left or checksum != member.checksum:
        raise ValueError(f"{member.archive}: {member.name} is damaged")


def _first_bytes(lines: DataFrame) -> dict[tuple[str, int], int]:
    """Where in its file the first line of each range begins."""
    sizes = lines.groupBy("file", "start").agg(F.sum(F.octet_length("value") + 1).alias("bytes"))
    before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    return {(r.file, r.start): r.at for r in sizes.select("file", "start", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("at")).collect()}


def read_archive_members(
    spark: SparkSession, folder: str, member: str, entity: str | Entity, archive_glob: str = "*.zip", chunk_rows: int = 10_000
) -> DataFrame:
    """Rows of every CSV file named ``member`` in every ZIP archive of ``folder``.

    Fields are read as text (empty text is null) and cast to the declared types. The session's own
    process reads the directories of the archives, and keeps a few numbers per range of a file.
    """
    e = ENTITIES[entity] if isinstance(entity, str) else entity
    columns = e.columns
    ship_python_code()
    members = archive_members(spark, folder, member, archive_glob)
    if not members:
        return spark.createDataFrame([], e.schema)
    # Any file can be read as lines; put together again, they are the bytes that were there.
    lines = lines_of_files(spark, folder, archive_glob)
    first_bytes = _first_bytes(lines)

    def deal(batches):
        place, at = None, 0
        for batch in batches:
            rows = zip(*(column.to_pylist() for column in batch.columns))
            for here, group in groupby(rows, key=lambda row: row[1:]):
                if here != place:
                    place, at = here, first_bytes[here]
                data = b"".join(part for row in group for part in (row[0], b"\n"))
                for i, m in enumerate(members):
                    begin, end = max(m.start, at), min(m.end, at + len(data))
                    if m.archive == here[0] and begin < end:
                        yield pa.RecordBatch.from_pylist([{"member": i, "at": begin, "data": data[begin - at : end - at]}])
                at += len(data)

    def unpack(batches):
        rows = (row for batch in batches for row in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()))
        for i, group in groupby(rows, key=lambda row: row[0]):
            raw = io.BufferedReader(ByteStream(data for _, data in group))
            text = io.TextIOWrapper(io.BufferedReader(ByteStream(unpacked(raw, members[i]))), encoding="utf-8-sig", newline="")
            yield from parse_records(without_header(iter(text), columns, members[i].name), columns, chunk_rows)

    parts = lines.withColumn("value", F.col("value").cast("binary")).mapInArrow(deal, "member bigint, at bigint, data binary")
    parts = parts.repartitionById(min(len(members), 10_000), (F.col("member") % min(len(members), 10_000)).cast("int"))
    return conform(parts.sortWithinPartitions("member", "at").mapInArrow(unpack, text_schema(columns)), e)

"""CSV files with free text, read exactly and by many tasks.

Spark splits a text file at line breaks, but a line break inside quotes does not end a
record. So the quotes of each range of a file are counted first; the counts of the ranges
before it tell whether a range begins inside quotes, and thus where its first record starts.
Records that lie across ranges are put together from their pieces.

Quotes may occur only around a field, and doubled inside one.
"""

from __future__ import annotations

import csv
import sys
from collections.abc import Iterable, Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketstar.schemas import ENTITIES, Entity
from marketstar.session import ship_python_code
from marketstar.sources.exports import conform

BYTE_ORDER_MARK = "\ufeff"
WHOLE, HEAD, INNER, TAIL = "whole", "head", "inner", "tail"


def text_schema(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def lines_of_files(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Every line, ended by LF alone, with its ``file`` and the ``start`` of the range that Spark read it from.

    Within a range, lines keep their order.
    """
    reader = spark.read.option("lineSep", "\n").option("recursiveFileLookup", False)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start")
    )


def parse_records(records: Iterable[str], columns: list[str], chunk_rows: int) -> Iterator[pa.RecordBatch]:
    """Text rows of CSV records; an empty field is null, and blank lines are no records."""
    csv.field_size_limit(sys.maxsize)
    rows = (row for row in csv.reader(records) if row)
    while chunk := list(islice(rows, chunk_rows)):
        if any(len(row) != len(columns) for row in chunk):
            raise ValueError(f"a record has other than {len(columns)} fields")
        values = [pa.array([v if v != "" else None for v in column], pa.string()) for column in zip(*chunk)]
        yield pa.RecordBatch.from_arrays(values, names=columns)


def without_header(records: Iterator[str], columns: list[str], name: str) -> Iterator[str]:
    """Drop the first record, which must name ``columns``."""
    first = next(records, None)
    if first is not None:
        header = next(csv.reader([first.removeprefix(BYTE_ORDER_MARK)]), [])
        if header != columns:
            raise ValueError(f"{name}: header {header} does not match {columns}")
    yield from records


def pieces(lines: Iterable[str], in_quotes: bool) -> Iterator[tuple[str, str]]:
    """The records of a range, and the pieces of those that lie across its ends, each with its kind."""
    part, kind = [], HEAD if in_quotes else WHOLE
    for line in lines:
        part.append(line)
        in_quotes ^= line.count('"') % 2 == 1
        if not in_quotes:
            yield kind, "\n".join(part) + "\n"
            part, kind = [], WHOLE
    if part:
        yield (INNER if kind == HEAD else TAIL), "\n".join(part) + "\n"


def _ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], Iterator[str]]]:
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for place, group in groupby(rows, key=lambda row: row[1:]):
        yield place, (row[0] for row in group)


def _open_ranges(lines: DataFrame) -> set[tuple[str, int]]:
    """The ranges that begin inside quotes."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    counts = lines.groupBy("file", "start").agg(F.sum(quotes).alias("quotes"))
    before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("before", F.sum("quotes").over(before))
    return {(r.file, r.start) for r in counts.where(F.col("before") % 2 == 1).collect()}


def read_csv_exact(spark: SparkSession, path: str, entity: str | Entity, glob: str | None = None, chunk_rows: int = 10_000) -> DataFrame:
    """Read headered CSV files with free text, keeping every character of every field.

    Line breaks inside quotes (CR, LF or both), padding spaces and emoji survive as written; a
    byte-order mark is dropped and an empty field is null. Each file is read by as many tasks
    as Spark cuts it into ranges.
    """
    e = ENTITIES[entity] if isinstance(entity, str) else entity
    columns = e.columns
    ship_python_code()
    lines = lines_of_files(spark, path, glob)
    is_open = _open_ranges(lines)

    def whole_records(batches):
        for (file, start), group in _ranges(batches):
            records = (text for kind, text in pieces(group, (file, start) in is_open) if kind == WHOLE)
            yield from parse_records(without_header(records, columns, file) if start == 0 else records, columns, chunk_rows)

    rows = lines.mapInArrow(whole_records, text_schema(columns))
    if not is_open:
        return conform(rows, e)

    def cut_records(batches):
        for (file, start), group in _ranges(batches):
            for kind, text in pieces(group, (file, start) in is_open):
                if kind != WHOLE:
                    yield pa.RecordBatch.from_pylist([{"file": file, "start": start, "kind": kind, "text": text}])

    def join_pieces(batches):
        for batch in batches:
            texts = ("".join(piece["text"] for piece in row) for row in batch.column(0).to_pylist())
            yield from parse_records(texts, columns, chunk_rows)

    # At most two pieces a range; each record that is cut begins with a tail.
    cut = lines.mapInArrow(cut_records, "file string, start bigint, kind string, text string")
    in_order = Window.partitionBy("file").orderBy("start", F.col("kind") == TAIL)
    cut = cut.withColumn("record", F.count_if(F.col("kind") == TAIL).over(in_order))
    joined = cut.groupBy("file", "record").agg(F.sort_array(F.collect_list(F.struct("start", "text"))).alias("pieces"))
    return conform(rows.unionByName(joined.select("pieces").mapInArrow(join_pieces, text_schema(columns))), e)

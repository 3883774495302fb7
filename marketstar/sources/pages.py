"""Collections stored in key order, so that any page can be read on its own.

The rows are sorted into ranges of keys, each range a folder, and each row knows its place in
its range. A small index beside them has the number of rows before every range. A page is then
found by arithmetic: only the ranges that it touches are opened, however deep it lies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketstar.sources.store import overwrite_table, read_table_at

RANGE, PLACE = "key_range", "place_in_range"
PLACES = (1 << 33) - 1  # Spark numbers the rows of a task in the low 33 bits


def store_in_order(df: DataFrame, path: str, key: str, ranges: int | None = None) -> None:
    """Store a collection under ``path`` in ascending order of ``key``, nulls first.

    Rows of equal keys keep one order from then on. There are as many ranges as the session has
    shuffle partitions, unless ``ranges`` says otherwise.
    """
    spark = df.sparkSession
    dealt = df.repartitionByRange(ranges, key) if ranges else df.repartitionByRange(key)
    placed = dealt.sortWithinPartitions(key).select(
        "*", F.spark_partition_id().alias(RANGE), F.monotonically_increasing_id().bitwiseAND(PLACES).alias(PLACE)
    )
    placed.sortWithinPartitions(RANGE, PLACE).write.mode("overwrite").partitionBy(RANGE).parquet(f"{path}/rows")
    overwrite_table(placed.limit(0), f"{path}/columns")  # an empty collection has no files to tell them
    sizes = _rows(spark, path).groupBy(RANGE).agg(F.count("*").alias("n"))
    # One row per range, so a single task may add them up.
    before = F.coalesce(F.sum("n").over(Window.orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    overwrite_table(sizes.select(RANGE, "n", before.alias("before")), f"{path}/ranges")


def _rows(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(read_table_at(spark, f"{path}/columns").schema).parquet(f"{path}/rows")


def read_page(spark: SparkSession, path: str, page: int, size: int) -> DataFrame:
    """Page ``page`` (from 1) of ``size`` rows of a collection stored in order.

    A page at or below 0 is page 1 and one past the end is empty; size 0 means every row; a
    negative size is an error.
    """
    if size < 0:
        raise ValueError("page size must not be negative")
    rows, first = _rows(spark, path), (max(page, 1) - 1) * size
    if size:
        touched = read_table_at(spark, f"{path}/ranges").where((F.col("before") < first + size) & (F.col("before") + F.col("n") > first))
        inside = F.lit(False)
        for r in touched.collect():
            inside |= (F.col(RANGE) == r[RANGE]) & F.col(PLACE).between(max(first - r.before, 0), first + size - 1 - r.before)
        rows = rows.where(inside)
    return rows.orderBy(RANGE, PLACE).drop(RANGE, PLACE)


def page_index(spark: SparkSession, path: str, key: str, size: int) -> DataFrame:
    """Every page of ``size`` rows: its number, its first and last key, and how many rows it has."""
    ranges = read_table_at(spark, f"{path}/ranges").select(RANGE, "before")
    page = F.floor((F.col("before") + F.col(PLACE)) / F.lit(size)) + 1
    pages = _rows(spark, path).join(F.broadcast(ranges), RANGE).groupBy(page.cast("long").alias("page"))
    return pages.agg(F.min(key).alias("first_key"), F.max(key).alias("last_key"), F.count("*").alias("n_rows"))

"""Stores: snapshot collections, document collections and warehouse tables.

Parquet is the default format; any Spark data source (``mongodb``, ``jdbc``, ...) can
be named with options when its connector is on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketstar.sources import versions

def overwrite_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    key: str | None = None,
) -> None:
    """Replace a table's contents.

    Readers of a Parquet table see its old rows until the new ones are complete, and keep them
    if the write fails; ``key`` lets rows of single keys be replaced later. Other formats
    replace in their own way, and their input must not be read from ``path``.
    """
    if fmt == "parquet" and not options:
        versions.replace_rows_of_table(df, path, key)
        return
    df.write.format(fmt).options(**(options or {})).mode("overwrite").save(path)


def append_table(
    df: DataFrame, path: str, fmt: str = "parquet", options: dict[str, str] | None = None
) -> None:
    """Add rows to a table; no upsert and no deduplication."""
    if fmt == "parquet" and not options and versions.is_versioned(df.sparkSession, path):
        versions.add_rows(df, path)
        return
    df.write.format(fmt).options(**(options or {})).mode("append").save(path)


def read_table_at(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """A table written by this module, or by anything else in a format that Spark reads."""
    if fmt == "parquet" and versions.is_versioned(spark, path):
        return versions.read_newest(spark, path)
    return spark.read.format(fmt).load(path)


def scan_collection(spark: SparkSession, path: str) -> DataFrame:
    """Scan a document collection whose files were written with different fields.

    ``mergeSchema`` reads the union of all files' columns; a field a file lacks is null.
    """
    if versions.is_versioned(spark, path):
        return versions.read_newest(spark, path)
    return spark.read.option("mergeSchema", True).parquet(path)


def write_warehouse_table(
    df: DataFrame,
    root: str,
    name: str,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    key: str | None = None,
) -> str:
    """Write one warehouse table under ``root``; a rerun replaces it. Returns its path."""
    path = f"{root.rstrip('/')}/{name}"
    if fmt == "jdbc":
        df.write.format("jdbc").options(**(options or {})).option("dbtable", name).mode(
            "overwrite"
        ).save()
        return name
    overwrite_table(df, path, fmt, options, key)
    return path


def save_named_table(
    df: DataFrame, name: str, root: str, fmt: str = "parquet", options: dict[str, str] | None = None
) -> None:
    """Save a table so that SQL text can read it by ``name``, replacing an earlier one.

    It becomes a catalog table with its files under ``root``. With ``fmt='jdbc'`` it is
    written to the database that ``options`` name and read from there through a view.
    """
    if fmt == "jdbc":
        write_warehouse_table(df, root, name, fmt, options)
        database = df.sparkSession.read.format("jdbc").options(**(options or {})).option("dbtable", name)
        database.load().createOrReplaceTempView(name)
        return
    writer = df.write.format(fmt).options(**(options or {})).mode("overwrite")
    writer.option("path", f"{root.rstrip('/')}/{name}").saveAsTable(name)


def bucketed_table(
    df: DataFrame, key: str, path: str, table: str, buckets: int | None = None
) -> DataFrame:
    """Write ``df`` once as catalog table ``table`` at ``path``, bucketed and sorted by ``key``.

    A stream joined with such a table on ``key`` needs no shuffle of the table in any
    micro-batch: only the batch's own rows are hash-partitioned into the buckets
    (when the table is small enough, Spark broadcasts it instead). ``buckets``
    defaults to the session's shuffle partitions. Rewriting replaces the table.
    """
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Dealt out by the key first, each bucket is one file and not one per task.
    df.repartition(n, key).write.mode("overwrite").bucketBy(n, key).sortBy(key).option("path", path).saveAsTable(table)
    return spark.table(table)

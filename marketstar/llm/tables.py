"""Intermediate tables in the cluster's shared folder, and broadcasts of a measured size."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstar.session import work_dir

BROADCAST_BYTES = 32 << 20
REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Folders written for the result that is being made, see stored_result.
_on_the_way: ContextVar[list[str] | None] = ContextVar("on_the_way", default=None)


def _written(df: DataFrame, purpose: str) -> str:
    """Write a new table; its shuffle files go at once, not when the driver next collects its garbage."""
    spark = df.sparkSession
    path, before = work_dir(spark, purpose), spark.conf.get(REMOVE_SHUFFLES, "false")
    spark.conf.set(REMOVE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(REMOVE_SHUFFLES, before)
    return path


def _remove(spark: SparkSession, path: str) -> None:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a result under ``spark.checkpoint.dir`` and read it back.

    Later steps start from the written files, so a lost executor costs no recomputation
    of what led to them.
    """
    path = _written(df, purpose)
    if (folders := _on_the_way.get()) is not None:
        folders.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_result(purpose: str, make: Callable[..., DataFrame], *args) -> DataFrame:
    """Store what ``make(*args)`` returns, and remove the tables that were stored on the way to it."""
    outer = _on_the_way.set([])
    try:
        result = stored(make(*args), purpose)
        *passed, kept = _on_the_way.get()
    finally:
        _on_the_way.reset(outer)
    for path in passed:
        _remove(result.sparkSession, path)
    if (folders := _on_the_way.get()) is not None:
        folders.append(kept)
    return result


class Latest:
    """A stored table that each new version replaces; the folder of the last one is removed."""

    def __init__(self, purpose: str):
        self.purpose, self._written = purpose, None

    def store(self, df: DataFrame) -> DataFrame:
        spark, before = df.sparkSession, self._written
        self._written = _written(df, self.purpose)
        if before:
            _remove(spark, before)
        return spark.read.schema(df.schema).parquet(self._written)


def read_documents(spark: SparkSession, sf_dir: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet").select(*columns)


def broadcast_if_fits(df: DataFrame, row_bytes: int) -> DataFrame:
    """Ask for a broadcast when the counted rows of at most ``row_bytes`` bytes fit in 32 MB.

    ``df`` must be cheap to read again (a stored table). Larger tables are returned
    unmarked, and Spark joins them by shuffling both sides.
    """
    return F.broadcast(df) if df.count() * row_bytes <= BROADCAST_BYTES else df

"""Starting streaming queries and reading the tables they keep.

Two trigger styles:

* ``every="30 seconds"``: a long-running query with a micro-batch per interval;
* ``every=None``: drain everything available now, then stop (``availableNow``).

Queries whose output is an update of keyed rows (upserts, running counts) write each
micro-batch into its own ``batch_id=N`` folder of a change table through
``foreachBatch``. A retried batch overwrites its own folder only, so the write is
idempotent, and no folder of an earlier batch is ever rewritten. Readers reduce the
change table to the current rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from marketstar.operators.latest import best_per_key


def start(
    writer: DataStreamWriter,
    checkpoint: str,
    every: str | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Start a query; with ``every=None`` drain the available input and wait for the end."""
    w = writer.option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    w = w.trigger(availableNow=True) if every is None else w.trigger(processingTime=every)
    query = w.start()
    if every is None:
        query.awaitTermination()
    return query


def batch_writer(target: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each micro-batch to ``target/batch_id=N``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")

    return write


SNAPSHOTS = "_snapshots"


def change_rows(spark: SparkSession, target: str) -> DataFrame:
    """Every change a reader must consider: the newest snapshot plus later batches.

    A snapshot (written by :func:`compact_changes` under ``target/_snapshots/upto=N``,
    a folder Spark's listing of ``target`` skips) holds the reduced rows of batches up
    to N with their ``batch_id``; without one, all batches are read.
    """
    changes = spark.read.parquet(target)
    try:
        snapshots = spark.read.parquet(f"{target}/{SNAPSHOTS}")
    except AnalysisException:
        return changes
    upto = snapshots.agg(F.max("upto")).scalar()
    base = snapshots.where(F.col("upto") == upto).drop("upto")
    return base.unionByName(changes.where(F.col("batch_id") > upto))


def compact_changes(
    spark: SparkSession,
    target: str,
    key: Sequence[str],
    order: Sequence[Column],
    values: Sequence[str],
    finished: int | None = None,
) -> int | None:
    """Write the current rows of a change table as a snapshot; returns the batch it covers.

    Rows are reduced per key by ``order`` (greatest wins) over the newest snapshot and
    the batches up to ``finished``. A stream may still be writing the newest batch, so
    without ``finished`` the snapshot ends before that one. Readers then skip the batches
    the snapshot covers. Nothing is deleted.
    """
    batches = spark.read.parquet(target).select("batch_id")
    upto = finished
    if upto is None:
        newest = batches.agg(F.max("batch_id")).scalar()
        upto = batches.where(F.col("batch_id") < newest).agg(F.max("batch_id")).first()[0]
    if upto is None:
        return None
    rows = change_rows(spark, target).where(F.col("batch_id") <= upto)
    reduced = best_per_key(rows, key, order, [*values, "batch_id"])
    reduced.write.mode("overwrite").parquet(f"{target}/{SNAPSHOTS}/upto={upto}")
    return upto


def latest_rows(spark: SparkSession, target: str, key: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Current rows of a change table: per key, the row of the latest batch."""
    return best_per_key(change_rows(spark, target), key, [F.col("batch_id")], values)


def latest_batch(spark: SparkSession, target: str) -> DataFrame:
    """The rows of the latest batch of a change table whose batches hold full tables."""
    changes = spark.read.parquet(target)
    newest = changes.agg(F.max("batch_id")).scalar()
    return changes.where(F.col("batch_id") == newest).drop("batch_id")


def best_rows(
    spark: SparkSession, target: str, key: Sequence[str], order: Sequence[Column], values: Sequence[str]
) -> DataFrame:
    """Current rows of a change table whose rows carry their own ranking (max wins)."""
    return best_per_key(change_rows(spark, target), key, order, values)

"""Message topics: publishing keyed JSON messages and subscribing to them.

A topic record is ``(topic, partition, offset, timestamp, key, value)``. Two transports
share one code path:

* a Kafka cluster, through Spark's ``kafka`` source and sink (needs the
  spark-sql-kafka package on the classpath; wiring only, not exercised offline);
* a file topic log: an append-only Parquet folder partitioned by ``topic``. Batch
  appends add files; streaming readers pick up new files once, tracked by their
  checkpoint. A file log has no offsets of its own, so per-key order is not kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstar.functions.json import json_object
from marketstar.schemas import MESSAGE, TOPIC_RECORD, Entity


def envelope(df: DataFrame, topic: str, key: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Keyed JSON messages of a table: ``(topic, key, value)``, one per row.

    ``value`` is a compact JSON object of the row's non-null columns in column order;
    text stays text, numbers become JSON numbers.
    """
    cols = list(columns) if columns is not None else df.columns
    return df.select(
        F.lit(topic).alias("topic"),
        F.col(key).cast("string").alias("key"),
        json_object(cols).alias("value"),
    )


def entity_envelope(df: DataFrame, entity: Entity) -> DataFrame:
    """Messages of an entity export on the entity's own topic, keyed by its key column."""
    return envelope(df, entity.topic, entity.key, entity.columns)


def publish(
    messages: DataFrame,
    target: str,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> None:
    """Append messages to a topic log (``fmt='parquet'``) or a Kafka cluster (``fmt='kafka'``).

    Publishing is an append: publishing the same rows twice stores them twice.
    """
    out = messages.select(*[f.name for f in MESSAGE.fields])
    if fmt == "kafka":
        out.write.format("kafka").options(**(options or {})).save()
        return
    out.write.format(fmt).options(**(options or {})).mode("append").partitionBy("topic").save(target)


def read_published(spark: SparkSession, target: str, topics: Sequence[str] | None = None) -> DataFrame:
    """Batch read of a file topic log written by :func:`publish`."""
    df = spark.read.schema(MESSAGE).parquet(target)
    if topics:
        df = df.where(F.col("topic").isin(list(topics)))
    return df.select(*[f.name for f in MESSAGE.fields])


def read_records(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Batch read of stored topic records ``(topic, partition, offset, timestamp, key, value)``."""
    reader = spark.read.schema(TOPIC_RECORD)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(path)


def subscribe_records(
    spark: SparkSession,
    path: str,
    topics: Sequence[str],
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream stored topic records from a folder of Parquet files, from the first file.

    New files are read once each; the query's checkpoint remembers which.
    """
    reader = spark.readStream.schema(TOPIC_RECORD)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path).where(F.col("topic").isin(list(topics)))


def subscribe_kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: Sequence[str],
    starting_offsets: str = "earliest",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Stream topic records from Kafka with string keys and values.

    Offsets are tracked by the streaming checkpoint, not by consumer-group commits.
    """
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
        .options(**(options or {}))
        .load()
    )
    return raw.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )

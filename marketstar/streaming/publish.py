"""Keeping topic ``order`` fed from a landing folder of order export files.

A file stream source lists the landing folder on each trigger and reads each new
file once; its checkpoint remembers the files already published, so a restart
republishes nothing and a file rewritten in place under a known name is not read
again. New data must land under new file names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from marketstar.schemas import ENTITIES, ORDERS
from marketstar.sources.topics import entity_envelope
from marketstar.streaming.runner import start


def landing_orders(spark: SparkSession, landing: str, glob: str = "*.csv") -> DataFrame:
    """Stream of order rows from headered CSV files landing in ``landing``."""
    return (
        spark.readStream.schema(ORDERS)
        .option("header", True)
        .option("enforceSchema", False)
        .option("escape", '"')
        .option("pathGlobFilter", glob)
        .csv(landing)
    )


def publish_landed_orders(
    spark: SparkSession,
    landing: str,
    topic_log: str,
    checkpoint: str,
    every: str | None = "15 minutes",
    glob: str = "*.csv",
) -> StreamingQuery:
    """Publish every order row of each newly landed file as a message on topic ``order``.

    The topic log here is a streaming file sink: only this query may write to it.
    """
    messages = entity_envelope(landing_orders(spark, landing, glob), ENTITIES["market_orders"])
    writer = (
        messages.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("topic")
        .option("path", topic_log)
    )
    return start(writer, checkpoint, every)

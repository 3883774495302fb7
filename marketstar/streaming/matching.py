"""Payment messages matched with their orders while both topics arrive.

One streaming aggregation over both topics keeps the earliest record of every payment and of
every order, with no time limit, so a payment waits for its order however late that comes.
Each micro-batch stores the records that became the earliest ones; the match joins what is
stored. Every step takes a minimum, so repeated records and their order of arrival don't matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketstar.operators.messages import accepted, classify
from marketstar.plans.result_sql import accepted as accepted_sql
from marketstar.schemas import ORDER_TOPIC, PAYMENT_TOPIC, TOPIC_LOG_TABLE
from marketstar.session import work_dir
from marketstar.sources.exports import table_files
from marketstar.sources.topics import subscribe_records
from marketstar.streaming.ingest import PAYMENT_SEQUENTIAL_SQL, PAYMENT_VALUE_SQL, exact_int, exact_money
from marketstar.streaming.runner import batch_writer, best_rows, compact_changes, start

FIELDS = ["order_id", "customer_id", "payment_sequential", "payment_value"]
KEY = ["topic", "order_id", "payment_sequential"]
FIRST = ["timestamp", "partition", "offset", "customer_id", "payment_value"]


def earliest_records(records: DataFrame) -> DataFrame:
    """Stream of payments and orders whose earliest record arrived in this micro-batch.

    Update mode emits every key that a batch touches; the batch's own time, which a retried
    batch keeps, tells the records that are new.
    """
    known = accepted(classify(records.where(F.col("topic").isin(ORDER_TOPIC, PAYMENT_TOPIC)), FIELDS), FIELDS)
    is_payment = F.col("topic") == PAYMENT_TOPIC
    rows = known.select(
        "topic",
        "order_id",
        F.when(is_payment, exact_int(F.col("payment_sequential"))).alias("payment_sequential"),
        F.struct(
            "timestamp",
            "partition",
            "offset",
            F.when(~is_payment, F.col("customer_id")).alias("customer_id"),
            F.when(is_payment, exact_money(F.col("payment_value"))).alias("payment_value"),
            F.current_timestamp().alias("arrived"),
        ).alias("record"),
    )
    best = rows.groupBy(*KEY).agg(F.min("record").alias("first"), F.max("record.arrived").alias("touched"))
    return best.where("first.arrived = touched").select(*KEY, *[f"first.{c}" for c in FIRST])


def match_payments(
    records: DataFrame, root: str, every: str | None = "30 seconds", compact_every: int | None = None
) -> StreamingQuery:
    """Keep the earliest record of every payment and order of a topic stream under ``root``.

    A restart goes on from the checkpoint there. With ``compact_every``, the stored records are
    reduced to the current ones after every that many batches.
    """
    write = batch_writer(f"{root}/records")

    def write_and_compact(batch: DataFrame, batch_id: int) -> None:
        write(batch, batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact_changes(batch.sparkSession, f"{root}/records", KEY, _earliest_first(), FIRST, finished=batch_id)

    writer = earliest_records(records).writeStream.outputMode("update").foreachBatch(write_and_compact)
    return start(writer, f"{root}/checkpoint", every)


def _earliest_first() -> list:
    return [-F.unix_micros("timestamp"), -F.col("partition"), -F.col("offset")]


def payment_matches(spark: SparkSession, root: str) -> DataFrame:
    """One row per payment, with the customer of its order and how long it came after the order.

    Both are null while the payment still waits for its order.
    """
    known = best_rows(spark, f"{root}/records", KEY, _earliest_first(), FIRST)
    orders = known.where(F.col("topic") == ORDER_TOPIC).select("order_id", "customer_id", F.unix_micros("timestamp").alias("ordered"))
    payments = known.where(F.col("topic") == PAYMENT_TOPIC).drop("customer_id")
    return payments.join(orders, "order_id", "left").select(
        "order_id",
        "payment_sequential",
        "payment_value",
        "customer_id",
        ((F.unix_micros("timestamp") - F.col("ordered")) / 1e6).alias("wait_seconds"),
    )


def run_live_payment_match(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Drain both topics of a dataset folder and return the payments with their orders."""
    root = work_dir(spark, "payment-match")
    stream = subscribe_records(spark, table_files(dataset_dir, TOPIC_LOG_TABLE), [ORDER_TOPIC, PAYMENT_TOPIC])
    match_payments(stream, root, every=None)
    return payment_matches(spark, root)


LIVE_PAYMENT_MATCH_SQL = f"""
WITH r AS (SELECT *, json_extract_string(value, '$.order_id') AS order_id FROM order_topic WHERE {accepted_sql()}),
p AS (SELECT *, {PAYMENT_SEQUENTIAL_SQL} AS payment_sequential, {PAYMENT_VALUE_SQL} AS payment_value FROM r
      WHERE topic = 'order_payment'
      QUALIFY row_number() OVER (PARTITION BY order_id, payment_sequential ORDER BY "timestamp", partition, "offset") = 1),
o AS (SELECT *, json_extract_string(value, '$.customer_id') AS customer_id FROM r WHERE topic = 'order'
      QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY "timestamp", partition, "offset") = 1)
SELECT p.order_id, p.payment_sequential, p.payment_value, o.customer_id,
       (epoch_us(p."timestamp") - epoch_us(o."timestamp")) / 1e6 AS wait_seconds
FROM p LEFT JOIN o ON o.order_id = p.order_id
"""

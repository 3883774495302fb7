"""Every order's history from its messages, so that its status at any past moment can be looked up.

A message counts from the latest date in it, not from when it came. One streaming aggregation
keeps the best record per order and such date; the intervals between them are worked out on
reading, so a late message that falls between two others shortens the one before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketstar.functions.timestamps import strict_timestamp
from marketstar.plans.result_sql import accepted as accepted_sql
from marketstar.plans.result_sql import strict_ts
from marketstar.schemas import ORDER_DATE_FIELDS, ORDER_TOPIC, TOPIC_LOG_TABLE
from marketstar.session import work_dir
from marketstar.sources.exports import table_files
from marketstar.sources.topics import subscribe_records
from marketstar.streaming.runner import batch_writer, best_rows, compact_changes, start
from marketstar.streaming.state import MEMBERS_SQL, RANK, order_candidates

# The estimated date is a promise, not an event.
EVENT_FIELDS = ORDER_DATE_FIELDS[:-1]
KEY, VALUES = ["order_id", "valid_from"], [*RANK, "order_status"]


def status_versions(records: DataFrame) -> DataFrame:
    """Stream of the best record per order and event time that a micro-batch touched; without a date there is none."""
    candidates = order_candidates(records).withColumn("valid_from", F.greatest(*map(strict_timestamp, EVENT_FIELDS)))
    best = candidates.where("valid_from is not null").groupBy(*KEY).agg(F.max(F.struct(*VALUES)).alias("best"))
    return best.select(*KEY, "best.*")


def keep_status_history(records: DataFrame, root: str, every: str | None = "30 seconds", compact_every: int | None = None) -> StreamingQuery:
    """Keep the versions of every order under ``root``; a restart goes on from the checkpoint there."""
    write = batch_writer(f"{root}/versions")

    def write_and_compact(batch: DataFrame, batch_id: int) -> None:
        write(batch, batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact_changes(batch.sparkSession, f"{root}/versions", KEY, [F.col(c) for c in RANK], VALUES, finished=batch_id)

    return start(status_versions(records).writeStream.outputMode("update").foreachBatch(write_and_compact), f"{root}/checkpoint", every)


def status_history(spark: SparkSession, root: str) -> DataFrame:
    """One row per version: when it began, when the next one did (null for the last), and the status."""
    versions = best_rows(spark, f"{root}/versions", KEY, [F.col(c) for c in RANK], VALUES)
    following = F.lead("valid_from").over(Window.partitionBy("order_id").orderBy("valid_from"))
    return versions.select(*KEY, following.alias("valid_to"), "order_status")


def run_order_status_history(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Drain topic order into a fresh history and return it."""
    root = work_dir(spark, "order-history")
    keep_status_history(subscribe_records(spark, table_files(dataset_dir, TOPIC_LOG_TABLE), [ORDER_TOPIC]), root, every=None)
    return status_history(spark, root)


_EVENT_TIMES = ", ".join(strict_ts(f"json_extract_string(value, '$.{f}')") for f in EVENT_FIELDS)

ORDER_STATUS_HISTORY_SQL = f"""
WITH r AS (SELECT json_extract_string(value, '$.order_id') AS order_id, greatest({_EVENT_TIMES}) AS valid_from,
                  json_extract_string(value, '$.order_status') AS order_status, {MEMBERS_SQL} AS members, *
           FROM order_topic WHERE topic = 'order' AND {accepted_sql()}),
v AS (SELECT order_id, valid_from, order_status FROM r WHERE valid_from IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY order_id, valid_from
                                 ORDER BY members DESC, "timestamp" DESC, partition DESC, "offset" DESC) = 1)
SELECT order_id, valid_from, lead(valid_from) OVER (PARTITION BY order_id ORDER BY valid_from) AS valid_to, order_status FROM v
"""

"""Live reports kept current as records arrive: counts and shares per group.

Counts are streaming aggregations whose per-group totals live in the checkpointed
state store; a restart resumes from the checkpoint. Each trigger writes the full
updated table (a handful of groups) to ``batch_id=N`` of the report folder, and
readers take the latest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketstar.functions.json import is_json_object, json_text_members
from marketstar.functions.timestamps import strict_timestamp
from marketstar.operators.messages import accepted, classify
from marketstar.operators.shares import percent_of
from marketstar.plans.result_sql import accepted as accepted_sql
from marketstar.plans.result_sql import is_object
from marketstar.schemas import CUSTOMERS, ORDER_TOPIC, PAYMENT_TOPIC, TOPIC_LOG_TABLE
from marketstar.session import work_dir
from marketstar.sources.exports import table_files
from marketstar.sources.topics import subscribe_records
from marketstar.streaming.runner import batch_writer, latest_batch, latest_rows, start

# ---------------------------------------------------------------- payment types


def payment_type_counts_stream(records: DataFrame) -> DataFrame:
    """Running count of ``order_payment`` records per payment_type member (JSON objects only)."""
    objects = records.where((F.col("topic") == PAYMENT_TOPIC) & is_json_object("value"))
    return objects.select(json_text_members("value", ["payment_type"])["payment_type"].alias("payment_type")).groupBy(
        "payment_type"
    ).count()


def count_payment_types(records: DataFrame, target: str, checkpoint: str, every: str | None = "30 seconds") -> StreamingQuery:
    writer = payment_type_counts_stream(records).writeStream.outputMode("complete").foreachBatch(batch_writer(target))
    return start(writer, checkpoint, every)


def run_live_payment_type_counts(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Drain topic order_payment into the live count report; returns its latest table."""
    root = work_dir(spark, "live-payment-types")
    stream = subscribe_records(spark, table_files(dataset_dir, TOPIC_LOG_TABLE), [PAYMENT_TOPIC])
    count_payment_types(stream, f"{root}/report", f"{root}/checkpoint", every=None)
    return latest_batch(spark, f"{root}/report")


# ------------------------------------------------------------ customer share


def city_counts_stream(customers: DataFrame) -> DataFrame:
    """Running non-null customer id count per city (null city a group)."""
    return customers.groupBy("customer_city").agg(F.count("customer_id").alias("n"))


def share_writer(target: str):
    """``foreachBatch`` function turning the full per-city counts into shares."""

    def write(counts: DataFrame, batch_id: int) -> None:
        total = counts.agg(F.sum("n")).scalar()
        shares = counts.select("customer_city", percent_of(F.col("n"), total).alias("perc"))
        shares.write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")

    return write


def share_customers_by_city(
    customers: DataFrame, target: str, checkpoint: str, every: str | None = "30 seconds"
) -> StreamingQuery:
    writer = city_counts_stream(customers).writeStream.outputMode("complete").foreachBatch(share_writer(target))
    return start(writer, checkpoint, every)


def run_live_customer_share_by_city(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Stream the customer export into the live share report; returns its latest table."""
    root = work_dir(spark, "live-customer-share")
    stream = spark.readStream.schema(CUSTOMERS).parquet(table_files(dataset_dir, "market_customers"))
    share_customers_by_city(stream, f"{root}/report", f"{root}/checkpoint", every=None)
    return latest_batch(spark, f"{root}/report")


# -------------------------------------------------------------- orders per hour


def orders_per_hour_changes(records: DataFrame) -> DataFrame:
    """Distinct orders per purchase hour; update mode emits the hours that changed.

    A record is counted once per (hour, order) through streaming deduplication, then
    counted per hour. Without a watermark every late record still counts; the price is
    state that grows with the number of (hour, order) pairs.
    """
    ok = accepted(classify(records.where(F.col("topic") == ORDER_TOPIC)))
    # The hour is cut from the text itself, so no session time zone is involved.
    text = F.col("order_purchase_timestamp")
    hour_start = F.when(
        strict_timestamp(text).isNotNull(), strict_timestamp(F.concat(F.substring(text, 1, 13), F.lit(":00:00")))
    )
    hours = ok.select(hour_start.alias("window_start"), "order_id").where(F.col("window_start").isNotNull())
    return hours.dropDuplicates(["window_start", "order_id"]).groupBy("window_start").agg(
        F.count(F.lit(1)).alias("orders")
    )


def count_orders_per_hour(records: DataFrame, target: str, checkpoint: str, every: str | None = "30 seconds") -> StreamingQuery:
    writer = orders_per_hour_changes(records).writeStream.outputMode("update").foreachBatch(batch_writer(target))
    return start(writer, checkpoint, every)


def run_orders_per_hour_stream(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Drain topic order into the per-hour order counts; returns the current count per hour."""
    root = work_dir(spark, "orders-per-hour")
    stream = subscribe_records(spark, table_files(dataset_dir, TOPIC_LOG_TABLE), [ORDER_TOPIC])
    count_orders_per_hour(stream, f"{root}/report", f"{root}/checkpoint", every=None)
    return latest_rows(spark, f"{root}/report", ["window_start"], ["orders"])


# ------------------------------------------------------- results stated in SQL

LIVE_PAYMENT_TYPE_COUNTS_SQL = f"""
SELECT json_extract_string(value, '$.payment_type') AS payment_type, count(*) AS count
FROM order_topic
WHERE topic = 'order_payment' AND {is_object()}
GROUP BY 1
"""

LIVE_CUSTOMER_SHARE_BY_CITY_SQL = """
SELECT customer_city,
       CAST(count(customer_id) AS DOUBLE) * 100 / (SELECT count(customer_id) FROM market_customers) AS perc
FROM market_customers GROUP BY customer_city
"""

ORDERS_PER_HOUR_STREAM_SQL = f"""
WITH r AS (
  SELECT json_extract_string(value, '$.order_id') AS order_id,
         CASE WHEN regexp_full_match(json_extract_string(value, '$.order_purchase_timestamp'),
                                     '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
              THEN try_strptime(json_extract_string(value, '$.order_purchase_timestamp'), '%Y-%m-%d %H:%M:%S')
         END AS ts
  FROM order_topic
  WHERE topic = 'order' AND {accepted_sql()})
SELECT date_trunc('hour', ts) AS window_start, count(DISTINCT order_id) AS orders
FROM r WHERE ts IS NOT NULL GROUP BY 1
"""

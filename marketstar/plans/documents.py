"""Whole orders: nested documents for the document store, and an audit of export against messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstar.schemas import ORDER_FIELDS
from marketstar.session import work_dir
from marketstar.sources.exports import read_export
from marketstar.sources.store import overwrite_table, read_table_at
from marketstar.streaming.state import ORDER_STATE_UPSERT_SQL, run_order_state_upsert


def _entries(rows: DataFrame, name: str, *first: str) -> DataFrame:
    """Per order, its distinct rows as a list of structs sorted by the column ``first``."""
    rest = [c for c in rows.columns if c not in ("order_id", *first)]
    entry = F.struct(*first, *rest)
    return rows.distinct().groupBy("order_id").agg(F.array_sort(F.collect_list(entry)).alias(name))


def order_documents(
    orders: DataFrame, customers: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame
) -> DataFrame:
    """One document per order with its customer, items, payments and reviews, all as stored.

    ``customer`` is null when the customer is unknown; a list without entries is empty.
    Exactly repeated rows count once and are dropped before the lists are gathered.
    """
    details = [c for c in customers.columns if c != "customer_id"]
    documents = orders.join(customers.select("customer_id", F.struct(*details).alias("customer")), "customer_id", "left")
    lists = {
        "items": _entries(items, "items", "order_item_id"),
        "payments": _entries(payments, "payments", "payment_sequential"),
        "reviews": _entries(reviews, "reviews", "review_id"),
    }
    for rows in lists.values():
        documents = documents.join(rows, "order_id", "left")
    filled = [F.coalesce(name, F.array().cast(rows.schema[name].dataType)).alias(name) for name, rows in lists.items()]
    return documents.select(*ORDER_FIELDS, "customer", *filled)


def run_order_documents(spark: SparkSession, dataset_dir: str, collection: str | None = None) -> DataFrame:
    """Write the documents to an order collection, replacing its contents; returns it as written."""
    names = ("market_orders", "market_customers", "market_order_items", "market_payments", "market_reviews")
    path = collection or f"{work_dir(spark, 'documents')}/orders"
    overwrite_table(order_documents(*(read_export(spark, dataset_dir, name) for name in names)), path)
    return read_table_at(spark, path)


def export_message_differences(orders: DataFrame, states: DataFrame) -> DataFrame:
    """Every field on which the order export and the order state built from messages disagree.

    An order that only messages know gives one row with field ``order_id``; orders that only
    the export holds are not listed. Texts are compared exactly, and null equals null only.
    """
    fields = [f for f in ORDER_FIELDS if f != "order_id"]
    both = states.select("order_id", F.struct(*fields).alias("message")).join(
        orders.select("order_id", F.struct(*fields).alias("export")), "order_id", "left"
    )
    row = lambda field, export, message: F.struct(
        F.lit(field).alias("field"), export.cast("string").alias("export_value"), message.alias("message_value")
    )
    compared = F.array(*[row(f, F.col(f"export.{f}"), F.col(f"message.{f}")) for f in fields])
    differing = F.filter(compared, lambda x: ~x["export_value"].eqNullSafe(x["message_value"]))
    unknown = F.array(row("order_id", F.lit(None), F.col("order_id")))
    found = F.when(F.col("export").isNull(), unknown).otherwise(differing)
    return both.select("order_id", F.inline(found))


EXPORT_MESSAGE_DIFFERENCES_SQL = f"""
WITH s AS ({ORDER_STATE_UPSERT_SQL})
""" + "\nUNION ALL\n".join(
    [
        "SELECT order_id, 'order_id' AS field, CAST(NULL AS VARCHAR) AS export_value, order_id AS message_value "
        "FROM s WHERE order_id NOT IN (SELECT order_id FROM market_orders)",
        *[
            f"SELECT s.order_id, '{f}', o.{f}, s.{f} FROM s JOIN market_orders o ON o.order_id = s.order_id "
            f"WHERE o.{f} IS DISTINCT FROM s.{f}"
            for f in ORDER_FIELDS
            if f != "order_id"
        ],
    ]
)


def run_export_message_differences(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return export_message_differences(read_export(spark, dataset_dir, "market_orders"), run_order_state_upsert(spark, dataset_dir))

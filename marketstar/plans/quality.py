"""Quality jobs: order export validation, exact duplicates and dangling references."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstar.operators.quality import (
    bad_timestamp_text,
    duplicate_counts,
    first_problem,
    orphan_counts,
    union_all,
)
from marketstar.plans.result_sql import bad_ts
from marketstar.schemas import ENTITIES, TOPIC_LOG_TABLE
from marketstar.session import work_dir
from marketstar.sources.exports import read_export, read_table

# Order statuses the marketplace uses (compared after lower-casing).
ORDER_STATUSES = (
    "delivered",
    "shipped",
    "canceled",
    "unavailable",
    "invoiced",
    "processing",
    "created",
    "approved",
)

OPTIONAL_DATES = (
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)


def order_problems(orders: DataFrame) -> DataFrame:
    """Every order row with its first problem (null when clean).

    Checks, in order: a known status (any case), a strict purchase timestamp, then each
    optional date that is present must be a strict timestamp too.
    """
    status_ok = F.coalesce(F.lower("order_status").isin(list(ORDER_STATUSES)), F.lit(False))
    checks = [(~status_ok, "bad_status"), (bad_timestamp_text("order_purchase_timestamp"), "bad_purchase_timestamp")]
    checks += [
        (F.col(c).isNotNull() & bad_timestamp_text(c), f"bad_date:{c}") for c in OPTIONAL_DATES
    ]
    return orders.withColumn("problem", first_problem(checks))


def validate_orders_export(orders: DataFrame) -> DataFrame:
    """(order_id, problem) for every row of the order export."""
    return order_problems(orders).select("order_id", "problem")


VALIDATE_ORDERS_EXPORT_SQL = f"""
SELECT order_id, CASE
  WHEN NOT coalesce(lower(order_status) IN ('delivered','shipped','canceled','unavailable','invoiced',
                                             'processing','created','approved'), false) THEN 'bad_status'
  WHEN {bad_ts('order_purchase_timestamp')} THEN 'bad_purchase_timestamp'
  WHEN order_approved_at IS NOT NULL AND {bad_ts('order_approved_at')} THEN 'bad_date:order_approved_at'
  WHEN order_delivered_carrier_date IS NOT NULL AND {bad_ts('order_delivered_carrier_date')}
    THEN 'bad_date:order_delivered_carrier_date'
  WHEN order_delivered_customer_date IS NOT NULL AND {bad_ts('order_delivered_customer_date')}
    THEN 'bad_date:order_delivered_customer_date'
  WHEN order_estimated_delivery_date IS NOT NULL AND {bad_ts('order_estimated_delivery_date')}
    THEN 'bad_date:order_estimated_delivery_date'
  END AS problem
FROM market_orders
"""


CLEAN = "clean"
QUARANTINE = "quarantine"


def split_orders(orders: DataFrame, target: str) -> tuple[str, str]:
    """Write clean order rows and problem rows (with their problem) as two tables.

    One job checks every row once and writes it under ``target/outcome=clean`` or
    ``target/outcome=quarantine``; each folder is a table of its own, and reading
    ``target`` with a filter on ``outcome`` prunes to one of them. Returns the clean
    and quarantine paths.
    """
    outcome = F.when(F.col("problem").isNull(), F.lit(CLEAN)).otherwise(F.lit(QUARANTINE))
    # Static overwrite: a rerun replaces both tables, also one that the new rows leave empty.
    (
        order_problems(orders)
        .withColumn("outcome", outcome)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("outcome")
        .parquet(target)
    )
    return f"{target}/outcome={CLEAN}", f"{target}/outcome={QUARANTINE}"


def run_validate_orders_export(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Validate the order export, writing clean and quarantined rows; returns each row's problem."""
    target = work_dir(spark, "order-validation")
    split_orders(read_export(spark, dataset_dir, "market_orders"), target)
    rows = spark.read.schema("order_id string, problem string").parquet(target)
    return rows.select("order_id", "problem")


# ------------------------------------------------------------------ duplicates

DUPLICATE_CHECK_TABLES = (
    "market_orders",
    "market_customers",
    "market_order_items",
    "market_payments",
    "market_reviews",
    "market_products",
    "market_sellers",
    "market_geolocation",
    "category_names",
    TOPIC_LOG_TABLE,
)


def duplicate_rows_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, distinct rows and exact repeats per table (all columns compared)."""
    return union_all([duplicate_counts(df, name) for name, df in tables.items()])


DUPLICATE_ROWS_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS repeated_rows"
    for t in DUPLICATE_CHECK_TABLES
)


def run_duplicate_rows_report(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return duplicate_rows_report({t: read_table(spark, dataset_dir, t) for t in DUPLICATE_CHECK_TABLES})


# ------------------------------------------------------------------ references

# (child table, column, parent table, parent column) of every checked reference.
REFERENCES = (
    ("market_order_items", "order_id", "market_orders", "order_id"),
    ("market_payments", "order_id", "market_orders", "order_id"),
    ("market_reviews", "order_id", "market_orders", "order_id"),
    ("market_order_items", "product_id", "market_products", "product_id"),
    ("market_order_items", "seller_id", "market_sellers", "seller_id"),
    ("market_orders", "customer_id", "market_customers", "customer_id"),
)


def order_reference_check(tables: dict[str, DataFrame]) -> DataFrame:
    """Orphan rows and orphan values of every checked reference, named ``table.column``."""
    return union_all(
        [
            orphan_counts(tables[child], col, tables[parent], pcol, f"{child}.{col}")
            for child, col, parent, pcol in REFERENCES
        ]
    )


ORDER_REFERENCE_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}.{col}' AS reference, count(*) AS orphan_rows, count(DISTINCT x.{col}) AS orphan_values "
    f"FROM {c} x WHERE x.{col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {p} y WHERE y.{pcol} = x.{col})"
    for c, col, p, pcol in REFERENCES
)


def run_order_reference_check(spark: SparkSession, dataset_dir: str) -> DataFrame:
    names = {n for ref in REFERENCES for n in (ref[0], ref[2])}
    return order_reference_check({n: read_export(spark, dataset_dir, ENTITIES[n]) for n in names})

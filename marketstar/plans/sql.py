"""The SQL surface: a named JSON function and reports written as SQL over views.

* ``register_order_json_function`` defines a temporary SQL function that turns the
  eight order fields into the order message's JSON text. Its body is a SQL
  expression (``to_json(named_struct(...))``), so calls run inside the JVM like any
  built-in function; no Python worker is involved. SQL text calls it by name, and
  DataFrame code through ``F.call_function``.
* ``customer_share_by_city_sql`` is the customer share report as SQL text over a
  temporary view, for teams that keep their reports in SQL. It aggregates once and
  divides by the sum of the group counts, the same plan as the DataFrame report.
* ``refund_worklist`` and ``late_delivery_scores`` are reports as SQL text: the first over
  the named exports and the named function, the second over the saved star tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstar.plans.messages import PUBLISH_ORDER_MESSAGES_SQL
from marketstar.plans.star import CATEGORY_DIMENSION_SQL, ORDER_FACT_SQL, REVIEW_DIMENSION_SQL, star_tables
from marketstar.schemas import ORDER_FIELDS
from marketstar.session import work_dir
from marketstar.sources.exports import read_export
from marketstar.sources.store import save_named_table

ORDER_JSON_FUNCTION = "order_json"


def register_order_json_function(spark: SparkSession, name: str = ORDER_JSON_FUNCTION) -> str:
    """Define temporary SQL function ``name(order_id, ..., order_estimated_delivery_date)``.

    It returns the compact JSON object of its non-null arguments, named and ordered as
    the order fields. Returns the function name.
    """
    params = ", ".join(f"{f} STRING" for f in ORDER_FIELDS)
    members = ", ".join(f"'{f}', {f}" for f in ORDER_FIELDS)
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS STRING "
        f"RETURN to_json(named_struct({members}))"
    )
    return name


def order_messages_by_name(orders: DataFrame, name: str = ORDER_JSON_FUNCTION) -> DataFrame:
    """Order messages whose value comes from the named SQL function."""
    register_order_json_function(orders.sparkSession, name)
    return orders.select(
        F.lit("order").alias("topic"),
        F.col("order_id").alias("key"),
        F.call_function(name, *[F.col(f) for f in ORDER_FIELDS]).alias("value"),
    )


def customer_share_by_city_sql(customers: DataFrame, view: str = "customers") -> DataFrame:
    """Customer share per city, as SQL text over a temporary view of ``customers``."""
    customers.createOrReplaceTempView(view)
    return customers.sparkSession.sql(
        f"""
        WITH counts AS (
          SELECT customer_city, count(customer_id) AS n FROM {view} GROUP BY customer_city)
        SELECT customer_city, try_divide(n * 100.0D, (SELECT sum(n) FROM counts)) AS perc
        FROM counts
        ORDER BY perc DESC, customer_city ASC NULLS FIRST
        """
    )


def name_exports(spark: SparkSession, dataset_dir: str, *names: str) -> None:
    """Make exports readable from SQL text, as temporary views under their own names."""
    for name in names:
        read_export(spark, dataset_dir, name).createOrReplaceTempView(name)


_PAID = """
SELECT order_id, CAST(sum(payment_value) AS DECIMAL(22,2)) AS paid_total
FROM (SELECT DISTINCT * FROM market_payments) AS p GROUP BY order_id HAVING sum(payment_value) > 0
"""


def refund_worklist(spark: SparkSession) -> DataFrame:
    """Canceled or unavailable orders that were paid, each with its JSON document.

    Reads the views ``market_orders`` and ``market_payments``; repeated payment rows count once.
    """
    encode = register_order_json_function(spark)
    document = ", ".join(f"o.{f}" for f in ORDER_FIELDS)
    return spark.sql(
        f"""
        SELECT o.order_id, paid.paid_total, {encode}({document}) AS document
        FROM market_orders AS o JOIN ({_PAID}) AS paid ON paid.order_id = o.order_id
        WHERE lower(o.order_status) IN ('canceled', 'unavailable')
        """
    )


REFUND_WORKLIST_SQL = f"""
SELECT o.order_id, paid_total, m.value AS document
FROM market_orders o JOIN ({_PAID}) paid ON paid.order_id = o.order_id JOIN ({PUBLISH_ORDER_MESSAGES_SQL}) m ON m.key = o.order_id
WHERE o.order_status ILIKE 'canceled' OR o.order_status ILIKE 'unavailable'
"""


def run_refund_worklist(spark: SparkSession, dataset_dir: str) -> DataFrame:
    name_exports(spark, dataset_dir, "market_orders", "market_payments")
    return refund_worklist(spark)


# Each order counts once per category and lateness, however many of its items fall there.
LATE_DELIVERY_SCORES = """
SELECT o.product_category_name_english, o.late, count(*) AS orders,
       count(r.review_score) AS reviewed_orders, avg(r.review_score) AS avg_score
FROM (
  SELECT DISTINCT c.product_category_name_english, f.order_id, f.review_id,
         f.order_delivered_customer_date > f.order_estimated_delivery_date AS late
  FROM order_fact AS f LEFT JOIN category_dim AS c ON c.product_category_name = f.product_category_name
  WHERE f.product_id IS NOT NULL AND f.order_delivered_customer_date IS NOT NULL
    AND f.order_estimated_delivery_date IS NOT NULL) AS o
LEFT JOIN review_dim AS r ON r.review_id = o.review_id
GROUP BY o.product_category_name_english, o.late
"""

STAR_SQL_REPORT_SQL = f"""
WITH order_fact AS ({ORDER_FACT_SQL}), category_dim AS ({CATEGORY_DIMENSION_SQL}), review_dim AS ({REVIEW_DIMENSION_SQL})
{LATE_DELIVERY_SCORES}
"""


def run_star_sql_report(
    spark: SparkSession, dataset_dir: str, root: str | None = None, fmt: str = "parquet", options: dict[str, str] | None = None
) -> DataFrame:
    """Save the star as named tables, then ask them what late delivery costs in review score.

    The tables replace those of an earlier run. With ``fmt='jdbc'`` and its options they go
    to a relational database, and the same SQL text reads them from there.
    """
    target = root or work_dir(spark, "star-tables")
    for name, table in star_tables(spark, dataset_dir).items():
        save_named_table(table, name, target, fmt, options)
    return spark.sql(LATE_DELIVERY_SCORES)

"""Keeping the written order fact up to date as orders change.

An order whose customer, status or dates differ from the written rows gets new rows, as does
one that the fact lacks; all other rows stay as they are. The work follows the number of
changed orders and the parts of the table that hold them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstar.functions.timestamps import strict_timestamp
from marketstar.plans.star import ORDER_FACT_SQL, order_fact, run_order_fact
from marketstar.schemas import ORDER_DATE_FIELDS
from marketstar.session import work_dir
from marketstar.sources.exports import read_export
from marketstar.sources.store import overwrite_table, read_table_at
from marketstar.sources.versions import replace_rows_of_keys
from marketstar.streaming.state import ORDER_EXPORT_MERGE_SQL, run_order_export_merge


def changed_orders(fact: DataFrame, orders: DataFrame) -> DataFrame:
    """The rows of ``orders`` (unique order ids) that the fact lacks or holds with other values."""
    columns = {c: F.col(c) for c in ("order_id", "customer_id", "order_status")}
    columns |= {c: strict_timestamp(c) for c in ORDER_DATE_FIELDS}
    now = orders.select(*orders.columns, F.struct(*[v.alias(c) for c, v in columns.items()]).alias("now"))
    written = fact.select(*[F.col(c).alias(f"written_{c}") for c in columns])
    same = reduce(lambda a, b: a & b, (F.col(f"now.{c}").eqNullSafe(F.col(f"written_{c}")) for c in columns))
    return now.join(written, same, "left_anti").drop("now")


def refresh_order_fact(
    spark: SparkSession, path: str, orders: DataFrame, items: DataFrame, products: DataFrame, reviews: DataFrame
) -> int:
    """Bring the order fact at ``path`` in line with ``orders``; returns how many orders changed.

    ``orders`` has one row per order, as the export does. Orders that it lacks keep their rows.
    """
    # Which orders changed is written down, since it is used twice.
    changes = f"{work_dir(spark, 'fact-refresh')}/orders"
    overwrite_table(changed_orders(read_table_at(spark, path), orders), changes)
    changed = read_table_at(spark, changes)
    replace_rows_of_keys(order_fact(changed, items, products, reviews), path, changed.select("order_id"))
    return changed.count()


def run_refresh_order_fact(spark: SparkSession, dataset_dir: str, root: str | None = None) -> DataFrame:
    """Write the order fact from the exports, then refresh it with the orders known from messages."""
    root = root or work_dir(spark, "warehouse")
    run_order_fact(spark, dataset_dir, root)
    others = [read_export(spark, dataset_dir, n) for n in ("market_order_items", "market_products", "market_reviews")]
    refresh_order_fact(spark, f"{root}/order_fact", run_order_export_merge(spark, dataset_dir), *others)
    return read_table_at(spark, f"{root}/order_fact")


REFRESH_ORDER_FACT_SQL = f"""
WITH merged_orders AS ({ORDER_EXPORT_MERGE_SQL})
{ORDER_FACT_SQL.replace("WITH i AS", ", i AS", 1).replace("FROM market_orders o", "FROM merged_orders o").strip()}
"""

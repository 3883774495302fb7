"""Order documents hold every distinct row of a known order once; named tables are replaced."""

from __future__ import annotations

from pyspark.sql import functions as F

from marketstar.plans.documents import run_order_documents
from marketstar.sources.exports import read_export
from marketstar.sources.store import save_named_table

LISTS = {"items": "market_order_items", "payments": "market_payments", "reviews": "market_reviews"}


def test_documents_hold_every_row_once(spark, data_root, tmp_path):
    folder = f"{data_root}/odd"
    orders = read_export(spark, folder, "market_orders")
    documents = run_order_documents(spark, folder, str(tmp_path / "orders"))
    documents = run_order_documents(spark, folder, str(tmp_path / "orders"))  # a rerun replaces the collection
    assert documents.select(*orders.columns).exceptAll(orders).count() == 0
    assert documents.count() == orders.count()
    for name, table in LISTS.items():
        rows = read_export(spark, folder, table)
        known = rows.distinct().join(orders.select("order_id"), "order_id", "left_semi").select(*rows.columns)
        assert documents.where(F.col(name).isNull()).count() == 0
        entries = documents.select("order_id", F.inline(name)).select(*rows.columns)
        assert entries.exceptAll(known).count() == 0 and known.exceptAll(entries).count() == 0
    first = documents.select("order_id", F.transform("items", lambda x: x["order_item_id"]).alias("n"))
    assert first.where(F.col("n") != F.array_sort("n")).count() == 0
    customers = read_export(spark, folder, "market_customers")
    without = orders.join(customers, "customer_id", "left_anti").count()
    assert documents.where("customer is null").count() == without


def test_named_table_is_replaced(spark, tmp_path):
    for rows in (5, 3):
        save_named_table(spark.range(rows), "replaced_table", str(tmp_path))
        assert spark.sql("SELECT count(*) AS n FROM replaced_table").first().n == rows
    spark.sql("DROP TABLE replaced_table")

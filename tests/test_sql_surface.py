"""The named SQL function and the SQL-text report against their DataFrame twins."""

from __future__ import annotations

from marketstar.functions.json import json_object
from marketstar.plans.reports import customer_share_by_city
from marketstar.plans.sql import customer_share_by_city_sql, order_messages_by_name, register_order_json_function
from marketstar.schemas import ORDER_FIELDS
from marketstar.sources.exports import read_export

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def test_named_json_function_equals_the_envelope(spark, data_root):
    orders = read_export(spark, f"{data_root}/odd", "market_orders")
    by_name = order_messages_by_name(orders)
    plan = by_name._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES)
    expected = orders.select("order_id", json_object(ORDER_FIELDS).alias("value"))
    got = by_name.select(by_name.key.alias("order_id"), "value")
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    assert by_name.count() == orders.count()


def test_named_json_function_in_sql_text(spark):
    name = register_order_json_function(spark, "order_json_test")
    value = spark.sql(f"SELECT {name}('o1', NULL, 'created', '', NULL, NULL, NULL, NULL) AS v").first().v
    assert value == '{"order_id":"o1","order_status":"created","order_purchase_timestamp":""}'


def test_sql_text_report_equals_the_dataframe_report(spark, data_root):
    for dataset in ("sf0.01", "odd"):
        customers = read_export(spark, f"{data_root}/{dataset}", "market_customers")
        assert [tuple(r) for r in customer_share_by_city_sql(customers).collect()] == [
            tuple(r) for r in customer_share_by_city(customers).collect()
        ]

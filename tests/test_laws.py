"""Laws the jobs keep on the sf0.01 and odd tables: nothing lost, nothing counted twice."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from marketstar.plans.star import fact_from, order_fact_enriched, review_dimension
from marketstar.sources.exports import read_export
from tests.support import duck_connection

DATASETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
def test_fact_keeps_the_price_total_of_distinct_items_of_known_orders(spark, data_root, dataset):
    folder = f"{data_root}/{dataset}"
    fact = fact_from(spark, folder)
    expected_total, known_orders = duck_connection(folder).execute(
        """SELECT (SELECT sum(price) FROM (SELECT DISTINCT * FROM market_order_items) i
                   WHERE i.order_id IN (SELECT order_id FROM market_orders)),
                  (SELECT count(DISTINCT order_id) FROM market_orders)"""
    ).fetchone()
    row = fact.agg(F.sum("price").alias("total"), F.count_distinct("order_id").alias("orders")).first()
    assert row.total == expected_total
    assert row.orders == known_orders


@pytest.mark.parametrize("dataset", DATASETS)
def test_enrichment_keeps_rows_and_total(spark, data_root, dataset):
    folder = f"{data_root}/{dataset}"
    fact = fact_from(spark, folder)
    enriched = order_fact_enriched(
        fact,
        read_export(spark, folder, "market_customers"),
        read_export(spark, folder, "market_sellers"),
        read_export(spark, folder, "category_names"),
        review_dimension(read_export(spark, folder, "market_reviews")),
    )
    a = fact.agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("t")).first()
    b = enriched.agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("t")).first()
    assert (a.n, a.t) == (b.n, b.t)


def test_pages_partition_the_sellers(spark, data_root):
    from marketstar.plans.reports import paginate_collection

    sellers = read_export(spark, f"{data_root}/sf0.01", "market_sellers")
    size, page, seen = 97, 1, []
    while True:
        rows = [r.seller_id for r in paginate_collection(sellers, page, size).collect()]
        if not rows:
            break
        assert len(rows) <= size
        seen += rows
        page += 1
    assert seen == sorted(r.seller_id for r in sellers.collect())

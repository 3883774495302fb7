"""Held-out orders: low ones are rated higher, and the mean risk is their share."""

from __future__ import annotations

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from marketstar.plans.review_risk import delivered_orders, rate_orders, run_low_review_risk
from marketstar.sources.exports import read_export


def test_low_orders_have_the_higher_risk(spark, data_root, tmp_path):
    folder, saved = f"{data_root}/sf0.1", str(tmp_path / "model")
    risk = run_low_review_risk(spark, folder, saved)
    scores = read_export(spark, folder, "market_reviews").groupBy("order_id").agg(F.min("review_score").alias("score"))
    held_out = risk.where(F.col("order_id").rlike("[0-3]$")).join(scores.dropna(), "order_id").toPandas()
    low, ranks = held_out.score <= 2, held_out.risk.rank()
    ahead = (ranks[low].sum() - low.sum() * (low.sum() + 1) / 2) / (low.sum() * (~low).sum())
    print("pairs in order:", ahead, "mean risk:", held_out.risk.mean(), "share:", low.mean())
    assert len(held_out) > 500 and ahead > 0.58
    assert held_out.risk.mean() == pytest.approx(low.mean(), abs=0.02)
    again = rate_orders(delivered_orders(read_export(spark, folder, "market_orders"), read_export(spark, folder, "market_order_items")), PipelineModel.load(saved))
    assert again.exceptAll(risk).count() == 0


def test_every_delivered_order_is_rated_once(spark, odd_dir, duck_odd):
    rows = run_low_review_risk(spark, odd_dir).collect()
    expected = duck_odd.execute(
        r"""SELECT count(*) FROM market_orders WHERE regexp_full_match(order_delivered_customer_date, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            AND try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL"""
    ).fetchone()[0]
    assert len(rows) == len({r.order_id for r in rows}) == expected
    assert all(0 <= r.risk <= 1 for r in rows)

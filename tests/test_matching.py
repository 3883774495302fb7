"""Payments matched with orders: late arrivals, restarts, and any order of the files."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from marketstar.schemas import ORDER_TOPIC, PAYMENT_TOPIC, TOPIC_RECORD
from marketstar.sources.topics import subscribe_records
from marketstar.streaming.matching import LIVE_PAYMENT_MATCH_SQL, match_payments, payment_matches, run_live_payment_match
from tests.support import assert_matches_sql, assert_same_rows

START = dt.datetime(2025, 1, 1)


def record(topic, minute, offset, **members):
    # Topic records made up for the test.
    return (topic, 0, offset, START + dt.timedelta(minutes=minute), "k", json.dumps(members))


def run(spark, topic, root, **options):
    match_payments(subscribe_records(spark, topic, [ORDER_TOPIC, PAYMENT_TOPIC]), root, every=None, **options)
    return {(r.order_id, r.payment_sequential): (r.customer_id, r.wait_seconds, str(r.payment_value)) for r in payment_matches(spark, root).collect()}


def test_a_payment_waits_for_its_order(spark, tmp_path):
    topic, root = f"{tmp_path}/topic", f"{tmp_path}/match"
    land = lambda *rows: spark.createDataFrame(rows, TOPIC_RECORD).coalesce(1).write.mode("append").parquet(topic)
    land(record("order_payment", 5, 0, order_id="a", payment_sequential=1, payment_value=10.5), record("order_payment", 6, 1, order_id="a", payment_value=2))
    assert run(spark, topic, root) == {("a", 1): (None, None, "10.50"), ("a", None): (None, None, "2.00")}
    land(record("order", 9, 0, order_id="a", customer_id="late"), record("order", 9, 1, order_id="b", customer_id="cb"))
    assert run(spark, topic, root)["a", 1] == ("late", -240.0, "10.50")
    # An earlier record of the order and a repeated payment arrive last.
    land(record("order", 1, 2, order_id="a", customer_id="first"), record("order_payment", 7, 2, order_id="a", payment_sequential=1, payment_value=99))
    expected = {("a", 1): ("first", 240.0, "10.50"), ("a", None): ("first", 300.0, "2.00")}
    assert run(spark, topic, root, compact_every=1) == expected
    assert run(spark, topic, root) == expected  # a restart without new records changes nothing


@pytest.mark.parametrize("descending", [False, True])
def test_batches_do_not_change_the_match(spark, odd_dir, duck_odd, tmp_path, descending):
    topic, root = f"{tmp_path}/topic", f"{tmp_path}/match"
    time = F.col("timestamp")
    rows = spark.read.parquet(f"{odd_dir}/order_topic.parquet").repartitionByRange(3, time.desc() if descending else time)
    rows.write.parquet(topic)
    stream = subscribe_records(spark, topic, [ORDER_TOPIC, PAYMENT_TOPIC], max_files_per_trigger=1)
    match_payments(stream, root, every=None, compact_every=2)
    assert_matches_sql(payment_matches(spark, root), duck_odd, LIVE_PAYMENT_MATCH_SQL)


def test_registered_match_equals_its_sql(spark, sf_dir, duck):
    found = run_live_payment_match(spark, sf_dir)
    assert_same_rows([tuple(r) for r in found.collect()], duck.execute(LIVE_PAYMENT_MATCH_SQL).fetchall())
    assert found.where("customer_id is null").count() < found.count()

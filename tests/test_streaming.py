"""Streaming jobs: restarts on one checkpoint, and results that ignore batch boundaries.

Topic records are made up for the tests: a few orders with several lifecycle messages,
a redelivery, a late message and bad values, landed as several Parquet files.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid

import pytest

from marketstar.schemas import ORDER_FIELDS, TOPIC_RECORD
from marketstar.sources.topics import read_published, subscribe_records
from marketstar.streaming.publish import publish_landed_orders

T0 = dt.datetime(2025, 1, 1, 12, 0, 0)


def order_value(order_id, status, approved=None, delivered=None, **extra):
    doc = {"order_id": order_id, "customer_id": f"c-{order_id}", "order_status": status,
           "order_purchase_timestamp": "2025-01-01 10:15:00"}
    if approved:
        doc["order_approved_at"] = approved
    if delivered:
        doc["order_delivered_customer_date"] = delivered
    doc.update(extra)
    return json.dumps(doc, separators=(",", ":"))


# Three files of made-up records; the offset grows per partition.
FILES = [
    [
        ("order", 0, 0, T0, "o1", order_value("o1", "created")),
        ("order", 0, 1, T0, "o1", order_value("o1", "approved", approved="2025-01-01 11:00:00")),
        ("order", 1, 0, T0, "o2", order_value("o2", "created")),
        ("order", 1, 1, T0, None, None),
        ("order_payment", 0, 0, T0, "o1", '{"order_id":"o1","payment_type":"voucher","payment_value":5.5}'),
    ],
    [
        ("order", 0, 2, T0 + dt.timedelta(hours=30), "o1",
         order_value("o1", "delivered", approved="2025-01-01 11:00:00", delivered="2025-01-03 09:00:00")),
        # redelivery of an earlier message under a new offset
        ("order", 0, 3, T0 + dt.timedelta(hours=31), "o1", order_value("o1", "created")),
        ("order", 1, 2, T0, "o2", "[1]"),
        ("order_payment", 0, 1, T0, "o2", "broken{"),
    ],
    [
        # late message of o2 with fewer fields than its known state must not win
        ("order", 1, 3, T0 + dt.timedelta(days=2), "o2", json.dumps({"order_id": "o2"})),
        ("order", 1, 4, T0, "o3", order_value("o3", "SHIPPED", approved="2025-01-01 11:30:00")),
        ("order", 1, 5, T0, "other", '{"id":"o9"}'),
        ("order_payment", 0, 2, T0, "o3", '{"order_id":"o3","payment_type":null}'),
    ],
]


@pytest.fixture
def scratch(spark, tmp_path):
    return str(tmp_path)


def land(spark, folder, rows):
    spark.createDataFrame(rows, TOPIC_RECORD).coalesce(1).write.mode("append").parquet(folder)


def stream(spark, folder, topics=("order",), per_trigger=None):
    return subscribe_records(spark, folder, list(topics), max_files_per_trigger=per_trigger)


def rows_of(df, columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=repr)


def test_incremental_publish_takes_each_new_file_once(spark, scratch):
    landing, log, ckpt = f"{scratch}/landing", f"{scratch}/log", f"{scratch}/ckpt"
    header = ",".join(ORDER_FIELDS)

    def write(name, ids):
        with open(f"{landing}/{name}", "w", encoding="utf-8") as out:
            out.write(header + "\n")
            for i in ids:
                out.write(f'{i},c{i},"delivered, late",2025-01-01 10:00:00,,,,\n')

    os.makedirs(landing)
    write("a.csv", ["o1", "o2"])
    publish_landed_orders(spark, landing, log, ckpt, every=None)
    write("a.csv", ["o7"])  # rewritten in place: not published again
    write("b.csv", ["o3"])
    publish_landed_orders(spark, landing, log, ckpt, every=None)
    publish_landed_orders(spark, landing, log, ckpt, every=None)  # restart: nothing new
    out = read_published(spark, log).orderBy("key").collect()
    assert [r.key for r in out] == ["o1", "o2", "o3"]
    assert json.loads(out[0].value) == {
        "order_id": "o1",
        "customer_id": "co1",
        "order_status": "delivered, late",
        "order_purchase_timestamp": "2025-01-01 10:00:00",
    }
    assert {r.topic for r in out} == {"order"}

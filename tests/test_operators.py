"""Operators and column functions on small hand-made rows, including odd ones."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketstar.functions.json import is_json_object, json_object, json_text_members
from marketstar.functions.text import has_visible_text, pad_zip_prefix, strip_unicode_space
from marketstar.functions.timestamps import days_between, hours_between, strict_timestamp
from marketstar.operators.latest import best_per_key
from marketstar.operators.messages import REASON_NO_ID, REASON_NO_VALUE, REASON_NOT_OBJECT, classify
from marketstar.operators.ranking import paginate, top_k_per_group
from marketstar.plans.reports import (
    buyer_share_by_city,
    customer_share_by_city,
    payment_type_counts,
)
from marketstar.schemas import CUSTOMERS, ORDER_FIELDS, ORDERS, PAYMENTS, TOPIC_RECORD
from marketstar.plans.quality import validate_orders_export

S = T.StringType()


def strings(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField(name, S)]))


# ----------------------------------------------------------------- shares


def customers(spark, rows):
    return spark.createDataFrame(rows, CUSTOMERS)


def test_customer_share_keeps_null_city_and_counts_repeats(spark):
    rows = [
        ("a", "u1", "01000", "sao paulo", "SP"),
        ("a", "u1", "01000", "sao paulo", "SP"),  # repeated id counts twice
        ("b", "u2", "02000", "Sao Paulo ", "SP"),  # trailing space: another city
        ("c", "u3", "03000", None, "RJ"),
        (None, "u4", "04000", "rio", "RJ"),  # null id: neither numerator nor denominator
    ]
    out = customer_share_by_city(customers(spark, rows)).collect()
    assert [(r.customer_city, r.perc) for r in out] == [
        ("sao paulo", 50.0),
        (None, 25.0),
        ("Sao Paulo ", 25.0),
        ("rio", 0.0),
    ]
    assert sum(r.perc for r in out) == pytest.approx(100.0)


def test_customer_share_all_null_ids_gives_null_perc_and_empty_gives_nothing(spark):
    rows = [(None, "u1", "01000", "x", "SP"), (None, "u2", "01000", "y", "SP")]
    out = customer_share_by_city(customers(spark, rows)).collect()
    assert sorted(r.customer_city for r in out) == ["x", "y"]
    assert all(r.perc is None for r in out)
    assert customer_share_by_city(customers(spark, [])).collect() == []


def test_payment_type_counts_null_type_is_a_group_and_ties_sort_by_type(spark):
    rows = [
        ("o1", 1, "voucher", 1, Decimal("1.00")),
        ("o1", 1, "voucher", 1, Decimal("1.00")),
        ("o2", 1, None, 1, Decimal("2.00")),
        ("o3", 1, None, 1, Decimal("2.00")),
        ("o4", 1, "boleto", 1, Decimal("3.00")),
    ]
    out = payment_type_counts(spark.createDataFrame(rows, PAYMENTS)).collect()
    assert [(r.payment_type, r["count"]) for r in out] == [(None, 2), ("voucher", 2), ("boleto", 1)]


def test_buyer_share_places_buyer_in_city_of_smallest_customer_id(spark):
    rows = [
        ("b2", "u1", "01000", "second", "SP"),
        ("b1", "u1", "01000", "first", "SP"),
        ("c1", "u2", "01000", None, "SP"),
        ("d1", None, "01000", "nobody", "SP"),
    ]
    out = {r.customer_city: (r.buyers, r.perc) for r in buyer_share_by_city(customers(spark, rows)).collect()}
    assert out == {"first": (1, 50.0), None: (1, 50.0)}


# ----------------------------------------------------------- pages, top-k


def test_paginate_rules(spark):
    df = spark.range(25).withColumnRenamed("id", "k")
    order = [F.col("k")]

    def keys(page, size):
        return [r.k for r in paginate(df, order, page, size).collect()]

    assert keys(2, 10) == list(range(10, 20))
    assert keys(0, 10) == keys(1, 10) == list(range(10))
    assert keys(-3, 10) == list(range(10))
    assert keys(3, 10) == list(range(20, 25))
    assert keys(4, 10) == []
    assert keys(1, 0) == list(range(25))
    with pytest.raises(ValueError):
        paginate(df, order, 1, -1)
    pages = [k for p in range(1, 5) for k in keys(p, 7)]
    assert pages == list(range(25))


def test_top_k_per_group_matches_brute_force_with_a_hot_group(spark):
    rows = [("hot", f"p{i:03d}", (i * 7) % 11) for i in range(300)]
    rows += [("cold", "a", 1), ("cold", "b", 1), (None, "z", 5), (None, "y", 5)]
    df = spark.createDataFrame(rows, "g string, p string, n int")
    got = top_k_per_group(df, ["g"], [F.col("n").desc(), F.col("p").asc()], 3, salt_by=["p"], slices=8)
    got = sorted((r.g or "", r.rank, r.p, r.n) for r in got.collect())
    expected = []
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:3]
        expected += [(g or "", i + 1, r[1], r[2]) for i, r in enumerate(members)]
    assert got == sorted(expected)


def test_best_per_key_orders_by_struct_with_null_lowest(spark):
    df = spark.createDataFrame(
        [("k", "2024-01-01", None, "o1"), ("k", "2024-01-01", "2024-01-02", "o0"), ("j", None, None, "o9")],
        "key string, a string, b string, v string",
    )
    out = {r.key: r.v for r in best_per_key(df, ["key"], [F.col("a"), F.col("b")], ["v"]).collect()}
    assert out == {"k": "o0", "j": "o9"}


# --------------------------------------------------------------- timestamps


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2024-02-29 23:59:59", dt.datetime(2024, 2, 29, 23, 59, 59)),
        ("2025-02-29 10:00:00", None),  # no such day
        ("2024-13-01 10:00:00", None),
        ("2024-01-01 24:00:00", None),
        ("2024/01/01 10:00:00", None),
        ("2024-01-01", None),
        ("", None),
        (" 2024-01-01 10:00:00", None),
        ("2024-01-01 10:00:00 ", None),
        ("2024-01-01T10:00:00", None),
        ("2024-01-01 10:00:00.5", None),
        ("2024-01-01 10:00:00\n", None),
        ("2024-01-01 10:00:00\r\n", None),
        (None, None),
    ],
)
def test_strict_timestamp(spark, text, expected):
    assert strings(spark, [text]).select(strict_timestamp("v").alias("t")).first().t == expected


def test_durations_are_fractional_and_signed(spark):
    df = spark.createDataFrame([("2024-01-01 00:00:00", "2024-01-02 12:30:00")], "a string, b string")
    a, b = strict_timestamp("a"), strict_timestamp("b")
    r = df.select(hours_between(a, b).alias("h"), days_between(b, a).alias("d")).first()
    assert r.h == pytest.approx(36.5)
    assert r.d == pytest.approx(-1.5208333333)


# ---------------------------------------------------------------- text


def test_visible_text_and_trimming(spark):
    values = ["\r\n\t ", " 　", "  ok  ", "emoji \U0001f600", None, ""]
    rows = strings(spark, values).select(
        "v", has_visible_text("v").alias("vis"), F.char_length(strip_unicode_space("v")).alias("n")
    ).collect()
    got = {r.v: (r.vis, r.n) for r in rows}
    assert got["\r\n\t "] == (False, 0)
    assert got[" 　"] == (False, 0)
    assert got["  ok  "] == (True, 2)
    assert got["emoji \U0001f600"] == (True, 7)
    assert got[None] == (False, None)
    assert got[""] == (False, 0)


def test_zip_prefix_padding(spark):
    out = strings(spark, ["1037", "01037", "123456", "7", None]).select(pad_zip_prefix("v").alias("z"))
    assert [r.z for r in out.collect()] == ["01037", "01037", "123456", "00007", None]


# ------------------------------------------------------------------- JSON

text_or_none = st.one_of(st.none(), st.text(max_size=30))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(*[text_or_none] * 8), min_size=1, max_size=5))
def test_order_json_round_trip(spark, rows):
    df = spark.createDataFrame(rows, ORDERS)
    encoded = df.select(json_object(ORDER_FIELDS).alias("value"), *ORDER_FIELDS)
    for r in encoded.collect():
        decoded = json.loads(r.value)
        assert decoded == {f: r[f] for f in ORDER_FIELDS if r[f] is not None}
        assert list(decoded) == [f for f in ORDER_FIELDS if r[f] is not None]
        assert ", " not in r.value or any(", " in (r[f] or "") for f in ORDER_FIELDS)
    back = encoded.select(json_text_members("value", ORDER_FIELDS).alias("d"), *ORDER_FIELDS)
    for r in back.collect():
        assert tuple(r.d) == tuple(r[f] for f in ORDER_FIELDS)


def test_json_members_read_as_text(spark):
    df = strings(spark, ['{"order_id": 5, "customer_id": {"x": 1}, "order_status": true}'], "value")
    r = df.select(json_text_members("value", ORDER_FIELDS[:3]).alias("d")).first().d
    assert (r.order_id, r.customer_id, r.order_status) == ("5", '{"x":1}', "true")
    df = strings(spark, ['{"order_id": 1.50, "customer_id" :1e2,"order_status":12345678901234567890.12}'], "value")
    r = df.select(json_text_members("value", ORDER_FIELDS[:3]).alias("d")).first().d
    assert tuple(r) == ("1.50", "1e2", "12345678901234567890.12")


# made-up topic records with every kind of bad value
BAD_VALUES = [
    (None, REASON_NO_VALUE),
    ("", REASON_NO_VALUE),
    (" \r\n", REASON_NO_VALUE),
    ("null", REASON_NOT_OBJECT),
    ("[1]", REASON_NOT_OBJECT),
    ("42", REASON_NOT_OBJECT),
    ('{"order_id": "a"', REASON_NOT_OBJECT),
    ('{"order_id": "a"} trailing', REASON_NOT_OBJECT),
    ('{"id": "a"}', REASON_NO_ID),
    ('{"order_id": null}', REASON_NO_ID),
    ('{"order_id": "a", "extra": 1}', None),
    ("{'order_id':'a'}", REASON_NOT_OBJECT),
    ('{"order_id":"a"},0] junk', REASON_NOT_OBJECT),
    ('{"order_id":"a"},0', REASON_NOT_OBJECT),
    ('{"order_id": "a\nb"}', REASON_NOT_OBJECT),
    ('{"order_id": 7}', None),
]


def test_classify_reasons(spark):
    rows = [("order", 0, i, dt.datetime(2024, 1, 1), "k", v) for i, (v, _) in enumerate(BAD_VALUES)]
    out = classify(spark.createDataFrame(rows, TOPIC_RECORD)).orderBy("offset").collect()
    assert [r.reason for r in out] == [reason for _, reason in BAD_VALUES]
    assert out[-1].payload.order_id == "7"


@pytest.mark.parametrize(
    ("value", "expected"),
    [
        ('{"extra":{"order_status":1.50},"order_id":"a","order_status":"1.5"}', ("a", "1.5")),
        ('{"order\\u005fid":1.50}', ("1.50", None)),
        ('{"order_status" : -1.0e5 , "order_id":"say \\"x\\": 7, \\\\"}', ('say "x": 7, \\', "-1.0e5")),
        ('{"order_id":1e999,"order_status":true}', ("1e999", "true")),
        ('{"order_id":"' + "\\n" * 100_000 + '","order_status":2.50}', ("\n" * 100_000, "2.50")),
    ],
)
def test_members_are_read_as_sent(spark, value, expected):
    row = strings(spark, [value]).select(json_text_members("v", ["order_id", "order_status"]).alias("d")).first()
    assert tuple(row.d) == expected


def test_is_json_object(spark):
    out = strings(spark, ["{}", "[]", "null", "{", None]).select(is_json_object("v").alias("o"))
    assert [r.o for r in out.collect()] == [True, False, False, False, False]


# ---------------------------------------------------------------- quality


def test_first_problem_order(spark):
    good = "2024-01-01 10:00:00"
    rows = [
        ("o1", "c", "DELIVERED", good, None, None, None, None),
        ("o2", "c", "lost", "bad", None, None, None, None),
        ("o3", "c", "shipped", "2024-13-01 00:00:00", None, None, None, None),
        ("o4", "c", "shipped", good, "", "bad", None, None),
        ("o5", "c", "shipped", good, good, good, "2024/01/01 00:00:00", None),
        ("o6", "c", None, good, None, None, None, None),
    ]
    out = {r.order_id: r.problem for r in validate_orders_export(spark.createDataFrame(rows, ORDERS)).collect()}
    assert out == {
        "o1": None,
        "o2": "bad_status",
        "o3": "bad_purchase_timestamp",
        "o4": "bad_date:order_approved_at",
        "o5": "bad_date:order_delivered_customer_date",
        "o6": "bad_status",
    }


def test_normalized_city_share_folds_spellings(spark):
    from marketstar.plans.reports import customer_share_by_normalized_city

    rows = [
        ("a", "u1", "01000", "São Paulo", "SP"),
        ("b", "u2", "01000", "sao paulo ", "SP"),
        ("c", "u3", "01000", "SÃO PAULO", "SP"),
        ("d", "u4", "01000", "Maceió", "AL"),
        ("e", "u5", "01000", None, "AL"),
    ]
    out = [tuple(r) for r in customer_share_by_normalized_city(customers(spark, rows)).collect()]
    assert out == [("sao paulo", 3, 60.0), (None, 0, 20.0), ("maceio", 1, 20.0)]


def test_split_orders_writes_clean_and_quarantine_tables(spark, tmp_path):
    from marketstar.plans.quality import split_orders

    rows = [
        ("o1", "c", "delivered", "2024-01-01 10:00:00", None, None, None, None),
        ("o2", "c", "lost", "2024-01-01 10:00:00", None, None, None, None),
    ]
    clean, quarantine = split_orders(spark.createDataFrame(rows, ORDERS), str(tmp_path / "checked"))
    assert [(r.order_id, r.problem) for r in spark.read.parquet(clean).collect()] == [("o1", None)]
    assert [(r.order_id, r.problem) for r in spark.read.parquet(quarantine).collect()] == [("o2", "bad_status")]
    # A rerun without problem rows leaves no stale quarantine behind, whatever the session's overwrite mode.
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    split_orders(spark.createDataFrame(rows[:1], ORDERS), str(tmp_path / "checked"))
    assert [r.order_id for r in spark.read.parquet(str(tmp_path / "checked")).collect()] == ["o1"]


def test_monthly_revenue_has_its_total_without_any_sale(spark):
    from marketstar.plans.analytics import category_monthly_revenue_rollup

    fact = spark.createDataFrame([], "product_id string, product_category_name string, price decimal(12,2), order_purchase_timestamp timestamp")
    names = spark.createDataFrame([], "product_category_name string, product_category_name_english string")
    assert [tuple(r) for r in category_monthly_revenue_rollup(fact, names).collect()] == [("all", None, None, 0, Decimal("0.00"))]

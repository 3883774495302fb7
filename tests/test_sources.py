"""Readers of CSV exports, landing folders and archives, on files made up for the tests."""

from __future__ import annotations

import os
import zipfile

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from marketstar.schemas import ENTITIES, ORDER_FIELDS
from marketstar.sources.exports import read_csv_dataset, read_csv_export, rows_per_entity
from marketstar.sources.archives import read_archive_members
from marketstar.sources.exact_csv import read_csv_exact
from marketstar.sources.landing import select_landing_file
from marketstar.sources.store import append_table, overwrite_table, read_table_at, scan_collection

HEADER = ",".join(ORDER_FIELDS)


def order_line(i: int, status: str = "delivered") -> str:
    return f"o{i},c{i},{status},2025-01-01 10:00:00,,,,2025-01-09 00:00:00"


def write_text(path: str, text: str, encoding: str = "utf-8") -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding=encoding, newline="") as out:
        out.write(text)


def test_csv_export_binds_declared_schema_and_rejects_reordered_header(spark, tmp_path):
    good = f"{tmp_path}/good/market_orders.csv"
    write_text(good, HEADER + "\n" + "\n".join(order_line(i) for i in range(3)) + "\n")
    rows = read_csv_export(spark, good, "market_orders").orderBy("order_id").collect()
    assert [r.order_id for r in rows] == ["o0", "o1", "o2"]
    assert rows[0].order_approved_at is None  # empty field reads as null
    swapped = ",".join([ORDER_FIELDS[1], ORDER_FIELDS[0], *ORDER_FIELDS[2:]])
    bad = f"{tmp_path}/bad/market_orders.csv"
    write_text(bad, swapped + "\n" + order_line(1) + "\n")
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_csv_export(spark, bad, "market_orders").collect()


def test_rows_per_entity_counts_every_record(spark, tmp_path):
    folder = f"{tmp_path}/dataset"
    write_text(f"{folder}/market_orders.csv", HEADER + "\n" + order_line(1) + "\n" + order_line(1) + "\n")
    sellers = ",".join(ENTITIES["market_sellers"].columns)
    write_text(f"{folder}/market_sellers.csv", sellers + '\ns1,01001,"sao paulo, centro",SP\n')
    out = rows_per_entity(read_csv_dataset(spark, folder, ["market_orders", "market_sellers"]))
    assert sorted(tuple(r) for r in out.collect()) == [("market_orders", 2), ("market_sellers", 1)]


def test_landing_file_select_reads_only_the_exact_top_level_name(spark, tmp_path):
    folder = f"{tmp_path}/landing"
    write_text(f"{folder}/market_orders.csv", HEADER + "\n" + order_line(1) + "\n" + order_line(2) + "\n")
    for decoy in ("market_orders.csv.bak", "old_market_orders.csv", "market_orders_2.csv", "sub/market_orders.csv"):
        write_text(f"{folder}/{decoy}", HEADER + "\n" + order_line(9, "decoy") + "\n")
    rows = select_landing_file(spark, folder, "market_orders.csv", "market_orders").collect()
    assert sorted(r.order_id for r in rows) == ["o1", "o2"]
    assert all(r.source_file.endswith("/landing/market_orders.csv") for r in rows)


def test_archive_members_of_every_archive(spark, tmp_path):
    folder = f"{tmp_path}/archives"
    os.makedirs(folder)
    for n, ids in enumerate([[1, 2], [3], []]):
        with zipfile.ZipFile(f"{folder}/bundle-{n}.zip", "w", zipfile.ZIP_DEFLATED) as z:
            body = HEADER + "\r\n" + "".join(order_line(i) + "\r\n" for i in ids)
            z.writestr(f"data/{n}/market_orders.csv", body)
            z.writestr("market_sellers.csv", "seller_id\ns1\n")
            z.writestr("old_market_orders.csv", HEADER + "\n" + order_line(99) + "\n")
    rows = read_archive_members(spark, folder, "market_orders.csv", "market_orders").collect()
    assert sorted(r.order_id for r in rows) == ["o1", "o2", "o3"]
    assert rows[0].order_approved_at is None


def test_members_are_unpacked_from_many_ranges(spark, tmp_path):
    folder = f"{tmp_path}/archives"
    os.makedirs(folder)
    expected = []
    for n, method in enumerate([zipfile.ZIP_DEFLATED, zipfile.ZIP_STORED, zipfile.ZIP_BZIP2]):
        with zipfile.ZipFile(f"{folder}/part {n}.zip", "w", method) as z:
            for k in range(3):
                # Ids made up for the test, with a line break inside quotes.
                ids = [f"{n}{k}{(i * 7919) ** 3:x}" for i in range(3000)]
                z.writestr(f"{k}/market_orders.csv", HEADER + "\r\n" + "".join(f'{i},"c\n1",,,,,,\r\n' for i in ids))
                z.writestr(f"{k}/other.bin", bytes(range(256)) * 50)
                expected += ids
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for key in before:
            spark.conf.set(key, 20_000)
        rows = read_archive_members(spark, folder, "market_orders.csv", "market_orders").collect()
        assert sorted(r.order_id for r in rows) == sorted(expected)
        assert {r.customer_id for r in rows} == {"c\n1"}
        with open(f"{folder}/part 1.zip", "r+b") as archive:
            archive.seek(5000)
            archive.write(b"?")
        with pytest.raises((PySparkException, Py4JJavaError), match="damaged"):
            read_archive_members(spark, folder, "market_orders.csv", "market_orders").collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert read_archive_members(spark, folder, "absent.csv", "market_orders").count() == 0


def test_exact_csv_keeps_line_breaks_spaces_and_emoji(spark, tmp_path):
    # Made-up review text with CR/LF inside quotes, padding, quotes and an emoji.
    columns = ENTITIES["market_reviews"].columns
    message = ' ótimo\r\nproduto "bom" \U0001f600 '
    lines = [
        ",".join(f'"{c}"' for c in columns),
        '"r1","o1","5","","' + message.replace('"', '""') + '","2025-01-01 10:00:00",""',
        '"r2","o2","","t","","2025-01-02 10:00:00","2025-01-03 10:00:00"',
    ]
    write_text(f"{tmp_path}/csv/market_reviews.csv", "﻿" + "\r\n".join(lines))
    rows = read_csv_exact(spark, f"{tmp_path}/csv", "market_reviews").orderBy("review_id").collect()
    assert rows[0].review_comment_message == message
    assert rows[0].review_comment_title is None and rows[0].review_answer_timestamp is None
    assert rows[0].review_score == 5 and rows[1].review_score is None
    assert rows[1].review_answer_timestamp == "2025-01-03 10:00:00"


@pytest.mark.parametrize("range_bytes", [13, 64, 1000, 1 << 20])
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_one_csv_file_is_read_by_many_tasks(spark, tmp_path, range_bytes, line_end):
    # Review texts made up for the test: line breaks, quotes and commas anywhere, one text longer than many ranges.
    columns = ENTITIES["market_reviews"].columns
    parts = ["", "\n", "\r\n", '"', '""', ",", "é\U0001f600", " word ", "\n\n", '"\n"']
    texts = ["".join(parts[(i * k + k) % len(parts)] for k in range(i % 9)) for i in range(120)] + ["line\n" * 300, "x" * 200_000]
    rows = [(f"r{i}", f"o{i}", str(i % 5), None, text or None, "2025-01-01 10:00:00", text or None) for i, text in enumerate(texts)]
    quoted = lambda v: "" if v is None else '"' + v.replace('"', '""') + '"'
    lines = [",".join(map(quoted, row)) for row in [tuple(columns), *rows]]
    write_text(f"{tmp_path}/csv/market_reviews.csv", "\ufeff" + line_end.join(lines))
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        if range_bytes < 1000:  # short ranges only for a short file
            write_text(f"{tmp_path}/csv/market_reviews.csv", line_end.join(lines[:40]) + line_end)
            rows = rows[:39]
        for key in before:
            spark.conf.set(key, range_bytes)
        found = read_csv_exact(spark, f"{tmp_path}/csv", "market_reviews")
        assert sorted(tuple(r) for r in found.collect()) == sorted((*r[:2], int(r[2]), *r[3:]) for r in rows)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_store_overwrite_append_and_merged_scan(spark, tmp_path):
    path = f"{tmp_path}/orders"
    narrow = spark.createDataFrame([("o1", "c1", "created")], "order_id string, customer_id string, order_status string")
    wide = spark.createDataFrame([("o2", "web")], "order_id string, sales_channel string")
    overwrite_table(narrow, path)
    overwrite_table(narrow, path)
    assert read_table_at(spark, path).count() == 1
    append_table(narrow, path)
    append_table(wide, path)
    scanned = scan_collection(spark, path)
    assert set(scanned.columns) == {"order_id", "customer_id", "order_status", "sales_channel"}
    assert scanned.count() == 3


def test_entity_counts_check_every_header(spark, tmp_path):
    folder = f"{tmp_path}/dataset"
    swapped = ",".join([ORDER_FIELDS[1], ORDER_FIELDS[0], *ORDER_FIELDS[2:]])
    write_text(f"{folder}/market_orders.csv", swapped + "\n" + order_line(1) + "\n")
    with pytest.raises((PySparkException, Py4JJavaError)):
        rows_per_entity(read_csv_dataset(spark, folder, ["market_orders"])).collect()

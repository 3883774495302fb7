"""Tables that change in one step, and the order fact that follows changed orders."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from marketstar.plans.refresh import REFRESH_ORDER_FACT_SQL, run_refresh_order_fact
from marketstar.sources.store import overwrite_table, read_table_at
from marketstar.sources import versions
from marketstar.sources.versions import COMMITS, DATA, replace_rows_of_keys


def files_of(spark, path):
    return {r[0] for r in read_table_at(spark, path).select("_metadata.file_path").distinct().collect()}


def test_a_failed_write_leaves_the_table_readable(spark, tmp_path):
    path = str(tmp_path / "table")
    overwrite_table(spark.range(10), path)
    earlier = read_table_at(spark, path)
    broken = spark.range(10).select(F.raise_error(F.lit("made up for the test")).cast("long").alias("id"))
    with pytest.raises(Exception, match="made up"):
        overwrite_table(broken, path)
    assert read_table_at(spark, path).count() == 10
    overwrite_table(read_table_at(spark, path).where("id < 3"), path)  # a table may replace itself
    assert read_table_at(spark, path).count() == 3
    assert earlier.count() == 10  # a reader that started before goes on


def test_only_parts_with_given_keys_are_rewritten(spark, tmp_path):
    path = str(tmp_path / "table")
    rows = spark.range(1000).selectExpr("if(id = 5, null, cast(id % 100 as string)) AS name", "id AS n", "'x' AS table_part_name")
    overwrite_table(rows, path, key="name")
    before = files_of(spark, path)
    keys = spark.createDataFrame([("7",), ("new",)], "name string")
    replace_rows_of_keys(spark.createDataFrame([("7", -1, "y"), ("new", -2, "y")], rows.schema), path, keys)
    after = read_table_at(spark, path)
    assert after.columns == rows.columns and after.count() == 1000 - 10 + 2
    assert [r.n for r in after.where("name = '7'").collect()] == [-1]
    assert after.where("name is null").count() == 1
    assert len(before & files_of(spark, path)) >= len(before) - 2
    commits = os.listdir(f"{path}/{COMMITS}")
    replace_rows_of_keys(after.limit(0), path, keys.limit(0))
    assert os.listdir(f"{path}/{COMMITS}") == commits


def test_empty_tables_keep_their_columns(spark, tmp_path):
    for key in (None, "id"):
        path = f"{tmp_path}/{key}"
        overwrite_table(spark.range(0), path, key=key)
        assert read_table_at(spark, path).columns == ["id"] and read_table_at(spark, path).count() == 0


def test_rows_dealt_by_key_are_written_without_a_shuffle(spark, tmp_path):
    path, rows = f"{tmp_path}/t", spark.range(100).selectExpr("cast(id as string) AS k", "id AS n")
    overwrite_table(rows.limit(0), path, key="k")
    replace_rows_of_keys(rows.repartition(8, "k"), path, rows.select("k"), dealt=True)
    folders = [f for f in (tmp_path / "t" / DATA).rglob("table_part=*") if f.is_dir()]
    assert len(folders) == 8 and all(len(list(f.glob("*.parquet"))) == 1 for f in folders)
    assert {(r.k, r.n) for r in versions.rows_of_keys(spark, path, rows.where("n < 5").select("k")).collect()} == {(str(i), i) for i in range(5)}


def test_parts_of_older_tables_are_still_found(spark, tmp_path):
    path, rows = f"{tmp_path}/t", spark.range(100).selectExpr("cast(id as string) AS k", "id AS n")
    state = {"schema": rows.schema.jsonValue(), "key": "k", "parts": 8}
    versions._commit(spark, path, 1, {**state, "folders": versions._write(rows, path, state)})
    keys = rows.where("n = 7").select("k")
    replace_rows_of_keys(keys.selectExpr("k", "-1L AS n"), path, keys)
    assert {(r.k, r.n) for r in versions.rows_of_keys(spark, path, keys).collect()} == {("7", -1)}
    assert read_table_at(spark, path).count() == 100

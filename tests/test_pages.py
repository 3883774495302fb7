"""Pages of collections stored in key order."""

from __future__ import annotations

import pytest

from marketstar.sources.pages import page_index, read_page, store_in_order


@pytest.mark.parametrize("size", [1, 7, 100, 5000])
def test_pages_partition_the_collection(spark, tmp_path, size):
    # Keys repeat, and one is null.
    rows = spark.range(1000).selectExpr("if(id = 3, null, lpad(cast(id * 7 % 500 as string), 4, '0')) AS k", "id AS n")
    path = str(tmp_path / "rows")
    store_in_order(rows, path, "k", ranges=5)
    keys = sorted((r.k for r in rows.collect()), key=lambda k: k or "")
    pages = {r.page: r for r in page_index(spark, path, "k", size).collect()}
    assert sorted(pages) == list(range(1, -(-1000 // size) + 1))
    seen = []
    for page in sorted({1, 2, len(pages) // 2 + 1, len(pages)} & set(pages)):
        found = read_page(spark, path, page, size).collect()
        seen += [r.n for r in found]
        assert [r.k for r in found] == keys[(page - 1) * size : page * size]
        assert pages[page].n_rows == len(found) and pages[page].last_key == found[-1].k
    assert len(seen) == len(set(seen))


def test_page_rules_and_ranges_read(spark, tmp_path):
    path = str(tmp_path / "rows")
    store_in_order(spark.range(1000), path, "id", ranges=10)
    ids = lambda page, size: [r.id for r in read_page(spark, path, page, size).collect()]
    assert ids(0, 3) == ids(-5, 3) == [0, 1, 2] and ids(400, 3) == [] and ids(1, 0) == list(range(1000))
    with pytest.raises(ValueError):
        read_page(spark, path, 1, -1)
    files = read_page(spark, path, 90, 10).inputFiles()
    assert ids(90, 10) == list(range(890, 900)) and len(files) <= 10
    plan = read_page(spark, path, 90, 10)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "key_range" in plan.split("PartitionFilters: [")[1].split("]")[0]
    store_in_order(spark.range(0), path + "-empty", "id")
    assert read_page(spark, path + "-empty", 1, 10).count() == page_index(spark, path + "-empty", "id", 10).count() == 0

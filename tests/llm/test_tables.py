"""Tables and shuffle files that are no longer needed take no disk."""

from __future__ import annotations

import os

from corpus_pipeline import keep_one_of_each_group
from marketstar.llm.tables import stored, stored_result
from marketstar.session import checkpoint_root


def written(spark):
    return set(os.listdir(checkpoint_root(spark).removeprefix("file:")))


def shuffle_files(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {path for path in disk.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in path}


def test_only_the_result_is_kept(spark):
    stored(spark.range(1), "before")
    before = written(spark)
    result = stored_result("result", lambda n: stored(stored_result("part", stored, spark.range(n), "step"), "copy").selectExpr("2 * id AS twice"), 3)
    assert sorted(row.twice for row in result.collect()) == [0, 2, 4]
    assert [name.rpartition("-")[0] for name in written(spark) - before] == ["result"]
    assert before <= written(spark)


def test_a_written_table_leaves_no_shuffle_files(spark):
    before = shuffle_files(spark)
    groups = stored(spark.range(100).groupBy("id").count(), "groups")
    assert not shuffle_files(spark) - before
    assert groups.where("count = 1").count() == 100


def test_finding_similar_documents_leaves_one_table(spark):
    text = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([(1, text), (2, text + " more"), (3, "another text"), (3, "another text")], "doc_id long, text string")
    before = written(spark)
    assert sorted(row.doc_id for row in keep_one_of_each_group(spark, docs, "").collect()) == [1, 3]
    assert [name.rpartition("-")[0] for name in written(spark) - before] == ["kept-documents"]

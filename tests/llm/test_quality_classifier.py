"""Held-out accuracy of the quality classifier, and its answers to odd rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marketstar.llm.quality_classifier import fit_quality, run_quality_scores


def test_held_out_documents_are_told_apart(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    rows = run_quality_scores(spark, folder).join(labels, "doc_id").where("held_out").collect()
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    ahead = sum((g > b) + 0.5 * (g == b) for g in good for b in bad) / (len(good) * len(bad))
    assert len(bad) > 100 and ahead > 0.99
    assert sum(r.predicted == r.quality for r in rows) > 0.98 * len(rows)
    mean = sum(r.score for r in rows) / len(rows)
    assert mean == pytest.approx(len(good) / len(rows), abs=0.02)


def test_odd_rows_get_a_score(spark):
    # Made-up texts: words in any order are good, one word over and over is not.
    rows = [(i, " ".join(f"w{(i * 7 + j * j) % 50}" for j in range(30)) if i % 2 else f"w{i % 50} " * 30, i) for i in range(200)]
    rows += [(None, "no id", 0), (500, None, 0), (501, "", 0), (502, "x " * 500_000, 0), (502, "x " * 500_000, 0), (503, "y" * 200_000, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score long")
    labels = spark.createDataFrame([(i, i % 2) for i in range(180)] + [(None, 1), (500, None), (501, 0)], "doc_id long, quality int")
    model = fit_quality(docs, labels)
    found = docs.withColumn("p", model.score("text")).orderBy("doc_id").collect()
    assert len(found) == len(rows) and all(0 <= r.p <= 1 for r in found)
    held_out = [r for r in found if r.doc_id is not None and 180 <= r.doc_id < 200]
    assert all((r.p > 0.5) == (r.doc_id % 2 == 1) for r in held_out)
    assert len({r.p for r in found if r.doc_id == 502}) == 1
    again = docs.withColumn("p", fit_quality(docs, labels).score("text")).orderBy("doc_id").collect()
    assert [r.p for r in again] == [r.p for r in found]


def test_without_labels_every_text_is_as_likely_good_as_bad(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert [r.p for r in docs.select(fit_quality(docs, none).score("text").alias("p")).collect()] == [0.5, 0.5]
    assert fit_quality(docs.limit(0), none.limit(0)).network.temperature == 1
    ones = docs.select("doc_id", F.lit(1).alias("quality"))
    assert {r.p for r in docs.select(fit_quality(docs, ones).score("text").alias("p")).collect()} == {0.75}

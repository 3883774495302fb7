"""Rearranged texts against a version over Python strings, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import re

from marketstar.llm.fill_in_middle import fill_in_middle, original_text, run_fill_in_middle

ODD = ["", None, "x", "one two", "Ünïcode ﬁ\U0001f600é, twice\n\n", "has <P> inside", "has <M>", "< S> <", "<", "P>" * 9, "\x00\r\n\t ", "a" * 5000, "word, " * 40000, "é" * 70001]


def expected(doc_id, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digits = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digits[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_rearranged_and_restored(spark):
    rows = [(i if i % 50 else None, ODD[i % len(ODD)], i) for i in range(200)] * 2
    # The extra column carries the name of the result.
    docs = spark.createDataFrame(rows, "doc_id long, text string, filled long")
    made = fill_in_middle(docs).withColumn("back", original_text("filled.text", "filled.form")).collect()
    assert len(made) == len(rows) and {r.filled.form for r in made} == {"plain", "psm", "spm"}
    for row in made:
        assert (row.filled.n, row.filled.form, row.filled.prefix_chars, row.filled.middle_chars, row.filled.text) == expected(row.doc_id, row.text)
        assert row.back == (row.text or "")
    assert fill_in_middle(docs.where("doc_id < 0")).count() == 0


def test_digests_of_a_document_table(spark, odd_dir):
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()}
    rows = run_fill_in_middle(spark, odd_dir).collect()
    assert {r.doc_id for r in rows} == set(texts)
    for row in rows:
        *how, text = expected(row.doc_id, texts[row.doc_id])
        assert list(row) == [row.doc_id, *how, digest(text), digest(texts[row.doc_id] or "")]

"""Corpus operators against brute-force versions, on small rows made up for the tests."""

from __future__ import annotations

import re

import numpy as np
import pytest

from marketstar.llm.components import connected_components
from marketstar.llm.decontamination import contamination
from marketstar.llm.jaccard import similar_documents
from marketstar.llm.mixing import mix_sources, mixed_documents, place_documents
from marketstar.llm.quality import ablation, passes, rule_ledger
from marketstar.llm.url_rules import filter_urls

WORD = re.compile(r"[^\x20\x09-\x0D]+")
BASE = " ".join(f"word{i}" for i in range(120))
TEXTS = [
    (1, BASE), (2, BASE), (3, BASE.replace("word60 ", "Other ")), (4, BASE.upper()), (5, None), (6, ""), (7, " \n\t"), (8, "two words"),
    (9, "Two words"), (10, " ".join(f"x{i}" for i in range(40)) + " " + BASE[400:900]), (11, "é ß ŭ " * 300), (12, "one\none\none\n" * 400),
]


def documents(spark, rows=TEXTS):
    # The extra columns carry names that the operators use themselves.
    return spark.createDataFrame([(i, t, f"s{i % 3}" if i % 4 else None, i) for i, t in rows], "doc_id long, text string, source string, n long")


def test_similar_documents_match_all_pairs(spark):
    def shingles(text):
        words = WORD.findall((text or "").lower())
        return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()

    sets = {i: shingles(t) for i, t in TEXTS}
    part = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                    part[a] = part[b] = min(part[a], part[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(documents(spark), size=3, percent=90).collect()}
    assert found == {i: (len(sets[i]), part[i]) for i in sets}
    assert similar_documents(documents(spark, [])).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(50, 51), (51, 50), (60, 60)], "a long, b long")
    found = {r.id: r.component_id for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(41)}, 50: 50, 51: 50}


def test_contamination_finds_windows_and_short_items(spark):
    items = [(1, BASE[:200]), (2, "TWO, words!"), (3, ""), (4, None), (1, BASE[:200]), (5, "absent phrase")]
    items = spark.createDataFrame(items, "item_id long, text string")
    rows = {r.doc_id: r for r in contamination(documents(spark), items).collect()}
    n_first = len(re.findall(r"\w+", BASE[:200]))
    assert {i for i, r in rows.items() if r.n_hit} == {1, 2, 3, 4, 8, 9}
    assert rows[8]["items"] == ["2"] and rows[8].n_hit == 2 and rows[5].n_words == 0
    assert rows[1]["items"] == ["1"] and n_first - 1 <= rows[1].n_hit <= n_first
    assert contamination(documents(spark, []), items).count() == 0


def test_mix_follows_the_targets(spark):
    rows = [(i, BASE if i % 7 else None) for i in range(1, 400)]
    docs = documents(spark, rows)
    placed = place_documents(docs, "doc_id", "source", "text")
    sources, mix = mix_sources(placed, [3, 1, 2])
    taken = {r.source_no: r.taken for r in mix.groupBy("source_no").agg({"taken": "sum"}).toDF("source_no", "taken").collect()}
    targets = sources.collect()
    assert [s.source for s in sorted(targets, key=lambda s: s.source_no)] == ["s0", "s1", "s2", None]
    assert sum(s.target for s in targets) == pytest.approx(1.5 * sum(s.source_size for s in targets))
    for s in targets:
        assert s.target <= 2 * s.source_size + 1e-6 and taken[s.source_no] == pytest.approx(s.target, rel=0.02)
    assert max(r[1] for r in mix.groupBy("doc_id").sum("taken").collect()) <= 240
    assert sorted(mix.collect()) == sorted(mix_sources(placed, [3, 1, 2])[1].collect())
    mixed = mixed_documents(docs, [3, 1, 2])
    assert mixed.columns == docs.columns
    assert sum(len(WORD.findall(r.text)) for r in mixed.collect()) == sum(taken.values())


def test_quality_rules(spark):
    ledger = rule_ledger(documents(spark).withColumnRenamed("n", "ledger"))
    rows = {r.doc_id: r for r in ledger.withColumn("kept", passes("v2")).collect()}
    assert [i for i, r in rows.items() if r.kept] == [1, 2, 3, 10]
    assert rows[12].ledger.n_dup_lines == 1199 and rows[12].ledger.n_repeat_words == 1200
    assert rows[5].ledger.n_words == 0 and rows[11].ledger.word_chars == 900
    lost = {r.rule: r.only_this for r in ablation(ledger, "v2").collect()}
    assert lost["capitals"] == 1 and lost["few_words"] >= 3


def test_capitals_are_judged_among_the_letters_of_any_script(spark):
    texts = ["Всемирная организация здравоохранения WHO сообщает о новых случаях болезни в этой стране", "منظمة الصحة العالمية WHO تعلن عن حالات جديدة من هذا المرض في البلاد"]
    texts += ["ВСЕ СЛОВА ЭТОГО ТЕКСТА НАПИСАНЫ БОЛЬШИМИ БУКВАМИ А НЕ МАЛЕНЬКИМИ", "𐐀𐐨 ǅ Éé — 世界 12"]
    rows = rule_ledger(spark.createDataFrame(list(enumerate(texts)), "n int, text string")).withColumn("kept", passes("v2")).orderBy("n").collect()
    assert [r.kept for r in rows] == [True, True, False, False]
    for text, row in zip(texts, rows):
        letters = [c for c in text if c.isalpha()]
        assert (row.ledger.n_letters, row.ledger.n_upper) == (len(letters), sum(c.isupper() for c in letters))


def test_text_without_spaces_may_have_long_words(spark):
    # Lines made up for the test, in Chinese and Thai, and one run of Latin letters per line.
    chinese = "\n".join(f"今天天气很好我们一起去公园散步看花然后回家吃饭{c}" for c in "甲乙丙丁戊己庚辛壬癸子丑")
    thai = "\n".join(f"วันนี้อากาศดีเราไปเดินเล่นที่สวนสาธารณะด้วยกัน{c}" for c in "กขคงจฉชซญดตถ")
    latin = "\n".join("abcdefghijklmnopqrstuvwxyz" + c for c in "abcdefghijkl")
    rows = rule_ledger(spark.createDataFrame(list(enumerate([chinese, thai, latin])), "n int, text string")).withColumn("kept", passes("v2"))
    assert [r.kept for r in rows.orderBy("n").collect()] == [True, True, False]


def test_url_rules_prefer_the_longest(spark):
    rules = spark.createDataFrame([("net", "/", "block"), ("a.net", "/en", "allow"), (None, "/", "block")], "host string, path string, verdict string")
    urls = {"http://A.net/english?x": "a.net/en", "http://x.a.net/e": "net/", "http://b.net": None, "http://xnet/": None, "no scheme": None, None: None}
    pages = spark.createDataFrame([(u, "old") for u in urls], "url string, rule string")
    assert {r.url: r.rule for r in filter_urls(pages, rules).collect()} == urls

"""Spelling variants against a comparison of all words, on words made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from marketstar.llm.spelling import spelling_variants, word_counts


def is_near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(counts, ratio=5):
    forms, rows = {}, {}
    for word, n in counts.items():
        near = sorted((-m, other) for other, m in counts.items() if is_near(word, other))
        best = near[0] if near and -near[0][0] >= ratio * n else None
        forms[word] = best and best[1]
        rows[word] = (forms[word], n, len(near), best and -best[0])
    for word in counts:
        root = word
        while forms[root]:
            root = forms[root]
        rows[word] = (*rows[word], root)
    return rows


@pytest.mark.parametrize("cell_words", [40, 5_000])
def test_variants_match_all_pairs(spark, cell_words):
    draw = random.Random(4)
    words = {"".join(draw.choice("abcdeéüÿ") for _ in range(draw.choice([1, 2, 6, 7, 7, 8, 9]))) for _ in range(300)}
    for word in sorted(words)[::2]:
        at = draw.randrange(len(word))
        words |= {word[:at] + draw.choice(["", "z", "é"]) + word[at + 1 :], word[:at] + "x" + word[at:]}
    # Long words, letters in another order, and a chain whose ends lie three letters apart.
    words |= {"listen", "silent", "q" * 3000, "q" * 3001, "q" * 2999 + "r", "chainn", "chain", "chaim", "chaims"}
    words.discard("")
    counts = {w: draw.choice([1, 2, 5, 10, 25, 50, 50, 250]) for w in sorted(words)} | {"chainn": 1, "chain": 5, "chaim": 25, "chaims": 200}
    table = spark.createDataFrame([(w, n, w) for w, n in counts.items()], "word string, n long, form string")
    found = {r.word: (r.form, r.n, r.n_near, r.form_n, r.root) for r in spelling_variants(table, cell_words=cell_words, sample_words=400).collect()}
    assert found == expected(counts)
    assert found["chainn"][-1] == "chaims"


def test_no_words_have_no_variants(spark):
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0


def test_words_of_whole_texts(spark):
    texts = ["Straße STRASSE ÉTÉ été", None, "", "1 2", "aaa-bbb_ccc×ddd", "word " * 300_000 + "last", "Straße STRASSE ÉTÉ été", "x" * 2_000_000]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").encode().lower().decode()))
    assert {r.word: r.n for r in word_counts(docs, least_letters=1, least_count=1).collect()} == counts
    assert {r.word for r in word_counts(docs, least_letters=4, least_count=2).collect()} == {"word", "straße", "strasse"}

"""Spelling variants: which words are probably another, more frequent word with one wrong letter.

Words are dealt to cells by a k-d tree over their letter counts, one tree per length. Each
cell gets its own words and those that one changed letter could bring into it, builds a
finer tree, and checks the order of the letters of what it finds there.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstar.llm.letter_trees import Node, build_tree, letter_counts, letters, near_words, number_leaves, visit
from marketstar.llm.tables import stored
from marketstar.session import ship_python_code

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
NO_LETTER = re.compile("[^A-Za-zÀ-ÿ]")
PIECE_CHARS, COUNTED_WORDS = 1 << 20, 1 << 20
LEAF_WORDS = 32


def _count(least_letters: int):
    def count(batches):
        found: Counter[str] = Counter()

        def rows():
            words = [w for w in found if len(w) >= least_letters]
            return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array([found[w] for w in words], pa.int64())], names=["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                text = (text.as_py() or "").encode().lower().decode()
                at = 0
                while at < len(text):
                    gap = NO_LETTER.search(text, at + PIECE_CHARS)
                    end = gap.end() if gap else len(text)
                    found.update(LETTERS.findall(text, at, end))
                    at = end
                    if len(found) > COUNTED_WORDS:
                        yield rows()
                        found.clear()
        yield rows()

    return count


def word_counts(docs: DataFrame, text: str = "text", least_letters: int = 6, least_count: int = 5) -> DataFrame:
    """``word`` and how often it occurs, ``n``, for words of so many letters and occurrences.

    Words are runs of the letters A-Z and À-ÿ, A-Z lower-cased; × and ÷ count as letters.
    Whole texts are read, however long; null and empty ones have no words, and repeated rows
    count each.
    """
    ship_python_code()
    counts = docs.select(text).mapInArrow(_count(least_letters), "word string, n bigint")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _cells(trees: dict[int, Node]):
    """Deal each word to its own cell, and to all others that one changed or added letter could bring it into."""

    def deal(batches):
        for batch in batches:
            words = batch.column(0).to_pylist()
            sizes = np.array([len(w) for w in words], np.int64)
            found = []
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                counts = letter_counts(letters([words[i] for i in rows]))
                own = np.zeros(len(rows), np.int64)
                for cell, inside in visit(trees[size], counts, 0, 0):
                    own[inside] = cell
                found.append((rows, np.full(len(rows), size), own, np.zeros(len(rows), bool)))
                for length in {size, size + 1} & trees.keys():
                    for cell, near in visit(trees[length], counts, 1, int(length == size)):
                        if length == size:
                            near = near[own[near] != cell]
                        found.append((rows[near], np.full(len(near), length), np.full(len(near), cell), np.ones(len(near), bool)))
            rows, length, cell, asked = (np.concatenate(c) for c in zip(*found)) if found else [np.zeros(0, np.int64)] * 3 + [np.zeros(0, bool)]
            columns = [pa.array(length, pa.int32()), pa.array(cell, pa.int32()), pa.array(asked), *(c.take(pa.array(rows)) for c in batch.columns)]
            yield pa.RecordBatch.from_arrays(columns, names=["length", "cell", "asked", "word", "n"])

    return deal


class _Cell:
    """The words of one cell, in code-point order, and the search among them."""

    def __init__(self):
        self.words, self.n, self.tree = [], [], None

    def build(self):
        self.codes, self.n = letters(self.words), np.concatenate(self.n)
        self.points = letter_counts(self.codes)
        self.tree = build_tree(self.points, LEAF_WORDS)
        yield from self.ask(self.words, self.n)

    def ask(self, words: list[str], n: np.ndarray):
        sizes = np.array([len(w) for w in words])
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            asked, found = near_words(self.tree, self.points, self.codes, letters([words[i] for i in rows]))
            asked = rows[asked]
            yield _best(words, asked, self.words, self.n, found)
            if size < self.codes.shape[1]:
                yield _best(self.words, found, words, n, asked)


def _best(words: list[str], a: np.ndarray, others: list[str], n: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    """Per word of the pairs (a, b): how many others are near, and the most frequent of them, the first of equal ones."""
    order = np.lexsort((b, -n[b], a))
    a, b = a[order], b[order]
    first = np.flatnonzero(np.diff(a, prepend=-1))
    columns = [
        pa.array([words[i] for i in a[first]], pa.string()),
        pa.array(np.diff(first, append=len(a))),
        pa.array(-n[b[first]], pa.int64()),
        pa.array([others[i] for i in b[first]], pa.string()),
    ]
    return pa.RecordBatch.from_arrays(columns, names=["word", "n_near", "rarity", "form"])


def _search(batches):
    now, cell = None, _Cell()
    for batch in batches:
        keys = np.stack([batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(3)], axis=1)
        begins = [*np.flatnonzero(np.diff(keys, axis=0, prepend=keys[:1] - 1).any(axis=1)), len(keys)] if len(keys) else [0]
        for begin, end in zip(begins, begins[1:]):
            part = batch.slice(begin, end - begin)
            words, n = part.column(3).to_pylist(), part.column(4).to_numpy()
            *here, asked = keys[begin].tolist()
            if here != now:
                if cell.words and cell.tree is None:
                    yield from cell.build()
                now, cell = here, _Cell()
            if not asked:
                cell.words += words
                cell.n.append(n)
            elif cell.words:
                if cell.tree is None:
                    yield from cell.build()
                yield from cell.ask(words, n)
    if cell.words and cell.tree is None:
        yield from cell.build()


def spelling_variants(words: DataFrame, ratio: int = 5, cell_words: int = 5_000, sample_words: int = 100_000) -> DataFrame:
    """For each ``word`` with its count ``n``: ``n_near``, ``form``, ``form_n`` and ``root``.

    Two words are near if one letter is replaced, added or left out. The ``form`` of a word is
    its near word of largest ``n`` (``form_n``), the first in code-point order of equal ones, where
    that is at least ``ratio`` times the word's own; the ``root`` follows forms to the last one,
    and is the word itself where there is none. Without rows there are none. Words must not
    repeat or be null; other columns are left out.

    A sample of about ``sample_words`` words decides only where the cells of about ``cell_words`` words
    are cut; all words are searched.
    """
    ship_python_code()
    words = stored(words.select("word", "n"), "words")
    sizes = dict(words.groupBy(F.length("word")).count().collect())
    one_in = -(-sum(sizes.values()) // sample_words)
    sample = [r.word for r in words.select("word").where(F.pmod(F.xxhash64("word"), F.lit(max(one_in, 1))) == 0).collect()]
    trees, cells = {}, 0
    for size in sizes:
        some = [w for w in sample if len(w) == size]
        trees[size], leaves = number_leaves(build_tree(letter_counts(letters(some)), max(1, cell_words // one_in)) if some else 0)
        cells += leaves

    dealt = words.mapInArrow(_cells(trees), "length int, cell int, asked boolean, word string, n bigint")
    dealt = dealt.repartition(max(cells, 1), "length", "cell").sortWithinPartitions("length", "cell", "asked", "word")
    near = dealt.mapInArrow(_search, "word string, n_near bigint, rarity bigint, form string")
    near = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("rarity", "form")).alias("best"))
    is_form = -F.col("best.rarity") >= ratio * F.col("n")
    found = words.join(near, "word", "left").select(
        "word",
        F.when(is_form, F.col("best.form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, -F.col("best.rarity")).alias("form_n"),
    )
    found = stored(found, "forms")

    # Each form is ``ratio`` times as frequent, so the largest count bounds the length of a chain;
    # every round doubles the part of it that is behind.
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    longest = math.log(max(found.agg(F.max("n")).first()[0] or 1, 2), max(ratio, 1.1))
    for _ in range(math.ceil(math.log2(longest + 1))):
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))

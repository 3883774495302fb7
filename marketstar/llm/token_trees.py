"""Token counts that follow edits without encoding a document again.

A text is cut into leaves of a few hundred characters, always where a word ends and white
space follows, since no token spans such a place. Two sum trees per document hold the
characters and tokens of the leaves. An edit finds its leaves through the character sums,
encodes only those, and corrects the sums above them.
"""

from __future__ import annotations

import os
import re
import string
from collections.abc import Iterable, Iterator
from itertools import compress

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from marketstar.llm.token_files import added_tokens
from marketstar.session import ship_python_code

TREE_TYPE = "struct<chars: array<int>, tokens: array<int>>"
EDIT_TYPE = "array<struct<at: int, remove: int, insert: string>>"
SAFE_CUT = re.compile(r"\S(?=[ \n])")
SAFE_SPLIT = re.compile(r"(?<=\S)(?=[ \n])")
# Most tokenizers also begin a new token where marks follow letters.
MARKS = ".,!?*$%&#|"
PART_SPLIT = re.compile(r"(?<=\S)(?=[ \n])|(?<=[^\W\d_])(?=[.,!?*$%&#|])")
# Stands for the count of a word that cannot be counted alone; no text has as many tokens.
SPANS = -(1 << 40)


def cut_leaves(text: str, size: int) -> list[str]:
    leaves, at = [], 0
    while at < len(text):
        cut = SAFE_CUT.search(text, min(at + size, len(text)))
        end = cut.end() if cut else len(text)
        leaves.append(text[at:end])
        at = end
    return leaves


def sum_tree(leaves: list[int]) -> list[int]:
    """Heap of sums: entry 1 is the total, entries 2i and 2i + 1 are the parts of entry i."""
    width = 1 << max(len(leaves) - 1, 0).bit_length()
    tree = [0] * width + leaves + [0] * (width - len(leaves))
    for i in range(width - 1, 0, -1):
        tree[i] = tree[2 * i] + tree[2 * i + 1]
    return tree


def set_leaf(tree: list[int], leaf: int, value: int) -> None:
    i = leaf + len(tree) // 2
    change = value - tree[i]
    while i:
        tree[i] += change
        i //= 2


def find_leaf(tree: list[int], at: int) -> tuple[int, int]:
    """The leaf that holds position ``at`` (the last one with characters for the end), and where it begins."""
    i, begin = 1, 0
    at = min(at, tree[1] - 1)
    while i < len(tree) // 2:
        i *= 2
        if at >= begin + tree[i]:
            begin += tree[i]
            i += 1
    return i - len(tree) // 2, begin


class Counter:
    """Counts tokens of pieces of text, encoding each distinct word with its white space once."""

    def __init__(self, tokenizer_json: str, most_known: int = 1_000_000):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        self.added, self.split_added = added_tokens(tokenizer_json)
        pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str
        separates = all(len(pieces("a" + mark)) == 2 for mark in MARKS)
        self.split = (PART_SPLIT if separates else SAFE_SPLIT).split
        # How the model spells the space before a word, if a space and plain letters reach it as one piece.
        letters = string.ascii_letters
        spaced = [p for p, _ in pieces(" " + letters)]
        as_one = separates and len(spaced) == 1 and spaced[0].endswith(letters) and not self.tokenizer.normalizer
        in_words = any(all(c.isalpha() or c in MARKS for c in added) for added in self.added)
        self.space = spaced[0].removesuffix(letters) if as_one and not in_words else None
        self.known: dict[str, int] = {}
        self.after_space: dict[str, int] = {}
        self.most_known = most_known

    def encode(self, texts: Iterable[str]) -> Iterator[tuple[str, int]]:
        texts = list(texts)
        return zip(texts, (len(e.ids) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)))

    def count_pieces(self, texts: list[str]) -> list[int]:
        """Tokens of each text, cut at every place that no token spans."""
        pieces = [[p for part in self.split_added(t) for p in ([part] if part in self.added else self.split(part))] for t in texts]
        self.known.update(self.encode({p for row in pieces for p in row if p not in self.known}))
        return [sum(map(self.known.__getitem__, row)) for row in pieces]

    def learn(self, words: set[str]) -> None:
        """Count words that follow a space, together with that space."""
        known = self.after_space
        if self.space is not None:
            # Letters with marks after them are counted as two parts.
            parts = [(w, letters) for w in words if (letters := w.rstrip(MARKS)).isalpha()]
            new = {letters for _, letters in parts if letters not in known}
            known.update((w, len(self.model.tokenize(self.space + w))) for w in new if w.isascii())
            known.update((w[1:], n) for w, n in self.encode(" " + w for w in new if not w.isascii()))
            marked = [(w, letters, w[len(letters) :]) for w, letters in parts if w != letters]
            self.known.update(self.encode({marks for *_, marks in marked if marks not in self.known}))
            known.update((w, known[letters] + self.known[marks]) for w, letters, marks in marked)
        rest = [w for w in words if w not in known]
        known.update(zip(rest, self.count_pieces([" " + w for w in rest])))
        # A token may span a space that follows other white space, so such texts are not cut there.
        known.update((w, SPANS) for w in rest if not w or w[-1].isspace())

    def count(self, texts: list[str]) -> list[int]:
        if len(self.known) + len(self.after_space) > self.most_known:
            self.known.clear()
            self.after_space.clear()
        rows = [t.split(" ") for t in texts]
        heads = [row.pop(0) for row in rows]
        self.learn({w for row in rows for w in row if w not in self.after_space})
        counts = [sum(map(self.after_space.__getitem__, row)) for row in rows]
        # Most texts begin with a space and have nothing before it.
        begun = [i for i, head in enumerate(heads) if head]
        for i, n in zip(begun, self.count_pieces([heads[i] for i in begun])):
            counts[i] += SPANS if heads[i][-1].isspace() else n
        whole = [i for i, n in enumerate(counts) if n < 0]
        for i, n in zip(whole, self.count_pieces([texts[i] for i in whole])):
            counts[i] = n
        return counts


def edit_text(text: str, chars: list[int], tokens: list[int], at: int, remove: int, insert: str, counter: Counter, size: int) -> tuple[str, int]:
    """Apply one edit to a text and its two trees; returns the new text and how many characters were encoded.

    What is encoded is cut into leaves of about ``size`` characters again, so that later edits there stay small.
    """
    at = min(max(at, 0), len(text))
    end = min(at + max(remove, 0), len(text))
    first, begin = find_leaf(chars, at) if text else (0, 0)
    last, last_begin = find_leaf(chars, max(end - 1, at)) if text else (0, 0)
    stop = last_begin + chars[last + len(chars) // 2]
    new = text[:at] + insert + text[end:]
    shift = len(new) - len(text)
    safe = lambda i: i <= 0 or i >= len(new) or bool(SAFE_CUT.match(new, i - 1))
    # Where an edit has joined two leaves, both are encoded together.
    while not safe(begin):
        first, begin = find_leaf(chars, begin - 1)
    while not safe(stop + shift):
        last, last_begin = find_leaf(chars, stop)
        stop = last_begin + chars[last + len(chars) // 2]
    region = new[begin : stop + shift]
    parts = cut_leaves(region, size)
    used = [n > 0 for n in chars[len(chars) // 2 :]]
    for tree, values in ((chars, [len(p) for p in parts]), (tokens, counter.count(parts))):
        if len(values) <= last - first + 1:
            for i in range(first, last + 1):
                set_leaf(tree, i, values[i - first] if i - first < len(values) else 0)
        else:
            leaves = tree[len(tree) // 2 :]
            before, after = (list(compress(leaves[s], used[s])) for s in (slice(first), slice(last + 1, None)))
            tree[:] = sum_tree(before + values + after)
    return new, len(region)


def token_trees(text: Column | str, tokenizer_json: str, leaf_chars: int = 256) -> Column:
    """Struct of the two sum trees of a text; its token count is ``tokens[1]``. A null text counts as empty."""
    ship_python_code()

    def build(batches):
        counter = Counter(tokenizer_json)
        for texts in batches:
            rows = []
            for i in range(0, len(texts), 64):
                leaves = [cut_leaves(t or "", leaf_chars) for t in texts[i : i + 64].to_pylist()]
                counts = iter(counter.count([leaf for row in leaves for leaf in row]))
                rows += [{"chars": sum_tree([len(x) for x in row]), "tokens": sum_tree([next(counts) for _ in row])} for row in leaves]
            yield pa.array(rows, pa.struct([("chars", pa.list_(pa.int32())), ("tokens", pa.list_(pa.int32()))]))

    return F.arrow_udf(build, TREE_TYPE, F.ArrowUDFType.SCALAR_ITER).asNondeterministic()(text)


def apply_edits(text: Column | str, trees: Column | str, edits: Column | str, tokenizer_json: str, leaf_chars: int = 256) -> Column:
    """Apply a document's edits in order: struct of the new ``text`` and ``trees``, and ``encoded`` characters.

    An edit removes ``remove`` characters at ``at`` and inserts ``insert`` there. Positions refer
    to the text as the edits before left it and are moved into it where they lie outside; a
    null position or length counts as 0, a null insertion as empty, null edits as none.
    """
    ship_python_code()

    def change(batches):
        counter = Counter(tokenizer_json)
        for texts, states, changes in batches:
            rows = []
            for new, state, todo in zip(texts, states, changes):
                new, chars, tokens, encoded = new.as_py() or "", state["chars"].as_py(), state["tokens"].as_py(), 0
                for e in todo.as_py() or []:
                    new, n = edit_text(new, chars, tokens, e["at"] or 0, e["remove"] or 0, e["insert"] or "", counter, leaf_chars)
                    encoded += n
                rows.append({"text": new, "trees": {"chars": chars, "tokens": tokens}, "encoded": encoded})
            trees_type = pa.struct([("chars", pa.list_(pa.int32())), ("tokens", pa.list_(pa.int32()))])
            yield pa.array(rows, pa.struct([("text", pa.string()), ("trees", trees_type), ("encoded", pa.int64())]))

    kind = f"struct<text: string, trees: {TREE_TYPE}, encoded: bigint>"
    return F.arrow_udf(change, kind, F.ArrowUDFType.SCALAR_ITER).asNondeterministic()(text, trees, edits)

"""K-d trees over letter counts, searched for words that differ by one letter.

Words of one length are points whose coordinates count their letters. Replacing a letter
moves a word by one in two coordinates, and adding one moves it by one in one coordinate, so
a search visits only the boxes that a word reaches by such a step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

COUNTS = 32  # a to z, and six coordinates that all other letters share
COORDINATE = np.array([26 + code % 6 if not 97 <= code < 123 else code - 97 for code in range(1 << 16)], np.int64)
PAIRS_AT_ONCE = 1 << 22

# An inner node is (coordinate, greatest count on the low side, low side, high side), a leaf anything else.
Node = tuple | int | np.ndarray


def letters(words: list[str]) -> np.ndarray:
    """Code points of words of one length, one row per word."""
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    return codes.reshape(len(words), -1)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    n, length = codes.shape
    row = np.repeat(np.arange(n) * COUNTS, length)
    return np.bincount(row + COORDINATE[codes.ravel() & 0xFFFF], minlength=n * COUNTS).reshape(n, COUNTS)


def build_tree(counts: np.ndarray, most: int, rows: np.ndarray | None = None) -> Node:
    """Halve the points along their widest coordinate until ``most`` or equal ones are left; leaves are row numbers."""
    rows = np.arange(len(counts)) if rows is None else rows
    if len(rows) <= most:
        return rows
    points = counts[rows]
    for coordinate in np.argsort(-points.var(axis=0), kind="stable"):
        column = points[:, coordinate]
        if column.min() == column.max():
            return rows
        cut = min(int(np.median(column)), int(column.max()) - 1)
        low = column <= cut
        if low.any():
            return int(coordinate), cut, build_tree(counts, most, rows[low]), build_tree(counts, most, rows[~low])
    return rows


def number_leaves(node: Node, first: int = 0) -> tuple[Node, int]:
    """The same tree with its leaves numbered from ``first``, and the next number."""
    if not isinstance(node, tuple):
        return first, first + 1
    low, first = number_leaves(node[2], first)
    high, first = number_leaves(node[3], first)
    return (*node[:2], low, high), first


def visit(node: Node, counts: np.ndarray, most_added: int, most_removed: int) -> Iterator[tuple[int | np.ndarray, np.ndarray]]:
    """Each leaf, with the rows of ``counts`` that reach its box by adding and removing so many letters."""
    bounds = np.array([[0] * COUNTS, [np.iinfo(np.int64).max] * COUNTS])

    def walk(node, rows, added, removed):
        if len(rows) == 0:
            return
        if not isinstance(node, tuple):
            yield node, rows
            return
        coordinate, cut, *sides = node
        count, (least, greatest) = counts[rows, coordinate], bounds[:, coordinate].copy()
        for side, low, high in zip(sides, (least, cut + 1), (cut, greatest)):
            # Only this coordinate's part of the distance to the box has changed.
            more = added + np.maximum(low - count, 0) - np.maximum(least - count, 0)
            less = removed + np.maximum(count - high, 0) - np.maximum(count - greatest, 0)
            near = (more <= most_added) & (less <= most_removed)
            bounds[:, coordinate] = low, high
            yield from walk(side, rows[near], more[near], less[near])
        bounds[:, coordinate] = least, greatest

    yield from walk(node, np.arange(len(counts)), np.zeros(len(counts), np.int64), np.zeros(len(counts), np.int64))


def one_letter_apart(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether each row of ``short`` becomes that of ``long`` by replacing one letter or, if it is shorter, by adding one."""
    length = short.shape[1]
    if long.shape[1] == length:
        return (short != long).sum(axis=1) == 1
    ahead = np.logical_and.accumulate(short == long[:, :length], axis=1).sum(axis=1)
    behind = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return ahead + behind >= length


def near_words(tree: Node, points: np.ndarray, codes: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (row of ``asked``, row of ``codes``) of words one letter apart.

    ``tree`` holds the counts ``points`` of the words ``codes``; the words asked for have the same
    length or one letter less.
    """
    same_length = codes.shape[1] == asked.shape[1]
    counts = letter_counts(asked)
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for leaf, rows in visit(tree, counts, 1, int(same_length)):
        step = max(1, PAIRS_AT_ONCE // (len(leaf) * COUNTS))
        for i in range(0, len(rows), step):
            part = rows[i : i + step]
            distance = np.abs(counts[part][:, None, :] - points[leaf][None, :, :]).sum(axis=2)
            a, b = np.nonzero(distance <= 1 + same_length)
            at_once = max(1, PAIRS_AT_ONCE // codes.shape[1])
            for j in range(0, len(a), at_once):
                x, y = part[a[j : j + at_once]], leaf[b[j : j + at_once]]
                is_near = one_letter_apart(asked[x], codes[y])
                found.append((x[is_near], y[is_near]))
    return tuple(np.concatenate(side) for side in zip(*found))

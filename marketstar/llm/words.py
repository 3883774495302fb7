"""Hashes of all words of whole text columns, computed with numpy over the raw UTF-8 bytes.

Words are runs of bytes outside a set of one-byte separators, so they can be found and
hashed without building a Python string per word. Equal words have equal 64-bit hashes
everywhere, which makes them join keys.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# White space that separates words: space and the control characters tab to carriage return.
SPACE_BYTES = bytes([0x20, *range(0x09, 0x0E)])
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

BASE = 0x9E3779B97F4A7C15
PRIME, POINT = (1 << 31) - 1, 1_190_494_759
STEP = 1 << 16


@dataclass
class WordRun:
    """The words of some consecutive rows; row i holds words ``rows[i]`` to ``rows[i + 1]``."""

    first_row: int
    rows: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    bounds: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    x = values ^ (values >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@cache
def _powers(point: int, modulus: int) -> np.ndarray:
    """The first ``STEP`` powers of ``point``."""
    found = [1]
    while len(found) < STEP:
        found.append(found[-1] * point % modulus)
    return np.array(found, np.uint64)


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Hash of the bytes from each of ``starts`` to its end, each byte standing for ``value[byte]``.

    A word is a polynomial over its bytes, taken modulo a prime and modulo 2^64; the prime
    parts words that are built to agree in the latter. Some 64 KB are summed up at a time,
    so only the words themselves need memory that grows with the data.
    """
    hashes = np.zeros(len(starts), np.uint64)
    up, down = _powers(BASE, 1 << 64), _powers(pow(BASE, -1, 1 << 64), 1 << 64)
    prime_up, prime_down = _powers(POINT, PRIME), _powers(pow(POINT, -1, PRIME), PRIME)
    i = 0
    while i < len(starts):
        begin = starts[i]
        j = int(np.searchsorted(ends, begin + STEP, "right"))
        if j == i:
            text = value[data[begin : ends[i]]].astype(np.uint8).tobytes()
            hashes[i] = int.from_bytes(blake2b(text, digest_size=8).digest(), "little")
            i += 1
            continue
        part = value[data[begin : ends[j - 1]]]
        first, last = starts[i:j] - begin, ends[i:j] - begin
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * up[: len(part)], out=sums[1:])
        found = (sums[last] - sums[first]) * down[first]
        np.cumsum(part * prime_up[: len(part)], out=sums[1:])
        rest = (sums[last] - sums[first]) % np.uint64(PRIME) * prime_down[first] % np.uint64(PRIME)
        hashes[i:j] = mix(found + rest * np.uint64(0xD6E8FEB86659FD93))
        i = j
    return hashes


def word_runs(texts: pa.Array, lower: bool, run_bytes: int = 1 << 19, kinds: np.ndarray | None = None) -> Iterator[WordRun]:
    """Hash every word of every row, some rows at a time so that memory stays bounded.

    A null text has no words. A run covers whole rows of together about ``run_bytes``
    bytes; a longer text is a run of its own. ``kinds`` gives each byte a kind: words are
    then runs of one kind, and kind 0 separates them.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    if kinds is None:
        kinds = np.ones(256, np.uint8)
        kinds[list(SPACE_BYTES)] = 0
    value = np.arange(1, 257, dtype=np.uint64)
    if lower:
        value[65:91] = value[97:123]
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + run_bytes, "right")) - 1)
        last = min(last, len(texts))
        data = raw[offsets[first] : offsets[last]]
        bounds = offsets[first : last + 1] - offsets[first]
        kind = kinds[data]
        # A word also ends where its row ends, though the next row may go on with a word.
        is_cut = np.ones(len(data) + 1, bool)
        np.not_equal(kind[1:], kind[:-1], out=is_cut[1:-1])
        is_cut[bounds] = True
        cuts = np.flatnonzero(is_cut)
        is_word = kind[cuts[:-1]] > 0
        starts, ends = cuts[:-1][is_word], cuts[1:][is_word]
        yield WordRun(first, np.searchsorted(starts, bounds), hash_words(data, starts, ends, value), starts, ends, data, bounds)
        first = last


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words; fewer words are one run as a whole."""
    n = min(size, len(words))
    if n == 0:
        return words
    total = np.full(len(words) - n + 1, n, np.uint64)
    for i in range(n):
        total = total * np.uint64(BASE) + words[i : len(words) - n + 1 + i]
    return mix(total)

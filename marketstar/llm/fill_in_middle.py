"""Fill-in-the-middle training texts: the middle of a document is moved behind its end.

A text is cut into units (runs of letters, and every other character by itself), and two
random places among them part it into a prefix, a middle and a suffix. The pieces are
written behind marks, suffix first or prefix first, so that a model learns to fill a gap
from both sides. A few texts stay as they are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstar.llm.tables import read_documents
from marketstar.session import ship_python_code

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKS = "<[PSM]>"
# One unit in UTF-8: a run of letters, another ASCII character, or a longer sequence of bytes.
UNIT = rb"([A-Za-z]+|[\x00-\x40\x5B-\x60\x7B-\x7F]|[\xC0-\xFF][\x80-\xBF]*)"
CUT = b"\xff"  # never part of UTF-8
BATCH_BYTES = 1 << 21
FIELDS = {"n": pa.int64(), "prefix_chars": pa.int64(), "middle_chars": pa.int64(), "text": pa.large_string()}


def _rearranged(texts: pa.Array, draws: tuple[np.ndarray, np.ndarray], forms: pa.Array) -> pa.StructArray:
    """Cut each text into units, sort them into three lists by their ordinal, and join the lists anew."""
    marked = pc.replace_substring_regex(texts.cast(pa.large_binary()), UNIT, rb"\1" + CUT)
    units = pc.split_pattern(marked, CUT)
    # A mark follows the last unit too, so each list ends with an empty string.
    n = pc.list_value_length(units).to_numpy().astype(np.int64) - 1
    flat, row = pc.list_flatten(units), pc.list_parent_indices(units).to_numpy()
    begin = np.concatenate([[0], np.cumsum(n + 1)[:-1]])
    ordinal = np.arange(len(flat)) - begin[row]
    places = [(d % (n + 1).astype(np.uint64)).astype(np.int64) for d in draws]
    ends = [np.minimum(*places), np.maximum(*places), n]
    pieces, start = [], np.zeros(len(n), np.int64)
    for end in ends:
        kept = flat.filter(pa.array((ordinal >= start[row]) & (ordinal < end[row])))
        offsets = np.concatenate([[0], np.cumsum(end - start)])
        lists = pa.LargeListArray.from_arrays(pa.array(offsets), kept)
        pieces.append(pc.binary_join(lists, pa.scalar(b"", kept.type)).cast(pa.large_string()))
        start = end
    prefix, middle, suffix = pieces
    join = lambda *parts: pc.binary_join_element_wise(*[pa.scalar(p, pa.large_string()) if isinstance(p, str) else p for p in (*parts, "")])
    is_plain, is_spm = pc.equal(forms, "plain"), pc.equal(forms, "spm")
    moved = pc.if_else(is_spm, join(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle), join(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle))
    length = lambda piece: pc.if_else(is_plain, None, pc.utf8_length(piece).cast(pa.int64()))
    return pa.StructArray.from_arrays([pa.array(n), length(prefix), length(middle), pc.if_else(is_plain, texts, moved)], names=list(FIELDS))


def _rearrange(texts: pa.Array, first: pa.Array, second: pa.Array, forms: pa.Array) -> pa.Array:
    texts = texts.cast(pa.large_string())
    draws = [d.to_numpy(zero_copy_only=False).astype(np.uint64) for d in (first, second)]
    ends, parts, at = np.cumsum(pc.binary_length(texts).to_numpy()), [], 0
    while at < len(texts):
        # Some texts at a time, so that the lists of units stay small.
        stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + BATCH_BYTES, "right")))
        parts.append(_rearranged(texts[at:stop], tuple(d[at:stop] for d in draws), forms[at:stop]))
        at = stop
    return pa.concat_arrays(parts) if parts else pa.array([], pa.struct(FIELDS))


def fill_in_middle(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", seed: int = 1, percent: int = 90, suffix_first: int = 20, name: str = "filled"
) -> DataFrame:
    """Add a struct column ``name`` with each whole text rearranged, and how.

    Its fields: ``n`` units; ``form`` (``psm``: prefix, suffix, middle; ``spm``: suffix first; ``plain``:
    unchanged); the ``prefix_chars`` and ``middle_chars`` (null if plain); and the new ``text``.
    ``percent`` of the texts are rearranged, ``suffix_first`` percent of those in form ``spm``. The draws
    follow from ``seed`` and the id alone, so reruns agree and rows that repeat an id are cut by the
    same draws; a null id counts as an empty one. Null texts count as empty; empty texts and texts that
    hold a mark stay plain. All other columns pass through, and one called ``name`` is replaced.
    """
    ship_python_code()
    digits = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    draw = lambda i: F.conv(F.substring(digits, 8 * i + 1, 8), 16, 10).cast("long")
    whole = F.coalesce(F.col(text), F.lit(""))
    is_plain = (whole == "") | (draw(2) % 100 >= percent)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        is_plain |= F.contains(whole, F.lit(mark))
    form = F.when(is_plain, "plain").when(draw(3) % 100 < suffix_first, "spm").otherwise("psm")
    kind = "struct<n: bigint, prefix_chars: bigint, middle_chars: bigint, text: string>"
    made = F.arrow_udf(_rearrange, kind).asNondeterministic()(whole, draw(0), draw(1), form)
    return docs.withColumn(name, made).withColumn(name, F.col(name).withField("form", form))


def original_text(text: Column | str, form: Column | str) -> Column:
    """The text that ``fill_in_middle`` rearranged into ``text``."""
    text, form = (F.col(c) if isinstance(c, str) else c for c in (text, form))
    part = F.split(text, MARKS, -1)
    return F.when(form == "psm", F.concat(part[1], part[3], part[2])).when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(text)


def run_fill_in_middle(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How every document is rearranged, with digests of the new text and of the text rebuilt from it."""
    made = fill_in_middle(read_documents(spark, sf_dir, "doc_id", "text"))
    return made.select(
        "doc_id",
        "filled.n",
        "filled.form",
        "filled.prefix_chars",
        "filled.middle_chars",
        F.sha2("filled.text", 256).alias("output_sha256"),
        F.sha2(original_text("filled.text", "filled.form"), 256).alias("restored_sha256"),
    )

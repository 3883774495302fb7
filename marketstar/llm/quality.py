"""Quality rules of documents: every rule is evaluated once and kept as a bit.

The ledger holds a document's measurements and one integer whose bit r is set when rule
r fails. A policy is a set of rules under a version name; applying one, comparing two or
finding out what a single rule costs are then bit operations on the ledger, and no text
is read again.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstar.llm.tables import read_documents
from marketstar.llm.words import shingles, word_runs
from marketstar.session import ship_python_code

MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_upper", "n_letters", "n_unspaced"]
SYMBOLS = b"#*$%&|<>"

# Rule name -> SQL condition over the measurements under which a document fails it.
RULES = {
    "few_words": "n_words < 10",
    "repeated_phrases": "100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    # Scripts that put no space between words have long runs of letters in clean text too.
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words and 2 * n_unspaced < n_letters",
    "capitals": "2 * n_upper > n_letters",
}
BASE_RULES = ["few_words", "repeated_phrases"]
# Repeated lines alone also occur in documents that readers rated as good, so v2 only records them.
POLICIES = {"v1": BASE_RULES, "v2": [r for r in RULES if r != "repeated_lines"]}


# Letters of scripts without spaces between words: Thai to Tibetan, Burmese, Khmer, Japanese and Chinese.
UNSPACED = [
    (0x0E00, 0x0FFF),
    (0x1000, 0x109F),
    (0x1780, 0x17FF),
    (0x3040, 0x30FF),
    (0x3400, 0x4DBF),
    (0x4E00, 0x9FFF),
    (0xF900, 0xFAFF),
    (0x20000, 0x3FFFF),
]


def letter_ranges() -> tuple[np.ndarray, np.ndarray]:
    """First code points of ranges of one kind, and the kinds: 0 no letter, 1 letter, 2 capital, 3 letter of an unspaced script."""
    kinds = np.array([c.isalpha() + (c.isalpha() and c.isupper()) for c in map(chr, range(sys.maxunicode + 1))], np.int8)
    for first, last in UNSPACED:
        kinds[first : last + 1][kinds[first : last + 1] > 0] = 3
    edges = np.flatnonzero(np.diff(kinds, prepend=-1))
    return edges, kinds[edges]


def code_points(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Code points of the UTF-8 sequences of two to four bytes that begin at the places ``at``."""
    data = np.append(data, np.zeros(3, np.uint8))
    lead, a, b, c = (data[at + i].astype(np.int64) for i in range(4))
    two = (lead & 0x1F) << 6 | a & 0x3F
    three = (lead & 0x0F) << 12 | (a & 0x3F) << 6 | b & 0x3F
    four = (lead & 0x07) << 18 | (a & 0x3F) << 12 | (b & 0x3F) << 6 | c & 0x3F
    return np.where(lead < 0xE0, two, np.where(lead < 0xF0, three, four))


def _measure(edges: np.ndarray, kinds: np.ndarray) -> Callable[[pa.Array], pa.Array]:
    flag = np.zeros((5, 256), np.int64)
    flag[0, [b for b in range(256) if not 0x80 <= b < 0xC0]] = 1  # bytes that begin a code point
    flag[0, [0x20, *range(0x09, 0x0E)]] = 0
    flag[1, list(SYMBOLS)] = 1
    flag[2, 65:91] = 1
    flag[3, 65:91] = flag[3, 97:123] = 1

    of_kind = {6: lambda kind: kind == 2, 7: lambda kind: kind > 0, 8: lambda kind: kind == 3}

    def measure(texts: pa.Array) -> pa.Array:
        out = np.zeros((len(MEASURES), len(texts)), np.int64)
        for run in word_runs(texts, lower=False):
            rows = slice(run.first_row, run.first_row + len(run.rows) - 1)
            out[0, rows] = np.diff(run.rows)
            wide = np.flatnonzero(run.data >= 0xC0)
            kind = kinds[np.searchsorted(edges, code_points(run.data, wide), "right") - 1]
            for target, marks in zip((1, 2, 6, 7, 8), flag):
                marked = marks[run.data]
                if target in of_kind:
                    marked[wide] = of_kind[target](kind)
                sums = np.zeros(len(run.data) + 1, np.int64)
                np.cumsum(marked, out=sums[1:])
                out[target, rows] = np.diff(sums[run.bounds])
            for i in range(len(run.rows) - 1):
                row = run.first_row + i
                text = run.data[run.bounds[i] : run.bounds[i + 1]].tobytes()
                lines = [x for x in text.split(b"\n") if x.strip(b" \t\n\v\f\r")]
                out[3, row], out[4, row] = len(lines), len(lines) - len(set(lines))
                words = run.hashes[run.rows[i] : run.rows[i + 1]]
                if len(words) > 5:
                    windows = shingles(words, 5)
                    _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
                    again, covered = times[which] > 1, np.zeros(len(words), bool)
                    for k in range(5):
                        covered[k : k + len(windows)] |= again
                    out[5, row] = covered.sum()
        return pa.StructArray.from_arrays([pa.array(x) for x in out], names=MEASURES)

    return measure


def measurements(text: Column | str) -> Column:
    """Struct of the measurements of a text column; a null text measures as an empty one."""
    ship_python_code()
    schema = ", ".join(f"{m} bigint" for m in MEASURES)
    # Not deterministic for the planner, so that a filter on a measure does not run it twice.
    return F.arrow_udf(_measure(*letter_ranges()), f"struct<{schema}>").asNondeterministic()(text)


def rule_mask(rules: Sequence[str]) -> int:
    return sum(1 << list(RULES).index(r) for r in rules)


def rule_ledger(docs: DataFrame, text: str = "text", name: str = "ledger") -> DataFrame:
    """Add one struct column ``name``: the measurements and ``failed``, the bits of failed rules.

    All other columns pass through; a column already called ``name`` is replaced. Each row
    is judged on its own, so repeated rows get equal ledgers and an empty table stays empty.
    """
    measured = docs.withColumn(name, measurements(text))
    fields = [F.col(f"{name}.{m}").alias(m) for m in MEASURES]
    failed = [
        F.when(F.expr(_in_struct(condition, name)), F.lit(1 << bit).cast("long")).otherwise(F.lit(0).cast("long"))
        for bit, condition in enumerate(RULES.values())
    ]
    bits = failed[0]
    for f in failed[1:]:
        bits = bits.bitwiseOR(f)
    return measured.withColumn(name, F.struct(*fields, bits.alias("failed")))


def _in_struct(condition: str, name: str) -> str:
    return " ".join(f"`{name}`.{w}" if w in MEASURES else w for w in condition.split())


def passes(policy: str, failed: Column | str = "ledger.failed") -> Column:
    """True where no rule of the policy failed."""
    failed = F.col(failed) if isinstance(failed, str) else failed
    return failed.bitwiseAND(F.lit(rule_mask(POLICIES[policy])).cast("long")) == 0


def ablation(ledger: DataFrame, policy: str, failed: str = "ledger.failed") -> DataFrame:
    """Per rule of the policy: documents that fail it, and those that only this rule rejects."""
    mask = rule_mask(POLICIES[policy])
    bits = F.col(failed).bitwiseAND(F.lit(mask).cast("long"))
    counts = ledger.groupBy(bits.alias("bits")).count()
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(rule_mask([r])).cast("long").alias("bit")) for r in POLICIES[policy]]))
    hit = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    return (
        counts.select("bits", "count", rules.alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(hit, F.col("count")).otherwise(0)).alias("failing"),
            F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("only_this"),
        )
    )


def run_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measurements, basic verdict and final verdict of every document."""
    ledger = rule_ledger(read_documents(spark, sf_dir, "doc_id", "text"))
    return ledger.select(
        "doc_id",
        *[f"ledger.{m}" for m in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        (~passes("v1")).alias("base_failed"),
        passes("v2").alias("kept"),
        F.col("ledger.failed").alias("failed_rules"),
    )

"""Token ids of documents as compact binary rows, and their reader.

Ids are replaced by their rank in frequency, so that frequent ones are small numbers, and
each rank takes one to four bytes. The lengths stand apart from the bytes: one control
byte holds the lengths of four ids, so a reader looks up lengths in a table and gathers
all ids of a document at once instead of walking through them.

Documents follow each other in ascending order of id, and some million ids make up a block.
A block is one row of a Parquet table and holds its own table of ranks, so it is written in
one pass and read without anything else.
"""

from __future__ import annotations

import json
import os
import re
import string
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketstar.llm.tables import read_documents
from marketstar.llm.words import WordRun, word_runs
from marketstar.session import ship_python_code, work_dir

END_ID = 1
MARKS = ".,!?*$%&#|"


def added_tokens(tokenizer_json: str) -> tuple[dict[str, int], Callable[[str], list[str]]]:
    """A tokenizer's added tokens with their ids, and a function that splits text at them and keeps them."""
    added = json.loads(tokenizer_json).get("added_tokens") or []
    if any(t["normalized"] or t["single_word"] or re.search(r"\s", t["content"]) for t in added):
        raise ValueError("added tokens must be matched as they are written, also inside words, and hold no white space")
    # Of several that begin at one place, the longest counts.
    longest_first = sorted((re.escape(t["content"]) for t in added), key=len, reverse=True)
    split = re.compile(f"({'|'.join(longest_first)})").split if added else lambda text: [text]
    return {t["content"]: t["id"] for t in added}, split


class WordEncoder:
    """Encodes words that a tokenizer treats independently, each distinct word once per task.

    Where the tokenizer also separates letters from the marks after them, or ignores case,
    the forms of a word share one encoding. The tokenizer's added tokens, such as the end of a
    text, keep their own ids wherever a text spells them out.

    A task may meet millions of distinct words, so what is known of them is kept in arrays and
    byte strings instead of lists of numbers.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = tokenizer.model
        self.clean = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        self.pieces = tokenizer.pre_tokenizer.pre_tokenize_str
        letters = string.ascii_lowercase
        self.separates = all(len(self.pieces("a" + mark)) == 2 for mark in MARKS)
        self.folds = self.clean(letters.upper()) == letters
        self.keeps_letters = self.clean(letters) == letters and [p for p, _ in self.pieces(letters)] == [letters]
        self.added, self.split_added = added_tokens(tokenizer_json)
        self.added_begin = {content[0] for content in self.added}
        self.parts: dict[str, bytes] = {}
        # Sorted hashes of the known words, and the place of each in ``lengths`` and ``starts``.
        self.known, self.places = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.lengths, self.starts, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)

    def part_ids(self, part: str) -> bytes:
        ids = self.parts.get(part)
        if ids is None:
            whole = self.keeps_letters and part.isascii() and part.islower() and part.isalpha()
            pieces = [part] if whole else [p for p, _ in self.pieces(self.clean(part))]
            ids = self.parts[part] = array("i", [token.id for p in pieces for token in self.model.tokenize(p)]).tobytes()
        return ids

    def word_ids(self, word: str) -> bytes:
        """The word's ids, four bytes each."""
        pieces = self.split_added(word) if not self.added_begin.isdisjoint(word) else [word]
        if len(pieces) > 1:
            return b"".join(array("i", [self.added[p]]).tobytes() if p in self.added else self.part_ids(p) for p in pieces if p)
        letters = word.rstrip(MARKS)
        if not self.separates or not letters.isalpha():
            return self.part_ids(word)
        marks = word[len(letters) :]
        if self.folds and letters.isascii():
            letters = letters.lower()
        return self.part_ids(letters) + self.part_ids(marks) if marks else self.part_ids(letters)

    def encode(self, run: WordRun) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a run of texts, and where each text's ids begin (one more entry for the end)."""
        hashes, first, which = np.unique(run.hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.known, hashes)
        new = np.flatnonzero(np.append(self.known, np.uint64(0))[at] != hashes) if len(self.known) else np.arange(len(hashes))
        if len(new):
            words = [run.data[run.starts[i] : run.ends[i]].tobytes().decode("utf-8", "replace") for i in first[new]]
            found = [self.word_ids(w) for w in words]
            lengths = np.fromiter(map(len, found), np.int64, len(found)) // 4
            self.places = np.insert(self.places, at[new], len(self.lengths) + np.arange(len(new)))
            self.known = np.insert(self.known, at[new], hashes[new])
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
            self.lengths = np.concatenate([self.lengths, lengths])
            self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(found), np.int32)])
        word = self.places[np.searchsorted(self.known, hashes)][which]
        ends = np.concatenate([[0], np.cumsum(self.lengths[word])])
        shift = np.repeat(self.starts[word] - ends[:-1], self.lengths[word])
        return self.ids[shift + np.arange(ends[-1])], ends[run.rows]


def pack(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes (the lengths of four numbers each, two bits per number) and data bytes."""
    ranks = ranks.astype("<u4")
    length = 1 + (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    codes = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    codes[: len(ranks)] = length - 1
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    used = np.arange(4) < length[:, None]
    return control.tobytes(), ranks.view(np.uint8).reshape(-1, 4)[used].tobytes()


def unpack(control: bytes, data: bytes, n: int) -> np.ndarray:
    """Inverse of ``pack`` for ``n`` numbers, by table lookup."""
    lengths = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3) + 1
    length = lengths[np.frombuffer(control, np.uint8)].reshape(-1)[:n]
    out = np.zeros((n, 4), np.uint8)
    out[np.arange(4) < length[:, None]] = np.frombuffer(data, np.uint8)
    return out.view("<u4").reshape(-1)


def _blocks(tokenizer_json: str, block_ids: int):
    def block(part: int, at: int, docs: list[pa.Array], sizes: list[np.ndarray], ids: list[np.ndarray]) -> pa.RecordBatch:
        flat = np.concatenate(ids)
        counts = np.bincount(flat)
        by_rank = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        rank_of = np.zeros(len(counts), np.uint32)
        rank_of[by_rank] = np.arange(len(by_rank))
        control, data = pack(rank_of[flat])
        doc_ids = pa.concat_arrays(docs)
        columns = {"part": pa.array([part]), "start_in_part": pa.array([at]), "n_ids": pa.array([len(flat)])}
        columns |= {"doc_ids": pa.array([doc_ids.to_pylist()], pa.list_(doc_ids.type)), "sizes": pa.array([np.concatenate(sizes)])}
        columns |= {"ranks": pa.array([by_rank.astype("<u4").tobytes()]), "control": pa.array([control]), "data": pa.array([data])}
        return pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    def encode(batches):
        encoder, written, part = WordEncoder(tokenizer_json), 0, 0
        docs, sizes, ids = [], [], []
        for batch in batches:
            for run in word_runs(batch.column(1), lower=False, run_bytes=1 << 20):
                found, bounds = encoder.encode(run)
                part = batch.column(2)[0].as_py()
                docs.append(batch.column(0).slice(run.first_row, len(bounds) - 1))
                sizes.append(np.diff(bounds) + 1)
                ids.append(np.insert(found.astype(np.int32), bounds[1:], END_ID))
                if sum(map(len, ids)) >= block_ids:
                    yield block(part, written, docs, sizes, ids)
                    written += sum(map(len, ids))
                    docs, sizes, ids = [], [], []
        if docs:
            yield block(part, written, docs, sizes, ids)

    return encode


def write_token_files(
    docs: DataFrame, path: str, tokenizer_json: str, doc_id: str = "doc_id", text: str = "text", block_ids: int = 1 << 21
) -> None:
    """Encode every whole text, end each document with id 1, and write the folder ``path``.

    The tokenizer must split at white space and drop it. A null text is encoded as an empty
    one, so it has the end id only. Rows that repeat an id are documents of their own; an
    empty table gives files without rows. Texts are encoded after they are dealt out in
    order of id, so each file holds a range of ids.
    """
    ship_python_code()
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id").withColumn("part", F.spark_partition_id().cast("long"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"part bigint, start_in_part bigint, n_ids bigint, doc_ids array<{kind}>, sizes array<bigint>, ranks binary, control binary, data binary"
    ordered.mapInArrow(_blocks(tokenizer_json, block_ids), schema).write.option("compression", "zstd").parquet(path)


def _documents(batches):
    for batch in batches:
        for row in batch.to_pylist():
            ids = np.frombuffer(row["ranks"], "<u4")[unpack(row["control"], row["data"], row["n_ids"])]
            ends = np.cumsum(row["sizes"])
            starts = ends - row["sizes"]
            texts = [ids[a:b].tobytes() for a, b in zip(starts, ends)]
            doc_ids = batch.column("doc_ids").type.value_type
            columns = [pa.array(row["doc_ids"], doc_ids), pa.array([row["part"]] * len(texts)), pa.array(starts + row["start_in_part"])]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(row["sizes"]), pa.array(texts, pa.binary())], names=["doc_id", "part", "at", "n_tokens", "ids"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Rows of a written folder: ``doc_id``, ``start`` (ids of all documents before), ``n_tokens``, ``ids``.

    ``ids`` is a binary column of little-endian unsigned 32-bit integers.
    """
    ship_python_code()
    blocks = spark.read.parquet(path)
    over = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, 0)
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("part_ids"))
    parts = parts.select("part", (F.sum("part_ids").over(over) - F.col("part_ids")).alias("before"))
    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    rows = blocks.mapInArrow(_documents, f"doc_id {kind}, part bigint, at bigint, n_tokens bigint, ids binary")
    return rows.join(F.broadcast(parts), "part").select("doc_id", (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids")


def tokenizer_file(name: str) -> str:
    """Text of a tokenizer file in the folder that TOKENIZER_DIR names; executors get the text."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def token_file_digests(docs: DataFrame) -> DataFrame:
    """Write the documents' token files, read them back and return each document's place and checksum."""
    path = work_dir(docs.sparkSession, "tokens")
    write_token_files(docs, path, tokenizer_file("word_bpe_49k.json"))
    return read_token_files(docs.sparkSession, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def run_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place, length and checksum of every document's token ids, read back from the written files."""
    return token_file_digests(read_documents(spark, sf_dir, "doc_id", "text"))

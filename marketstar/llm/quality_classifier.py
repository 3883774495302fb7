"""Scores texts for quality: random-indexing word vectors, pooled and judged by a small network.

Every word has a fixed random direction, and its vector is the sum of the directions of the
words around it in all documents, so words used alike point alike. A text is described by the
mean of its words' vectors and by how much they vary. A network with one hidden layer learns
labels from that, and a temperature fitted on rows it has not seen calibrates its chances.

Words share ``BUCKETS`` vectors by their hash, so the table of vectors has the same few
megabytes for every corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstar.llm.tables import read_documents, stored
from marketstar.llm.words import SPACE_BYTES, mix, word_runs
from marketstar.session import ship_python_code

BUCKETS, SIZE = 1 << 15, 32
INPUTS = 2 * SIZE + 5
BLOCK = 256  # buckets whose vectors travel together
NEIGHBOURS = (-2, -1, 1, 2)
MARKS_PER_WORD = 2  # entries of a random direction that are not zero


def _byte_kinds() -> np.ndarray:
    """Words are runs of letters, of digits or of other marks."""
    kinds = np.full(256, 3, np.uint8)
    kinds[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 1
    kinds[48:58] = 2
    kinds[list(SPACE_BYTES)] = 0
    return kinds


def _directions() -> tuple[np.ndarray, np.ndarray]:
    """Per bucket, the places and signs of its random direction."""
    draws = mix(np.arange(1, BUCKETS * MARKS_PER_WORD + 1, dtype=np.uint64)).reshape(BUCKETS, MARKS_PER_WORD)
    return (draws % np.uint64(SIZE)).astype(np.int64), np.where(draws >> np.uint64(63), 1.0, -1.0)


def _add_contexts(batches):
    """One row per block of buckets that occur, with the summed directions of the words around them."""
    kinds, (places, signs) = _byte_kinds(), _directions()
    total = np.zeros(BUCKETS * SIZE)
    for batch in batches:
        for run in word_runs(batch.column(0), lower=False, kinds=kinds):
            words = (run.hashes % np.uint64(BUCKETS)).astype(np.int64)
            row = np.repeat(np.arange(len(run.rows) - 1), np.diff(run.rows))
            for step in NEIGHBOURS:
                near = slice(max(step, 0), len(words) + min(step, 0))
                own = slice(max(-step, 0), len(words) - max(step, 0))
                inside = row[near] == row[own]
                other, word = words[near][inside], words[own][inside] * SIZE
                for i in range(MARKS_PER_WORD):
                    total += np.bincount(word + places[other, i], signs[other, i], len(total))
    blocks = total.reshape(-1, BLOCK * SIZE)
    used = np.flatnonzero(blocks.any(axis=1))
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array([blocks[i].astype(np.int64).tobytes() for i in used], pa.binary())], names=["block", "sums"])


def _sum_blocks(batches):
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, part in zip(batch.column(0).to_pylist(), batch.column(1)):
            sums[block] = sums.get(block, 0) + np.frombuffer(part.as_buffer(), np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())], names=["block", "sums"])


def word_vectors(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Vectors of unit length for all buckets, learned from every word of every text; unused ones are zero."""
    ship_python_code()
    kind = "block int, sums binary"
    found = docs.select(text).mapInArrow(_add_contexts, kind).repartition("block").mapInArrow(_sum_blocks, kind).collect()
    vectors = np.zeros((BUCKETS // BLOCK, BLOCK * SIZE))
    for block, sums in found:
        vectors[block] = np.frombuffer(sums, np.int64)
    vectors = vectors.reshape(BUCKETS, SIZE)
    used = vectors.any(axis=1)
    # What all words have in common tells none apart.
    vectors[used] /= np.linalg.norm(vectors[used], axis=1, keepdims=True)
    vectors[used] -= vectors[used].mean(axis=0) if used.any() else 0
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def _pool(texts: pa.Array, vectors: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Mean and spread of the vectors of each text's words, how like neighbours are, shares of kinds of words, and length."""
    out = np.zeros((len(texts), INPUTS), np.float32)
    for run in word_runs(texts, lower=False, kinds=kinds):
        filled = np.flatnonzero(np.diff(run.rows))
        if len(filled) == 0:
            continue
        begins, rows = run.rows[filled], run.first_row + filled
        n = np.diff(run.rows)[filled][:, None]
        found = vectors[(run.hashes % np.uint64(BUCKETS)).astype(np.int64)]
        mean = np.add.reduceat(found, begins) / n
        out[rows, :SIZE] = mean
        out[rows, SIZE : 2 * SIZE] = np.sqrt(np.maximum(np.add.reduceat(found * found, begins) / n - mean * mean, 0))
        alike = np.einsum("ij,ij->i", found, np.roll(found, 1, axis=0))
        alike[begins] = 0
        kind = kinds[run.data[run.starts]]
        for i, measure in enumerate((alike, kind == 1, kind == 2, kind == 3)):
            out[rows, 2 * SIZE + i] = np.add.reduceat(measure.astype(np.float32), begins) / n[:, 0]
        out[rows, -1] = np.log1p(n[:, 0]) / 10
    return out


@dataclass
class Network:
    """Two layers: tanh units over scaled inputs, and one logistic unit; ``temperature`` divides its logit."""

    centre: np.ndarray
    scale: np.ndarray
    first: np.ndarray
    second: np.ndarray
    temperature: float = 1.0

    def inputs(self, x: np.ndarray) -> np.ndarray:
        """Scaled measures and a constant. Few words say little, so short texts are drawn to the mean."""
        n = np.expm1(10 * x[:, -1:])
        scaled = np.clip((x - self.centre) / self.scale, -4, 4) * n / (n + 10)
        return np.c_[scaled, np.ones(len(x))]

    def hidden(self, x: np.ndarray) -> np.ndarray:
        return np.tanh(self.inputs(x) @ self.first)

    def logits(self, x: np.ndarray) -> np.ndarray:
        return np.c_[self.hidden(x), np.ones(len(x))] @ self.second / self.temperature

    def chances(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x), -30, 30)))


def train(x: np.ndarray, y: np.ndarray, units: int = 16, epochs: int = 60, decay: float = 1e-3) -> Network:
    """Fit by Adam on four fifths of the rows, then the temperature on the others.

    Labels of one kind only, or fewer than ten, give their share, slightly drawn to one half, for every text.
    """
    rng = np.random.default_rng(0)
    centre, scale = (x.mean(axis=0), x.std(axis=0) + 1e-3) if len(x) else (np.zeros(INPUTS), np.ones(INPUTS))
    net = Network(centre, scale, rng.normal(0, 0.1, (INPUTS + 1, units)), np.zeros(units + 1))
    share = (y.sum() + 1) / (len(y) + 2)
    net.second[-1] = np.log(share / (1 - share))
    if len(y) < 10 or y.min() == y.max():
        return net
    order = rng.permutation(len(y))
    checked, used = order[::5], np.delete(order, np.s_[::5])
    weights = [net.first, net.second]
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in weights]
    step = 0
    for _ in range(epochs):
        rng.shuffle(used)
        for at in range(0, len(used), 128):
            rows, step = used[at : at + 128], step + 1
            hidden, error = net.hidden(x[rows]), net.chances(x[rows]) - y[rows]
            back = error[:, None] * net.second[:-1] * (1 - hidden**2)
            slopes = [net.inputs(x[rows]).T @ back / len(rows), np.r_[hidden.T @ error, error.sum()] / len(rows)]
            for w, slope, (m, v) in zip(weights, slopes, moments):
                slope = slope + decay * w
                m += 0.1 * (slope - m)
                v += 0.001 * (slope**2 - v)
                w -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    logits = net.logits(x[checked])
    loss = lambda t: np.logaddexp(0, np.where(y[checked] > 0, -logits, logits) / t).mean()
    net.temperature = float(min(np.geomspace(0.5, 8, 41), key=loss))
    return net


@dataclass
class QualityModel:
    vectors: np.ndarray
    network: Network

    def score(self, text: Column | str) -> Column:
        """Chance from 0 to 1 that a text has label 1; null texts count as empty, and have one too."""
        ship_python_code()
        vectors, network, kinds = self.vectors, self.network, _byte_kinds()
        judge = lambda texts: pa.array(network.chances(_pool(texts, vectors, kinds)).astype(np.float64))
        return F.arrow_udf(judge, "double", F.ArrowUDFType.SCALAR).asNondeterministic()(text)


def fit_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality", most_labels: int = 20_000) -> QualityModel:
    """Learn word vectors from all ``docs``, and the network from those that ``labels`` marks 0 or 1.

    The network learns from about ``most_labels`` rows at most, chosen by a hash of their id, which
    bounds what reaches the session's own process; null labels and ids are left out.
    """
    ship_python_code()
    vectors, kinds = word_vectors(docs, text), _byte_kinds()
    labels = labels.select(F.col(doc_id).alias("id"), F.col(label).cast("double").alias("label")).dropna()
    one_in = max(1, -(-labels.count() // most_labels))
    some = stored(labels.where(F.pmod(F.xxhash64("id"), F.lit(one_in)) == 0), "labels")
    known = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(F.broadcast(some), "id")

    def pool(texts: pa.Array) -> pa.Array:
        return pa.array([row.tobytes() for row in _pool(texts, vectors, kinds)], pa.binary())

    rows = known.select("id", "label", F.arrow_udf(pool, "binary", F.ArrowUDFType.SCALAR)("text").alias("x")).collect()
    rows.sort(key=lambda r: (r.id, r.label, bytes(r.x)))
    x = np.stack([np.frombuffer(r.x, np.float32) for r in rows]).astype(np.float64) if rows else np.zeros((0, INPUTS))
    return QualityModel(vectors, train(x, np.array([r.label for r in rows])))


def run_quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document, with labels learned from three quarters of them, chosen by id."""
    docs = read_documents(spark, sf_dir, "doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), model.score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))

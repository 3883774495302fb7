"""Similar documents by the Jaccard similarity of their word n-gram sets.

Grouped prefix join: two sets as similar as asked must share one of the few rarest
shingles of each (its prefix). Documents with equal sets count once, sets with equal
prefixes and sizes form a group, and groups meet over prefix shingles. What passes the
length and position bounds is verified on the whole sets.

Links are only needed where they join something, so the join runs twice. First every
group is compared with one hub per prefix shingle, which costs one row per group and
shingle however many documents share it. Then the members of all groups are expanded and
compared wherever a prefix shingle still holds sets of different components. Any pair
that was never compared lies in one component already, so no component misses a link.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstar.llm.components import connected_components
from marketstar.llm.tables import broadcast_if_fits, read_documents, stored, stored_result
from marketstar.llm.words import shingles, word_runs
from marketstar.session import ship_python_code

# Shingle counts are kept per hash bucket. They only order shingles by rarity: any order
# gives the same links, a good one gives few candidates. So a byte per bucket is enough.
COUNT_BUCKETS = 1 << 22
BLOCK = 1 << 16  # buckets whose counts travel together


def _bucket_counts(size: int):
    def count(batches):
        total = np.zeros(COUNT_BUCKETS, np.int64)
        for batch in batches:
            for run in word_runs(batch.column(0), lower=True):
                for a, b in zip(run.rows, run.rows[1:]):
                    buckets = shingles(run.hashes[a:b], size) % np.uint64(COUNT_BUCKETS)
                    np.add.at(total, buckets.astype(np.int64), 1)
        blocks = np.minimum(total, 255).astype(np.uint8).reshape(-1, BLOCK)
        used = np.flatnonzero(blocks.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array([blocks[i].tobytes() for i in used], pa.binary())], names=["block", "counts"])

    return count


def _sum_counts(batches):
    """Per block, a byte for each bucket that grows with the logarithm of its count over all tasks."""
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
            total[block] = total.get(block, 0) + np.frombuffer(counts.as_buffer(), np.uint8).astype(np.int64)
    coded = [np.minimum(12 * np.log2(n + 1), 255).astype(np.uint8).tobytes() for n in total.values()]
    yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int64()), pa.array(coded, pa.binary())], names=["block", "counts"])


def shingle_rarity(docs: DataFrame, text: str, size: int) -> np.ndarray:
    """How common the shingles of each hash bucket are among all documents, from 0 to 255."""
    kind = "block bigint, counts binary"
    found = docs.select(text).mapInArrow(_bucket_counts(size), kind).repartition("block").mapInArrow(_sum_counts, kind)
    rarity = np.zeros((COUNT_BUCKETS // BLOCK, BLOCK), np.uint8)
    for block, counts in found.collect():
        rarity[block] = np.frombuffer(counts, np.uint8)
    return rarity.reshape(-1)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)])
    flat = np.concatenate(arrays) if arrays else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat.view(np.int64)))


def _profiles(size: int, percent: int, counts: np.ndarray):
    def profile(texts: pa.Array) -> pa.Array:
        sizes, contents, prefixes = [], [], []
        for run in word_runs(texts, lower=True):
            for a, b in zip(run.rows, run.rows[1:]):
                found = np.unique(shingles(run.hashes[a:b], size))
                n = len(found)
                keep = n - (percent * n + 99) // 100 + 1 if n else 0
                order = np.argsort(counts[(found % np.uint64(COUNT_BUCKETS)).astype(np.int64)], kind="stable")
                sizes.append(n)
                contents.append(found.sum(dtype=np.uint64))
                prefixes.append(found[order[:keep]])
        content = pa.array(np.array(contents, np.uint64).view(np.int64))
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), content, _lists(prefixes)], names=["n", "content", "prefix"])

    return profile


def _sets(size: int):
    def sets(texts: pa.Array) -> pa.Array:
        return _lists(
            [np.unique(shingles(run.hashes[a:b], size)) for run in word_runs(texts, lower=True) for a, b in zip(run.rows, run.rows[1:])]
        )

    return sets


def _may_match(a: str, b: str, percent: int):
    """Length and position bounds: what both sets can still share from this shingle on."""
    na, nb = F.col(f"{a}.n"), F.col(f"{b}.n")
    shared = F.least(na - F.col(f"{a}.pos"), nb - F.col(f"{b}.pos"))
    return (100 * F.least(na, nb) >= percent * F.greatest(na, nb)) & ((100 + percent) * shared >= percent * (na + nb))


def _with_both(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """Pairs (a, b) with the rows of both ids, as structs ``x`` and ``y``."""
    side = lambda end, name: rows.select(F.col("id").alias(end), F.struct(*[c for c in rows.columns if c != "id"]).alias(name))
    return pairs.join(side("a", "x"), "a").join(side("b", "y"), "b")


def _of_pairs(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    ids = stored(pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct(), "pair-ids")
    return rows.join(broadcast_if_fits(ids, 32), "id", "left_semi")


def _verified(pairs: DataFrame, docs: DataFrame, profiles: DataFrame, size: int, percent: int) -> DataFrame:
    """Of candidate pairs (a, b) of ids, those whose whole shingle sets are similar enough.

    Prefixes are compared first. Of the set whose prefix ends earlier in the common order,
    only shingles behind that prefix can be shared besides those that both prefixes hold, so
    most candidates fall before a whole set is moved.
    """
    pairs = stored(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "pairs")
    prefixes = _of_pairs(profiles.select("id", "n", "prefix"), pairs).dropDuplicates(["id"])
    behind = F.greatest(F.col("x.n") - F.size("x.prefix"), F.col("y.n") - F.size("y.prefix"))
    most = F.size(F.array_intersect("x.prefix", "y.prefix")) + behind
    near = _with_both(pairs, prefixes).where((100 + percent) * most >= percent * (F.col("x.n") + F.col("y.n")))
    near = stored(near.select("a", "b"), "near-pairs")

    sets = F.arrow_udf(_sets(size), "array<bigint>").asNondeterministic()
    found = _of_pairs(docs, near).select("id", sets("text").alias("s")).dropDuplicates(["id"])
    shared = F.size(F.array_intersect("x.s", "y.s"))
    both = _with_both(near, found).select("a", "b", (F.size("x.s") + F.size("y.s")).alias("sizes"), shared.alias("shared"))
    return both.where(f"100 * shared >= {percent} * (sizes - shared)").select("a", "b")


def similar_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``size``-word shingles are similar by ``percent`` or more.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that a chain of
    links reaches. Words are lower-cased in A-Z. A text with fewer words is one shingle; a
    null or empty one has none, links with nothing and is its own component. Ids should be
    unique: rows that repeat an id count as one document wherever they are compared.
    """
    ship_python_code()
    docs = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    profile = F.arrow_udf(
        _profiles(size, percent, shingle_rarity(docs, "text", size)), "struct<n: bigint, content: bigint, prefix: array<bigint>>"
    ).asNondeterministic()
    profiles = stored(docs.select("id", profile("text").alias("p")).select("id", "p.*"), "profiles")

    # Equal sets count once, by their smallest id.
    texts = profiles.where("n > 0").groupBy("n", "content").agg(F.min("id").alias("text_id"))
    texts = stored(texts, "texts")
    own = profiles.join(broadcast_if_fits(texts.select(F.col("text_id").alias("id")), 32), "id", "left_semi")
    own = own.where("n > 0").withColumn("prefix_hash", F.xxhash64("prefix"))
    leaders = own.groupBy("n", "prefix_hash").agg(F.min("id").alias("leader"), F.count("*").alias("members"))
    followers = own.select("id", "n", "prefix_hash").join(leaders.where("members > 1"), ["n", "prefix_hash"]).where("id != leader")
    followers = stored(followers.select("id", "leader"), "followers")
    # Most prefix shingles are in one text only and can't link anything, so only the others are kept.
    every = own.select("id", "n", F.posexplode("prefix").alias("pos", "shingle"))
    repeated = every.groupBy("shingle").agg(F.min("id").alias("lo"), F.max("id").alias("hi")).where("lo < hi").select("shingle")
    repeated = stored(repeated, "repeated")
    postings = stored(every.join(broadcast_if_fits(repeated, 32), "shingle", "left_semi"), "postings")

    # First join: each group against the hub of its prefix shingles, each member against its leader.
    led = postings.join(followers, "id", "left_anti")
    hubs = led.groupBy("shingle").agg(F.min(F.struct("pos", "n", "id")).alias("hub"), F.count("*").alias("times"))
    met = led.alias("x").join(hubs.where("times > 1").select("shingle", "hub.*").alias("h"), "shingle")
    met = met.where((F.col("x.id") != F.col("h.id")) & _may_match("x", "h", percent))
    candidates = met.select(F.col("x.id").alias("a"), F.col("h.id").alias("b")).union(
        followers.select("id", "leader")
    )
    links = stored_result("links", _verified, candidates, docs, profiles, size, percent)
    parts = connected_components(links)

    # Second join: members that share a prefix shingle across components.
    placed = postings.join(parts, "id", "left").withColumn("part", F.coalesce("component_id", "id"))
    mixed = placed.groupBy("shingle").agg(F.min("part").alias("lo"), F.max("part").alias("hi")).where("lo < hi")
    # Sizes within the asked ratio fall into the same band of sizes or the next one.
    band = F.floor(F.log(F.col("n")) / F.lit(np.log(100 / percent) + 1e-9))
    open_lists = stored(
        placed.join(mixed.select("shingle"), "shingle", "left_semi").select("id", "n", "pos", "shingle", "part", band.alias("band")), "open"
    )
    smaller = open_lists.withColumn("band", F.explode(F.array("band", F.col("band") + 1)))
    across = smaller.alias("x").join(open_lists.alias("y"), ["shingle", "band"])
    across = across.where((F.col("x.part") != F.col("y.part")) & (F.col("x.n") <= F.col("y.n")) & _may_match("x", "y", percent))
    more = _verified(across.select(F.col("x.id").alias("a"), F.col("y.id").alias("b")), docs, profiles, size, percent)
    joined = connected_components(stored(parts.select("id", "component_id").union(more), "links"))

    groups = texts.join(joined.withColumnRenamed("id", "text_id"), "text_id", "left")
    groups = groups.select("n", "content", F.coalesce("component_id", "text_id").alias("component_id"))
    return profiles.join(groups, ["n", "content"], "left").select(
        F.col("id").alias(doc_id), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )


def run_similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_documents(read_documents(spark, sf_dir, "doc_id", "text"), size=3, percent=90)

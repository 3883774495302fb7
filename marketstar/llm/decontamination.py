"""Find benchmark items inside documents.

Prefix-filtered join: an item occurs where a window of its words occurs whole, so the
rarest word of a window is a necessary part of it. Documents are joined with windows on
that one word; its place in the window fixes where the window would have to start, and
the words there are then compared. Only DataFrame functions are used.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstar.llm.tables import broadcast_if_fits, read_documents, stored

# Letters, digits and everything beyond ASCII; capitals are lower-cased after splitting.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _words(text: str) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), F.lit(0))


def item_windows(items: DataFrame, item_id: str, text: str, size: int) -> DataFrame:
    """Distinct windows of ``size`` words, with the ids of the items that hold each."""
    words = items.select(F.col(item_id).cast("string").alias("item"), _words(text).alias("words")).where("size(words) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    windows = words.select("item", "words", F.explode(starts).alias("at"))
    phrase = _lower_ascii(F.array_join(F.slice("words", F.col("at"), F.lit(size)), " "))
    return windows.select("item", phrase.alias("phrase")).groupBy("phrase").agg(F.array_sort(F.collect_set("item")).alias("items"))


def contamination(
    docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text", size: int = 10
) -> DataFrame:
    """Per document: ``n_words``, ``n_hit`` (words inside found windows), ``items`` (sorted ids).

    An item with fewer than ``size`` words is one window as a whole; one without words is
    never found, and a document without words has no hits. Rows that repeat an item change
    nothing; rows that repeat a document are each reported. Other columns are not read.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    windows = stored(item_windows(items, item_id, text, size), "windows")

    # Lower-casing all letters may match more words than needed here; phrases are compared exactly below.
    parts = windows.select("phrase", "items", F.posexplode(F.split("phrase", " ")).alias("offset", "word")).withColumn("word", F.lower("word"))
    wanted = stored(parts.select("word").distinct(), "item-words")
    in_docs = docs.select(F.explode(_words("text")).alias("word")).select(F.lower("word").alias("word"))
    counts = in_docs.join(broadcast_if_fits(wanted, 100), "word").groupBy("word").agg(F.count("*").alias("times"))
    rarest = (
        parts.join(counts, "word")
        .groupBy("phrase")
        .agg(F.min(F.struct("times", "word", "offset", "items")).alias("r"), F.count("*").alias("known"))
        .where(F.col("known") == F.size(F.split("phrase", " ")))  # a window with a word that no document has occurs nowhere
        .select("phrase", "r.word", "r.offset", "r.items")
    )
    anchors = stored(rarest, "anchors")

    placed = docs.select("doc_id", F.posexplode(_words("text")).alias("pos", "word")).withColumn("word", F.lower("word"))
    met = placed.join(broadcast_if_fits(anchors, 1000), "word").where("pos >= offset")
    found = F.struct((F.col("pos") - F.col("offset")).alias("start"), "phrase", F.size(F.split("phrase", " ")).alias("n"), "items")
    candidates = stored(met.groupBy("doc_id").agg(F.collect_list(found).alias("found")), "candidates")

    def confirmed(words: Column) -> Column:
        here = lambda c: _lower_ascii(F.array_join(F.slice(words, c["start"] + 1, c["n"]), " ")) == c["phrase"]
        return F.filter("found", here)

    # The words go through a one-element array, so that they are split once and not per candidate.
    hits = F.transform(F.array(_words("text")), confirmed)[0]
    checked = docs.join(candidates, "doc_id", "left").select(
        "doc_id", F.coalesce(F.size(_words("text")), F.lit(0)).cast("long").alias("n_words"), F.when(F.col("found").isNotNull(), hits).alias("hits")
    )
    covered = F.array_distinct(F.flatten(F.transform("hits", lambda h: F.sequence(h["start"], h["start"] + h["n"] - 1))))
    items_hit = F.array_sort(F.array_distinct(F.flatten(F.col("hits.items"))))
    return checked.select(
        F.col("doc_id").alias(doc_id),
        "n_words",
        F.coalesce(F.size(covered), F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(items_hit, F.array().cast("array<string>")).alias("items"),
    )


def run_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, the words it has in common with benchmark items, and which items."""
    found = contamination(read_documents(spark, sf_dir, "doc_id", "text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )

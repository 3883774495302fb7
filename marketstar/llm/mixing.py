"""Mix document sources to target weights, in blocks of a fixed number of words.

Each source's documents are packed one after another into blocks. A source gets as many
slots of the mix as its target needs, and every slot falls into one of the output shards
at random, so a shard's count of slots per source is a multinomial draw while the totals
stay exact. Slot k of a source takes the block that a pseudorandom permutation of its
block numbers puts at k; a second pass over the source uses another permutation, so no
block comes a third time before all have come twice. Slots and blocks meet in one join
on source and block number. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketstar.llm.tables import read_documents, stored, stored_result
from marketstar.llm.words import WORD_PATTERN

DOCS_PER_CHUNK = 10_000
SLOTS_PER_CHUNK = 10_000


def source_targets(sizes: DataFrame, weights: list[float], total: float, repeats: float) -> DataFrame:
    """Target words per source: ``total`` times all words, shared by weight.

    ``sizes`` has ``source`` and ``source_size``, one row per source. Weights go to the
    sources in code point order, null last, and repeat. No target exceeds ``repeats``
    times its source; what is cut off is shared among the others by weight.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("source_no") % len(weights) + 1).cast("int"))
    rows = sizes.withColumn("source_no", F.row_number().over(ordered) - 1).withColumn("weight", weight)
    rows = rows.withColumn("most", repeats * F.col("source_size"))
    # Sources reach their limit in the order of limit per weight.
    before = Window.orderBy(F.col("most") / F.col("weight"), "source_no").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    budget = total * F.sum("source_size").over(everything)
    left = budget - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    rows = rows.withColumn("budget", budget).withColumn("full", F.col("most") * weight_left <= left * F.col("weight"))
    spent = F.sum(F.when(F.col("full"), F.col("most")).otherwise(0.0)).over(everything)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everything)
    share = (F.col("budget") - spent) * F.col("weight") / open_weight
    return rows.select("source", "source_no", "source_size", F.when(F.col("full"), F.col("most")).otherwise(share).alias("target"))


def _scattered(index: Column, n: Column, key: Column) -> Column:
    """Image of ``index`` under a pseudorandom permutation of 0 .. n - 1 chosen by ``key``.

    A Feistel network permutes the slightly larger square of side ceil(sqrt(n)); an image
    of n or more goes through it again until it is below n.
    """
    side = F.ceil(F.sqrt(n))

    def network(x: Column) -> Column:
        left, right = F.floor(x / side), x % side
        for i in range(4):
            left, right = right, (left + F.pmod(F.xxhash64(right, key, F.lit(i)), side)) % side
        return (left * side + right).cast("long")

    once = network(index)
    again = F.aggregate(F.sequence(n, side * side), once, lambda x, _: F.when(x < n, x).otherwise(network(x)))
    return F.when(once < n, once).otherwise(again)


def _explode_range(df: DataFrame, count: str, name: str) -> DataFrame:
    # Two steps, so that no array grows with the data beyond the number of chunks.
    chunks = df.where(F.col(count) > 0).withColumn("chunk", F.explode(F.expr(f"sequence(0L, ({count} - 1) div {SLOTS_PER_CHUNK})")))
    # Few rows by now, but many to come: they are dealt out before each chunk is written out.
    chunks = chunks.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "source_no", "chunk")
    last = F.expr(f"least((chunk + 1) * {SLOTS_PER_CHUNK}, {count}) - 1")
    return chunks.withColumn(name, F.explode(F.sequence(F.col("chunk") * SLOTS_PER_CHUNK, last))).drop("chunk")


def place_documents(docs: DataFrame, doc_id: str, source: str, text: str) -> DataFrame:
    """Each document's words as a span of its source: ``size`` words from word ``start`` on."""
    words = F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
    sized = stored(docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), words.alias("size")), "sizes")
    # Running sums in two steps: inside chunks of a bounded number of documents, then over the chunks.
    n_chunks = sized.groupBy(F.col("source").alias("s")).agg(F.ceil(F.count("*") / DOCS_PER_CHUNK).alias("chunks"))
    chunked = sized.join(n_chunks, F.col("source").eqNullSafe(F.col("s"))).select(
        "doc_id", "source", "size", F.pmod(F.xxhash64("doc_id"), "chunks").alias("chunk")
    )
    inside = Window.partitionBy("source", "chunk").orderBy("doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    chunked = chunked.withColumn("upto", F.sum("size").over(inside))
    over = Window.partitionBy("source").orderBy("chunk").rowsBetween(Window.unboundedPreceding, 0)
    chunks = chunked.groupBy("source", "chunk").agg(F.sum("size").alias("chunk_size"))
    chunks = chunks.select(F.col("source").alias("s"), F.col("chunk").alias("c"), (F.sum("chunk_size").over(over) - F.col("chunk_size")).alias("base"))
    placed = chunked.join(chunks, F.col("source").eqNullSafe(F.col("s")) & (F.col("chunk") == F.col("c")))
    return stored(placed.select("doc_id", "source", "size", (F.col("base") + F.col("upto") - F.col("size")).alias("start")), "placed")


def mix_sources(
    placed: DataFrame, weights: list[float], total: float = 1.5, repeats: float = 2.0, block: int = 128, shard_slots: int = 8192, seed: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Draw the mix from the spans of ``place_documents``.

    Returns the sources with their targets, and the mix: per output ``shard`` and ``slot``
    the piece of a document it holds (``doc_id``, its ``source_no`` and ``start``, the first
    word ``skip`` inside the document and the number of words ``taken``). Blocks have at
    most ``block`` words, evened out so that a source's blocks are equally long but the
    last. Documents without words take no part, rows that repeat an id are documents of
    their own, a null source is a source, and an empty table gives an empty mix. The same
    rows and seed give the same mix.
    """
    sizes = placed.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = source_targets(sizes, weights, total, repeats)
    sources = stored(
        sources.withColumn("blocks", F.ceil(F.col("source_size") / block))
        .withColumn("length", F.ceil(F.col("source_size") / F.greatest("blocks", F.lit(1))))
        .withColumn("slots", F.ceil(F.round("target") / F.greatest("length", F.lit(1)))),
        "sources",
    )
    shards = F.greatest(F.ceil(F.sum("slots").over(Window.partitionBy()) / shard_slots), F.lit(1))
    slots = _explode_range(sources.withColumn("shards", shards), "slots", "slot")
    turn = F.xxhash64("source_no", F.floor(F.col("slot") / F.col("blocks")), F.lit(seed))
    slots = slots.select(
        "source_no",
        "slot",
        F.pmod(F.xxhash64("source_no", "slot", F.lit(seed)), "shards").alias("shard"),
        _scattered(F.col("slot") % F.col("blocks"), F.col("blocks"), turn).alias("block"),
        # The last slot of a source only takes what is missing to the target.
        F.least("length", F.round("target").cast("long") - F.col("slot") * F.col("length")).alias("limit"),
    )
    spans = placed.where("size > 0").alias("p").join(sources.alias("s"), F.col("p.source").eqNullSafe(F.col("s.source")))
    first, last = F.floor(F.col("start") / F.col("length")), F.floor((F.col("start") + F.col("size") - 1) / F.col("length"))
    pieces = spans.select("doc_id", "source_no", "start", "size", "length", F.explode(F.sequence(first, last)).alias("block"))
    at = F.greatest("start", F.col("block") * F.col("length"))
    pieces = pieces.select(
        "doc_id", "source_no", "start", "block", (at - F.col("start")).alias("skip"), (at - F.col("block") * F.col("length")).alias("in_block"),
        (F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * F.col("length")) - at).alias("words"),
    )
    taken = F.least("words", F.col("limit") - F.col("in_block"))
    # Spark takes the slots for as small as the table of sources they come from, and would broadcast them.
    mix = slots.hint("merge").join(pieces, ["source_no", "block"]).withColumn("taken", taken).where("taken > 0")
    return sources, mix.select("shard", "source_no", "slot", "doc_id", "start", "skip", "taken")


def mixed_documents(docs: DataFrame, weights: list[float], **options) -> DataFrame:
    """The mix as documents: each keeps its columns, and its text is what the mix takes of it.

    Words keep the white space before them; a passage taken twice stands twice. A document
    of which nothing is taken is left out. Expects columns ``doc_id``, ``source`` and
    ``text``; ``n_chars`` is brought up to date where it exists. Ids should be unique.
    """

    def drawn() -> DataFrame:
        _, mix = mix_sources(place_documents(docs, "doc_id", "source", "text"), weights, **options)
        return mix.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("shard", "slot", "skip", "taken"))).alias("mix_parts"))

    parts = stored_result("parts", drawn)
    words = F.regexp_extract_all("text", F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))
    # The words go through a one-element array, so that they are split once and not per part.
    pieces = F.transform(F.array(words), lambda w: F.transform("mix_parts", lambda p: F.array_join(F.slice(w, p["skip"] + 1, p["taken"]), "")))
    mixed = docs.join(parts, "doc_id").withColumn("text", F.array_join(pieces[0], "\n")).drop("mix_parts")
    mixed = mixed.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else mixed
    return mixed.select(*docs.columns)


def run_source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words a mix of one and a half times the corpus takes of each document."""
    placed = place_documents(read_documents(spark, sf_dir, "doc_id", "source", "text"), "doc_id", "source", "text")
    sources, mix = mix_sources(placed, [3, 1, 2])
    # A document with words is known by where it starts in its source.
    taken = mix.groupBy("source_no", "start").agg(F.sum("taken").alias("taken"))
    rows = placed.alias("p").join(sources.alias("s"), F.col("p.source").eqNullSafe(F.col("s.source")))
    rows = rows.select("doc_id", "size", "source_size", "target", "source_no", F.when(F.col("size") > 0, F.col("start")).alias("start"))
    return rows.join(taken, ["source_no", "start"], "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )

"""Connected components of a link table, by rounds of joins and grouped minimums."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstar.llm.tables import stored


def _large_star(links: DataFrame) -> DataFrame:
    # Every node hands its smallest neighbour to its larger neighbours.
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    # Every node hands its smallest neighbour to its smaller neighbours and itself; a > b holds.
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """One row (``id``, ``component_id``) per linked id: the smallest id reachable from it.

    ``links`` has two columns of ids in any order; loops and repeated rows do no harm, a
    link with a null end is left out, and no links give no rows. Rounds alternate until
    the table stops changing, which takes about the logarithm of the longest chain.
    """
    x, y = (F.col(c) for c in links.columns[:2])
    now = stored(links.select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b")).where(x != y).distinct(), "links")
    print_of = lambda df: df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    before, after = None, print_of(now)
    while before != after:
        now = stored(_small_star(_large_star(now)), "links")
        before, after = after, print_of(now)
    return now.select(F.col("a").alias("id"), F.col("b").alias("component_id")).union(
        now.select("b", "b").distinct()
    )

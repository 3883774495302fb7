"""Pick one row per key by an ordering, as an aggregate (skew-safe, combines map-side)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def best_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[Column],
    values: Sequence[str],
    pick: str = "max",
) -> DataFrame:
    """One row per key: the values of the row with the greatest (or least) ``order``.

    ``order`` is compared as a struct, field by field, with null lowest. Ties beyond
    ``order`` are broken by the values themselves, so the choice is deterministic.
    """
    ordered = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(v) for v in values])
    agg = F.max(ordered) if pick == "max" else F.min(ordered)
    return df.groupBy(*key).agg(agg.alias("_best")).select(
        *key, *[F.col("_best")[v].alias(v) for v in values]
    )

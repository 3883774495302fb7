"""Limits, pages and top-k.

* ``first_rows`` is a global top-n (``TakeOrderedAndProject``: each task keeps n rows).
* ``paginate`` is skip-and-limit over a stable order; a task keeps offset + size rows,
  so deep pages cost more.
* ``top_k_per_group`` ranks inside groups in two stages so a hot group never sorts in
  one task: first within (group, salt) slices, then among the few survivors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_rows(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows in the given order (all rows if fewer)."""
    return df.orderBy(*order).limit(n)


def ranked_first_rows(df: DataFrame, order: Sequence[Column], n: int, rank: str = "rank") -> DataFrame:
    """The first ``n`` rows with their rank 1..n. The window sees at most n rows."""
    head = first_rows(df, order, n)
    return head.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def paginate(df: DataFrame, order: Sequence[Column], page: int, size: int) -> DataFrame:
    """Page ``page`` (from 1) of ``size`` rows in the given order.

    A page at or below 0 is page 1; size 0 means every row; a negative size is an error.
    """
    if size < 0:
        raise ValueError("page size must not be negative")
    ordered = df.orderBy(*order)
    if size == 0:
        return ordered
    page = max(page, 1)
    return ordered.offset((page - 1) * size).limit(size)


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank: str = "rank",
    salt_by: Sequence[str] | None = None,
    slices: int = 64,
) -> DataFrame:
    """The first ``k`` rows of each group in the given (total) order, ranked 1..k.

    Rows are first ranked within (group, slice), where the slice is a hash of
    ``salt_by`` columns; only the k best of each slice survive, so the second ranking
    sees at most ``k * slices`` rows per group. The result is exact.
    """
    salt_cols = list(salt_by) if salt_by else [c for c in df.columns if c not in group]
    sliced = df.withColumn("_slice", F.pmod(F.xxhash64(*salt_cols), F.lit(slices)))
    first = Window.partitionBy(*group, "_slice").orderBy(*order)
    survivors = (
        sliced.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k).drop("_r", "_slice")
    )
    final = Window.partitionBy(*group).orderBy(*order)
    return survivors.withColumn(rank, F.row_number().over(final).cast("int")).where(F.col(rank) <= k)

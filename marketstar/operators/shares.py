"""Grouped counts and each group's share of the total.

The total is the sum of the group counts, taken as a scalar subquery over the grouped
result: no join, no unpartitioned window, and the input is aggregated (partial, then
final) before anything else. A hot group costs nothing extra: counts combine map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def grouped_count(df: DataFrame, key: str, counted: str | None = None, name: str = "n") -> DataFrame:
    """Per group of ``key`` (null is a group): non-null values of ``counted``, or rows."""
    measure = F.count(F.col(counted)) if counted else F.count(F.lit(1))
    return df.groupBy(key).agg(measure.alias(name))


def percent_of(part: Column, total: Column) -> Column:
    """100 * part / total as an unrounded double; null (no error) when total is 0."""
    return F.try_divide(part.cast("double") * F.lit(100.0), total)


def share_of_total(df: DataFrame, key: str, counted: str | None = None, name: str = "perc") -> DataFrame:
    """Each group's percentage of all counted values; an empty input gives no rows."""
    grouped = grouped_count(df, key, counted, "_n")
    total = grouped.agg(F.sum("_n")).scalar()
    return grouped.select(F.col(key), percent_of(F.col("_n"), total).alias(name))


def largest_first(df: DataFrame, measure: str, key: str) -> DataFrame:
    """Sort by ``measure`` descending, ties by ``key`` ascending with null first."""
    return df.orderBy(F.col(measure).desc(), F.col(key).asc_nulls_first())

"""Entity exports: Parquet tables or headered CSV files bound to declared schemas.

A dataset folder holds one export per entity, named after the entity. Parquet exports
are read with column pruning and cast to the declared types; CSV exports are read with
the declared schema, and a header that differs from the declared columns (names or
order) fails the job instead of silently binding columns by position.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstar.schemas import ENTITIES, Entity


def _entity(entity: str | Entity) -> Entity:
    return ENTITIES[entity] if isinstance(entity, str) else entity


def conform(df: DataFrame, entity: str | Entity) -> DataFrame:
    """Select the declared columns in declared order, cast to the declared types."""
    e = _entity(entity)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in e.schema.fields])


def read_export(spark: SparkSession, dataset_dir: str, entity: str | Entity) -> DataFrame:
    """Read ``<dataset_dir>/<entity>.parquet`` as the entity's declared schema."""
    e = _entity(entity)
    return conform(spark.read.parquet(f"{dataset_dir.rstrip('/')}/{e.name}.parquet"), e)


def read_table(spark: SparkSession, dataset_dir: str, name: str) -> DataFrame:
    """Read ``<dataset_dir>/<name>.parquet`` as stored (for tables without a declared entity)."""
    return spark.read.parquet(f"{dataset_dir.rstrip('/')}/{name}.parquet")


def table_files(dataset_dir: str, name: str) -> str:
    """Path of ``<dataset_dir>/<name>.parquet`` for streams, be it one file or a folder of part files.

    A stream takes a plain path for a folder, so the path is written as a pattern that only the table fits.
    """
    return f"{dataset_dir.rstrip('/')}/{name}.parque[t]"


def csv_reader(spark: SparkSession, entity: str | Entity, multi_line: bool = False):
    """A CSV reader bound to the entity's schema.

    ``enforceSchema=False`` checks the header against the declared column names and
    order; ``FAILFAST`` turns a malformed record into an error. Quotes escape by
    doubling. ``multi_line`` is needed for free text with line breaks (such files
    cannot be split, so enable it only per entity that needs it).
    """
    e = _entity(entity)
    return (
        spark.read.schema(e.schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("encoding", "UTF-8")
    )


def read_csv_export(
    spark: SparkSession, path: str, entity: str | Entity, multi_line: bool = False
) -> DataFrame:
    """Read one entity's headered CSV export (a file or a folder of files)."""
    return csv_reader(spark, entity, multi_line).csv(path)


# Entities whose free text may hold quoted line breaks.
MULTI_LINE_ENTITIES = frozenset({"market_reviews"})


def export_file_name(entity: str | Entity) -> str:
    """File name of an entity's CSV export inside a dataset folder."""
    return f"{_entity(entity).name}.csv"


def read_csv_dataset(
    spark: SparkSession, folder: str, entities: Iterable[str] | None = None
) -> dict[str, DataFrame]:
    """Open every entity's CSV export of a folder with its declared schema."""
    names = list(entities) if entities is not None else list(ENTITIES)
    return {
        name: read_csv_export(
            spark,
            f"{folder.rstrip('/')}/{export_file_name(name)}",
            name,
            multi_line=name in MULTI_LINE_ENTITIES,
        )
        for name in names
    }


def record_count(df: DataFrame) -> Column:
    """Number of records, counted over every column.

    A CSV scan checks the file header only for the columns it parses, and Catalyst
    turns a count of a never-null value into ``count(1)``, which parses none. The
    length of all fields joined is never -1, but the optimizer cannot know that, so
    every column is parsed and every file's header is checked.
    """
    joined = F.concat_ws("\u0001", *[F.col(c).cast("string") for c in df.columns])
    return F.count(F.nullif(F.length(joined), F.lit(-1)))


def rows_per_entity(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per entity with the number of records read for it.

    Each count is a partial aggregate inside its own scan; the per-entity rows are
    combined with ``unionByName``, so the scans run as parallel stages of one job.
    """
    parts = [
        df.agg(record_count(df).alias("row_count")).select(F.lit(name).alias("entity"), F.col("row_count"))
        for name, df in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out

"""Landing folders: reading one file by its exact name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstar.schemas import ENTITIES, Entity
from marketstar.sources.exports import csv_reader


def select_landing_file(
    spark: SparkSession,
    folder: str,
    file_name: str,
    entity: str | Entity,
    source_column: str = "source_file",
) -> DataFrame:
    """Rows of ``folder/file_name`` only, read with the entity's declared schema.

    ``pathGlobFilter`` keeps the exact name and ``recursiveFileLookup=false`` keeps
    plain subfolders out; ``_metadata.file_path`` records where each row came from.
    """
    e = ENTITIES[entity] if isinstance(entity, str) else entity
    df = (
        csv_reader(spark, e)
        .option("pathGlobFilter", _glob_literal(file_name))
        .option("recursiveFileLookup", False)
        .csv(folder)
    )
    return df.select(*e.columns, F.col("_metadata.file_path").alias(source_column))


def _glob_literal(name: str) -> str:
    # Escape glob metacharacters so the filter matches the name exactly.
    out = []
    for ch in name:
        out.append(f"[{ch}]" if ch in "*?[]{}\\" else ch)
    return "".join(out)

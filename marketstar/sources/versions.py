"""Parquet tables whose contents change in one step.

Rows are written to new folders first, and a small file that lists the table's folders is
added last. Readers follow the newest such file, so they see the old rows or the new ones,
and a failed write leaves the table as it was. A table may be kept in parts by a key; then
replacing some keys' rows rewrites only the parts that hold them.

One writer at a time. Folders that no list names any more are left in place for readers that
still use them.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DATA, COMMITS, PART = "_data", "_commits", "table_part"


def _list(spark: SparkSession, folder: str) -> list[str]:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in files.listStatus(path)] if files.exists(path) else []


def _newest(spark: SparkSession, path: str) -> dict | None:
    numbers = [int(name[:-5]) for name in _list(spark, f"{path}/{COMMITS}") if name.endswith(".json") and name[0].isdigit()]
    if not numbers:
        return None
    text = spark.read.text(f"{path}/{COMMITS}/{max(numbers)}.json", wholetext=True).first()[0]
    return {"number": max(numbers), **json.loads(text)}


def _commit(spark: SparkSession, path: str, number: int, state: dict) -> None:
    # A file appears under its final name only once it is complete.
    draft, final = (spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{COMMITS}/{name}.json") for name in (f"_{uuid.uuid4().hex}", number))
    files = final.getFileSystem(spark._jsc.hadoopConfiguration())
    out = files.create(draft)
    out.write(json.dumps(state).encode())
    out.close()
    if files.exists(final) or not files.rename(draft, final):
        raise RuntimeError(f"another writer has changed {path}")


def _part(state: dict) -> Column:
    # With the hash that shuffles use, rows dealt by the key have each part in one task. Older tables use another.
    number = F.hash(state["key"]) if state.get("as_shuffled") else F.xxhash64(state["key"])
    return F.pmod(number, F.lit(state["parts"])).cast("int")


def _write(df: DataFrame, path: str, state: dict, dealt: bool = False) -> list[str]:
    """Write rows to a new folder; returns the folders that hold them."""
    folder = uuid.uuid4().hex[:12]
    if state["key"] is None:
        df.write.parquet(f"{path}/{DATA}/{folder}")
        return [folder]
    # Rebalanced by part, each part has few files, and a large one is still written by several tasks.
    rows = df.withColumn(PART, _part(state))
    rows = rows if dealt else rows.hint("rebalance", PART)
    rows.write.partitionBy(PART).parquet(f"{path}/{DATA}/{folder}")
    return [f"{folder}/{name}" for name in _list(df.sparkSession, f"{path}/{DATA}/{folder}") if name.startswith(PART)]


def is_versioned(spark: SparkSession, path: str) -> bool:
    return _newest(spark, path) is not None


def replace_rows_of_table(df: DataFrame, path: str, key: str | None = None, parts: int | None = None) -> None:
    """Make ``df`` the table's contents; it may be read from the table itself.

    With a ``key`` the table is kept in ``parts`` parts, by default the session's shuffle partitions.
    """
    spark = df.sparkSession
    before = _newest(spark, path) or {"number": 0}
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    state = {"schema": df.schema.jsonValue(), "key": key, "parts": parts, "as_shuffled": True}
    _commit(spark, path, before["number"] + 1, {**state, "folders": _write(df, path, state)})


def add_rows(df: DataFrame, path: str) -> None:
    """Add rows to a table; columns that it lacks are added too."""
    spark, state = df.sparkSession, _newest(df.sparkSession, path)
    names = {f["name"] for f in state["schema"]["fields"]}
    state["schema"]["fields"] += [f for f in df.schema.jsonValue()["fields"] if f["name"] not in names]
    state["folders"] += _write(df, path, state)
    _commit(spark, path, state.pop("number") + 1, state)


def _touched_parts(keys: DataFrame, state: dict) -> list[str]:
    touched = {f"{PART}={r[0]}" for r in keys.select(_part(state)).distinct().collect()}
    return [folder for folder in state["folders"] if folder.split("/")[-1] in touched]


def rows_of_keys(spark: SparkSession, path: str, keys: DataFrame) -> DataFrame:
    """The rows whose key is among ``keys``, read from the parts that hold such keys."""
    state = _newest(spark, path)
    old = _touched_parts(keys, state)
    rows = _read(spark, path, state["schema"], old)
    return rows.join(keys, state["key"], "left_semi") if old else rows


def replace_rows_of_keys(df: DataFrame, path: str, keys: DataFrame, dealt: bool = False) -> None:
    """Put the rows of ``df`` in place of all rows whose key is among ``keys``.

    ``keys`` has the table's key as its only column, and holds every key of ``df``. Only the
    parts with such keys are read and written; without keys nothing is. ``dealt`` says that
    ``df`` comes dealt by the key, as after grouping by it; then it is written without a shuffle.
    """
    spark, state = df.sparkSession, _newest(df.sparkSession, path)
    key, number = state["key"], state.pop("number")
    if keys.isEmpty():
        return
    old = _touched_parts(keys, state)
    rows = _read(spark, path, state["schema"], old)
    rows = (rows.join(keys, key, "left_anti") if old else rows).unionByName(df)
    state["folders"] = [f for f in state["folders"] if f not in old] + _write(rows, path, state, dealt)
    _commit(spark, path, number + 1, state)


def _read(spark: SparkSession, path: str, schema: dict, folders: list[str]) -> DataFrame:
    schema = T.StructType.fromJson(schema)
    if not folders:
        return spark.createDataFrame([], schema)
    # Each folder is read as a table of its own, so that its name adds no column.
    reader = spark.read.schema(schema).option("recursiveFileLookup", True)
    return reader.parquet(*[f"{path}/{DATA}/{folder}" for folder in folders])


def read_newest(spark: SparkSession, path: str) -> DataFrame:
    """The table's current rows; later changes do not alter what this result reads."""
    state = _newest(spark, path)
    return _read(spark, path, state["schema"], state["folders"])

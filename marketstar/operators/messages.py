"""Decoding and checking topic messages.

A record is accepted when its value is a JSON object whose required id member is
present and not null. Rejected records keep their coordinates and a reason:

* ``no_value``     value is null, empty or only white space;
* ``not_object``   value is not a JSON object (JSON null, array, number, broken text);
* ``no_order_id``  the object lacks the id member or it is null.

Members are read as text: strings as given, other scalars as their JSON text. The
record key is not trusted; the payload's id is authoritative.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstar.functions.json import is_json_object, json_text_members
from marketstar.functions.text import has_visible_text
from marketstar.schemas import ORDER_FIELDS

REASON_NO_VALUE = "no_value"
REASON_NOT_OBJECT = "not_object"
REASON_NO_ID = "no_order_id"


def classify(records: DataFrame, fields: Sequence[str] = ORDER_FIELDS, id_field: str = "order_id") -> DataFrame:
    """Add ``payload`` (struct of text members) and ``reason`` (null when accepted)."""
    value = F.col("value")
    payload = json_text_members(value, fields)
    reason = (
        F.when(~has_visible_text(value), F.lit(REASON_NO_VALUE))
        .when(~is_json_object(value), F.lit(REASON_NOT_OBJECT))
        .when(payload[id_field].isNull(), F.lit(REASON_NO_ID))
    )
    return records.withColumn("payload", payload).withColumn("reason", reason)


def accepted(classified: DataFrame, fields: Sequence[str] = ORDER_FIELDS) -> DataFrame:
    """Accepted records with their payload members as top-level columns."""
    keep = [c for c in classified.columns if c not in ("payload", "reason")]
    return classified.where(F.col("reason").isNull()).select(
        *keep, *[F.col("payload")[f].alias(f) for f in fields]
    )


def rejected(classified: DataFrame) -> DataFrame:
    """Rejected records with their coordinates, key, value and reason."""
    return classified.where(F.col("reason").isNotNull()).select(
        "topic", "partition", "offset", "key", "value", "reason"
    )


def member_count(fields: Sequence[str]):
    """Number of non-null members among ``fields`` (columns of the current row)."""
    return sum((F.col(f).isNotNull().cast("int") for f in fields), F.lit(0))

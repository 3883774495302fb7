"""Pieces of the SQL (DuckDB dialect) that states the jobs' results.

Each job whose result SQL can state keeps that statement beside its code; the tests
run it over the same tables and compare. These helpers hold the parts several
statements share, so each rule is written once.
"""

from __future__ import annotations

# Text with no character outside white space (Unicode White_Space, as the jobs use).
BLANK = r"[\s\x0B\x{85}\p{Z}]*"

_TIMESTAMP_SHAPE = "\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}"


def strict_ts(expr: str) -> str:
    """Timestamp of text exactly ``yyyy-MM-dd HH:mm:ss`` naming a real time, else null."""
    return f"CASE WHEN regexp_full_match({expr}, '{_TIMESTAMP_SHAPE}') THEN try_strptime({expr}, '%Y-%m-%d %H:%M:%S') END"


def bad_ts(expr: str) -> str:
    """True when the text (null included) is not a strict timestamp."""
    return (
        f"(NOT coalesce(regexp_full_match({expr}, '{_TIMESTAMP_SHAPE}'), false) "
        f"OR try_strptime({expr}, '%Y-%m-%d %H:%M:%S') IS NULL)"
    )


def is_object(value: str = "value") -> str:
    """True when the text is one JSON object (not blank, valid, an object)."""
    return (
        f"{value} IS NOT NULL AND NOT regexp_full_match({value}, '{BLANK}') "
        f"AND json_valid({value}) AND json_type({value}) = 'OBJECT'"
    )


def accepted(id_member: str = "order_id", value: str = "value") -> str:
    """True when the record is accepted: one JSON object with a non-null id member."""
    return f"{is_object(value)} AND json_extract_string({value}, '$.{id_member}') IS NOT NULL"


# Why an order record is rejected, or null when it is accepted.
REJECT_REASON = f"""CASE
    WHEN value IS NULL OR regexp_full_match(value, '{BLANK}') THEN 'no_value'
    WHEN NOT json_valid(value) OR json_type(value) <> 'OBJECT' THEN 'not_object'
    WHEN json_extract_string(value, '$.order_id') IS NULL THEN 'no_order_id' END"""

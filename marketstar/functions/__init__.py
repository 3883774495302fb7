"""Column expressions shared by the jobs; all run inside the JVM (no Python UDFs)."""

from marketstar.functions.json import (
    is_json_object,
    json_object,
    json_text_members,
)
from marketstar.functions.text import has_visible_text, pad_zip_prefix, strip_unicode_space
from marketstar.functions.timestamps import days_between, hours_between, strict_timestamp

__all__ = [
    "days_between",
    "has_visible_text",
    "hours_between",
    "is_json_object",
    "json_object",
    "json_text_members",
    "pad_zip_prefix",
    "strict_timestamp",
    "strip_unicode_space",
]

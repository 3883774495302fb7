"""JSON envelopes and payload decoding with Spark's native JSON expressions.

Encoding uses ``to_json(struct(...))``: compact text, members in column order, null
columns left out. Decoding uses ``from_json`` with all-text fields, so a JSON string
member comes back as given and any other value as its JSON text, numbers digit for digit
as written; an absent or JSON-null member is null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"
STRICT = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": CORRUPT}


def json_object(columns: Sequence[str | Column]) -> Column:
    """Compact JSON object of the given columns; null columns are left out."""
    return F.to_json(F.struct(*[F.col(c) if isinstance(c, str) else c for c in columns]))


def is_json_object(value: Column | str) -> Column:
    """True when the whole text is one JSON object (not an array, scalar or JSON null).

    Spark's JSON readers stop after the first complete value and ignore what follows,
    so the text is also read as the first element of an array. Text that closes this
    array itself can't have both lengths that a single value gives. Single quotes and
    raw line breaks inside strings are not JSON.
    """
    v = F.col(value) if isinstance(value, str) else value
    length = lambda rest: F.json_array_length(F.concat(F.lit("["), v, F.lit(rest)))
    broken = F.from_json(v, text_schema([CORRUPT]), STRICT)[CORRUPT]
    single_value = (length(",0]") == 2) & (length(",0,0]") == 3) & broken.isNull()
    return F.coalesce(single_value & v.rlike(r"^[ \t\r\n]*\{"), F.lit(False))


def text_schema(names: Sequence[str]) -> T.StructType:
    """A struct of nullable text fields, used to read JSON members as text."""
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


# A number outside of strings, after everything since the last one; possessive groups keep the match iterative.
_NEXT_NUMBER = r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\[\s\S][^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+)'
_READ_AS_NUMBER = r'^(-?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?|"-?Infinity")$'


def json_text_members(value: Column | str, names: Sequence[str]) -> Column:
    """Struct of the named top-level members as text; absent or JSON-null members are null."""
    v = F.col(value) if isinstance(value, str) else value
    members = F.from_json(v, text_schema(names), STRICT)
    # The reader formats numbers anew, so they are read again as strings, which it leaves as they were sent.
    as_sent = F.from_json(F.regexp_replace(v, _NEXT_NUMBER, '$1"$2"'), text_schema(names), STRICT)
    text = lambda name: F.when(members[name].rlike(_READ_AS_NUMBER), as_sent[name]).otherwise(members[name])
    return F.struct(*[text(n).alias(n) for n in names])

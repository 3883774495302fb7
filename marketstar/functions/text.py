"""Text checks on free text and codes, expressed with JVM regular expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# (?U) makes \s match every Unicode white space character (Unicode White_Space),
# including CR, LF, tab, no-break and ideographic spaces.
_VISIBLE = r"(?U)\S"
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def has_visible_text(col: Column | str) -> Column:
    """True when the text holds a character that is not Unicode white space."""
    return F.coalesce(_c(col).rlike(_VISIBLE), F.lit(False))


def strip_unicode_space(col: Column | str) -> Column:
    """The text without leading and trailing Unicode white space."""
    return F.regexp_replace(_c(col), _EDGE_SPACE, "")


def pad_zip_prefix(col: Column | str, width: int = 5) -> Column:
    """Left-pad a zip prefix with zeros to ``width`` characters; longer text is kept."""
    c = _c(col)
    return F.when(F.char_length(c) >= width, c).otherwise(F.lpad(c, width, "0"))


# Accented letters of Portuguese (and neighbouring Latin-1 letters) and the plain
# letters they fold to, position by position.
ACCENTED = "áàâãäéèêëíìîïóòôõöúùûüçñÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇÑ"
PLAIN = "aaaaaeeeeiiiiooooouuuucnAAAAAEEEEIIIIOOOOOUUUUCN"


def fold_place_name(col: Column | str) -> Column:
    """A place name without edge white space, accents or case: ``' São Paulo'`` -> ``'sao paulo'``."""
    return F.lower(F.translate(strip_unicode_space(col), ACCENTED, PLAIN))

"""Text normalisation used to compare free-text values."""

from pyspark.sql import Column, functions as F

# Unicode-aware white space: (?U) makes \s match every Unicode space character.
_EDGE_WS = r"(?U)^\s+|\s+$"
_INNER_WS = r"(?U)\s+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c) -> Column:
    """Strip leading and trailing white space (Unicode)."""
    return F.regexp_replace(_col(c), _EDGE_WS, "")


def trim_lower(c, empty_as_null: bool = True) -> Column:
    """Trimmed, lower-cased text; empty text becomes null when asked."""
    out = F.lower(trim_ws(c))
    return F.when(out != "", out) if empty_as_null else out


def collapse_lower(c) -> Column:
    """Trimmed, inner white-space runs collapsed to one space, lower-cased."""
    return F.lower(F.regexp_replace(trim_ws(c), _INNER_WS, " "))

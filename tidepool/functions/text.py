"""Text clean-up applied to extracted cells and target-encoding fixes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space trimmed around cells: ASCII space, tab, CR, LF, vertical tab,
# form feed and the no-break space.
_EDGE_WS = "[ \\t\\r\\n\\x0B\\f\\u00A0]"


def clean_cell(c: Column) -> Column:
    """Line breaks (LF or CR LF) become one space, then outer white space goes.

    Inner runs of spaces stay; NULL stays NULL.
    """
    one_line = F.regexp_replace(c, "\\r?\\n", " ")
    return F.regexp_replace(one_line, f"^{_EDGE_WS}+|{_EDGE_WS}+$", "")


def coerce_latin1(c: Column) -> Column:
    """Every code point above U+00FF becomes one '?' (lossy, opt-in).

    Characters outside the Basic Multilingual Plane are one code point and
    also become a single '?'.
    """
    return F.regexp_replace(c, "[^\\x{00}-\\x{FF}]", "?")


def collapse_ws(c: Column) -> Column:
    """Runs of white space (no-break spaces included) become one space, trimmed."""
    return F.regexp_replace(F.regexp_replace(c, "[\\s\\u00A0]+", " "), "^ | $", "")

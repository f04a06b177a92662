"""Making header names unique, as array expressions evaluated per file.

Two conventions exist.  The main CSV loader keeps names as they are and
suffixes repeats with ``.1``, ``.2``; the typed and document readers trim
names, turn blanks into ``Column`` and suffix repeats with ``_1``, ``_2``.
Both pick the smallest suffix that is not yet taken by an earlier result, so
``a, a, a_1`` becomes ``a, a_1, a_1_1`` in underscore style.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import count
from typing import Optional

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidepool.functions.text import clean_cell


def _unique_name(acc: Column, name: Column, sep: str) -> Column:
    taken = lambda k: F.array_contains(acc, F.concat(name, F.lit(sep), k.cast("string")))
    free = F.array_min(F.filter(F.sequence(F.lit(1), F.size(acc) + 1), lambda k: ~taken(k)))
    return F.when(~F.array_contains(acc, name), name).otherwise(
        F.concat(name, F.lit(sep), free.cast("string"))
    )


def dedupe(names: Column, sep: str) -> Column:
    """Left-to-right renaming of repeats with ``<sep><smallest free k>``."""
    empty = F.array().cast("array<string>")
    return F.aggregate(
        names, empty, lambda acc, x: F.concat(acc, F.array(_unique_name(acc, x, sep)))
    )


def dot_names(names: Column) -> Column:
    """Main-loader style: untrimmed names, repeats get .1, .2, ..."""
    return dedupe(F.transform(names, lambda x: F.coalesce(x, F.lit(""))), ".")


def unique_names(names: Iterable[Optional[str]]) -> list[str]:
    """:func:`dot_names` of a plain list, for files that Python reads."""
    found: list[str] = []
    for name in (n or "" for n in names):
        free = (f"{name}.{k}" for k in count(1))
        found.append(name if name not in found else next(n for n in free if n not in found))
    return found


def underscore_names(names: Column, clean_breaks: bool = False) -> Column:
    """Typed/document-reader style: trimmed, blank -> Column, repeats _1, _2."""

    def tidy(x: Column) -> Column:
        t = clean_cell(x) if clean_breaks else F.regexp_replace(x, "^\\s+|\\s+$", "")
        return F.when(t.isNull() | (t == ""), F.lit("Column")).otherwise(t)

    return dedupe(F.transform(names, tidy), "_")


def spaces_to_underscores(name: str) -> str:
    """Output naming used by loaded destinations: each space becomes '_'."""
    return name.replace(" ", "_")

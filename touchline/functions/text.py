"""String normalisation used by staging, the channel dimension and profiling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_lower(col: Column | str) -> Column:
    """Remove leading and trailing space characters only, then lower-case.

    A tab or other white space stays part of the value, so ``'email\\t'``
    remains distinct from ``'email'``. NULL stays NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c))


def strip_lower(col: Column | str) -> Column:
    """Lower-case, then strip all leading and trailing white space (tabs, line breaks)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(F.lower(c), r"^\s+|\s+$", "")


def title_alnum(col: Column | str) -> Column:
    """Upper-case the first character of every run of letters and digits, lower-case the rest.

    Spark's ``initcap`` only splits on spaces; this splits on any character
    that is not a letter or digit, so ``'a-b c'`` becomes ``'A-B C'``.
    """
    c = F.col(col) if isinstance(col, str) else col
    lowered = F.lower(c)
    # Split into alternating runs, keeping separators, via a marker that
    # cannot occur in normalised channel text.
    marked = F.regexp_replace(lowered, r"([\p{L}\p{N}]+)", "\u0001$1\u0001")
    parts = F.split(marked, "\u0001")
    capped = F.transform(
        parts,
        lambda p: F.when(
            p.rlike(r"^[\p{L}\p{N}]"), F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30))
        ).otherwise(p),
    )
    return F.when(c.isNull(), F.lit(None)).otherwise(F.array_join(capped, ""))

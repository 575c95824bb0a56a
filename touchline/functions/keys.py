"""Hashed surrogate keys for dimensions and facts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands in for a NULL key part, so NULL and '' hash differently.
NULL_PART = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*cols: Column | str) -> Column:
    """Lower-case hex MD5 of the parts as text, joined by ``'-'``.

    Each part is cast to text and a NULL part becomes ``NULL_PART`` first,
    because ``concat_ws`` would otherwise skip it and shift the other parts.
    """
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(NULL_PART)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))

"""Text keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def branch_key(col: str | Column = "branch") -> Column:
    """Grouping key for a home branch: trimmed, inner white-space runs made one
    space, lower-cased; accents are kept. White space is Unicode's, so a
    no-break space counts too. NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    trimmed = F.regexp_replace(c, r"(?U)^\s+|\s+$", "")
    return F.lower(F.regexp_replace(trimmed, r"(?U)\s+", " "))

"""Tokenisation shared by indexing, search and near-duplicate detection.

A token is a maximal run of Unicode letters and digits, lower-cased; accents are kept and there
is no stemming and no stop-word list. The expression runs inside the JVM (Java regex), so
tokenising stays in whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def tokens(col: Column | str) -> Column:
    """Array of lower-cased tokens of a text column (empty array for null text)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_extract_all(F.lower(F.coalesce(c, F.lit(""))), F.lit(TOKEN_PATTERN), 0)


def joined_text(*cols: str) -> Column:
    """Columns joined by one space, a null part counting as empty."""
    return F.concat_ws(" ", *[F.coalesce(F.col(c), F.lit("")) for c in cols])

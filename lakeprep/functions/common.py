"""Small column helpers used across jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def norm_faculty(col: Column | str) -> Column:
    """Faculty tag trimmed and lower-cased; an empty tag becomes null."""
    c = F.lower(F.trim(F.col(col) if isinstance(col, str) else col))
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def url_host(col: Column | str) -> Column:
    """Lower-cased host of a URL, null when the URL has none."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.try_parse_url(c, F.lit("HOST")))


def epoch_seconds(time: Column) -> Column:
    """Seconds of a time without zone since 1970, exact to the microsecond."""
    return (time - F.lit("1970-01-01").cast("timestamp_ntz")).cast("interval second").cast("decimal(20,6)")


def monday_of(ts: Column | str) -> Column:
    """Monday 00:00 of the week holding ``ts`` (timestamp without zone)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_trunc("week", c).cast("timestamp_ntz")


def byte_length(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.octet_length(c).cast("bigint")


def sha256_hex(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.sha2(c, 256)

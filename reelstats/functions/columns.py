"""Scalar column functions.

Each function returns a ``Column`` built only from built-in Spark expressions,
so it stays inside whole-stage code generation and never calls Python per row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: ColumnOrName) -> Column:
    """True where a double is NULL or NaN (the two ways a score can be absent)."""
    c = _col(c)
    return c.isNull() | F.isnan(c)


def first_token(c: ColumnOrName, sep: str = "/") -> Column:
    """Text before the first ``sep`` (all of it when absent), untrimmed.

    NULL stays NULL, ``''`` and a leading separator give ``''``.  The separator
    is literal text, not a pattern.
    """
    return F.substring_index(_col(c), sep, 1)


def strip_space(c: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def split_tokens(c: ColumnOrName, sep: str = "/") -> Column:
    """Split a delimited list into trimmed, non-empty pieces (array of strings).

    NULL input gives NULL.
    """
    pieces = F.split(_col(c), re.escape(sep))
    trimmed = F.transform(pieces, strip_space)
    return F.filter(trimmed, lambda x: x != F.lit(""))


def decade_label(year: ColumnOrName) -> Column:
    """Year floored to a multiple of ten followed by ``s``: 1994 gives ``1990s``."""
    y = _col(year)
    return F.concat((F.floor(y / 10) * 10).cast("int").cast("string"), F.lit("s"))


def round_half_up(c: ColumnOrName, places: int) -> Column:
    """Round half away from zero to ``places`` decimals.

    The value first goes through ``decimal(28, 9)``, so a mean that summation
    order leaves a hair below a tie (6.8249999999) still rounds like the tie
    itself.  NaN and values too large for the decimal use plain ``round``.
    """
    c = _col(c)
    exact = F.round(c.try_cast("decimal(28,9)"), places).cast("double")
    return F.coalesce(exact, F.round(c, places))


def normalize_year(year: ColumnOrName, origin: int = 1950, scale: int = 100) -> Column:
    """Centuries since ``origin`` as a double; negative before it, never clamped."""
    return ((_col(year) - F.lit(origin)) / F.lit(scale)).cast("double")


def positive_count(c: ColumnOrName) -> Column:
    """The count as a double when it is positive, otherwise 1.0 (no logarithm)."""
    c = _col(c)
    return F.when(c > 0, c.cast("double")).otherwise(F.lit(1.0))


MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: ColumnOrName) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def display_cut(c: ColumnOrName, width: int) -> Column:
    """Cut a string longer than ``width`` characters to ``width - 3`` plus ``...``.

    Lengths count Unicode code points; line breaks count and are kept.
    """
    c = _col(c)
    keep = max(width - 3, 0)
    return F.when(F.char_length(c) > width, F.concat(F.substring(c, 1, keep), F.lit("..."))).otherwise(c)

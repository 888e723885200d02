"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension table is broadcast only when it has at most this many rows.
LOOKUP_BROADCAST_ROWS = 200_000


def sized_broadcast(lookup: DataFrame, max_rows: int = LOOKUP_BROADCAST_ROWS) -> DataFrame:
    """``lookup`` with a broadcast hint if a count shows it is small, else unchanged.

    The count runs on the lookup table alone.  Beyond the limit the join is left
    to the planner (a shuffle join, with adaptive skew handling).
    """
    if lookup.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(lookup)
    return lookup

"""Broadcast joins only behind a checked size bound.

Dimension tables such as schedules, zones and SLA policies are tiny and fixed,
but the library does not take that on trust: a side is broadcast only after a
bounded count (``limit(n + 1).count()``, which stops reading after ``n + 1``
rows) proves it small.  Otherwise the plain DataFrame is returned and Spark
plans an ordinary shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest number of rows the library will broadcast on its own initiative.
DEFAULT_BROADCAST_ROWS = 200_000


def row_count_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows, reading at most ``max_rows + 1``."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` if it is proven to hold at most ``max_rows`` rows, else ``df``."""
    return F.broadcast(df) if row_count_at_most(df, max_rows) else df

"""Joins of large tables with tables that are usually small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 500_000


def broadcast_if_small(table: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast where a count shows at most ``rows`` narrow rows; else let Spark shuffle.

    ``table`` should be materialised, as it is counted first.
    """
    return F.broadcast(table) if table.limit(rows + 1).count() <= rows else table

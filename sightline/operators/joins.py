"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Row bound under which a side may be shipped whole to every executor.
BROADCAST_MAX_ROWS = 200_000


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when a count proves it small.

    Beyond the bound the plain DataFrame is returned and Spark falls back to
    a shuffled join (or to AQE's own runtime size check).
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df

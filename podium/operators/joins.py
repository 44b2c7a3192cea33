"""Join helpers that keep the size of a broadcast side under control."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a curated dimension may have and still be broadcast to every task.
DIMENSION_BROADCAST_ROWS = 100_000


def broadcast_if_small(dim: DataFrame, max_rows: int = DIMENSION_BROADCAST_ROWS) -> DataFrame:
    """Mark a small dimension for broadcast after counting its rows.

    The count runs on the dimension only (a curated table of a few hundred
    rows), so it is cheap.  A dimension beyond the limit is joined as is and
    Spark picks a shuffle join for it.
    """
    return F.broadcast(dim) if dim.limit(max_rows + 1).count() <= max_rows else dim

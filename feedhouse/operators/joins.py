"""Join helpers that broadcast a side only after checking its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that is ever broadcast.  Metadata sides (files, layout
# columns, the months of one feed file) sit far below it; past it the join
# shuffles instead and adaptive execution splits skewed keys.
BROADCAST_MAX_ROWS = 100_000


def local_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` computed once and held as a local table when it has at most ``max_rows``
    rows, else ``df`` itself.  Reads at most ``max_rows + 1`` rows.

    Spark filters and projects a local table while planning, so later steps on it
    start no job."""
    rows = df.limit(max_rows + 1).toArrow()
    if rows.num_rows > max_rows:
        return df
    return df.sparkSession.createDataFrame(rows, df.schema)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """A broadcast copy of ``df`` when it has at most ``max_rows`` rows, else ``df``
    itself (the join then shuffles).  A small side is computed once, by the check - the
    same trip through the driver that a broadcast makes anyway."""
    kept = local_if_small(df, max_rows)
    return df if kept is df else F.broadcast(kept)

"""Cheap whole-history estimates over the stored table.

All of them are partial-then-final aggregates: each task folds its rows into a
small sketch (a HyperLogLog++ register set, a quantile summary, a per-key
count), and only sketches cross the shuffle, so a hot key costs no more than a
cold one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, keys: list[str], value: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-NULL ``value`` per key (HyperLogLog++, relative
    standard deviation ``rsd``; counts below a few hundred are near exact)."""
    return df.groupBy(*keys).agg(F.approx_count_distinct(value, rsd).cast("double").alias("estimate"))


def approx_quantiles(df: DataFrame, keys: list[str], value: str, qs: list[float], accuracy: int = 10_000) -> DataFrame:
    """Quantiles of ``value`` per key, each within rank error ``1/accuracy`` of
    the group size, plus the exact group size ``n``."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.col(value).cast("double"), qs, accuracy).alias("q"),
    )


def heavy_hitters(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Keys holding at least ``min_share`` of all rows, with their exact share.
    NULL is a key of its own.  The per-key counts are combined map-side; the
    total is a row count, which a Parquet scan answers without reading columns."""
    total = df.count()
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    if total == 0:
        return counts.select(key, F.lit(0.0).alias("share_est")).filter(F.lit(False))
    shares = counts.select(key, (F.col("n") / F.lit(float(total))).alias("share_est"))
    return shares.filter(F.col("share_est") >= min_share)

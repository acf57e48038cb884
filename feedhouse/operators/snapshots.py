"""Comparing full extracts: added, removed and changed keys, churn over a series
of extracts, and type-2 version histories.

An extract is a set of parsed rows with a key column.  A key's record set in an
extract is its distinct rows; two extracts differ for a key when the record
sets differ.  All comparisons are aggregations over the tagged union of the
extracts (no joins between extracts and no pairs of rows), so a key that holds
a third of all rows still costs one pre-aggregated group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _changes(tagged: DataFrame, key: str, cols: list[str], pair_cols: list[str]) -> DataFrame:
    """``tagged`` holds ``pair_cols``, flags ``__old``/``__new`` and the row
    columns; returns ``pair_cols, key, change`` for keys whose sets differ."""
    rows = tagged.groupBy(*pair_cols, *cols).agg(F.max("__old").alias("o"), F.max("__new").alias("n"))
    per_key = rows.groupBy(*pair_cols, key).agg(
        F.max("o").alias("in_old"),
        F.max("n").alias("in_new"),
        F.max(F.when(F.col("o") != F.col("n"), 1).otherwise(0)).alias("differs"),
    )
    change = (
        F.when((F.col("in_old") == 1) & (F.col("in_new") == 1), "changed")
        .when(F.col("in_new") == 1, "added")
        .otherwise("removed")
    )
    return per_key.filter(F.col("differs") == 1).select(*pair_cols, key, change.alias("change"))


def snapshot_diff(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """``key, change`` ('added', 'removed' or 'changed') for every key whose record
    set differs between two extracts with the same columns."""
    cols = old.columns
    tagged = old.select(*cols, F.lit(1).alias("__old"), F.lit(0).alias("__new")).unionByName(
        new.select(*cols, F.lit(0).alias("__old"), F.lit(1).alias("__new"))
    )
    return _changes(tagged.withColumn("__pair", F.lit(0)), key, cols, ["__pair"]).drop("__pair")


def consecutive_diffs(extracts: DataFrame, key: str, cols: list[str], last_seq: int, seq: str = "seq") -> DataFrame:
    """Diffs of every extract against the one before it, all at once.

    ``extracts`` holds a sequence number ``seq`` (1 .. ``last_seq``) and the row
    columns.
    Each row takes part twice, as NEW in pair ``seq`` and as OLD in pair
    ``seq + 1``; returns ``pair, key, change`` where pair is NEW's seq."""
    as_new = extracts.select(F.col(seq).alias("pair"), *cols, F.lit(0).alias("__old"), F.lit(1).alias("__new"))
    as_old = extracts.select((F.col(seq) + 1).alias("pair"), *cols, F.lit(1).alias("__old"), F.lit(0).alias("__new"))
    tagged = as_new.filter(F.col("pair") > 1).unionByName(as_old.filter(F.col("pair") <= F.lit(last_seq)))
    return _changes(tagged, key, cols, ["pair"])


def version_history(
    extracts: DataFrame, key: str, cols: list[str], order_cols: list[str], time_col: str
) -> DataFrame:
    """Type-2 history: one row per run of extracts in which a key keeps one state.

    A key's state in an extract is its smallest distinct row (columns compared
    in order, as text).  Extracts without the key are skipped for it.  Returns
    ``key, valid_from, valid_to`` and the state columns; valid_to is the time of
    the key's next extract with another state, NULL for the current version.
    """
    state_cols = [c for c in cols if c != key]
    states = extracts.groupBy(key, *order_cols).agg(F.min(F.struct(*state_cols)).alias("state"))
    w = Window.partitionBy(key).orderBy(*order_cols)
    starts = states.withColumn("prev", F.lag("state").over(w)).filter(
        F.col("prev").isNull() | (F.col("prev") != F.col("state"))
    )
    w2 = Window.partitionBy(key).orderBy(*order_cols)
    return starts.select(
        key,
        F.col(time_col).alias("valid_from"),
        F.lead(time_col).over(w2).alias("valid_to"),
        *[F.col(f"state.{c}").alias(c) for c in state_cols],
    )

"""The table left by applying many files' restatements in arrival order,
computed in one parallel pass.

Applying restatements one after another leaves, for every month, the rows of
the last applied file that holds the month (or the stored rows when no file
holds it), plus every row without a date from the base and from every file.
That is a "latest writer per month" question: find each month's winning file
with one small aggregate, then keep the winners' rows with a broadcast semi
join.  No file waits for another and nothing is replayed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.functions.periods import month_key
from feedhouse.operators.joins import broadcast_if_small
from feedhouse.operators.landing import ARRIVAL_ORDER
from feedhouse.operators.periods import MAX_LITERAL_MONTHS, in_months


def month_winners(
    records: DataFrame, files: DataFrame, date_col: str = "TransactionDate", order: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """``period, file_id``: for each month held by some file, the file that comes
    last in ``order`` (arrival order).  ``records`` carries ``file_id``; ``files`` has
    one row per file with ``file_id`` and the columns of ``order``."""
    return last_writers(held_months(records, date_col), files, order)


def held_months(records: DataFrame, date_col: str = "TransactionDate") -> DataFrame:
    """``file_id, period``: the months each file holds, NULL for rows without a date."""
    return records.select("file_id", month_key(date_col).alias("period")).distinct()


def last_writers(held: DataFrame, files: DataFrame, order: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """:func:`month_winners` from the months that each file holds."""
    held = held.filter(F.col("period").isNotNull())
    held = held.join(broadcast_if_small(files.select("file_id", *(c for c in order if c != "file_id"))), "file_id")
    return held.groupBy("period").agg(F.max_by("file_id", F.struct(*order)).alias("file_id"))


def replay_restatements(
    base: DataFrame | None,
    records: DataFrame,
    files: DataFrame,
    columns: list[str],
    date_col: str = "TransactionDate",
    order: Sequence[str] = ARRIVAL_ORDER,
    winners: DataFrame | None = None,
) -> DataFrame:
    """The table after applying every file of ``records`` in ``order`` (arrival order)
    to ``base`` (None for an empty table).  Returns ``columns`` in order.

    The records are read twice: once for the small table of winning files, once
    to keep the winners' rows and every no-date row (a broadcast left join and a
    filter).  ``winners`` saves the first read if :func:`month_winners` of the same files
    is at hand.  The stored rows of months no file holds are a date-range filter."""
    winners = broadcast_if_small(month_winners(records, files, date_col, order) if winners is None else winners)
    period = month_key(date_col)
    recs = records.withColumn("__period", period)
    win = winners.select(F.col("period").alias("__period"), F.col("file_id").alias("__winner"))
    kept = recs.join(win, "__period", "left").filter(
        F.col("__period").isNull() | (F.col("file_id") == F.col("__winner"))
    )
    out = kept.select(*columns)
    if base is not None:
        months = sorted(r[0] for r in winners.select("period").collect())
        if len(months) <= MAX_LITERAL_MONTHS:
            survivors = base.filter(F.col(date_col).isNull() | ~in_months(date_col, months))
        else:
            survivors = base.join(winners.select(F.col("period").alias("__p")), period == F.col("__p"), "left_anti")
        out = survivors.select(*columns).unionByName(out)
    return out

"""Calendar-month restatement as pure DataFrame operations.

A restatement from a batch of incoming rows removes every stored row whose month
(``yyyyMM`` of the date column) occurs among the batch's non-NULL dates, then
appends the whole batch by position.  Rows with a NULL date never match a
month, so they are never removed and a reload repeats them.

The months of one batch are few, so the membership tests below are date-range
predicates on the stored table: they reach the Parquet scan, the table is read
once and never shuffled.  A batch with thousands of months falls back to a
semi or anti join against the broadcast months.
"""

from __future__ import annotations

from calendar import monthrange

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedhouse.functions.periods import month_key
from feedhouse.operators.joins import broadcast_if_small


def distinct_periods(df: DataFrame, date_col: str = "TransactionDate") -> DataFrame:
    """The distinct months of a batch as ``period``, with one NULL row if any date
    is NULL (a partial and a final hash aggregate)."""
    return df.select(month_key(date_col).alias("period")).distinct()


# Past this many months the membership test is a broadcast join instead of a
# literal predicate; one feed file holds a handful.
MAX_LITERAL_MONTHS = 2_000


def batch_months(incoming: DataFrame, date_col: str = "TransactionDate") -> list[str] | None:
    """The batch's non-NULL months as a sorted list, or None when there are too
    many to inline."""
    rows = (
        distinct_periods(incoming, date_col)
        .filter(F.col("period").isNotNull())
        .limit(MAX_LITERAL_MONTHS + 1)
        .collect()
    )
    if len(rows) > MAX_LITERAL_MONTHS:
        return None
    return sorted(r[0] for r in rows)


def in_months(date_col: str, months: list[str]) -> Column:
    """``date_col`` falls in one of the months, as date ranges: the predicate
    reaches the Parquet scan, so row groups outside those months are skipped."""
    if not months:
        return F.lit(False)
    c = F.col(date_col)
    cond = None
    for m in months:
        year, month = m[:4], m[4:6]
        days = (f"{year}-{month}-{day:02}" for day in (1, monthrange(int(year), int(month))[1]))
        first, last = (F.lit(day).cast("date") for day in days)
        term = (c >= first) & (c <= last)
        cond = term if cond is None else cond | term
    return cond


def _months(incoming: DataFrame, date_col: str) -> DataFrame:
    months = distinct_periods(incoming, date_col).filter(F.col("period").isNotNull())
    return broadcast_if_small(months.withColumnRenamed("period", "__period"))


def rows_in_periods(
    base: DataFrame, incoming: DataFrame, date_col: str = "TransactionDate", months: list[str] | None = None
) -> DataFrame:
    """Stored rows a restatement deletes: those in a month of the batch.
    ``months`` may pass the batch's months when the caller already has them."""
    months = batch_months(incoming, date_col) if months is None else months
    if months is not None:
        return base.filter(in_months(date_col, months))
    return base.join(_months(incoming, date_col), month_key(F.col(date_col)) == F.col("__period"), "left_semi")


def rows_outside_periods(
    base: DataFrame, incoming: DataFrame, date_col: str = "TransactionDate", months: list[str] | None = None
) -> DataFrame:
    """Stored rows that survive: NULL dates and months the batch does not hold.
    The stored table is filtered in place (no join, no shuffle), and its columns
    keep their order."""
    months = batch_months(incoming, date_col) if months is None else months
    if months is not None:
        return base.filter(F.col(date_col).isNull() | ~in_months(date_col, months))
    return base.join(_months(incoming, date_col), month_key(F.col(date_col)) == F.col("__period"), "left_anti")


def align_by_position(incoming: DataFrame, like: DataFrame) -> DataFrame:
    """Rename ``incoming``'s columns to ``like``'s by position, after checking that
    arity and types agree (what an insert by position requires)."""
    a, b = incoming.schema.fields, like.schema.fields
    if len(a) != len(b):
        raise ValueError(f"Column count differs: {len(a)} incoming, {len(b)} stored")
    for i, (x, y) in enumerate(zip(a, b), start=1):
        if x.dataType != y.dataType:
            raise ValueError(
                f"Type differs at position {i}: {x.name} {x.dataType.simpleString()} "
                f"vs {y.name} {y.dataType.simpleString()}"
            )
    return incoming.toDF(*like.columns)


def restate_periods(
    base: DataFrame, incoming: DataFrame, date_col: str = "TransactionDate", months: list[str] | None = None
) -> DataFrame:
    """The table a restatement leaves: the survivors, then every incoming row
    matched by position.  Duplicates stay and nothing is sorted."""
    return rows_outside_periods(base, incoming, date_col, months).union(align_by_position(incoming, base))

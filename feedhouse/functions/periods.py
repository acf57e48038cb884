"""Calendar-month keys.  A period is the 'yyyyMM' text of a date; it is the unit a
restatement replaces."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_key(c) -> Column:
    """'yyyyMM' of a DATE column, NULL for NULL.  Works on dates only, so the
    session time zone cannot move a row to another month."""
    return F.date_format(_col(c), "yyyyMM")


def month_index(c) -> Column:
    """Months since year 0 for a DATE column: year * 12 + month - 1."""
    c = _col(c)
    return F.year(c) * 12 + F.month(c) - 1


def key_index(key) -> Column:
    """Months since year 0 for a 'yyyyMM' key."""
    key = _col(key)
    return F.substring(key, 1, 4).cast("int") * 12 + F.substring(key, 5, 2).cast("int") - 1


def index_key(idx) -> Column:
    """'yyyyMM' key from a month index (inverse of :func:`key_index`)."""
    idx = _col(idx)
    return F.format_string("%04d%02d", F.floor(idx / 12).cast("int"), (idx % 12 + 1).cast("int"))


def months_between_keys(earlier, later) -> Column:
    """Whole calendar months from one 'yyyyMM' key to another."""
    return key_index(later) - key_index(earlier)


def add_months_key(key, n) -> Column:
    """The 'yyyyMM' key n months after ``key``."""
    return index_key(key_index(key) + (_col(n) if not isinstance(n, int) else F.lit(n)))

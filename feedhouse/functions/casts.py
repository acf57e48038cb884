"""Lenient and strict casts for the typed columns of a delimited feed.

A lenient cast turns text that is not a value of the target type into NULL, the
way Spark casts behave with ANSI mode off, whatever the session's ANSI setting
is.  The accepted shapes are guarded by a regular expression first, so Spark's
wider cast grammar (such as six-digit years) cannot leak in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dates: yyyy, yyyy-m or yyyy-m-d (one- or two-digit month and day), the last
# optionally followed by a space or 'T' and anything after it.
DATE_PATTERN = r"^(\d{4}(-\d{1,2}(-\d{1,2})?)?)([ T].*)?$"
# Decimals: optional sign, digits with an optional point, optional exponent.
DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_date(c) -> Column:
    """Text to DATE; impossible dates and other shapes give NULL.

    '2024-2-1' -> 2024-02-01, '2024-02' -> 2024-02-01, '2024' -> 2024-01-01,
    '2024-02-10 12:00' -> 2024-02-10, '02/10/2024', '20240210', '2024-02-30' -> NULL.
    """
    c = _col(c)
    date_part = F.regexp_extract(c, DATE_PATTERN, 1)
    has_time = F.regexp_extract(c, DATE_PATTERN, 4) != F.lit("")
    full_date = F.regexp_extract(c, DATE_PATTERN, 3) != F.lit("")
    ok = c.rlike(DATE_PATTERN) & (~has_time | full_date)
    return F.when(ok, date_part.try_cast("date"))


def lenient_decimal(c, precision: int = 18, scale: int = 2) -> Column:
    """Text to DECIMAL(precision, scale), rounding half away from zero.

    '12.345' -> 12.35, '-5' -> -5.00, '2e1' -> 20.00; '$5.00', '1,200.00',
    '5.00-' and values too wide for the type give NULL.
    """
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast(f"decimal({precision},{scale})"))


def strict_date(c) -> Column:
    """Like :func:`lenient_date`, but a non-NULL cell that does not parse raises."""
    c = _col(c)
    parsed = lenient_date(c)
    return F.when(c.isNull(), F.lit(None).cast("date")).when(parsed.isNotNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit("not a date: "), c)).cast("date")
    )


def strict_decimal(c, precision: int = 18, scale: int = 2) -> Column:
    """Like :func:`lenient_decimal`, but a non-NULL cell that does not parse raises."""
    c = _col(c)
    dtype = f"decimal({precision},{scale})"
    parsed = lenient_decimal(c, precision, scale)
    return F.when(c.isNull(), F.lit(None).cast(dtype)).when(parsed.isNotNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit("not a decimal: "), c)).cast(dtype)
    )


def lenient_cast(c, target_type: str) -> Column:
    """Cast text to one of the mapping types: string, date, decimal(p,s), timestamp."""
    t = target_type.strip().lower().replace(" ", "")
    c = _col(c)
    if t == "string":
        return c.cast("string")
    if t == "date":
        return lenient_date(c)
    if t.startswith("decimal"):
        p, s = (int(x) for x in t[len("decimal(") : -1].split(","))
        return lenient_decimal(c, p, s)
    return c.try_cast(t)


def strict_cast(c, target_type: str) -> Column:
    """Cast text to a mapping type, raising on the first cell that does not parse."""
    t = target_type.strip().lower().replace(" ", "")
    c = _col(c)
    if t == "string":
        return c.cast("string")
    if t == "date":
        return strict_date(c)
    if t.startswith("decimal"):
        p, s = (int(x) for x in t[len("decimal(") : -1].split(","))
        return strict_decimal(c, p, s)
    return c.cast(t)

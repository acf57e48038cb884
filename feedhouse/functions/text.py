"""Text helpers: fixed-width fields, CSV cells and UTC calendar values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c) -> Column:
    """Remove leading and trailing U+0020 only; tabs and no-break spaces stay."""
    return F.trim(_col(c), F.lit(" "))


def fixed_field(line, start, end) -> Column:
    """Characters ``start``..``end`` (1-based, inclusive, in characters) of a line,
    trimmed of spaces.  Positions past the end of the line are absent, so a short
    or blank line gives '' rather than NULL."""
    start_c = start if isinstance(start, Column) else F.lit(int(start))
    end_c = end if isinstance(end, Column) else F.lit(int(end))
    return trim_spaces(F.substring(_col(line), start_c, end_c - start_c + 1))


# One cell of a comma-separated line: a double-quoted cell (which may hold
# commas) with optional spaces around it, or any run of non-comma characters.
CSV_CELL = r',( *"[^"]*" *|[^,]*)'


def csv_cells(line) -> Column:
    """Split a CSV line into an array of cells.

    Commas inside double quotes do not split; a quoted cell loses its quotes and
    keeps inner spaces; spaces around an unquoted cell are dropped; an empty
    cell is NULL.  Every line gives at least one cell.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), _col(line)), F.lit(CSV_CELL), 1)
    return F.transform(raw, _unquote)


def _unquote(cell: Column) -> Column:
    stripped = trim_spaces(cell)
    quoted = stripped.startswith('"') & stripped.endswith('"') & (F.length(stripped) >= 2)
    inner = F.substring(stripped, F.lit(2), F.length(stripped) - 2)
    return F.nullif(F.when(quoted, inner).otherwise(stripped), F.lit(""))


def header_names(line) -> Column:
    """Header cells of a CSV line, trimmed of spaces; empty names stay ''."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), _col(line)), F.lit(CSV_CELL), 1)
    return F.transform(raw, lambda cell: F.coalesce(_unquote(cell), F.lit("")))


def utc_date(ts) -> Column:
    """Calendar date of a TIMESTAMP in UTC, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def utc_month_start(ts) -> Column:
    """First day of the UTC calendar month of a TIMESTAMP."""
    return F.trunc(utc_date(ts), "month")

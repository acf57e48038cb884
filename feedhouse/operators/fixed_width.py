"""Fixed-width parsing.

Every field is characters Start..End of the line (1-based, inclusive, counted
in characters), trimmed of U+0020 spaces.  Values are never NULL: a short or
blank line gives ''.  Characters outside all fields are ignored.

* :func:`parse_fixed_width` - one file, one layout: one string column per
  layout column, in one projection (no per-field re-analysis, no name clash
  with the raw line).
* :func:`parse_long` - many files of many feeds at once: one row per line and
  layout column.  Each line is joined to its file's column list (one small row
  per file) and the list is exploded, so lines are never shuffled by feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.functions.text import fixed_field
from feedhouse.operators.joins import broadcast_if_small


def parse_fixed_width(lines: DataFrame, columns, line_col: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """``columns`` is an ordered list of ``(name, start, end)``; the raw line is
    dropped.  ``keep`` names input columns to carry in front (such as line_no)."""
    if not columns:
        raise ValueError("Layout file is empty")
    line = F.col(line_col)
    return lines.select(*keep, *[fixed_field(line, s, e).alias(n) for (n, s, e) in columns])


def file_columns(files: DataFrame, columns: DataFrame) -> DataFrame:
    """One row per file: ``file_id`` and the ordered array of its feed's layout
    columns (``ordinal, name, start_pos, end_pos``)."""
    per_feed = columns.groupBy("feed").agg(
        F.array_sort(F.collect_list(F.struct("ordinal", "name", "start_pos", "end_pos"))).alias("cols")
    )
    return files.select("file_id", "feed").join(per_feed, "feed").select("file_id", "feed", "cols")


def parse_long(lines: DataFrame, files: DataFrame, columns: DataFrame) -> DataFrame:
    """``file_id, line_no, ordinal, field_name, value`` for every line of ``files``
    and every column of its feed's layout."""
    per_file = broadcast_if_small(file_columns(files, columns))
    joined = lines.join(per_file, "file_id")
    exploded = joined.select("file_id", "line_no", "value", F.explode("cols").alias("c"))
    return exploded.select(
        "file_id",
        "line_no",
        F.col("c.ordinal").alias("ordinal"),
        F.col("c.name").alias("field_name"),
        fixed_field(F.col("value"), F.col("c.start_pos"), F.col("c.end_pos")).alias("value"),
    )

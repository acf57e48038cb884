"""Delimited feeds: header checks, column mapping and typed records.

Two shapes are supported:

* a file read with :func:`feedhouse.sources.scan_delimited` (one DataFrame, column
  names from its header) - :func:`require_column_count`,
  :func:`drop_trailing_column`, :func:`map_columns` and :func:`add_null_column`;
* many files held as lines (``file_id, line_no, line``) - :func:`header_check`
  and :func:`typed_records` parse every file at once, each with its own header.

A mapping row is ``position, source_header, target_column, target_type``; a row
without a source header becomes a typed NULL column.  Casts are lenient by
default (a bad cell becomes NULL) and raise with ``strict=True``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedhouse.functions.casts import lenient_cast, strict_cast
from feedhouse.functions.text import csv_cells, header_names, trim_spaces
from feedhouse.operators.joins import broadcast_if_small


@dataclass(frozen=True)
class MappingColumn:
    position: int
    source_header: str | None
    target_column: str
    target_type: str


@dataclass(frozen=True)
class Mapping:
    """A delimited feed's header-to-table mapping, in target position order."""

    columns: tuple[MappingColumn, ...]

    @staticmethod
    def from_table(column_mappings: DataFrame, feed: str | None = None) -> "Mapping":
        """Collect one feed's mapping rows.  The mapping table holds one row per
        target column and does not grow with the data."""
        df = column_mappings if feed is None else column_mappings.filter(F.col("feed") == feed)
        return Mapping.from_rows(df.select("position", "source_header", "target_column", "target_type").distinct().collect())

    @staticmethod
    def from_rows(rows) -> "Mapping":
        """From collected rows with position, source_header, target_column, target_type."""
        cols = sorted(
            (MappingColumn(int(r["position"]), r["source_header"], r["target_column"], r["target_type"]) for r in rows),
            key=lambda m: m.position,
        )
        return Mapping(tuple(cols))

    @property
    def sources(self) -> list[str]:
        return [m.source_header for m in self.columns if m.source_header is not None]

    @property
    def allowed_widths(self) -> tuple[int, int]:
        """A header holds every source column, plus at most one trailing surplus."""
        n = len(self.sources)
        return (n, n + 1)

    @property
    def target_names(self) -> list[str]:
        return [m.target_column for m in self.columns]

    def target_schema(self) -> str:
        return ", ".join(f"`{m.target_column}` {m.target_type}" for m in self.columns)


def quote(name: str) -> str:
    """Backtick-quote a column name that may hold spaces, dots or keywords."""
    return "`" + name.replace("`", "``") + "`"


# ---------------------------------------------------------------- one file


def require_column_count(df: DataFrame, allowed) -> DataFrame:
    """Reject a feed whose header width is not allowed (rows are not checked)."""
    n = len(df.columns)
    if n not in tuple(allowed):
        raise ValueError(f"Unexpected column count: {n}")
    return df


def drop_trailing_column(df: DataFrame, expected: int) -> DataFrame:
    """With exactly one column more than expected, drop the last one, whatever its
    name or content."""
    if len(df.columns) == expected + 1:
        return df.drop(df.columns[-1])
    return df


def add_null_column(df: DataFrame, name: str, dtype: str) -> DataFrame:
    """Add a typed NULL column."""
    return df.withColumn(name, F.lit(None).cast(dtype))


def map_columns(df: DataFrame, mapping: Mapping, strict: bool = False) -> DataFrame:
    """Select source columns by name, cast, rename and order them as the mapping
    says, in one projection.  A missing source column is an error."""
    have = set(df.columns)
    missing = [s for s in mapping.sources if s not in have]
    if missing:
        raise ValueError(f"Missing column: {missing[0]}")
    cast = strict_cast if strict else lenient_cast
    out = []
    for m in mapping.columns:
        if m.source_header is None:
            out.append(F.lit(None).cast(m.target_type).alias(m.target_column))
        else:
            src = F.col(quote(m.source_header))
            out.append(cast(src, m.target_type).alias(m.target_column))
    return df.select(*out)


# ---------------------------------------------------------------- many files as lines


def file_headers(lines: DataFrame) -> DataFrame:
    """``file_id, all_names``: each file's line 1, split on commas outside double quotes,
    names trimmed."""
    return lines.filter(F.col("line_no") == 1).select("file_id", header_names("line").alias("all_names"))


def header_check(lines: DataFrame, files: DataFrame, mapping: Mapping) -> DataFrame:
    """:func:`check_headers` of files given as lines."""
    return check_headers(file_headers(lines), files, mapping)


def check_headers(headers: DataFrame, files: DataFrame, mapping: Mapping) -> DataFrame:
    """One row per file of ``files``: ``file_id, n_columns, dropped, missing, ok,
    names``, from the headers that :func:`file_headers` read.

    With one surplus column the last name is dropped; ``missing`` lists mapped
    source names absent from the rest, in mapping order.  ``names`` holds the
    kept names, from which records take their cells.
    """
    lo, hi = mapping.allowed_widths
    sources = F.array(*[F.lit(s) for s in mapping.sources]) if mapping.sources else F.array().cast("array<string>")
    joined = files.select("file_id").join(headers, "file_id", "left")
    names = F.coalesce(F.col("all_names"), F.array().cast("array<string>"))
    n = F.size(names)
    kept = F.when(n == hi, F.slice(names, 1, hi - 1)).otherwise(names)
    out = joined.select(
        "file_id",
        n.cast("int").alias("n_columns"),
        F.when(n == hi, F.element_at(names, -1)).alias("dropped"),
        F.filter(sources, lambda s: ~F.array_contains(kept, s)).alias("missing"),
        kept.alias("names"),
    )
    return out.withColumn("ok", F.col("n_columns").isin(lo, hi) & (F.size("missing") == 0))


def _cell_indexes(mapping: Mapping) -> list[Column]:
    """For every mapped source column, its 1-based position among the kept header
    names of a file (0 when absent)."""
    return [
        F.array_position(F.col("names"), m.source_header).cast("int").alias(f"__idx{m.position}")
        for m in mapping.columns
        if m.source_header is not None
    ]


def raw_cells(lines: DataFrame, headers: DataFrame, mapping: Mapping) -> DataFrame:
    """The records of files whose header is ok, each mapped source cell as text:
    ``file_id, line_no`` and one string column per mapped source, named after its
    target column.  Lines after line 1 are records; blank lines are skipped;
    missing trailing cells are NULL and surplus cells are ignored."""
    info = headers.filter("ok").select("file_id", *_cell_indexes(mapping))
    info = broadcast_if_small(info)
    records = lines.filter((F.col("line_no") > 1) & (trim_spaces("line") != ""))
    joined = records.join(info, "file_id")
    cells = csv_cells("line")
    out = [F.col("file_id"), F.col("line_no")]
    for m in mapping.columns:
        if m.source_header is not None:
            out.append(F.try_element_at(cells, F.col(f"__idx{m.position}")).alias(m.target_column))
    return joined.select(*out)


def typed_records(
    lines: DataFrame, headers: DataFrame, mapping: Mapping, strict: bool = False
) -> DataFrame:
    """``file_id, line_no`` and the mapping's typed target columns for every record
    of every file whose header is ok."""
    cells = raw_cells(lines, headers, mapping)
    return type_cells(cells, mapping, strict=strict)


def type_cells(cells: DataFrame, mapping: Mapping, strict: bool = False) -> DataFrame:
    cast = strict_cast if strict else lenient_cast
    out = [F.col("file_id"), F.col("line_no")]
    for m in mapping.columns:
        if m.source_header is None:
            out.append(F.lit(None).cast(m.target_type).alias(m.target_column))
        else:
            out.append(cast(F.col(quote(m.target_column)), m.target_type).alias(m.target_column))
    return cells.select(*out)

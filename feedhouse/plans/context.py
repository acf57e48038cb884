"""Shared setup of the jobs: the tables of a folder, the feed rules and the
delimited mapping, and the derived file sets every job starts from."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.operators import delimited as dl
from feedhouse.operators import landing as ld
from feedhouse.operators.joins import local_if_small
from feedhouse.operators.layout import compile_layout, validate_layouts
from feedhouse.operators.replay import held_months
from feedhouse.sinks.warehouse import Warehouse
from feedhouse.sources.tables import LandingTables


LAYOUT_COLUMNS_SCHEMA = "feed string, ordinal int, name string, start_pos int, end_pos int"


@dataclass
class FeedContext:
    """``warehouse``, when given, also tells which files earlier runs have loaded."""

    spark: SparkSession
    root: str
    warehouse: Warehouse | None = None

    @cached_property
    def tables(self) -> LandingTables:
        return LandingTables(self.spark, self.root)

    @cached_property
    def mapping_rows(self) -> list:
        """The mapping table, read once: a few dozen rows that do not grow."""
        rows = self.tables.column_mappings.select(
            "feed", "position", "source_header", "target_column", "target_type"
        ).collect()
        return list(dict.fromkeys(rows))

    @cached_property
    def rules(self) -> ld.FeedRules:
        return ld.FeedRules(delimited_feeds=tuple(sorted({r["feed"] for r in self.mapping_rows})))

    @property
    def delimited_feed(self) -> str:
        if not self.rules.delimited_feeds:
            raise ValueError("column_mappings names no delimited feed")
        return self.rules.delimited_feeds[0]

    @cached_property
    def mapping(self) -> dl.Mapping:
        return dl.Mapping.from_rows([r for r in self.mapping_rows if r["feed"] == self.delimited_feed])

    # -------------------------------------------------------------- files

    @property
    def files(self) -> DataFrame:
        """Every landed file; one in the warehouse's archive log counts as archived."""
        files = self.tables.feed_files
        if self.warehouse is None:
            return files
        log = self.warehouse.archived().groupBy("file_id").agg(F.min("archived_at").alias("__retired"))
        retired = {"archived_at": F.coalesce("archived_at", "__retired")}
        return files.join(log, "file_id", "left").withColumns(retired).select(*files.columns)

    def eligible(self) -> DataFrame:
        return ld.eligible_files(self.files, self.rules)

    def loadable(self) -> DataFrame:
        return ld.loadable_files(self.files, self.rules)

    # -------------------------------------------------------------- fixed width

    @cached_property
    def layout_rows(self) -> dict[str, list]:
        """The layout table by feed, read once: a few dozen rows that do not grow."""
        by_feed: dict[str, list] = {}
        for r in self.tables.layout_fields.select("feed", "Field_Name", "Start", "End").collect():
            by_feed.setdefault(r["feed"], []).append(r)
        return by_feed

    @cached_property
    def compiled_layouts(self) -> dict[str, list[tuple[str, int, int]]]:
        """Every valid layout compiled once: ``feed -> [(name, start, end), ...]``.
        The parse needs the positions as literals anyway."""
        out = {}
        for feed, rows in self.layout_rows.items():
            try:
                out[feed] = compile_layout(rows)
            except ValueError:
                continue
        return out

    def layout_columns(self) -> DataFrame:
        """``feed, ordinal, name, start_pos, end_pos`` of every valid layout, from
        the compiled layouts (a small local table)."""
        rows = [
            (feed, i, name, s, e)
            for feed, cols in sorted(self.compiled_layouts.items())
            for i, (name, s, e) in enumerate(cols, start=1)
        ]
        return self.spark.createDataFrame(rows, LAYOUT_COLUMNS_SCHEMA)

    def fixed_feeds(self) -> DataFrame:
        """Every fixed-width feed: feeds with a layout or landed files, except the
        delimited one."""
        feeds = self.tables.layout_fields.select("feed").union(self.files.select("feed")).distinct()
        return feeds.filter(~self.rules.is_delimited())

    def layout_validation(self) -> DataFrame:
        return validate_layouts(
            self.tables.layout_fields.filter(~self.rules.is_delimited()), self.fixed_feeds()
        )

    def loadable_fixed(self) -> DataFrame:
        """Fixed-width files that can be parsed: loadable, archived or present, and
        of a feed whose layout is valid."""
        valid = sorted(self.compiled_layouts)
        fixed = self.loadable().filter(F.col("kind") == "fixed")
        return fixed.filter(F.col("feed").isin(valid)) if valid else fixed.filter(F.lit(False))

    # -------------------------------------------------------------- delimited

    def loadable_delimited(self) -> DataFrame:
        return self.loadable().filter(F.col("kind") == "delimited")

    @cached_property
    def headers(self) -> DataFrame:
        """Every delimited file's header, read from the lines once per job."""
        return local_if_small(dl.file_headers(self.tables.delimited_lines))

    @cached_property
    def _loadable_checks(self) -> DataFrame:
        return local_if_small(dl.check_headers(self.headers, self.loadable_delimited(), self.mapping))

    def header_checks(self, files: DataFrame | None = None) -> DataFrame:
        """The header check of some files (default: every loadable delimited file)."""
        return self._loadable_checks if files is None else dl.check_headers(self.headers, files, self.mapping)

    def records(self, files: DataFrame | None = None, strict: bool = False) -> DataFrame:
        """Typed records of the delimited files whose header is ok."""
        return dl.typed_records(self.tables.delimited_lines, self.header_checks(files), self.mapping, strict)

    @cached_property
    def held_months(self) -> DataFrame:
        """The months that each loadable delimited file holds, found once per job."""
        return local_if_small(held_months(self.records()))

    def raw_cells(self, files: DataFrame | None = None) -> DataFrame:
        return dl.raw_cells(self.tables.delimited_lines, self.header_checks(files), self.mapping)

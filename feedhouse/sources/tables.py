"""The landing-zone tables, stored as one Parquet dataset per name under a folder.

``feed_files`` lists every file that landed (and when it was archived),
``fixed_lines`` and ``delimited_lines`` hold the files' lines, ``layout_fields``
the fixed-width layouts, ``column_mappings`` the delimited header mapping,
``base_transactions`` the restated transaction table and ``load_audit`` the log of
load attempts.  ``base_commits`` lists the restatements committed to the stored table, which
``base_opening`` holds as it was before the first.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "feed_files",
    "fixed_lines",
    "delimited_lines",
    "layout_fields",
    "column_mappings",
    "base_transactions",
    "load_audit",
    "base_opening",
    "base_commits",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a folder; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(root, name))


@dataclass
class LandingTables:
    """Lazy handles on the tables of one folder."""

    spark: SparkSession
    root: str
    _cache: dict = field(default_factory=dict, repr=False)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_NAMES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

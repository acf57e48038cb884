"""Landing-folder rules over a file listing.

A listing row describes one landed file: ``file_id, feed, path, size_bytes,
landed_at, archived_at`` (``archived_at`` is NULL while the file is still in the
landing folder).  The delimited feed takes only names ending exactly in its
suffix; every other feed is fixed-width and takes '.txt' in any letter case.
Zero-byte files and paths with a segment starting with '_' or '.' are never
loaded.  "Arrival order" is landed_at, then path, then file_id.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The file-name rules of the two loaders.
FIXED_SUFFIX = ".txt"
DELIMITED_SUFFIX = ".K5520D00"

ARRIVAL_ORDER = ("landed_at", "path", "file_id")


@dataclass(frozen=True)
class FeedRules:
    """Which feeds are delimited, and each kind's file-name suffix."""

    delimited_feeds: tuple[str, ...]
    fixed_suffix: str = FIXED_SUFFIX
    delimited_suffix: str = DELIMITED_SUFFIX

    @staticmethod
    def from_mappings(column_mappings: DataFrame, **kw) -> "FeedRules":
        """The delimited feeds are the feeds named in the column mapping table,
        which holds a few dozen rows and does not grow with the data."""
        feeds = tuple(sorted(r[0] for r in column_mappings.select("feed").distinct().collect()))
        return FeedRules(delimited_feeds=feeds, **kw)

    def is_delimited(self, feed: Column | None = None) -> Column:
        feed = F.col("feed") if feed is None else feed
        if not self.delimited_feeds:
            return F.lit(False)
        return feed.isin(list(self.delimited_feeds))


def file_name(path: Column | None = None) -> Column:
    return F.substring_index(F.col("path") if path is None else path, "/", -1)


def relative_path() -> Column:
    """The path below ``landing/{feed}/`` (the whole path if it is elsewhere)."""
    prefix = F.concat(F.lit("landing/"), F.col("feed"), F.lit("/"))
    return F.when(
        F.col("path").startswith(prefix), F.expr("substring(path, length(concat('landing/', feed, '/')) + 1)")
    ).otherwise(F.col("path"))


def is_hidden(path: Column | None = None) -> Column:
    """A path segment starts with '_' or '.'."""
    return (F.col("path") if path is None else path).rlike(r"(^|/)[_.]")


def suffix_ok(rules: FeedRules) -> Column:
    name = file_name()
    fixed = F.lower(name).endswith(rules.fixed_suffix.lower())
    delim = name.endswith(rules.delimited_suffix)
    return F.when(rules.is_delimited(), delim).otherwise(fixed)


def suffix_ok_ignoring_case(rules: FeedRules) -> Column:
    name = F.lower(file_name())
    return F.when(rules.is_delimited(), name.endswith(rules.delimited_suffix.lower())).otherwise(
        name.endswith(rules.fixed_suffix.lower())
    )


def kind(rules: FeedRules) -> Column:
    return F.when(rules.is_delimited(), F.lit("delimited")).otherwise(F.lit("fixed"))


def loadable_files(files: DataFrame, rules: FeedRules) -> DataFrame:
    """Files a loader would take if they were waiting, archived or present:
    non-empty, not hidden, with the feed's suffix."""
    return files.filter((F.col("size_bytes") > 0) & ~is_hidden() & suffix_ok(rules)).withColumn("kind", kind(rules))


def eligible_files(files: DataFrame, rules: FeedRules) -> DataFrame:
    """Files each feed's loader can see now: present in landing, non-empty, no
    hidden segment below ``landing/{feed}/``, and with the feed's suffix.  Files
    in subfolders count; a path listed twice gives two rows."""
    present = F.col("archived_at").isNull()
    return files.filter(
        present & (F.col("size_bytes") > 0) & ~is_hidden(relative_path()) & suffix_ok(rules)
    ).select("file_id", "feed", "path", "size_bytes", "landed_at", kind(rules).alias("kind"))


def ignored_files(files: DataFrame, rules: FeedRules) -> DataFrame:
    """Present files no loader will pick up, with the first reason that applies."""
    present = files.filter(F.col("archived_at").isNull())
    eligible = (F.col("size_bytes") > 0) & ~is_hidden(relative_path()) & suffix_ok(rules)
    reason = (
        F.when(F.col("size_bytes") == 0, "empty")
        .when(is_hidden(relative_path()), "hidden")
        .when(suffix_ok_ignoring_case(rules), "suffix_case")
        .otherwise("suffix")
    )
    return present.filter(~eligible).select("file_id", "feed", "path", reason.alias("reason"))


def readiness(files: DataFrame, rules: FeedRules) -> DataFrame:
    """One row per feed of the listing: eligible file count, the smallest eligible
    path, and whether exactly one file is waiting.  Feeds with no eligible file
    appear with 0 (P7: a count per feed, left-joined to all feeds)."""
    feeds = files.select("feed").distinct()
    counts = eligible_files(files, rules).groupBy("feed").agg(
        F.count(F.lit(1)).alias("n_files"), F.min("path").alias("path")
    )
    return (
        feeds.join(counts, "feed", "left")
        .select(
            "feed",
            F.coalesce(F.col("n_files"), F.lit(0)).cast("bigint").alias("n_files"),
            "path",
        )
        .withColumn("ready", F.col("n_files") == 1)
    )


def listing_at(files: DataFrame, at) -> DataFrame:
    """Files in the landing folder at instant ``at``: landed at or before it and not
    yet archived."""
    t = at if isinstance(at, Column) else F.lit(at)
    return files.filter(
        (F.col("landed_at") <= t) & (F.col("archived_at").isNull() | (F.col("archived_at") > t))
    ).select("file_id", "feed", "path", "size_bytes", "landed_at")


def arrival_rank(partition_by: str = "feed") -> Column:
    """Row number in arrival order within each ``partition_by`` group (1 = first
    arrived)."""
    return F.row_number().over(Window.partitionBy(partition_by).orderBy(*ARRIVAL_ORDER))


def reused_paths(files: DataFrame) -> DataFrame:
    """Paths that landed more than once, with their first and last arrival."""
    return (
        files.groupBy("path")
        .agg(
            F.count(F.lit(1)).alias("n_files"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
            (F.min("size_bytes") == F.max("size_bytes")).alias("same_size"),
        )
        .filter(F.col("n_files") >= 2)
    )

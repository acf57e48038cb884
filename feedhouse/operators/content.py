"""File content held as lines: sizes, line counts and identical-content groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.operators.joins import broadcast_if_small


def all_lines(fixed_lines: DataFrame, delimited_lines: DataFrame) -> DataFrame:
    """``file_id, line_no, text`` from both line tables."""
    return fixed_lines.select("file_id", "line_no", F.col("value").alias("text")).unionByName(
        delimited_lines.select("file_id", "line_no", F.col("line").alias("text"))
    )


def line_stats(lines: DataFrame) -> DataFrame:
    """Per file: line count and UTF-8 bytes including one newline per line."""
    return lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.octet_length("text") + 1).alias("content_bytes"),
    )


def content_fingerprints(lines: DataFrame) -> DataFrame:
    """Per file: line count and two independent 64-bit fingerprints of its
    ``(line_no, text)`` pairs.  XOR is order-free, and line numbers are unique
    within a file, so equal content always gives equal fingerprints."""
    h1 = F.xxhash64(F.col("line_no"), F.col("text"))
    h2 = F.xxhash64(F.col("text"), F.lit("\u0001"), F.col("line_no"))
    return lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.bit_xor(h1).alias("h1"), F.bit_xor(h2).alias("h2")
    )


def identical_content_groups(lines: DataFrame) -> DataFrame:
    """Files whose content equals at least one other file's:
    ``file_id, group_first_file_id, n_identical``.

    Files are grouped by fingerprint, then every member is compared line by line
    with the group's smallest file (not with every other member), so a
    fingerprint collision can never report two different files as identical.
    """
    fp = content_fingerprints(lines)
    grouped = fp.groupBy("n_lines", "h1", "h2").agg(
        F.min("file_id").alias("rep_id"), F.count(F.lit(1)).alias("n_candidates")
    )
    candidates = fp.join(grouped.filter(F.col("n_candidates") >= 2), ["n_lines", "h1", "h2"]).select(
        "file_id", "rep_id", "n_lines"
    )
    cand_small = broadcast_if_small(candidates)
    member_lines = lines.join(cand_small, "file_id").select("file_id", "rep_id", "n_lines", "line_no", "text")
    rep_lines = lines.join(
        broadcast_if_small(candidates.select(F.col("rep_id").alias("file_id")).distinct()), "file_id", "left_semi"
    ).select(F.col("file_id").alias("rep_id"), "line_no", F.col("text").alias("rep_text"))
    verified = (
        member_lines.join(rep_lines, ["rep_id", "line_no"])
        .groupBy("file_id", "rep_id", "n_lines")
        .agg(F.sum(F.when(F.col("text") == F.col("rep_text"), 1).otherwise(0)).alias("n_equal"))
        .filter(F.col("n_equal") == F.col("n_lines"))
        .select("file_id", "rep_id")
    )
    sizes = verified.groupBy("rep_id").agg(F.count(F.lit(1)).alias("n_identical"))
    return (
        verified.join(sizes, "rep_id")
        .filter(F.col("n_identical") >= 2)
        .select("file_id", F.col("rep_id").alias("group_first_file_id"), F.col("n_identical").cast("bigint"))
    )

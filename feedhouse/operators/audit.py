"""Summaries of the load audit log (``table_name, file, status, message, n_rows,
logged_at``; one row per load attempt)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedhouse.functions.text import utc_date

AUDIT_SCHEMA = "table_name string, file string, status string, message string, n_rows bigint, logged_at timestamp"


def first_line(c: Column) -> Column:
    """Text up to, not including, the first line break."""
    return F.regexp_extract(c, r"^[^\r\n]*", 0)


def failure_summary(audit: DataFrame) -> DataFrame:
    """Per table with failures: count, distinct files, latest failure and the first
    line of its message (ties on time go to the smallest text)."""
    failed = audit.filter(F.col("status") == "failed").distinct()
    reason = first_line(F.col("message"))
    order = F.struct(-F.unix_micros("logged_at"), reason)
    return failed.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("n_failures"),
        F.count_distinct("file").alias("n_files"),
        F.max("logged_at").alias("last_failed_at"),
        F.min_by(reason, order).alias("last_reason"),
    )


def last_success(audit: DataFrame) -> DataFrame:
    """Per table of the log: the latest success, its file and row count, and the
    number of distinct success rows."""
    tables = audit.select("table_name").distinct()
    ok = audit.filter(F.col("status") == "success").distinct()
    order = F.struct(-F.unix_micros("logged_at"), F.col("file"), -F.col("n_rows"))
    agg = ok.groupBy("table_name").agg(
        F.max("logged_at").alias("last_success_at"),
        F.min_by(F.struct("file", "n_rows"), order).alias("pick"),
        F.count(F.lit(1)).alias("n_success"),
    )
    return tables.join(agg, "table_name", "left").select(
        "table_name",
        "last_success_at",
        F.col("pick.file").alias("file"),
        F.col("pick.n_rows").alias("n_rows"),
        F.coalesce("n_success", F.lit(0)).cast("bigint").alias("n_success"),
    )


def daily_status(audit: DataFrame) -> DataFrame:
    """Per UTC day and status: attempts, rows loaded and distinct tables."""
    return audit.groupBy(utc_date("logged_at").alias("day"), "status").agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.coalesce(F.sum("n_rows"), F.lit(0)).cast("bigint").alias("n_rows_loaded"),
        F.count_distinct("table_name").alias("n_tables"),
    )


def stale(feeds: DataFrame, audit: DataFrame, as_of, days: int) -> DataFrame:
    """Feeds without a success in the ``days`` days up to ``as_of`` (both ends
    included), with the latest success before ``as_of`` and whole days since."""
    t = F.lit(as_of) if not isinstance(as_of, Column) else as_of
    ok = audit.filter((F.col("status") == "success") & (F.col("logged_at") <= t))
    since = t - F.expr(f"INTERVAL {int(days)} DAYS")
    per = ok.groupBy(F.col("table_name").alias("feed")).agg(
        F.max("logged_at").alias("last_success_at"),
        F.max(F.when(F.col("logged_at") >= since, 1).otherwise(0)).alias("recent"),
    )
    out = feeds.select("feed").distinct().join(per, "feed", "left")
    days_since = F.floor((F.unix_micros(t) - F.unix_micros("last_success_at")) / F.lit(86_400_000_000)).cast("int")
    return out.filter(F.coalesce("recent", F.lit(0)) == 0).select("feed", "last_success_at", days_since.alias("days_since"))

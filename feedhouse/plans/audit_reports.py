"""Reports on the load audit log for operations follow-up."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedhouse.operators import audit as au
from feedhouse.plans.context import FeedContext

DEFAULT_AS_OF = datetime(2025, 1, 8, tzinfo=timezone.utc)


def failed_load_summary(spark: SparkSession, root: str) -> DataFrame:
    """Load failures per target table, with the reason line of the latest one."""
    return au.failure_summary(FeedContext(spark, root).tables.load_audit)


def last_successful_load(spark: SparkSession, root: str) -> DataFrame:
    """The most recent successful load of each target table."""
    return au.last_success(FeedContext(spark, root).tables.load_audit)


def audit_daily_status(spark: SparkSession, root: str) -> DataFrame:
    """Daily counts of load outcomes and loaded rows."""
    return au.daily_status(FeedContext(spark, root).tables.load_audit)


def stale_feeds(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF, days: int = 14) -> DataFrame:
    """Feeds with no successful load in the last ``days`` days before ``as_of``."""
    ctx = FeedContext(spark, root)
    return au.stale(ctx.files, ctx.tables.load_audit, as_of, days)


def matched_successes(ctx: FeedContext) -> DataFrame:
    """Distinct successful audit rows with a file, each matched to the landed
    file with that path that landed last at or before the log time (ties: the
    largest file id); ``file_id`` and ``feed`` are NULL without a match."""
    audit = (
        ctx.tables.load_audit.filter((F.col("status") == "success") & F.col("file").isNotNull())
        .select("table_name", "file", "logged_at", "n_rows")
        .distinct()
    )
    files = ctx.files.select("file_id", "feed", "path", "landed_at")
    matched = audit.join(
        files, (F.col("path") == F.col("file")) & (F.col("landed_at") <= F.col("logged_at")), "left"
    )
    w = Window.partitionBy("table_name", "file", "logged_at", "n_rows").orderBy(
        F.col("landed_at").desc_nulls_last(), F.col("file_id").desc_nulls_last()
    )
    return matched.withColumn("rn", F.row_number().over(w)).filter("rn = 1").drop("rn")


def load_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Each successful load's logged row count against the rows its file holds.

    An audit row is matched to the file with its path that landed last at or
    before the log time; a fixed-width file holds one row per line, a delimited
    file one per line after its header.
    """
    ctx = FeedContext(spark, root)
    picked = matched_successes(ctx)
    fixed_counts = ctx.tables.fixed_lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_fixed"))
    delim_counts = (
        ctx.tables.delimited_lines.filter(F.col("line_no") > 1)
        .groupBy("file_id")
        .agg(F.count(F.lit(1)).alias("n_delim"))
    )
    out = picked.join(fixed_counts, "file_id", "left").join(delim_counts, "file_id", "left")
    expected = F.when(F.col("file_id").isNull(), F.lit(None)).when(
        ctx.rules.is_delimited(), F.coalesce("n_delim", F.lit(0))
    ).otherwise(F.coalesce("n_fixed", F.lit(0)))
    return out.select(
        "table_name", "file", "logged_at", "n_rows", "file_id", expected.cast("bigint").alias("expected")
    ).withColumn("matches", F.col("n_rows") == F.col("expected"))


# DuckDB statements of what the reports return, used to check them.
FAILED_LOAD_SUMMARY_SQL = """
WITH a AS (SELECT DISTINCT * FROM load_audit WHERE status = 'failed'),
r AS (SELECT *, regexp_extract(message, '^[^\\r\\n]*') AS reason FROM a)
SELECT table_name, count(*) AS n_failures, count(DISTINCT file) AS n_files, max(logged_at) AS last_failed_at,
       arg_min(reason, (-epoch_us(logged_at), reason)) AS last_reason
FROM r GROUP BY table_name
"""

LAST_SUCCESSFUL_LOAD_SQL = """
WITH t AS (SELECT DISTINCT table_name FROM load_audit),
s AS (SELECT DISTINCT * FROM load_audit WHERE status = 'success'),
p AS (SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY logged_at DESC, file ASC NULLS FIRST, n_rows DESC NULLS LAST) AS rk,
             count(*) OVER (PARTITION BY table_name) AS n FROM s)
SELECT t.table_name, p.logged_at AS last_success_at, p.file, p.n_rows, coalesce(p.n, 0)::BIGINT AS n_success
FROM t LEFT JOIN (SELECT * FROM p WHERE rk = 1) p USING (table_name)
"""

AUDIT_DAILY_STATUS_SQL = """
SELECT CAST(logged_at AT TIME ZONE 'UTC' AS DATE) AS day, status, count(*) AS n_attempts,
       coalesce(sum(n_rows), 0)::BIGINT AS n_rows_loaded, count(DISTINCT table_name) AS n_tables
FROM load_audit GROUP BY 1, 2
"""

STALE_FEEDS_SQL = """
WITH f AS (SELECT DISTINCT feed FROM feed_files),
s AS (SELECT table_name AS feed, max(logged_at) AS last_ok,
             max(CASE WHEN logged_at >= TIMESTAMPTZ '2025-01-08 00:00:00+00' - INTERVAL 14 DAY THEN 1 ELSE 0 END) AS recent
      FROM load_audit WHERE status = 'success' AND logged_at <= TIMESTAMPTZ '2025-01-08 00:00:00+00' GROUP BY 1)
SELECT f.feed, s.last_ok AS last_success_at,
       CAST(floor((epoch_us(TIMESTAMPTZ '2025-01-08 00:00:00+00') - epoch_us(s.last_ok)) / 86400000000) AS INTEGER) AS days_since
FROM f LEFT JOIN s USING (feed) WHERE coalesce(s.recent, 0) = 0
"""

LOAD_RECONCILIATION_SQL = """
WITH a AS (SELECT DISTINCT table_name, file, logged_at, n_rows FROM load_audit WHERE status = 'success' AND file IS NOT NULL),
m AS (SELECT a.*, f.file_id, f.feed,
             row_number() OVER (PARTITION BY a.table_name, a.file, a.logged_at, a.n_rows
                                ORDER BY f.landed_at DESC NULLS LAST, f.file_id DESC NULLS LAST) AS rk
      FROM a LEFT JOIN feed_files f ON f.path = a.file AND f.landed_at <= a.logged_at),
fx AS (SELECT file_id, count(*) AS n FROM fixed_lines GROUP BY 1),
dl AS (SELECT file_id, count(*) AS n FROM delimited_lines WHERE line_no > 1 GROUP BY 1)
SELECT m.table_name, m.file, m.logged_at, m.n_rows, m.file_id,
       CASE WHEN m.file_id IS NULL THEN NULL
            WHEN m.feed IN (SELECT feed FROM column_mappings) THEN coalesce(dl.n, 0)
            ELSE coalesce(fx.n, 0) END::BIGINT AS expected,
       m.n_rows = (CASE WHEN m.file_id IS NULL THEN NULL
            WHEN m.feed IN (SELECT feed FROM column_mappings) THEN coalesce(dl.n, 0)
            ELSE coalesce(fx.n, 0) END) AS matches
FROM m LEFT JOIN fx ON fx.file_id = m.file_id LEFT JOIN dl ON dl.file_id = m.file_id
WHERE m.rk = 1
"""


def load_retry_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Files still in landing whose latest load attempt failed: the list a retry
    run works from, with attempts so far and the reason line of the last one.

    A file's attempts are the distinct audit rows naming its path, logged at or
    after it landed.  Ties on time are broken towards 'failed', then the
    smallest reason."""
    ctx = FeedContext(spark, root)
    present = ctx.files.filter(F.col("archived_at").isNull()).select("file_id", "feed", "path", "landed_at")
    audit = ctx.tables.load_audit.select("file", "status", "message", "logged_at").distinct()
    reason = au.first_line(F.col("message"))
    hits = present.join(audit, (F.col("file") == F.col("path")) & (F.col("logged_at") >= F.col("landed_at")))
    order = F.struct(
        -F.unix_micros("logged_at"), F.when(F.col("status") == "failed", 0).otherwise(1), reason
    )
    per = hits.groupBy("file_id", "feed", "path", "landed_at").agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.sum(F.when(F.col("status") == "failed", 1).otherwise(0)).cast("bigint").alias("n_failures"),
        F.min("logged_at").alias("first_attempt_at"),
        F.max("logged_at").alias("last_attempt_at"),
        F.min_by(F.struct(F.col("status").alias("s"), reason.alias("r")), order).alias("last"),
    )
    return per.filter(F.col("last.s") == "failed").select(
        "file_id", "feed", "path", "landed_at", "n_attempts", "n_failures", "first_attempt_at", "last_attempt_at",
        F.col("last.r").alias("last_reason"),
    )


LOAD_RETRY_BACKLOG_SQL = """
WITH p AS (SELECT file_id, feed, path, landed_at FROM feed_files WHERE archived_at IS NULL),
a AS (SELECT DISTINCT file, status, message, logged_at FROM load_audit),
h AS (SELECT p.*, a.status, regexp_extract(a.message, '^[^\\r\\n]*') AS reason, a.logged_at
      FROM p JOIN a ON a.file = p.path AND a.logged_at >= p.landed_at),
r AS (SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY logged_at DESC,
                                   CASE WHEN status = 'failed' THEN 0 ELSE 1 END, reason) AS rk FROM h),
g AS (SELECT file_id, feed, path, landed_at, count(*) AS n_attempts,
             sum(CASE WHEN status = 'failed' THEN 1 ELSE 0 END)::BIGINT AS n_failures,
             min(logged_at) AS first_attempt_at, max(logged_at) AS last_attempt_at
      FROM h GROUP BY 1, 2, 3, 4)
SELECT g.*, r.reason AS last_reason FROM g JOIN r ON r.file_id = g.file_id AND r.rk = 1 WHERE r.status = 'failed'
"""

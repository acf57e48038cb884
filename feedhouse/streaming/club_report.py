"""The monthly club report, kept current while restatements are committed.

The commit log is read as a stream, whose rows may come in any order and more than once.  Each
micro-batch reads only the files of its own commits.  Of these it takes the months that no later
commit seen so far has written, and replaces their rows in the stored report; an old commit that
arrives late changes nothing.  Which commit wrote which month is kept beside the report, one
folder for each micro-batch, so one that is repeated after a crash ends up the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedhouse.functions.periods import month_key
from feedhouse.operators.joins import broadcast_if_small
from feedhouse.plans.context import FeedContext
from feedhouse.plans.delimited_jobs import DATE_COLUMN, FEE_COLUMN, LOADABLE_DELIMITED_SQL, _typed_sql
from feedhouse.sinks.catalog import CatalogTables

REPORT = "club_report"
MONTHS_SCHEMA = "commit_id bigint, file_id bigint, committed_at timestamp, period string"


def club_months(rows: DataFrame, *keys: str | Column) -> DataFrame:
    """Rows, fees and members per club and month.  Rows without a date are left out."""
    return (
        rows.where(F.col(DATE_COLUMN).isNotNull())
        .groupBy(*keys, "ClubNo", month_key(DATE_COLUMN).alias("period"))
        .agg(
            F.count("*").alias("n_rows"),
            F.sum(FEE_COLUMN).cast("decimal(28,2)").alias("fee_total"),
            F.count_distinct("MemberNo").alias("n_members"),
        )
    )


def refresh(ctx: FeedContext, tables: CatalogTables, commits: DataFrame, batch: int) -> list[str]:
    """Bring the report up to date with a micro-batch of commits.  Returns the months whose rows
    were replaced."""
    log = f"{tables.root}/{REPORT}_commits"
    if not tables.has_table(REPORT):
        opening = club_months(ctx.tables.base_opening).withColumn("refreshed_by", F.lit(None).cast("bigint"))
        tables.restate(REPORT, opening, month=F.col("period"))
    commits = commits.where(F.col("commit_id").isNotNull()).select("commit_id", "file_id", "committed_at").distinct()
    # stored, so that the files are read once
    commits, _ = tables.stage(commits, f"{REPORT}_batch")
    files = ctx.loadable_delimited().join(broadcast_if_small(commits.select("file_id").distinct()), "file_id", "left_semi")
    found, _ = tables.stage(club_months(ctx.records(files), "file_id"), REPORT)
    held = commits.join(found.select("file_id", "period").distinct(), "file_id")
    held.select("commit_id", "file_id", "committed_at", "period").write.mode("overwrite").parquet(f"{log}/batch={batch}")

    every = ctx.spark.read.schema(f"{MONTHS_SCHEMA}, batch bigint").parquet(log)
    last = every.groupBy("period").agg(F.max(F.struct("committed_at", "commit_id", "file_id", "batch")).alias("last"))
    # a commit that came twice is in two batches, and the later one writes its months again
    last = last.where(F.col("last.batch") == batch).select("period", "last.file_id", F.col("last.commit_id").alias("refreshed_by"))
    months = [r["period"] for r in last.select("period").collect()]
    if months:
        rows = found.join(broadcast_if_small(last), ["file_id", "period"])
        rows = rows.select("ClubNo", "period", "n_rows", "fee_total", "n_members", "refreshed_by")
        tables.restate(REPORT, rows, month=F.col("period"), also=months)
    return months


def follow_commits(ctx: FeedContext, tables: CatalogTables, commits: DataFrame, checkpoint: str) -> DataFrame:
    """Apply all commits that a stream of the commit log has now, and return the report.  A later
    call with the same checkpoint goes on where this one ended."""
    stream = commits.writeStream.foreachBatch(lambda batch, n: refresh(ctx, tables, batch, n) and None)
    stream.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
    return tables.read_table(REPORT)


CLUB_REPORT_SQL = f"""
WITH {_typed_sql(LOADABLE_DELIMITED_SQL)},
records AS (SELECT typed.*, strftime("TransactionDate", '%Y%m') AS period FROM typed WHERE "TransactionDate" IS NOT NULL),
held AS (SELECT DISTINCT file_id, period FROM records),
winners AS (SELECT period, arg_max(file_id, (committed_at, commit_id)) AS file_id, arg_max(commit_id, (committed_at, commit_id)) AS commit_id
            FROM held JOIN base_commits USING (file_id) GROUP BY period),
stored AS (
  SELECT "ClubNo", period, "AdminFee", "MemberNo", commit_id FROM records JOIN winners USING (file_id, period)
  UNION ALL
  SELECT "ClubNo", strftime("TransactionDate", '%Y%m'), "AdminFee", "MemberNo", NULL FROM base_opening
  WHERE "TransactionDate" IS NOT NULL AND strftime("TransactionDate", '%Y%m') NOT IN (SELECT period FROM winners))
SELECT "ClubNo", period, count(*) AS n_rows, sum("AdminFee")::DECIMAL(28,2) AS fee_total,
       count(DISTINCT "MemberNo") AS n_members, any_value(commit_id) AS refreshed_by
FROM stored GROUP BY "ClubNo", period
"""

"""Upkeep of the stored transaction table as a catalog table: undoing a bad file, deleting
months past their retention time, and publishing row changes for copies to follow.

The commit log says which file was applied when.  What a file left in the table can be undone
from it: a month that the file wrote last returns to the last other commit that holds it, or to
the table's opening rows.  Only those months are written again.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.operators.joins import broadcast_if_small
from feedhouse.operators.landing import ARRIVAL_ORDER
from feedhouse.operators.periods import MAX_LITERAL_MONTHS, batch_months, in_months
from feedhouse.operators.replay import last_writers, replay_restatements
from feedhouse.plans.context import FeedContext
from feedhouse.plans.delimited_jobs import (
    BASE_COLUMNS_SQL,
    DATE_COLUMN,
    DELIMITED_HEADER_CHECK_SQL,
    FEE_COLUMN,
    FIRST_WAITING_SQL,
    LOADABLE_DELIMITED_SQL,
    _typed_sql,
    incoming_records,
    waiting_good_files,
)
from feedhouse.plans.restatement_jobs import MONTHLY_RESTATEMENT_LOAD_SQL
from feedhouse.sinks.catalog import NO_DATE, CatalogTables

FIRST_KEPT = "202301"
KEPT_CHANGES = timedelta(days=31)


def committed_table(ctx: FeedContext, commits: DataFrame) -> DataFrame:
    """The opening table after all ``commits``.  A month holds the records of the last commit
    with that month.  Rows without a date stay once for each commit of their file."""
    last = F.max(F.struct("committed_at", "commit_id")).alias("last")
    files = commits.groupBy("file_id").agg(last, F.count("*").alias("times")).select("file_id", "last.*", "times")
    records = ctx.records(ctx.loadable_delimited().join(broadcast_if_small(files.select("file_id")), "file_id", "left_semi"))
    names = ctx.mapping.target_names
    order = ("committed_at", "commit_id")
    winners = last_writers(ctx.held_months, files, order)
    table = replay_restatements(ctx.tables.base_opening, records, files, names, DATE_COLUMN, order, winners)
    again = records.where(F.col(DATE_COLUMN).isNull()).join(broadcast_if_small(files.where("times > 1")), "file_id")
    copies = F.explode(F.array_repeat(F.lit(0), (F.col("times") - 1).cast("int"))).alias("copy")
    return table.unionByName(again.select(*names, copies).drop("copy"))


def _months_of(held: DataFrame) -> list[str] | None:
    """The months of some files as a list, or None when there are too many to inline."""
    rows = held.where("period IS NOT NULL").select("period").distinct().limit(MAX_LITERAL_MONTHS + 1).collect()
    return None if len(rows) > MAX_LITERAL_MONTHS else sorted(r[0] for r in rows)


def last_committed_file(ctx: FeedContext) -> int | None:
    """The file of the last commit that added a record."""
    filled = ctx.held_months.select("file_id").distinct()
    last = F.max_by("file_id", F.struct("committed_at", "commit_id"))
    return ctx.tables.base_commits.join(filled, "file_id").agg(last).first()[0]


def back_out(ctx: FeedContext, tables: CatalogTables, table: str, file_id: int) -> None:
    """Undo every commit of a file in the stored table.  The months that the file holds, and the
    rows without a date, are written again from the other commits; all other months keep their
    files.  If that fails the table stays as it is.  Undoing a file that was never committed
    changes nothing.  Appends one row to the log."""
    commits = ctx.tables.base_commits
    path = ctx.files.where(F.col("file_id") == file_id).select("path").first()
    path = path and path[0]
    try:
        n = None
        if commits.where(F.col("file_id") == file_id).head(1):
            months = _months_of(ctx.held_months.where(F.col("file_id") == file_id))
            if months is None:
                raise ValueError("The file holds too many months to undo it; rebuild the table from the commit log")
            rows = committed_table(ctx, commits.where(F.col("file_id") != file_id))
            rows, n = tables.stage(rows.where(F.col(DATE_COLUMN).isNull() | in_months(DATE_COLUMN, months)), table)
            tables.restate(table, rows, DATE_COLUMN, also=[*months, NO_DATE])
    except Exception as exc:
        tables.append_audit([(table, path, "failed", f"Undo failed: {exc}", None)])
        raise
    tables.append_audit([(table, path, "success", "file undone" if n is not None else "file was never committed", n)])


def back_out_restatement(spark: SparkSession, root: str, file_id: int | None = None, tables: CatalogTables | None = None) -> DataFrame:
    """The stored table as if a file (default: that of the last commit with records) had never
    been applied.  Without ``tables`` the stored table is first built from the commit log."""
    ctx = FeedContext(spark, root)
    table = ctx.delimited_feed
    if tables is None:
        tables = CatalogTables.for_run(spark, "undo")
        tables.restate(table, committed_table(ctx, ctx.tables.base_commits), DATE_COLUMN)
    file_id = last_committed_file(ctx) if file_id is None else file_id
    if file_id is not None:
        back_out(ctx, tables, table, file_id)
    return tables.read_table(table)


def expire_old_periods(spark: SparkSession, root: str, first_kept: str = FIRST_KEPT, tables: CatalogTables | None = None) -> DataFrame:
    """The stored table without the months before ``first_kept`` (yyyyMM).  Rows without a date
    always stay.  Nothing is written but the catalog and one log row: the months that stay keep
    their files.  Without ``tables`` the stored transactions are first copied into one."""
    ctx = FeedContext(spark, root)
    table = ctx.delimited_feed
    if tables is None:
        tables = CatalogTables.for_run(spark, "expiry")
        tables.restate(table, ctx.tables.base_transactions, DATE_COLUMN)
    try:
        gone = tables.keep_months(table, lambda month: month >= first_kept)
    except Exception as exc:
        tables.append_audit([(table, None, "failed", f"Deleting months before {first_kept} failed: {exc}", None)])
        raise
    tables.append_audit([(table, None, "success", f"deleted {len(gone)} months before {first_kept}", None)])
    return tables.read_table(table)


def row_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Each distinct row whose number of copies differs between two tables, and ``change``, the
    copies in the new one minus those in the old one.  NULL equals NULL."""
    sides = old.withColumn("change", F.lit(-1)).union(new.withColumn("change", F.lit(1)))
    return sides.groupBy(*new.columns).agg(F.sum("change").alias("change")).filter("change != 0")


def with_changes(table: DataFrame, changes: DataFrame) -> DataFrame:
    """The rows of a table after :func:`row_changes` were applied to it."""
    copies = table.withColumn("change", F.lit(1).cast("bigint")).union(changes.select(*table.columns, "change"))
    copies = copies.groupBy(*table.columns).agg(F.sum("change").cast("int").alias("copies")).filter("copies > 0")
    return copies.select(*table.columns, F.explode(F.array_repeat(F.lit(0), F.col("copies"))).alias("copy")).drop("copy")


def follow(tables: CatalogTables, table: str, changes: DataFrame) -> None:
    """Bring a copy of the stored table up to date from row changes alone.  Months without a
    change keep their files."""
    months = batch_months(changes, DATE_COLUMN)
    if months is None:
        raise ValueError("The changes touch too many months; copy the whole table instead")
    touched = F.col(DATE_COLUMN).isNull() | in_months(DATE_COLUMN, months)
    rows, _ = tables.stage(with_changes(tables.read_table(table).where(touched), changes), table)
    tables.restate(table, rows, DATE_COLUMN, also=[*months, NO_DATE])


def changes_since(ctx: FeedContext, since: datetime | None = None) -> tuple[DataFrame, DataFrame]:
    """The stored table just before the first commit at or after ``since`` (default: 31 days
    before the last commit), and its row changes from then to the last commit.  Commits of
    files whose header can't be mapped change nothing and don't count.

    Only months that a commit since then holds are compared, and the rows without a date."""
    mapped = broadcast_if_small(ctx.header_checks().filter("ok").select("file_id"))
    commits = ctx.tables.base_commits.join(mapped, "file_id", "left_semi")
    if since is None:
        last = commits.agg(F.max("committed_at")).first()[0]
        since = last and last - KEPT_CHANGES
    recent = F.col("committed_at") >= F.lit(since).cast("timestamp")
    months = _months_of(ctx.held_months.join(commits.filter(recent).select("file_id"), "file_id", "left_semi"))
    old, new = committed_table(ctx, commits.filter(~recent)), committed_table(ctx, commits)
    touched = F.lit(True) if months is None else F.col(DATE_COLUMN).isNull() | in_months(DATE_COLUMN, months)
    return old, row_changes(old.filter(touched), new.filter(touched))


def stored_table_changes(
    spark: SparkSession, root: str, since: datetime | None = None, tables: CatalogTables | None = None
) -> DataFrame:
    """The net row changes of the stored table since a time, for downstream copies to follow
    without a full reload: each distinct row with the copies gained or lost.

    With ``tables`` the copy there, which must be as the table was at that time, is brought up to
    date from the changes.  Without, such a copy is made first."""
    ctx = FeedContext(spark, root)
    table = ctx.delimited_feed
    old, changes = changes_since(ctx, since)
    if tables is None:
        tables = CatalogTables.for_run(spark, "changes")
        tables.restate(table, old, DATE_COLUMN)
    tables.replace_table(changes, f"{table}_changes")
    changes = tables.read_table(f"{table}_changes")
    follow(tables, table, changes)
    return changes


def changed_columns(table: DataFrame) -> dict[str, DataFrame]:
    """The stored table after each change of its columns that is under consideration."""
    return {
        "wider_fee": table.withColumn(FEE_COLUMN, F.col(FEE_COLUMN).cast("decimal(28,4)")),
        "date_to_timestamp": table.withColumn(DATE_COLUMN, F.col(DATE_COLUMN).cast("timestamp")),
        "text_to_date": table.withColumn("TransType", F.lit(None).cast("date")),
        "added_column": table.withColumn("added", F.lit(None).cast("string")),
    }


def try_load(tables: CatalogTables, table: str, path: str | None, incoming: DataFrame | None) -> str:
    """Restate a table from staged rows, and log and return how that ended.  A refused load
    leaves the table as it was."""
    try:
        if incoming is None:
            raise ValueError("No file is waiting")
        tables.restate(table, incoming, DATE_COLUMN)
        status, message, n = "success", "load completed", incoming.count()
    except Exception as exc:
        status, message, n = "failed", f"Load failed: {exc}", None
    tables.append_audit([(table, path, status, message, n)])
    return status


def schema_change_drill(spark: SparkSession, root: str, file_id: int | None = None, tables: CatalogTables | None = None) -> DataFrame:
    """Which changes of the stored table's columns the monthly load survives, to know before one
    is made: each change is made to a stored copy of its own, and one file (default: the first
    waiting one with a good header) is loaded into every copy with its usual columns.

    One row per change: how the load ended, and the copy's rows and fees afterwards."""
    ctx = FeedContext(spark, root)
    feed = ctx.delimited_feed
    tables = tables or CatalogTables.for_run(spark, "columns")
    if file_id is None:
        waiting = waiting_good_files(ctx).orderBy(*ARRIVAL_ORDER).first()
        file_id = waiting and waiting["file_id"]
    incoming = path = None
    if file_id is not None:
        incoming, _ = tables.stage(incoming_records(ctx, file_id).drop("file_id", "line_no"), feed)
        path = ctx.files.where(F.col("file_id") == file_id).first()["path"]
    outcomes = []
    for change, copy in changed_columns(ctx.tables.base_transactions).items():
        name = f"{feed}_{change}"
        tables.restate(name, copy, DATE_COLUMN)
        status = try_load(tables, name, path, incoming)
        after = tables.read_table(name).agg(F.count("*").alias("n_rows"), F.sum(FEE_COLUMN).cast("decimal(28,2)").alias("fee_total"))
        outcomes.append(after.select(F.lit(change).alias("change"), F.lit(status).alias("status"), "n_rows", "fee_total"))
    return reduce(DataFrame.union, outcomes)


def _committed_sql(commits: str) -> str:
    """The table after the commits in a view: no two commits write one month in the end."""
    return f"""
SELECT {BASE_COLUMNS_SQL} FROM records JOIN {commits} USING (file_id)
WHERE period IS NULL OR (committed_at, commit_id) = (
    SELECT max((c.committed_at, c.commit_id)) FROM {commits} c JOIN held USING (file_id) WHERE held.period = records.period)
UNION ALL
SELECT {BASE_COLUMNS_SQL} FROM base_opening
WHERE "TransactionDate" IS NULL
   OR strftime("TransactionDate", '%Y%m') NOT IN (SELECT period FROM held JOIN {commits} USING (file_id))"""


STORED_TABLE_CHANGES_SQL = f"""
WITH {_typed_sql(LOADABLE_DELIMITED_SQL)},
records AS (SELECT typed.*, strftime("TransactionDate", '%Y%m') AS period FROM typed),
held AS (SELECT DISTINCT file_id, period FROM records WHERE period IS NOT NULL),
counted AS (SELECT * FROM base_commits WHERE file_id IN (SELECT file_id FROM ({DELIMITED_HEADER_CHECK_SQL}) WHERE ok)),
earlier AS (SELECT * FROM counted WHERE committed_at < (SELECT max(committed_at) - INTERVAL {31 * 24} HOUR FROM counted)),
sides AS (SELECT *, 1 AS copies FROM ({_committed_sql("counted")})
          UNION ALL
          SELECT *, -1 FROM ({_committed_sql("earlier")}))
SELECT {BASE_COLUMNS_SQL}, sum(copies)::BIGINT AS change FROM sides GROUP BY ALL HAVING sum(copies) <> 0
"""

BACK_OUT_RESTATEMENT_SQL = f"""
WITH {_typed_sql(LOADABLE_DELIMITED_SQL)},
records AS (SELECT typed.*, strftime("TransactionDate", '%Y%m') AS period FROM typed),
bad AS (SELECT file_id FROM base_commits WHERE file_id IN (SELECT file_id FROM typed)
        ORDER BY committed_at DESC, commit_id DESC LIMIT 1),
commits AS (SELECT * FROM base_commits WHERE file_id NOT IN (SELECT file_id FROM bad)),
held AS (SELECT DISTINCT file_id, period FROM records WHERE period IS NOT NULL),
winners AS (SELECT period, arg_max(file_id, (committed_at, commit_id)) AS file_id FROM held JOIN commits USING (file_id) GROUP BY period)
SELECT {BASE_COLUMNS_SQL} FROM records JOIN winners USING (file_id, period)
UNION ALL
SELECT {BASE_COLUMNS_SQL} FROM records JOIN commits USING (file_id) WHERE period IS NULL
UNION ALL
SELECT {BASE_COLUMNS_SQL} FROM base_opening
WHERE "TransactionDate" IS NULL OR strftime("TransactionDate", '%Y%m') NOT IN (SELECT period FROM winners)
"""

SCHEMA_CHANGE_DRILL_SQL = f"""
WITH changes(change, accepted) AS (VALUES ('wider_fee', true), ('date_to_timestamp', true), ('text_to_date', false), ('added_column', false)),
tried AS (SELECT change, accepted AND EXISTS (FROM ({FIRST_WAITING_SQL})) AS loaded FROM changes),
tables AS (SELECT true AS loaded, count(*) AS n_rows, sum("AdminFee")::DECIMAL(28,2) AS fee_total FROM ({MONTHLY_RESTATEMENT_LOAD_SQL})
           UNION ALL
           SELECT false, count(*), sum("AdminFee")::DECIMAL(28,2) FROM base_transactions)
SELECT change, CASE WHEN loaded THEN 'success' ELSE 'failed' END AS status, n_rows, fee_total FROM tried JOIN tables USING (loaded)
"""

EXPIRE_OLD_PERIODS_SQL = f"""
SELECT {BASE_COLUMNS_SQL} FROM base_transactions
WHERE "TransactionDate" IS NULL OR strftime("TransactionDate", '%Y%m') >= '{FIRST_KEPT}'
"""

"""Streaming ingestion jobs over arrival notices: restate the transaction table
from each delimited file, or refresh each fixed-width feed's table, exactly once
and in arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedhouse.operators import landing as ld
from feedhouse.operators.fixed_width import parse_long
from feedhouse.operators.joins import local_if_small
from feedhouse.plans.context import FeedContext
from feedhouse.plans.fixed_width_jobs import LAYOUT_COLUMNS_SQL, REPARSE_FIXED_WIDTH_HISTORY_SQL, refresh, stage_refreshes
from feedhouse.plans.landing_reports import ELIGIBLE_FILES_SQL
from feedhouse.plans.restatement_jobs import BASE_TABLE, restate_from_file, restate_from_staged, stage_restatements
from feedhouse.session import new_run_dir
from feedhouse.sinks.warehouse import Warehouse
from feedhouse.streaming.ingest import ingest_notices, requeue_failed


def ingest_landed_once(spark: SparkSession, root: str, notices_dir: str, warehouse: str | None = None) -> DataFrame:
    """Restate the transaction table from each newly noticed delimited file, one
    after the other in arrival order, and return the table as stored.  Files noticed
    together are checked and staged together.  Failed files
    stay in landing and are re-noticed for the next run.  A file that is applied late,
    after newer ones, leaves the months that they hold alone."""
    ctx = FeedContext(spark, root)
    wh = Warehouse(spark, warehouse or new_run_dir(spark, "ingest"))
    requeue_failed(spark, wh, ctx.files.filter(ctx.rules.is_delimited()), notices_dir)

    paths, staged = {}, {}

    def prepare(notices: DataFrame) -> None:
        staged.clear()
        files = noticed_files(ctx, wh, notices)
        paths.update({r["file_id"]: r["path"] for r in files.collect()})
        staged.update(stage_restatements(ctx, wh, files))

    def load(file_id: int, feed: str) -> None:
        if file_id in staged:
            restate_from_staged(wh, file_id, feed, paths[file_id], staged[file_id])
        else:
            newer = newer_applied(ctx, wh, feed, file_id)
            restate_from_file(ctx, wh, file_id, BASE_TABLE, load_id=str(file_id), newer=newer)

    ingest_notices(spark, notices_dir, wh, "delimited", load, prepare)
    if not wh.has_table(BASE_TABLE):
        return ctx.tables.base_transactions
    return wh.read_restated(BASE_TABLE, ctx.tables.base_transactions.schema)


def ingest_fixed_width_stream(
    spark: SparkSession, root: str, notices_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Full-refresh each fixed-width feed from every newly noticed file, one after the
    other in arrival order.  Files noticed together are parsed and staged together.  A file retried after a newer one of its feed has
    loaded is retired without loading, so a feed's table never goes back.  Returns,
    for every feed that loaded, the rows of its current file in long form (``feed,
    file_id, line_no, ordinal, field_name, value``)."""
    ctx = FeedContext(spark, root)
    wh = Warehouse(spark, warehouse or new_run_dir(spark, "ingest"))
    requeue_failed(spark, wh, ctx.files.filter(~ctx.rules.is_delimited()), notices_dir)

    noticed, staged = {}, {}

    def prepare(notices: DataFrame) -> None:
        staged.clear()
        files = noticed_files(ctx, wh, notices)
        noticed.update({r["file_id"]: (r["path"], r["late"]) for r in files.collect()})
        staged.update(stage_refreshes(ctx, wh, files.filter(~F.col("late"))))

    def load(file_id: int, feed: str) -> None:
        path, late = noticed.get(file_id, (None, False))
        if late:
            wh.record_archive([(file_id, feed, path)])
            wh.append_audit([(feed, path, "skipped", "a newer file is loaded", None)])
        else:
            refresh(ctx, wh, feed, file_id, path, staged.get(file_id))

    ingest_notices(spark, notices_dir, wh, "fixed", load, prepare)
    return current_fixed_width_tables(ctx, wh)


def noticed_files(ctx: FeedContext, wh: Warehouse, notices: DataFrame) -> DataFrame:
    """The noticed files as listed.  ``late`` tells those that landed before a file of their feed
    that this warehouse has loaded; there are none in any run that keeps the order."""
    place = F.struct(*ld.ARRIVAL_ORDER)
    loaded = ctx.files.join(wh.archived(), "file_id", "left_semi").groupBy("feed").agg(F.max(place).alias("newest"))
    files = ctx.files.join(notices, "file_id", "left_semi").join(loaded, "feed", "left")
    late = F.coalesce(F.col("newest") > place, F.lit(False))
    return local_if_small(files.select("file_id", "feed", "path", "landed_at", late.alias("late")))


def newer_applied(ctx: FeedContext, wh: Warehouse, feed: str, file_id: int) -> DataFrame | None:
    """The files of a feed that this warehouse has loaded although they landed after
    ``file_id``; None if there are none, as in any run that keeps the order."""
    place = F.struct(*ld.ARRIVAL_ORDER)
    files = ctx.files.filter(F.col("feed") == feed)
    own = F.broadcast(files.filter(F.col("file_id") == file_id).select(place.alias("own")))  # one row
    loaded = files.join(wh.archived(), "file_id", "left_semi")
    newer = loaded.join(own, place > F.col("own")).drop("own")
    return None if newer.isEmpty() else newer


def current_fixed_width_tables(ctx: FeedContext, wh: Warehouse) -> DataFrame:
    """Each fixed-width feed's current content in long form: the last file loaded
    for it, in arrival order."""
    loaded = wh.archived().select("file_id").distinct()
    files = ctx.files.join(loaded, "file_id", "left_semi").filter(~ctx.rules.is_delimited())
    latest = files.withColumn("rk", ld.arrival_rank("feed")).withColumn(
        "n", F.count(F.lit(1)).over(Window.partitionBy("feed"))
    ).filter(F.col("rk") == F.col("n")).select("file_id", "feed")
    parsed = parse_long(ctx.tables.fixed_lines, latest, ctx.layout_columns())
    return parsed.join(latest, "file_id").select("feed", "file_id", "line_no", "ordinal", "field_name", "value")


def _fixed_stream_sql() -> str:
    return f"""
WITH e AS (SELECT * FROM ({ELIGIBLE_FILES_SQL}) WHERE kind = 'fixed'
           AND feed IN (SELECT feed FROM ({LAYOUT_COLUMNS_SQL}))),
last AS (SELECT feed, arg_max(file_id, (landed_at, path, file_id)) AS file_id FROM e GROUP BY feed),
h AS ({REPARSE_FIXED_WIDTH_HISTORY_SQL})
SELECT last.feed, h.file_id, h.line_no, h.ordinal, h.field_name, h.value FROM h JOIN last USING (file_id)
"""


# DuckDB statement of the stream's final result, used to check it.
INGEST_FIXED_WIDTH_STREAM_SQL = _fixed_stream_sql()

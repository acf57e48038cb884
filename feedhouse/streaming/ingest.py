"""Exactly-once ingestion of landed files, in arrival order.

Two sources of landed files are supported:

* **Arrival notices** - one small record per landed file (``file_id, feed, path,
  size_bytes, landed_at``) dropped into a notice folder, as a landing service or
  an object-store event queue produces them.  The file's content is read from
  the line tables.  :func:`ingest_notices` streams the folder one notice file
  per micro-batch and applies each landed file with a loader callback.
* **Files themselves** - :func:`ingest_files_once` streams the landing folder
  with the file source (one file per micro-batch, oldest first) and moves each
  file to an archive folder after its batch commits.

In both, the stream checkpoint records which inputs were handled, so a restart
applies nothing twice; the loader is also skipped for files already archived,
so a micro-batch replayed after a crash is a no-op.  A failed file is not
archived: its notice is remembered in the warehouse, and :func:`requeue_failed`
posts it again, so the next run retries it.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.operators.landing import ARRIVAL_ORDER
from feedhouse.sinks.warehouse import NOTICE_SCHEMA, Warehouse

log = logging.getLogger(__name__)

NOTICE_TIME = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def post_notices(files: DataFrame, notices_dir: str) -> None:
    """Add one notice file that names every file of a listing to the notice folder,
    on whatever storage holds it.  Times keep their microseconds, as they decide the
    order in which files are applied."""
    notices = files.select("file_id", "feed", "path", "size_bytes", "landed_at")
    writer = notices.coalesce(1).write.mode("append").option("timestampFormat", NOTICE_TIME)
    writer.json(notices_dir)


def ingest_notices(
    spark: SparkSession,
    notices_dir: str,
    wh: Warehouse,
    name: str,
    load: Callable[[int, str], None],
    prepare: Callable[[DataFrame], None] | None = None,
) -> None:
    """Apply every new notice in ``notices_dir`` with ``load(file_id, feed)``, one
    landed file at a time in arrival order.  ``load`` records success (archive
    and audit) itself; a load that raises, for whatever reason, leaves its file in
    landing and its notice among those to retry, and the stream goes on with the
    next file.

    ``prepare(notices)`` is called before the first of the files that one notice file names,
    to read them all in one pass.  If it raises, ``load`` is called all the same."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        # A micro-batch holds one notice file: a short row for each file to apply in turn.
        notices = batch.orderBy(*ARRIVAL_ORDER).collect()
        ids = spark.createDataFrame([(int(r["file_id"]),) for r in notices], "file_id bigint")
        done = {int(r[0]) for r in wh.archived().join(ids, "file_id", "left_semi").select("file_id").collect()}
        waiting, failed = [row for row in notices if int(row["file_id"]) not in done], []
        if prepare is not None and waiting:
            try:
                prepare(spark.createDataFrame(waiting, NOTICE_SCHEMA))
            except Exception as exc:
                log.warning("preparing %d files failed, each is read on its own: %s", len(waiting), exc)
        with wh.logging_together():
            for row in waiting:
                fid = int(row["file_id"])
                if fid in done:
                    continue
                try:
                    load(fid, row["feed"])
                    done.add(fid)
                except Exception as exc:
                    log.warning("loading file %d of %s failed, to be retried: %s", fid, row["feed"], exc)
                    failed.append(row)
        if failed:
            wh.record_not_loaded(spark.createDataFrame(failed, NOTICE_SCHEMA))

    stream = spark.readStream.schema(NOTICE_SCHEMA).option("maxFilesPerTrigger", 1).json(notices_dir)
    query = (
        stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", wh.checkpoint(name))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def requeue_failed(spark: SparkSession, wh: Warehouse, files: DataFrame, notices_dir: str) -> int:
    """Post a new notice for every noticed file whose load failed and that is still
    in landing, so the next run retries it.  ``files`` is the listing.  Files are
    told apart by ``file_id``: a path can land twice."""
    present = files.filter(F.col("archived_at").isNull()).select("file_id")
    retry = (
        wh.not_loaded()
        .dropDuplicates(["file_id"])
        .join(wh.archived().select("file_id"), "file_id", "left_anti")
        .join(present, "file_id", "left_semi")
    )
    n = retry.count()
    if n:
        post_notices(retry, notices_dir)
    return n


def ingest_files_once(
    spark: SparkSession,
    landing_dir: str,
    checkpoint_dir: str,
    load: Callable[[str], None],
    archive_dir: str | None = None,
    path_glob: str = "*",
) -> None:
    """Load each file that lands under ``landing_dir`` exactly once, oldest first.

    ``load(path)`` gets one file per micro-batch.  With ``archive_dir`` Spark moves
    each file there after its batch commits (``cleanSource=archive``); a failing
    load fails the batch, so the file stays and is retried by the next run.
    """
    reader = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("maxFilesPerTrigger", 1)
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", path_glob)
    )
    if archive_dir is not None:
        if archive_dir.rstrip("/").startswith(landing_dir.rstrip("/") + "/"):
            raise ValueError("the archive folder must not lie inside the landing folder")
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    stream = reader.load(landing_dir).select("path")

    def apply(batch: DataFrame, batch_id: int) -> None:
        for row in batch.collect():
            load(row["path"])

    query = (
        stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()

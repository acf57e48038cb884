"""A warehouse folder of path-based Parquet tables, and the writes loads make.

Layout under the root::

    tables/<name>/               target tables (the restated one partitioned by period)
    staging/<name>_staging/      per-target staging, replaced on every load
    quarantine/<name>/           records a load refused
    load_audit/                  one row per load attempt
    archive/                     one row per file retired from landing
    not_loaded/                  the notice of each file whose load failed, for retries
    replaced/<name>-<id>/        what a replaced table or dropped staging held
    checkpoints/<name>/          stream checkpoints

Writes follow three rules.  A load evaluates its whole input before the target
changes, so bad input fails with the target untouched.  A whole table is written
beside its target and moved into place once complete; an interrupted write leaves
the old table, and a folder without a marker of completion is never taken for a
table.  (Every table gets a marker of our own, as clusters often switch Spark's off.)
What was replaced is moved aside and never deleted here.  A month
restatement is one dynamic partition overwrite, so the removed months and the
inserted rows are a single write.  Neither gives snapshot isolation: run one
writer per target.

Many files that wait together are staged together, each in a folder of its own
(:meth:`Warehouse.stage_files`).  Each is then applied in turn by moving its folders
into place, which reads and writes no row.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedhouse.functions.periods import month_key
from feedhouse.operators.audit import AUDIT_SCHEMA
from feedhouse.operators.periods import align_by_position
from feedhouse.session import move_path, path_exists, touch

ARCHIVE_SCHEMA = "file_id bigint, feed string, path string, archived_at timestamp"
NOTICE_SCHEMA = "file_id bigint, feed string, path string, size_bytes bigint, landed_at timestamp"
PERIOD = "period"
# Partition value prefix for rows without a date; every load gets its own, so a
# restatement never replaces no-date rows stored earlier.
NO_DATE = "nodate-"
COMPLETE = "_COMPLETE"
STAGED_FILE = "__file"
"""Partition column of a staging table that holds several files."""
LOGGED_TOGETHER = 500
"""Log rows held back at most before they are written."""


@dataclass
class Warehouse:
    spark: SparkSession
    root: str
    _held: dict[str, tuple[str, list[tuple]]] | None = field(default=None, init=False, repr=False)

    def __post_init__(self):
        self.root = self.root.rstrip("/")

    # ------------------------------------------------------------ locations

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def staging(self, target: str) -> str:
        """Staging is named after its target, so loads into different targets never
        share one."""
        return f"{self.root}/staging/{target}_staging"

    def quarantine(self, target: str) -> str:
        return f"{self.root}/quarantine/{target}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    @property
    def audit_path(self) -> str:
        return f"{self.root}/load_audit"

    @property
    def archive_path(self) -> str:
        return f"{self.root}/archive"

    @property
    def not_loaded_path(self) -> str:
        return f"{self.root}/not_loaded"

    # ------------------------------------------------------------ reads

    def exists(self, path: str) -> bool:
        """Whether a table folder exists, asked of the cluster's file system."""
        return path_exists(self.spark, path)

    def has_table(self, name: str) -> bool:
        """Whether a complete table of that name is stored.  Finishes a replacement
        that stopped between writing the new table and moving it into place."""
        if not self._complete(self.table(name)) and self._complete(self._incoming(name)):
            self._put_in_place(name)
        return self._complete(self.table(name))

    def _complete(self, path: str) -> bool:
        """Whether a table was written to its end: marked by us, or by Spark."""
        return any(self.exists(f"{path}/{marker}") for marker in (COMPLETE, "_SUCCESS"))

    def _incoming(self, name: str) -> str:
        return f"{self.root}/incoming/{name}"

    def set_aside(self, path: str) -> None:
        """Move a table's folder out of the way, if there is one."""
        if self.exists(path):
            move_path(self.spark, path, f"{self.root}/replaced/{path.rsplit('/', 1)[-1]}-{uuid.uuid4().hex}")

    def _put_in_place(self, name: str) -> None:
        self.set_aside(self.table(name))
        move_path(self.spark, self._incoming(name), self.table(name))

    def _read(self, path: str, schema: str | StructType) -> DataFrame:
        """A table, or an empty one with ``schema`` if it was never written."""
        if not self.exists(path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def read_table(self, name: str, schema: str | StructType | None = None) -> DataFrame:
        self.has_table(name)
        if schema is None:
            return self.spark.read.parquet(self.table(name))
        return self._read(self.table(name), schema)

    def audit(self) -> DataFrame:
        return self._read(self.audit_path, AUDIT_SCHEMA)

    def archived(self) -> DataFrame:
        return self._read(self.archive_path, ARCHIVE_SCHEMA)

    def not_loaded(self) -> DataFrame:
        return self._read(self.not_loaded_path, NOTICE_SCHEMA)

    # ------------------------------------------------------------ writes

    def stage(self, df: DataFrame, target: str) -> tuple[DataFrame, int]:
        """Replace ``target``'s staging table with ``df`` (unpartitioned) and read it
        back.  Returns the staged rows and their count, observed during the write."""
        obs = Observation(f"stage_{uuid.uuid4().hex[:8]}")
        path = self.staging(target)
        df.observe(obs, F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path), int(obs.get["n"])

    def stage_files(self, df: DataFrame, target: str, *by: str) -> list[Row]:
        """Replace ``target``'s staging table with the rows of many files, told apart by
        STAGED_FILE.  Each file gets a folder, with one in it for each value of ``by``.
        Returns these values with their numbers of rows (``n``)."""
        by, path = (STAGED_FILE, *by), self.staging(target)
        writer = df.hint("rebalance", *by).write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy(*by).parquet(path)
        stored = self.spark.read.schema(df.select(*by).schema).parquet(path)
        return stored.groupBy(*by).agg(F.count(F.lit(1)).alias("n")).collect()

    def stage_months(self, df: DataFrame, target: str, date_col: str = "TransactionDate") -> list[Row]:
        """:meth:`stage_files` with a folder for each month of a file, and one for its rows without a date."""
        tag = F.concat(F.lit(NO_DATE), F.col(STAGED_FILE))
        return self.stage_files(df.withColumn(PERIOD, F.coalesce(month_key(date_col), tag)), target, PERIOD)

    def _staged_file(self, target: str, file_id: int) -> str:
        return f"{self.staging(target)}/{STAGED_FILE}={file_id}"

    def replace_with_staged(self, name: str, file_id: int) -> None:
        """Replace a table's rows and schema with one of the files staged for it."""
        self.set_aside(self._incoming(name))
        move_path(self.spark, self._staged_file(name, file_id), self._incoming(name))
        touch(self.spark, f"{self._incoming(name)}/{COMPLETE}")
        self._put_in_place(name)

    def restate_with_staged(self, name: str, file_id: int, periods: Iterable[str]) -> None:
        """Replace the stored ``periods`` with those of one of the files staged for the table."""
        for period in periods:
            folder = f"{PERIOD}={period}"
            self.set_aside(f"{self.table(name)}/{folder}")
            move_path(self.spark, f"{self._staged_file(name, file_id)}/{folder}", f"{self.table(name)}/{folder}")

    def replace_table(self, df: DataFrame, name: str) -> int:
        """Replace a table's rows and schema with ``df``.  The rows are staged, then
        written beside the table and moved into place, so neither a failing input
        nor a failing write changes the table."""
        staged, n = self.stage(df, name)
        staged.write.mode("overwrite").parquet(self._incoming(name))
        touch(self.spark, f"{self._incoming(name)}/{COMPLETE}")
        self._put_in_place(name)
        return n

    def append_by_position(self, df: DataFrame, name: str) -> int:
        """Append ``df`` to an unpartitioned table, matching columns by position
        after checking arity and types against the stored schema (a new table
        takes ``df``'s schema).  Returns the rows appended."""
        path = self.table(name)
        if self.exists(path):
            df = align_by_position(df, self.spark.read.parquet(path))
        obs = Observation(f"append_{uuid.uuid4().hex[:8]}")
        df.observe(obs, F.count(F.lit(1)).alias("n")).write.mode("append").parquet(path)
        touch(self.spark, f"{path}/{COMPLETE}")
        return int(obs.get["n"])

    def append_audit(self, rows: list[tuple]) -> None:
        """Append audit rows ``(table_name, file, status, message, n_rows)``, logged now."""
        now = datetime.now(timezone.utc)
        data = [(t, f, s, m, n, now) for (t, f, s, m, n) in rows]
        self._log(self.audit_path, AUDIT_SCHEMA, data)

    def record_archive(self, rows: list[tuple]) -> None:
        """Retire files from landing: append ``(file_id, feed, path)`` to the archive log."""
        now = datetime.now(timezone.utc)
        data = [(int(i), fd, p, now) for (i, fd, p) in rows]
        self._log(self.archive_path, ARCHIVE_SCHEMA, data)

    def _log(self, path: str, schema: str, rows: list[tuple]) -> None:
        if self._held is None:
            self.spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)
            return
        self._held.setdefault(path, (schema, []))[1].extend(rows)
        if sum(len(held) for _, held in self._held.values()) >= LOGGED_TOGETHER:
            self._write_held()

    def _write_held(self) -> None:
        for path in list(self._held):
            schema, rows = self._held[path]
            self.spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)
            del self._held[path]

    @contextmanager
    def logging_together(self) -> Iterator[None]:
        """Write the audit and archive rows of many loads in few writes, the last when the block ends."""
        self._held = {}
        try:
            yield
        finally:
            try:
                self._write_held()
            finally:
                self._held = None

    def record_not_loaded(self, notices: DataFrame) -> None:
        """Remember the notices of files whose load failed, so a later run retries them."""
        notices.coalesce(1).write.mode("append").parquet(self.not_loaded_path)

    # ------------------------------------------------------------ restated table

    def init_restated(self, name: str, df: DataFrame, date_col: str = "TransactionDate") -> None:
        """Store ``df`` as a table partitioned by month; rows without a date go to a
        no-date partition of their own.  Rows are rebalanced by month, so a large
        month is written by many tasks rather than one."""
        tag = NO_DATE + "initial"
        out = df.withColumn(PERIOD, F.coalesce(month_key(date_col), F.lit(tag)))
        out.hint("rebalance", PERIOD).write.mode("overwrite").partitionBy(PERIOD).parquet(self._incoming(name))
        touch(self.spark, f"{self._incoming(name)}/{COMPLETE}")
        self._put_in_place(name)

    def read_restated(self, name: str, schema: StructType) -> DataFrame:
        """The restated table with its stored schema; the period column is hidden."""
        full = StructType(list(schema.fields)).add(PERIOD, "string")
        return self.spark.read.schema(full).parquet(self.table(name)).drop(PERIOD)

    def restate(self, name: str, staged: DataFrame, date_col: str = "TransactionDate", load_id: str | None = None):
        """Replace every stored month that ``staged`` holds and append its rows, in
        one dynamic partition overwrite.  Months absent from ``staged`` keep their
        files; rows without a date land in a new no-date partition."""
        tag = NO_DATE + (load_id or f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}")
        out = staged.withColumn(PERIOD, F.coalesce(month_key(date_col), F.lit(tag)))
        (
            out.hint("rebalance", PERIOD)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(PERIOD)
            .parquet(self.table(name))
        )
        touch(self.spark, f"{self.table(name)}/{COMPLETE}")

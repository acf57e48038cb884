"""The scheduled entry point: run every feed's load once.

Fixed-width feeds are skipped unless exactly one eligible file waits, fail on
an invalid layout, and otherwise replace their table.  The delimited feed fails
unless exactly one eligible file with a good header waits, and otherwise
restates the transaction table.  Every feed gets one audit row; a failing feed
never stops the others; the run reports failure if any feed failed.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.operators import landing as ld
from feedhouse.plans.context import FeedContext
from feedhouse.plans.fixed_width_jobs import full_refresh
from feedhouse.plans.restatement_jobs import BASE_TABLE, restate_from_file
from feedhouse.session import new_run_dir
from feedhouse.sinks.warehouse import Warehouse


@dataclass
class NightlyRun:
    audit: DataFrame
    failed: bool


def run_all_feeds(ctx: FeedContext, wh: Warehouse) -> NightlyRun:
    ready = {r["feed"]: r for r in ld.readiness(ctx.files, ctx.rules).collect()}
    layouts = {r["feed"]: r for r in ctx.layout_validation().collect()}
    eligible = {r["path"]: int(r["file_id"]) for r in ctx.eligible().select("path", "file_id").collect()}
    delimited = set(ctx.rules.delimited_feeds)
    failed = False
    for feed in sorted(ready):
        r = ready[feed]
        if feed in delimited:
            if not r["ready"]:
                wh.append_audit([(feed, None, "failed", f"Expected 1 file under landing/{feed}/, found {r['n_files']}", None)])
                failed = True
                continue
            try:
                restate_from_file(ctx, wh, eligible[r["path"]], BASE_TABLE)
            except Exception:
                failed = True
        else:
            if not r["ready"]:
                wh.append_audit([(feed, None, "skipped", f"SKIPPED: expected 1 file under landing/{feed}/, found {r['n_files']}", None)])
                continue
            lay = layouts.get(feed)
            if lay is None or not lay["valid"]:
                problem = lay["problem"] if lay is not None else "empty"
                wh.append_audit([(feed, r["path"], "failed", f"Job failed: invalid layout ({problem})", None)])
                failed = True
                continue
            try:
                full_refresh(ctx, wh, feed, eligible[r["path"]], r["path"])
            except Exception:
                failed = True
    return NightlyRun(audit=wh.audit(), failed=failed)


def nightly_load_run(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Run every feed's load once and return the audit rows the run appended."""
    wh = Warehouse(spark, warehouse or new_run_dir(spark, "nightly"))
    ctx = FeedContext(spark, root, wh)
    started = datetime.now(timezone.utc)
    run = run_all_feeds(ctx, wh)
    return run.audit.filter(F.col("logged_at") >= F.lit(started)).select(
        "table_name", "file", "status", "message", "n_rows", "logged_at"
    )

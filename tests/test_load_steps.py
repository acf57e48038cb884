"""What the loads do besides returning rows: staging, audit rows, archiving,
quarantine, failure handling and reloading."""

import os

import pytest
from pyspark.sql import functions as F

from feedhouse.operators import landing as ld
from feedhouse.plans import fixed_width_jobs as fw
from feedhouse.plans import nightly
from feedhouse.plans.context import FeedContext
from feedhouse.plans.ingest_jobs import ingest_fixed_width_stream
from feedhouse.sinks.warehouse import Warehouse
from tests.support import bag
from tests.test_streaming import notices


def test_full_refresh_steps(spark, workdir, sf0001):
    wh = Warehouse(spark, workdir)
    ctx = FeedContext(spark, sf0001)
    fid = fw.last_loadable_file(ctx, "member_roster")
    out = fw.fixed_width_full_refresh(spark, sf0001, warehouse=workdir)
    n = ctx.tables.fixed_lines.filter(F.col("file_id") == fid).count()
    assert out.count() == n
    audit = wh.audit().collect()
    assert [(a.table_name, a.status, a.n_rows) for a in audit] == [("member_roster", "success", n)]
    assert [r.file_id for r in wh.archived().collect()] == [fid]
    assert os.path.isdir(wh.staging("member_roster"))


def test_full_refresh_failure_leaves_table_and_file(spark, workdir, sf0001):
    wh = Warehouse(spark, workdir)
    fw.fixed_width_full_refresh(spark, sf0001, warehouse=workdir)
    before = bag(wh.read_table("member_roster").collect())
    ctx = FeedContext(spark, sf0001)
    # promo_codes has a field that ends before it starts, so its layout is invalid.
    fid = int(ctx.loadable().filter(F.col("feed") == "promo_codes").select("file_id").first()[0])
    with pytest.raises(ValueError, match="ends before it starts"):
        fw.full_refresh(ctx, wh, "promo_codes", fid)
    assert bag(wh.read_table("member_roster").collect()) == before
    assert fid not in [r.file_id for r in wh.archived().collect()]
    assert [a.status for a in wh.audit().orderBy("logged_at").collect()] == ["success", "failed"]


def test_nightly_run_statuses(spark, workdir, sf0001):
    ctx = FeedContext(spark, sf0001)
    out = {r.table_name: r for r in nightly.nightly_load_run(spark, sf0001, warehouse=workdir).collect()}
    ready = {r.feed: r for r in ld.readiness(ctx.files, ctx.rules).collect()}
    valid = {r.feed: r.valid for r in ctx.layout_validation().collect()}
    assert set(out) == set(ready)
    for feed, r in ready.items():
        row = out[feed]
        if feed in ctx.rules.delimited_feeds:
            assert row.status in ("success", "failed")
            if not r.ready:
                assert row.status == "failed" and row.file is None
        elif not r.ready:
            assert (row.status, row.file, row.n_rows) == ("skipped", None, None)
        elif not valid.get(feed, False):
            assert (row.status, row.file) == ("failed", r.path)
        else:
            fid = ctx.eligible().filter(F.col("path") == r.path).select("file_id").first()[0]
            n = ctx.tables.fixed_lines.filter(F.col("file_id") == fid).count()
            assert (row.status, row.file, row.n_rows) == ("success", r.path, n)
    failed = any(r.status == "failed" for r in out.values())
    run = nightly.run_all_feeds(FeedContext(spark, sf0001), Warehouse(spark, workdir + "/again"))
    assert run.failed == failed


def test_fixed_width_stream_restart(spark, workdir, sf0001):
    ctx = FeedContext(spark, sf0001)
    files = ctx.eligible().filter(F.col("kind") == "fixed")
    rows = files.orderBy(*ld.ARRIVAL_ORDER).collect()
    nd, wdir = f"{workdir}/notices", f"{workdir}/wh"
    notices(spark.createDataFrame(rows[:1], files.schema), nd)
    ingest_fixed_width_stream(spark, sf0001, nd, wdir)
    notices(spark.createDataFrame(rows[1:], files.schema), nd, start=1)
    got = ingest_fixed_width_stream(spark, sf0001, nd, wdir).collect()
    from tests.support import sql_rows
    from feedhouse.plans.ingest_jobs import INGEST_FIXED_WIDTH_STREAM_SQL

    assert bag(got) == bag(sql_rows(sf0001, INGEST_FIXED_WIDTH_STREAM_SQL))
    audit = Warehouse(spark, wdir).audit()
    assert audit.filter(F.col("status") == "success").count() == Warehouse(spark, wdir).archived().count()

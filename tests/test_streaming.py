"""Notice-driven ingestion and arrival monitoring over the landing tables."""

import datetime as dt
import glob
import json
import os

import pandas as pd
from pyspark.sql import functions as F

from feedhouse.functions.periods import month_key
from feedhouse.operators.replay import replay_restatements
from feedhouse.plans.context import FeedContext
from feedhouse.plans.fixed_width_jobs import parse_file
from feedhouse.plans.ingest_jobs import ingest_fixed_width_stream, ingest_landed_once
from feedhouse.operators.landing import ARRIVAL_ORDER
from feedhouse.sinks.warehouse import Warehouse
from feedhouse.streaming.arrivals import LISTING_SCHEMA, landing_arrivals
from feedhouse.streaming.ingest import post_notices
from tests.support import bag


def notices(files, d, start=0):
    os.makedirs(d, exist_ok=True)
    rows = files.orderBy(*ARRIVAL_ORDER).collect()
    for i, r in enumerate(rows, start=start):
        p = os.path.join(d, f"n-{i:05d}.json")
        with open(p, "w") as fh:
            fh.write(json.dumps({"file_id": r.file_id, "feed": r.feed, "path": r.path, "size_bytes": r.size_bytes,
                                 "landed_at": r.landed_at.astimezone(dt.timezone.utc).isoformat()}) + "\n")
        os.utime(p, (1_600_000_000 + i, 1_600_000_000 + i))
    return len(rows)


def test_arrivals_keep_late_and_repeated_rows(spark, workdir, sf0001):
    listing = spark.read.parquet(f"{sf0001}/feed_files.parquet").toPandas()
    src = f"{workdir}/listing"
    os.makedirs(src)
    late = listing.sort_values("landed_at", ascending=False)
    chunks = [late.iloc[: len(late) // 2], late.iloc[len(late) // 2 :], late.iloc[:5]]
    def put(i):
        chunks[i].to_parquet(f"{src}/c{i}.parquet", index=False, coerce_timestamps="us", allow_truncated_timestamps=True)
    put(0)
    landing_arrivals(spark, src, f"{workdir}/state").collect()
    put(1)
    put(2)
    got = landing_arrivals(spark, src, f"{workdir}/state").collect()
    exp = listing.assign(day=listing.landed_at.dt.date)  # the session time zone is UTC
    want = exp.groupby(["feed", "day"]).agg(n=("file_id", "nunique"), b=("size_bytes", "sum")).reset_index()
    assert bag(got) == bag(want.itertuples(index=False))


def test_fixed_width_files_noticed_together_share_their_writes(spark, workdir, sf0001):
    ctx = FeedContext(spark, sf0001)
    files = ctx.loadable_fixed()
    rows = files.orderBy(*ARRIVAL_ORDER).collect()
    last = {r.feed: r.file_id for r in rows}
    assert len(rows) > 2 * len(last)
    nd, wh = f"{workdir}/notices", Warehouse(spark, f"{workdir}/wh")
    post_notices(files, nd)
    ingest_fixed_width_stream(spark, sf0001, nd, wh.root)
    # Every file was loaded in turn and has its own log rows, but these were written at once.
    lines = dict(ctx.tables.fixed_lines.groupBy("file_id").count().collect())
    audit = wh.audit().orderBy("logged_at").collect()
    assert [(a.file, a.status, a.n_rows) for a in audit] == [(r.path, "success", lines[r.file_id]) for r in rows]
    assert [len(glob.glob(f"{p}/part-*")) for p in (wh.audit_path, wh.archive_path)] == [1, 1]
    assert len(os.listdir(f"{wh.root}/replaced")) == len(rows) - len(last)
    for feed, file_id in last.items():
        assert bag(wh.read_table(feed).collect()) == bag(parse_file(ctx, feed, file_id).collect())


def test_late_retry_does_not_replace_a_newer_refresh(spark, workdir, sf0001):
    ctx = FeedContext(spark, sf0001)
    files = ctx.loadable_fixed()
    by_feed = {}
    for r in files.orderBy(*ARRIVAL_ORDER).collect():
        by_feed.setdefault(r.feed, []).append(r)
    feed, rows = max(by_feed.items(), key=lambda item: len(item[1]))
    assert len(rows) > 1
    nd, wh = f"{workdir}/notices", Warehouse(spark, f"{workdir}/wh")
    notices(spark.createDataFrame(rows[-1:], files.schema), nd)
    ingest_fixed_width_stream(spark, sf0001, nd, wh.root)
    want = bag(parse_file(ctx, feed, rows[-1].file_id).collect())
    assert bag(wh.read_table(feed).collect()) == want
    notices(spark.createDataFrame(rows[:1], files.schema), nd, start=1)
    ingest_fixed_width_stream(spark, sf0001, nd, wh.root)
    assert bag(wh.read_table(feed).collect()) == want
    assert {r.file_id for r in wh.archived().collect()} == {rows[0].file_id, rows[-1].file_id}


def test_late_retry_leaves_the_months_of_newer_files_alone(spark, workdir, sf0001):
    ctx = FeedContext(spark, sf0001)
    files = ctx.loadable_delimited().join(ctx.header_checks().filter("ok").select("file_id"), "file_id", "left_semi")
    months = ctx.records(files).select("file_id", month_key("TransactionDate").alias("month")).dropna().distinct()
    held = {}
    for r in months.collect():
        held.setdefault(r.file_id, set()).add(r.month)
    rows = [r for r in files.orderBy(*ARRIVAL_ORDER).collect() if r.file_id in held]
    old, new = next((a, b) for i, a in enumerate(rows) for b in rows[i + 1 :] if held[a.file_id] & held[b.file_id])
    nd, wdir = f"{workdir}/notices", f"{workdir}/wh"
    for late in (new, old):
        post_notices(spark.createDataFrame([late], files.schema), nd)
        got = ingest_landed_once(spark, sf0001, nd, wdir)
    pair = files.filter(F.col("file_id").isin(old.file_id, new.file_id))
    want = replay_restatements(
        ctx.tables.base_transactions, ctx.records(pair), pair, ctx.mapping.target_names, "TransactionDate"
    )
    assert bag(got.collect()) == bag(want.collect())


def test_failed_file_is_retried_on_the_next_run(spark, workdir):
    from feedhouse.streaming.ingest import ingest_notices, requeue_failed

    nd = f"{workdir}/notices"
    os.makedirs(nd)
    for i in range(3):
        p = f"{nd}/n-{i}.json"
        with open(p, "w") as fh:
            fh.write(json.dumps({"file_id": i, "feed": "f", "path": f"landing/f/{i}.txt", "size_bytes": 1,
                                 "landed_at": f"2024-01-0{i + 1}T00:00:00"}) + "\n")
        os.utime(p, (1_600_000_000 + i, 1_600_000_000 + i))
    wh = Warehouse(spark, f"{workdir}/wh")
    calls = []

    def load(fid, feed):
        calls.append(fid)
        path = f"landing/f/{fid}.txt"
        if fid == 1 and calls.count(1) == 1:
            raise ValueError("the first attempt fails before it logs anything")
        wh.record_archive([(fid, feed, path)])
        wh.append_audit([(feed, path, "success", "ok", 1)])

    ingest_notices(spark, nd, wh, "t", load)
    assert calls == [0, 1, 2]
    listing = spark.createDataFrame(
        [(i, "f", f"landing/f/{i}.txt", 1, None, None) for i in range(3)], LISTING_SCHEMA
    )
    assert requeue_failed(spark, wh, listing, nd) == 1
    ingest_notices(spark, nd, wh, "t", load)
    assert calls == [0, 1, 2, 1]
    assert requeue_failed(spark, wh, listing, nd) == 0
    ingest_notices(spark, nd, wh, "t", load)
    assert calls == [0, 1, 2, 1]
    assert sorted(r.file_id for r in wh.archived().collect()) == [0, 1, 2]

"""Sketch-based reports checked against exact brute-force answers, and the
random per-file sample checked for size and content."""

import math
import os

import pytest
from pyspark.sql import functions as F

from feedhouse.functions.periods import month_key
from feedhouse.plans import base_reports as br
from feedhouse.plans import delimited_jobs as dj


@pytest.fixture(params=["sf0.01", "odd"])
def root(request):
    r = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    if not os.path.isdir(r):
        pytest.skip("folder not present")
    return r


def test_distinct_members_within_five_percent(spark, root):
    base = spark.read.parquet(f"{root}/base_transactions.parquet").filter(F.col("TransactionDate").isNotNull())
    exact = dict(
        base.groupBy(month_key("TransactionDate").alias("p")).agg(F.countDistinct("MemberNo")).collect()
    )
    est = dict(br.approx_distinct_members_by_month(spark, root).collect())
    assert set(est) == set(exact)
    for p, n in exact.items():
        assert abs(est[p] - n) <= 0.05 * n, (p, est[p], n)


def test_fee_quantiles_within_rank_error(spark, root):
    base = spark.read.parquet(f"{root}/base_transactions.parquet").filter(
        F.col("TransactionDate").isNotNull() & F.col("AdminFee").isNotNull()
    )
    fees = {}
    for r in base.select(month_key("TransactionDate").alias("p"), F.col("AdminFee").cast("double").alias("f")).collect():
        fees.setdefault(r.p, []).append(r.f)
    for r in br.approx_fee_quantiles(spark, root).collect():
        vals = fees[r.period]
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            below = sum(1 for x in vals if x < v)
            at_or_below = sum(1 for x in vals if x <= v)
            assert below <= q * n + 0.01 * n and at_or_below >= q * n - 0.01 * n, (r.period, q, v)


def test_heavy_hitters(spark, root):
    base = spark.read.parquet(f"{root}/base_transactions.parquet")
    total = base.count()
    exact = {r[0]: r[1] / total for r in base.groupBy("ClubNo").count().collect()}
    got = dict(br.club_heavy_hitters(spark, root).collect())
    for club, share in exact.items():
        if share >= 0.06:
            assert club in got
        if share < 0.04:
            assert club not in got
    for club, est in got.items():
        assert math.isclose(est, exact[club], abs_tol=0.005)


def test_qa_sample_sizes_and_rows(spark, root):
    recs = dj.map_delimited_feed(spark, root)
    full = {(r.file_id, r.line_no): tuple(r) for r in recs.collect()}
    sizes = {}
    for fid, _ in full:
        sizes[fid] = sizes.get(fid, 0) + 1
    for k in (3, 20):
        sample = dj.qa_sample_per_file(spark, root, k=k).collect()
        per = {}
        for r in sample:
            per.setdefault(r.file_id, []).append(r.line_no)
            assert tuple(r) == full[(r.file_id, r.line_no)]
        for fid, n in sizes.items():
            assert len(per.get(fid, [])) == min(k, n)
            assert len(set(per.get(fid, []))) == len(per.get(fid, []))

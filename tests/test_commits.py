"""The commit log against a plain replay, one commit after the other.

Files, commits and members are made up for these tests.
"""

import datetime as dt
from collections import Counter

import pytest

from feedhouse.plans.context import FeedContext
from feedhouse.plans.stored_table_jobs import (
    back_out_restatement,
    committed_table,
    expire_old_periods,
    stored_table_changes,
)
from tests.test_delimited import HEADERS

OPENING = [("o1", "2024-01-05", "7"), ("o2", "2024-02-05", "7"), ("o5", "2024-05-05", "8"), ("o0", None, "7")]
FILES = {
    1: [("a1", "2024-01-10", "7"), ("a2", "2024-01-11", "8"), ("b1", "2024-02-10", "7"), ("n1", None, "7")],
    2: [("b2", "2024-02-20", "9"), ("b2", "2024-02-20", "9"), ("c1", "2024-03-01", "7")],
    3: [],
    4: [("x", "2024-05-01", "7")],  # its header lacks a column
    5: [("d1", "2024-04-01", "7"), ("n5", None, "8")],
}
# the file of each commit in order; the last three happen at one instant
COMMITS = [1, 2, 4, 1, 3, 5, 2, 5]


def replay(files):
    table = list(OPENING)
    for f in files:
        rows = FILES[f] if f != 4 else []
        months = {d[:7] for _, d, _ in rows if d}
        table = [r for r in table if not r[1] or r[1][:7] not in months] + rows
    return Counter(table)


@pytest.fixture(scope="module")
def root(spark, sf0001, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("tables"))
    ctx = FeedContext(spark, sf0001)
    feed, at = ctx.delimited_feed, dt.datetime(2024, 6, 1)
    ctx.tables.column_mappings.write.parquet(f"{out}/column_mappings.parquet")
    ctx.tables.layout_fields.write.parquet(f"{out}/layout_fields.parquet")
    listing = [(f, feed, f"landing/{feed}/{f}.K5520D00", 9, at, at) for f in FILES]
    spark.createDataFrame(listing, ctx.tables.feed_files.schema).write.parquet(f"{out}/feed_files.parquet")

    def line(member, day, club):
        cells = {"MEMBER #": member, "TRAN DATE": day or "", "CLUB NO": club, "ADMIN FEE": "1.50"}
        return ",".join(cells.get(h, "") for h in HEADERS)

    lines = []
    for f, rows in FILES.items():
        header = ",".join(HEADERS[:-1] if f == 4 else HEADERS)
        lines += [(f, n, text) for n, text in enumerate([header, *(line(*r) for r in rows)], 1)]
    spark.createDataFrame(lines, ctx.tables.delimited_lines.schema).write.parquet(f"{out}/delimited_lines.parquet")
    schema = ctx.tables.base_opening.schema
    values = [{"MemberNo": m, "TransactionDate": d and dt.date.fromisoformat(d), "ClubNo": c} for m, d, c in OPENING]
    rows = [tuple(v.get(n) for n in schema.names) for v in values]
    for name in ("base_opening", "base_transactions"):
        spark.createDataFrame(rows, schema).write.parquet(f"{out}/{name}.parquet")
    commits = [(i, f, at + dt.timedelta(days=min(i, 5))) for i, f in enumerate(COMMITS)]
    spark.createDataFrame(commits, ctx.tables.base_commits.schema).write.parquet(f"{out}/base_commits.parquet")
    return out


def members(table):
    return Counter((r.MemberNo, r.TransactionDate and str(r.TransactionDate), r.ClubNo) for r in table.collect())


def test_the_last_commit_of_a_month_stands(spark, root):
    ctx = FeedContext(spark, root)
    assert members(committed_table(ctx, ctx.tables.base_commits)) == replay(COMMITS)


def test_old_months_go(spark, root):
    kept = {first: members(expire_old_periods(spark, root, first)) for first in ("202401", "202402", "209901")}
    assert kept == {
        first: Counter(r for r in OPENING if not r[1] or r[1].replace("-", "") >= first) for first in kept
    }

"""Landing rules on a listing built here (paths and sizes are made up)."""

import datetime as dt

from feedhouse.operators import landing as ld

T = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
SCHEMA = "file_id bigint, feed string, path string, size_bytes bigint, landed_at timestamp, archived_at timestamp"
RULES = ld.FeedRules(delimited_feeds=("tx",))


def listing(spark):
    rows = [
        (1, "a", "landing/a/one.txt", 10, T, None),
        (2, "a", "landing/a/notes.md", 10, T, None),
        (3, "b", "landing/b/ONE.TXT", 10, T, None),
        (4, "b", "landing/b/old/two.txt", 10, T + dt.timedelta(hours=1), None),
        (5, "c", "landing/c/_tmp.txt", 10, T, None),
        (6, "c", "landing/c/.hidden/x.txt", 10, T, None),
        (7, "c", "landing/c/empty.txt", 0, T, None),
        (8, "tx", "landing/tx/X.K5520D00", 10, T, None),
        (9, "tx", "landing/tx/Y.k5520d00", 10, T, None),
        (10, "tx", "landing/tx/z.csv", 10, T, None),
        (11, "d", "landing/d/gone.txt", 10, T, T + dt.timedelta(days=1)),
        (12, "e", "landing/e/same.txt", 10, T, None),
        (13, "e", "landing/e/same.txt", 12, T + dt.timedelta(days=2), None),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_eligible_and_kind(spark):
    got = {r.file_id: r.kind for r in ld.eligible_files(listing(spark), RULES).collect()}
    assert got == {1: "fixed", 3: "fixed", 4: "fixed", 8: "delimited", 12: "fixed", 13: "fixed"}


def test_ignored_reasons(spark):
    got = {r.file_id: r.reason for r in ld.ignored_files(listing(spark), RULES).collect()}
    assert got == {2: "suffix", 5: "hidden", 6: "hidden", 7: "empty", 9: "suffix_case", 10: "suffix"}


def test_readiness(spark):
    got = {r.feed: (r.n_files, r.path, r.ready) for r in ld.readiness(listing(spark), RULES).collect()}
    assert got == {
        "a": (1, "landing/a/one.txt", True),
        "b": (2, "landing/b/ONE.TXT", False),
        "c": (0, None, False),
        "d": (0, None, False),
        "e": (2, "landing/e/same.txt", False),
        "tx": (1, "landing/tx/X.K5520D00", True),
    }


def test_listing_at_and_reused_paths(spark):
    df = listing(spark)
    at = {r.file_id for r in ld.listing_at(df, T + dt.timedelta(hours=12)).collect()}
    assert 11 in at and 4 in at and 13 not in at
    assert {r.file_id for r in ld.listing_at(df, T + dt.timedelta(days=3)).collect()} >= {12, 13}
    assert 11 not in {r.file_id for r in ld.listing_at(df, T + dt.timedelta(days=3)).collect()}
    reused = ld.reused_paths(df).collect()
    assert [(r.path, r.n_files, r.same_size) for r in reused] == [("landing/e/same.txt", 2, False)]

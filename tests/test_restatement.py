"""Month restatement: pure operators and the stored table."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from feedhouse.operators.periods import distinct_periods, restate_periods, rows_in_periods, rows_outside_periods
from feedhouse.operators.replay import replay_restatements
from feedhouse.sinks.warehouse import Warehouse

SCHEMA = "id int, d date, amt decimal(18,2)"
D = dt.date


def frames(spark):
    base = spark.createDataFrame(
        [(1, D(2024, 1, 31), Decimal("1")), (2, D(2024, 2, 1), Decimal("2")), (3, D(2024, 2, 29), Decimal("3")),
         (4, D(2024, 3, 15), Decimal("4")), (5, D(2023, 2, 10), Decimal("5")), (6, None, Decimal("6"))],
        SCHEMA,
    )
    feed = spark.createDataFrame(
        [(7, D(2024, 2, 10), Decimal("7")), (7, D(2024, 2, 10), Decimal("7")), (8, D(2024, 4, 1), Decimal("8")),
         (9, None, Decimal("9"))],
        SCHEMA,
    )
    return base, feed


def ids(df):
    return sorted(r.id for r in df.collect())


def test_pure_restatement(spark):
    base, feed = frames(spark)
    assert sorted(r.period or "" for r in distinct_periods(feed, "d").collect()) == ["", "202402", "202404"]
    assert ids(rows_in_periods(base, feed, "d")) == [2, 3]
    assert ids(rows_outside_periods(base, feed, "d")) == [1, 4, 5, 6]
    out = restate_periods(base, feed, "d")
    assert out.columns == ["id", "d", "amt"]
    assert ids(out) == [1, 4, 5, 6, 7, 7, 8, 9]
    assert sum(r.amt for r in out.collect()) == Decimal("47.00")
    again = restate_periods(out, feed, "d")
    assert len(again.collect()) == 9 and sum(r.amt for r in again.collect()) == Decimal("56.00")


def test_positional_union_checks_types(spark):
    base, feed = frames(spark)
    with pytest.raises(ValueError, match="Type differs"):
        restate_periods(base, feed.select("id", F.col("amt").cast("double").alias("amt"), "d"), "d")


def test_stored_restatement_matches_pure(spark, workdir):
    base, feed = frames(spark)
    wh = Warehouse(spark, workdir)
    wh.init_restated("t", base, "d")
    staged, n = wh.stage(feed, "t")
    assert n == 4
    before = set(p.name for p in __import__("pathlib").Path(wh.table("t")).iterdir())
    wh.restate("t", staged, "d")
    stored = wh.read_restated("t", base.schema)
    assert stored.columns == ["id", "d", "amt"]
    assert ids(stored) == ids(restate_periods(base, feed, "d"))
    after = set(p.name for p in __import__("pathlib").Path(wh.table("t")).iterdir())
    assert "period=202403" in before and "period=202403" in after
    # A second load repeats the no-date row, like the pure operator.
    staged, _ = wh.stage(feed, "t")
    wh.restate("t", staged, "d")
    assert ids(wh.read_restated("t", base.schema)) == [1, 4, 5, 6, 7, 7, 8, 9, 9]


def test_failed_stage_leaves_table(spark, workdir):
    base, _ = frames(spark)
    wh = Warehouse(spark, workdir)
    wh.init_restated("t", base, "d")
    bad = spark.createDataFrame([("x",)], "s string").select(F.raise_error("boom").alias("id"))
    with pytest.raises(Exception, match="boom"):
        wh.stage(bad, "t")
    assert ids(wh.read_restated("t", base.schema)) == [1, 2, 3, 4, 5, 6]


def test_replay_equals_sequential(spark):
    base, _ = frames(spark)
    recs = spark.createDataFrame(
        [(10, 1, D(2024, 2, 3), Decimal("1")), (11, 1, None, Decimal("1")), (12, 2, D(2024, 2, 9), Decimal("2")),
         (13, 2, D(2024, 5, 1), Decimal("2")), (14, 3, D(2024, 5, 2), Decimal("3")), (15, 3, D(2024, 1, 2), Decimal("3"))],
        "id int, file_id bigint, d date, amt decimal(18,2)",
    )
    files = spark.createDataFrame(
        [(1, dt.datetime(2024, 6, 1), "a"), (2, dt.datetime(2024, 6, 2), "b"), (3, dt.datetime(2024, 6, 2), "c")],
        "file_id bigint, landed_at timestamp, path string",
    )
    got = replay_restatements(base, recs, files, ["id", "d", "amt"], "d")
    seq = base
    for fid in (1, 2, 3):
        seq = restate_periods(seq, recs.filter(F.col("file_id") == fid).select("id", "d", "amt"), "d")
    assert ids(got) == ids(seq)

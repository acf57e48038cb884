"""Loads that stop halfway lose nothing, and what was loaded is not loaded again."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from feedhouse.operators import periods as pr
from feedhouse.plans import delimited_jobs, nightly
from feedhouse.sinks.warehouse import Warehouse


@pytest.mark.parametrize("limit", [0, 2_000])
def test_first_and_last_months_of_the_calendar(spark, monkeypatch, limit):
    monkeypatch.setattr(pr, "MAX_LITERAL_MONTHS", limit)
    days = [dt.date(1, 1, 1), dt.date(1, 1, 31), dt.date(1, 2, 1), dt.date(9999, 11, 30), dt.date(9999, 12, 31), None]
    base = spark.createDataFrame([(d,) for d in days], "TransactionDate date")
    incoming = spark.createDataFrame([(dt.date(1, 1, 15),), (dt.date(9999, 12, 1),), (None,)], "TransactionDate date")
    assert {r[0] for r in pr.rows_in_periods(base, incoming).collect()} == {days[0], days[1], days[4]}
    assert {r[0] for r in pr.rows_outside_periods(base, incoming).collect()} == {days[2], days[3], None}


def test_failed_replacement_keeps_the_table(spark, workdir):
    wh = Warehouse(spark, workdir)
    wh.replace_table(spark.range(5), "t")
    with pytest.raises(Exception, match="stopped"):
        wh.replace_table(spark.range(9).select(F.raise_error(F.lit("stopped")).cast("bigint").alias("id")), "t")
    assert wh.read_table("t").count() == 5
    assert wh.replace_table(spark.range(7), "t") == 7
    assert wh.read_table("t").count() == 7


def test_replacement_is_finished_after_a_stop_before_the_move(spark, workdir):
    wh = Warehouse(spark, workdir)
    spark.range(6).write.parquet(f"{workdir}/incoming/t")
    assert wh.has_table("t")
    assert wh.read_table("t").count() == 6


def test_second_run_loads_nothing_twice(spark, sf0001, workdir):
    first = nightly.nightly_load_run(spark, sf0001, workdir).where("status = 'success'").select("file").collect()
    second = nightly.nightly_load_run(spark, sf0001, workdir).where("status = 'success'").select("file").collect()
    assert first
    assert not {r[0] for r in first} & {r[0] for r in second}


def test_failed_check_leaves_no_staging(spark, sf0001, workdir):
    delimited_jobs.stage_incoming_feed(spark, sf0001, warehouse=workdir)
    wh = Warehouse(spark, workdir)
    assert wh.exists(wh.staging("base_transactions"))
    with pytest.raises(ValueError, match="not a loadable"):
        delimited_jobs.stage_incoming_feed(spark, sf0001, file_id=-1, warehouse=workdir)
    assert not wh.exists(wh.staging("base_transactions"))

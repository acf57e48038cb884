"""Loads over real files: fixed-width refresh, monthly restatement, landing
discovery and exactly-once streaming ingestion."""

import datetime as dt
import os
import time

import pytest
from feedhouse.sinks.warehouse import Warehouse
from feedhouse.streaming.ingest import ingest_files_once
from tests.test_delimited import  mapping


def write(path, lines, newline_at_end=True):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + ("\n" if newline_at_end else ""))
    return path


LAYOUT = ["Field_Name, Start, End, Description", "code,11,13,c", " id ,1,4,i", "name,5,10,n"]
LINES = ["0001Ann   A1 ", "0002  Bo  B22EXTRA", "0003Cy", "", "0004Zoé   C3 ", "HDR20240101"]


def test_ingest_files_once_survives_restart(spark, workdir):
    landing, archive, ckpt = f"{workdir}/landing", f"{workdir}/archive", f"{workdir}/ckpt"
    seen = []
    for i, name in enumerate(["a.txt", "b.txt"]):
        p = write(f"{landing}/{name}", [f"line {i}"])
        os.utime(p, (time.time() - 100 + i, time.time() - 100 + i))
    ingest_files_once(spark, landing, ckpt, seen.append, archive_dir=archive)
    assert [os.path.basename(p) for p in seen] == ["a.txt", "b.txt"]
    # A restart with one new file loads only that file.
    write(f"{landing}/c.txt", ["line 2"])
    ingest_files_once(spark, landing, ckpt, seen.append, archive_dir=archive)
    assert [os.path.basename(p) for p in seen] == ["a.txt", "b.txt", "c.txt"]
    ingest_files_once(spark, landing, ckpt, seen.append, archive_dir=archive)
    assert len(seen) == 3


def test_append_by_position(spark, workdir):
    wh = Warehouse(spark, workdir)
    a = spark.createDataFrame([(1, "x")], "id int, s string")
    assert wh.append_by_position(a, "t") == 1
    b = spark.createDataFrame([(2, "y")], "other int, name string")
    assert wh.append_by_position(b, "t") == 1
    assert sorted(tuple(r) for r in wh.read_table("t").collect()) == [(1, "x"), (2, "y")]
    with pytest.raises(ValueError, match="Column count"):
        wh.append_by_position(spark.createDataFrame([(3,)], "id int"), "t")
    with pytest.raises(ValueError, match="Type differs"):
        wh.append_by_position(spark.createDataFrame([("3", "z")], "id string, s string"), "t")

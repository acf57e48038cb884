"""Column functions: lenient casts, CSV cells, fixed fields, month keys, UTC days."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from feedhouse.functions import csv_cells, fixed_field, lenient_date, lenient_decimal, month_key, utc_date
from feedhouse.functions.casts import strict_date

DATES = [
    ("2024-02-10", dt.date(2024, 2, 10)),
    ("2024-2-10", dt.date(2024, 2, 10)),
    ("2024-2-1", dt.date(2024, 2, 1)),
    ("2024-02", dt.date(2024, 2, 1)),
    ("2024-2", dt.date(2024, 2, 1)),
    ("2024", dt.date(2024, 1, 1)),
    ("2024-02-10 00:00:00", dt.date(2024, 2, 10)),
    ("2024-02-10T08:30:00", dt.date(2024, 2, 10)),
    ("02/10/2024", None),
    ("20240210", None),
    ("2024-02-30", None),
    ("202403", None),
    ("2024-02 10", None),
    ("abc", None),
    ("", None),
]

FEES = [
    ("12.345", Decimal("12.35")),
    ("-12.345", Decimal("-12.35")),
    ("-5", Decimal("-5.00")),
    ("2e1", Decimal("20.00")),
    ("0e1", Decimal("0.00")),
    ("0.00", Decimal("0.00")),
    ("+5", Decimal("5.00")),
    (".5", Decimal("0.50")),
    ("0.005", Decimal("0.01")),
    ("-0.005", Decimal("-0.01")),
    ("$5.00", None),
    ("1,200.00", None),
    ("5.00-", None),
    ("12345678901234567.00", None),
    ("NaN", None),
    ("Infinity", None),
]


def test_lenient_date(spark, ansi):
    df = spark.createDataFrame([(r,) for r, _ in DATES], "raw string")
    got = dict(df.select("raw", lenient_date("raw").alias("d")).collect())
    assert got == dict(DATES)


def test_lenient_decimal(spark, ansi):
    df = spark.createDataFrame([(r,) for r, _ in FEES], "raw string")
    got = dict(df.select("raw", lenient_decimal("raw").alias("d")).collect())
    assert got == dict(FEES)


def test_strict_date_raises(spark):
    df = spark.createDataFrame([("2024-02-10",), (None,), ("02/10/2024",)], "raw string")
    with pytest.raises(Exception, match="not a date"):
        df.select(strict_date("raw")).collect()
    good = spark.createDataFrame([("2024-02-10",), (None,)], "raw string")
    assert [r.d for r in good.select(strict_date("raw").alias("d")).collect()] == [dt.date(2024, 2, 10), None]


CSV = [
    ('a,b,c', ["a", "b", "c"]),
    ('  North  ,007,01', ["North", "007", "01"]),
    ('"South, East",008', ["South, East", "008"]),
    ('" padded ",x', [" padded ", "x"]),
    (',,', [None, None, None]),
    ('a,', ["a", None]),
    ('', [None]),
    ('x,"",y', ["x", None, "y"]),
    ('tab\there,z', ["tab\there", "z"]),
]


def test_csv_cells(spark):
    df = spark.createDataFrame([(line,) for line, _ in CSV], "line string")
    got = {r["line"]: r["cells"] for r in df.select("line", csv_cells("line").alias("cells")).collect()}
    assert got == dict(CSV)


def test_fixed_field_characters_not_bytes(spark):
    rows = [("0001Ann   A1 ",), ("0002  Bo  B22EXTRA",), ("0003Cy",), ("",), ("0004Zoé   C3 ",), ("0005\tDi   D4 ",)]
    df = spark.createDataFrame(rows, "value string")
    got = df.select(
        fixed_field("value", 1, 4).alias("id"), fixed_field("value", 5, 10).alias("name"), fixed_field("value", 11, 13).alias("code")
    ).collect()
    assert [tuple(r) for r in got] == [
        ("0001", "Ann", "A1"),
        ("0002", "Bo", "B22"),
        ("0003", "Cy", ""),
        ("", "", ""),
        ("0004", "Zoé", "C3"),
        ("0005", "\tDi", "D4"),
    ]


def test_month_key_and_utc_date_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        ts = dt.datetime(2024, 3, 1, 2, 0, tzinfo=dt.timezone.utc)
        df = spark.createDataFrame([(dt.date(2024, 2, 29), ts), (None, None)], "d date, t timestamp")
        got = df.select(month_key("d").alias("m"), utc_date("t").alias("u")).collect()
        assert [tuple(r) for r in got] == [("202402", dt.date(2024, 3, 1)), (None, None)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_no_python_udf_in_parse_plan(spark):
    df = spark.createDataFrame([("2024-2-1", "1e2", 'a,"b,c"')], "d string, f string, l string")
    out = df.select(lenient_date("d"), lenient_decimal("f"), csv_cells("l"), F.col("l"))
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan

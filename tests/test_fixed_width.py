"""Fixed-width layouts and parsing."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedhouse.operators.fixed_width import parse_fixed_width, parse_long
from feedhouse.operators.layout import compile_layout, layout_columns, validate_layouts

LAYOUT_SCHEMA = "feed string, Field_Name string, Start int, End int"


def test_compile_layout_orders_numerically_and_merges_names():
    rows = [{"Field_Name": " code ", "Start": 11, "End": 13}, {"Field_Name": "id", "Start": 1, "End": 4},
            {"Field_Name": "name", "Start": 5, "End": 10}]
    assert compile_layout(rows) == [("id", 1, 4), ("name", 5, 10), ("code", 11, 13)]
    rows = [{"Field_Name": "FILLER", "Start": 57, "End": 60}, {"Field_Name": "plan", "Start": 61, "End": 64},
            {"Field_Name": "filler", "Start": 65, "End": 70}]
    assert compile_layout(rows) == [("FILLER", 65, 70), ("plan", 61, 64)]


@pytest.mark.parametrize(
    "rows,msg",
    [
        ([], "empty"),
        ([{"Field_Name": "a", "Start": None, "End": 3}], "no position"),
        ([{"Field_Name": "a", "Start": 0, "End": 3}], "before position 1"),
        ([{"Field_Name": "a", "Start": 17, "End": 9}], "ends before it starts"),
    ],
)
def test_compile_layout_rejects(rows, msg):
    with pytest.raises(ValueError, match=msg):
        compile_layout(rows)


def test_layout_columns_and_validation(spark):
    rows = [
        ("f", "code", 11, 13), ("f", " id ", 1, 4), ("f", "name", 5, 10), ("f", "prefix", 2, 3),
        ("g", "FILLER", 57, 60), ("g", "plan", 61, 64), ("g", "filler", 65, 70), ("g", "Value", 71, 75),
        ("h", "x", None, 3), ("i", "x", 17, 9), ("j", "x", 0, 2),
    ]
    layout = spark.createDataFrame(rows, LAYOUT_SCHEMA)
    cols = {(r.feed, r.ordinal): (r.name, r.start_pos, r.end_pos) for r in layout_columns(layout).collect()}
    assert cols == {
        ("f", 1): ("id", 1, 4), ("f", 2): ("prefix", 2, 3), ("f", 3): ("name", 5, 10), ("f", 4): ("code", 11, 13),
        ("g", 1): ("FILLER", 65, 70), ("g", 2): ("plan", 61, 64), ("g", 3): ("Value", 71, 75),
    }
    feeds = spark.createDataFrame([("f",), ("k",)], "feed string")
    v = {r.feed: (r.n_fields, r.valid, r.problem, r.overlaps) for r in validate_layouts(layout, feeds).collect()}
    assert v == {
        "f": (4, True, None, 1), "g": (4, True, None, 0), "h": (1, False, "null_position", None),
        "i": (1, False, "end_before_start", None), "j": (1, False, "start_below_one", None),
        "k": (0, False, "empty", None),
    }


def test_value_field_is_ordinary_column(spark):
    lines = spark.createDataFrame([("abcdefghij",), ("",)], "value string")
    out = parse_fixed_width(lines, [("x", 1, 2), ("Value", 3, 5), ("y", 6, 7)])
    assert out.columns == ["x", "Value", "y"]
    assert [tuple(r) for r in out.collect()] == [("ab", "cde", "fg"), ("", "", "")]


def test_long_form_matches_wide(spark):
    layout = spark.createDataFrame([("f", "a", 1, 3), ("f", "b", 2, 6), ("f", "c", 8, 9)], LAYOUT_SCHEMA)
    lines = spark.createDataFrame([(1, 1, "abc  def "), (1, 2, ""), (1, 3, " x")], "file_id bigint, line_no int, value string")
    files = spark.createDataFrame([(1, "f")], "file_id bigint, feed string")
    long = parse_long(lines, files, layout_columns(layout))
    got = {(r.line_no, r.field_name): r.value for r in long.collect()}
    wide = parse_fixed_width(lines, [("a", 1, 3), ("b", 2, 6), ("c", 8, 9)], keep=("line_no",)).collect()
    want = {(r.line_no, c): r[c] for r in wide for c in ("a", "b", "c")}
    assert got == want


# Rendering trimmed values into padded fields and parsing them back is the identity.
field_text = st.text(alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters=" \n\r"), max_size=6)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(field_text, field_text, field_text), min_size=1, max_size=8))
def test_render_then_parse_round_trip(spark, records):
    widths = [6, 6, 6]
    lines = ["".join(v.ljust(w) for v, w in zip(rec, widths)) for rec in records]
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, value string")
    out = parse_fixed_width(df, [("a", 1, 6), ("b", 7, 12), ("c", 13, 18)], keep=("i",)).orderBy("i").collect()
    assert [(r.a, r.b, r.c) for r in out] == [tuple(v.strip(" ") for v in rec) for rec in records]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_compiled_layouts_equal_dataframe_layouts(spark, folder):
    import os

    from feedhouse.plans.context import FeedContext

    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    if not os.path.isdir(root):
        pytest.skip("folder not present")
    ctx = FeedContext(spark, root)
    compiled = sorted(tuple(r) for r in ctx.layout_columns().collect())
    frame = sorted(tuple(r) for r in layout_columns(ctx.tables.layout_fields).collect())
    assert compiled == frame

"""Fixed-width layouts: validation and the ordered output columns.

A layout row is ``feed, Field_Name, Start, End`` with 1-based inclusive
character positions.  A feed's layout is valid when it has rows and every Start
and End is set with ``1 <= Start <= End``.  Gaps and overlaps are allowed.  Rows
are ordered by Start, then End, then name; names that are equal ignoring letter
case form one column that keeps the place and spelling of its first row and the
positions of its last row.  A field called ``value`` is an ordinary column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def strip_column_names(df: DataFrame) -> DataFrame:
    """Strip whitespace from column names; values are left alone."""
    return df.toDF(*[c.strip() for c in df.columns])


def _rows(layout: DataFrame) -> DataFrame:
    """Layout rows with a trimmed name and a case-folded name key."""
    return layout.select(
        "feed",
        F.trim(F.col("Field_Name"), F.lit(" ")).alias("name"),
        F.col("Start").cast("int").alias("start_pos"),
        F.col("End").cast("int").alias("end_pos"),
    ).withColumn("name_key", F.lower("name"))


PROBLEMS = ("empty", "null_position", "start_below_one", "end_before_start")


def validate_layouts(layout: DataFrame, feeds: DataFrame | None = None) -> DataFrame:
    """One row per feed: ``feed, n_fields, valid, problem, overlaps``.

    ``feeds`` adds feeds that have no layout rows (problem 'empty').  ``overlaps``
    counts unordered pairs of different names (ignoring case) whose position
    ranges share a character; it is NULL for an invalid layout.
    """
    rows = _rows(layout)
    stats = rows.groupBy("feed").agg(
        F.count(F.lit(1)).alias("n_fields"),
        F.max(F.when(F.col("start_pos").isNull() | F.col("end_pos").isNull(), 1).otherwise(0)).alias("has_null"),
        F.max(F.when(F.col("start_pos") < 1, 1).otherwise(0)).alias("has_below"),
        F.max(F.when(F.col("end_pos") < F.col("start_pos"), 1).otherwise(0)).alias("has_before"),
    )
    if feeds is not None:
        stats = feeds.select("feed").distinct().join(stats, "feed", "full")
    problem = (
        F.when(F.coalesce(F.col("n_fields"), F.lit(0)) == 0, "empty")
        .when(F.col("has_null") == 1, "null_position")
        .when(F.col("has_below") == 1, "start_below_one")
        .when(F.col("has_before") == 1, "end_before_start")
    )
    stats = stats.select(
        "feed", F.coalesce(F.col("n_fields"), F.lit(0)).cast("bigint").alias("n_fields"), problem.alias("problem")
    )

    # Range join of a layout with itself, keeping only overlapping pairs of
    # different names.  Layouts are a few rows per feed and do not grow with the
    # data, and only the overlapping pairs (the answer) are produced.
    a = rows.filter(F.col("start_pos").isNotNull() & F.col("end_pos").isNotNull()).alias("a")
    b = rows.filter(F.col("start_pos").isNotNull() & F.col("end_pos").isNotNull()).alias("b")
    pairs = (
        a.join(
            b,
            (F.col("a.feed") == F.col("b.feed"))
            & (F.col("a.name_key") < F.col("b.name_key"))
            & (F.col("a.start_pos") <= F.col("b.end_pos"))
            & (F.col("b.start_pos") <= F.col("a.end_pos")),
        )
        .select(F.col("a.feed").alias("feed"), F.col("a.name_key").alias("n1"), F.col("b.name_key").alias("n2"))
        .distinct()
        .groupBy("feed")
        .agg(F.count(F.lit(1)).alias("n_overlaps"))
    )
    return (
        stats.join(pairs, "feed", "left")
        .select(
            "feed",
            "n_fields",
            F.col("problem").isNull().alias("valid"),
            "problem",
            F.when(F.col("problem").isNull(), F.coalesce(F.col("n_overlaps"), F.lit(0)).cast("bigint")).alias(
                "overlaps"
            ),
        )
    )


def layout_columns(layout: DataFrame) -> DataFrame:
    """Ordered output columns of each valid layout:
    ``feed, ordinal, name, start_pos, end_pos``."""
    rows = _rows(layout)
    bad = (
        F.col("start_pos").isNull() | F.col("end_pos").isNull() | (F.col("start_pos") < 1)
        | (F.col("end_pos") < F.col("start_pos"))
    )
    valid = rows.groupBy("feed").agg(F.max(F.when(bad, 1).otherwise(0)).alias("bad")).filter("bad = 0")
    rows = rows.join(valid.select("feed"), "feed", "left_semi")
    order = Window.partitionBy("feed", "name_key").orderBy("start_pos", "end_pos", "name")
    merged = (
        rows.withColumn("rn", F.row_number().over(order))
        .groupBy("feed", "name_key")
        .agg(
            F.min(F.struct("rn", "start_pos", "end_pos", "name")).alias("first"),
            F.max(F.struct("rn", "start_pos", "end_pos")).alias("last"),
        )
    )
    cols = merged.select(
        "feed",
        F.col("first.name").alias("name"),
        F.col("first.start_pos").alias("first_start"),
        F.col("first.end_pos").alias("first_end"),
        F.col("last.start_pos").alias("start_pos"),
        F.col("last.end_pos").alias("end_pos"),
    )
    ordinal = F.row_number().over(Window.partitionBy("feed").orderBy("first_start", "first_end", "name"))
    return cols.select("feed", ordinal.cast("int").alias("ordinal"), "name", "start_pos", "end_pos")


def order_layout(layout: DataFrame) -> DataFrame:
    """Layout rows sorted by numeric Start, then End, then name (the column order
    of a fixed-width parse)."""
    return layout.orderBy(F.col("Start").cast("int"), F.col("End").cast("int"), F.trim(F.col("Field_Name")))


def compile_layout(layout_rows) -> list[tuple[str, int, int]]:
    """Collected layout rows (``Field_Name, Start, End``, one feed) to the ordered
    ``(name, start, end)`` columns, with the same rules as :func:`layout_columns`.

    Raises ``ValueError`` for an empty or invalid layout.  A layout is metadata of
    a few dozen rows, so compiling it on the driver is how the parse gets literal
    positions at planning time.
    """
    rows = []
    for r in layout_rows:
        d = r.asDict() if hasattr(r, "asDict") else dict(r)
        name = d.get("Field_Name")
        start, end = d.get("Start"), d.get("End")
        rows.append(((name or "").strip(" ") if name is not None else None, start, end))
    if not rows:
        raise ValueError("Layout file is empty")
    for name, start, end in rows:
        if start is None or end is None:
            raise ValueError(f"Layout has a field with no position: {name}")
    for name, start, end in rows:
        if int(start) < 1:
            raise ValueError(f"Field {name} starts before position 1")
    for name, start, end in rows:
        if int(end) < int(start):
            raise ValueError(f"Field {name} ends before it starts")
    rows = sorted(((n, int(s), int(e)) for n, s, e in rows), key=lambda t: (t[1], t[2], t[0] or ""))
    first: dict[str | None, int] = {}
    out: list[list] = []
    for name, start, end in rows:
        key = None if name is None else name.lower()
        if key in first:
            out[first[key]][1], out[first[key]][2] = start, end
        else:
            first[key] = len(out)
            out.append([name, start, end])
    return [(n, s, e) for n, s, e in out]

"""Fixed-width feeds: layouts, parses, full refreshes and line profiles."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.operators import landing as ld
from feedhouse.operators import layout as layout_ops
from feedhouse.operators.fixed_width import parse_fixed_width, parse_long
from feedhouse.operators.joins import broadcast_if_small
from feedhouse.operators.layout import compile_layout
from feedhouse.plans.context import FeedContext
from feedhouse.session import new_run_dir
from feedhouse.sinks.warehouse import STAGED_FILE, Warehouse

log = logging.getLogger(__name__)


def layout_columns(spark: SparkSession, root: str) -> DataFrame:
    """Each valid layout's ordered output columns, computed with DataFrame
    operations over the layout table."""
    return layout_ops.layout_columns(FeedContext(spark, root).tables.layout_fields)


def layout_validation(spark: SparkSession, root: str) -> DataFrame:
    """Every fixed-width feed's layout checked, with the reason a bad one fails."""
    return FeedContext(spark, root).layout_validation()


def reparse_history(ctx: FeedContext) -> DataFrame:
    return parse_long(ctx.tables.fixed_lines, ctx.loadable_fixed(), ctx.layout_columns())


def reparse_fixed_width_history(spark: SparkSession, root: str) -> DataFrame:
    """Every fixed-width file ever landed, archived or present, parsed into one row
    per line and layout column, for backfills and audits."""
    return reparse_history(FeedContext(spark, root))


def feed_columns(ctx: FeedContext, feed: str) -> list[tuple[str, int, int]]:
    """A feed's compiled layout; raises for an empty or invalid one."""
    if feed in ctx.compiled_layouts:
        return ctx.compiled_layouts[feed]
    return compile_layout(ctx.layout_rows.get(feed, []))


def last_loadable(ctx: FeedContext, feed: str) -> tuple[int, str]:
    """``(file_id, path)`` of a feed's last loadable file in arrival order."""
    files = ctx.loadable().filter((F.col("feed") == feed) & (F.col("kind") == "fixed"))
    row = files.orderBy(*[F.col(c).desc() for c in ld.ARRIVAL_ORDER]).select("file_id", "path").first()
    if row is None:
        raise ValueError(f"no loadable file for feed {feed}")
    return int(row[0]), row[1]


def last_loadable_file(ctx: FeedContext, feed: str) -> int:
    return last_loadable(ctx, feed)[0]


def parse_file(ctx: FeedContext, feed: str, file_id: int) -> DataFrame:
    """One file of a feed, parsed into the feed's layout columns."""
    cols = feed_columns(ctx, feed)
    lines = ctx.tables.fixed_lines.filter(F.col("file_id") == F.lit(file_id))
    return parse_fixed_width(lines, cols)


def stage_refreshes(ctx: FeedContext, wh: Warehouse, files: DataFrame) -> dict[int, int]:
    """Parse many files with one pass over the lines for each feed, and stage each for a full
    refresh of its feed's table.  Returns the number of rows of each staged file; those without a
    valid layout or without lines are not among them."""
    staged = {}
    feeds = {r[0] for r in files.select("feed").distinct().collect()}
    for feed in sorted(feeds & ctx.compiled_layouts.keys()):
        ids = broadcast_if_small(files.filter(F.col("feed") == feed).select("file_id"))
        lines = ctx.tables.fixed_lines.join(ids, "file_id", "left_semi").withColumnRenamed("file_id", STAGED_FILE)
        parsed = parse_fixed_width(lines, feed_columns(ctx, feed), keep=(STAGED_FILE,))
        staged |= {int(r[STAGED_FILE]): int(r["n"]) for r in wh.stage_files(parsed, feed)}
    return staged


def full_refresh(ctx: FeedContext, wh: Warehouse, feed: str, file_id: int, path: str | None = None) -> DataFrame:
    """:func:`refresh` a feed's table from one file and return the table as stored."""
    refresh(ctx, wh, feed, file_id, path)
    return wh.read_table(feed)


def refresh(
    ctx: FeedContext, wh: Warehouse, feed: str, file_id: int, path: str | None = None, staged: int | None = None
) -> None:
    """Load one file into its feed's table, replacing the table's rows and schema.

    The layout is checked first; the parse is staged before the table changes; an
    audit row is appended either way and the file is archived only on success.
    ``staged`` is the file's number of rows if :func:`stage_refreshes` has staged it.
    """
    if path is None:
        found = ctx.files.filter(F.col("file_id") == F.lit(file_id)).select("path").first()
        path = found[0] if found else None
    log.info("full refresh of %s from %s", feed, path)
    try:
        if staged is None:
            n = wh.replace_table(parse_file(ctx, feed, file_id), feed)
        else:
            wh.replace_with_staged(feed, file_id)
            n = staged
    except Exception as exc:
        log.warning("full refresh of %s from %s failed: %s", feed, path, exc)
        wh.append_audit([(feed, path, "failed", f"Job failed: {exc}", None)])
        raise
    wh.record_archive([(file_id, feed, path)])
    wh.append_audit([(feed, path, "success", "load completed", n)])
    log.info("full refresh of %s loaded %d rows", feed, n)


def fixed_width_full_refresh(
    spark: SparkSession, root: str, feed: str = "member_roster", file_id: int | None = None, warehouse: str | None = None
) -> DataFrame:
    """Full refresh of one feed from one file (default: its last loadable file in
    arrival order); returns the table as stored."""
    ctx = FeedContext(spark, root)
    wh = Warehouse(spark, warehouse or new_run_dir(spark, "full-refresh"))
    if file_id is None:
        fid, path = last_loadable(ctx, feed)
        return full_refresh(ctx, wh, feed, fid, path)
    return full_refresh(ctx, wh, feed, file_id)


def parse_agent_roster(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Full refresh of the agent roster, whose layout has a field named Value."""
    return fixed_width_full_refresh(spark, root, "agent_roster", warehouse=warehouse)


def parse_office_directory(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Full refresh of the office directory, whose layout has overlapping fields."""
    return fixed_width_full_refresh(spark, root, "office_directory", warehouse=warehouse)


def line_length_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Per eligible fixed-width file with a valid layout: blank, short, exact and
    long lines against the layout's width (its largest End)."""
    ctx = FeedContext(spark, root)
    widths = ctx.layout_columns().groupBy("feed").agg(F.max("end_pos").alias("width"))
    files = broadcast_if_small(
        ctx.eligible().filter(F.col("kind") == "fixed").join(widths, "feed").select("file_id", "feed", "width")
    )
    n = F.length("value")
    width = F.col("width")
    agg = (
        ctx.tables.fixed_lines.join(files, "file_id")
        .groupBy("file_id")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.sum(F.when(n == 0, 1).otherwise(0)).alias("n_blank"),
            F.sum(F.when((n > 0) & (n < width), 1).otherwise(0)).alias("n_short"),
            F.sum(F.when(n == width, 1).otherwise(0)).alias("n_exact"),
            F.sum(F.when(n > width, 1).otherwise(0)).alias("n_long"),
        )
    )
    counts = ("n_lines", "n_blank", "n_short", "n_exact", "n_long")
    return files.join(agg, "file_id", "left").select(
        "file_id",
        "feed",
        F.col("width").cast("int"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts],
    )


def suspect_characters(spark: SparkSession, root: str) -> DataFrame:
    """Per feed: eligible fixed-width lines with non-ASCII characters, tabs, or both."""
    ctx = FeedContext(spark, root)
    files = ctx.eligible().filter(F.col("kind") == "fixed").select("file_id", "feed")
    lines = ctx.tables.fixed_lines.join(files, "file_id")
    non_ascii = F.col("value").rlike(r"[^\x00-\x7F]")
    tab = F.instr(F.col("value"), "\t") > 0
    return lines.groupBy("feed").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.when(non_ascii, 1).otherwise(0)).cast("bigint").alias("n_non_ascii"),
        F.sum(F.when(tab, 1).otherwise(0)).cast("bigint").alias("n_tab"),
        F.sum(F.when(non_ascii & tab, 1).otherwise(0)).cast("bigint").alias("n_both"),
    )


def field_fill_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and layout column over every loadable file: rows, empty values,
    longest value and exact distinct values."""
    ctx = FeedContext(spark, root)
    parsed = reparse_history(ctx)
    files = ctx.loadable_fixed().select("file_id", "feed")
    agg = parsed.join(files, "file_id").groupBy("feed", "ordinal", "field_name").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.sum(F.when(F.col("value") == "", 1).otherwise(0)).cast("bigint").alias("n_empty"),
        F.max(F.length("value")).cast("int").alias("max_length"),
        F.count_distinct("value").alias("n_distinct"),
    )
    return agg.select("feed", "ordinal", "field_name", "n_values", "n_empty", "max_length", "n_distinct")


def wide_history(ctx: FeedContext, feed: str, fields: list[str] | None = None) -> DataFrame:
    """``file_id, line_no`` and the named layout columns (all by default) for every
    loadable file of one feed, parsed straight from the lines (no pivot).  A
    feed whose layout is invalid has no loadable files, so it gives no rows."""
    try:
        cols = feed_columns(ctx, feed)
    except ValueError:
        names = fields or []
        empty = ctx.tables.fixed_lines.filter(F.lit(False))
        return empty.select("file_id", "line_no", *[F.lit("").alias(n) for n in names])
    if fields is not None:
        cols = [c for c in cols if c[0] in fields]
    files = ctx.loadable_fixed().filter(F.col("feed") == feed).select("file_id")
    lines = ctx.tables.fixed_lines.join(broadcast_if_small(files), "file_id", "left_semi")
    return parse_fixed_width(lines, cols, keep=("file_id", "line_no"))


def compact_date(text: Column) -> Column:
    """The date in the first eight digits (yyyyMMdd) of a text, NULL if there is no such day."""
    return F.concat_ws("-", F.substring(text, 1, 4), F.substring(text, 5, 2), F.substring(text, 7, 2)).try_cast("date")


def dated_calls(ctx: FeedContext, feed: str, fields: list[str]) -> DataFrame:
    """``call_id, call_ts, day`` and the named columns of every call ever landed.  A call needs
    a 12-digit call_id and a valid 14-digit call_ts (yyyyMMddHHmmss)."""
    rows = wide_history(ctx, feed, ["call_id", "call_ts", *fields])
    ts = F.col("call_ts")
    time_ok = (
        (F.substring(ts, 9, 2).cast("int") < 24)
        & (F.substring(ts, 11, 2).cast("int") < 60)
        & (F.substring(ts, 13, 2).cast("int") < 60)
    )
    good = rows.filter(ts.rlike(r"^\d{14}$") & F.col("call_id").rlike(r"^\d{12}$")).withColumn("day", compact_date(ts))
    return good.filter(F.col("day").isNotNull() & time_ok)


def calls_by_club_day(spark: SparkSession, root: str, feed: str = "roadside_calls") -> DataFrame:
    """Daily roadside call counts per dispatching club from every call file ever
    landed.  A call repeated within or across files counts once per club and day."""
    calls = dated_calls(FeedContext(spark, root), feed, ["dispatch_club"])
    return calls.groupBy("dispatch_club", "day").agg(F.count_distinct("call_id").alias("n_calls"))


# DuckDB statements of what the jobs return, used to check them.
LAYOUT_COLUMNS_SQL = """
WITH r AS (SELECT feed, trim(Field_Name, ' ') AS name, Start AS s, "End" AS e FROM layout_fields),
bad AS (SELECT feed FROM r GROUP BY feed HAVING bool_or(s IS NULL OR e IS NULL OR s < 1 OR e < s)),
v AS (SELECT * FROM r WHERE feed NOT IN (SELECT feed FROM bad)),
o AS (SELECT *, lower(name) AS k,
             row_number() OVER (PARTITION BY feed, lower(name) ORDER BY s, e, name NULLS FIRST) AS rn,
             count(*) OVER (PARTITION BY feed, lower(name)) AS cnt FROM v),
m AS (SELECT f.feed, f.name, f.s AS fs, f.e AS fe, l.s AS start_pos, l.e AS end_pos
      FROM o f JOIN o l ON f.feed = l.feed AND f.k IS NOT DISTINCT FROM l.k AND f.rn = 1 AND l.rn = l.cnt)
SELECT feed, CAST(row_number() OVER (PARTITION BY feed ORDER BY fs, fe, name NULLS FIRST) AS INTEGER) AS ordinal,
       name, start_pos, end_pos
FROM m
"""

LAYOUT_VALIDATION_SQL = """
WITH d AS (SELECT DISTINCT feed FROM column_mappings),
feeds AS (SELECT feed FROM layout_fields UNION SELECT feed FROM feed_files),
ff AS (SELECT feed FROM feeds WHERE feed NOT IN (SELECT feed FROM d)),
r AS (SELECT feed, lower(trim(Field_Name, ' ')) AS k, Start AS s, "End" AS e FROM layout_fields),
st AS (SELECT feed, count(*) AS n, bool_or(s IS NULL OR e IS NULL) AS hn, bool_or(s < 1) AS hb, bool_or(e < s) AS he
       FROM r GROUP BY feed),
ov AS (SELECT feed, count(*) AS n FROM (
         SELECT DISTINCT a.feed, a.k AS k1, b.k AS k2 FROM r a JOIN r b
         ON a.feed = b.feed AND a.k < b.k AND a.s <= b.e AND b.s <= a.e) GROUP BY feed),
p AS (SELECT ff.feed, coalesce(st.n, 0) AS n_fields,
             CASE WHEN coalesce(st.n, 0) = 0 THEN 'empty' WHEN st.hn THEN 'null_position'
                  WHEN st.hb THEN 'start_below_one' WHEN st.he THEN 'end_before_start' END AS problem,
             ov.n AS ovn
      FROM ff LEFT JOIN st USING (feed) LEFT JOIN ov USING (feed))
SELECT feed, n_fields::BIGINT AS n_fields, problem IS NULL AS valid, problem,
       CASE WHEN problem IS NULL THEN coalesce(ovn, 0) END::BIGINT AS overlaps
FROM p
"""

LOADABLE_FIXED_FILES_SQL = f"""
SELECT file_id, feed, path, landed_at FROM feed_files
WHERE size_bytes > 0 AND NOT regexp_matches(path, '(^|/)[_.]')
  AND ends_with(lower(regexp_extract(path, '[^/]*$')), '.txt')
  AND feed NOT IN (SELECT feed FROM column_mappings)
  AND feed IN (SELECT feed FROM ({LAYOUT_COLUMNS_SQL}))
"""

REPARSE_FIXED_WIDTH_HISTORY_SQL = f"""
WITH lc AS ({LAYOUT_COLUMNS_SQL}), lf AS ({LOADABLE_FIXED_FILES_SQL})
SELECT l.file_id, l.line_no, c.ordinal, c.name AS field_name,
       trim(substring(l.value, c.start_pos, c.end_pos - c.start_pos + 1), ' ') AS value
FROM fixed_lines l JOIN lf USING (file_id) JOIN lc c ON c.feed = lf.feed
"""


def _wide_sql(feed: str, names: list[str]) -> str:
    cols = ", ".join(f"max(CASE WHEN field_name = '{n}' THEN value END) AS \"{n}\"" for n in names)
    return f"""
WITH h AS ({REPARSE_FIXED_WIDTH_HISTORY_SQL}),
pick AS (SELECT file_id FROM ({LOADABLE_FIXED_FILES_SQL}) WHERE feed = '{feed}'
         ORDER BY landed_at DESC, path DESC, file_id DESC LIMIT 1)
SELECT {cols} FROM h WHERE file_id = (SELECT file_id FROM pick) GROUP BY line_no
"""


FIXED_WIDTH_FULL_REFRESH_SQL = _wide_sql(
    "member_roster",
    ["member_no", "last_name", "first_name", "club_no", "join_date", "status", "FILLER", "plan_code", "email", "phone"],
)
PARSE_AGENT_ROSTER_SQL = _wide_sql("agent_roster", ["agent_id", "office_no", "agent_name", "role", "hire_date", "Value"])
PARSE_OFFICE_DIRECTORY_SQL = _wide_sql(
    "office_directory", ["office_no", "office_name", "region", "city", "zip3", "zip5", "phone"]
)

LINE_LENGTH_ANOMALIES_SQL = f"""
WITH lc AS ({LAYOUT_COLUMNS_SQL}),
w AS (SELECT feed, max(end_pos) AS width FROM lc GROUP BY feed),
e AS (SELECT file_id, feed FROM feed_files
      WHERE archived_at IS NULL AND size_bytes > 0
        AND NOT regexp_matches(CASE WHEN starts_with(path, 'landing/' || feed || '/')
                               THEN substr(path, length('landing/' || feed || '/') + 1) ELSE path END, '(^|/)[_.]')
        AND ends_with(lower(regexp_extract(path, '[^/]*$')), '.txt')
        AND feed NOT IN (SELECT feed FROM column_mappings)),
f AS (SELECT e.file_id, e.feed, w.width FROM e JOIN w USING (feed))
SELECT f.file_id, f.feed, f.width::INTEGER AS width, count(l.line_no)::BIGINT AS n_lines,
       coalesce(sum(CASE WHEN length(l.value) = 0 THEN 1 ELSE 0 END), 0)::BIGINT AS n_blank,
       coalesce(sum(CASE WHEN length(l.value) > 0 AND length(l.value) < f.width THEN 1 ELSE 0 END), 0)::BIGINT AS n_short,
       coalesce(sum(CASE WHEN length(l.value) = f.width THEN 1 ELSE 0 END), 0)::BIGINT AS n_exact,
       coalesce(sum(CASE WHEN length(l.value) > f.width THEN 1 ELSE 0 END), 0)::BIGINT AS n_long
FROM f LEFT JOIN fixed_lines l USING (file_id) GROUP BY f.file_id, f.feed, f.width
"""

SUSPECT_CHARACTERS_SQL = """
WITH e AS (SELECT file_id, feed FROM feed_files
      WHERE archived_at IS NULL AND size_bytes > 0
        AND NOT regexp_matches(CASE WHEN starts_with(path, 'landing/' || feed || '/')
                               THEN substr(path, length('landing/' || feed || '/') + 1) ELSE path END, '(^|/)[_.]')
        AND ends_with(lower(regexp_extract(path, '[^/]*$')), '.txt')
        AND feed NOT IN (SELECT feed FROM column_mappings)),
l AS (SELECT e.feed, regexp_matches(value, '[^\\x00-\\x7f]') AS na, contains(value, chr(9)) AS tb
      FROM fixed_lines JOIN e USING (file_id))
SELECT feed, count(*) AS n_lines, sum(na::INT)::BIGINT AS n_non_ascii, sum(tb::INT)::BIGINT AS n_tab,
       sum((na AND tb)::INT)::BIGINT AS n_both
FROM l GROUP BY feed
"""

FIELD_FILL_PROFILE_SQL = f"""
WITH h AS ({REPARSE_FIXED_WIDTH_HISTORY_SQL}), lf AS ({LOADABLE_FIXED_FILES_SQL})
SELECT lf.feed, h.ordinal, h.field_name, count(*) AS n_values,
       sum(CASE WHEN h.value = '' THEN 1 ELSE 0 END)::BIGINT AS n_empty,
       max(length(h.value))::INTEGER AS max_length, count(DISTINCT h.value) AS n_distinct
FROM h JOIN lf USING (file_id) GROUP BY lf.feed, h.ordinal, h.field_name
"""

CALLS_BY_CLUB_DAY_SQL = f"""
WITH h AS ({REPARSE_FIXED_WIDTH_HISTORY_SQL}), lf AS ({LOADABLE_FIXED_FILES_SQL}),
w AS (SELECT h.file_id, h.line_no,
             max(CASE WHEN field_name = 'call_id' THEN value END) AS call_id,
             max(CASE WHEN field_name = 'call_ts' THEN value END) AS call_ts,
             max(CASE WHEN field_name = 'dispatch_club' THEN value END) AS dispatch_club
      FROM h JOIN lf USING (file_id) WHERE lf.feed = 'roadside_calls' GROUP BY h.file_id, h.line_no),
g AS (SELECT *, try_strptime(call_ts, '%Y%m%d%H%M%S') AS ts FROM w
      WHERE regexp_full_match(call_ts, '[0-9]{{14}}') AND regexp_full_match(call_id, '[0-9]{{12}}'))
SELECT dispatch_club, CAST(ts AS DATE) AS day, count(DISTINCT call_id) AS n_calls
FROM g WHERE ts IS NOT NULL AND strftime(ts, '%Y%m%d%H%M%S') = call_ts GROUP BY 1, 2
"""

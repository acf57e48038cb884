"""Delimited transaction feeds: header checks, typed records and the profiles a
data team looks at before a file restates the transaction table."""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from feedhouse.functions.casts import lenient_cast, lenient_date, lenient_decimal
from feedhouse.functions.periods import index_key, key_index, month_index, month_key
from feedhouse.functions.text import utc_month_start
from feedhouse.operators import delimited as dl
from feedhouse.operators import landing as ld
from feedhouse.operators.joins import broadcast_if_small, local_if_small
from feedhouse.plans.context import FeedContext
from feedhouse.session import new_run_dir
from feedhouse.sinks.warehouse import Warehouse

DATE_COLUMN = "TransactionDate"
FEE_COLUMN = "AdminFee"


def delimited_header_check(spark: SparkSession, root: str) -> DataFrame:
    """Each loadable delimited file's header: width, the dropped surplus name, the
    mapped names that are missing, and whether the file can be mapped."""
    return FeedContext(spark, root).header_checks().select("file_id", "n_columns", "dropped", "missing", "ok")


def map_delimited_feed(spark: SparkSession, root: str) -> DataFrame:
    """Typed records of every loadable delimited file with a good header:
    ``file_id, line_no`` and the 29 transaction columns, with lenient casts."""
    return FeedContext(spark, root).records()


def _cell_profile(ctx: FeedContext, target: str, parse) -> DataFrame:
    cells = ctx.raw_cells().select(F.col(target).alias("raw")).filter(F.col("raw").isNotNull())
    counts = cells.groupBy("raw").agg(F.count(F.lit(1)).alias("n"))
    return counts.select("raw", parse(F.col("raw")).alias("parsed"), "n")


def parse_tran_dates(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw transaction-date text, how the lenient rule reads it, and
    how many records hold it."""
    return _cell_profile(FeedContext(spark, root), DATE_COLUMN, lenient_date)


def parse_admin_fees(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw admin-fee text, the decimal it yields, and its count."""
    return _cell_profile(FeedContext(spark, root), FEE_COLUMN, lambda c: lenient_decimal(c, 18, 2))


def date_shape(c: Column) -> Column:
    """Shape of a raw date cell: blank, iso, iso_loose, iso_time, year_month,
    slash, compact or other."""
    return (
        F.when(c.isNull(), "blank")
        .when(c.rlike(r"^\d{4}-\d{2}-\d{2}$"), "iso")
        .when(c.rlike(r"^\d{4}-\d{1,2}-\d{1,2}$"), "iso_loose")
        .when(c.rlike(r"^\d{4}-\d{2}-\d{2}[ T].*$"), "iso_time")
        .when(c.rlike(r"^\d{4}-\d{2}$"), "year_month")
        .when(c.rlike(r"^\d{2}/\d{2}/\d{4}$"), "slash")
        .when(c.rlike(r"^\d{8}$"), "compact")
        .otherwise("other")
    )


def date_format_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per delimited file, the shapes its transaction dates come in and how many
    of each end up NULL, to catch format drift before months go missing."""
    ctx = FeedContext(spark, root)
    raw = F.col(DATE_COLUMN)
    cells = ctx.raw_cells().select("file_id", date_shape(raw).alias("shape"), lenient_date(raw).alias("d"))
    return cells.groupBy("file_id", "shape").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.when(F.col("d").isNull(), 1).otherwise(0)).cast("bigint").alias("n_null")
    )


def strict_cast_violations(spark: SparkSession, root: str) -> DataFrame:
    """Every typed cell a strict load would reject: non-NULL text whose lenient
    cast is NULL, for every non-text target column."""
    ctx = FeedContext(spark, root)
    typed_targets = [m for m in ctx.mapping.columns if m.source_header is not None and m.target_type != "string"]
    cells = ctx.raw_cells()
    entries = [
        F.struct(F.lit(m.target_column).alias("column"), F.col(m.target_column).alias("raw"),
                 lenient_cast(F.col(m.target_column), m.target_type).isNull().alias("bad"))
        for m in typed_targets
    ]
    exploded = cells.select("file_id", "line_no", F.explode(F.array(*entries)).alias("e"))
    return exploded.filter(F.col("e.raw").isNotNull() & F.col("e.bad")).select(
        "file_id", "line_no", F.col("e.column").alias("column"), F.col("e.raw").alias("raw")
    )


def repeated_feed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Records that occur more than once within one delimited file (all typed
    columns equal, NULL equal to NULL)."""
    ctx = FeedContext(spark, root)
    recs = ctx.records()
    cols = ctx.mapping.target_names
    groups = recs.groupBy("file_id", *cols).agg(
        F.min("line_no").alias("first_line"), F.count(F.lit(1)).alias("copies")
    )
    return groups.filter(F.col("copies") >= 2).select(
        "file_id", "first_line", "copies", "MemberNo", DATE_COLUMN, FEE_COLUMN
    )


def periods_per_file(ctx: FeedContext, files: DataFrame | None = None) -> DataFrame:
    """``file_id, period, n_rows``: the months each file would replace (NULL for
    records without a date)."""
    recs = ctx.records(files)
    return recs.groupBy("file_id", month_key(DATE_COLUMN).alias("period")).agg(F.count(F.lit(1)).alias("n_rows"))


def distinct_periods(spark: SparkSession, root: str) -> DataFrame:
    """The calendar months each delimited file would replace, with row counts."""
    return periods_per_file(FeedContext(spark, root))


def feed_month_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Months a file skips between its first and last month; a restatement leaves
    them untouched."""
    ctx = FeedContext(spark, root)
    held = periods_per_file(ctx).filter(F.col("period").isNotNull()).select("file_id", "period")
    span = held.groupBy("file_id").agg(
        F.min(key_index("period")).alias("lo"), F.max(key_index("period")).alias("hi")
    ).filter(F.col("hi") - F.col("lo") >= 2)
    between = span.select("file_id", F.explode(F.sequence(F.col("lo") + 1, F.col("hi") - 1)).alias("idx"))
    candidates = between.select("file_id", index_key("idx").alias("gap_period"))
    return candidates.join(
        held.withColumnRenamed("period", "gap_period"), ["file_id", "gap_period"], "left_anti"
    )


def late_corrections(spark: SparkSession, root: str, min_months: int = 2) -> DataFrame:
    """Months a file restates two or more calendar months after they began."""
    ctx = FeedContext(spark, root)
    held = periods_per_file(ctx).filter(F.col("period").isNotNull())
    landed = ctx.files.select("file_id", month_index(utc_month_start("landed_at")).alias("landing_idx"))
    out = held.join(landed, "file_id").withColumn(
        "months_late", (F.col("landing_idx") - key_index("period")).cast("int")
    )
    return out.filter(F.col("months_late") >= min_months).select("file_id", "period", "months_late", "n_rows")


def waiting_good_files(ctx: FeedContext) -> DataFrame:
    """Eligible delimited files (present in landing) whose header is ok."""
    eligible = local_if_small(ctx.eligible().filter(F.col("kind") == "delimited"))
    ok = ctx.header_checks(eligible).filter("ok").select("file_id")
    return local_if_small(eligible.join(ok, "file_id", "left_semi"))


def month_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Months held by two or more waiting files; the last in arrival order wins."""
    ctx = FeedContext(spark, root)
    files = waiting_good_files(ctx)
    held = periods_per_file(ctx, files).filter(F.col("period").isNotNull())
    arrival = F.struct("landed_at", "path", "file_id")
    held = held.join(files.select("file_id", "landed_at", "path"), "file_id")
    agg = held.groupBy("period").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.max_by("file_id", arrival).alias("winner_file_id"),
        F.sum("n_rows").alias("all_rows"),
        F.max_by("n_rows", arrival).alias("winner_rows"),
    )
    return agg.filter(F.col("n_files") >= 2).select(
        "period", "n_files", "winner_file_id", (F.col("all_rows") - F.col("winner_rows")).cast("bigint").alias("loser_rows")
    )


def qa_sample_per_file(spark: SparkSession, root: str, k: int = 20, seed: int | None = None) -> DataFrame:
    """A uniform random sample of ``min(k, records)`` typed records per file,
    without replacement.

    The choice works on record keys only (``file_id, line_no``): each key gets a
    seeded hash as its random number and a file's sample is its ``k`` smallest.
    Keys above a per-file threshold are dropped before the ranking window, so a
    very large file never ranks all its rows in one task; a file that would keep
    fewer than ``k`` is re-ranked in full, so the sample is always exact.  Only
    the chosen keys are then parsed into typed records.
    """
    ctx = FeedContext(spark, root)
    seed = random.randrange(1 << 30) if seed is None else seed
    ok = broadcast_if_small(ctx.header_checks().filter("ok").select("file_id"))
    lines = ctx.tables.delimited_lines
    keys = (
        lines.filter((F.col("line_no") > 1) & (F.trim(F.col("line"), F.lit(" ")) != ""))
        .select("file_id", "line_no")
        .join(ok, "file_id")
        .withColumn(
            "__u",
            (F.abs(F.xxhash64(F.col("file_id"), F.col("line_no"), F.lit(seed))) % F.lit(1 << 53)) / F.lit(float(1 << 53)),
        )
    )
    slack = 4.0 * (k**0.5) + 16
    sizes = keys.groupBy("file_id").agg(F.count(F.lit(1)).alias("__n"))
    sizes = broadcast_if_small(sizes.withColumn("__p", F.least(F.lit(1.0), F.lit(k + slack) / F.col("__n"))))
    kept = keys.join(sizes, "file_id").filter(F.col("__u") < F.col("__p"))
    short = broadcast_if_small(
        kept.groupBy("file_id", "__n")
        .agg(F.count(F.lit(1)).alias("__kept"))
        .filter(F.col("__kept") < F.least(F.lit(k), F.col("__n")))
        .select("file_id")
    )
    candidates = kept.select("file_id", "line_no", "__u").join(short, "file_id", "left_anti").unionByName(
        keys.join(short, "file_id", "left_semi")
    )
    w = Window.partitionBy("file_id").orderBy("__u", "line_no")
    chosen = candidates.withColumn("__r", F.row_number().over(w)).filter(F.col("__r") <= k).select("file_id", "line_no")
    return ctx.records().join(broadcast_if_small(chosen), ["file_id", "line_no"], "left_semi")


def first_waiting_file(ctx: FeedContext) -> int:
    """The first eligible delimited file in arrival order whose header is ok."""
    row = waiting_good_files(ctx).orderBy(*ld.ARRIVAL_ORDER).select("file_id").first()
    if row is None:
        raise ValueError("no waiting delimited file with a good header")
    return int(row[0])


def header_problem(ctx: FeedContext, file_id: int, head: Row | None) -> str | None:
    """Why a file with this header check cannot be mapped, or None if it can."""
    if head is None:
        return f"file {file_id} is not a loadable delimited file"
    if head["ok"]:
        return None
    if head["n_columns"] not in ctx.mapping.allowed_widths:
        return f"Unexpected column count: {head['n_columns']}"
    return f"Missing column: {head['missing'][0]}"


def incoming_records(ctx: FeedContext, file_id: int, strict: bool = False) -> DataFrame:
    """One file's typed records, ``file_id, line_no`` and the target columns.
    With ``strict`` the first cell that does not parse raises when the records
    are computed."""
    files = ctx.loadable_delimited().filter(F.col("file_id") == F.lit(file_id))
    lines_of_file = ctx.tables.delimited_lines.filter(F.col("file_id") == F.lit(file_id))
    checked = dl.header_check(lines_of_file, files, ctx.mapping)
    rows = checked.collect()
    problem = header_problem(ctx, file_id, rows[0] if rows else None)
    if problem is not None:
        raise ValueError(problem)
    # The one header row is kept as it was read, so the file is checked once.
    headers = ctx.spark.createDataFrame(rows, checked.schema)
    return dl.typed_records(lines_of_file, headers, ctx.mapping, strict=strict)


def stage_incoming(ctx: FeedContext, wh: Warehouse, target: str, file_id: int) -> tuple[DataFrame, int]:
    """Drop the target's staging table, check and type one file, then stage its rows
    and read them back.  A file that fails its check leaves no staging table."""
    wh.set_aside(wh.staging(target))
    recs = incoming_records(ctx, file_id).drop("file_id", "line_no")
    return wh.stage(recs, target)


def stage_incoming_feed(
    spark: SparkSession, root: str, file_id: int | None = None, target: str = "base_transactions", warehouse: str | None = None
) -> DataFrame:
    """Write one delimited file's typed rows to the target's staging table and
    return the staging table as stored."""
    ctx = FeedContext(spark, root)
    wh = Warehouse(spark, warehouse or new_run_dir(spark, "stage"))
    fid = first_waiting_file(ctx) if file_id is None else file_id
    staged, _ = stage_incoming(ctx, wh, target, fid)
    return staged


# DuckDB statements of what the jobs return, used to check them.
def _clean_cell_sql(c: str) -> str:
    t = f"trim({c}, ' ')"
    return (
        f"nullif(CASE WHEN length({t}) >= 2 AND starts_with({t}, '\"') AND ends_with({t}, '\"') "
        f"THEN substr({t}, 2, length({t}) - 2) ELSE {t} END, '')"
    )


def _cells_sql(line: str) -> str:
    return f"list_transform(regexp_extract_all(',' || {line}, ',( *\"[^\"]*\" *|[^,]*)', 1), lambda c: {_clean_cell_sql('c')})"


def lenient_date_sql(d: str) -> str:
    """SQL for the lenient date rule."""
    y = f"substr({d}, 1, 4)"
    m = f"regexp_extract({d}, '^[0-9]{{4}}-([0-9]{{1,2}})', 1)"
    dd = f"regexp_extract({d}, '^[0-9]{{4}}-[0-9]{{1,2}}-([0-9]{{1,2}})', 1)"
    return (
        f"CASE WHEN regexp_full_match({d}, '[0-9]{{4}}(-[0-9]{{1,2}}(-[0-9]{{1,2}}([ T].*)?)?)?') "
        f"THEN try_cast({y} || '-' || lpad(coalesce(nullif({m}, ''), '1'), 2, '0') || '-' || "
        f"lpad(coalesce(nullif({dd}, ''), '1'), 2, '0') AS DATE) END"
    )


def lenient_fee_sql(f: str) -> str:
    """SQL for the lenient decimal(18,2) rule: mantissa times a power of ten,
    rounded half away from zero."""
    mant = f"regexp_extract({f}, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)', 0)"
    exp = f"coalesce(try_cast(regexp_extract({f}, '[eE]([+-]?[0-9]+)$', 1) AS INTEGER), 0)"
    val = f"try_cast({mant} AS DECIMAL(38,12)) * CAST(power(10, {exp}) AS DECIMAL(38,12))"
    return (
        f"CASE WHEN regexp_full_match({f}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN "
        f"CASE WHEN try_cast({mant} AS DECIMAL(38,12)) = 0 THEN CAST(0 AS DECIMAL(18,2)) "
        f"WHEN {exp} > 20 OR {exp} < -12 THEN NULL "
        f"ELSE try_cast(round({val}, 2) AS DECIMAL(18,2)) END END"
    )


# The transaction feed's source headers and the stored columns they fill, in
# stored-column order (the same pairs column_mappings holds), for the SQL below.
_TARGETS = [
    ("CLUB NAME", "ClubName"), ("CLUB NO", "ClubNo"), ("CLUB REGION", "RegionNo"), ("GROUP", "GroupCode"),
    ("SUB GROUP", "SubGroupCode"), ("AGENT", "AgentType"), ("CAMPAIGN", "CampaignCode"),
    ("CAMPAIGN TYPE", "CampaignType"), ("TRAN DATE", "TransactionDate"), ("ADMIN FEE", "AdminFee"),
    ("PRIMARY", "PrimaryIndicator"), ("ADULT", "AdultIndicator"), ("DEPENDENT", "DependantIndicator"),
    ("IND PLUS", "PlusProductIndicator"), ("FAM PLUS", "FamilyPlusIndicator"), ("IND-PREMIER", "PremierProductIndicator"),
    ("FAM PREMIER", "FamilyPremierIndicator"), ("RV/CYL", "RVCyIIndicator"), ("A/R", "ARIndicator"),
    ("MEMBER #", "MemberNo"), ("SALES REGION", "SalesRegion"), ("DO", "OfficeNo"), ("DO NAME", "OfficeName"),
    ("EMPLOYEE #", "EmployeeNo"), ("AGENT ID", "AgentID"), ("JOB", "JobCode"), ("ROLE", "Rolecode"),
    ("TRANS", "TransType"),
]
BASE_COLUMNS_SQL = ", ".join(f'"{t}"' for _, t in _TARGETS) + ', "Extract_T"'

LOADABLE_DELIMITED_SQL = """
SELECT file_id, feed, path, landed_at, archived_at FROM feed_files
WHERE feed IN (SELECT feed FROM column_mappings) AND size_bytes > 0
  AND NOT regexp_matches(path, '(^|/)[_.]') AND ends_with(regexp_extract(path, '[^/]*$'), '.K5520D00')
"""

DELIMITED_HEADER_CHECK_SQL = f"""
WITH lf AS ({LOADABLE_DELIMITED_SQL}),
h AS (SELECT file_id, list_transform({_cells_sql('line')}, lambda c: coalesce(c, '')) AS names
      FROM delimited_lines WHERE line_no = 1),
src AS (SELECT list(source_header ORDER BY position) AS srcs, count(*) AS n
        FROM column_mappings WHERE source_header IS NOT NULL),
x AS (SELECT lf.file_id, coalesce(h.names, []::VARCHAR[]) AS names FROM lf LEFT JOIN h USING (file_id)),
y AS (SELECT x.file_id, x.names, len(x.names) AS nc, src.srcs, src.n,
             CASE WHEN len(x.names) = src.n + 1 THEN x.names[1:len(x.names) - 1] ELSE x.names END AS kept
      FROM x, src)
SELECT file_id, nc::INTEGER AS n_columns, CASE WHEN nc = n + 1 THEN names[nc] END AS dropped,
       list_filter(srcs, lambda s: NOT list_contains(kept, s)) AS missing,
       nc IN (n, n + 1) AND len(list_filter(srcs, lambda s: NOT list_contains(kept, s))) = 0 AS ok
FROM y
"""


def _raw_cells_sql(files_sql: str) -> str:
    picks = ", ".join(f"cells[list_position(kept, '{s}')] AS \"{t}\"" for s, t in _TARGETS)
    return f"""
hc AS (SELECT c.*, CASE WHEN c.n_columns = (SELECT count(*) FROM column_mappings WHERE source_header IS NOT NULL) + 1
                   THEN h.names[1:len(h.names) - 1] ELSE h.names END AS kept
       FROM ({DELIMITED_HEADER_CHECK_SQL}) c
       JOIN (SELECT file_id, list_transform({_cells_sql('line')}, lambda c: coalesce(c, '')) AS names
             FROM delimited_lines WHERE line_no = 1) h USING (file_id)
       WHERE c.ok AND c.file_id IN (SELECT file_id FROM ({files_sql}))),
rc AS (SELECT l.file_id, l.line_no, {_cells_sql('l.line')} AS cells, hc.kept
       FROM delimited_lines l JOIN hc USING (file_id) WHERE l.line_no > 1 AND trim(l.line, ' ') <> ''),
raw AS (SELECT file_id, line_no, {picks} FROM rc)"""


def _typed_sql(files_sql: str) -> str:
    cols = ", ".join(
        lenient_date_sql(f'"{t}"') + f' AS "{t}"' if t == "TransactionDate"
        else lenient_fee_sql(f'"{t}"') + f' AS "{t}"' if t == "AdminFee" else f'"{t}"'
        for _, t in _TARGETS
    )
    return _raw_cells_sql(files_sql) + f""",
typed AS (SELECT file_id, line_no, {cols}, CAST(NULL AS TIMESTAMPTZ) AS "Extract_T" FROM raw)"""


MAP_DELIMITED_FEED_SQL = f"WITH {_typed_sql(LOADABLE_DELIMITED_SQL)} SELECT * FROM typed"

PARSE_TRAN_DATES_SQL = f"""
WITH {_raw_cells_sql(LOADABLE_DELIMITED_SQL)}
SELECT "TransactionDate" AS raw, {lenient_date_sql('"TransactionDate"')} AS parsed, count(*) AS n
FROM raw WHERE "TransactionDate" IS NOT NULL GROUP BY 1
"""

PARSE_ADMIN_FEES_SQL = f"""
WITH {_raw_cells_sql(LOADABLE_DELIMITED_SQL)}
SELECT "AdminFee" AS raw, {lenient_fee_sql('"AdminFee"')} AS parsed, count(*) AS n
FROM raw WHERE "AdminFee" IS NOT NULL GROUP BY 1
"""

DATE_FORMAT_PROFILE_SQL = f"""
WITH {_raw_cells_sql(LOADABLE_DELIMITED_SQL)},
s AS (SELECT file_id,
             CASE WHEN d IS NULL THEN 'blank'
                  WHEN regexp_full_match(d, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN 'iso'
                  WHEN regexp_full_match(d, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN 'iso_loose'
                  WHEN regexp_full_match(d, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T].*') THEN 'iso_time'
                  WHEN regexp_full_match(d, '[0-9]{{4}}-[0-9]{{2}}') THEN 'year_month'
                  WHEN regexp_full_match(d, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN 'slash'
                  WHEN regexp_full_match(d, '[0-9]{{8}}') THEN 'compact'
                  ELSE 'other' END AS shape,
             {lenient_date_sql('d')} AS parsed
      FROM (SELECT file_id, "TransactionDate" AS d FROM raw))
SELECT file_id, shape, count(*) AS n, sum(CASE WHEN parsed IS NULL THEN 1 ELSE 0 END)::BIGINT AS n_null
FROM s GROUP BY 1, 2
"""

STRICT_CAST_VIOLATIONS_SQL = f"""
WITH {_raw_cells_sql(LOADABLE_DELIMITED_SQL)}
SELECT file_id, line_no, 'TransactionDate' AS "column", "TransactionDate" AS raw FROM raw
WHERE "TransactionDate" IS NOT NULL AND {lenient_date_sql('"TransactionDate"')} IS NULL
UNION ALL
SELECT file_id, line_no, 'AdminFee', "AdminFee" FROM raw
WHERE "AdminFee" IS NOT NULL AND {lenient_fee_sql('"AdminFee"')} IS NULL
"""

REPEATED_FEED_ROWS_SQL = f"""
WITH {_typed_sql(LOADABLE_DELIMITED_SQL)}
SELECT file_id, min(line_no) AS first_line, count(*) AS copies, "MemberNo", "TransactionDate", "AdminFee"
FROM typed GROUP BY file_id, {BASE_COLUMNS_SQL} HAVING count(*) >= 2
"""

DISTINCT_PERIODS_SQL = f"""
WITH {_typed_sql(LOADABLE_DELIMITED_SQL)}
SELECT file_id, strftime("TransactionDate", '%Y%m') AS period, count(*) AS n_rows FROM typed GROUP BY 1, 2
"""

FEED_MONTH_GAPS_SQL = f"""
WITH {_typed_sql(LOADABLE_DELIMITED_SQL)},
p AS (SELECT DISTINCT file_id, year("TransactionDate") * 12 + month("TransactionDate") - 1 AS idx
      FROM typed WHERE "TransactionDate" IS NOT NULL),
s AS (SELECT file_id, min(idx) AS lo, max(idx) AS hi FROM p GROUP BY 1),
g AS (SELECT file_id, unnest(generate_series(lo + 1, hi - 1)) AS idx FROM s WHERE hi - lo >= 2)
SELECT g.file_id, printf('%04d%02d', g.idx // 12, g.idx % 12 + 1) AS gap_period
FROM g ANTI JOIN p ON p.file_id = g.file_id AND p.idx = g.idx
"""

LATE_CORRECTIONS_SQL = f"""
WITH {_typed_sql(LOADABLE_DELIMITED_SQL)},
p AS (SELECT file_id, strftime("TransactionDate", '%Y%m') AS period,
             year("TransactionDate") * 12 + month("TransactionDate") - 1 AS idx, count(*) AS n_rows
      FROM typed WHERE "TransactionDate" IS NOT NULL GROUP BY 1, 2, 3),
f AS (SELECT file_id, year(landed_at AT TIME ZONE 'UTC') * 12 + month(landed_at AT TIME ZONE 'UTC') - 1 AS li FROM feed_files)
SELECT p.file_id, p.period, CAST(f.li - p.idx AS INTEGER) AS months_late, p.n_rows
FROM p JOIN f USING (file_id) WHERE f.li - p.idx >= 2
"""

WAITING_DELIMITED_SQL = f"""
SELECT file_id, feed, path, landed_at FROM ({LOADABLE_DELIMITED_SQL})
WHERE archived_at IS NULL AND NOT regexp_matches(substr(path, length('landing/' || feed || '/') + 1), '(^|/)[_.]')
  AND file_id IN (SELECT file_id FROM ({DELIMITED_HEADER_CHECK_SQL}) WHERE ok)
"""

MONTH_CONFLICTS_SQL = f"""
WITH {_typed_sql(WAITING_DELIMITED_SQL)},
w AS ({WAITING_DELIMITED_SQL}),
p AS (SELECT file_id, strftime("TransactionDate", '%Y%m') AS period, count(*) AS n_rows
      FROM typed WHERE "TransactionDate" IS NOT NULL GROUP BY 1, 2),
r AS (SELECT p.*, row_number() OVER (PARTITION BY period ORDER BY w.landed_at DESC, w.path DESC, w.file_id DESC) AS rk,
             count(*) OVER (PARTITION BY period) AS n_files
      FROM p JOIN w USING (file_id))
SELECT period, max(n_files) AS n_files, max(CASE WHEN rk = 1 THEN file_id END) AS winner_file_id,
       sum(CASE WHEN rk > 1 THEN n_rows ELSE 0 END)::BIGINT AS loser_rows
FROM r GROUP BY period HAVING max(n_files) >= 2
"""

FIRST_WAITING_SQL = f"""
SELECT file_id FROM ({WAITING_DELIMITED_SQL}) ORDER BY landed_at, path, file_id LIMIT 1
"""

STAGE_INCOMING_FEED_SQL = f"""
WITH {_typed_sql(FIRST_WAITING_SQL)} SELECT {BASE_COLUMNS_SQL} FROM typed
"""

"""Member roster history from successive weekly full extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.operators import landing as ld
from feedhouse.operators.joins import broadcast_if_small
from feedhouse.operators.snapshots import consecutive_diffs, snapshot_diff, version_history
from feedhouse.plans.context import FeedContext
from feedhouse.plans.fixed_width_jobs import (
    LOADABLE_FIXED_FILES_SQL,
    REPARSE_FIXED_WIDTH_HISTORY_SQL,
    feed_columns,
    wide_history,
)

ROSTER = "member_roster"
KEY = "member_no"


def roster_columns(ctx: FeedContext, feed: str) -> list[str] | None:
    """The roster layout's column names, or None when the layout is invalid (then
    no roster file is loadable and the reports are empty)."""
    try:
        return [c[0] for c in feed_columns(ctx, feed)]
    except ValueError:
        return None


def _empty(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


def roster_files(ctx: FeedContext, feed: str = ROSTER) -> DataFrame:
    """Loadable roster files with their arrival sequence number ``seq`` (one row
    per file, computed once and broadcast when small)."""
    files = ctx.loadable_fixed().filter(F.col("feed") == feed).select("file_id", "feed", "path", "landed_at")
    return broadcast_if_small(files.withColumn("seq", ld.arrival_rank("feed")).drop("feed"))


def snapshot_changes(
    spark: SparkSession, root: str, old_file_id: int | None = None, new_file_id: int | None = None, feed: str = ROSTER
) -> DataFrame:
    """Members added, removed or changed between two roster extracts (default: the
    second-last and the last in arrival order)."""
    ctx = FeedContext(spark, root)
    cols = roster_columns(ctx, feed)
    if cols is None:
        return _empty(spark, "member_no string, change string")
    if old_file_id is None or new_file_id is None:
        files = roster_files(ctx, feed).orderBy(F.col("seq").desc()).select("file_id").take(2)
        if len(files) < 2:
            raise ValueError("fewer than two roster files")
        new_file_id = new_file_id if new_file_id is not None else files[0][0]
        old_file_id = old_file_id if old_file_id is not None else files[1][0]
    parsed = wide_history(ctx, feed)
    old = parsed.filter(F.col("file_id") == F.lit(old_file_id)).select(*cols)
    new = parsed.filter(F.col("file_id") == F.lit(new_file_id)).select(*cols)
    return snapshot_diff(old, new, KEY)


def roster_churn_history(spark: SparkSession, root: str, feed: str = ROSTER) -> DataFrame:
    """For every roster extract after the first: members, and members added,
    removed and changed since the extract before it."""
    ctx = FeedContext(spark, root)
    cols = roster_columns(ctx, feed)
    if cols is None:
        return _empty(
            spark,
            "file_id bigint, landed_at timestamp, n_members bigint, n_added bigint, n_removed bigint, n_changed bigint",
        )
    files = roster_files(ctx, feed)
    parsed = wide_history(ctx, feed).join(files.select("file_id", "seq"), "file_id")
    last_seq = files.agg(F.max("seq")).first()[0] or 0
    diffs = consecutive_diffs(parsed.select("seq", *cols), KEY, cols, last_seq)
    counts = diffs.groupBy("pair").agg(
        *[F.count(F.when(F.col("change") == c, 1)).alias(f"n_{c}") for c in ("added", "removed", "changed")]
    )
    members = parsed.filter(F.col(KEY) != "").groupBy("seq").agg(F.count_distinct(KEY).alias("n_members"))
    out = files.filter(F.col("seq") > 1).join(members, "seq", "left").join(
        counts.withColumnRenamed("pair", "seq"), "seq", "left"
    )
    return out.select(
        "file_id",
        "landed_at",
        F.coalesce("n_members", F.lit(0)).cast("bigint").alias("n_members"),
        *[F.coalesce(f"n_{c}", F.lit(0)).cast("bigint").alias(f"n_{c}") for c in ("added", "removed", "changed")],
    )


def roster_history_scd2(spark: SparkSession, root: str, feed: str = ROSTER) -> DataFrame:
    """Each roster member's version history with validity intervals."""
    ctx = FeedContext(spark, root)
    cols = roster_columns(ctx, feed)
    if cols is None:
        return _empty(
            spark,
            "member_no string, valid_from timestamp, valid_to timestamp, last_name string, first_name string, "
            "club_no string, status string, plan_code string",
        )
    files = roster_files(ctx, feed)
    parsed = (
        wide_history(ctx, feed)
        .filter(F.col(KEY) != "")
        .join(files.select("file_id", "seq", "landed_at"), "file_id")
    )
    hist = version_history(parsed.select("seq", "landed_at", *cols), KEY, cols, ["seq", "landed_at"], "landed_at")
    return hist.select(
        KEY, "valid_from", "valid_to", "last_name", "first_name", "club_no", "status", "plan_code"
    )


# DuckDB statements of what the reports return, used to check them.
def _roster_sql_prefix() -> str:
    pivot = ", ".join(f"max(CASE WHEN field_name = '{c}' THEN value END) AS \"{c}\"" for c in _ROSTER_COLS)
    return f"""
WITH h AS ({REPARSE_FIXED_WIDTH_HISTORY_SQL}),
r AS (SELECT file_id, landed_at, path,
             row_number() OVER (ORDER BY landed_at, path, file_id) AS seq,
             count(*) OVER () AS n_files
      FROM ({LOADABLE_FIXED_FILES_SQL}) WHERE feed = '{ROSTER}'),
w AS (SELECT h.file_id, h.line_no, {pivot} FROM h WHERE file_id IN (SELECT file_id FROM r) GROUP BY h.file_id, h.line_no),
t AS (SELECT DISTINCT r.seq, {", ".join(f'w."{c}"' for c in _ROSTER_COLS)} FROM w JOIN r USING (file_id))"""


_ROSTER_COLS = ["member_no", "last_name", "first_name", "club_no", "join_date", "status", "FILLER", "plan_code", "email", "phone"]
_ALL_EQUAL = " AND ".join(f'o."{c}" = n."{c}"' for c in _ROSTER_COLS)

SNAPSHOT_CHANGES_SQL = (
    _roster_sql_prefix()
    + f""",
o AS (SELECT * FROM t WHERE seq = (SELECT max(n_files) - 1 FROM r)),
n AS (SELECT * FROM t WHERE seq = (SELECT max(n_files) FROM r)),
dk AS (SELECT n.member_no FROM n WHERE NOT EXISTS (SELECT 1 FROM o WHERE {_ALL_EQUAL})
       UNION SELECT o.member_no FROM o WHERE NOT EXISTS (SELECT 1 FROM n WHERE {_ALL_EQUAL}))
SELECT dk.member_no,
       CASE WHEN dk.member_no IN (SELECT member_no FROM o) AND dk.member_no IN (SELECT member_no FROM n) THEN 'changed'
            WHEN dk.member_no IN (SELECT member_no FROM n) THEN 'added' ELSE 'removed' END AS change
FROM dk
"""
)

ROSTER_CHURN_HISTORY_SQL = (
    _roster_sql_prefix()
    + f""",
newonly AS (SELECT n.seq AS s, n.member_no FROM t n WHERE n.seq > 1 AND NOT EXISTS (
              SELECT 1 FROM t o WHERE o.seq = n.seq - 1 AND {_ALL_EQUAL})),
oldonly AS (SELECT o.seq + 1 AS s, o.member_no FROM t o WHERE o.seq < (SELECT max(n_files) FROM r) AND NOT EXISTS (
              SELECT 1 FROM t n WHERE n.seq = o.seq + 1 AND {_ALL_EQUAL})),
dk AS (SELECT DISTINCT s, member_no FROM (SELECT * FROM newonly UNION ALL SELECT * FROM oldonly)),
cls AS (SELECT dk.s,
               CASE WHEN EXISTS (SELECT 1 FROM t WHERE t.seq = dk.s - 1 AND t.member_no = dk.member_no)
                     AND EXISTS (SELECT 1 FROM t WHERE t.seq = dk.s AND t.member_no = dk.member_no) THEN 'changed'
                    WHEN EXISTS (SELECT 1 FROM t WHERE t.seq = dk.s AND t.member_no = dk.member_no) THEN 'added'
                    ELSE 'removed' END AS change
        FROM dk),
m AS (SELECT seq, count(DISTINCT member_no) AS n FROM t WHERE member_no <> '' GROUP BY seq)
SELECT r.file_id, r.landed_at, coalesce(m.n, 0)::BIGINT AS n_members,
       count(CASE WHEN cls.change = 'added' THEN 1 END) AS n_added,
       count(CASE WHEN cls.change = 'removed' THEN 1 END) AS n_removed,
       count(CASE WHEN cls.change = 'changed' THEN 1 END) AS n_changed
FROM r LEFT JOIN m ON m.seq = r.seq LEFT JOIN cls ON cls.s = r.seq
WHERE r.seq > 1 GROUP BY r.file_id, r.landed_at, m.n
"""
)

ROSTER_HISTORY_SCD2_SQL = (
    _roster_sql_prefix()
    + f""",
x AS (SELECT t.*, r.landed_at,
             row_number() OVER (PARTITION BY t.member_no, t.seq ORDER BY {", ".join(f't."{c}"' for c in _ROSTER_COLS[1:])}) AS pick
      FROM t JOIN r USING (seq) WHERE t.member_no <> ''),
s AS (SELECT *, [{", ".join(f'"{c}"' for c in _ROSTER_COLS[1:])}] AS state FROM x WHERE pick = 1),
g AS (SELECT *, lag(state) OVER (PARTITION BY member_no ORDER BY seq) AS prev FROM s),
st AS (SELECT * FROM g WHERE prev IS NULL OR prev IS DISTINCT FROM state)
SELECT member_no, landed_at AS valid_from, lead(landed_at) OVER (PARTITION BY member_no ORDER BY seq) AS valid_to,
       last_name, first_name, club_no, status, plan_code
FROM st
"""
)

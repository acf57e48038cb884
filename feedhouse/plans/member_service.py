"""Reports that join the records of several fixed-width feeds by member.

Call and notice files are copied and land again, so a record counts once however often it
stands in them.  Each feed is reduced to a row for each member before it meets another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedhouse.operators.landing import ARRIVAL_ORDER
from feedhouse.plans.context import FeedContext
from feedhouse.plans.fixed_width_jobs import (
    LOADABLE_FIXED_FILES_SQL,
    REPARSE_FIXED_WIDTH_HISTORY_SQL,
    compact_date,
    dated_calls,
    parse_file,
    wide_history,
)

ROSTER, CALLS, NOTICES = "member_roster", "roadside_calls", "renewal_notices"
REPEAT_DAYS = 7
DAY_SECONDS = 24 * 60 * 60


def is_member_no(number: Column) -> Column:
    return number.rlike(r"^\d{9}$")


def current_members(ctx: FeedContext, feed: str = ROSTER) -> DataFrame | None:
    """``member_no, status, plan_code`` of every member in the last roster file; None if there is
    no file to read.  Of a member's different rows the smallest counts, compared column by
    column as text."""
    files = ctx.loadable_fixed().filter(F.col("feed") == feed)
    last = files.orderBy(*(F.col(c).desc() for c in ARRIVAL_ORDER)).select("file_id").first()
    if last is None:
        return None
    rows = parse_file(ctx, feed, last["file_id"]).filter(is_member_no(F.col("member_no")))
    state = F.min(F.struct(*(c for c in rows.columns if c != "member_no"))).alias("state")
    return rows.groupBy("member_no").agg(state).select("member_no", "state.status", "state.plan_code")


def member_service_history(spark: SparkSession, root: str) -> DataFrame:
    """For every current member, to prepare renewals: the roadside calls and renewal notices on
    record, the last of each, and the amount last due (the largest, if a day has several).
    Members without calls or notices have counts of 0 and no dates.

    A notice counts if its date is a real one and its amount is in cents, ten characters wide."""
    ctx = FeedContext(spark, root)
    members = current_members(ctx)
    if members is None:
        members = spark.createDataFrame([], "member_no string, status string, plan_code string")
    calls = dated_calls(ctx, CALLS, ["member_no"]).groupBy("member_no").agg(
        F.count_distinct("call_id").alias("n_calls"), F.max("day").alias("last_call")
    )
    notices = wide_history(ctx, NOTICES, ["member_no", "notice_date", "due_amount"])
    notices = notices.withColumn("day", compact_date(F.col("notice_date"))).filter(
        F.col("notice_date").rlike(r"^\d{8}$") & F.col("day").isNotNull() & F.col("due_amount").rlike(r"^(\d{10}|-\d{9})$")
    )
    latest = F.max(F.struct("day", F.col("due_amount").try_cast("decimal(10,0)").alias("cents"))).alias("latest")
    notices = notices.groupBy("member_no").agg(F.count_distinct("notice_date", "due_amount").alias("n_notices"), latest)
    return members.join(calls, "member_no", "left").join(notices, "member_no", "left").select(
        "member_no",
        "status",
        "plan_code",
        F.coalesce("n_calls", F.lit(0)).alias("n_calls"),
        "last_call",
        F.coalesce("n_notices", F.lit(0)).alias("n_notices"),
        F.col("latest.day").alias("last_notice"),
        (F.col("latest.cents") / 100).cast("decimal(12,2)").alias("last_due"),
    )


def repeat_breakdowns(spark: SparkSession, root: str, days: int = REPEAT_DAYS) -> DataFrame:
    """Per dispatching club and service: roadside calls, and those that the same member followed
    with a later call within ``days`` times 24 hours, whatever its service or club.

    Time is cut into spans of that length, so a call's follow-up lies in its own span or is the
    first call of the next one.  No task needs to hold all calls of one member number."""
    span = days * DAY_SECONDS
    ts = F.col("call_ts")
    clock = [F.substring(ts, at, 2).cast("bigint") for at in (9, 11, 13)]
    seconds = F.unix_date("day").cast("bigint") * DAY_SECONDS + clock[0] * 3600 + clock[1] * 60 + clock[2]
    calls = dated_calls(FeedContext(spark, root), CALLS, ["member_no", "service", "dispatch_club"])
    calls = calls.filter(is_member_no(F.col("member_no")))
    calls = calls.select("call_id", "member_no", "service", "dispatch_club", seconds.alias("at")).distinct()
    calls = calls.withColumn("span", F.floor(F.col("at") / span))

    later = Window.partitionBy("member_no", "span").orderBy("at").rangeBetween(1, span)
    first = calls.groupBy("member_no", (F.col("span") - 1).alias("span")).agg(F.min("at").alias("next_span"))
    found = calls.withColumn("followed", F.count("at").over(later) > 0).join(first, ["member_no", "span"], "left")
    repeated = F.col("followed") | F.coalesce(F.col("next_span") - F.col("at") <= span, F.lit(False))
    return found.groupBy("dispatch_club", "service").agg(
        F.count(F.lit(1)).alias("n_calls"), F.count_if(repeated).alias("n_repeated")
    )


# DuckDB statements of what the reports return, used to check them.
def _lines_sql(feed: str, *names: str) -> str:
    columns = ", ".join(f"max(value) FILTER (field_name = '{n}') AS \"{n}\"" for n in names)
    return f"""SELECT file_id, line_no, {columns} FROM h
    WHERE file_id IN (SELECT file_id FROM ({LOADABLE_FIXED_FILES_SQL}) WHERE feed = '{feed}') GROUP BY file_id, line_no"""


_CALLS_SQL = f"""
h AS ({REPARSE_FIXED_WIDTH_HISTORY_SQL}),
call_lines AS ({_lines_sql(CALLS, "call_id", "member_no", "call_ts", "service", "dispatch_club")}),
calls AS (SELECT *, try_strptime(call_ts, '%Y%m%d%H%M%S') AS called FROM call_lines
          WHERE regexp_full_match(call_ts, '[0-9]{{14}}') AND regexp_full_match(call_id, '[0-9]{{12}}')
            AND try_strptime(call_ts, '%Y%m%d%H%M%S') IS NOT NULL)"""

_ROSTER_COLUMNS = ("last_name", "first_name", "club_no", "join_date", "status", "FILLER", "plan_code", "email", "phone")

MEMBER_SERVICE_HISTORY_SQL = f"""
WITH {_CALLS_SQL},
roster AS ({_lines_sql(ROSTER, "member_no", *_ROSTER_COLUMNS)}),
last_file AS (SELECT file_id FROM ({LOADABLE_FIXED_FILES_SQL}) WHERE feed = '{ROSTER}'
              ORDER BY landed_at DESC, path DESC, file_id DESC LIMIT 1),
members AS (SELECT * FROM roster WHERE file_id IN (FROM last_file) AND regexp_full_match(member_no, '[0-9]{{9}}')
            QUALIFY row_number() OVER (PARTITION BY member_no ORDER BY {", ".join(f'"{c}"' for c in _ROSTER_COLUMNS)}) = 1),
notice_lines AS ({_lines_sql(NOTICES, "member_no", "notice_date", "due_amount")}),
notices AS (SELECT DISTINCT member_no, due_amount, try_strptime(notice_date, '%Y%m%d')::DATE AS day FROM notice_lines
            WHERE regexp_full_match(notice_date, '[0-9]{{8}}') AND try_strptime(notice_date, '%Y%m%d') IS NOT NULL
              AND regexp_full_match(due_amount, '[0-9]{{10}}|-[0-9]{{9}}'))
SELECT member_no, status, plan_code,
       (SELECT count(DISTINCT call_id) FROM calls c WHERE c.member_no = m.member_no) AS n_calls,
       (SELECT max(called)::DATE FROM calls c WHERE c.member_no = m.member_no) AS last_call,
       (SELECT count(*) FROM notices n WHERE n.member_no = m.member_no) AS n_notices,
       (SELECT max(day) FROM notices n WHERE n.member_no = m.member_no) AS last_notice,
       (SELECT (arg_max(due_amount::BIGINT, (day, due_amount::BIGINT)) * 0.01)::DECIMAL(12,2)
        FROM notices n WHERE n.member_no = m.member_no) AS last_due
FROM members m
"""

REPEAT_BREAKDOWNS_SQL = f"""
WITH {_CALLS_SQL},
c AS (SELECT DISTINCT call_id, member_no, called, service, dispatch_club FROM calls WHERE regexp_full_match(member_no, '[0-9]{{9}}'))
SELECT dispatch_club, service, count(*) AS n_calls,
       count(*) FILTER (EXISTS (SELECT 1 FROM c d WHERE d.member_no = c.member_no AND d.called > c.called
                                AND d.called <= c.called + INTERVAL {REPEAT_DAYS * 24} HOUR)) AS n_repeated
FROM c GROUP BY dispatch_club, service
"""

"""Reports over the stored transaction table, run after each restatement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedhouse.functions.periods import month_index, month_key
from feedhouse.operators.sketches import approx_distinct, approx_quantiles, heavy_hitters
from feedhouse.plans.context import FeedContext
from feedhouse.sinks.warehouse import Warehouse

DATE = "TransactionDate"


def _base(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """The stored transactions: as restated in ``warehouse``, when it holds them."""
    base = FeedContext(spark, root).tables.base_transactions
    if warehouse and (wh := Warehouse(spark, warehouse)).has_table("base_transactions"):
        return wh.read_restated("base_transactions", base.schema)
    return base


def _fee_total():
    return F.sum("AdminFee").cast("decimal(28,2)").alias("fee_total")


def club_month_fees(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Per club and month: rows, fee total, distinct members, NEW and CANCEL rows."""
    base = _base(spark, root, warehouse).filter(F.col(DATE).isNotNull())
    return base.groupBy("ClubNo", month_key(DATE).alias("period")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        _fee_total(),
        F.count_distinct("MemberNo").alias("n_members"),
        F.count(F.when(F.col("TransType") == "NEW", 1)).alias("n_new"),
        F.count(F.when(F.col("TransType") == "CANCEL", 1)).alias("n_cancel"),
    )


def base_month_counts(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Per month (and one NULL-period row): rows, fee total and distinct members."""
    return _base(spark, root, warehouse).groupBy(month_key(DATE).alias("period")).agg(
        F.count(F.lit(1)).alias("n_rows"), _fee_total(), F.count_distinct("MemberNo").alias("n_members")
    )


def member_fee_totals(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Per member over the whole history: rows, first and last date, fee total and
    distinct clubs."""
    base = _base(spark, root, warehouse).filter(F.col("MemberNo").isNotNull())
    return base.groupBy("MemberNo").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min(DATE).alias("first_date"),
        F.max(DATE).alias("last_date"),
        _fee_total(),
        F.count_distinct("ClubNo").alias("n_clubs"),
    )


def base_exact_duplicates(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Rows stored more than once (all columns equal, NULL equal to NULL), with the
    number of copies."""
    base = _base(spark, root, warehouse)
    return (
        base.groupBy(*base.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
    )


def approx_distinct_members_by_month(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Estimated distinct members per month (within a few percent)."""
    base = _base(spark, root, warehouse).filter(F.col(DATE).isNotNull()).withColumn("period", month_key(DATE))
    return approx_distinct(base, ["period"], "MemberNo").withColumnRenamed("estimate", "members_est")


def approx_fee_quantiles(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Per month: fee count and the estimated median, 90th and 99th percentile."""
    base = _base(spark, root, warehouse).filter(F.col(DATE).isNotNull() & F.col("AdminFee").isNotNull())
    q = approx_quantiles(base.withColumn("period", month_key(DATE)), ["period"], "AdminFee", [0.5, 0.9, 0.99])
    return q.select(
        "period",
        F.col("n").cast("bigint"),
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def club_heavy_hitters(spark: SparkSession, root: str, min_share: float = 0.05, warehouse: str | None = None) -> DataFrame:
    """Clubs holding a large share of all stored rows (the keys that skew every
    per-club job)."""
    return heavy_hitters(_base(spark, root, warehouse), "ClubNo", min_share)


# DuckDB statements of what the reports return, used to check them.
CLUB_MONTH_FEES_SQL = """
SELECT "ClubNo", strftime("TransactionDate", '%Y%m') AS period, count(*) AS n_rows,
       sum("AdminFee")::DECIMAL(28,2) AS fee_total, count(DISTINCT "MemberNo") AS n_members,
       count(CASE WHEN "TransType" = 'NEW' THEN 1 END) AS n_new,
       count(CASE WHEN "TransType" = 'CANCEL' THEN 1 END) AS n_cancel
FROM base_transactions WHERE "TransactionDate" IS NOT NULL GROUP BY 1, 2
"""

BASE_MONTH_COUNTS_SQL = """
SELECT strftime("TransactionDate", '%Y%m') AS period, count(*) AS n_rows,
       sum("AdminFee")::DECIMAL(28,2) AS fee_total, count(DISTINCT "MemberNo") AS n_members
FROM base_transactions GROUP BY 1
"""

MEMBER_FEE_TOTALS_SQL = """
SELECT "MemberNo", count(*) AS n_rows, min("TransactionDate") AS first_date, max("TransactionDate") AS last_date,
       sum("AdminFee")::DECIMAL(28,2) AS fee_total, count(DISTINCT "ClubNo") AS n_clubs
FROM base_transactions WHERE "MemberNo" IS NOT NULL GROUP BY 1
"""

BASE_EXACT_DUPLICATES_SQL = """
SELECT *, count(*) AS copies FROM base_transactions GROUP BY ALL HAVING count(*) >= 2
"""


def member_activity_by_month(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Per member and month of the stored table: transactions, fee total, and
    NEW and CANCEL transactions, the input of churn dashboards.  Rows without a
    member or a date are left out."""
    base = _base(spark, root, warehouse).filter(F.col("MemberNo").isNotNull() & F.col(DATE).isNotNull())
    return base.groupBy("MemberNo", month_key(DATE).alias("period")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        _fee_total(),
        F.count(F.when(F.col("TransType") == "NEW", 1)).alias("n_new"),
        F.count(F.when(F.col("TransType") == "CANCEL", 1)).alias("n_cancel"),
    )


MEMBER_ACTIVITY_BY_MONTH_SQL = """
SELECT "MemberNo", strftime("TransactionDate", '%Y%m') AS period, count(*) AS n_rows,
       sum("AdminFee")::DECIMAL(28,2) AS fee_total,
       count(CASE WHEN "TransType" = 'NEW' THEN 1 END) AS n_new,
       count(CASE WHEN "TransType" = 'CANCEL' THEN 1 END) AS n_cancel
FROM base_transactions WHERE "MemberNo" IS NOT NULL AND "TransactionDate" IS NOT NULL GROUP BY 1, 2
"""


def _month_ends(base: DataFrame) -> DataFrame:
    """Per member and month with transactions: whether the member is in force at the month's
    end (not if its latest date holds a CANCEL), and whether it joined (a NEW) in the month."""
    base = base.filter(F.col("MemberNo").isNotNull() & F.col(DATE).isNotNull())
    kind = F.coalesce("TransType", F.lit(""))
    days = base.groupBy("MemberNo", DATE).agg(
        F.every(kind != "CANCEL").alias("in_force"), F.some(kind == "NEW").alias("joined")
    )
    return days.groupBy("MemberNo", month_index(DATE).alias("month")).agg(
        F.max_by("in_force", DATE).alias("in_force"), F.some("joined").alias("joined")
    )


def _period_of(month: str) -> Column:
    """The yyyyMM text of a month's index."""
    return F.format_string("%04d%02d", F.floor(F.col(month) / 12), F.col(month) % 12 + 1)


def members_in_force_by_month(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Per calendar month, from the first to the last in the stored table: members in
    force at its end, and how many were gained and lost since the month before.

    A member is in force from its first transaction on, except while its latest date
    holds a CANCEL.  Rows without a member or a date are left out."""
    ends = _month_ends(_base(spark, root, warehouse))
    before = F.lag("in_force", 1, False).over(Window.partitionBy("MemberNo").orderBy("month"))
    changes = ends.withColumn("before", before).groupBy("month").agg(
        F.count_if(F.col("in_force") & ~F.col("before")).alias("gained"),
        F.count_if(~F.col("in_force") & F.col("before")).alias("lost"),
    )
    # one row per calendar month from here on
    calendar = changes.agg(F.sequence(F.min("month"), F.max("month")).alias("months"))
    months = calendar.select(F.explode("months").alias("month")).join(changes, "month", "left").fillna(0)
    return months.select(
        _period_of("month").alias("period"),
        F.sum(F.col("gained") - F.col("lost")).over(Window.orderBy("month")).alias("in_force"),
        "gained",
        "lost",
    )


MEMBERS_IN_FORCE_BY_MONTH_SQL = """
WITH days AS (
    SELECT "MemberNo" AS member, "TransactionDate" AS day, bool_or(coalesce("TransType" = 'CANCEL', false)) AS gone
    FROM base_transactions WHERE "MemberNo" IS NOT NULL AND "TransactionDate" IS NOT NULL GROUP BY ALL),
months AS (
    SELECT unnest(generate_series(date_trunc('month', min(day))::TIMESTAMP, max(day)::TIMESTAMP, INTERVAL 1 MONTH)) AS month
    FROM days),
standing AS (
    SELECT month, member, NOT arg_max(gone, day) AS now,
           coalesce(NOT arg_max(gone, day) FILTER (day < month), false) AS before
    FROM months JOIN days ON day < month + INTERVAL 1 MONTH GROUP BY ALL)
SELECT strftime(month, '%Y%m') AS period, count(*) FILTER (now) AS in_force,
       count(*) FILTER (now AND NOT before) AS gained, count(*) FILTER (before AND NOT now) AS lost
FROM standing GROUP BY 1
"""


def cohort_retention(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Of the members who joined in each month, how many are in force at the end of that month
    and of every later one, up to the last month in the stored table.

    A member joins with its first NEW transaction; members without one are left out.  Who
    cancels and comes back counts again from then on."""
    member = Window.partitionBy("MemberNo")
    ends = _month_ends(_base(spark, root, warehouse)).select(
        "month",
        F.min(F.when(F.col("joined"), F.col("month"))).over(member).alias("cohort"),
        F.col("in_force").cast("int").alias("now"),
        F.lag(F.col("in_force").cast("int")).over(member.orderBy("month")).alias("before"),
    )
    # what happened before a member joined decides how it stands in its first month
    steps = ends.groupBy("cohort", F.greatest("month", "cohort").alias("month")).agg(
        F.sum(F.col("now") - F.coalesce("before", F.lit(0))).alias("gained"),
        F.count_if(F.col("before").isNull()).alias("members"),
    )
    # one row per cohort and month from here on
    cohorts = steps.groupBy("cohort").agg(F.sum("members").alias("n_members"), F.max("month").alias("last"))
    cohorts = cohorts.withColumn("last", F.max("last").over(Window.partitionBy(F.lit(1)))).filter("cohort is not null")
    ages = cohorts.select("cohort", "n_members", F.explode(F.sequence("cohort", "last")).alias("month"))
    so_far = Window.partitionBy("cohort").orderBy("month")
    return ages.join(steps.drop("members"), ["cohort", "month"], "left").select(
        _period_of("cohort").alias("cohort"),
        (F.col("month") - F.col("cohort")).cast("int").alias("age"),
        "n_members",
        F.sum(F.coalesce("gained", F.lit(0))).over(so_far).alias("in_force"),
    )


COHORT_RETENTION_SQL = """
WITH days AS (
    SELECT "MemberNo" AS member, "TransactionDate" AS day, bool_or(coalesce("TransType" = 'CANCEL', false)) AS gone,
           bool_or(coalesce("TransType" = 'NEW', false)) AS joined
    FROM base_transactions WHERE "MemberNo" IS NOT NULL AND "TransactionDate" IS NOT NULL GROUP BY ALL),
cohorts AS (SELECT member, date_trunc('month', min(day))::TIMESTAMP AS cohort FROM days WHERE joined GROUP BY member),
months AS (
    SELECT unnest(generate_series(date_trunc('month', min(day))::TIMESTAMP, max(day)::TIMESTAMP, INTERVAL 1 MONTH)) AS month
    FROM days),
standing AS (
    SELECT cohort, month, member, NOT arg_max(gone, day) AS now
    FROM cohorts JOIN months ON month >= cohort JOIN days USING (member) WHERE day < month + INTERVAL 1 MONTH GROUP BY ALL)
SELECT strftime(cohort, '%Y%m') AS cohort, date_diff('month', cohort, month)::INTEGER AS age, count(*) AS n_members,
       count(*) FILTER (now) AS in_force
FROM standing GROUP BY standing.cohort, month
"""

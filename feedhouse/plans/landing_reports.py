"""Reports on the landing folders: what each loader can see, what it will skip,
what landed twice and whether recorded sizes match the content."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedhouse.operators import landing as ld
from feedhouse.operators.content import all_lines, identical_content_groups, line_stats
from feedhouse.plans.context import FeedContext

DEFAULT_LISTING_AT = datetime(2024, 7, 1, tzinfo=timezone.utc)


def landing_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The landed files each feed's loader can see now, under its file-name rule."""
    return FeedContext(spark, root).eligible()


def feed_readiness(spark: SparkSession, root: str) -> DataFrame:
    """For every feed at once: eligible file count, the smallest eligible path, and
    whether a run can load it (exactly one file waiting)."""
    ctx = FeedContext(spark, root)
    return ld.readiness(ctx.files, ctx.rules)


def ignored_landing_files(spark: SparkSession, root: str) -> DataFrame:
    """Files waiting in landing that no loader will pick up, with the reason:
    empty, hidden, suffix_case or suffix."""
    ctx = FeedContext(spark, root)
    return ld.ignored_files(ctx.files, ctx.rules)


def landing_listing_at(spark: SparkSession, root: str, at: datetime = DEFAULT_LISTING_AT) -> DataFrame:
    """The landing folder's content at a past instant, to replay an earlier run."""
    return ld.listing_at(FeedContext(spark, root).files, at)


def reused_file_paths(spark: SparkSession, root: str) -> DataFrame:
    """Paths that landed more than once; a path-remembering loader would skip the
    later file."""
    return ld.reused_paths(FeedContext(spark, root).files)


def duplicate_file_content(spark: SparkSession, root: str) -> DataFrame:
    """Files that landed more than once with identical content, under any name."""
    ctx = FeedContext(spark, root)
    groups = identical_content_groups(all_lines(ctx.tables.fixed_lines, ctx.tables.delimited_lines))
    return groups.join(ctx.files.select("file_id", "path"), "file_id").select(
        "file_id", "path", "group_first_file_id", "n_identical"
    )


def manifest_size_check(spark: SparkSession, root: str) -> DataFrame:
    """Every landed file's recorded size against the bytes of its lines."""
    ctx = FeedContext(spark, root)
    stats = line_stats(all_lines(ctx.tables.fixed_lines, ctx.tables.delimited_lines))
    out = ctx.files.select("file_id", "path", "size_bytes").join(stats, "file_id", "left")
    return out.select(
        "file_id",
        "path",
        "size_bytes",
        F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
        F.coalesce("content_bytes", F.lit(0)).cast("bigint").alias("content_bytes"),
    ).withColumn("matches", F.col("content_bytes") == F.col("size_bytes"))


def pending_files(spark: SparkSession, root: str) -> DataFrame:
    """Eligible files still waiting without a success logged after they landed,
    with their failure count and latest failure."""
    ctx = FeedContext(spark, root)
    audit = ctx.tables.load_audit.select("file", "status", "logged_at", "table_name", "message", "n_rows").distinct()
    eligible = ctx.eligible()
    hits = (
        eligible.select("file_id", "path", "landed_at")
        .join(audit, (F.col("file") == F.col("path")) & (F.col("logged_at") >= F.col("landed_at")))
        .groupBy("file_id")
        .agg(
            F.max(F.when(F.col("status") == "success", 1).otherwise(0)).alias("has_success"),
            F.sum(F.when(F.col("status") == "failed", 1).otherwise(0)).alias("n_failures"),
            F.max(F.when(F.col("status") == "failed", F.col("logged_at"))).alias("last_failure_at"),
        )
    )
    return (
        eligible.join(hits, "file_id", "left")
        .filter(F.coalesce(F.col("has_success"), F.lit(0)) == 0)
        .select(
            "file_id",
            "feed",
            "path",
            "landed_at",
            F.coalesce("n_failures", F.lit(0)).cast("bigint").alias("n_failures"),
            "last_failure_at",
        )
    )


def feed_volume_anomalies(
    spark: SparkSession, root: str, history: int = 8, min_history: int = 3, low: float = 0.5, high: float = 2.0
) -> DataFrame:
    """Files whose line count is far from the lower median of the previous
    ``history`` files of their feed (in arrival order)."""
    ctx = FeedContext(spark, root)
    counts = line_stats(all_lines(ctx.tables.fixed_lines, ctx.tables.delimited_lines)).select("file_id", "n_lines")
    files = (
        ctx.files.filter(F.col("size_bytes") > 0)
        .select("file_id", "feed", "path", "landed_at")
        .join(counts, "file_id", "left")
        .withColumn("n_lines", F.coalesce("n_lines", F.lit(0)).cast("bigint"))
    )
    w = Window.partitionBy("feed").orderBy(*ld.ARRIVAL_ORDER).rowsBetween(-history, -1)
    prev = F.array_sort(F.collect_list("n_lines").over(w))
    k = F.size(prev)
    baseline = F.element_at(prev, F.floor((k + 1) / 2).cast("int"))
    out = files.withColumn("k", k).withColumn("baseline", F.when(k > 0, baseline)).filter(F.col("k") >= min_history)
    ratio = F.when(F.col("baseline") != 0, F.col("n_lines") / F.col("baseline"))
    return out.select(
        "file_id",
        "feed",
        "n_lines",
        F.col("baseline").cast("bigint").alias("baseline"),
        ratio.cast("double").alias("ratio"),
    ).withColumn("anomaly", F.coalesce((F.col("ratio") < low) | (F.col("ratio") > high), F.lit(False)))


# DuckDB statements of what the reports return, used to check them.  The
# delimited feed is the feed named in column_mappings; a path segment below
# landing/{feed}/ that starts with '_' or '.' hides a file.
ELIGIBLE_FILES_SQL = """
WITH d AS (SELECT DISTINCT feed FROM column_mappings),
f AS (
  SELECT f.*, f.feed IN (SELECT feed FROM d) AS is_delim,
         regexp_extract(f.path, '[^/]*$') AS name,
         CASE WHEN starts_with(f.path, 'landing/' || f.feed || '/')
              THEN substr(f.path, length('landing/' || f.feed || '/') + 1) ELSE f.path END AS rel
  FROM feed_files f)
SELECT file_id, feed, path, size_bytes, landed_at,
       CASE WHEN is_delim THEN 'delimited' ELSE 'fixed' END AS kind
FROM f
WHERE archived_at IS NULL AND size_bytes > 0
  AND NOT regexp_matches(rel, '(^|/)[_.]')
  AND CASE WHEN is_delim THEN ends_with(name, '.K5520D00') ELSE ends_with(lower(name), '.txt') END
"""

LANDING_MANIFEST_SQL = ELIGIBLE_FILES_SQL

FEED_READINESS_SQL = f"""
WITH e AS ({ELIGIBLE_FILES_SQL}),
c AS (SELECT feed, count(*) AS n, min(path) AS path FROM e GROUP BY feed)
SELECT f.feed, coalesce(c.n, 0)::BIGINT AS n_files, c.path, coalesce(c.n, 0) = 1 AS ready
FROM (SELECT DISTINCT feed FROM feed_files) f LEFT JOIN c USING (feed)
"""

IGNORED_LANDING_FILES_SQL = """
WITH d AS (SELECT DISTINCT feed FROM column_mappings),
f AS (
  SELECT f.*, f.feed IN (SELECT feed FROM d) AS is_delim,
         regexp_extract(f.path, '[^/]*$') AS name,
         CASE WHEN starts_with(f.path, 'landing/' || f.feed || '/')
              THEN substr(f.path, length('landing/' || f.feed || '/') + 1) ELSE f.path END AS rel
  FROM feed_files f WHERE archived_at IS NULL),
g AS (
  SELECT *, CASE WHEN is_delim THEN ends_with(name, '.K5520D00') ELSE ends_with(lower(name), '.txt') END AS sfx,
            CASE WHEN is_delim THEN ends_with(lower(name), lower('.K5520D00')) ELSE ends_with(lower(name), '.txt') END AS sfx_ci
  FROM f)
SELECT file_id, feed, path,
       CASE WHEN size_bytes = 0 THEN 'empty'
            WHEN regexp_matches(rel, '(^|/)[_.]') THEN 'hidden'
            WHEN sfx_ci THEN 'suffix_case' ELSE 'suffix' END AS reason
FROM g
WHERE NOT (size_bytes > 0 AND NOT regexp_matches(rel, '(^|/)[_.]') AND sfx)
"""

LANDING_LISTING_AT_SQL = """
SELECT file_id, feed, path, size_bytes, landed_at FROM feed_files
WHERE landed_at <= TIMESTAMPTZ '2024-07-01 00:00:00+00'
  AND (archived_at IS NULL OR archived_at > TIMESTAMPTZ '2024-07-01 00:00:00+00')
"""

REUSED_FILE_PATHS_SQL = """
SELECT path, count(*) AS n_files, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
       min(size_bytes) = max(size_bytes) AS same_size
FROM feed_files GROUP BY path HAVING count(*) >= 2
"""

ALL_LINES_SQL = """
SELECT file_id, line_no, value AS text FROM fixed_lines
UNION ALL SELECT file_id, line_no, line AS text FROM delimited_lines
"""

DUPLICATE_FILE_CONTENT_SQL = f"""
WITH l AS ({ALL_LINES_SQL}),
c AS (SELECT file_id, count(*) AS n,
             string_agg(line_no::VARCHAR || ':' || length(text)::VARCHAR || ':' || text, chr(10) ORDER BY line_no) AS body
      FROM l GROUP BY file_id),
g AS (SELECT file_id, min(file_id) OVER (PARTITION BY n, body) AS first_id,
             count(*) OVER (PARTITION BY n, body) AS k FROM c)
SELECT g.file_id, f.path, g.first_id AS group_first_file_id, g.k AS n_identical
FROM g JOIN feed_files f USING (file_id) WHERE g.k >= 2
"""

MANIFEST_SIZE_CHECK_SQL = f"""
WITH l AS ({ALL_LINES_SQL}),
s AS (SELECT file_id, count(*) AS n, sum(octet_length(encode(text)) + 1) AS b FROM l GROUP BY file_id)
SELECT f.file_id, f.path, f.size_bytes, coalesce(s.n, 0)::BIGINT AS n_lines, coalesce(s.b, 0)::BIGINT AS content_bytes,
       coalesce(s.b, 0) = f.size_bytes AS matches
FROM feed_files f LEFT JOIN s USING (file_id)
"""

PENDING_FILES_SQL = f"""
WITH e AS ({ELIGIBLE_FILES_SQL}),
a AS (SELECT DISTINCT * FROM load_audit),
h AS (SELECT e.file_id,
             max(CASE WHEN a.status = 'success' THEN 1 ELSE 0 END) AS ok,
             sum(CASE WHEN a.status = 'failed' THEN 1 ELSE 0 END) AS nf,
             max(CASE WHEN a.status = 'failed' THEN a.logged_at END) AS lf
      FROM e JOIN a ON a.file = e.path AND a.logged_at >= e.landed_at GROUP BY e.file_id)
SELECT e.file_id, e.feed, e.path, e.landed_at, coalesce(h.nf, 0)::BIGINT AS n_failures, h.lf AS last_failure_at
FROM e LEFT JOIN h USING (file_id) WHERE coalesce(h.ok, 0) = 0
"""

FEED_VOLUME_ANOMALIES_SQL = f"""
WITH l AS ({ALL_LINES_SQL}),
n AS (SELECT file_id, count(*) AS n FROM l GROUP BY file_id),
f AS (SELECT f.file_id, f.feed, f.path, f.landed_at, coalesce(n.n, 0)::BIGINT AS n_lines
      FROM feed_files f LEFT JOIN n USING (file_id) WHERE f.size_bytes > 0),
r AS (SELECT *, row_number() OVER (PARTITION BY feed ORDER BY landed_at, path, file_id) AS rk FROM f),
h AS (SELECT a.file_id, a.feed, a.n_lines, b.n_lines AS prev,
             row_number() OVER (PARTITION BY a.file_id ORDER BY b.n_lines) AS pos,
             count(*) OVER (PARTITION BY a.file_id) AS k
      FROM r a JOIN r b ON a.feed = b.feed AND b.rk < a.rk AND b.rk >= a.rk - 8),
m AS (SELECT file_id, feed, n_lines, max(k) AS k, max(CASE WHEN pos = (k + 1) // 2 THEN prev END) AS baseline
      FROM h GROUP BY file_id, feed, n_lines)
SELECT file_id, feed, n_lines, baseline::BIGINT AS baseline,
       CASE WHEN baseline = 0 THEN NULL ELSE n_lines / baseline END AS ratio,
       coalesce(CASE WHEN baseline = 0 THEN NULL ELSE (n_lines / baseline < 0.5 OR n_lines / baseline > 2) END, false) AS anomaly
FROM m WHERE k >= 3
"""


def feed_arrival_gaps(spark: SparkSession, root: str, factor: float = 3.0) -> DataFrame:
    """Per feed: how regularly files land.  For the gaps between consecutive
    arrivals (in hours): count, median (lower), longest, the gap from the last
    arrival to the feed's latest listing time, and ``overdue`` when that open gap
    exceeds ``factor`` times the median.  Feeds with fewer than two files give
    NULL gaps."""
    files = FeedContext(spark, root).files.select("feed", "file_id", "path", "landed_at")
    w = Window.partitionBy("feed").orderBy(*ld.ARRIVAL_ORDER)
    hours = (F.unix_micros("landed_at") - F.unix_micros(F.lag("landed_at").over(w))) / F.lit(3_600_000_000.0)
    gaps = files.withColumn("gap_h", hours)
    now = files.agg(F.max("landed_at")).first()[0]
    per = gaps.groupBy("feed").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count("gap_h").alias("n_gaps"),
        F.percentile_approx("gap_h", 0.5, 1_000_000).alias("median_gap_h"),
        F.max("gap_h").alias("max_gap_h"),
        F.max("landed_at").alias("last_landed_at"),
    )
    open_gap = (F.unix_micros(F.lit(now)) - F.unix_micros("last_landed_at")) / F.lit(3_600_000_000.0)
    return per.select(
        "feed",
        "n_files",
        "n_gaps",
        "median_gap_h",
        "max_gap_h",
        "last_landed_at",
        open_gap.alias("open_gap_h"),
        F.coalesce(open_gap > F.lit(factor) * F.col("median_gap_h"), F.lit(False)).alias("overdue"),
    )


FEED_ARRIVAL_GAPS_SQL = """
WITH f AS (SELECT feed, file_id, path, landed_at,
                  (epoch_us(landed_at) - epoch_us(lag(landed_at) OVER (PARTITION BY feed ORDER BY landed_at, path, file_id))) / 3600000000.0 AS gap_h
           FROM feed_files),
n AS (SELECT max(landed_at) AS now FROM feed_files),
g AS (SELECT feed, gap_h, row_number() OVER (PARTITION BY feed ORDER BY gap_h) AS rk,
             count(gap_h) OVER (PARTITION BY feed) AS k FROM f WHERE gap_h IS NOT NULL),
med AS (SELECT feed, max(CASE WHEN rk = greatest(1, CAST(ceil(0.5 * k) AS BIGINT)) THEN gap_h END) AS m FROM g GROUP BY feed),
p AS (SELECT feed, count(*) AS n_files, count(gap_h) AS n_gaps, max(gap_h) AS max_gap_h, max(landed_at) AS last_landed_at
      FROM f GROUP BY feed)
SELECT p.feed, p.n_files, p.n_gaps, med.m AS median_gap_h, p.max_gap_h, p.last_landed_at,
       (epoch_us(n.now) - epoch_us(p.last_landed_at)) / 3600000000.0 AS open_gap_h,
       coalesce((epoch_us(n.now) - epoch_us(p.last_landed_at)) / 3600000000.0 > 3.0 * med.m, false) AS overdue
FROM p LEFT JOIN med USING (feed), n
"""

"""Propose fixed-width field boundaries from the lines alone.

For every feed and character position the job measures how often the position
holds a non-space character, and how often a digit or a letter, over all
non-blank lines of the feed's loadable files.  Lines are exploded into
characters inside the scan stage and folded by a partial aggregate, so only
one small row per (task, feed, position) is shuffled.

A field starts where a mostly blank position is followed by a filled one, or
where a position that is mostly digits is followed by one that is mostly
letters (a number run straight into a name); it ends before the next start or
at the last position that is ever filled.  Letter-then-digit runs such as
'A00123' stay one field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedhouse.plans.context import FeedContext


def position_profile(lines: DataFrame) -> DataFrame:
    """``feed, pos, n_lines, filled, digit, alpha`` per character position.
    ``lines`` holds ``feed, value``."""
    nonblank = lines.filter(F.length(F.trim(F.col("value"), F.lit(" "))) > 0)
    totals = nonblank.groupBy("feed").agg(F.count(F.lit(1)).alias("n_lines"))
    chars = nonblank.select("feed", F.posexplode(F.split(F.col("value"), "")).alias("i", "ch"))
    prof = chars.groupBy("feed", (F.col("i") + 1).alias("pos")).agg(
        F.sum(F.when(F.col("ch") != " ", 1).otherwise(0)).alias("filled"),
        F.sum(F.when(F.col("ch").rlike(r"^\d$"), 1).otherwise(0)).alias("digit"),
        F.sum(F.when(F.col("ch").rlike(r"^\p{L}$"), 1).otherwise(0)).alias("alpha"),
    )
    return prof.join(totals, "feed")


def propose_layout(profile: DataFrame, blank_ratio: float = 0.05, class_ratio: float = 0.8) -> DataFrame:
    """``feed, field_no, start_pos, end_pos, fill_ratio, digit_ratio`` from a
    position profile."""
    p = profile.withColumn("fill", F.col("filled") / F.col("n_lines")).withColumn(
        "dig", F.when(F.col("filled") > 0, F.col("digit") / F.col("filled")).otherwise(0.0)
    ).withColumn("alp", F.when(F.col("filled") > 0, F.col("alpha") / F.col("filled")).otherwise(0.0))
    w = Window.partitionBy("feed").orderBy("pos")
    prev_fill = F.lag("fill").over(w)
    prev_dig = F.lag("dig").over(w)
    starts = (
        prev_fill.isNull()
        | ((prev_fill <= blank_ratio) & (F.col("fill") > blank_ratio))
        | ((prev_dig >= class_ratio) & (F.col("alp") >= class_ratio) & (prev_fill >= 0.5) & (F.col("fill") >= 0.5))
    )
    marked = p.withColumn("is_start", starts.cast("int")).withColumn(
        "field_no", F.sum("is_start").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    fields = marked.groupBy("feed", "field_no").agg(
        F.min("pos").alias("start_pos"),
        F.max(F.when(F.col("fill") > 0, F.col("pos"))).alias("last_filled"),
        F.max("pos").alias("end_pos"),
        (F.sum("filled") / F.sum("n_lines")).alias("fill_ratio"),
        (F.sum("digit") / F.greatest(F.sum("filled"), F.lit(1))).alias("digit_ratio"),
    )
    last_filled = F.max("last_filled").over(Window.partitionBy("feed"))
    return (
        fields.filter(F.col("last_filled").isNotNull())
        .withColumn("end_pos", F.when(F.col("end_pos") > last_filled, last_filled).otherwise(F.col("end_pos")))
        .select("feed", F.col("field_no").cast("int"), "start_pos", F.col("end_pos").cast("int"), "fill_ratio", "digit_ratio")
    )


def infer_fixed_width_layout(spark: SparkSession, root: str) -> DataFrame:
    """Proposed field boundaries for every fixed-width feed, from its lines."""
    ctx = FeedContext(spark, root)
    files = ctx.loadable().filter(F.col("kind") == "fixed").select("file_id", "feed")
    lines = ctx.tables.fixed_lines.join(files, "file_id").select("feed", "value")
    return propose_layout(position_profile(lines))

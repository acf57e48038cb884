"""Arrival monitoring: files and bytes landing per feed and UTC day.

Listing records (``feed_files`` rows) arrive as files in a folder, in any order
and arbitrarily late, possibly more than once.  The stream drops repeated
deliveries by ``file_id`` - with no watermark, so nothing is ever dropped for
lateness; that state holds one key per landed file - and keeps running counts
per feed and day (one state row per feed and day).  Every micro-batch rewrites
the small counts table from the complete aggregate, so a batch replayed after a
restart writes the same table again: nothing is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.functions.text import utc_date
from feedhouse.session import path_exists

LISTING_SCHEMA = (
    "file_id bigint, feed string, path string, size_bytes bigint, landed_at timestamp, archived_at timestamp"
)
COUNTS_SCHEMA = "feed string, day date, n_files bigint, total_bytes bigint"


def arrivals_by_day(arrivals: DataFrame) -> DataFrame:
    """``feed, day, n_files, total_bytes`` over files already deduplicated."""
    return arrivals.groupBy("feed", utc_date("landed_at").alias("day")).agg(
        F.count("file_id").alias("n_files"), F.sum("size_bytes").cast("bigint").alias("total_bytes")
    )


def arrivals_stream(spark: SparkSession, source_dir: str, counts_dir: str, checkpoint_dir: str) -> None:
    """Run the counting stream until everything now in ``source_dir`` is
    processed, keeping ``counts_dir`` equal to the running counts."""
    listing = spark.readStream.schema(LISTING_SCHEMA).parquet(source_dir)
    counts = arrivals_by_day(listing.dropDuplicates(["file_id"]))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(counts_dir)

    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def landing_arrivals(spark: SparkSession, source_dir: str, state_dir: str) -> DataFrame:
    """Process new listing records, then return the running per-day counts."""
    counts, ckpt = f"{state_dir.rstrip('/')}/arrivals_by_day", f"{state_dir.rstrip('/')}/checkpoints/arrivals"
    arrivals_stream(spark, source_dir, counts, ckpt)
    if not path_exists(spark, counts):
        return spark.createDataFrame([], COUNTS_SCHEMA)
    return spark.read.schema(COUNTS_SCHEMA).parquet(counts)


# DuckDB statement of the final per-day counts over the whole listing, used to
# check the stream.
LANDING_ARRIVALS_SQL = """
WITH d AS (SELECT DISTINCT file_id, feed, size_bytes, landed_at FROM feed_files)
SELECT feed, CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS day, count(DISTINCT file_id) AS n_files,
       sum(size_bytes)::BIGINT AS total_bytes
FROM d GROUP BY 1, 2
"""

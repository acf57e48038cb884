"""Finding benchmark items in a corpus.

Every document is seen as windows of an item's size, in five-word shingles.  An index of the
items' shingles gives the windows that can be similar enough: at least four fifths of such a
window's shingles stand in the item, and one that starts with a shingle that doesn't can be
moved on without getting less similar.  The similarity of the shingles, weighted by how often
each occurs, then decides.  No window above the threshold is lost, however the words differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.llm.licenses import NOT_WORDS
from feedhouse.llm.tables import broadcast_if_small, keep, read_table

WIDTH = 5
SIMILARITY = 0.8


def shingles(text: Column) -> Column:
    """A hash for each five consecutive words (runs of letters and digits, lower case)."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), NOT_WORDS), "")
    # the words are bound once and not split again for each shingle
    return F.flatten(F.transform(F.array(words), lambda w: F.transform(
        F.slice(w, F.lit(1), F.greatest(F.size(w) - (WIDTH - 1), F.lit(0))),
        lambda first, i: F.xxhash64(first, *(F.get(w, i + k) for k in range(1, WIDTH))),
    )))


def weighted_similarity(a: Column, b: Column) -> Column:
    """Shared shingles over all, each counted as often as it occurs."""

    def least(total: Column, x: Column) -> Column:
        return total + F.least(*(F.size(F.filter(side, lambda y: y == x)) for side in (a, b)))

    shared = F.aggregate(F.array_distinct(a), F.lit(0), least)
    return shared / (F.size(a) + F.size(b) - shared)


def find_items(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """One row per document and item found in it: both ids, the ``similarity`` of the most
    similar window (0.8 or more) and ``first_shingle``, where the first such window starts.

    Items and texts of fewer than five words have no shingles and are never found; a text
    shorter than an item is compared whole.  NULL texts are empty, and rows with a NULL id are
    left out.  Rows that repeat a document's id count as one document, found in any of them.
    """
    items = items.where(F.col(item_id).isNotNull())
    items = items.select(F.col(item_id).alias("item"), shingles(F.col(item_text)).alias("own")).where(F.size("own") > 0)
    items = keep(items.withColumn("size", F.size("own")), "items")
    docs = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("doc"), shingles(F.col(text_col)).alias("hashes"))

    of_item = items.select("item", "size", F.explode(F.array_distinct("own")).alias("hash"))
    of_item = keep(of_item, "item_shingles")
    at = docs.select("doc", F.size("hashes").alias("length"), F.posexplode_outer("hashes").alias("at", "hash"))
    hits = at.join(broadcast_if_small(of_item), "hash").groupBy("doc", "item", "size", "length")
    hits = hits.agg(F.array_sort(F.collect_set("at")).alias("at"))
    # a window from one hit on must hold enough of them; near a text's end it starts earlier
    needed = F.ceil(F.lit(SIMILARITY) * F.least("size", "length")).cast("int")
    last_start = F.greatest(F.col("length") - F.col("size"), F.lit(0))
    full = F.filter("at", lambda p, k: F.coalesce(F.get("at", k + needed - 1) < p + F.col("size"), F.lit(False)) | (p > last_start))
    found = F.array_distinct(F.transform(full, lambda p: F.struct("item", "size", F.least(p, last_start).alias("start"))))
    wanted = hits.where(F.size("at") >= needed).groupBy("doc").agg(F.flatten(F.collect_list(found)).alias("windows"))
    wanted = keep(wanted, "wanted_windows")

    windows = docs.join(broadcast_if_small(wanted), "doc").select("doc", "hashes", F.explode("windows").alias("w"))
    part = F.slice("hashes", F.col("w")["start"] + 1, F.col("w")["size"])
    windows = windows.select("doc", "w.item", "w.start", part.alias("part"))
    near = windows.join(broadcast_if_small(items.select("item", "own")), "item")
    near = near.withColumn("similarity", weighted_similarity(F.col("part"), F.col("own")))
    found = near.where(F.col("similarity") >= SIMILARITY).groupBy("doc", "item")
    found = found.agg(F.max("similarity").alias("similarity"), F.min("start").alias("first_shingle"))
    return found.select(F.col("doc").alias(id_col), F.col("item").alias(item_id), "similarity", "first_shingle")


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """The benchmark items that stand in the documents."""
    return find_items(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))

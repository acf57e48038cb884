"""Quality rules: repetition limits and an n-gram likelihood ratio.

The words and word pairs of every text are hashed into buckets.  The corpus gives each bucket
two frequencies, one over trusted documents and one over all; a document's score is the mean
over its n-grams of the logarithm of their ratio.  Prose like the trusted documents scores
about 0 or more and boilerplate well below, whatever its length.  How far below depends on
the corpus, so the threshold is found anew each time: it is the score that best separates
documents labelled good, kept out of the frequencies, from documents labelled bad.

Everything is a column expression; only the bucket weights and a histogram of scores, both
bounded, pass through the driver.
"""

from __future__ import annotations

from math import inf

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.llm.tables import keep, read_table

MAX_BUCKETS = 1 << 18
BUCKET_GRAMS = 16
"""N-grams for each bucket, at least.  In fuller buckets rare junk words hide among common
ones; emptier ones say little about texts outside the trusted documents."""

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
HELD_OUT = 4  # one in so many trusted documents serves to find the threshold
STEPS = 1000  # of the score's histogram, for each unit

SPACES = "[ \\x09-\\x0D]+"
SYMBOLS = "[#*$%&|<>]"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def words_of(text: Column) -> Column:
    """The runs of characters other than ASCII white space."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def n_gram_buckets(words: Column, buckets: int) -> Column:
    """A bucket for each word and each pair of neighbours."""
    one = F.transform(words, lambda w: F.pmod(F.xxhash64(w), F.lit(buckets)).cast("int"))
    rest = F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0)))
    two = F.transform(rest, lambda w, i: F.pmod(F.xxhash64(F.get(words, i), w), F.lit(buckets)).cast("int"))
    return F.concat(one, two)


def bucket_weights(docs: DataFrame, trusted: Column, text_col: str = "text") -> list[float]:
    """For each bucket, the logarithm of its frequency among the ``trusted`` documents over
    that among all.  One n-gram of average frequency is added to each bucket.  The number of
    buckets, a power of two, grows with the number of n-grams up to MAX_BUCKETS."""
    grams = docs.select(F.coalesce(trusted, F.lit(False)).cast("int").alias("trusted"), words_of(F.col(text_col)).alias("words"))
    grams = grams.select("trusted", F.explode(n_gram_buckets(F.col("words"), MAX_BUCKETS)).alias("bucket"))
    found = grams.groupBy("bucket").agg(F.sum("trusted").alias("target"), F.count("*").alias("raw")).toArrow()
    bucket, target, raw = (found.column(c).to_numpy() for c in ("bucket", "target", "raw"))
    size = min(MAX_BUCKETS, 1 << (int(raw.sum()) // BUCKET_GRAMS | 1).bit_length() - 1)
    if not target.sum():
        return [0.0] * size
    share = target.sum() / raw.sum()
    target, raw = (np.bincount(bucket % size, n, size) for n in (target, raw))
    return np.log((target / share + 1) / (raw + 1)).tolist()


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows with the columns ``words`` and MEASURES: how many words, their characters,
    symbol characters, lines equal to an earlier line, and words inside three-word windows
    that occur twice or more in the text."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^ \\x09-\\x0D]"))
    docs = docs.withColumns({"words": words_of(text), "lines": lines})
    words = F.col("words")
    starts = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    windows = F.transform(starts, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    docs = docs.withColumn("windows", windows)
    # Most texts repeat no window.  The others sort theirs, so that equal ones are neighbours.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    docs = docs.withColumn("placed", F.when(repeats, placed))

    def again(window: Column, k: Column) -> Column:
        same = [F.get("placed", k + step)["h"].eqNullSafe(window["h"]) for step in (-1, 1)]
        return same[0] | same[1]

    at = F.transform(F.filter("placed", again), lambda window: window["i"])
    docs = docs.withColumn("at", F.sort_array(at))
    # a repeated window adds its three words, less those that the next one covers
    added = F.transform("at", lambda i, k: F.least(F.lit(3), F.coalesce(F.get("at", k + 1) - i, F.lit(3))))
    measures = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.size(F.split(text, SYMBOLS)) - 1,
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.coalesce(F.aggregate(added, F.lit(0), lambda total, n: total + n), F.lit(0)),
    }
    docs = docs.withColumns({name: m.cast("bigint") for name, m in measures.items()})
    return docs.drop("lines", "windows", "placed", "at")


def judge(docs: DataFrame, weights: list[float], text_col: str = "text", threshold: float = -inf) -> DataFrame:
    """One row per document: ``row`` (the document's own columns), MEASURES, ``base_failed``
    (fewer than 50 words, or over half of them repeated in three-word windows), ``score``
    (mean log-likelihood ratio of its n-grams) and ``kept`` (within the limits, and a score of
    ``threshold`` or more).

    ``weights`` come from :func:`bucket_weights`.  A NULL text has no words and isn't kept.
    Ids are not used: repeated rows are judged each by itself.
    """
    # one literal that is folded into an array when the query is planned
    weight = F.split(F.lit(",".join(f"{w:.6g}" for w in weights)), ",").cast("array<double>")
    measured = measure(docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text")))
    measured = measured.withColumn("buckets", n_gram_buckets(F.col("words"), len(weights)))
    total = F.aggregate("buckets", F.lit(0.0), lambda sum_, b: sum_ + F.get(weight, b))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return measured.select(
        "row",
        *MEASURES,
        failed.alias("base_failed"),
        (total / F.greatest(F.size("buckets"), F.lit(1))).alias("score"),
    ).withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold))


def _good(labels: DataFrame, held_out: bool) -> DataFrame:
    """Ids labelled as good and not as toxic: those that serve to find the threshold, or the
    others."""
    good = labels.where("quality = 1 and coalesce(toxic, 0) = 0 and doc_id is not null")
    nth = F.pmod(F.xxhash64(F.col("doc_id").cast("bigint")), F.lit(HELD_OUT))
    return good.where((nth == 0) == held_out).select(F.col("doc_id").alias("label_id")).distinct()


def with_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents with ``trusted``: labelled as good, and not held out for the threshold."""
    good = _good(labels, held_out=False)
    joined = docs.join(good.hint("merge"), docs["doc_id"] == good["label_id"], "left")
    return joined.withColumn("trusted", F.col("label_id").isNotNull())


def best_cut(steps: np.ndarray, good: np.ndarray, bad: np.ndarray) -> float:
    """The score that separates ``good`` from ``bad`` documents, counted at ascending steps,
    with the least sum of both error shares; in the middle of the gap where it falls.  Without
    bad ones it is the lowest good score, and without good ones there is none."""
    if not good.sum():
        return -inf
    lost = np.cumsum(good) - good
    missed = bad.sum() - (np.cumsum(bad) - bad)
    errors = lost / good.sum() + missed / max(bad.sum(), 1)
    gap = np.diff(steps, prepend=steps[0] - 1) - 1  # empty steps before each
    best = np.lexsort((-gap, errors.round(12)))[0]
    return float(steps[best] - gap[best] / 2) / STEPS


def find_threshold(scores: DataFrame, labels: DataFrame) -> float:
    """The least score to keep, from the ``doc_id`` and ``score`` of the documents within the
    limits."""
    bad = labels.where("quality = 0 and doc_id is not null").select(F.col("doc_id").alias("label_id")).distinct()
    known = _good(labels, held_out=True).withColumn("good", F.lit(1)).union(bad.withColumn("good", F.lit(0)))
    step = F.floor(F.col("score") * STEPS).alias("step")
    found = scores.join(known.hint("merge"), scores["doc_id"] == known["label_id"]).groupBy(step)
    found = found.agg(F.sum("good").alias("good"), F.sum(1 - F.col("good")).alias("bad")).orderBy("step").toArrow()
    return best_cut(*(found.column(c).to_numpy() for c in ("step", "good", "bad")))


def judge_by_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """:func:`judge` with weights and threshold from the labels of the documents.  Returns
    ``doc_id`` in place of ``row``."""
    docs = docs.select("doc_id", "text")
    weights = bucket_weights(with_labels(docs, labels), F.col("trusted"), "text")
    judged = keep(judge(docs, weights).select("row.doc_id", *MEASURES, "base_failed", "score"), "quality_scores")
    threshold = find_threshold(judged.where("not base_failed"), labels)
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality rules on all documents, with the documents labelled good as the trusted
    ones."""
    return judge_by_labels(read_table(spark, root, "documents"), read_table(spark, root, "labels"))

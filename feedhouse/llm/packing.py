"""Packing documents into padded batches with little padding.

A document longer than the token budget is a batch of its own and needs no padding.  So the
exact histogram of all other lengths has no more entries than the budget has tokens, whatever
the corpus.  Dynamic programming over it finds the bucket boundaries that minimise padding.  Within a bucket, batches hold as many documents as the token budget
allows; documents are numbered by slots of bounded size, so no bucket is sorted in one task.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedhouse.llm.quality import words_of
from feedhouse.llm.tables import keep, read_table

N_BUCKETS = 16
BATCH_TOKENS = 65_536
SLOT_ROWS = 100_000


def best_boundaries(lengths: Sequence[int], counts: Sequence[int], n_buckets: int) -> list[int]:
    """Upper bounds of at most ``n_buckets`` buckets over ascending ``lengths`` that pad
    ``counts`` documents least when each is padded to its bucket's bound.

    If the last bucket holds the lengths from i to j, all tokens up to j are the best for the
    lengths before i, and the documents from i to j times the length of j.  For each i that is a
    line over the length of j.  Lengths ascend, so of the lines only the lower hull is kept, and
    a line once passed is never needed again."""
    n = len(lengths)
    before = [0, *accumulate(map(int, counts))]
    tokens: list[int | None] = [0, *[None] * n]  # least tokens of the first j lengths
    came_from = []
    for _ in range(min(n_buckets, n)):
        new, start, hull = [None] * (n + 1), [0] * (n + 1), deque()

        def unneeded(a: int, b: int, c: int) -> bool:
            """Whether line b lies nowhere below both a and c."""
            return (tokens[c] - tokens[a]) * (before[b] - before[a]) <= (tokens[b] - tokens[a]) * (before[c] - before[a])

        for j, length in enumerate(map(int, lengths), 1):
            if tokens[j - 1] is not None:
                while len(hull) > 1 and unneeded(hull[-2], hull[-1], j - 1):
                    hull.pop()
                hull.append(j - 1)
            if hull:
                while len(hull) > 1 and tokens[hull[1]] - tokens[hull[0]] <= (before[hull[1]] - before[hull[0]]) * length:
                    hull.popleft()
                start[j] = hull[0]
                new[j] = tokens[hull[0]] + (before[j] - before[hull[0]]) * length
        tokens = new
        came_from.append(start)
    bounds, j = [], n
    for start in reversed(came_from):
        bounds.append(int(lengths[j - 1]))
        j = start[j]
    return bounds[::-1]


def pack(
    docs: DataFrame, length: Column, id_col: str = "doc_id", n_buckets: int = N_BUCKETS, batch_tokens: int = BATCH_TOKENS
) -> DataFrame:
    """One row per document: its id, ``n_tokens`` (its ``length``), ``padded_to`` (its bucket's
    bound) and ``batch``, the number of its batch within the bucket.

    A batch holds at most ``batch_tokens`` padded tokens, and all but the last of a bucket are
    full; a document longer than that is a batch of its own, padded to nothing but itself.  A NULL length counts as 0, and
    empty documents form a bucket without padding if that saves any.  Ids may be NULL or
    repeated; each row is packed.
    """
    size = F.greatest(F.coalesce(length, F.lit(0)), F.lit(0)).cast("bigint")
    sizes = keep(docs.select(F.col(id_col).alias("id"), size.alias("n_tokens")), "lengths")
    bars = sizes.groupBy(F.least("n_tokens", F.lit(batch_tokens + 1)).alias("length")).agg(F.count("*").alias("n"))
    bars = sorted((r["length"], r["n"]) for r in bars.collect())
    slots = sum(n for _, n in bars) // SLOT_ROWS + 1
    lengths, counts = zip(*(b for b in bars if b[0] <= batch_tokens)) if bars and bars[0][0] <= batch_tokens else ((), ())
    bounds = F.array(*map(F.lit, best_boundaries(lengths, counts, n_buckets))).cast("array<bigint>")

    bound = F.coalesce(F.get(F.filter(bounds, lambda b: b >= F.col("n_tokens")), F.lit(0)), "n_tokens")
    slot = F.pmod(F.xxhash64("id", "n_tokens"), F.lit(slots))
    placed = sizes.select("*", bound.alias("padded_to"), slot.alias("slot"))
    ahead = Window.partitionBy("padded_to").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    first = placed.groupBy("padded_to", "slot").count().select(
        "padded_to", "slot", F.coalesce(F.sum("count").over(ahead), F.lit(0)).alias("first")
    )
    in_slot = F.row_number().over(Window.partitionBy("padded_to", "slot").orderBy("id", "n_tokens")) - 1
    fits = F.greatest(F.floor(F.lit(batch_tokens) / F.greatest("padded_to", F.lit(1))), F.lit(1))
    return (
        placed.withColumn("nth", in_slot)
        .join(first, ["padded_to", "slot"])
        .select(F.col("id").alias(id_col), "n_tokens", "padded_to", F.floor((F.col("first") + F.col("nth")) / fits).alias("batch"))
    )


def word_tokens(text: Column) -> Column:
    """A text's length in words and one end."""
    return F.size(words_of(text)) + 1


def document_batches(spark: SparkSession, root: str) -> DataFrame:
    """Batches of all documents, with lengths in words and one end."""
    return pack(read_table(spark, root, "documents"), word_tokens(F.col("text")))

"""Mixing sources to target weights.

The documents of a source, one after the other, form a stream of words that is cut into blocks
of fixed length.  The mix is a row of slots, each taking one block.  Every shard of the output
draws how many of its slots each source fills from a multinomial distribution; the slots of a
source are then numbered through and mapped to its blocks by a pseudorandom permutation, a new
one for each pass, so every block is taken once before any is taken again.

Only the sizes and weights of the sources pass through the driver, one row for each.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedhouse.llm.hashing import mix as scramble
from feedhouse.llm.quality import words_of
from feedhouse.llm.tables import keep, read_table

BLOCK_WORDS = 256
SHARD_SLOTS = 4096
MOST_REPEATS = 3
DRAWN_ROWS = 256
TASK_SLOTS = 1 << 17

SLOTS = "shard bigint, slot bigint, source_no int, block bigint"


def share_out(sizes: list[int], weights: list[float], most: float = MOST_REPEATS) -> list[float]:
    """Targets that share the sum of ``sizes`` by weight.  No target is above ``most`` times its
    source's size; what that cuts off is shared among the others by weight."""
    targets, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    left = float(sum(sizes))
    while open_:
        unit = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if unit * weights[s] > most * sizes[s]}
        for s in full or open_:
            targets[s] = float(most * sizes[s]) if full else unit * weights[s]
        left -= sum(targets[s] for s in full)
        open_ = open_ - full if full else set()
    return targets


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Where a pseudorandom permutation of ``0 .. size - 1``, chosen by ``key``, takes each index:
    a Feistel network on the next even number of bits, applied again to what falls outside."""
    half = np.maximum((np.frexp(size - 1)[1] + 1) // 2, 1).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, todo = index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        h, m, x = half[todo], mask[todo], out[todo]
        high, low = x >> h, x & m
        for step in range(4):
            high, low = low, high ^ (scramble(low + key[todo] + np.uint64(step << 60)) & m)
        out[todo] = high << h | low
        todo = todo[out[todo] >= size[todo].astype(np.uint64)]
    return out.astype(np.int64)


def in_streams(docs: DataFrame, id_col: str, source_col: str, text_col: str) -> DataFrame:
    """Each document's ``size`` in words and ``start`` in its source's stream.

    Documents are dealt by a hash of their id to about as many groups as a group has rows, so
    neither a large source nor the list of its groups lands in one task whole."""
    size = F.size(words_of(F.col(text_col))).cast("bigint")
    sizes = keep(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size")), "sizes")
    groups = ceil(sqrt(sizes.count())) or 1
    sizes = sizes.withColumn("dealt", F.pmod(F.xxhash64("id", "size"), F.lit(groups)))
    before = Window.partitionBy("source").orderBy("dealt").rowsBetween(Window.unboundedPreceding, -1)
    sums = sizes.groupBy("source", "dealt").agg(F.sum("size").alias("sum"))
    first = sums.select(
        F.col("source").alias("of"), F.col("dealt").alias("group"), F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("first")
    )
    within = Window.partitionBy("source", "dealt").orderBy("id", "size")
    placed = sizes.withColumns(
        {"nth": F.row_number().over(within), "ahead": F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")}
    )
    same = placed["source"].eqNullSafe(first["of"]) & (placed["dealt"] == first["group"])
    return placed.join(first, same).select("id", "source", "size", "dealt", "nth", (F.col("first") + F.col("ahead")).alias("start"))


def draw_slots(spark: SparkSession, blocks: np.ndarray, wanted: np.ndarray, shard_slots: int, seed: int) -> DataFrame:
    """One row per slot of the mix: ``shard``, ``slot`` in it, ``source_no`` and ``block``.

    Each shard draws its sources' counts from a multinomial distribution.  Over all shards a
    source then has a few slots more or less than ``wanted``; the last ones of those with too
    many go to those with too few."""
    total = int(wanted.sum())
    chances = wanted / max(total, 1)

    def draw(shard: int) -> np.ndarray:
        n = min(shard_slots, total - shard * shard_slots)
        return np.random.default_rng([seed, shard]).multinomial(n, chances)

    def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch["id"]:
                n = draw(shard)
                yield pd.DataFrame({"shard": shard, "source_no": np.arange(len(n)), "n": n})

    shards = spark.range(ceil(total / shard_slots))
    drawn = keep(shards.mapInPandas(counts, "shard bigint, source_no int, n bigint"), "drawn")
    got = np.zeros(len(wanted), np.int64)
    for r in drawn.groupBy("source_no").agg(F.sum("n").alias("n")).collect():
        got[r["source_no"]] = r["n"]
    over, under = np.maximum(got - wanted, 0), np.maximum(wanted - got, 0)
    over_from, under_to = np.cumsum(over) - over, np.cumsum(under)

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (batch.iloc[i : i + DRAWN_ROWS] for batch in batches for i in range(0, len(batch), DRAWN_ROWS))
        for drawn in rows:
            n = drawn["n"].to_numpy()
            shard, source, first, in_shard = (np.repeat(drawn[c].to_numpy(np.int64), n) for c in ("shard", "source_no", "first", "in_shard"))
            place = np.arange(n.sum()) - np.repeat(n.cumsum() - n, n)
            nth, slot = first + place, in_shard + place
            extra = np.flatnonzero(nth >= wanted[source])
            place = over_from[source[extra]] + nth[extra] - wanted[source[extra]]
            source[extra] = np.searchsorted(under_to, place, side="right")
            nth[extra] = got[source[extra]] + place - (under_to - under)[source[extra]]
            size = blocks[source]
            key = scramble(((source << 40) + nth // size + seed).astype(np.uint64))
            block = permuted(nth % size, size, key)
            yield pd.DataFrame({"shard": shard, "slot": slot, "source_no": source, "block": block})

    def ahead(key: str, order: str):
        return F.coalesce(F.sum("n").over(Window.partitionBy(key).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    places = drawn.withColumns({"first": ahead("source_no", "shard"), "in_shard": ahead("shard", "source_no")})
    # a few rows make many slots, so the tasks are counted by these
    return places.where("n > 0").repartition(ceil(total / TASK_SLOTS) or 1, "shard").mapInPandas(fill, SLOTS)


def mix_sources(
    docs: DataFrame,
    weight_of: dict[str | None, float] | None = None,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    block_words: int = BLOCK_WORDS,
    shard_slots: int = SHARD_SLOTS,
    seed: int = 1,
) -> tuple[DataFrame, DataFrame]:
    """Mixes the words of all documents, as many as there are, by the weights of their sources.

    Returns two tables.  The *documents*: ``id``, ``source``, ``size`` in words,
    ``source_size``, ``target`` (the words that its source should give) and ``row``, a struct
    that names the row.  The *mix*: one row for each stretch of a document in a slot, with
    ``shard``, ``slot``, ``row``, ``from_word`` and ``n_words``.

    ``weight_of`` gives each source's weight, 1 where it is missing.  No source gives more than
    three times its words, and no document is taken more often than that.  NULL and empty texts
    have no words and are never taken; a NULL source is a source of its own.  Ids may be NULL
    or repeated.  The same rows give the same mix, however they are partitioned.
    """
    spark = docs.sparkSession
    docs = keep(in_streams(docs, id_col, source_col, text_col), "streams")
    sources = docs.groupBy("source").agg(F.sum("size").alias("size")).collect()
    sources.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["size"] for r in sources]
    weights = [1.0 if weight_of is None else weight_of.get(r["source"], 1.0) for r in sources]
    targets = share_out(sizes, weights)
    known = [(k, r["source"], r["size"], t) for k, (r, t) in enumerate(zip(sources, targets))]
    known = spark.createDataFrame(known, "source_no int, of string, source_size bigint, target double")
    docs = docs.join(F.broadcast(known), docs["source"].eqNullSafe(known["of"]))
    docs = docs.withColumn("row", F.struct("source_no", "dealt", "nth"))

    blocks = np.array([ceil(n / block_words) for n in sizes], np.int64)
    # the last block of a source is shorter, so a slot holds a little less than a block on average
    wanted = np.array([round(t * b / n) if n else 0 for t, b, n in zip(targets, blocks, sizes)], np.int64)
    slots = draw_slots(spark, blocks, wanted, shard_slots, seed)

    first, last = (F.floor(x / block_words) for x in (F.col("start"), F.col("start") + F.col("size") - 1))
    pieces = docs.where("size > 0").select("row", "source_no", "start", "size", F.explode(F.sequence(first, last)).alias("block"))
    begin = F.greatest("start", F.col("block") * block_words)
    end = F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * block_words)
    pieces = pieces.select("source_no", "block", "row", (begin - F.col("start")).alias("from_word"), (end - begin).alias("n_words"))
    # Spark takes the slots for as few as the draws that they come from, and would broadcast them
    mixed = slots.hint("merge").join(pieces, ["source_no", "block"]).select("shard", "slot", "row", "from_word", "n_words")
    return docs.select("id", "source", "size", "source_size", "target", "row"), mixed


def mixed_documents(docs: DataFrame, weight_of: dict[str | None, float]) -> DataFrame:
    """How many words of each document the mix takes, repeats counted."""
    docs, mixed = mix_sources(docs, weight_of)
    taken = mixed.groupBy(F.col("row").alias("taken_row")).agg(F.sum("n_words").alias("taken"))
    docs = docs.join(taken, docs["row"] == taken["taken_row"], "left")
    return docs.select(F.col("id").alias("doc_id"), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """The mix of all documents with weights 1, 2, 3, 1, ... for the sources by name."""
    docs = read_table(spark, root, "documents")
    names = sorted((r[0] for r in docs.select("source").distinct().collect()), key=lambda s: (s is None, s or ""))
    return mixed_documents(docs, {name: k % 3 + 1 for k, name in enumerate(names)})

"""What each quality filter removes, for every order in which the filters can be applied.

A document counts by which filters it fails, not by its text, so the corpus shrinks to a few
cells for each part: how many documents fail just these filters, and how many of them are
labelled good or toxic.  Each cell is then folded along every order of the filters, which says
at which step its documents go, and the cells are added up step by step.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.llm.quality import words_of
from feedhouse.llm.tables import broadcast_if_small, keep, read_table

MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80
MAX_CAPITAL_PERCENT = 10
SYMBOLS = "[#$%&*|]"

COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")

FOLD = """
flatten(transform(orders, filters -> aggregate(
    filters,
    named_struct('steps', cast(array() as array<struct<{fields}>>), 'here', true),
    (done, bit) -> named_struct(
        'steps', array_append(done.steps, named_struct(
            'kept', if(done.here and mask & bit = 0, n, 0L),
            'removed', if(done.here and mask & bit != 0, n, 0L),
            'redundant', if(not done.here and mask & bit != 0, n, 0L),
            'unique_fails', if(mask = bit, n, 0L),
            'good_lost', if(done.here and mask & bit != 0, n_good, 0L),
            'toxic_lost', if(done.here and mask & bit != 0, n_toxic, 0L))),
        'here', done.here and mask & bit = 0),
    done -> done.steps)))
""".format(fields=", ".join(f"{name}: bigint" for name in COUNTS))
"""A cell along every order: for each step, its documents under each of COUNTS."""


def text_filters(text: Column) -> dict[str, Column]:
    """The filters that look at one text only, and whether it fails them: too few words, too
    few distinct ones, too many capitals, a symbol."""
    words = words_of(text)
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]", ""))
    return {
        "A": F.size(words) < MIN_WORDS,
        "B": 100 * F.size(F.array_distinct(words)) < MIN_DISTINCT_PERCENT * F.size(words),
        "C": 100 * capitals > MAX_CAPITAL_PERCENT * F.length(text),
        "D": text.rlike(SYMBOLS),
    }


def failed_filters(docs: DataFrame, filters: dict[str, Column], copies: str, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """The documents with ``mask``, one bit for each filter in order that they fail.  The last
    filter, named ``copies``, fails those whose whole text stands in a document with a smaller
    id.  A NULL id is neither smaller than another nor larger."""
    bits = [F.when(fails, F.lit(1 << k)).otherwise(F.lit(0)) for k, fails in enumerate(filters.values())]
    digest = F.unhex(F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256))
    docs = docs.select("*", sum(bits, F.lit(0)).alias("mask"), digest.alias("digest")).drop(text_col)
    ids = docs.groupBy("digest").agg(F.min(id_col).alias("first_id"), F.max(id_col).alias("last_id"))
    # most texts stand once and are left out of the join, which Spark can split at a common text
    ids = keep(ids.where("first_id < last_id").select(F.col("digest").alias("copied"), "first_id"), "copied_texts")
    again = F.when(F.col(id_col) > F.col("first_id"), F.lit(1 << len(filters))).otherwise(F.lit(0))
    docs = docs.join(broadcast_if_small(ids), docs["digest"] == ids["copied"], "left")
    return docs.withColumn("mask", F.col("mask") + again).drop("digest", "copied", "first_id")


def every_order(cells: DataFrame, names: str) -> DataFrame:
    """One row per ``part``, ``filter_order`` and ``step``: COUNTS, and ``shapley``, what the
    step's filter removes in all orders together.

    ``cells`` holds ``part``, ``mask`` and the counts ``n``, ``n_good`` and ``n_toxic``; a part
    may have several rows with the same mask.
    """
    orders = ["".join(order) for order in permutations(names)]
    bits = F.array(*(F.array(*(F.lit(1 << names.index(f)) for f in order)) for order in orders))
    steps = cells.withColumn("orders", bits).select("part", F.posexplode(F.expr(FOLD)).alias("place", "counts"))
    total = steps.groupBy("part", "place").agg(*(F.sum(f"counts.{c}").alias(c) for c in COUNTS))
    order = F.get(F.array(*map(F.lit, orders)), F.floor(F.col("place") / len(names)).cast("int"))
    step = F.col("place") % len(names) + 1
    rows = total.select("part", order.alias("filter_order"), step.cast("int").alias("step"), *COUNTS)
    rows = rows.withColumn("filter", F.expr("substring(filter_order, step, 1)"))
    shares = rows.groupBy("part", "filter").agg(F.sum("removed").alias("shapley"))
    return rows.join(shares, ["part", "filter"]).drop("filter")


def audit(docs: DataFrame, labels: DataFrame, part_col: str = "lang") -> DataFrame:
    """:func:`every_order` of five filters over ``doc_id`` and ``text``: the four of
    :func:`text_filters`, and E for copies of another text.

    A NULL text is empty, and a NULL part counts with the empty name.  A document is good or
    toxic if any of its labels says so.  Repeated rows count each time; rows that share an id
    and a text aren't copies of each other.  An empty table has no parts and gives no row.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    part = F.coalesce(F.col(part_col).cast("string"), F.lit(""))
    docs = docs.select("doc_id", part.alias("part"), text.alias("text"))
    filters = text_filters(F.col("text"))
    masks = failed_filters(docs, filters, "E")
    flags = [F.max(F.coalesce(F.col(c) == 1, F.lit(False)).cast("int")).alias(c) for c in ("quality", "toxic")]
    labels = labels.where("doc_id is not null").groupBy(F.col("doc_id").alias("label_id")).agg(*flags)
    labelled = masks.join(labels, masks["doc_id"] == labels["label_id"], "left")
    counts = {"n_good": "quality", "n_toxic": "toxic"}
    cells = labelled.groupBy("part", "mask").agg(
        F.count("*").alias("n"), *(F.sum(F.coalesce(flag, F.lit(0))).alias(name) for name, flag in counts.items())
    )
    return every_order(cells, "".join(filters) + "E")


def document_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """The five filters on all documents, by language."""
    return audit(read_table(spark, root, "documents"), read_table(spark, root, "labels"))

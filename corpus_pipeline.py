"""From raw documents to training batches.

Each stage takes the session, the documents its predecessor kept and the folder of the
corpus tables, and returns the documents it keeps, with all their columns.  The last returns
the batch of each document.  Between stages the documents are written to shared storage.

Each row is judged by itself, also if it has no id or repeats one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.llm.decontamination import find_items
from feedhouse.llm.near_duplicates import near_duplicate_groups
from feedhouse.llm.packing import pack, word_tokens
from feedhouse.llm.passage_dedup import remove_repeated_passages
from feedhouse.llm.quality import bucket_weights, find_threshold, judge, with_labels
from feedhouse.llm.tables import broadcast_if_small, keep, read_table, with_own_numbers


def without(docs: DataFrame, find: Callable[[DataFrame], DataFrame], name: str) -> DataFrame:
    """The documents but for those that ``find`` returns the ids of."""
    docs = with_own_numbers(docs, "doc_id", "text", "own_number")
    gone = find(docs.select(F.col("own_number").alias("doc_id"), "text"))
    gone = keep(gone.select(F.col("doc_id").alias("gone_number")).distinct(), name)
    return docs.join(broadcast_if_small(gone), docs["own_number"] == gone["gone_number"], "left_anti").drop("own_number")


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    labels = read_table(spark, root, "labels")
    weights = bucket_weights(with_labels(docs.select("doc_id", "text"), labels), F.col("trusted"), "text")
    docs = docs.select(F.struct("*").alias("document"), "text")
    # a plain filter would be moved below the measures and compute them again for itself
    within = F.explode_outer(F.when(F.col("kept"), F.array(F.struct("row.document", "score"))))
    within = judge(docs, weights).select(within.alias("found")).where("found is not null").select("found.*")
    within = keep(within, "within_limits")
    threshold = find_threshold(within.select("document.doc_id", "score"), labels)
    return within.where(F.col("score") >= threshold).select("document.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return without(docs, lambda texts: near_duplicate_groups(texts).where("not kept"), "duplicates")


def new_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cuts passages that stand in an earlier document, and drops documents of which nothing
    is left."""
    rest = F.struct(*(c for c in docs.columns if c != "text"))
    cut = remove_repeated_passages(docs, row=rest).where("n_removed = 0 or n_removed < n_words")
    columns = {c: F.col("row")[c] for c in docs.columns if c != "text"} | {"text": F.col("kept")}
    if "n_chars" in columns:
        columns["n_chars"] = F.when(F.col("n_removed") == 0, columns["n_chars"]).otherwise(
            F.length("kept").cast(docs.schema["n_chars"].dataType)
        )
    return cut.select(*(columns[c].alias(c) for c in docs.columns))


def clean_of_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    items = read_table(spark, root, "benchmark")
    return without(docs, lambda texts: find_items(texts, items), "contaminated")


def batches(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Packs what is left into batches by length."""
    return pack(docs, word_tokens(F.col("text")))


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", one_of_each_group),
    ("passages", new_passages),
    ("benchmark", clean_of_benchmark),
    ("packing", batches),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = keep(stage(spark, docs, root), name)
    return STAGES[-1][1](spark, docs, root)

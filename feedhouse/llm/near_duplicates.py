"""Near-duplicate documents by MinHash bands, odd sketches and exact confirmation.

1. Each document becomes the set of its word shingles.  Documents with equal sets fold
   into a class at once; the class's smallest id stands for it from there on.
2. MinHash samples are cut into bands.  Representatives that agree on a band are a
   bucket, and a bucket's members join the family of its smallest id.
3. The same samples, folded into a parity bitmap (an odd sketch), estimate the similarity
   of any two members from the population count of their XOR.  Pairs that may reach the
   threshold are confirmed on their full sets, inside the family's task.
4. Links that connect what was not yet connected leave the task, at most one for each
   member; their connected components are found by passing the smallest id along.

A family whose sets are too large for one task is cut into blocks, and every two blocks
meet in a task of their own, so no pair of a bucket goes unseen.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.llm.hashing import BASE, mix, row_numbers, row_slices, text_bytes, word_hashes
from feedhouse.llm.tables import keep, read_table

BANDS, ROWS = 30, 5
"""A pair at similarity 0.8 misses every band with a probability of 7 in a million."""

SKETCH_BITS = 512
BLOCK_SHINGLES = 2_000_000

_FACTORS = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)
_BAND_SALT = mix(np.arange(1, BANDS + 1, dtype=np.uint64) * BASE)


def shingle_sets(
    buf: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each row, ascending, and the rows' offsets.  A row of fewer
    than ``width`` words has its whole sequence as its one shingle."""
    words, rows = word_hashes(buf, offsets, lower=True)
    n = np.diff(rows)
    size = np.where(n >= width, n - width + 1, np.minimum(n, 1))
    row = np.repeat(np.arange(len(n)), size)
    at = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size) + rows[:-1][row]
    out = np.zeros(len(at), np.uint64)
    for k in range(width):
        inside = at + k < rows[1:][row]
        out[inside] = mix(out[inside] * BASE + words[at[inside] + k])
    order = np.argsort(out)
    order = order[np.argsort(row[order].astype(np.min_scalar_type(len(n))), kind="stable")]
    out, row = out[order], row[order]
    new = np.ones(len(out), bool)
    new[1:] = (out[1:] != out[:-1]) | (row[1:] != row[:-1])
    return out[new], np.searchsorted(row[new], np.arange(len(n) + 1))


def min_hashes(sets: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of samples per non-empty set: the smallest product with each factor."""
    out = np.empty((len(offsets) - 1, len(_FACTORS)), np.uint64)
    for k, factor in enumerate(_FACTORS):
        out[:, k] = np.minimum.reduceat(sets * factor, offsets[:-1])
    return out


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Bitmaps in which each sample flips one bit: equal samples cancel out in the XOR of
    two bitmaps."""
    bits = mix(samples + _FACTORS) % np.uint64(SKETCH_BITS)
    flips = np.zeros((len(samples), SKETCH_BITS), np.uint8)
    np.bitwise_xor.at(flips, (np.arange(len(samples))[:, None], bits), 1)
    return np.packbits(flips, axis=1).view(np.uint64)


def estimated_similarity(sketch: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Jaccard similarity from the share of bits in which the sketches differ."""
    share = np.bitwise_count(sketch ^ others).sum(axis=1) / SKETCH_BITS
    flips = np.log(np.maximum(1 - 2 * share, 1e-9)) / np.log(1 - 2 / SKETCH_BITS)
    return 1 - flips / (2 * len(_FACTORS))


def _describe(width: int, id_col: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buf, off = text_bytes(batch.column(1))
            for i, j in row_slices(off):
                sets, at = shingle_sets(buf[off[i] : off[j]], off[i : j + 1] - off[i], width)
                n = np.diff(at)
                full = np.flatnonzero(n)
                key = np.zeros(len(n), np.uint64)
                bands, sketches = [None] * len(n), [None] * len(n)
                if len(full):
                    starts = np.append(at[full], at[-1])
                    key[full] = np.add.reduceat(mix(sets), starts[:-1])
                    samples = min_hashes(sets, starts)
                    parts = samples.reshape(len(full), BANDS, ROWS)
                    band = np.zeros((len(full), BANDS), np.uint64) + _BAND_SALT
                    for k in range(ROWS):
                        band = mix(band * BASE + parts[:, :, k])
                    for r, b, s in zip(full, band.view(np.int64), odd_sketches(samples)):
                        bands[r], sketches[r] = b, s.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0)[i:j], pa.array(n, pa.int64()), pa.array(key.view(np.int64)),
                        pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.binary()),
                    ],
                    [id_col, "n_shingles", "set_key", "bands", "sketch"],
                )

    return run


def _set_rows(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buf, off = text_bytes(batch.column(1))
            for i, j in row_slices(off):
                sets, at = shingle_sets(buf[off[i] : off[j]], off[i : j + 1] - off[i], width)
                rows = [sets[a:b].tobytes() for a, b in zip(at, at[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[i:j], pa.array(rows, pa.binary())], ["member", "shingles"]
                )

    return run


def spanning_links(
    sets: list[np.ndarray], sketches: np.ndarray, percent: int
) -> Iterator[tuple[int, int]]:
    """Links among the sets that connect all that similarities of ``percent`` or more
    connect.  The first set is compared with all others; then each set that it isn't
    linked with is.  Links among sets that share the first one's link add nothing."""
    size = np.array([len(s) for s in sets])
    shingle, number = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum(size)
    owner = np.repeat(np.arange(len(sets)), size)
    parent = list(range(len(sets)))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    near = percent / 100 - 0.2  # six standard deviations of the estimate
    marked = np.zeros(len(shingle), bool)
    for pivot in range(len(sets)):
        if pivot and root(pivot) == root(0):
            continue
        maybe = estimated_similarity(sketches[pivot], sketches) >= near
        maybe[pivot] = False
        if not maybe.any():
            continue
        own = number[ends[pivot] - size[pivot] : ends[pivot]]
        marked[own] = True
        shared = np.bincount(owner[marked[number]], minlength=len(sets))
        marked[own] = False
        linked = maybe & (100 * shared >= percent * (size + size[pivot] - shared))
        for other in np.flatnonzero(linked):
            a, b = root(pivot), root(int(other))
            if a != b:
                parent[max(a, b)] = min(a, b)
                yield pivot, int(other)


def _link(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for batch in batches for r in batch.to_pylist())
        for _, family in groupby(rows, key=lambda r: (r["family"], r["task"])):
            family = list(family)
            sets = [np.frombuffer(r["shingles"], np.uint64) for r in family]
            sketches = np.stack([np.frombuffer(r["sketch"], np.uint64) for r in family])
            links = [(family[a]["member"], family[b]["member"]) for a, b in spanning_links(sets, sketches, percent)]
            if links:
                a, b = zip(*links)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return run


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the links ``(a, b)``: the smallest id that can
    be reached.  Each round takes the smallest label among the neighbours and then that
    label's own label, so paths shorten by half; labels are kept on shared storage."""
    edges = keep(links.union(links.select("b", "a")).distinct(), "edges")
    labels = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b"))
    labels = keep(labels.select("node", F.least("node", "b").alias("component"), F.lit(True).alias("moved")), "labels")
    while not labels.where("moved").isEmpty():
        near = (
            edges.join(labels.select(F.col("node").alias("b"), "component"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("near"))
        )
        nearest = labels.join(near, "node").select("node", "component", F.least("component", "near").alias("to"))
        onward = labels.select(F.col("node").alias("to"), F.col("component").alias("onward"))
        nearest = nearest.join(onward, "to")
        new = F.least("to", "onward")
        labels = keep(nearest.select("node", new.alias("component"), (new < F.col("component")).alias("moved")), "labels")
    return labels.select("node", "component")


def near_duplicate_groups(
    docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: its id, ``n_shingles`` (distinct ``width``-word shingles),
    ``component_id`` (the smallest id reachable through pairs whose sets have a Jaccard
    similarity of ``percent`` or more) and ``kept`` (it is that smallest id).

    Ids are integers.  Texts without words, NULL ones included, have no shingles and no
    links.  Rows that repeat an id count as one document in links; each is returned.  A row
    without an id is returned with no component and kept.
    """
    docs = docs.select(F.col(id_col).cast("bigint").alias(id_col), text_col)
    schema = f"`{id_col}` bigint, n_shingles bigint, set_key bigint, bands array<bigint>, sketch binary"
    described = keep(docs.mapInArrow(_describe(width, id_col), schema), "signatures")

    own = described.where(F.col(id_col).isNotNull() & (F.col("n_shingles") > 0))
    first = F.min(F.struct(F.col(id_col).alias("id"), "n_shingles", "bands", "sketch")).alias("first")
    classes = keep(own.groupBy("set_key").agg(first).select("set_key", "first.*"), "classes")

    buckets = classes.select("id", F.explode("bands").alias("band"))
    leaders = buckets.groupBy("band").agg(F.min("id").alias("family"), F.max("id").alias("last"))
    members = (
        buckets.join(leaders.where("family < last").select("band", "family"), "band")
        .select("family", F.col("id").alias("member"))
        .distinct()
    )
    members = members.join(classes.select(F.col("id").alias("member"), "n_shingles", "sketch"), "member")
    members = keep(members, "members")

    # block pairs (i, j) of a family too large for one task; all other families have one
    blocks = members.groupBy("family").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"))
    block = F.pmod(F.xxhash64("member"), F.col("blocks"))
    other = F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)
    task = F.transform(other, lambda o: F.least(o, block) * F.col("blocks") + F.greatest(o, block))
    placed = members.join(blocks, "family").select("family", "member", "sketch", F.explode(task).alias("task"))

    wanted = members.select(F.col("member").alias(id_col)).distinct()
    texts = docs.join(wanted.hint("merge"), id_col, "left_semi").mapInArrow(_set_rows(width), "member bigint, shingles binary")
    families = placed.join(texts, "member").repartition("family", "task")
    links = families.sortWithinPartitions("family", "task", "member").mapInArrow(_link(percent), "a bigint, b bigint")
    found = components(keep(links, "links"))

    of_class = classes.join(found, F.col("id") == F.col("node"), "left")
    # stored, so that the join below reads both sides as they are and can split a large class
    of_class = keep(of_class.select("set_key", F.coalesce("component", "id").alias("component")), "class_components")
    component = F.coalesce("component", id_col)
    return (
        described.select(id_col, "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_key")).alias("set_key"))
        .join(of_class, "set_key", "left")
        .select(
            id_col,
            "n_shingles",
            F.when(F.col(id_col).isNotNull(), component).alias("component_id"),
            F.coalesce(component == F.col(id_col), F.lit(True)).alias("kept"),
        )
    )


def document_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_duplicate_groups(read_table(spark, root, "documents"), width=2)

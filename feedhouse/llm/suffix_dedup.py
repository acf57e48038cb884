"""Removing byte strings that occur more than once in a corpus, by sorting suffixes.

Candidates come from :mod:`feedhouse.llm.repeats`: the windows of different passages around
a shared anchor.  Their suffixes are merge-sorted.  Two suffixes are compared by their common
extension, which a binary search finds from prefix hashes in a logarithmic number of steps,
and by the byte after it.  Neighbours whose extension fills the window are repeats, once
their bytes agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.llm.hashing import BYTE_VALUES, prefix_sums, span_hashes
from feedhouse.llm.repeats import Windows, covered, cut_schema, numbered, repeated_windows, with_spans
from feedhouse.llm.tables import read_table

WIDTH = 200
GRAM = 40
HEAD = 16


def common_extension(sums: np.ndarray, a: np.ndarray, b: np.ndarray, width: int) -> np.ndarray:
    """How many symbols the suffixes at ``a`` and ``b`` share, up to ``width``."""
    out = np.full(len(a), width)
    left = np.flatnonzero(span_hashes(sums, a, a + width) != span_hashes(sums, b, b + width))
    a, b = a[left], b[left]
    low, high = np.zeros(len(left), np.int64), np.full(len(left), width - 1)
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = span_hashes(sums, a, a + middle) == span_hashes(sums, b, b + middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    out[left] = low
    return out


def sort_suffixes(text: np.ndarray, at: np.ndarray, group: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Orders suffixes by their first ``width`` symbols within each group (groups are
    contiguous); returns the order and each suffix's common extension with the one before
    it (0 for the first of a group).  All groups are merged together, level by level."""
    sums = prefix_sums(BYTE_VALUES[text])
    first = np.flatnonzero(np.append(True, np.diff(group) != 0))
    size = np.diff(np.append(first, len(group)))
    begin, size = np.repeat(first, size), np.repeat(size, size)
    order = np.arange(len(at))
    length = 1
    while True:
        place = np.flatnonzero(size > length)  # in groups that still have runs to merge
        if not len(place):
            break
        start = begin[place]
        rank = place - start
        pair = rank // (2 * length) * (2 * length)
        right = rank - pair >= length
        low = start + np.minimum(np.where(right, pair, pair + length), size[place])
        high = start + np.minimum(np.where(right, pair + length, pair + 2 * length), size[place])
        other = low.copy()
        own = at[order[place]]
        open_ = np.flatnonzero(low < high)
        while len(open_):
            middle = (low[open_] + high[open_]) // 2
            a, b = own[open_], at[order[middle]]
            shared = common_extension(sums, a, b, width)
            ends = np.minimum(shared, width - 1)
            before = np.where(shared == width, right[open_], text[b + ends] < text[a + ends])
            low[open_] = np.where(before, middle + 1, low[open_])
            high[open_] = np.where(before, high[open_], middle)
            open_ = open_[low[open_] < high[open_]]
        target = start + pair + (rank - pair - length * right) + (low - other)
        order[target] = order[place]
        length *= 2
    shared = np.zeros(len(at), np.int64)
    inner = np.flatnonzero(begin != np.arange(len(at)))
    shared[inner] = common_extension(sums, at[order[inner]], at[order[inner - 1]], width)
    return order, shared


def equal_bytes(text: np.ndarray, a: np.ndarray, b: np.ndarray, width: int) -> np.ndarray:
    """Whether the strings at ``a`` and ``b`` agree byte by byte (eight at a time)."""
    eight = np.lib.stride_tricks.sliding_window_view(text, 8)
    eight = np.ascontiguousarray(eight).view(np.uint64).ravel()
    same = np.ones(len(a), bool)
    for k in [*range(0, width - 8, 8), width - 8]:
        same &= eight[a + k] == eight[b + k]
    return same


def occurs_again(windows: Windows) -> np.ndarray:
    """The windows that equal one of another run around the same anchor."""
    text, at = windows.values, windows.at
    sums = prefix_sums(BYTE_VALUES[text])
    # suffixes are dealt by their first bytes, and each hand is sorted
    hand = span_hashes(sums, at, at + HEAD) + windows.anchor.astype(np.uint64)
    dealt = np.argsort(hand, kind="stable")
    order, shared = sort_suffixes(text, at[dealt], hand[dealt].view(np.int64), windows.width)
    order = dealt[order]
    pair = np.flatnonzero(shared >= windows.width)
    pair = pair[equal_bytes(text, at[order[pair]], at[order[pair - 1]], windows.width)]
    hit = np.zeros(len(at), bool)
    hit[order[pair]] = True
    hit[order[pair - 1]] = True
    return hit


def _bytes(buf: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return buf, offsets


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            text = text or b""
            if spans:
                gone = covered(spans, len(text), WIDTH)
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
                n_spans = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
                rows.append((kept, len(text), len(text) - len(kept), n_spans))
            else:
                rows.append((text, len(text), 0, 0))
        types = (pa.binary(), pa.int64(), pa.int64(), pa.int64())
        columns = zip(*rows) if rows else [[]] * 4
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types))],
            ["row", "kept", "n_bytes", "n_removed", "n_spans"],
        )


def remove_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``kept`` (the bytes that remain), ``n_bytes``,
    ``n_removed`` and ``n_spans`` (removed stretches).  A byte goes if a string of 200 bytes
    that covers it also starts anywhere else in the corpus, in the same text or another one.

    Ids are integers.  They may be NULL or repeated: each row is a text of its own.  A NULL text
    is empty.
    """
    docs = numbered(docs, id_col, text_col)
    spans = repeated_windows(docs, _bytes, "u1", WIDTH, GRAM, occurs_again, keep_first=False)
    schema = cut_schema(docs, ("n_bytes", "n_removed", "n_spans"))
    cut = with_spans(docs, spans).select("row", "text", "spans").mapInArrow(_cut, schema)
    return cut.withColumnRenamed("row", id_col)


def document_repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """What stays of each document without repeated strings, as a digest."""
    cut = remove_repeated_strings(read_table(spark, root, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

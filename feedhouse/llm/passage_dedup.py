"""Removing passages that stand earlier in a corpus, by relative Lempel-Ziv factors.

The reference is everything that comes before a document.  It is dealt into blocks by
anchors (see :mod:`feedhouse.llm.repeats`), and a document's passages meet exactly the blocks
that share an anchor with them.  There each passage is factored against the block's index of
word windows: a factor runs on for as long as the next window continues the same earlier
place.  Where a factor ends, the windows across its end are looked up as well, so a passage
put together from two places is found if any 20 of its words stood together before.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.llm.hashing import prefix_sums, span_hashes, word_hashes, word_spans
from feedhouse.llm.repeats import Windows, covered, cut_schema, numbered, repeated_windows, with_spans
from feedhouse.llm.tables import read_table

WIDTH = 20
GRAM = 6


def factors(windows: Windows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The greedy factors of all passages: first window, number of windows, and the earlier
    window that the first one copies.  Only factors of a whole window or more count."""
    at = windows.at
    sums = prefix_sums(windows.values)
    key = span_hashes(sums, at, at + windows.width) + windows.anchor.astype(np.uint64)
    order = np.argsort(key, kind="stable")  # equal windows stay in the order of the corpus
    new = np.append(True, np.diff(key[order]) != 0)[: len(at)]
    source = np.empty(len(at), np.int64)
    source[order] = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
    copied = np.flatnonzero(source != np.arange(len(at)))
    run, origin = windows.run[copied], source[copied]
    ends = (np.diff(copied) != 1) | (np.diff(run) != 0) | (np.diff(at[origin]) != 1)
    first = np.flatnonzero(np.append(True, ends)[: len(copied)])
    return copied[first], np.diff(np.append(first, len(copied))), origin[first]


def stands_earlier(windows: Windows) -> np.ndarray:
    first, length, _ = factors(windows)
    step = np.zeros(len(windows.at) + 1, np.int64)
    step[first] += 1
    np.subtract.at(step, first + length, 1)
    return np.cumsum(step)[:-1] > 0


def _words(buf: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return word_hashes(buf, offsets)


def _cut(joined: bool):
    def kept_text(text: bytes, keep: np.ndarray) -> bytes:
        """Each removed word goes with the white space after it."""
        raw = np.frombuffer(text, np.uint8)
        starts, _, _ = word_spans(raw, np.array([0, len(raw)]))
        sizes = np.diff(np.concatenate([[0], starts[1:], [len(raw)]]))
        return raw[np.repeat(keep, sizes)].tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                words = (text or b"").split()  # bytes split at ASCII white space only
                keep = ~covered(spans, len(words), WIDTH) if spans else None
                n_removed = len(words) - int(np.count_nonzero(keep)) if spans else 0
                if joined:
                    text = b" ".join(compress(words, keep) if spans else words)
                elif n_removed:
                    text = kept_text(text, keep)
                rows.append((text, len(words), n_removed))
            types = (pa.binary(), pa.int64(), pa.int64())
            columns = zip(*rows) if rows else [[]] * 3
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types))],
                ["row", "kept", "n_words", "n_removed"],
            )

    return run


def remove_repeated_passages(
    docs: DataFrame, joined: bool = False, id_col: str = "doc_id", text_col: str = "text", row: Column | None = None
) -> DataFrame:
    """One row per document: its id (or ``row``, if given), ``kept`` (the text that remains), ``n_words`` and
    ``n_removed``.  A word goes if 20 consecutive words that cover it also start earlier: in a
    document with a smaller id, or further up in the same one.  ``joined`` writes the kept
    words with one space between them; otherwise the white space stays as it is.

    Ids are integers.  They may be NULL or repeated: each row is a document of its own.  A NULL id
    comes first, and rows with one id come in an order given by their texts.  A NULL text has no
    words and stays NULL, or is empty if ``joined``.
    """
    name = id_col if row is None else "row"
    docs = numbered(docs, id_col, text_col, row)
    spans = repeated_windows(docs, _words, "u8", WIDTH, GRAM, stands_earlier, keep_first=True)
    cut = with_spans(docs, spans).select("row", "text", "spans")
    cut = cut.mapInArrow(_cut(joined), cut_schema(docs, ("n_words", "n_removed")))
    return cut.select(F.col("row").alias(name), F.col("kept").cast("string").alias("kept"), "n_words", "n_removed")


def document_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What stays of each document without passages seen before, as a digest."""
    cut = remove_repeated_passages(read_table(spark, root, "documents"), joined=True)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))

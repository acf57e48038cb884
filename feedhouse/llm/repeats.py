"""Finding every window of a corpus that occurs more than once.

A window is ``width`` consecutive symbols (bytes or words) of one text.  Each window picks
the least hash among its ``gram``-symbol pieces as its anchor, so equal windows have equal
anchors at equal places.  Consecutive windows with one anchor form a run, and only runs are
shuffled: about one for every ``width / 2`` windows.

* A run whose anchor occurs nowhere else holds no repeated window.
* Runs that are equal as a whole fold into one class: all their windows are repeated.
* Different runs around the same anchor are compared window by window, in a task that gets
  each different run once.  How they are compared is up to the caller.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructType

from feedhouse.llm.hashing import mix, prefix_sums, row_numbers, row_slices, span_hashes, symbol_values, text_bytes
from feedhouse.llm.tables import discard, keep, with_own_numbers

SLICE = 1 << 20
GROUP_ROWS = 20_000
"""Different runs around one anchor that a task compares at once; a more frequent anchor's
runs are dealt to several tasks, each of which compares some of the windows."""

HOT_CLASSES = 10_000
"""A class of equal runs with more than this fraction of all copies is joined by itself."""

Symbols = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
"""From a slice's bytes and row offsets to its symbols (bytes, or one hash for each word) and
their row offsets."""


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values."""
    n = len(x)
    blocks = np.concatenate([x, np.full(-n % width, np.iinfo(x.dtype).max)]).reshape(-1, width)
    head = np.minimum.accumulate(blocks, axis=1).ravel()
    tail = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(tail[: n - width + 1], head[width - 1 : n])


def find_runs(values: np.ndarray, rows: np.ndarray, width: int, gram: int) -> tuple[np.ndarray, ...]:
    """The runs of all rows: anchor hash, hash of the run's symbols, row, first window's
    place in the row, and number of windows."""
    n = len(values) - width + 1
    if n <= 0:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64, np.int64))
    sums = prefix_sums(values)
    at = np.arange(len(values) - gram + 1)
    grams = mix(span_hashes(sums, at, at + gram))
    low = np.uint64(0xFFFFFFFF)
    anchor = (sliding_min((grams & ~low) | at.astype(np.uint64), width - gram + 1) & low).astype(np.int64)
    row = row_numbers(rows)[:n]
    start = np.flatnonzero(at[:n] + width <= rows[1:][row])  # windows inside one row
    new = np.ones(len(start), bool)
    new[1:] = (np.diff(start) > 1) | (np.diff(anchor[start]) != 0)
    at = np.flatnonzero(new)
    start, count = start[at], np.diff(np.append(at, len(new)))
    whole = mix(span_hashes(sums, start, start + count - 1 + width))
    return grams[anchor[start]], whole, row[start], start - rows[:-1][row[start]], count


def pieces(values: np.ndarray, rows: np.ndarray, width: int) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """A slice as it is, or, if it is one very long row, cut into parts that share
    ``width - 1`` symbols; with the place where each part starts."""
    if len(rows) > 2 or len(values) <= 2 * SLICE:
        yield values, rows, 0
        return
    for start in range(0, len(values) - width + 1, SLICE):
        part = values[start : start + SLICE + width - 1]
        yield part, np.array([0, len(part)]), start


def _runs(symbols: Symbols, width: int, gram: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc = batch.column(0).to_numpy(zero_copy_only=False)
            buf, off = text_bytes(batch.column(1))
            for i, j in row_slices(off, SLICE):
                values, rows = symbols(buf[off[i] : off[j]], off[i : j + 1] - off[i])
                for part, part_rows, start in pieces(values, rows, width):
                    anchor, whole, row, first, count = find_runs(symbol_values(part), part_rows, width, gram)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(anchor.view(np.int64)), pa.array(whole.view(np.int64)), pa.array(doc[i + row]),
                            pa.array(first + start, pa.int32()), pa.array(count, pa.int32()),
                        ],
                        ["anchor", "whole", "doc", "start", "windows"],
                    )

    return run


def _contents(symbols: Symbols, width: int):
    """Cuts the wanted runs out of their texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buf, off = text_bytes(batch.column(1))
            wanted = batch.column(2).to_pylist()
            docs = batch.column(0).to_pylist()
            out = []
            for i, runs in enumerate(wanted):
                values, _ = symbols(buf[off[i] : off[i + 1]], np.array([0, off[i + 1] - off[i]]))
                for r in runs:
                    content = values[r["start"] : r["start"] + r["windows"] - 1 + width]
                    out.append((r["anchor"], r["tasks"], docs[i], r["start"], r["windows"], content.tobytes()))
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.binary())
            names = ["anchor", "tasks", "doc", "start", "windows", "content"]
            columns = zip(*out) if out else [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return run


@dataclass
class Windows:
    """The windows of different runs around shared anchors, as a comparison gets them."""

    values: np.ndarray
    """The symbols of all runs, one after the other."""
    at: np.ndarray
    """Where each window starts among them."""
    run: np.ndarray
    """The run each window is of.  Runs are in the order of the corpus within an anchor."""
    anchor: np.ndarray
    """A number for each window's anchor."""
    width: int


def _compare(compare: Callable[[Windows], np.ndarray], dtype: str, width: int):
    def found(rows: pa.Table) -> pa.RecordBatch:
        column = {c: rows.column(c).to_numpy() for c in ("anchor", "task", "tasks", "doc", "start", "windows")}
        content = rows.column("content").combine_chunks()
        values = np.frombuffer(b"".join(content.to_pylist()), dtype)
        windows = column["windows"].astype(np.int64)
        begin = np.cumsum(windows + width - 1) - (windows + width - 1)
        run = np.repeat(np.arange(len(windows)), windows)
        nth = np.arange(len(run)) - np.repeat(np.cumsum(windows) - windows, windows)
        at = begin[run] + nth
        group = np.cumsum(np.append(False, (np.diff(column["anchor"]) != 0) | (np.diff(column["task"]) != 0)))
        if (column["tasks"] > 1).any():  # equal windows agree on their first symbol, so they meet
            first = mix(symbol_values(values[at])) % column["tasks"][run].astype(np.uint64)
            mine = first == column["task"][run].astype(np.uint64)
            run, nth, at = run[mine], nth[mine], at[mine]
        hit = compare(Windows(values, at, run, group[run], width)) if len(at) else np.zeros(0, bool)
        run, nth = run[hit], nth[hit]
        new = np.flatnonzero(np.append(True, (np.diff(run) != 0) | (np.diff(nth) != 1))[: len(run)])
        length = np.diff(np.append(new, len(run)))
        run, nth = run[new], nth[new]
        return pa.RecordBatch.from_arrays(
            [
                pa.array(column["doc"][run]), pa.array(column["start"][run] + nth, pa.int32()),
                pa.array(length, pa.int32()),
            ],
            ["doc", "start", "windows"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[pa.RecordBatch] = []
        for batch in batches:  # whole groups are compared, some thousand rows at a time
            if not batch.num_rows:
                continue
            kept.append(batch)
            if sum(b.num_rows for b in kept) < 4_000:
                continue
            rows = pa.Table.from_batches(kept)
            key = [rows.column(c).to_numpy() for c in ("anchor", "task")]
            last = np.flatnonzero((key[0] != key[0][-1]) | (key[1] != key[1][-1]))
            if len(last):
                yield found(rows.slice(0, int(last[-1]) + 1))
                kept = rows.slice(int(last[-1]) + 1).to_batches()
        if kept:
            yield found(pa.Table.from_batches(kept))

    return run


def repeated_windows(
    docs: DataFrame, symbols: Symbols, dtype: str, width: int, gram: int,
    compare: Callable[[Windows], np.ndarray], keep_first: bool,
) -> DataFrame:
    """``(doc, spans)`` for the documents with repeated windows, where ``spans`` lists the
    first repeated window and the number of windows of each stretch, in any order.

    ``docs`` has the columns ``doc`` (an integer of its own for each) and ``text``.  ``dtype``
    is that of the symbols.  With ``keep_first`` the first occurrence in the order of ``doc`` and place is not repeated.
    """
    runs = docs.select("doc", "text").mapInArrow(
        _runs(symbols, width, gram), "anchor bigint, whole bigint, doc bigint, start int, windows int"
    )
    runs = keep(runs, "runs")
    # stored, so that the join reads both sides as they are and can split a frequent anchor
    often = keep(runs.groupBy("anchor").count().where("count > 1").select("anchor"), "shared_anchors")
    shared = keep(runs.join(often, "anchor"), "shared_runs")
    discard(runs)

    place = F.struct("doc", "start", "windows")
    classes = shared.groupBy("anchor", "whole").agg(F.count("*").alias("copies"), F.min(place).alias("first"))
    classes = keep(classes, "run_classes")
    mixed = classes.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    tasks = F.ceil(F.col("kinds") / GROUP_ROWS).cast("int")
    wanted = classes.join(mixed, "anchor").select("first.*", "anchor", tasks.alias("tasks"))
    wanted = keep(wanted.groupBy("doc").agg(F.collect_list(F.struct("anchor", "tasks", "start", "windows")).alias("runs")), "wanted_runs")
    contents = docs.select("doc", "text").join(wanted.hint("merge"), "doc").select("doc", "text", "runs").mapInArrow(
        _contents(symbols, width), "anchor bigint, tasks int, doc bigint, start int, windows int, content binary"
    )
    dealt = contents.withColumn("task", F.explode(F.sequence(F.lit(0), F.col("tasks") - 1)))
    dealt = dealt.repartition("anchor", "task").sortWithinPartitions("anchor", "task", "doc", "start")
    compared = dealt.mapInArrow(_compare(compare, dtype, width), "doc bigint, start int, windows int")

    # runs with very many copies would land in one task each; at most HOT_CLASSES are that common
    often = classes.where("copies > 1").select("anchor", "whole", "first", "copies")
    most = (classes.agg(F.sum("copies")).first()[0] or 0) / HOT_CLASSES
    hot, key = F.broadcast(often.where(F.col("copies") > most)), ["anchor", "whole"]
    copied = shared.join(hot, key).union(shared.join(hot, key, "left_anti").join(often.where(F.col("copies") <= most), key))
    if keep_first:
        copied = copied.where((F.col("doc") != F.col("first.doc")) | (F.col("start") != F.col("first.start")))
    spans = copied.select("doc", "start", "windows").union(compared)
    spans = keep(spans.groupBy("doc").agg(F.collect_list(F.struct("start", "windows")).alias("spans")), "repeated_spans")
    discard(shared)
    return spans


def covered(spans: list[dict] | None, size: int, width: int) -> np.ndarray:
    """Which of a text's ``size`` symbols a repeated window covers."""
    step = np.zeros(size + 1, np.int64)
    for s in spans or ():
        if s["start"] < size:
            step[s["start"]] += 1
            step[min(size, s["start"] + s["windows"] - 1 + width)] -= 1
    return np.cumsum(step)[:size] > 0


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """The documents with their ``spans``, NULL where nothing is repeated.  Spans grow with
    the corpus, so they are never broadcast."""
    return docs.join(spans.hint("merge"), "doc", "left")


def numbered(docs: DataFrame, id_col: str, text_col: str, row: Column | None = None) -> DataFrame:
    """``(doc, row, text)``: a number of its own that orders each document, what to return for
    it (its id unless given), and the text as bytes."""
    row = F.col(id_col) if row is None else row
    docs = docs.select(F.col(id_col).alias("id"), row.alias("row"), F.col(text_col).cast("binary").alias("text"))
    return with_own_numbers(docs, "id", "text", "doc").select("doc", "row", "text")


def cut_schema(docs: DataFrame, counts: tuple[str, ...]) -> StructType:
    """``row`` as it is in numbered documents, ``kept`` and some counts."""
    schema = StructType([docs.schema["row"]]).add("kept", BinaryType())
    for name in counts:
        schema = schema.add(name, LongType())
    return schema

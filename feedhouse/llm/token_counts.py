"""Exact token counts of every prefix of a text.

The tokenizer never joins characters across the start of a run of spaces, so a text falls
into chunks (a run of spaces and what follows it, up to the next space) whose token counts
add up.  The running sum over the chunks is a table of prefix counts.  It answers how many
tokens a text has and how much of it fits a budget without encoding the text again; a
prefix that ends inside a chunk adds that chunk's own table, which is built once, when the
budget ends there.  Each different chunk is encoded once per worker and looked up after that.

A chunk's own table goes from prefix to prefix.  Merges inside two neighbouring tokens don't
depend on the text around them, so a row of tokens is what the tokenizer gives if it gives
each two neighbours for their joined text.  The last token of a prefix is thus the one that
stands next to the last token of the prefix before it.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.llm.tables import read_table

MARK = "\u2581"  # stands for a space inside the vocabulary's pieces
CHUNKS = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
MAX_REMEMBERED = 400_000
"""Chunks a worker remembers before it starts afresh; this costs time, not exactness."""
MAX_CHUNK = 64  # characters of a chunk to remember
NO_FIRST_SPACE = b"\x1a\x02\x18\x00"  # added to a stored model: normalizer_spec { add_dummy_prefix: false }


class PrefixCounts(dict):
    """Token counts of chunks, written without their leading space."""

    def __init__(self, model_path: str):
        import sentencepiece

        super().__init__()
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        pieces = (self.model.id_to_piece(i) for i in range(self.model.vocab_size()))
        if any(re.search(f"[^{MARK}]{MARK}", p) for p in pieces):
            raise ValueError(f"{model_path} has pieces that reach across words")
        plain = sentencepiece.SentencePieceProcessor()
        plain.LoadFromSerializedProto(self.model.serialized_model_proto() + NO_FIRST_SPACE)
        self.plain = plain
        ids = range(plain.vocab_size())
        self.has_bytes = any(map(plain.is_byte, ids))
        self.pieces = {plain.id_to_piece(i) for i in ids if not (plain.is_byte(i) or plain.is_control(i) or plain.is_unknown(i))}
        self.longest = max(map(len, self.pieces))
        self.neighbours: dict[tuple[str, str], bool] = {}

    def __missing__(self, chunk: str) -> int:
        # the library puts a space before every text; a lone space is a piece of its own
        n = len(self.model.encode(chunk)) if chunk else 1
        if len(chunk) <= MAX_CHUNK:
            if len(self) >= MAX_REMEMBERED:
                self.clear()
            self[chunk] = n
        return n

    def split(self, token: str) -> list[str]:
        """A piece as it is, and a character without one as its bytes."""
        return [token] if token in self.pieces else self.plain.encode(token, out_type=str)

    def are_neighbours(self, a: str, b: str) -> bool:
        """Whether the tokenizer gives these two tokens for their joined text."""
        known = self.neighbours.get((a, b))
        if known is None:
            if len(self.neighbours) >= MAX_REMEMBERED:
                self.neighbours.clear()
            tokens = [*(self.split(a) if a else []), *self.split(b)]
            known = self.neighbours[a, b] = self.plain.encode(a + b, out_type=str) == tokens
        return known

    def prefixes(self, chunk: str) -> list[int]:
        """Token counts of all prefixes of a chunk, the empty one first."""
        if not self.has_bytes:  # unknown characters in a row are one token, whatever their number
            return [self[chunk[:end]] for end in range(len(chunk) + 1)]
        text = MARK + chunk
        last, counts = [""], [0]
        for end in range(1, len(text) + 1):
            for start in range(max(0, end - self.longest), end):
                token = text[start:end]
                if (token in self.pieces or start == end - 1) and self.are_neighbours(last[start], token):
                    break
            else:
                raise ValueError(f"no last token for a prefix of {end} characters")
            last.append(token)
            counts.append(counts[start] + len(self.split(token)))
        return counts[1:]

    def chunks(self, text: str) -> list[str]:
        """The text's chunks, each without its first space."""
        if not text:
            return []
        parts = text.split(" ")
        if MARK in text or "" in parts:
            text = MARK + text.replace(" ", MARK)
            parts = [c[1:] for c in CHUNKS.findall(text)]
        return parts

    def table(self, text: str) -> tuple[list[int], list[int]]:
        """For the end of each chunk, the characters and the tokens up to there."""
        parts = self.chunks(text)
        ends = [n - 1 for n in accumulate(len(p) + 1 for p in parts)]
        return ends, list(accumulate(map(self.__getitem__, parts)))

    def longest_prefix(self, text: str, limit: int, table: tuple[list[int], list[int]]) -> int:
        """Characters in the longest prefix of at most ``limit`` tokens."""
        ends, counts = table
        k = bisect_right(counts, limit)
        if k == len(counts):
            return len(text)
        start, before = (ends[k - 1], counts[k - 1]) if k else (-1, 0)
        # here the last chunk is cut: its own prefixes decide, as far as they can fit
        room, begin = limit - before, start + 1
        end = min(ends[k], begin + room * self.longest) if self.has_bytes else ends[k]
        counts = self.prefixes(text[begin:end].replace(" ", MARK))
        for size in range(len(counts) - 1, 0, -1):
            if counts[size] <= room:
                return begin + size
        return start + 1 if before < limit and start >= 0 else max(start, 0)


    def tokens_before(self, end: int, text: str, table: tuple[list[int], list[int]]) -> int:
        """Tokens of the text's first ``end`` characters."""
        ends, counts = table
        k = bisect_right(ends, end)
        before = counts[k - 1] if k else 0
        if end <= 0 or not ends:
            return 0
        if k == len(ends) or k and ends[k - 1] == end:
            return before
        begin = ends[k - 1] + 1 if k else 0
        return before + self.prefixes(text[begin:end].replace(" ", MARK))[-1]


@lru_cache(maxsize=2)
def _counter(model_path: str) -> PrefixCounts:
    return PrefixCounts(model_path)


def count_tokens(
    docs: DataFrame, model_path: str, limit: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: its id, ``n_bytes`` (UTF-8), ``n_tokens`` as the tokenizer's
    library gives them without special tokens, ``over_limit`` (more than ``limit`` tokens)
    and ``fitting_chars``, the characters of the longest prefix within the limit.

    A NULL text counts as empty and has no tokens.  Ids are passed through, NULL or
    repeated as they are; other columns are not read.  ``model_path`` must exist on every
    executor.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(model_path)
        for batch in batches:
            rows = []
            for text in batch.column(1).to_pylist():
                text = text or ""
                table = counter.table(text)
                n = table[1][-1] if table[1] else 0
                fits = len(text) if n <= limit else counter.longest_prefix(text, limit, table)
                rows.append((len(text.encode()), n, n > limit, fits))
            columns = zip(*rows) if rows else [[]] * 4
            types = (pa.int64(), pa.int64(), pa.bool_(), pa.int64())
            arrays = [pa.array(c, t) for c, t in zip(columns, types)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *arrays],
                [id_col, "n_bytes", "n_tokens", "over_limit", "fitting_chars"],
            )

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        count,
        f"`{id_col}` {id_type}, n_bytes bigint, n_tokens bigint, over_limit boolean, fitting_chars bigint",
    )


def count_prefix_tokens(
    docs: DataFrame, model_path: str, ends_col: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: its id, ``ends_col`` (an array of prefix lengths in characters) and
    ``tokens``, the token count of each of these prefixes, from one encoding of the text.

    A length past the text's end counts the whole text, one below 1 nothing.  A NULL length has
    a NULL count, and a NULL array gives a NULL array.  A NULL text counts as empty.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(model_path)
        for batch in batches:
            rows = []
            for text, ends in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                text = text or ""
                table = counter.table(text) if ends else ([], [])
                rows.append(ends and [None if e is None else counter.tokens_before(e, text, table) for e in ends])
            tokens = pa.array(rows, pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), tokens], [id_col, ends_col, "tokens"])

    rows = docs.select(id_col, text_col, F.col(ends_col).cast("array<bigint>").alias(ends_col))
    id_type = docs.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(count, f"`{id_col}` {id_type}, `{ends_col}` array<bigint>, tokens array<bigint>")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of all documents against a context of 4,096 tokens, with the
    32,000-piece vocabulary in the folder that TOKENIZER_DIR names."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read_table(spark, root, "documents"), model, limit=4096)

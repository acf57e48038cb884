"""An interpolated modified Kneser-Ney bigram model over all words of a corpus.

Counting runs in Spark: each task folds its documents' word pairs into counts and packs
them by the second word's hash; one task per shard then adds them up.  A shard knows every
pair that ends in its words, so the words' counts and their numbers of different
predecessors come out of the same pass; a second, smaller pass gathers what follows each
word.  The model is kept as sorted hash arrays in files on shared storage, which scoring
workers map into memory: they read the pages they need and hold no copy of the model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.llm.hashing import mix, row_slices, text_bytes, word_hashes
from feedhouse.llm.tables import keep, read_table
from feedhouse.session import new_run_dir

SHARD_BYTES = 64 << 20  # of text whose pairs one task adds up

BEGIN, END = np.uint64(1), np.uint64(2)  # stand before the first and after the last word
PAIRS_PER_BLOCK = 4_000_000
TOP = np.uint64(0xFFF0000000000000)  # a pair's hash starts like its second word's hash

PACKED = "shard int, a binary, a_at binary, b binary, b_n binary, counts binary"


def tokens(buf: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each row's lower-cased words and one end, the token before each, and the offsets of
    the rows."""
    words, rows = word_hashes(buf, offsets, lower=True)
    rows = rows + np.arange(len(rows))
    out = np.full(rows[-1], END, np.uint64)
    is_word = np.ones(len(out), bool)
    is_word[rows[1:] - 1] = False
    out[is_word] = words
    before = np.empty_like(out)
    before[1:] = out[:-1]
    before[rows[:-1]] = BEGIN
    return out, before, rows


def pair_hashes(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    return (words & TOP) | (mix(before * np.uint64(0xD6E8FEB86659FD93) + words) & ~TOP)


def _shard(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).astype(np.int32)


def _least(x: np.ndarray) -> bytes:
    """Bytes of non-negative numbers in the narrowest type that holds them all."""
    return x.astype(np.min_scalar_type(int(x.max(initial=0)))).tobytes()


def _read(data: bytes, n: int) -> np.ndarray:
    return np.frombuffer(data, f"u{len(data) // n}").astype(np.int64) if n else np.zeros(0, np.int64)


def _sums(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """The different keys in ascending order, each with the sums of its values."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
    return keys[first], order[first], *(np.add.reduceat(v[order], first) if len(first) else v for v in values)


def _count_pairs(bits: int):
    """Packs the pairs of a task's documents by shard."""

    def pack(words, before, counts) -> Iterator[pa.RecordBatch]:
        keys, first, n = _sums(pair_hashes(before, words), counts)
        words, before = words[first], before[first]
        cuts = np.searchsorted(keys >> np.uint64(64 - bits), np.arange((1 << bits) + 1))
        rows = []
        for shard, (i, j) in enumerate(zip(cuts, cuts[1:])):
            if i < j:
                order = np.argsort(words[i:j], kind="stable") + i
                a, at = np.unique(before[order], return_inverse=True)
                b, b_n = np.unique(words[order], return_counts=True)
                rows.append((shard, a.tobytes(), _least(at), b.tobytes(), _least(b_n), _least(n[order])))
        yield _packed(rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, size = [], 0
        for batch in batches:
            buf, off = text_bytes(batch.column(0))
            for i, j in row_slices(off):
                words, before, _ = tokens(buf[off[i] : off[j]], off[i : j + 1] - off[i])
                keys, first, n = _sums(pair_hashes(before, words), np.ones(len(words), np.int64))
                kept.append((words[first], before[first], n))
                size += len(n)
                if size >= PAIRS_PER_BLOCK:
                    yield from pack(*map(np.concatenate, zip(*kept)))
                    kept, size = [], 0
        if kept:
            yield from pack(*map(np.concatenate, zip(*kept)))

    return run


def _packed(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.int32(), *[pa.binary()] * 5)
    names = [c.split()[0] for c in PACKED.split(", ")]
    columns = zip(*rows) if rows else [[]] * 6
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def _unpack(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    a, b = np.frombuffer(row["a"], np.uint64), np.frombuffer(row["b"], np.uint64)
    b_n = _read(row["b_n"], len(b))
    total = int(b_n.sum())
    return np.repeat(b, b_n), a[_read(row["a_at"], total)], _read(row["counts"], total)


def _by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[dict]]]:
    """The rows of each shard; they arrive sorted by shard."""
    shard, rows = None, []
    for batch in batches:
        for row in batch.to_pylist():
            if row["shard"] != shard and rows:
                yield shard, rows
                rows = []
            shard = row["shard"]
            rows.append(row)
    if rows:
        yield shard, rows


def _store(folder: str, name: str, *arrays: np.ndarray) -> None:
    """Write arrays one after the other; a repeated task writes the same file again."""
    fs, path = pafs.FileSystem.from_uri(folder)
    part = f"{path}/.{name}-{np.random.default_rng().integers(1 << 62)}"
    with fs.open_output_stream(part) as out:
        for a in arrays:
            out.write(np.ascontiguousarray(a).data if len(a) else b"")
    fs.move(part, f"{path}/{name}")


def _add_pairs(folder: str, bits: int):
    """Adds up a shard's pairs, stores them, and passes on how each word is followed.

    Rows out: packed ``a`` (words that stand before), with the number of different words
    of this shard that follow them once, twice and more often; and one row of totals.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, rows in _by_shard(batches):
            words, before, counts = map(np.concatenate, zip(*map(_unpack, rows)))
            keys, first, counts = _sums(pair_hashes(before, words), counts)
            words, before = words[first], before[first]
            _store(folder, f"pairs-{shard}", keys, counts.astype(np.uint32))
            word, _, n, kinds = _sums(words, counts, np.ones(len(words), np.int64))
            _store(folder, f"words-{shard}", word, n, kinds)
            totals = [np.bincount(np.minimum(x, 5), minlength=6)[1:5] for x in (counts, kinds)]
            totals = np.concatenate([*totals, [n.sum(), len(word), len(keys), n[word == END].sum()]])
            out = [(-1, b"", b"", b"", b"", totals.astype(np.int64).tobytes())]
            a, _, *classes = _sums(before, *((np.minimum(counts, 3) == k).astype(np.int64) for k in (1, 2, 3)))
            cuts = np.searchsorted(a >> np.uint64(64 - bits), np.arange((1 << bits) + 1))
            for to, (i, j) in enumerate(zip(cuts, cuts[1:])):
                if i < j:
                    out.append((to, a[i:j].tobytes(), *(_least(c[i:j]) for c in classes), b""))
            yield _packed(out)

    return run


def _add_followers(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, rows in _by_shard(batches):
            a = [np.frombuffer(r["a"], np.uint64) for r in rows]
            classes = [
                np.concatenate([_read(r[c], len(k)) for r, k in zip(rows, a)]) for c in ("a_at", "b", "b_n")
            ]
            a, _, *classes = _sums(np.concatenate(a), *classes)
            _store(folder, f"followers-{shard}", a, *classes)
            yield pa.RecordBatch.from_arrays([pa.array([shard], pa.int32())], ["shard"])

    return run


def discounts(n1: int, n2: int, n3: int, n4: int) -> np.ndarray:
    """The discounts of counts 0, 1, 2 and 3 or more, from how many entries have the
    counts 1 to 4.  Corpora too small to estimate one get half the count, at most 1.5."""
    y = n1 / (n1 + 2 * n2) if n1 else 0.5
    found = [1 - 2 * y * n2 / n1 if n1 else 0, 2 - 3 * y * n3 / n2 if n2 else 0, 3 - 4 * y * n4 / n3 if n3 else 0]
    return np.array([0.0, *(d if 0 < d < k else k / 2 for k, d in enumerate(found, 1))])


@dataclass
class BigramModel:
    """What scoring needs besides the arrays in ``folder``."""

    folder: str
    bits: int
    n_tokens: int
    n_words: int
    n_pairs: int
    n_texts: int
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    word_classes: np.ndarray
    _maps: dict = field(default_factory=dict, repr=False)

    def __getstate__(self):
        return self.__dict__ | {"_maps": {}}

    def _map(self, kind: str, shard: int, types: tuple[str, ...]) -> list[np.ndarray] | None:
        if (kind, shard) not in self._maps:
            fs, path = pafs.FileSystem.from_uri(self.folder)
            path = f"{path}/{kind}-{shard}"
            found = fs.get_file_info(path)
            if found.type == pafs.FileType.NotFound:
                self._maps[kind, shard] = None
            else:
                n = found.size // sum(np.dtype(t).itemsize for t in types)
                data = _mapped(fs, path)
                starts = np.cumsum([0, *(n * np.dtype(t).itemsize for t in types)])
                self._maps[kind, shard] = [data[s:e].view(t) for s, e, t in zip(starts, starts[1:], types)]
        return self._maps[kind, shard]

    def look_up(self, kind: str, keys: np.ndarray, types: tuple[str, ...]) -> list[np.ndarray]:
        """The stored numbers of ascending keys; 0 for unknown ones."""
        out = [np.zeros(len(keys), np.int64) for _ in types]
        cuts = np.searchsorted(keys >> np.uint64(64 - self.bits), np.arange((1 << self.bits) + 1))
        for shard, (i, j) in enumerate(zip(cuts, cuts[1:])):
            if i < j and (arrays := self._map(kind, shard, ("u8", *types))) is not None:
                at = np.searchsorted(arrays[0], keys[i:j])
                at[at == len(arrays[0])] = 0
                known = np.flatnonzero(arrays[0][at] == keys[i:j])
                for column, values in zip(out, arrays[1:]):
                    column[i + known] = values[at[known]]
        return out

    def score(self, words: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The model's log10 probability of each token after the one before it, and the
        token's count in training."""
        word, at = np.unique(words, return_inverse=True)
        counts, kinds = self.look_up("words", word, ("i8", "i8"))
        d = self.word_discounts
        rest = float(d[1:] @ self.word_classes) / max(self.n_pairs, 1) if self.n_pairs else 1.0
        lower = np.maximum(kinds - d[np.minimum(kinds, 3)], 0) / max(self.n_pairs, 1) + rest / (self.n_words + 1)

        prev, prev_at = np.unique(before, return_inverse=True)
        total = self.look_up("words", prev, ("i8", "i8"))[0]
        total[prev == BEGIN] = self.n_texts
        one, two, more = self.look_up("followers", prev, ("i8", "i8", "i8"))
        d = self.pair_discounts
        seen = total > 0
        left = np.where(seen, (d[1] * one + d[2] * two + d[3] * more) / np.maximum(total, 1), 1.0)

        pair, pair_at = np.unique(pair_hashes(before, words), return_inverse=True)
        n = self.look_up("pairs", pair, ("u4",))[0]
        higher = np.maximum(n - d[np.minimum(n, 3)], 0)[pair_at] / np.maximum(total, 1)[prev_at]
        return np.log10(higher + left[prev_at] * lower[at]), counts[at]


def _mapped(fs: pafs.FileSystem, path: str) -> np.ndarray:
    """A file as mapped bytes; one on a remote store is first copied to an unnamed local
    file, which goes away with the worker."""
    if isinstance(fs, pafs.LocalFileSystem):
        return np.memmap(path, np.uint8, "r")
    import shutil
    import tempfile

    with fs.open_input_stream(path) as source, tempfile.TemporaryFile() as copy:
        shutil.copyfileobj(source, copy)
        copy.flush()
        return np.memmap(copy, np.uint8, "r")


def shard_bits_for(texts: DataFrame, text_col: str = "text") -> int:
    """The shards that :func:`train` needs so that each counts SHARD_BYTES of text or less, from
    6 to 12 bits."""
    size = texts.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    return min(12, max(6, (-(-size // SHARD_BYTES) - 1).bit_length())) if size else 6


def train(texts: DataFrame, text_col: str = "text", shard_bits: int = 6) -> BigramModel:
    """Count a model from all rows of ``texts``.  A NULL text is an empty one: only its end
    is counted.  ``shard_bits`` (at most 12) sets the number of shards, each of which one
    task adds up; :func:`shard_bits_for` fits it to the texts."""
    spark = texts.sparkSession
    folder = new_run_dir(spark, "bigram-model")
    fs, path = pafs.FileSystem.from_uri(folder)
    fs.create_dir(path)
    packed = texts.select(text_col).mapInArrow(_count_pairs(shard_bits), PACKED)
    by_shard = packed.repartition(1 << shard_bits, "shard").sortWithinPartitions("shard")
    rows = keep(by_shard.mapInArrow(_add_pairs(folder, shard_bits), PACKED), "followers")
    followers = rows.where("shard >= 0").repartition(1 << shard_bits, "shard").sortWithinPartitions("shard")
    followers.mapInArrow(_add_followers(folder), "shard int").count()
    totals = rows.where("shard < 0").select("counts").collect()  # one row of 12 numbers per shard
    totals = sum((np.frombuffer(r[0], np.int64) for r in totals), np.zeros(12, np.int64))
    n_tokens, n_words, n_pairs, n_texts = map(int, totals[8:])
    w = totals[4:8]
    classes = np.array([w[0], w[1], n_words - w[0] - w[1]], float)
    return BigramModel(
        folder, shard_bits, n_tokens, n_words, n_pairs, n_texts,
        discounts(*map(int, totals[:4])), discounts(*map(int, w)), classes,
    )


def score_texts(
    docs: DataFrame, model: BigramModel, held_out: Column, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: ``held_out`` as given, ``n_tokens`` (words and one end),
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (log10
    probability under add-one word frequencies), ``score`` (under the model) and
    ``perplexity``.

    A NULL text is empty: one end.  Ids are passed through, NULL or repeated as they are.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = np.log10(model.n_tokens + model.n_words + 1)
        for batch in batches:
            buf, off = text_bytes(batch.column(2))
            parts = []
            for i, j in row_slices(off):
                words, before, rows = tokens(buf[off[i] : off[j]], off[i : j + 1] - off[i])
                score, counts = model.score(words, before)
                at = rows[:-1]
                parts.append((
                    np.diff(rows), np.add.reduceat((counts > 0).astype(np.int64), at),
                    np.add.reduceat(np.log10(counts + 1.0) - size, at), np.add.reduceat(score, at),
                ))
            n, known, base, score = map(np.concatenate, zip(*parts)) if parts else [np.zeros(0)] * 4
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), batch.column(1), pa.array(n, pa.int64()), pa.array(known, pa.int64()),
                    pa.array(np.full(len(n), model.n_tokens), pa.int64()), pa.array(base, pa.float64()),
                    pa.array(score, pa.float64()), pa.array(10.0 ** (-score / np.maximum(n, 1)), pa.float64()),
                ],
                [id_col, "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity"],
            )

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, held_out.alias("held_out"), text_col).mapInArrow(
        run,
        f"`{id_col}` {id_type}, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
        "base_score double, score double, perplexity double",
    )


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all documents under a model learned from six sevenths of them; the rest,
    chosen by a checksum of the id, is held out."""
    docs = read_table(spark, root, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7 == 2
    texts = docs.where(~held_out)
    return score_texts(docs, train(texts, shard_bits=shard_bits_for(texts)), held_out)

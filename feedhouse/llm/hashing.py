"""Vectorised 64-bit hashes of words and windows over Arrow text columns.

Every hash is a polynomial over random symbol values modulo 2**64.  With prefix sums
``S`` of ``value[i] * BASE**i`` the hash of any span ``[a, b)`` is
``(S[b] - S[a]) * BASE**-a``, so spans of any length cost one subtraction.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = np.uint64(0x9E3779B97F4A7C1B)  # odd, and 3 modulo 8: its powers repeat late
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))

SLICE_BYTES = 1 << 21
"""Text is hashed in slices of whole rows of about this size, which bounds memory."""

_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit values that spreads every input bit over the output."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * BASE)
LOWER_BYTE_VALUES = BYTE_VALUES.copy()
LOWER_BYTE_VALUES[65:91] = BYTE_VALUES[97:123]

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """``BASE**i`` and ``BASE**-i`` for i below ``n``."""
    if len(_powers[0]) < n:
        size = max(n, 2 * len(_powers[0]))
        for k, base in enumerate((BASE, INVERSE)):
            p = np.full(size, base, np.uint64)
            p[0] = 1
            _powers[k] = np.cumprod(p, dtype=np.uint64)
    return _powers[0][:n], _powers[1][:n]


def prefix_sums(values: np.ndarray) -> np.ndarray:
    s = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(len(values))[0], out=s[1:])
    return s


def symbol_values(symbols: np.ndarray) -> np.ndarray:
    """Values to hash: a random one for each byte; word hashes serve as they are."""
    return BYTE_VALUES[symbols] if symbols.dtype == np.uint8 else symbols


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the spans ``[start, end)``; equal spans have equal hashes wherever
    they stand."""
    return (sums[ends] - sums[starts]) * powers(len(sums))[1][starts]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string (UTF-8) or binary column and the offsets of its rows; NULL is
    empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    off = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    buf = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return buf[off[0] : off[-1]], off - off[0]


def row_slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges holding about ``limit`` symbols each; a longer row stands alone."""
    a, n = 0, len(offsets) - 1
    while a < n:
        b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + limit, side="right")) - 1)
        yield a, b
        a = b


def word_spans(buf: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words (runs of bytes other than ASCII white space) of all
    rows, and the offsets of each row's words among them."""
    inside = np.zeros(len(buf) + 2, bool)
    inside[1:-1] = ~SPACE[buf]
    edge = np.zeros(len(buf) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(
    buf: np.ndarray, offsets: np.ndarray, lower: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """One hash per word and the offsets of each row's words.  ``lower`` reads A-Z as
    a-z.  Works through long texts in blocks, so memory stays a few bytes per byte."""
    starts, ends, rows = word_spans(buf, offsets)
    out = np.empty(len(starts), np.uint64)
    table = LOWER_BYTE_VALUES if lower else BYTE_VALUES
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + SLICE_BYTES, side="right")))
        a = starts[i]
        sums = prefix_sums(table[buf[a : ends[j - 1]]])
        out[i:j] = span_hashes(sums, starts[i:j] - a, ends[i:j] - a)
        i = j
    return mix(out), rows


def row_numbers(offsets: np.ndarray) -> np.ndarray:
    """For each symbol, the number of its row."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The concatenated integer ranges ``start .. start + count - 1``."""
    ends = np.cumsum(counts)
    return np.repeat(starts - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)

"""Words of whole Arrow string columns at once, as positions and 64-bit hashes in numpy arrays.

A word's hash is a polynomial of its bytes modulo 2**64, taken from one running
sum over the column, so no Python object is made per word. Equal words have
equal hashes in every task; different words share one with a chance of about
2**-64 a pair.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1_000_000
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Everything in ASCII but letters and digits.
NOT_TERM = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit number over all its bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_codes() -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
    codes[65:91] = codes[97:123]  # A-Z count as a-z
    return codes


CODES = _byte_codes()
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i from 0 to n."""
    if base not in _powers or len(_powers[base]) <= n:
        factors = np.full(max(n, PIECE_BYTES) + 1, base, np.uint64)
        factors[0] = 1
        _powers[base] = np.cumprod(factors)
    return _powers[base]


class Words(NamedTuple):
    """Words of some texts: ``first[i]:first[i + 1]`` are those of text i; ``starts`` and ``ends`` are byte positions."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    sums: np.ndarray

    def hashes(self, longest: int | None = None) -> np.ndarray:
        """A hash of each word, or of its first ``longest`` bytes."""
        ends = self.ends if longest is None else np.minimum(self.ends, self.starts + longest)
        return mix((self.sums[ends] - self.sums[self.starts]) * powers(INVERSE, len(self.data))[self.starts])

    @property
    def text(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def split(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray) -> Words:
    """Words of the UTF-8 texts ``data[offsets[i]:offsets[i + 1]]``: longest runs of bytes that aren't separators."""
    inside = ~separators[data]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(opens)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.take(CODES, data, out=sums[1:])
    sums[1:] *= powers(BASE, len(data))[:len(data)]
    np.cumsum(sums, out=sums)
    return Words(data, offsets, starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets), sums)


def pieces(column: pa.Array, piece_bytes: int = PIECE_BYTES) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Row ranges of a string column with their bytes and offsets: ``piece_bytes`` at most, or one longer text. Null is empty."""
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + piece_bytes, "right")) - 1)
        yield slice(row, end), data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def runs(hashes: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``length`` words in a row and the text's first among them, like ``first``.

    A text of fewer words, but not none, has one run: all its words.
    """
    counts = np.diff(first)
    n = np.where(counts >= length, counts - length + 1, np.minimum(counts, 1))
    begin = np.concatenate([[0], np.cumsum(n)])
    at = np.arange(begin[-1]) + np.repeat(first[:-1] - begin[:-1], n)
    factor = powers(BASE, len(hashes))
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * factor[:len(hashes)], out=sums[1:])
    until = np.minimum(at + length, np.repeat(first[1:], n))
    return mix((sums[until] - sums[at]) * powers(INVERSE, len(hashes))[at] + (until - at).astype(np.uint64)), begin


def give_back() -> None:
    """Return freed memory to the system: Python workers wait for their next task with all they ever held."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU library has it
    if trim is not None:
        trim(0)


def batched(operate):
    """Turn a function of one Arrow batch into one of a partition's batches, for ``mapInArrow``."""
    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield from operate(batch)
        give_back()
    return over

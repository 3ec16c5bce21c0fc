"""Tokenising and hashing whole texts as raw UTF-8 bytes, many documents per numpy call.

An Arrow batch is cut at document borders into pieces of about a megabyte, so that the
temporary arrays stay in the CPU cache and memory stays bounded by the longest document.
Words are runs of bytes other than space and tab to carriage return. A null text counts as
an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20

SPACES = np.zeros(256, dtype=bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class Piece:
    """Some consecutive texts of a batch: rows ``lo`` to ``hi``, their bytes and borders."""

    def __init__(self, lo: int, hi: int, data: np.ndarray, edges: np.ndarray, gaps: np.ndarray = SPACES):
        self.lo, self.hi, self.data, self.edges = lo, hi, data, edges
        solid = ~gaps[data]
        before, after = np.empty_like(solid), np.empty_like(solid)
        before[1:], after[:-1] = solid[:-1], solid[1:]
        before[edges[:-1][edges[:-1] < data.size]] = False
        after[edges[1:][edges[1:] > 0] - 1] = False
        self.solid = solid
        self.starts = np.flatnonzero(solid & ~before)
        self.ends = np.flatnonzero(solid & ~after) + 1
        self.bounds = np.searchsorted(self.starts, edges)

    @property
    def rows(self) -> int:
        return self.hi - self.lo

    @property
    def n_words(self) -> np.ndarray:
        return np.diff(self.bounds)

    def of_words(self) -> np.ndarray:
        """The document, counted within the piece, of each word."""
        return np.repeat(np.arange(self.rows), self.n_words)

    def count(self, marked: np.ndarray) -> np.ndarray:
        """Per document, the bytes that ``marked`` (a boolean per byte) holds true."""
        total = np.concatenate([[0], np.cumsum(marked, dtype=np.int64)])
        return np.diff(total[self.edges])


def pieces(texts: pa.Array, lower: bool = False, limit: int = PIECE_BYTES,
           gaps: np.ndarray = SPACES) -> Iterator[Piece]:
    """Cut a column of texts into pieces of at most ``limit`` bytes, or of one document.

    ``lower`` turns A-Z into a-z; ``gaps`` marks the bytes that part words.
    """
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    held = texts.buffers()[2]
    data = np.frombuffer(held, dtype=np.uint8) if held is not None else np.empty(0, np.uint8)
    lo = 0
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + limit, "right")) - 1)
        part = data[offsets[lo]:offsets[hi]]
        yield Piece(lo, hi, LOWER[part] if lower else part, offsets[lo:hi + 1] - offsets[lo], gaps)
        lo = hi


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any few of them can serve as a bucket."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Hasher:
    """64-bit hashes of any byte span of a piece, from one running sum over its bytes.

    Equal byte strings have equal hashes wherever they lie. One object serves a task and
    keeps its tables of powers between pieces.
    """

    BASE = 0x9E3779B97F4A7C15

    def __init__(self):
        self.codes = mix(np.arange(1, 257, dtype=np.uint64))
        self.powers = self.inverses = np.ones(1, dtype=np.uint64)

    def _extend(self, n: int) -> None:
        if self.powers.size < n:
            n = max(n, PIECE_BYTES + 1)
            for name, base in (("powers", self.BASE), ("inverses", pow(self.BASE, -1, 1 << 64))):
                steps = np.full(n, base, dtype=np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))

    def running(self, data: np.ndarray) -> np.ndarray:
        """The running sum, one longer than ``data``, that :meth:`spans` takes."""
        return self.running_values(self.codes[data])

    def running_values(self, values: np.ndarray) -> np.ndarray:
        """The same for any 64-bit values in place of bytes."""
        self._extend(values.size + 1)
        out = np.zeros(values.size + 1, dtype=np.uint64)
        np.cumsum(values * self.powers[:values.size], out=out[1:])
        return out

    def spans(self, running: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the byte strings from ``starts`` to ``ends`` (exclusive)."""
        return mix((running[ends] - running[starts]) * self.inverses[starts])


def grams(words: np.ndarray, size: int) -> np.ndarray:
    """Order-sensitive hashes of each ``size`` consecutive word hashes; empty if too few."""
    n = words.size - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        out = out * np.uint64(0xD6E8FEB86659FD93) + words[k:k + n]
    return mix(out)


def gram_starts(bounds: np.ndarray, size: int) -> np.ndarray:
    """Of ``grams`` over a whole piece, a boolean for those that stay in one document."""
    n = int(bounds[-1]) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=bool)
    crossing = np.zeros(n + size, dtype=np.int64)
    for k in range(1, size):
        at = bounds[1:-1] - k
        crossing[at[(at >= 0) & (at < n)]] = 1
    return crossing[:n] == 0


def repeated(keys: np.ndarray) -> np.ndarray:
    """A boolean for each key that occurs more than once."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not twice.size:
        return np.zeros(keys.size, dtype=bool)
    at = np.minimum(np.searchsorted(twice, keys), twice.size - 1)
    return twice[at] == keys


def pack(x: np.ndarray) -> bytes:
    """An array as compressed bytes, with the bytes of equal rank side by side."""
    data = np.ascontiguousarray(np.ascontiguousarray(x).view(np.uint8).reshape(x.size, x.itemsize).T)
    return data.nbytes.to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def unpack(data: bytes, kind: type) -> np.ndarray:
    plain = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(plain, np.uint8).reshape(size, -1).T).view(kind).ravel()

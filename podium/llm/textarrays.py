"""NumPy views of Arrow text columns: byte blocks, words and hash tables.

The helpers look at a whole text column at once through its Arrow buffers, so
tasks spend their time in vectorised loops instead of one Python call a row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are handled together up to this many bytes; a longer text is a block of its own.
BLOCK_BYTES = 1 << 19
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD1342543DE82EF95


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offset of each row; nulls are empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw, bounds


def blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole rows of at most ``limit`` bytes: first row, end row, bytes, offsets from 0."""
    if not len(column):
        return
    raw, bounds = buffers(column)
    first = 0
    while first < len(column):
        end = int(np.searchsorted(bounds, bounds[first] + limit, side="right")) - 1
        end = min(max(end, first + 1), len(column))
        yield first, end, raw[bounds[first]:bounds[end]], bounds[first:end + 1] - bounds[first]
        first = end
    pa.default_memory_pool().release_unused()  # idle workers of an executor share its memory


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of every range, one range after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


def mix(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads them evenly."""
    values = (values ^ (values >> np.uint64(32))) * _MULTIPLIER
    values ^= values >> np.uint64(29)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


class Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            size = max(n, BLOCK_BYTES + 1)
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps))
        return self.up[:n], self.down[:n]


def prefix_sums(data: np.ndarray, powers: Powers, codes: np.ndarray) -> np.ndarray:
    """Running polynomial hash: the hash of [a, b) is (out[b] - out[a]) * down[a]."""
    up, _ = powers.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * up[:-1], out=sums[1:])
    return sums


def byte_codes(fold_case: bool) -> np.ndarray:
    """A fixed 64-bit code for every byte; with ``fold_case`` A-Z share those of a-z."""
    codes = mix(np.arange(1, 257, dtype=np.uint64))
    if fold_case:
        codes[65:91] = codes[97:123]
    return codes


_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def word_bounds(data: np.ndarray, offsets: np.ndarray,
                breaks: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each run of non-break bytes, and the first word of each row.

    Words never cross rows.  The third array has one entry more than there are
    rows, so row r owns the words from out[r] to out[r + 1].
    """
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(breaks[data], out=inside[1:-1])
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, powers: Powers,
                codes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word."""
    sums = prefix_sums(data, powers, codes)
    _, down = powers.upto(len(data) + 1)
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


class SortedHashes:
    """A sorted array of evenly spread 64-bit hashes with the start of each leading-bit range."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.append(hashes, np.uint64(0xFFFFFFFFFFFFFFFF))
        self.bits = np.uint64(64 - max(1, int(len(hashes)).bit_length() + 1))
        heads = (hashes >> self.bits).astype(np.int64)
        self.starts = np.searchsorted(heads, np.arange((1 << (64 - int(self.bits))) + 1)).astype(np.int32)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each hash in the array, or -1."""
        at = self.starts[(hashes >> self.bits).astype(np.int64)]
        found = self.hashes[at]
        behind = np.flatnonzero(found < hashes)
        while len(behind):
            at[behind] += 1
            behind = behind[self.hashes[at[behind]] < hashes[behind]]
        last = len(self.hashes) - 1
        return np.where((self.hashes[at] == hashes) & (at < last), at, -1)

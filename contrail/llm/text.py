"""Words of whole Arrow text columns as numpy arrays.

The helpers read a column's UTF-8 bytes in place, so a task handles millions
of words without a Python object for each of them. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE = 1 << 18  # bytes hashed at once; bounds the scratch memory
SLICE = 1 << 20  # text bytes a task works on at once, single longer texts aside

_random = np.random.Generator(np.random.PCG64(20_011))
_LETTERS = _random.integers(1, 2**63, (2, 256), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """Lookup table over the 256 byte values: True inside the closed ranges."""
    table = np.zeros(256, bool)
    for first, last in ranges:
        table[first:last + 1] = True
    return table


#: Everything but ASCII white space.
NOT_SPACE = ~byte_set((0x20, 0x20), (0x09, 0x0D))
#: Digits, lower-case letters and everything beyond ASCII.
WORD_BYTES = byte_set((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))
#: Lower-cases A-Z and leaves the other bytes.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about `size` text bytes each."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(column))
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
            stop = min(max(stop, start + 1), batch.num_rows)
            yield batch.slice(start, stop - start)
            start = stop
    pa.default_memory_pool().release_unused()  # Spark keeps the process for further tasks


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column, and the n + 1 offsets of its texts."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def spans(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the longest runs of `inside` bytes that stay in one
    text, and for each text the number of its first run (n + 1 numbers)."""
    n = len(data)
    mask = inside[data]
    bounds = offsets[offsets < n]
    opens = mask.copy()
    opens[1:] &= ~mask[:-1]
    opens[bounds] = mask[bounds]
    closes = mask.copy()
    closes[:-1] &= ~mask[1:]
    lasts = offsets[offsets > 0] - 1
    closes[lasts] = mask[lasts]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets)


def _power(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, PIECE + 1), base, np.uint64)
        table[0] = 1
        table = _powers[base] = np.cumprod(table, dtype=np.uint64)
    return table


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order; sorting is much faster here than hashing."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit over all others."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, kind: int = 0) -> np.ndarray:
    """A 64-bit hash of each byte run data[start:end]; equal runs are equal.
    The runs must not overlap. Kinds 0 and 1 are independent of each other."""
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        last = max(int(np.searchsorted(ends, starts[first] + PIECE, "right")), first + 1)
        at = int(starts[first])
        piece = data[at:int(ends[last - 1])]
        total = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_LETTERS[kind][piece] * _power(_BASE, len(piece))[:len(piece)], out=total[1:])
        a, b = starts[first:last] - at, ends[first:last] - at
        sums = (total[b] - total[a]) * _power(_BASE_INVERSE, len(piece))[a]
        out[first:last] = mix(sums + (b - a).astype(np.uint64))
        first = last
    return out


def window_hashes(words: np.ndarray, width: int, seed: int = 1) -> np.ndarray:
    """A 64-bit hash of each `width` consecutive numbers, by doubling."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    odd = np.uint64(_BASE ^ (seed * 0x5851F42D4C957F2D & (2**64 - 2)))
    power, size, out, covered = mix(words * odd), 1, None, 0
    while True:
        if width & size:
            part = power[covered:covered + n]
            out = part if out is None else mix(out * odd + part)
            covered += size
        if covered == width:
            return out
        power = mix(power[:-size] * odd + power[size:])
        size *= 2


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each `width` consecutive values."""
    n = len(values) - width + 1
    if n <= 0:
        return values[:0]
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:n], values[width - size:width - size + n])

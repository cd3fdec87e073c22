"""Hashed character n-grams of whole text columns."""

from __future__ import annotations

import numpy as np

from contrail.llm.text import LOWER, byte_set

#: Letters: lower-case ASCII and everything beyond ASCII; all else is a space.
LETTERS = byte_set((0x61, 0x7A), (0x80, 0xFF))
FOLDED = np.where(LETTERS[LOWER], LOWER, 0x20).astype(np.uint8)


def gram_codes(folded: np.ndarray, size: int, bits: int) -> np.ndarray:
    """A number below 2**bits for the `size` (at most 8) bytes from each place
    on; bytes after the end count as spaces."""
    padded = np.concatenate([folded, np.full(size, 0x20, np.uint8)])
    code = np.zeros(len(folded), np.uint64)
    for i in range(size):
        code |= padded[i:i + len(folded)].astype(np.uint64) << np.uint64(8 * i)
    code *= np.uint64(0x9E3779B97F4A7C15 + 2 * size)
    return (code >> np.uint64(64 - bits)).astype(np.int64)

"""Hashes of all windows of a symbol sequence, and a sparse choice of them, on numpy arrays.

The sequences of many documents lie behind each other in one flat array; callers mask
the windows that cross from one document into the next.
"""

from __future__ import annotations

import numpy as np

_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def mixed(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers."""
    values = (values ^ (values >> np.uint64(32))) * _B
    return (values ^ (values >> np.uint64(29))) * _A


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The hash of two windows side by side (or overlapping at a fixed distance)."""
    return mixed(left * _A + (right ^ (right >> np.uint64(31))))


def window_hashes(symbols: np.ndarray, length: int) -> np.ndarray:
    """The hash of the ``length`` symbols from every position on, by doubling; shorter by ``length - 1``.

    A polynomial in the symbols, which should be well mixed numbers themselves. The last
    step may overlap; the symbols in the overlap then count twice.
    """
    hashes, size = symbols, 1
    while size < length:
        step = min(size, length - size)
        if len(hashes) <= step:
            return hashes[:0]
        hashes = hashes[:-step] * np.uint64(pow(int(_A), step, 2**64)) + hashes[step:]
        size += step
    return mixed(hashes)


def lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of ``width`` values from every position on; shorter by ``width - 1``."""
    size = 1
    while size < width:
        step = min(size, width - size)
        values = np.minimum(values[:len(values) - step], values[step:]) if len(values) > step else values[:0]
        size += step
    return values


def window_starts(offsets: np.ndarray, length: int) -> np.ndarray:
    """Which positions start a window of ``length`` within their document; ``offsets`` bound the documents."""
    inside = np.zeros(offsets[-1] + 1, np.int32)
    sizes = np.diff(offsets)
    long = sizes >= length
    inside[offsets[:-1][long]] += 1
    inside[offsets[1:][long] - length + 1] -= 1
    return np.cumsum(inside[:-1]) > 0

"""Bit votes: the sum, over weighted hashes, of a vote for or against each fingerprint bit."""

from __future__ import annotations

import numpy as np

_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.float64)


def bit_totals(hashes: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
    """Total weight of the hashes that have each bit set.

    ``hashes`` is an array of unsigned 64-bit words, one row per hash; bit
    ``j`` of the result is bit ``j % 64`` of word ``j // 64``.  Every byte
    value is counted first, so the bits are summed over 256 values only.
    """
    found = np.ascontiguousarray(hashes, "<u8").view(np.uint8).reshape(len(hashes), -1)
    width = found.shape[1]
    places = found + np.arange(width, dtype=np.int64) * 256
    if weights is not None:
        weights = np.repeat(weights, width)
    return (np.bincount(places.ravel(), weights, 256 * width).reshape(width, 256) @ _BITS).ravel()

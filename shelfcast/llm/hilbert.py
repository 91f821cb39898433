"""Hilbert curve indexing, using the transform of Skilling (2004)."""

import numpy as np


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of integer coordinates in [0, 2^`bits`).

    Consecutive indices correspond to adjacent grid cells.
    """
    if points.shape[1] * bits > 63:
        raise ValueError("A key has at most 63 bits")
    axes = points.T.astype(np.int64)
    # From the most significant bit down, invert or swap the lower bits to give each sub-cube the same orientation.
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level) & 1 == 1
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
            axis ^= swap_mask

    # The interleaved bits are now the Gray code of the Hilbert index.
    keys = np.zeros(len(points), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | ((keys ^ (axis >> level)) & 1)
    return keys

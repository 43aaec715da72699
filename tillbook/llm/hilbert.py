"""Indices along a Hilbert curve, a space-filling curve that visits every grid cell in unit steps."""

import numpy as np


def hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of `coords`, using Skilling's transform (2004).

    Each coordinate must be below `2 ** bits`, and `bits` times the number of dimensions must not
    exceed 63.
    """
    axes = [axis.astype(np.int64) for axis in coords.T]
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level) & 1 == 1
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axis ^= swap_mask
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
    keys = np.zeros(len(coords), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            # Decode the interleaved bits as a Gray code: XOR each with the previous key bit.
            keys = keys << 1 | (keys ^ (axis >> level)) & 1
    return keys

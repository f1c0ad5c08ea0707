"""Places on a space-filling curve, which put similar vectors next to each other."""

from __future__ import annotations

import numpy as np


def hilbert_keys(places: np.ndarray, bits: int) -> np.ndarray:
    """Where grid cells lie on a Hilbert curve: cells that follow each other there are neighbours in the grid.

    ``places`` has a row per cell and a column per axis, with numbers of ``bits`` bits.
    """
    x = places.astype(np.int64).T.copy()
    # undo the turns and mirrorings of the curve in each cube, from the largest cubes to the smallest
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for axis in x:
            upper = (axis >> bit & 1).astype(bool)
            swap = np.where(upper, 0, (x[0] ^ axis) & below)
            x[0] ^= np.where(upper, below, swap)
            axis ^= swap
    # within a cube, its parts follow in Gray code
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turned = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= turned
    keys = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            keys = keys << 1 | (axis >> bit & 1)
    return keys

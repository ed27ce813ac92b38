"""Hilbert curve indexing. See Skilling, "Programming the Hilbert curve" (2004)."""

import numpy as np


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of ``cells``, given ``bits`` bits per coordinate.

    Consecutive indices correspond to adjacent cells. The coordinates may use at most 63 bits in total.
    """
    axes = np.array(cells.T, np.int64, order="C")
    if bits * len(axes) > 63:
        raise ValueError(f"{len(axes)} dimensions of {bits} bits don't fit one integer")
    # From the coarsest level down, rotate and reflect each sub-cube into the curve's base orientation.
    for level in range(bits - 1, 0, -1):
        low_bits_mask = (1 << level) - 1
        for axis in axes:
            in_upper_half = (axis >> level & 1).astype(bool)
            swap_mask = np.where(in_upper_half, 0, (axes[0] ^ axis) & low_bits_mask)
            axis ^= swap_mask
            axes[0] ^= np.where(in_upper_half, low_bits_mask, swap_mask)

    gray_code = np.zeros(len(cells), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            gray_code = gray_code << 1 | axis >> level & 1
    for shift in (1, 2, 4, 8, 16, 32):
        gray_code ^= gray_code >> shift
    return gray_code

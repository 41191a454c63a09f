"""Conversions between half-open index ranges and boolean masks."""

import numpy as np


def ranges_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Convert ranges to a mask of length ``size``. Ranges may be overlapping, empty, reversed or out of bounds."""
    starts = np.clip(starts, 0, size)
    ends = np.clip(ends, 0, size)
    non_empty = starts < ends
    deltas = np.bincount(starts[non_empty], minlength=size + 1) - np.bincount(
        ends[non_empty], minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def mask_to_ranges(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end indices of the maximal runs of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[0::2].copy(), boundaries[1::2].copy()

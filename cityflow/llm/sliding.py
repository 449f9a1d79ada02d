"""Sliding-window hashes and minima, computed in O(log width) array operations."""

from collections.abc import Callable

import numpy as np

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _reduce_windows(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:], current_width)
        current_width += step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray, reach: int) -> np.ndarray:
    return left * np.uint64(pow(int(MULTIPLIER), reach, 1 << 64)) + right


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Return a signed 64-bit polynomial hash of each window of `width` unsigned values. The high bits are best mixed."""
    return _reduce_windows(values * MULTIPLIER, width, _combine_hashes).view(np.int64)


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each window of `width` consecutive values."""
    return _reduce_windows(
        values, width, lambda left, right, _: np.minimum(left, right)
    )

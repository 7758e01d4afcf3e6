"""Consistent names for runs and pairs of symbols, so that equal stretches of text are parsed alike."""

from __future__ import annotations

import numpy as np

from tablekit.llm.arrays import joined, mix

_U = np.uint64
_FAR = 1 << 40
_STEP = _U(0xC2B2AE3D27D4EB4F)
_BACK = _U(pow(0xC2B2AE3D27D4EB4F, -1, 1 << 64))


def stretch_names(hashes: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """One name for the words of each stretch from ``low`` to before ``high``, the same wherever it stands."""
    powers = np.full(len(hashes) + 1, _STEP, np.uint64)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers[:-1], out=sums[1:])
    inverse = np.full(len(hashes) + 1, _BACK, np.uint64)
    inverse[0] = 1
    np.multiply.accumulate(inverse, out=inverse)
    return mix((sums[high] - sums[low]) * inverse[low] + (high - low).astype(np.uint64))


def parse(hashes: np.ndarray, first: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols of the texts after some rounds: their names, and the words from ``low`` to before ``high`` that decide them.

    First, runs of a word become one symbol.  In each round a hash of its name
    puts a symbol on the left or the right side, and each left symbol is joined
    with a right one behind it.  What becomes of a symbol so depends on its
    neighbours alone.  Text that repeats these deciding words holds the same
    symbol at the same place.  Symbols that depend on where a text begins or
    ends have limits far outside of it.
    """
    count = len(hashes)
    opens = np.zeros(count + 1, bool)
    opens[first] = True  # also the end
    starts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]) | opens[:-1])
    if not count:
        return hashes, starts, starts
    ends = np.append(starts[1:], count)
    names = np.where(ends - starts > 1, joined(hashes[starts], (ends - starts).astype(np.uint64)), hashes[starts])
    low, high = np.where(opens[starts], -_FAR, starts - 1), np.where(opens[ends], _FAR, ends + 1)
    opens = opens[starts]
    for number in range(1, rounds + 1):
        right = (mix(names + _U(number)) & _U(1)).astype(bool)
        pair = np.append(~right[:-1] & right[1:] & ~opens[1:], False)
        second = np.append(False, pair[:-1])
        closes = np.append(opens[1:], True)
        other = np.arange(len(names)) + np.where(right, -1, 1)
        other = np.clip(other, 0, len(names) - 1)
        edge = np.where(right, opens, closes)
        wide_low = np.where(edge & right, -_FAR, np.minimum(low, np.where(edge, low, low[other])))
        wide_high = np.where(edge & ~right, _FAR, np.maximum(high, np.where(edge, high, high[other])))
        names = np.where(pair, joined(names, np.append(names[1:], _U(0)), number), names)
        kept = ~second
        names, low, high, opens = names[kept], wide_low[kept], wide_high[kept], opens[kept]
    return names, low, high

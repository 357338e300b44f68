"""Exact search for integer blocks by number-theoretic transforms over numpy arrays.

A block stands again at some distance exactly if its squared differences there sum to zero. The sums
are taken modulo primes whose product exceeds the largest possible sum, so a sum is zero if and
only if it is zero modulo each of them.
"""

from __future__ import annotations

import numpy as np

#: Primes below 2**32 with roots of unity of order 2**27 and more, each with a generator.
PRIMES = ((3221225473, 5), (3489660929, 3), (2281701377, 3))
_powers: dict[tuple[int, int, int], np.ndarray] = {}


def mod(x: np.ndarray, p: int) -> np.ndarray:
    """``x % p``; numpy vectorises division by a constant, but not the remainder."""
    return x - x // np.uint64(p) * np.uint64(p)


def powers(base: int, n: int, p: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo ``p``."""
    if (base, n, p) not in _powers:
        out = np.ones(1, dtype=np.uint64)
        while len(out) < n:
            out = np.concatenate([out, mod(out * np.uint64(pow(base, len(out), p)), p)])
        _powers[base, n, p] = out[:n]
    return _powers[base, n, p]


def _less(x: np.ndarray, p: int) -> np.ndarray:
    """``x % p`` for ``x`` below ``2 * p``: unsigned numbers below ``p`` wrap around to very large ones."""
    return np.minimum(x, x - np.uint64(p))


def _forward(x: np.ndarray, p: int, generator: int) -> np.ndarray:
    """The transform of every column, in bit-reversed order."""
    size, columns = x.shape
    half = size // 2
    while half:
        a, b = np.moveaxis(x.reshape(-1, 2, half, columns), 1, 0)
        turn = powers(pow(generator, (p - 1) // (2 * half), p), half, p)[:, None]
        x = np.empty((size // (2 * half), 2, half, columns), dtype=np.uint64)
        x[:, 0] = _less(a + b, p)
        x[:, 1] = mod(_less(a + np.uint64(p) - b, p) * turn, p)
        half //= 2
    return x.reshape(size, columns)


def _backward(x: np.ndarray, p: int, generator: int) -> np.ndarray:
    """Undoes ``_forward``."""
    size, columns = x.shape
    half = 1
    while half < size:
        a, b = np.moveaxis(x.reshape(-1, 2, half, columns), 1, 0)
        b = mod(b * powers(pow(generator, (1 - p) // (2 * half), p), half, p)[:, None], p)
        x = np.empty((size // (2 * half), 2, half, columns), dtype=np.uint64)
        x[:, 0], x[:, 1] = _less(a + b, p), _less(a + np.uint64(p) - b, p)
        half *= 2
    return mod(x.reshape(size, columns) * np.uint64(pow(size, -1, p)), p)


def zero_distances(values: np.ndarray, starts: np.ndarray, block: int, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the ``block`` values from any of ``starts`` stand again ``low`` to ``high - 1`` further on.

    Returns the places in ``starts`` and the distances. ``values`` are at least 0, and nothing stands behind their end.
    """
    none = int(values.max()) + 1
    width = high - low + block - 1
    # Sums that wrap around this size fall on places before the first distance.
    size = 1 << (width - 1).bit_length()
    ends = np.concatenate([values, np.full(high + block, none, dtype=values.dtype)]).astype(np.uint64)
    which = np.arange(len(starts))
    found = np.ones((high - low, len(starts)), dtype=bool)
    product = 1
    for p, generator in PRIMES:
        at = starts[which]
        pattern = np.zeros((size, len(at)), dtype=np.uint64)
        pattern[:block] = ends[at + np.arange(block - 1, -1, -1)[:, None]]
        window = np.zeros_like(pattern)
        window[:width] = ends[at + np.arange(low, low + width)[:, None]]
        both = _backward(mod(_forward(pattern, p, generator) * _forward(window, p, generator), p), p, generator)
        squares = np.concatenate([[np.uint64(0)], np.cumsum(mod(ends * ends, p))])
        shifted = at + np.arange(low, high)[:, None]
        total = mod(squares[at + block] - squares[at], p) + mod(squares[shifted + block] - squares[shifted], p)
        found &= mod(total + np.uint64(2) * (np.uint64(p) - both[block - 1 : block - 1 + high - low]), p) == 0
        product *= p
        # Most blocks stand nowhere else: the other primes need not look at them.
        some = found.any(axis=0)
        which, found = which[some], found[:, some]
        if product > block * none * none or not len(which):
            shift, column = np.nonzero(found)
            return which[column], shift + low
    raise ValueError(f"blocks of {block} values up to {none} are too large to compare exactly")

"""Pattern matching of integer blocks in windows by sum of squared differences (Clifford and Clifford, 2007).

The cross terms of the sums form a convolution, computed exactly with number-theoretic transforms (NTT). Unlike a
floating-point FFT, an NTT never rounds a small sum to zero or a zero to a nonzero value.
"""

from __future__ import annotations

import numpy as np

# Prime modulus -> primitive root. Products fit in 64 bits, and each prime supports transforms of up to 2**27 values.
PRIMITIVE_ROOTS = {3 * 2**30 + 1: 5, 13 * 2**28 + 1: 3, 29 * 2**27 + 1: 3}


def _reduce_mod(values: np.ndarray, prime: int) -> np.ndarray:
    """Return ``values % prime``. In NumPy, division by a constant is several times faster than modulo."""
    return values - values // prime * prime


def _mod_powers(base: int, count: int, prime: int) -> np.ndarray:
    powers = np.ones(1, np.uint64)
    while len(powers) < count:
        powers = np.concatenate(
            (powers, _reduce_mod(powers * pow(base, len(powers), prime), prime))
        )
    return powers


def transform(columns: np.ndarray, root: int, prime: int) -> np.ndarray:
    """Compute the NTT of each column. ``root`` must be a root of unity whose order equals the column length."""
    size, num_columns = columns.shape
    powers = _mod_powers(root, size // 2, prime)
    values = columns.reshape(1, size, num_columns)
    while half := values.shape[1] // 2:
        even = values[:, :half]
        odd = _reduce_mod(values[:, half:] * powers[::half, None, None], prime)
        values = np.concatenate((even + odd, even + prime - odd))
        values = np.minimum(values, values - prime)
    return values.reshape(size, num_columns)


def squared_differences(
    blocks: np.ndarray, windows: np.ndarray, prime: int
) -> np.ndarray:
    """Compute the sum of squared differences, modulo ``prime``, for each block at every shift within its window.

    Blocks and windows are the columns of unsigned matrices. The result has one row per shift.
    """
    block_len, window_len = len(blocks), len(windows)
    size = 1 << (window_len - 1).bit_length()
    root = pow(PRIMITIVE_ROOTS[prime], (prime - 1) // size, prime)

    def padded_ntt(columns: np.ndarray) -> np.ndarray:
        return transform(
            np.pad(columns, ((0, size - len(columns)), (0, 0))), root, prime
        )

    products = transform(
        _reduce_mod(padded_ntt(blocks[::-1]) * padded_ntt(windows), prime),
        pow(root, -1, prime),
        prime,
    )
    cross_terms = _reduce_mod(
        products[block_len - 1 : window_len] * (-2 * pow(size, -1, prime) % prime),
        prime,
    )
    prefix_sums = np.cumsum(
        np.pad(_reduce_mod(windows * windows, prime), ((1, 0), (0, 0))), axis=0
    )
    square_terms = (
        _reduce_mod(blocks * blocks, prime).sum(axis=0)
        + prefix_sums[block_len:]
        - prefix_sums[:-block_len]
    )
    return _reduce_mod(square_terms + cross_terms, prime)


def occurrences(
    blocks: np.ndarray, windows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shift and block index of every exact match of a block within its window.

    Values must be below 2**31. A sum is exactly 0 if it is divisible by primes whose product exceeds its upper bound.
    """
    blocks = blocks.astype(np.uint64)
    windows = windows.astype(np.uint64)
    max_sum = len(blocks) * int(max(blocks.max(), windows.max())) ** 2
    modulus = 1
    is_zero = np.ones((len(windows) - len(blocks) + 1, blocks.shape[1]), bool)
    for prime in PRIMITIVE_ROOTS:
        candidates = np.flatnonzero(is_zero.any(axis=0))
        if modulus > max_sum or not len(candidates):
            break
        is_zero[:, candidates] &= (
            squared_differences(
                blocks.take(candidates, 1), windows.take(candidates, 1), prime
            )
            == 0
        )
        modulus *= prime
    return np.nonzero(is_zero)

"""Keyed permutations of ``range(size)``: a Feistel network with cycle-walking (Black and Rogaway, 2002).

The network permutes integers of an even bit width. A result of ``size`` or more is fed through it
again until it is in range, which takes fewer than four iterations on average.
"""

import hashlib
from collections.abc import Callable, Iterable

import numpy as np

ROUNDS = 10


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective mixing function to unsigned 64-bit integers."""
    # The shifts and multipliers come from the SplitMix64 finaliser.
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def shuffle(
    indices: np.ndarray, size: int, key: str, inverse: bool = False
) -> np.ndarray:
    """Map ``indices`` through a pseudorandom permutation of ``range(size)``. Fast, but not cryptographically secure."""
    round_keys = np.frombuffer(
        hashlib.shake_128(key.encode()).digest(8 * ROUNDS), "<u8"
    )
    permuted = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while pending.size:
        permuted[pending] = _feistel_network(
            permuted[pending],
            size,
            lambda i, half: mix64(half ^ round_keys[i]),
            inverse,
        )
        pending = pending[permuted[pending] >= size]
    return permuted.astype(np.int64)


def permute_index(
    index: int, size: int, key: bytes, tweak: str, inverse: bool = False
) -> int:
    """Map ``index`` through the secret permutation of ``range(size)`` determined by ``key`` and ``tweak``.

    The round function is keyed BLAKE2b, so ``size`` may have up to 1,024 bits.
    """
    keyed_hash = hashlib.blake2b(
        f"{size}:{tweak}".encode(errors="surrogatepass"),
        key=hashlib.blake2b(key).digest(),
    )

    def round_fn(round_index: int, half: int) -> int:
        state = keyed_hash.copy()
        state.update(b":%d:%d" % (round_index, half))
        return int.from_bytes(state.digest())

    while True:
        index = _feistel_network(index, size, round_fn, inverse)
        if index < size:
            return index


def _feistel_network[Number: (int, np.ndarray)](
    value: Number, size: int, round_fn: Callable[[int, Number], Number], inverse: bool
) -> Number:
    half_bits = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half_bits) - 1
    rounds: Iterable[int] = reversed(range(ROUNDS)) if inverse else range(ROUNDS)
    left, right = value >> half_bits, value & mask
    for round_index in rounds:
        left, right = right, left ^ (round_fn(round_index, right) & mask)
    return (right << half_bits) | left

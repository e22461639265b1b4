"""Golomb coding for sorted, uniformly distributed integers.

Each delta is divided by a power of two near the mean delta. The remainders are stored first, in
binary, followed by the quotients, in unary, so that decoding both sections can be vectorized.
"""

import numpy as np


def _remainder_bits(count: int, upper_bound: int) -> int:
    return max(upper_bound // max(count, 1), 1).bit_length() - 1


def encode(values: np.ndarray, upper_bound: int) -> bytes:
    """Encode ascending integers below ``upper_bound``.

    Each value takes about ``log2(upper_bound / len(values)) + 1.5`` bits.
    """
    num_bits = _remainder_bits(len(values), upper_bound)
    deltas = np.diff(values, prepend=0)
    remainders = ((deltas[:, None] >> np.arange(num_bits)) & 1).astype(bool)
    unary_lengths = (deltas >> num_bits) + 1
    quotients = np.zeros(unary_lengths.sum(), bool)
    quotients[np.cumsum(unary_lengths) - 1] = True
    return np.packbits(np.concatenate([remainders.ravel(), quotients])).tobytes()


def decode(encoded: bytes, count: int, upper_bound: int) -> np.ndarray:
    """Decode ``count`` integers from the output of ``encode``."""
    num_bits = _remainder_bits(count, upper_bound)
    bitstream = np.unpackbits(np.frombuffer(encoded, np.uint8))
    remainders = bitstream[: count * num_bits].reshape(count, num_bits) @ (
        1 << np.arange(num_bits)
    )
    quotients = np.diff(np.flatnonzero(bitstream[count * num_bits :]), prepend=-1) - 1
    return np.cumsum((quotients << num_bits) + remainders)

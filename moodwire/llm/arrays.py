"""NumPy and Arrow steps that several operators take inside their tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# An odd multiplier whose bits look random: 2^64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of unsigned 64-bit integers."""
    mixed = values * GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(32)
    mixed *= GOLDEN_RATIO_64
    return mixed


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """The indices at which a run of equal rows begins."""
    starts = np.ones(len(columns[0]), bool)
    starts[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return np.flatnonzero(starts)


def concatenated_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``lengths[i]`` consecutive integers from ``starts[i]``, for one ``i`` after another."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows, so that each holds at most ``size`` bytes of text and one row."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).to_numpy()
        starts = run_starts((np.cumsum(lengths) - lengths) // size)
        for start, stop in pairwise([*starts, len(batch)]):
            yield batch.slice(start, stop - start)

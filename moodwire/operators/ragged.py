"""A batch of variable-length sequences as two numpy arrays, for use inside tasks."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class Ragged:
    """A ragged array stored as concatenated ``values`` and per-sequence ``lengths``."""

    values: np.ndarray
    lengths: np.ndarray

    @classmethod
    def from_arrow(cls, list_array: pa.ListArray) -> "Ragged":
        """Create a ragged array from an Arrow column of non-null numeric lists."""
        return cls(
            list_array.flatten().to_numpy(), list_array.value_lengths().to_numpy()
        )

    @classmethod
    def from_matrix(cls, matrix: np.ndarray) -> "Ragged":
        """Create a ragged array with one sequence per matrix row."""
        return cls(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array. Each element must be a single number."""
        offsets = np.concatenate([[0], self.ends]).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, self.values.ravel())

    @property
    def ends(self) -> np.ndarray:
        """The exclusive end offset of each sequence in ``values``."""
        return np.cumsum(self.lengths)

    def last(self, n: int) -> "Ragged":
        """Return the last ``n`` elements of each sequence."""
        distance_to_end = np.repeat(self.ends, self.lengths) - np.arange(
            len(self.values)
        )
        return Ragged(self.values[distance_to_end <= n], np.minimum(self.lengths, n))

    def sums(self) -> np.ndarray:
        """Sum each sequence. Each result is independent of the rest of the batch."""
        sums = np.zeros((len(self.lengths), *self.values.shape[1:]), self.values.dtype)
        non_empty = self.lengths > 0
        sums[non_empty] = np.add.reduceat(
            self.values, (self.ends - self.lengths)[non_empty]
        )
        return sums

    def totals_per_id(self, weights: np.ndarray, num_ids: int) -> np.ndarray:
        """For each id, sum the per-sequence ``weights`` rows over all its occurrences.

        The elements must be ids below ``num_ids``.
        """
        columns = (np.repeat(column, self.lengths) for column in weights.T)
        return np.stack(
            [np.bincount(self.values, column, num_ids) for column in columns], axis=1
        )

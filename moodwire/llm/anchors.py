"""Sample the suffixes to sort using minimizers, so each copy of a repeated window contains one.

See Roberts et al., "Reducing Storage Requirements for Biological Sequence Comparison" (2004). A
window's *anchor* is the start of its minimizer: the n-gram (fixed-length substring) with the
smallest hash. It depends only on the window's bytes, so identical windows have their anchors at the
same offset, and adjacent windows usually share an anchor.
"""

from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from moodwire.llm.arrays import GOLDEN_RATIO_64, run_starts, mix64

# Pack an n-gram's hash and position into one integer so the leftmost n-gram wins hash ties.
_POSITION_BITS = np.uint64(20)
_POSITION_MASK = (np.uint64(1) << _POSITION_BITS) - np.uint64(1)

MAX_BYTES = 1 << int(_POSITION_BITS)


class Anchors(NamedTuple):
    """Parallel arrays of each anchor's position, n-gram hash and the byte range of its windows."""

    position: np.ndarray
    gram: np.ndarray
    start: np.ndarray
    end: np.ndarray


def _gram_hashes(data: np.ndarray, gram_length: int) -> np.ndarray:
    covered = 8 if gram_length >= 8 else 1
    words = sliding_window_view(data, 8).view("<u8")[:, 0] if gram_length >= 8 else data
    hashes = mix64(words.astype(np.uint64))
    while covered < gram_length:
        step = min(covered, gram_length - covered)
        hashes = (
            hashes[:-step] * (GOLDEN_RATIO_64 + np.uint64(2 * covered)) + hashes[step:]
        )
        covered += step
    return hashes


def _window_minimizers(data: np.ndarray, gram_length: int, width: int) -> np.ndarray:
    """Return the packed hash and position of each window's minimizer."""
    minimizers = _gram_hashes(data, gram_length)
    minimizers &= ~_POSITION_MASK
    minimizers |= np.arange(len(minimizers), dtype=np.uint64)
    covered = 1
    grams_per_window = width - gram_length + 1
    while covered < grams_per_window:
        step = min(covered, grams_per_window - covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered += step
    return minimizers


@dataclass(frozen=True)
class AnchorRule:
    """Anchor selection for windows of ``width`` bytes.

    ``crowded`` is a sorted array of hot n-gram hashes. A window with a hot minimizer falls back to
    the next n-gram length. Longer n-grams extend past the shared passage into differing text, which
    reduces skew.
    """

    width: int
    crowded: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    @property
    def gram_lengths(self) -> list[int]:
        """The n-gram lengths to try, in ascending order up to the full window width."""
        return sorted(
            {max(1, self.width * percent // 100) for percent in (16, 50, 80, 95, 100)}
        )

    def find(self, data: np.ndarray, is_valid: np.ndarray) -> Anchors:
        """Find the anchors of valid windows in ``data``, which must not exceed ``MAX_BYTES``."""
        min_length, *fallback_lengths = self.gram_lengths
        minimizers = _window_minimizers(data, min_length, self.width)
        for gram_length in fallback_lengths if len(self.crowded) else ():
            starts = run_starts(minimizers)
            hashes = (minimizers[starts] >> _POSITION_BITS).view(np.int64)
            is_hot = (
                self.crowded.take(self.crowded.searchsorted(hashes), mode="clip")
                == hashes
            )
            if not is_hot.any():
                break
            hot_mask = is_hot.repeat(np.diff(starts, append=len(minimizers)))
            minimizers[hot_mask] = _window_minimizers(data, gram_length, self.width)[
                hot_mask
            ]
        starts = run_starts(minimizers, is_valid)
        ends = np.append(starts[1:], len(minimizers)) - 1 + self.width
        starts, ends = starts[is_valid[starts]], ends[is_valid[starts]]
        positions = minimizers[starts] & _POSITION_MASK
        hashes = minimizers[starts] >> _POSITION_BITS
        return Anchors(positions.view(np.int64), hashes.view(np.int64), starts, ends)

"""Sorted runs of byte strings: sorting, front coding, and merging with a loser tree.

See Bingmann, Sanders and Schimek, "Communication-Efficient String Sorting" (2020).
"""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np

# An offset-value code describes a string relative to a smaller one as a single integer: their
# longest common prefix (LCP) length in the high bits, and the next byte, inverted, in the low bits.
# A higher code sorts earlier.
_BYTE_BITS = 9
_END_OF_STRING = 256
_EXHAUSTED = -1


class FrontCoded(NamedTuple):
    """Sorted strings, each stored as its LCP length with the previous one plus the remainder."""

    shared: list[int]
    tails: list[bytes]

    def decode(self) -> list[bytes]:
        """Reconstruct the full strings."""
        entries = zip(self.shared, self.tails)
        return list(
            accumulate(
                entries, lambda prev, entry: prev[: entry[0]] + entry[1], initial=b""
            )
        )[1:]


def sorted_order(strings: Sequence[bytes]) -> np.ndarray:
    """Return the indices that sort the strings in byte order."""
    return np.array(sorted(range(len(strings)), key=strings.__getitem__), np.intp)


def common_prefix_lengths(strings: Sequence[bytes]) -> np.ndarray:
    """Return each string's LCP length with the previous string, or 0 for the first."""
    lengths = np.fromiter(map(len, strings), np.int64, len(strings))
    num_columns = lengths.max(initial=0) + 1
    matrix = (
        np.array(strings, f"S{num_columns}").view(np.uint8).reshape(-1, num_columns)
    )
    mismatches = matrix[1:] != matrix[:-1]
    mismatches[np.arange(len(mismatches)), np.minimum(lengths[1:], lengths[:-1])] = True
    lcps = np.zeros(len(strings), np.int64)
    lcps[1:] = mismatches.argmax(axis=1)
    return lcps


class LoserTree:
    """A tournament tree that merges front-coded runs without comparing bytes known to be equal.

    Each node holds the loser of its match, whose offset-value code (in ``_standings``) is relative
    to the winner. Along the path of the last emitted string, all codes are relative to that string,
    as is the front coding of its successor. Most matches therefore need only an integer comparison.
    Bytes are compared only when codes tie, starting after the known prefix, so the runs are never
    decoded.
    """

    def __init__(self, runs: Sequence[FrontCoded]):
        self._omitted: list[int] = []
        self._tails: list[bytes] = []
        self._standings: list[int] = []
        winners = [0] * len(runs)
        for run in runs:
            winners.append(len(self._tails))
            self._omitted += [*run.shared, 0]
            self._tails += [*run.tails, b""]
            self._standings += [
                lcp << _BYTE_BITS | (255 - tail[0] if tail else _END_OF_STRING)
                for lcp, tail in zip(*run)
            ] + [_EXHAUSTED]
        self._run_of = np.arange(len(runs)).repeat([len(run.tails) + 1 for run in runs])
        self._losers = [0] * len(runs)
        for node in range(len(runs) - 1, 0, -1):
            winners[node], self._losers[node] = self._play(
                winners[2 * node], winners[2 * node + 1]
            )
        self._first = winners[1]

    def _play(self, left: int, right: int) -> tuple[int, int]:
        """Return ``(winner, loser)``, leaving the loser's code relative to the winner."""
        codes = self._standings
        code = codes[left]
        if code != codes[right] or code & _END_OF_STRING:
            return (left, right) if code >= codes[right] else (right, left)
        known_lcp = (code >> _BYTE_BITS) + 1
        left_tail = self._tails[left][known_lcp - self._omitted[left] :]
        right_tail = self._tails[right][known_lcp - self._omitted[right] :]
        if right_tail < left_tail:
            left, right, left_tail, right_tail = right, left, right_tail, left_tail
        tail_lcp = 0
        if right_tail.startswith(left_tail):
            tail_lcp = len(left_tail)
        else:
            while left_tail[tail_lcp] == right_tail[tail_lcp]:
                tail_lcp += 1
        next_byte = (
            255 - right_tail[tail_lcp] if tail_lcp < len(right_tail) else _END_OF_STRING
        )
        codes[right] = (known_lcp + tail_lcp) << _BYTE_BITS | next_byte
        return left, right

    def merge(self) -> tuple[np.ndarray, FrontCoded]:
        """Return the sort order, as indices into the concatenated runs, and the merged run."""
        codes = self._standings
        losers = self._losers
        compare = self._play
        parents = ((self._run_of + len(losers)) // 2).tolist()
        winner, emitted = self._first, []
        while codes[winner] != _EXHAUSTED:
            emitted.append(winner)
            winner += 1
            code, node = codes[winner], parents[winner]
            while node:
                opponent = losers[node]
                if codes[opponent] > code:
                    winner, losers[node], code = opponent, winner, codes[opponent]
                elif codes[opponent] == code:
                    winner, losers[node] = compare(winner, opponent)
                node >>= 1
        lcps = [codes[index] >> _BYTE_BITS for index in emitted]
        tails = [
            self._tails[index][lcp - self._omitted[index] :]
            for index, lcp in zip(emitted, lcps)
        ]
        order = np.array(emitted, np.intp)
        return order - self._run_of[order], FrontCoded(lcps, tails)

"""Tokenize batches of texts into words (runs of letters in one script) and hash their features."""

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from moodwire.llm.arrays import run_starts, mix64

# Inclusive code point ranges of each script's Unicode blocks. Other letters map to OTHER_SCRIPT.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02FF), (0x1E00, 0x1EFF), (0x2C60, 0x2C7F), (0xA720, 0xA7FF)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F), (0xA640, 0xA69F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Syriac": [(0x0700, 0x074F)],
    "Thaana": [(0x0780, 0x07BF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Oriya": [(0x0B00, 0x0B7F)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF), (0x1C90, 0x1CBF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Mongolian": [(0x1800, 0x18AF)],
    "Tifinagh": [(0x2D30, 0x2D7F)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF)],
}
NO_LETTER = 0
OTHER_SCRIPT = len(SCRIPT_RANGES) + 1
NUM_SCRIPTS = OTHER_SCRIPT + 1

_MARK = 255
_CODE_BITS = np.uint64(21)


def _classify_code_points(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the script and lowercase form of each code point.

    Combining marks inherit the script of the preceding character.
    """
    distinct = np.flatnonzero(np.bincount(code_points))
    characters = list(map(chr, distinct.tolist()))
    categories = np.array(
        [unicodedata.category(character)[0] for character in characters]
    )
    script_ids = np.full(len(distinct), OTHER_SCRIPT)
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), 1):
        for first, last in ranges:
            script_ids[(first <= distinct) & (distinct <= last)] = script_id
    script_map = np.zeros(distinct[-1] + 1, np.uint8)
    lower_map = np.zeros(distinct[-1] + 1, np.uint64)
    script_map[distinct] = np.select(
        [categories == "L", categories == "M"], [script_ids, _MARK], NO_LETTER
    )
    lower_map[distinct] = [ord(character.lower()[0]) for character in characters]
    lower_map[script_map == NO_LETTER] = 0
    scripts = script_map.take(code_points)
    if (categories == "M").any():
        scripts = scripts[
            np.maximum.accumulate(np.arange(len(code_points)) * (scripts != _MARK))
        ]
    return scripts, lower_map.take(code_points)


@dataclass(frozen=True)
class Words:
    """Parallel arrays of each word's text index, offset and length in code points, and script.

    ``trigrams`` holds the hash of the trigram centred on each letter, concatenated in word order.
    ``first`` holds the index of each word's first trigram.
    """

    text: np.ndarray
    start: np.ndarray
    length: np.ndarray
    script: np.ndarray
    first: np.ndarray
    trigrams: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> "Words":
        """Tokenize the texts into words, ignoring case."""
        joined = " " + " ".join(texts) + " "
        scripts, lower = _classify_code_points(
            np.frombuffer(joined.encode("utf-32-le"), "<u4").astype(np.intp)
        )
        bounds = run_starts(scripts)
        word_runs = np.flatnonzero(scripts[bounds] != NO_LETTER)
        starts = bounds[word_runs]
        lengths = bounds[word_runs + 1] - bounds[word_runs]
        packed = (lower[:-2] << _CODE_BITS | lower[1:-1]) << _CODE_BITS | lower[2:]
        trigrams = mix64(packed[scripts[1:-1] != NO_LETTER])
        offsets = np.cumsum([1, *(len(text) + 1 for text in texts)])
        text_idx = np.arange(len(texts)).repeat(np.diff(starts.searchsorted(offsets)))
        first = np.cumsum(lengths) - lengths
        return cls(
            text_idx,
            starts - offsets[text_idx],
            lengths,
            scripts[starts],
            first,
            trigrams,
        )

    def hashes(self, stem_lengths: Sequence[int] = ()) -> tuple[np.ndarray, np.ndarray]:
        """Return text indices and hashes for all words, then for prefixes of the given lengths."""
        sums = np.cumulative_sum(self.trigrams, include_initial=True)
        text_indices = [self.text]
        hashes = [sums[self.first + self.length] - sums[self.first]]
        for stem_length in stem_lengths:
            eligible_words = np.flatnonzero(self.length >= stem_length)
            first = self.first[eligible_words]
            text_indices.append(self.text[eligible_words])
            hashes.append(sums[first + stem_length - 1] - sums[first])
        return np.concatenate(text_indices), np.concatenate(hashes)


def hash_slots(hashes: np.ndarray, slot_bits: int) -> np.ndarray:
    """Map hashes to indices into a table of ``2 ** slot_bits`` entries."""
    return (hashes >> np.uint64(64 - slot_bits)).view(np.int64)

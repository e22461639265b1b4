"""Encode texts as token IDs using a saved ``tokenizers`` file."""

import os
import string
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from itertools import batched, chain
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from moodwire.operators.ragged import Ragged

# Characters unaffected by normalization. The apostrophe is excluded because it can start a word.
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)])))
_PUNCTUATION = string.punctuation.replace("'", "")

_WORDS_PER_CALL = 4096
_WORDS_PER_TEXT = 32


@dataclass
class TextEncoder:
    """A tokenizer that is serialized as its JSON definition and built lazily on first use."""

    definition: str

    @classmethod
    def from_file(cls, filename: str, directory: str | None = None) -> Self:
        """Load a tokenizer from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
        return cls(
            Path(directory or os.environ["TOKENIZER_DIR"], filename).read_text(
                encoding="utf-8"
            )
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's token IDs, without special tokens. Texts must be non-null."""
        encode = self._tokenizer.encode
        ids = (encode(text, add_special_tokens=False).ids for text in texts.to_pylist())
        return [np.array(token_ids, np.uint32) for token_ids in ids]


class _TokenCache:
    """A cache of token IDs by string. Most strings recur, and a lookup is faster than encoding."""

    def __init__(self, encode: Callable[[list[str]], Ragged], capacity: int):
        self._encode = encode
        self._capacity = capacity
        self._known = pa.array([""])
        self._ids = pa.array([[]], pa.list_(pa.uint32()))

    def ids_of(self, strings: pa.StringArray) -> pa.ListArray:
        if (
            len(self._known) > self._capacity
            or self._known.nbytes > 32 * self._capacity
        ):
            # Evict the newer half, since the strings seen first tend to be the most frequent.
            keep_count = len(self._known) // 2 + 1
            self._known, self._ids = self._known[:keep_count], self._ids[:keep_count]
        requested = strings.dictionary_encode()
        request_indices = (
            pc.index_in(self._known, requested.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(requested.dictionary), -1)
        cache_indices[request_indices[request_indices >= 0]] = np.flatnonzero(
            request_indices >= 0
        )
        misses = requested.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(misses))
        batches = batched(misses.to_numpy(zero_copy_only=False), _WORDS_PER_CALL)
        self._known, self._ids = (
            pa.concat_arrays([self._known, misses]),
            pa.concat_arrays(
                [
                    self._ids,
                    *(self._encode(list(batch)).to_arrow() for batch in batches),
                ]
            ),
        )
        return self._ids.take(cache_indices[requested.indices.to_numpy()])


@dataclass
class WordEncoder(TextEncoder):
    """A ``TextEncoder`` that caches distinct words to produce the same IDs several times faster.

    Requires a tokenizer that lowercases, drops whitespace, splits letters from punctuation and
    marks the last token of each part. Two million cached words take about 70 MB.
    """

    remembered_words: int = 2_000_000

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.flatten().dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        text_starts = ids.offsets.to_numpy()[word_lists.offsets.to_numpy()]
        return np.split(ids.flatten().to_numpy(), text_starts[1:-1])

    def _ids_of(self, words: pa.StringArray) -> pa.ListArray:
        """Look up letters followed by punctuation as two parts, and any other word as a whole."""
        head = pc.ascii_rtrim(words, _PUNCTUATION)
        tail = pc.utf8_ltrim(words, _LETTERS)
        is_splittable = pc.equal(
            pc.add(*map(pc.binary_length, (head, tail))), pc.binary_length(words)
        )
        letter_cache, general_cache = self._memories
        head_ids = letter_cache.ids_of(
            pc.utf8_lower(pc.if_else(is_splittable, head, ""))
        )
        tail_ids = general_cache.ids_of(pc.if_else(is_splittable, tail, words))
        interleaved_indices = np.arange(2 * len(words)).reshape(2, -1).T.ravel()
        parts = pa.concat_arrays([head_ids, tail_ids]).take(interleaved_indices)
        return pa.ListArray.from_arrays(parts.offsets.to_numpy()[::2], parts.values)

    @cached_property
    def _memories(self) -> list[_TokenCache]:
        encoders = self._encode_letters, self._encode_any
        return [_TokenCache(encode, self.remembered_words) for encode in encoders]

    @cached_property
    def _word_ends(self) -> np.ndarray:
        suffix = self._tokenizer.model.end_of_word_suffix
        vocabulary = self._tokenizer.get_vocab()
        return np.array(
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        )

    def _encode_letters(self, words: list[str]) -> Ragged:
        """Encode alphabetic words. Each has one end-of-word token, so no offsets are needed."""
        texts = list(map(" ".join, batched(words, _WORDS_PER_TEXT)))
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
        )
        ends = np.flatnonzero(np.isin(ids, self._word_ends))
        if len(ends) != len(words):
            raise ValueError(
                "this tokenizer does not keep words whole; use a TextEncoder"
            )
        return Ragged(ids, np.diff(ends, prepend=-1))

    def _encode_any(self, words: list[str]) -> Ragged:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.intp), minlength=len(words)
        )
        return Ragged(np.array(encoding.ids, np.uint32), lengths)

"""Language identification that labels the spans of mixed-language text.

A word's candidate languages are those seen with its script during training. Each candidate scores
the word by its character trigrams, and the Viterbi algorithm finds the highest-scoring label
sequence for the text, with a penalty for every language switch.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size
from pyspark.sql.pandas.types import from_arrow_schema

from moodwire.llm.arrays import concatenated_ranges, run_starts, slice_text_batches
from moodwire.llm.corpus import (
    valid_utf8_text,
    doc_id,
    in_fold,
    map_texts,
    read_documents,
    broadcast_with_code,
    with_unique_columns,
)
from moodwire.llm.letters import NUM_SCRIPTS, Words, hash_slots
from moodwire.settings import MIB

UNDETERMINED = "und"
SWITCH_PENALTY = 12.0

# Caps the model's weights at 16 MiB: with more languages, each gets fewer hash slots.
_MAX_WEIGHTS = 1 << 22
_MOST_SLOT_BITS, _FEWEST_SLOT_BITS = 16, 8
_SMOOTHING = 0.1
_MIN_SCRIPT_SHARE = 0.02

# Each letter appears in three trigrams, and no single word, such as a name, may force a switch.
_TRIGRAM_OVERLAP = 3
_MAX_EVIDENCE = 6.0
_EXCLUDED_SCORE = -1000.0
_CACHED_BYTES = MIB // 4

_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64(), "lang": pa.string()})
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "lang_pred": pa.string(),
        "score": pa.float64(),
        "spans": pa.list_(_SPAN_TYPE),
    }
)


def viterbi(scores: np.ndarray, lengths: np.ndarray, penalty: float) -> np.ndarray:
    """Decode each word's language from ``scores[language, word]`` and the text lengths in words.

    Decoding is vectorized across texts: words are packed by position, longest text first, so that
    the n-th words of all texts are contiguous.
    """
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    offsets = np.cumulative_sum(active_counts, include_initial=True)
    ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    packed_idx = offsets[
        concatenated_ranges(np.zeros_like(lengths), lengths)
    ] + ranks.repeat(lengths)
    path_scores = np.empty_like(scores)
    path_scores[:, packed_idx] = scores
    bounds = offsets.tolist()
    transitions = [
        (slice(prev_start, prev_start + end - start), slice(start, end))
        for prev_start, start, end in zip(bounds, bounds[1:], bounds[2:])
    ]
    for prev, curr in transitions:
        prev_scores = path_scores[:, prev]
        path_scores[:, curr] += np.maximum(
            prev_scores - prev_scores.max(axis=0), -penalty
        )
    labels = path_scores.argmax(axis=0)
    columns = np.arange(len(packed_idx))
    keep_label = path_scores >= path_scores.max(axis=0) - penalty
    for prev, curr in reversed(transitions):
        np.copyto(
            labels[prev], labels[curr], where=keep_label[labels[curr], columns[prev]]
        )
    return labels[packed_idx]


@dataclass(frozen=True)
class LanguageModel:
    """Hashed trigram ``weights[language, slot]`` and a ``candidates[language, script]`` mask."""

    languages: list[str]
    weights: np.ndarray
    candidates: np.ndarray

    @classmethod
    def from_counts(cls, languages: list[str], counts: np.ndarray) -> "LanguageModel":
        """Build a model from one row per language: letter counts by script, then trigram counts."""
        seen = counts.any(axis=1)
        script_counts, trigram_counts = np.hsplit(counts[seen], [NUM_SCRIPTS])
        candidates = script_counts >= _MIN_SCRIPT_SHARE * script_counts.sum(
            axis=1, keepdims=True
        )
        candidates[:, ~candidates.any(axis=0)] = True
        smoothed = trigram_counts + _SMOOTHING
        weights = (
            np.log(smoothed / smoothed.sum(axis=1, keepdims=True)) / _TRIGRAM_OVERLAP
        )
        seen_languages = [
            language for language, has_text in zip(languages, seen) if has_text
        ]
        return cls(seen_languages, weights.astype(np.float32), candidates)

    def word_scores(self, words: Words) -> np.ndarray:
        """Return ``[language, word]`` scores relative to each word's best candidate language."""
        slots = hash_slots(words.trigrams, self.weights.shape[1].bit_length() - 1)
        scores = np.array(
            [np.add.reduceat(row.take(slots), words.first) for row in self.weights]
        )
        is_candidate = self.candidates.take(words.script, axis=1)
        relative_scores = scores - np.where(is_candidate, scores, -np.inf).max(axis=0)
        return np.where(
            is_candidate, np.maximum(relative_scores, -_MAX_EVIDENCE), _EXCLUDED_SCORE
        )

    def label(self, batch: pa.RecordBatch, penalty: float) -> list[dict]:
        """Predict the language, score and spans of each text."""
        predictions = [{"lang_pred": UNDETERMINED, "score": 0.0, "spans": []}] * len(
            batch
        )
        if not self.languages:
            return predictions
        parts, offset = [], 0
        for chunk in slice_text_batches([batch], _CACHED_BYTES):
            words = Words.of(chunk["text"].to_pylist())
            parts.append(
                [
                    words.text + offset,
                    words.start,
                    words.length,
                    self.word_scores(words),
                ]
            )
            offset += len(chunk)
        text_idx, starts, lengths, scores = (
            np.concatenate(part, axis=-1) for part in zip(*parts)
        )
        labels = viterbi(scores, np.bincount(text_idx, minlength=1), penalty)
        for first, stop in pairwise([*run_starts(text_idx), len(text_idx)]):
            word_slice = slice(first, stop)
            predictions[text_idx[first]] = self._verdict(
                starts[word_slice],
                lengths[word_slice],
                labels[word_slice],
                scores[:, word_slice],
            )
        return predictions

    def _verdict(
        self,
        starts: np.ndarray,
        lengths: np.ndarray,
        labels: np.ndarray,
        scores: np.ndarray,
    ) -> dict:
        letter_counts = np.bincount(labels, lengths)
        top_lang = letter_counts.argmax()
        log_likelihood = scores.sum(axis=1, where=labels == top_lang, dtype=float)
        likelihood = np.exp(log_likelihood - log_likelihood.max())
        spans = [
            (
                starts[first],
                starts[stop - 1] + lengths[stop - 1],
                self.languages[labels[first]],
            )
            for first, stop in pairwise([*run_starts(labels), len(labels)])
        ]
        score = (
            letter_counts[top_lang]
            / letter_counts.sum()
            * likelihood[top_lang]
            / likelihood.sum()
        )
        return {"lang_pred": self.languages[top_lang], "score": score, "spans": spans}


@with_unique_columns
def train_language_model(examples: DataFrame) -> LanguageModel:
    """Train a model by counting scripts and trigrams per ``lang`` over each full ``text``.

    Rows with a null language or no letters are ignored, and duplicate rows count each time. Only
    the aggregated counts are collected to the driver, and their size is bounded.
    """
    train_df = examples.select(col("lang").cast("string"), valid_utf8_text()).dropna(
        subset="lang"
    )
    max_langs = _MAX_WEIGHTS >> _FEWEST_SLOT_BITS
    languages_df = (
        train_df.select("lang").distinct().orderBy("lang").limit(max_langs + 1)
    )
    languages = [row.lang for row in languages_df.collect()]
    if len(languages) > max_langs:
        raise ValueError(
            f"lang has over {max_langs} values, which is more than there are languages"
        )
    slot_bits = min(
        _MOST_SLOT_BITS, (_MAX_WEIGHTS // max(len(languages), 1)).bit_length() - 1
    )
    row_size = NUM_SCRIPTS + (1 << slot_bits)
    row_offsets = {
        language: index * row_size for index, language in enumerate(languages)
    }

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts = np.zeros(len(languages) * row_size, np.int64)
        for batch in slice_text_batches(batches, _CACHED_BYTES):
            words = Words.of(batch["text"].to_pylist())
            offsets = np.take(
                [row_offsets[lang] for lang in batch["lang"].to_pylist()], words.text
            )
            np.add.at(partial_counts, offsets + words.script, words.length)
            np.add.at(
                partial_counts,
                (offsets + NUM_SCRIPTS).repeat(words.length)
                + hash_slots(words.trigrams, slot_bits),
                1,
            )
        cells = np.flatnonzero(partial_counts)
        yield pa.record_batch({"cell": cells, "count": partial_counts[cells]})

    counts_df = (
        map_texts(train_df, count_features, "cell bigint, count bigint")
        .groupBy("cell")
        .sum("count")
    )
    cells, values = map(np.asarray, counts_df.toArrow().columns)
    counts = np.zeros((len(languages), row_size))
    counts.flat[cells] = values
    return LanguageModel.from_counts(languages, counts)


@with_unique_columns
def identify_languages(
    documents: DataFrame, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``spans`` per row, based only on its text.

    Each span has a ``lang`` and covers the code points from ``start`` to ``end`` (exclusive).
    ``lang_pred`` is the language with the most letters, with ties broken by name. ``score`` is its
    share of the letters multiplied by the probability that those letters are in that language.

    A text that is null or has no letters is labelled ``und`` with score 0 and no spans, as is every
    text if the model is empty. All languages are candidates for a script not seen in training.
    Long texts are not truncated. Null and duplicate ids pass through, other columns are ignored,
    and empty input produces empty output.
    """
    broadcast_model = broadcast_with_code(documents.sparkSession, model)
    max_batch_bytes = 48 * MIB // (len(model.languages) + 8)

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, max_batch_bytes):
            predictions = broadcast_model.value.label(batch, switch_penalty)
            result_batch = pa.RecordBatch.from_pylist(predictions, _RESULT_SCHEMA)
            yield result_batch.set_column(0, "doc_id", batch["doc_id"])

    texts_df = documents.select(doc_id(), valid_utf8_text())
    return map_texts(texts_df, predict_batches, from_arrow_schema(_RESULT_SCHEMA))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on four of five folds and label all documents, marking the fifth as ``held_out``."""
    documents = read_documents(spark, data_dir)
    is_held_out = in_fold(5, 0)
    model = train_language_model(documents.filter(~is_held_out))
    return identify_languages(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        size("spans").alias("n_spans"),
    )

"""A toxicity classifier trained on confirmed toxic texts and unlabelled ones (PU learning).

See Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator" (2017). Unlabelled
text is toxic with some prior probability. The negative-class risk is therefore estimated as the
loss of classifying all unlabelled text as non-toxic, minus the prior times the same loss on toxic
text. That estimate can only become negative through overfitting, so it is clamped at zero.

The classifier is a logistic regression on a text's length and the words and word stems it contains.
A few abusive words thus contribute as much in a long text as they do in a short one.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    greatest,
    lit,
    log,
    when,
    xxhash64,
)

from moodwire.llm.arrays import run_starts, slice_text_batches
from moodwire.llm.corpus import (
    valid_utf8_text,
    doc_id,
    in_fold,
    map_texts,
    read_documents,
    read_labels,
    with_unique_columns,
)
from moodwire.llm.letters import Words, hash_slots
from moodwire.operators.ragged import Ragged
from moodwire.operators.sizing import broadcast_if_small, fits_broadcast
from moodwire.settings import MIB
from moodwire.workspace import checkpoint_dataframe

THRESHOLD = 0.3
MAX_EXAMPLES = 10_000

_STEM_LENGTHS = (4, 5, 6, 7, 8)
_MAX_REPEATS = 4
_FILTER_BITS = 18
_CACHED_BYTES = MIB // 4

# Minimum likelihood-ratio statistic; about one feature in 1,000 reaches it by chance.
_MIN_EVIDENCE = 10.0
_STEPS = 600
_LEARNING_RATE = 0.1
_WEIGHT_PENALTY = 0.5
_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.999


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


@dataclass(frozen=True)
class Vocabulary:
    """The sorted hashes of the words and stems that a classifier uses as features."""

    hashes: np.ndarray

    @cached_property
    def _may_hold(self) -> np.ndarray:
        return (
            np.bincount(
                hash_slots(self.hashes, _FILTER_BITS), minlength=1 << _FILTER_BITS
            )
            > 0
        )

    def describe(self, texts: list[str]) -> tuple[Ragged, np.ndarray]:
        """Return each text's feature ids, each repeated at most four times, and its log length."""
        words = Words.of(texts)
        text_ids, hashes = words.hashes(_STEM_LENGTHS)
        candidates = np.flatnonzero(
            self._may_hold.take(hash_slots(hashes, _FILTER_BITS))
        )
        size = max(len(self.hashes), 1)
        indices = self.hashes.searchsorted(hashes[candidates]) % size
        pairs = (text_ids[candidates] * size + indices)[
            self.hashes[indices] == hashes[candidates]
        ]
        pairs, counts = np.unique_counts(pairs)
        rows, features = np.divmod(pairs.repeat(np.minimum(counts, _MAX_REPEATS)), size)
        lengths = np.log1p(np.bincount(words.text, minlength=len(texts)))
        return (
            Ragged(features.astype(np.int32), np.bincount(rows, minlength=len(texts))),
            lengths,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression with a weight per vocabulary entry, one for excess length, and a bias."""

    vocabulary: Vocabulary
    weights: np.ndarray
    usual_length: float

    def score(self, texts: list[str]) -> np.ndarray:
        """Return the probability that each text is toxic."""
        features, lengths = self.vocabulary.describe(texts)
        return _sigmoid(
            _margins(self.weights, features, _excess_length(lengths, self.usual_length))
        )


def _excess_length(log_lengths: np.ndarray, baseline: float) -> np.ndarray:
    """Return the log length above ``baseline``, capped so that padding cannot hide abuse."""
    return np.clip(log_lengths - baseline, 0, 1)


def _margins(
    weights: np.ndarray, features: Ragged, excess_length: np.ndarray
) -> np.ndarray:
    word_scores = Ragged(weights[features.values], features.lengths).sums()
    return word_scores + weights[-2] * excess_length + weights[-1]


def risk_gradient(
    margins: np.ndarray,
    is_positive: np.ndarray,
    prior: float,
    group: np.ndarray | int = 0,
) -> np.ndarray:
    """Return the per-example gradient of the non-negative risk under the logistic loss.

    The negative-class risk is clamped at zero separately on each side of the decision boundary.
    Otherwise overfitting the toxic side would offset the cost of raising every non-toxic text's
    score. On the toxic side it is clamped per ``group``, so that no group can mask another's false
    positives.
    """
    pos_weight = is_positive * prior / is_positive.sum()
    neg_weight = ~is_positive / (~is_positive).sum() - pos_weight
    bucket = (margins > 0) * (1 + group)
    probability = _sigmoid(margins)
    neg_risk = np.bincount(bucket, neg_weight * np.logaddexp(0, margins))
    return (
        pos_weight * (probability - 1)
        + (neg_risk[bucket] > 0) * neg_weight * probability
    )


def _fit(
    features: Ragged,
    excess_length: np.ndarray,
    is_positive: np.ndarray,
    prior: float,
    vocab_size: int,
) -> np.ndarray:
    """Minimise the non-negative risk with Adam and return the weights.

    Word weights are non-negative, and an L1 penalty zeroes those that contribute little. The length
    weight is non-positive, to offset chance matches in long texts. Texts are grouped by the order
    of magnitude of their match count, since near-duplicates of a long confirmed text have thousands
    of matches, and their loss would outweigh that of all other texts.
    """
    weights = np.zeros(vocab_size + 2)
    weights[-1] = np.log(prior / (1 - prior))
    if is_positive.all() or not is_positive.any():
        return weights
    penalty = _WEIGHT_PENALTY * prior / is_positive.sum()
    group = np.log10(1 + features.lengths).astype(int)
    mean = np.zeros_like(weights)
    mean_square = np.zeros_like(weights)
    for step in range(1, _STEPS + 1):
        margin_grad = risk_gradient(
            _margins(weights, features, excess_length), is_positive, prior, group
        )
        word_grad = (
            features.totals_per_id(margin_grad[:, None], vocab_size)[:, 0] + penalty
        )
        gradient = np.append(
            word_grad, [margin_grad @ excess_length, margin_grad.sum()]
        )
        mean += (1 - _MEAN_DECAY) * (gradient - mean)
        mean_square += (1 - _SQUARE_DECAY) * (gradient**2 - mean_square)
        scale = np.sqrt(mean_square / (1 - _SQUARE_DECAY**step)) + 1e-3
        weights -= (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * mean
            / (1 - _MEAN_DECAY**step)
            / scale
        )
        weights[:-2], weights[-2] = np.maximum(weights[:-2], 0), min(weights[-2], 0)
    return weights


def _text_hash() -> Column:
    """Hash only the text, so that duplicates get the same value."""
    return xxhash64(valid_utf8_text()).alias("lot")


@dataclass(frozen=True)
class _Texts:
    """The positive or unlabelled ``rows``, with their counts per text hash in ``lots``."""

    rows: DataFrame
    lots: DataFrame

    @classmethod
    def of(cls, documents: DataFrame, is_positive: bool) -> "_Texts":
        df = documents.select(
            _text_hash(), valid_utf8_text(), lit(is_positive).alias("is_positive")
        )
        return cls(df, checkpoint_dataframe(df.groupBy("lot").count()))

    def distinct(self) -> DataFrame:
        """Deduplicate the texts, shuffling only the duplicates if their hashes can be broadcast."""
        dup_hashes = self.lots.filter(col("count") > 1).select("lot")
        if not fits_broadcast(dup_hashes):
            return self.rows.distinct()
        unique, duplicates = (
            self.rows.join(broadcast(dup_hashes), "lot", how)
            for how in ("anti", "semi")
        )
        return unique.unionByName(duplicates.distinct())

    def sample(self, size: int) -> DataFrame:
        """Return the ``size`` distinct texts with the smallest hashes."""
        hashes = self.lots.orderBy("lot").limit(size).collect()
        return (
            self.rows.filter(col("lot") <= hashes[-1].lot) if hashes else self.rows
        ).distinct()


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the positive and the unlabelled texts that contain each word and stem."""
    for batch in slice_text_batches(batches, MIB):
        text_ids, hashes = Words.of(batch["text"].to_pylist()).hashes(_STEM_LENGTHS)
        order = np.lexsort([text_ids, hashes])
        unique_idx = order[run_starts(hashes[order], text_ids[order])]
        is_positive = (
            batch["is_positive"]
            .to_numpy(zero_copy_only=False)[text_ids[unique_idx]]
            .astype(int)
        )
        feature_starts = run_starts(hashes[unique_idx])
        positive, unlabelled = (
            np.add.reduceat(mask, feature_starts)
            for mask in (is_positive, 1 - is_positive)
        )
        features = hashes[unique_idx][feature_starts].view(np.int64)
        yield pa.record_batch(
            {"feature": features, "positive": positive, "unlabelled": unlabelled}
        )


def _select_vocabulary(positive_texts: _Texts, unlabelled_texts: _Texts) -> Vocabulary:
    """Select the words and stems significantly more common in positive than in unlabelled texts."""
    sizes = positive_texts.lots.count(), unlabelled_texts.lots.count()
    if not all(sizes):
        return Vocabulary(np.zeros(0, np.uint64))
    positive_share = sizes[0] / sum(sizes)
    texts = positive_texts.distinct().unionByName(unlabelled_texts.distinct())
    counts = map_texts(
        texts,
        _count_document_frequencies,
        "feature bigint, positive bigint, unlabelled bigint",
    )
    positive = F.sum("positive")
    unlabelled = F.sum("unlabelled")

    def g_test_term(observed: Column, expected_share: float) -> Column:
        expected = (positive + unlabelled) * expected_share
        return 2 * observed * log(greatest(observed, lit(1)) / expected)

    g_stat = g_test_term(positive, positive_share) + g_test_term(
        unlabelled, 1 - positive_share
    )
    significant_features = (
        counts.groupBy("feature")
        .agg(
            when(positive > positive_share * (positive + unlabelled), g_stat).alias(
                "evidence"
            )
        )
        .filter(col("evidence") >= _MIN_EVIDENCE)
    )
    hashes = significant_features.select("feature").toArrow()["feature"].to_numpy()
    return Vocabulary(np.sort(hashes.view(np.uint64)))


@with_unique_columns
def train_toxicity_model(
    confirmed: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Train on ``confirmed`` toxic texts and ``unlabelled`` ones whose toxic share is ``prior``.

    Texts are deduplicated, so ``prior`` is a share of the distinct texts. Feature selection runs in
    Spark over all texts and keeps every discriminative word. The weights are fitted on at most
    ``max_examples`` whole texts from each input, sampled by hash; only their features are collected
    to the driver. If either input is empty, the model predicts the prior for every text.
    """
    if not 0 < prior < 1:
        raise ValueError("prior must lie strictly between 0 and 1")
    positive_texts = _Texts.of(confirmed, True)
    unlabelled_texts = _Texts.of(unlabelled, False)
    vocabulary = _select_vocabulary(positive_texts, unlabelled_texts)
    examples = positive_texts.sample(max_examples).unionByName(
        unlabelled_texts.sample(max_examples)
    )

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _CACHED_BYTES):
            features, lengths = vocabulary.describe(batch["text"].to_pylist())
            feature_batch = batch.drop_columns("text").append_column(
                "held", features.to_arrow()
            )
            yield feature_batch.append_column("length", pa.array(lengths))

    schema = "lot bigint, is_positive boolean, held array<int>, length double"
    table = map_texts(examples, extract_features, schema).toArrow()
    table = table.sort_by([("lot", "ascending"), ("is_positive", "ascending")])
    features = Ragged.from_arrow(table["held"].combine_chunks())
    lengths = table["length"].to_numpy()
    median_length = float(np.median(lengths)) if len(lengths) else 0.0
    excess = _excess_length(lengths, median_length)
    is_positive = table["is_positive"].to_numpy()
    weights = _fit(features, excess, is_positive, prior, len(vocabulary.hashes))
    return ToxicityModel(vocabulary, weights, median_length)


@with_unique_columns
def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Score each document's full text and return ``doc_id``, ``score`` and ``predicted``.

    ``predicted`` is 1 if the score is at least ``threshold``. Null or empty text scores the same as
    any short text with no known words. Null and duplicate ids pass through, other columns are
    ignored, and empty input gives an empty result.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _CACHED_BYTES):
            scores = model.score(batch["text"].to_pylist())
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

    texts = documents.select(doc_id(), valid_utf8_text())
    scored = map_texts(texts, score_batches, "doc_id bigint, score double")
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _estimate_toxic_prior(documents: DataFrame, labels: DataFrame) -> float:
    """Return the share of distinct labelled texts with any toxic label, smoothed to avoid 0 and 1."""
    flags = (
        labels.select("doc_id", (col("toxic") == 1).alias("is_toxic"))
        .dropna()
        .distinct()
    )
    labelled = documents.select("doc_id", _text_hash()).join(flags, "doc_id")
    texts = labelled.groupBy("lot").agg(bool_or("is_toxic").alias("is_toxic"))
    toxic_count, labelled_count = texts.agg(count_if("is_toxic"), count("*")).first()
    return (toxic_count + 0.1) / (labelled_count + 1)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model trained on the three quarters that are not ``held_out``.

    Labels identify the confirmed toxic documents, and the toxic share of the distinct labelled
    texts serves as the prior. No document is ever used as a known negative in training.
    """
    documents = read_documents(spark, data_dir)
    held_out = in_fold(4, 2)
    training = documents.filter(~held_out)
    labels = read_labels(spark, data_dir).filter(~held_out)
    toxic_ids = broadcast_if_small(labels.filter(col("toxic") == 1).select("doc_id"))
    confirmed = training.join(toxic_ids, "doc_id", "left_semi")
    model = train_toxicity_model(
        confirmed, training, prior=_estimate_toxic_prior(training, labels)
    )
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )

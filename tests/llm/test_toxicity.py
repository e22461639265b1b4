"""Test the positive-unlabelled classifier on held-out data and check its gradient numerically."""

import zlib
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from moodwire.llm.letters import Words
from moodwire.llm.toxicity import (
    risk_gradient,
    score_toxicity,
    toxicity_scores,
    train_toxicity_model,
)
from tests.llm.support import make_corpus_df, make_documents, generate_text
from tests.support.compare import assert_same_rows, collect_rows


def generate_synthetic_text(rng, is_toxic):
    """Generate text with nonsense words as toxic terms; they share a stem to mimic inflection."""
    words = generate_text(rng, rng.randint(20, 200)).split()
    for _ in range(3 * is_toxic):
        words.insert(rng.randrange(len(words)), "Grawl" + generate_text(rng, 1))
    return " ".join(words)


def generate_long_toxic_text(rng):
    """Generate a toxic text padded with 2,000 words built from syllables no other text uses."""
    return f"{generate_text(rng, 2000, 'cha fen gor hup jal pry quo sto wix zem')} Grawlba Grawlde"


def test_held_out_predictions_have_high_precision_and_recall(spark, large):
    true_labels = {row["doc_id"]: row["toxic"] for row in large.rows("labels")}
    rows = collect_rows(toxicity_scores(spark, large.path))
    assert len(rows) == len(large.table("documents"))
    assert all(row["predicted"] == (row["score"] >= 0.3) for row in rows)
    confusion = Counter(
        (true_labels.get(row["doc_id"]), row["predicted"])
        for row in rows
        if row["held_out"]
    )
    assert (
        confusion[1, 1] > 6 * confusion[1, 0] and confusion[1, 1] > 15 * confusion[0, 1]
    )


def test_held_out_labels_do_not_leak_into_scores(spark, given, tmp_path):
    labels = [
        (
            row | {"toxic": 1 - row["toxic"]}
            if zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2
            else row
        )
        for row in given.rows("labels")
    ]
    pq.write_table(given.table("documents"), tmp_path / "documents.parquet")
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    assert_same_rows(
        toxicity_scores(spark, str(tmp_path)), toxicity_scores(spark, given.path)
    )


def test_unlabelled_positives_are_not_learned_as_negatives(spark):
    rng = Random(0)
    positive_df = make_corpus_df(
        spark, make_documents(generate_synthetic_text(rng, True) for _ in range(80))
    )
    unlabelled_df = make_corpus_df(
        spark,
        make_documents(generate_synthetic_text(rng, i % 3 == 0) for i in range(900)),
    )
    model = train_toxicity_model(
        positive_df, unlabelled_df, prior=1 / 3, max_examples=600
    )
    scored_rows = collect_rows(score_toxicity(unlabelled_df, model))
    assert (
        np.mean([row["predicted"] == (row["doc_id"] % 3 == 0) for row in scored_rows])
        > 0.98
    )
    text_with_toxic_suffix = "zzz " * 100_000 + generate_synthetic_text(rng, True)
    assert model.score([text_with_toxic_suffix, ""]).round().tolist() == [1, 0]


def test_heavily_duplicated_long_toxic_text_counts_once(spark, tmp_path):
    rng = Random(0)
    other_examples = [
        (generate_synthetic_text(rng, i % 8 == 0), i % 8 == 0) for i in range(800)
    ]
    duplicated_example = (generate_long_toxic_text(rng), True)

    def score_corpus(num_copies):
        texts, is_toxic = zip(
            duplicated_example, *other_examples, *[duplicated_example] * num_copies
        )
        folder = tmp_path / str(num_copies)
        ids = range(len(texts))
        folder.mkdir()
        pq.write_table(
            pa.table({"doc_id": ids, "text": texts}), folder / "documents.parquet"
        )
        labels = pa.table({"doc_id": ids, "toxic": np.array(is_toxic, np.int32)})
        pq.write_table(labels, folder / "labels.parquet")
        return toxicity_scores(spark, str(folder)).toArrow().sort_by(
            "doc_id"
        ), np.array(is_toxic)

    with_duplicates, is_toxic = score_corpus(num_copies=400)
    is_held_out = with_duplicates["held_out"].to_numpy()
    assert (with_duplicates["predicted"].to_numpy() == is_toxic)[is_held_out].all()
    baseline, _ = score_corpus(num_copies=0)
    np.testing.assert_allclose(
        with_duplicates["score"][: len(baseline)], baseline["score"]
    )


def test_near_duplicate_positives_do_not_make_benign_words_toxic(spark):
    rng = Random(0)
    texts = [generate_synthetic_text(rng, i % 5 == 0) for i in range(500)]
    shared_prefix = f"{generate_text(rng, 2000)} Grawlba Grawlde"
    near_duplicates = [f"{shared_prefix} {generate_text(rng, 3)}" for _ in range(50)]
    positive_df = make_corpus_df(spark, make_documents(texts[::10] + near_duplicates))
    model = train_toxicity_model(
        positive_df,
        make_corpus_df(spark, make_documents(texts + near_duplicates)),
        1 / 3,
    )
    assert np.mean((model.score(texts) >= 0.3) == (np.arange(500) % 5 == 0)) > 0.98


def test_vocabulary_retains_all_discriminative_words(spark):
    rng = Random(0)
    shared_prefix = generate_long_toxic_text(rng)
    positive_df = make_corpus_df(
        spark,
        make_documents(
            f"{shared_prefix} {generate_synthetic_text(rng, True)}" for _ in range(10)
        ),
    )
    unlabelled_df = make_corpus_df(
        spark, make_documents(generate_synthetic_text(rng, False) for _ in range(100))
    )
    vocabulary = train_toxicity_model(positive_df, unlabelled_df, prior=0.1).vocabulary
    _, expected = Words.of([shared_prefix]).hashes(stem_lengths=range(4, 9))
    assert len(set(expected)) > 2500 and np.isin(expected, vocabulary.hashes).all()


def test_training_sample_is_deduplicated(spark):
    rng = Random(0)
    texts = [generate_synthetic_text(rng, i % 3 == 0) for i in range(150)]

    def train_and_score(num_copies):
        positive_df = make_corpus_df(spark, make_documents(texts[::3] * num_copies))
        unlabelled_df = make_corpus_df(spark, make_documents(texts * num_copies))
        return train_toxicity_model(
            positive_df, unlabelled_df, 1 / 3, max_examples=40
        ).score(texts)

    np.testing.assert_allclose(
        train_and_score(num_copies=5), train_and_score(num_copies=1)
    )


@pytest.mark.parametrize("is_huge", [False, True], ids=["broadcast", "shuffled"])
def test_feature_selection_uses_document_frequency_over_all_distinct_texts(
    spark, request, is_huge
):
    if is_huge:
        request.getfixturevalue("as_if_huge")
    rng = Random(0)
    texts = [generate_synthetic_text(rng, i % 5 == 0) for i in range(600)]
    toxic_texts = texts[::5]
    toxic_doc_freq, total_doc_freq = (
        Counter(
            word
            for text in corpus
            for word in set(Words.of([text]).hashes(range(4, 9))[1])
        )
        for corpus in (toxic_texts, texts)
    )

    def is_discriminative(word):
        observed = np.array([toxic_doc_freq[word], total_doc_freq[word]])
        sizes = np.array([len(toxic_texts), len(texts)])
        expected = observed.sum() * sizes / sizes.sum()
        return (
            observed[0] > expected[0]
            and 2 * observed @ np.log(observed / expected) >= 10
        )

    positive_df, unlabelled_df = (
        make_corpus_df(spark, make_documents(corpus + corpus[:30] * 4))
        for corpus in (toxic_texts, texts)
    )
    model = train_toxicity_model(positive_df, unlabelled_df, prior=0.2, max_examples=20)
    assert (
        model.vocabulary.hashes.tolist()
        == sorted(filter(is_discriminative, toxic_doc_freq))
        != []
    )


def test_every_row_gets_a_probability(sample):
    documents_df = sample.documents
    model = train_toxicity_model(
        documents_df.filter("doc_id < 12"), documents_df, prior=0.2
    )
    scored_df = score_toxicity(documents_df, model).selectExpr(
        "doc_id", "score BETWEEN 0 AND 1 AS fits"
    )
    assert_same_rows(
        scored_df, [{"doc_id": row["doc_id"], "fits": True} for row in sample.rows]
    )


def test_scores_default_to_prior_without_positive_examples(spark):
    documents_df = make_corpus_df(spark, make_documents(["some words", None]))
    model = train_toxicity_model(documents_df.limit(0), documents_df, prior=0.1)
    scores = [row.score for row in score_toxicity(documents_df, model).collect()]
    assert scores == pytest.approx([0.1, 0.1])


@pytest.mark.parametrize("lift", [0, 6], ids=["fitting", "overfitted"])
def test_non_negative_risk_gradient_matches_finite_differences(lift):
    is_positive = np.arange(40) < 10
    margins = np.random.default_rng(0).normal(size=40) + lift * is_positive

    def compute_risk(logits):
        negative_losses = np.where(is_positive, -0.3 / 10, 1 / 30) * np.logaddexp(
            0, logits
        )
        negative_risk = sum(
            max(negative_losses[mask].sum(), 0) for mask in (logits > 0, logits <= 0)
        )
        return 0.3 * np.logaddexp(0, -logits[is_positive]).mean() + negative_risk

    numerical_gradient = [
        (compute_risk(margins + step) - compute_risk(margins - step)) / 2e-6
        for step in 1e-6 * np.eye(40)
    ]
    np.testing.assert_allclose(
        risk_gradient(margins, is_positive, 0.3), numerical_gradient, atol=1e-8
    )

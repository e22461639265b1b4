"""Tests for language identification: held-out accuracy, mixed-language spans and Viterbi."""

import zlib
from itertools import pairwise, product
from random import Random

import numpy as np
import pytest

from moodwire.llm.language import (
    document_languages,
    identify_languages,
    train_language_model,
    viterbi,
)
from moodwire.llm.letters import Words
from tests.llm.support import make_corpus_df, make_documents, generate_text
from tests.support.compare import assert_same_rows, collect_rows

# Synthetic languages, two of which share a script.
SYLLABLES = {
    "soft": "la le li mo nu ra",
    "hard": "tek zug krot pix dak",
    "east": "да ко ми ру не",
    "signs": "山 川 日 月 火",
}


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(0)
    rows = [
        {"lang": lang, "text": generate_text(rng, 500, syllables)}
        for lang, syllables in SYLLABLES.items()
    ]
    return train_language_model(
        make_corpus_df(spark, [*rows, {"lang": "silent", "text": "123"}])
    )


def test_predicts_language_of_held_out_documents(spark, given):
    lang_by_id = {row["doc_id"]: row["lang"] for row in given.rows("documents")}
    rows = collect_rows(document_languages(spark, given.path))
    assert sorted(row["doc_id"] for row in rows) == sorted(lang_by_id)
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0) for row in rows
    )
    is_correct = [
        row["lang_pred"] == lang_by_id[row["doc_id"]] for row in rows if row["held_out"]
    ]
    assert np.mean(is_correct) > 0.98


def test_language_is_undetermined_iff_text_has_no_letters(sample):
    predictions_df = identify_languages(
        sample.documents, train_language_model(sample.documents)
    )
    expected = [
        {
            "doc_id": row["doc_id"],
            "has_letter": any(map(str.isalpha, row["text"] or "")),
            "fits": True,
        }
        for row in sample.rows
    ]
    checks = "lang_pred != 'und' AS has_letter", "score BETWEEN 0 AND 1 AS fits"
    assert_same_rows(predictions_df.selectExpr("doc_id", *checks), expected)


def test_mixed_text_is_split_at_language_boundaries(spark, model):
    rng = Random(1)
    word_counts = [("soft", 30), ("hard", 10), ("east", 1), ("signs", 5), ("soft", 40)]
    segments = [
        (lang, generate_text(rng, num_words, SYLLABLES[lang]))
        for lang, num_words in word_counts
    ]
    text = "🙂 " + ", ".join(segment for _, segment in segments)
    prediction = identify_languages(
        make_corpus_df(spark, make_documents([text])), model
    ).first()
    assert [
        (span.lang, text[span.start : span.end]) for span in prediction.spans
    ] == segments
    assert prediction.lang_pred == "soft" and 0.6 < prediction.score < 0.9


def test_switch_penalty_suppresses_single_foreign_word_span(spark, model):
    documents = make_corpus_df(
        spark, make_documents(["lale limo nura tekzug rala lemo nuli"])
    )
    assert len(identify_languages(documents, model).first().spans) == 1
    assert (
        len(identify_languages(documents, model, switch_penalty=1).first().spans) == 3
    )


def test_unseen_words_fall_back_to_script_and_unseen_script_scores_low(spark, model):
    predictions_df = identify_languages(
        make_corpus_df(spark, make_documents(["щщщ", "龍", "αβγ"])), model
    )
    cyrillic, han, greek = predictions_df.orderBy("doc_id").collect()
    assert (cyrillic.lang_pred, han.lang_pred) == ("east", "signs")
    assert greek.lang_pred in SYLLABLES and greek.score < 0.5


def test_untrained_model_predicts_undetermined(spark):
    documents = make_corpus_df(spark, make_documents(["some words"]))
    untrained_model = train_language_model(documents)
    assert identify_languages(documents, untrained_model).first() == (0, "und", 0, [])


def test_combining_marks_attach_to_preceding_letter():
    texts = ["́ ée1x", "", "हिन्दी abc中"]
    words = Words.of(texts)
    actual = [
        texts[index][start : start + length]
        for index, start, length in zip(words.text, words.start, words.length)
    ]
    assert actual == ["ée", "x", "हिन्दी", "abc", "中"]


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(0)
    lengths = rng.integers(0, 7, 40)
    scores = rng.normal(size=(3, lengths.sum()))
    labels = viterbi(scores, lengths, penalty=0.8)
    for start, stop in pairwise([0, *np.cumsum(lengths)]):

        def score_path(path):
            switches = sum(previous != current for previous, current in pairwise(path))
            return (
                sum(scores[label, start + offset] for offset, label in enumerate(path))
                - 0.8 * switches
            )

        assert tuple(labels[start:stop]) == max(
            product(range(3), repeat=stop - start), key=score_path
        )

"""Test scoring against brute force, and training against its objective or holdout accuracy."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from random import Random

import numpy as np
import pytest

from moodwire import queries
from moodwire.models import sequence
from moodwire.models.clusters import (
    SHARE_COLUMNS,
    article_sentiment_features,
    fit_centroids,
)
from moodwire.models.network import RecurrentModel
from moodwire.models.themes import find_themes
from moodwire.models.topics import suggest_topics
from moodwire.schemas import INPUT_SCHEMAS, MASTER_LOG_SCHEMA
from moodwire.sources.tables import read_current_comments, read_table
from moodwire.stores.batches import load_table
from tests.support import brute_force as brute
from tests.support.brute_force import LABELS
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.folders import make_df, write_tables
from tests.support.odd_data import START_TIME


def valid_training_examples(data):
    return [row for row in data.rows("labelled_comments") if row["sentiment"] in LABELS]


def train_excluding_fold(fold, examples):
    pairs = [
        (row["comment_text"], row["sentiment"])
        for row in examples
        if row["fold_no"] != fold
    ]
    return brute.train_naive_bayes(pairs) if pairs else None


def latest_master_rows(data):
    return list(brute.latest_by_id(data.rows("master_log"), "seq").values())


def softmax(scores):
    return np.exp(scores) / np.exp(scores).sum()


def build_reference_network(data):
    layers = {
        row["layer"]: np.array(row["weights"]) for row in data.rows("network_layers")
    }
    embeddings = {
        row["token_id"]: np.array(row["embedding"])
        for row in data.rows("token_weights")
    }
    encode = brute.build_encoder(data)

    def predict_proba(text):
        state = np.zeros(8)
        for token_id in encode(text):
            state = np.tanh(
                embeddings.get(token_id, 0) + state @ layers["recurrent"].reshape(8, 8)
            )
        return softmax(state @ layers["dense"].reshape(8, 3) + layers["bias"])

    return predict_proba


def test_score_with_network(spark, data):
    network = build_reference_network(data)
    expected = []
    for row in data.rows("raw_comments"):
        probs = network(row["comment_text"])
        expected.append(
            {"seq": row["seq"], "sentiment": LABELS[probs.argmax()]}
            | {f"p_{label}": float(prob) for label, prob in zip(LABELS, probs)}
        )
    assert_same_rows(queries.score_with_network(spark, data.path), expected)


def test_compare_models(spark, data):
    baseline = brute.build_labeller(data)
    network = build_reference_network(data)
    groups = defaultdict(Counter)
    for row in valid_training_examples(data):
        if row["fold_no"] == 0:
            text = row["comment_text"]
            label = row["sentiment"]
            for group in (label, None):
                groups[group][
                    baseline(text) == label, LABELS[network(text).argmax()] == label
                ] += 1
    expected = []
    for group, counts in groups.items():
        losses = counts[True, False]
        wins = counts[False, True]
        expected.append(
            {
                "sentiment": group,
                "examples": counts.total(),
                "both_right": counts[True, True],
                "only_model_right": losses,
                "only_candidate_right": wins,
                "accuracy_gain": (wins - losses) / counts.total(),
                "z_score": (
                    (wins - losses) / math.sqrt(wins + losses)
                    if wins + losses
                    else None
                ),
            }
        )
    assert_same_rows(queries.compare_models(spark, data.path), expected)


def confusion_by_fold(examples):
    cells = []
    for fold in {row["fold_no"] for row in examples} - {None}:
        if predict := train_excluding_fold(fold, examples):
            held_out = [row for row in examples if row["fold_no"] == fold]
            counts = Counter(
                (row["sentiment"], predict(row["comment_text"])) for row in held_out
            )
            cells += [
                {"fold_no": fold, "actual": actual, "predicted": predicted}
                | {"examples": counts[actual, predicted]}
                for actual in LABELS
                for predicted in LABELS
            ]
    return cells


def test_cross_validation(spark, data):
    assert_same_rows(
        queries.cross_validate_sentiment(spark, data.path),
        confusion_by_fold(valid_training_examples(data)),
    )


def expected_relabelled_rows(data):
    predict = train_excluding_fold(0, valid_training_examples(data))
    texts = [
        ("master", row["id"], row["user_comment"]) for row in latest_master_rows(data)
    ]
    held_out = [row for row in valid_training_examples(data) if row["fold_no"] == 0]
    texts += [
        ("holdout", str(row["example_id"]), row["comment_text"]) for row in held_out
    ]
    return [
        {"origin": origin, "id": key, "predicted": predict(text)}
        for origin, key, text in texts
        if predict
    ]


def test_retrain_and_relabel(spark, data):
    assert_same_rows(
        queries.retrain_and_relabel(spark, data.path), expected_relabelled_rows(data)
    )


def max_abs_gradient(weights_df, examples):
    weights = {
        row["word"]: np.array([row[f"w_{x}"] for x in LABELS])
        for row in collect_rows(weights_df)
    }
    gradient = {}
    for row in examples:
        terms = {"", *brute.tokenize(row["comment_text"])}
        error = softmax(sum(weights[term] for term in terms)) - np.equal(
            LABELS, row["sentiment"]
        )
        for term in terms:
            gradient[term] = gradient.get(term, 0.01 * weights[term]) + error / len(
                examples
            )
    assert gradient.keys() == weights.keys()
    return np.abs(list(gradient.values())).max(initial=0)


def test_each_token_gets_a_distinct_embedding(spark):
    token_ids = dict(zip(LABELS, [1, 65_537, 2**40]))
    examples = [
        {"example_id": i, "comment_text": LABELS[i % 3], "sentiment": LABELS[i % 3]}
        for i in range(300)
    ]
    vocabulary_df = spark.createDataFrame(
        token_ids.items(), INPUT_SCHEMAS["tokenizer_words"]
    )
    weights = sequence.fit_network(
        make_df(spark, examples, INPUT_SCHEMAS["labelled_comments"]), vocabulary_df
    )
    assert weights[0].select("embedding").distinct().count() == 3
    labelled_df = RecurrentModel(vocabulary_df, *weights).label(vocabulary_df, "word")
    assert all(row.sentiment == row.word for row in labelled_df.collect())


@pytest.mark.parametrize(
    "train, saved_as",
    [
        (queries.train_sentiment, "sentiment_model"),
        (queries.train_sequence_model, "network"),
    ],
)
def test_saved_model_beats_majority_baseline_and_supports_replay(
    spark, given, home, train, saved_as
):
    train(spark, given.path, home)
    model_path = f"{home}/{saved_as}"
    report = collect_rows(queries.evaluate_model(spark, given.path, model_path))
    majority_baseline = max(row["actual"] for row in report) / len(
        valid_training_examples(given)
    )
    assert report[0]["accuracy"] > majority_baseline + 0.2
    replayed_df = queries.replay_history(spark, given.path, model=model_path)
    assert {row["sentiment"] for row in collect_rows(replayed_df)} == set(LABELS)


def test_network_is_saved_with_its_training_vocabulary(spark, odd, home):
    vocabulary_df = queries.fit_vocabulary(spark, odd.path, home, size=5).select(
        "word", "token_id"
    )
    queries.train_sequence_model(spark, odd.path, home, vocabulary=f"{home}/vocabulary")
    assert_same_rows(
        load_table(spark, f"{home}/network/tokenizer_words"), vocabulary_df
    )
    assert load_table(spark, f"{home}/network/token_weights").count() == 5


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = rng.normal(scale=0.3, size=sequence.initial_weights(5, 0).size)
    sequence.unpack_weights(weights)[-1][0] = 0
    is_padding = weights == 0
    batch = np.array([[0, 0, 0, 1, 2], [0, 3, 3, 4, 1], [0, 0, 0, 0, 0]]), np.array(
        [0, 2, 1]
    )

    def loss(params):
        return sequence.loss_and_gradient(params, *batch)[0]

    numerical_gradient = [
        (loss(weights + h) - loss(weights - h)) / 2e-6
        for h in 1e-6 * np.eye(weights.size)
    ]
    _, gradient = sequence.loss_and_gradient(weights, *batch)
    np.testing.assert_allclose(
        gradient, np.where(is_padding, 0, numerical_gradient), atol=1e-7
    )


def test_network_accuracy_is_comparable_to_naive_bayes(spark, large):
    examples = valid_training_examples(large)
    held_out = [row for row in examples if row["fold_no"] == 0]
    predict = train_excluding_fold(0, examples)
    baseline = np.mean(
        [predict(row["comment_text"]) == row["sentiment"] for row in held_out]
    )
    report = collect_rows(queries.train_sequence_model(spark, large.path))
    assert sum(row["actual"] for row in report) == len(held_out)
    assert report[0]["accuracy"] >= baseline - 0.05


@pytest.mark.parametrize("folder", ["odd", "empty"])
def test_network_training_handles_edge_cases(spark, request, folder):
    assert (
        queries.train_sequence_model(
            spark, request.getfixturevalue(folder).path
        ).count()
        == 3
    )


def test_infer_unknown_topics(spark, data):
    comments = latest_master_rows(data)
    max_ts = max(filter(None, (row["created_at"] for row in comments)), default=None)

    def is_training_row(row):
        is_old = (
            row["created_at"]
            and (max_ts - row["created_at"]).total_seconds() > 72 * 3600
        )
        return is_old and row["topic"] not in (None, "", "unknown")

    predict = brute.train_naive_bayes(
        (row["user_comment"], row["topic"]) for row in comments if is_training_row(row)
    )
    expected = [
        {
            "id": row["id"],
            "topic": row["topic"],
            "suggested_topic": predict(row["user_comment"]),
        }
        for row in comments
        if not is_training_row(row)
    ]
    assert_same_rows(queries.infer_unknown_topics(spark, data.path), expected)
    assert_same_rows(
        suggest_topics(read_current_comments(spark, data.path), dense_up_to=0), expected
    )


def test_suggest_topics_handles_high_topic_cardinality(spark):
    train_rows = [
        {"id": f"old {i}", "topic": f"t{i}", "user_comment": f"w{i}"}
        for i in range(1001)
    ]
    new_row = {
        "id": "new",
        "user_comment": "w1000",
        "created_at": START_TIME + timedelta(days=9),
    }
    comments_df = make_df(
        spark,
        [*(row | {"created_at": START_TIME} for row in train_rows), new_row],
        MASTER_LOG_SCHEMA,
    )
    assert suggest_topics(comments_df).collect() == [("new", None, "t1000")]


def test_fit_centroids_raises_if_not_converged(spark, given):
    features_df = article_sentiment_features(read_current_comments(spark, given.path))
    with pytest.raises(RuntimeError, match="did not settle"):
        fit_centroids(features_df, clusters=4, tolerance=0, max_passes=2)


def assert_clusters_converged(spark, data):
    labels_by_url = defaultdict(list)
    for row in latest_master_rows(data):
        if row["article_url"] is not None and row["sentiment"] in LABELS:
            labels_by_url[row["article_url"]].append(row["sentiment"])
    points = {
        url: tuple(labels.count(label) / len(labels) for label in LABELS)
        for url, labels in labels_by_url.items()
        if len(labels) >= 5
    }
    rows = collect_rows(queries.article_clusters(spark, data.path))
    assert {
        row["article_url"]: tuple(row[name] for name in SHARE_COLUMNS) for row in rows
    } == points

    clusters = defaultdict(list)
    for row in rows:
        clusters[row["cluster_no"]].append(points[row["article_url"]])
    assert sorted(clusters) == list(range(1, min(4, len(set(points.values()))) + 1))
    assert sum(len(set(members)) for members in clusters.values()) == len(
        set(points.values())
    )
    centroids = {
        cluster_id: np.mean(members, axis=0) for cluster_id, members in clusters.items()
    }
    for cluster_id, members in clusters.items():
        for point in members:
            min_distance = min(
                math.dist(point, centroid) for centroid in centroids.values()
            )
            assert math.dist(point, centroids[cluster_id]) <= min_distance + 0.01


def test_article_clusters_converge(spark, data):
    assert_clusters_converged(spark, data)


@pytest.mark.parametrize("moods", [1, 3])
def test_cluster_count_is_capped_by_distinct_points(spark, tmp_path, moods):
    log = [
        {
            "seq": i,
            "id": str(i),
            "article_url": str(i % 6),
            "sentiment": LABELS[i % moods],
        }
        for i in range(30)
    ]
    assert_clusters_converged(spark, write_tables(tmp_path, {"master_log": log}))


def test_themes_cover_every_comment(spark, data):
    themes = collect_rows(queries.discussion_themes(spark, data.path))
    assert sum(theme["comments"] for theme in themes) == len(latest_master_rows(data))
    negative_count = sum(
        row["sentiment"] == "negative" for row in latest_master_rows(data)
    )
    assert sum(theme["negative_count"] for theme in themes) == negative_count


def test_recovers_synthetic_themes_across_topics(spark):
    rng, comments = Random(0), []
    for i in range(1500):
        prefix, sentiment = rng.choice(
            [("fare", "negative"), ("goal", "positive"), ("rain", "neutral")]
        )
        text = " ".join(["the", *(f"{prefix}{rng.randrange(200)}" for _ in range(8))])
        comments.append(
            {
                "id": str(i),
                "topic": str(i % 4),
                "user_comment": text,
                "sentiment": sentiment,
            }
        )
    themes = collect_rows(
        find_themes(make_df(spark, comments, MASTER_LOG_SCHEMA), themes=3)
    )
    actual = {
        frozenset(word[:4] for word in t["words"]): round(t["net_sentiment"])
        for t in themes
    }
    assert actual == {
        frozenset(["fare"]): -1,
        frozenset(["goal"]): 1,
        frozenset(["rain"]): 0,
    }


def test_recovers_rare_word_theme_in_large_vocabulary(spark):
    rng, comments = Random(0), []
    for i in range(2400):
        prefix, vocab_size, sentiment = (
            ("rare", 300, "negative") if i < 200 else ("much", 2100, "positive")
        )
        text = " ".join(f"{prefix}{rng.randrange(vocab_size)}" for _ in range(20))
        comments.append({"id": str(i), "user_comment": text, "sentiment": sentiment})
    themes = collect_rows(
        find_themes(make_df(spark, comments, MASTER_LOG_SCHEMA), themes=4)
    )
    rare_themes = [theme for theme in themes if theme["negative_count"]]
    assert all(theme["theme_no"] for theme in themes)
    assert all(
        word.startswith("rare") for theme in rare_themes for word in theme["words"][:3]
    )

"""Test that approximate aggregations stay within their error bounds."""

from collections import Counter, defaultdict

import pytest

from moodwire import queries
from moodwire.analytics.estimates import estimate_label_shares
from moodwire.models.linear import load_linear_model
from moodwire.sources.tables import read_table
from tests.support import brute_force as brute
from tests.support.compare import collect_rows


@pytest.fixture(params=["large", "odd", "empty"])
def data(request):
    """Return each dataset. The large one exceeds sketch capacity, forcing approximation."""
    return request.getfixturevalue(request.param)


def group_by_topic(rows):
    groups = defaultdict(list)
    for row in rows:
        if row["topic"] is not None:
            groups[row["topic"]].append(row)
    return groups


def current_by_topic(data):
    return group_by_topic(brute.latest_by_id(data.rows("master_log"), "seq").values())


def test_distinct_counts(spark, data):
    topics = group_by_topic(
        row for row in data.rows("raw_comments") if row["created_at"]
    )
    estimates = collect_rows(queries.approx_distinct_comments(spark, data.path))
    assert sum(row["sightings"] for row in estimates) == sum(map(len, topics.values()))
    for row in estimates:
        rows_with_age = [
            ((row["seen_day"] - r["created_at"].date()).days, r)
            for r in topics[row["topic"]]
        ]
        assert row["sightings"] == sum(age == 0 for age, _ in rows_with_age)
        metrics = [
            ("day_comments", "id", 1),
            ("day_articles", "article_url", 1),
            ("week_comments", "id", 7),
        ]
        for metric, column, window_days in metrics:
            exact = len(
                {r[column] for age, r in rows_with_age if 0 <= age < window_days}
                - {None}
            )
            assert abs(row[metric] - exact) <= max(2, 0.05 * exact)


def test_score_quantiles(spark, data):
    scores_by_topic = {
        topic: topic_scores
        for topic, rows in current_by_topic(data).items()
        if (topic_scores := [row["score"] for row in rows if row["score"] is not None])
    }
    estimates = collect_rows(queries.approx_score_quantiles(spark, data.path))
    keys = sorted((row["topic"], row["percent_point"]) for row in estimates)
    assert keys == [
        (topic, pct) for topic in sorted(scores_by_topic) for pct in (5, 25, 50, 75, 95)
    ]
    for row in estimates:
        scores, quantile = scores_by_topic[row["topic"]], row["percent_point"] / 100
        assert row["scored"] == len(scores) and row["score"] in scores
        assert (
            sum(score < row["score"] for score in scores)
            <= (quantile + 0.01) * len(scores) + 1
        )
        assert (
            sum(score <= row["score"] for score in scores)
            >= (quantile - 0.01) * len(scores) - 1
        )


def test_frequent_words(spark, data):
    estimates = group_by_topic(
        collect_rows(queries.approx_frequent_words(spark, data.path))
    )
    for topic, rows in group_by_topic(data.rows("raw_comments")).items():
        counts = Counter(
            word for row in rows for word in brute.tokenize(row["comment_text"])
        )
        total, reported = counts.total(), {
            row["word"]: row for row in estimates.pop(topic, [])
        }
        assert {
            word for word, count in counts.items() if count * 200 >= total
        } <= reported.keys()
        for word, row in reported.items():
            assert row["topic_words"] == total and counts[word] * 250 >= total
            assert abs(row["occurrences"] - counts[word]) <= total / 1000
    assert not estimates


def share_errors(data, estimates):
    predict = brute.build_labeller(data)
    topics = current_by_topic(data)
    counts = {
        topic: Counter(predict(r["user_comment"]) for r in rows)
        for topic, rows in topics.items()
    }
    estimates = collect_rows(estimates)
    assert len(estimates) == 3 * len(topics)
    assert all(row["comments"] == len(topics[row["topic"]]) for row in estimates)
    return [
        abs(
            row["estimated_share"]
            - counts[row["topic"]][row["sentiment"]] / row["comments"]
        )
        for row in estimates
    ]


def test_sentiment_shares(spark, data):
    errors = share_errors(data, queries.approx_sentiment_shares(spark, data.path))
    assert max(errors, default=0) <= 0.03


def test_small_sample_stays_within_sampling_error(spark, large, as_if_huge):
    log_df = read_table(spark, large.path, "master_log")
    sample_size = 400
    errors = share_errors(
        large,
        estimate_label_shares(
            log_df, load_linear_model(spark, large.path), sample_size
        ),
    )
    assert 1e-6 < max(errors) <= 4 * 0.5 / sample_size**0.5

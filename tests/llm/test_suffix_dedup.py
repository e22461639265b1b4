"""Test passage removal against brute-force window counts, and the k-way merge against a sort."""

import hashlib
import os
import re
from collections import Counter
from random import Random

import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st

from moodwire.llm import suffix_dedup
from moodwire.llm.anchors import AnchorRule
from moodwire.llm.string_runs import FrontCoded, LoserTree, common_prefix_lengths
from moodwire.llm.suffix_dedup import remove_repeated_passages, summarize_removal
from moodwire.llm.suffix_sort import anchored_suffixes
from tests.llm.support import make_corpus_df, make_documents, generate_text
from tests.support.compare import assert_same_rows


def expected_deduplicated_rows(rows, width=200):
    texts = [(row["text"] or "").encode() for row in rows]

    def iter_windows(text):
        return (text[i : i + width] for i in range(len(text) - width + 1))

    window_counts = Counter(window for text in texts for window in iter_windows(text))
    for row, text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for offset, window in enumerate(iter_windows(text)):
            if window_counts[window] > 1:
                removal_mask[offset : offset + width] = b"x" * width
        yield {
            "doc_id": row["doc_id"],
            "n_bytes": len(text),
            "spans": [
                {"start": span.start(), "end": span.end()}
                for span in re.finditer(b"x+", removal_mask)
            ],
            "kept": bytes(
                byte for byte, is_removed in zip(text, removal_mask) if not is_removed
            ),
        }


def generate_overlapping_texts(rng, sources, fragment_limit, length_limit):
    """Concatenate random source substrings to create nested and adjacent repeats of any length."""

    def sample_substring():
        source = rng.choice(sources)
        start = rng.randrange(len(source))
        return source[start : start + rng.randrange(length_limit)]

    return make_documents(
        "".join(sample_substring() for _ in range(rng.randrange(fragment_limit)))
        for _ in range(150)
    )


def test_removal_matches_brute_force(sample):
    assert_same_rows(
        remove_repeated_passages(sample.documents),
        expected_deduplicated_rows(sample.rows),
    )


@pytest.mark.parametrize("width", [1, 12, 60, 200])
def test_repeats_near_window_length_are_removed_at_exact_byte_offsets(spark, width):
    rng = Random(width)
    sources = [
        "".join(rng.choices(alphabet, k=60 * width))
        for alphabet in ("ab", "a\0é", "abcdef ")
    ]
    rows = generate_overlapping_texts(
        rng, [*sources, "ab" * width, "a" * 2 * width], 6, 2 * width
    )
    assert_same_rows(
        remove_repeated_passages(make_corpus_df(spark, rows), width),
        expected_deduplicated_rows(rows, width),
    )


def test_removal_summary_matches_hand_computed_values(spark):
    passage = generate_text(Random(0), 99)[:200]
    short = generate_text(Random(1), 99)[:199]
    texts = [
        f"1{passage}2",
        f"3{passage}{passage}4",
        f"5{short}6",
        f"7{short}8",
        "z" * 200,
        "y" * 201,
    ]
    texts += [passage[:100], passage[100:]]
    summary_df = summarize_removal(
        remove_repeated_passages(make_corpus_df(spark, make_documents(texts), 1))
    )
    rows = summary_df.orderBy("doc_id").collect()
    expected = [(200, 1), (400, 1), (0, 0), (0, 0), (0, 0), (201, 1), (0, 0), (0, 0)]
    assert [(row.n_removed, row.n_spans) for row in rows] == expected
    assert rows[0].kept_sha256 == hashlib.sha256(b"12").hexdigest()


@pytest.fixture(scope="module")
def crowded_rows():
    """Build documents with one of three shared passages: below, just below or above window size."""
    rng = Random(0)
    shared_passages = [generate_text(rng, 99)[:length] for length in (120, 195, 330)]
    return make_documents(
        f"{generate_text(rng, 40)}|{shared_passages[i % 3]}|{generate_text(rng, 40)}"
        for i in range(600)
    )


def test_skew_handling_and_multilevel_merge_preserve_results(
    spark, as_if_huge, crowded_rows
):
    documents_df = make_corpus_df(spark, crowded_rows, partitions=7)
    actual_df = remove_repeated_passages(documents_df, crowd_size=20, max_fan=4)
    assert_same_rows(actual_df, expected_deduplicated_rows(crowded_rows))


def test_balanced_anchors_distribute_frequent_passage_across_grams(spark, crowded_rows):
    texts_df = suffix_dedup._keyed_texts(make_corpus_df(spark, crowded_rows))

    def max_contexts_per_gram(rule):
        (suffixes,) = anchored_suffixes(texts_df.toArrow().to_batches(), rule)
        return suffixes.groupby("gram")["context"].nunique().max()

    assert max_contexts_per_gram(AnchorRule(200)) >= 150
    assert (
        max_contexts_per_gram(
            suffix_dedup._build_balanced_anchor_rule(texts_df, 200, crowd_size=20)
        )
        <= 20
    )


STRINGS = st.lists(st.sampled_from([b"\0", b"a", b"b", b"\xff"]), max_size=7).map(
    b"".join
)


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@for_all(st.lists(st.lists(STRINGS).map(sorted), min_size=1))
def test_loser_tree_merges_sorted_runs_and_computes_common_prefix_lengths(runs):
    encoded_runs = []
    for run in runs:
        lcp_lengths = common_prefix_lengths(run).tolist()
        encoded_runs.append(
            FrontCoded(
                lcp_lengths, [string[lcp:] for string, lcp in zip(run, lcp_lengths)]
            )
        )
    order, merged = LoserTree(encoded_runs).merge()
    strings = [string for run in runs for string in run]
    sorted_strings = sorted(strings)
    assert sorted(order) == list(range(len(strings)))
    assert [strings[index] for index in order] == merged.decode() == sorted_strings
    assert merged.shared == [
        len(os.path.commonprefix(pair))
        for pair in zip([b"", *sorted_strings], sorted_strings)
    ]

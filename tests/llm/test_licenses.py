"""Tests for license detection against a brute-force reference and hand-labelled statements."""

import re
from random import Random
from string import ascii_lowercase, ascii_uppercase

from hypothesis import HealthCheck, settings
from hypothesis import given as for_all
from hypothesis import strategies as st

from moodwire.llm.license_rules import RULES, parse_rules
from moodwire.llm.licenses import detect_licenses, license_report, summarize_licenses
from tests.llm.support import (
    make_corpus_df,
    get_executed_plan,
    make_documents,
    uses_python,
)
from tests.support.compare import assert_same_rows, collect_rows

BASE_RULES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

STATEMENTS = {
    "Released under the MIT License.": "mit",
    "Licensed under the Apache License, Version 2.0 (the License)": "apache-2",
    "Licensed under CC BY-NC-SA 4.0": "cc-by-nc,cc-by-nc-sa",
    "under the GNU General Public License, version 3.": "gpl-3",
    "the GNU Lesser General Public Licence v2.1 or later": "lgpl-2.1-or-later",
    "GNU General Public License as published by the Free Software Foundation; either version 2 of"
    " the License, or (at your option) any later version.": "gpl-2-or-later",
    "// SPDX-License-Identifier: MIT-0": "mit-0",
    "See creativecommons.org/licenses/by-nc-nd/4.0/": "cc-by-nc-nd",
    "Creative Commons Attribution-NonCommercial-ShareAlike": "cc-by-nc-sa",
    "ALL RIGHTS RESERVED. Tous droits réservés. GPLv2": "all-rights-reserved,gpl-2",
    "Er fährt mit dem Zug, submit licenses, thunder the mit licenseé": "",
}


def tokenize(text):
    lowered = (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def expected_detections(text, rules):
    """Return (first word, last word, rank) tuples by running all rules and resolving overlaps pairwise."""
    normalized = " " + " ".join(tokenize(text))
    detections = [
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()) - 1,
            rank,
        )
        for rank, rule in enumerate(rules)
        for match in re.finditer(f" (?:{rule.pattern})(?![^ ])", normalized)
    ]
    always_kept = [
        detection for detection in detections if rules[detection[2]].always_kept
    ]
    candidates = [detection for detection in detections if detection not in always_kept]
    candidates = [
        a
        for a in candidates
        if not any(b[0] <= a[0] <= a[1] <= b[1] and a[:2] != b[:2] for b in candidates)
    ]
    candidates = [
        a
        for a in candidates
        if not any(b[0] <= a[1] and a[0] <= b[1] and b[2] < a[2] for b in candidates)
    ]
    return sorted(always_kept + candidates)


def report(row):
    words = tokenize(row["text"])
    base_matches = [
        (index, label)
        for phrase, label in BASE_RULES.items()
        for index, word in enumerate(words)
        if phrase.startswith(word)
        and words[index : index + phrase.count(" ") + 1] == phrase.split()
    ]
    matched_rules = [
        RULES[rank] for _, _, rank in expected_detections(row["text"], RULES)
    ]
    return {
        "doc_id": row["doc_id"],
        "n_words": len(words),
        "n_base": len(base_matches),
        "first_word": min(base_matches, default=[None])[0],
        "last_word": max(base_matches, default=[None])[0],
        "base_labels": ",".join(sorted({label for _, label in base_matches})),
        "labels": ",".join(sorted({rule.label for rule in matched_rules})),
        "score": max((rule.confidence for rule in matched_rules), default=0.0),
    }


def test_report_matches_brute_force(sample):
    assert_same_rows(
        summarize_licenses(detect_licenses(sample.documents)), map(report, sample.rows)
    )


def test_statements_get_their_most_specific_label(spark):
    rows = make_documents([*STATEMENTS, "\n".join(STATEMENTS) * 3])
    actual = collect_rows(
        summarize_licenses(detect_licenses(make_corpus_df(spark, rows))).orderBy(
            "doc_id"
        )
    )
    assert [row["labels"] for row in actual[:-1]] == list(STATEMENTS.values())
    assert_same_rows(actual, map(report, rows))


def test_dense_overlap_resolution_matches_pairwise_comparison(spark):
    rules = parse_rules(
        "one A b\n two B c a\n three A(?: [abc]){3}\n four C\n five (?:a|c) B", 0.5
    )
    rng = Random(0)
    rows = make_documents(" ".join(rng.choices("abcx", k=60)) for _ in range(100))
    for row in collect_rows(detect_licenses(make_corpus_df(spark, rows), rules)):
        actual = [
            (detection["first_word"], detection["last_word"], detection["rank"])
            for detection in row["detections"]
        ]
        assert actual == expected_detections(row["text"], rules)


def test_counts_every_match_in_very_long_text(spark):
    detections_df = detect_licenses(
        make_corpus_df(spark, make_documents(["CC BY-NC. " * 30_000]))
    )
    assert summarize_licenses(detections_df).first()[1:6] == (
        90_000,
        30_000,
        0,
        89_997,
        "cc-by-nc",
    )


@settings(
    max_examples=1000,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@for_all(st.sampled_from(RULES), st.data())
def test_no_rule_can_match_without_its_keyword(rule, source):
    assert rule.keyword in source.draw(
        st.from_regex(rule.pattern, fullmatch=True)
    ).split(" ")


def test_plan_has_no_python_udfs_or_joins(spark, given):
    plan = get_executed_plan(license_report(spark, given.path))
    assert not uses_python(plan) and "Join" not in plan

"""Test SimHash components against an all-pairs reference, and each pigeonhole search step."""

import re
from dataclasses import replace
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from moodwire.llm import pigeonhole
from moodwire.llm.simhash import drop_near_duplicates, near_duplicate_components
from tests.llm.support import make_corpus_df, make_documents, generate_text
from tests.support.compare import assert_same_rows


def simhash(text, shingle_size):
    lowered = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    hashes = np.array(
        [
            xxh64_intdigest(" ".join(words[i : i + shingle_size]).encode(), 42)
            for i in starts
        ],
        "u8",
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * (hashes >> np.uint64(bit) & 1).sum() > len(hashes)
    )


def label_connected_components(num_nodes, edges):
    labels = np.arange(num_nodes)
    for src, dst in edges:
        low, high = sorted(labels[[src, dst]])
        labels[labels == high] = low
    return labels


def cluster_fingerprints(fingerprints, max_distance):
    values = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    return label_connected_components(len(values), np.argwhere(np.triu(adjacency, 1)))


def expected_rows(rows, shingle_size=3, max_distance=3):
    fingerprints = [simhash(row["text"], shingle_size) for row in rows]
    labels = cluster_fingerprints(fingerprints, max_distance)
    for row, fingerprint, label in zip(rows, fingerprints, labels):
        ids = {rows[member]["doc_id"] for member in np.flatnonzero(labels == label)} - {
            None
        }
        fields = {
            "fingerprint": f"{fingerprint:016x}",
            "component_id": min(ids, default=None),
        }
        yield {"doc_id": row["doc_id"]} | fields, label


def test_components_match_brute_force(sample):
    expected = [row for row, _ in expected_rows(sample.rows)]
    assert_same_rows(near_duplicate_components(sample.documents), expected)


def test_deduplication_keeps_one_row_per_component_and_preserves_schema(sample):
    deduplicated_df = drop_near_duplicates(sample.documents)
    expected = {
        label: {"doc_id": row["component_id"]}
        for row, label in expected_rows(sample.rows)
    }
    assert deduplicated_df.dtypes == sample.documents.dtypes
    assert_same_rows(deduplicated_df.select("doc_id"), expected.values())


def test_overlapping_texts_cluster_transitively_with_custom_parameters(spark):
    rng = Random(0)
    words = generate_text(rng, 700).split()
    rows = make_documents(
        " ".join(words[i : i + 400]) for i in rng.sample(range(300), 200)
    )
    actual_df = near_duplicate_components(
        make_corpus_df(spark, rows), shingle_words=2, max_distance=5
    )
    assert_same_rows(actual_df, [row for row, _ in expected_rows(rows, 2, 5)])


def make_skewed_fingerprints():
    """Generate fingerprints where half share their low 16 bits and most have a near-duplicate."""
    rng = Random(0)
    values = [rng.getrandbits(64) | (0xFFFF if i % 2 else 0) for i in range(600)]
    for _ in range(2400):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        values.append(rng.choice(values[:700]) ^ flip_mask)
    return np.unique(np.array(values, np.uint64))


@pytest.mark.parametrize("width", [1, 2])
def test_unequal_thresholds_and_split_keys_preserve_components(
    spark, as_if_huge, width
):
    values = make_skewed_fingerprints()
    df = spark.createDataFrame(pa.table({"fingerprint": values.view(np.int64)}))
    plan = replace(pigeonhole.plan_search(df, len(values), 3), width=width)
    thresholds = plan.thresholds(values)
    assert ((thresholds + 1).sum(axis=0) == 4).all()
    assert list(range(16)) in map(sorted, plan.groups)
    assert width == 2 or (thresholds == -1).any()

    index_by_value = {
        value: i for i, value in enumerate(values.view(np.int64).tolist())
    }
    edges = pigeonhole.search_links(df, plan, 3, block_rows=3).collect()
    labels = label_connected_components(
        len(values),
        [(index_by_value[src], index_by_value[dst]) for src, dst in set(edges)],
    )
    assert labels.tolist() == cluster_fingerprints(values, 3).tolist()


def test_dense_cluster_edge_count_is_linear_in_cluster_size(spark):
    df = spark.range(1024).toDF("fingerprint")
    edges = pigeonhole.search_links(
        df, pigeonhole.plan_search(df, 1024, 3), 3
    ).collect()
    assert len(edges) < 8 * 1024
    assert not label_connected_components(1024, edges).any()


def test_threshold_allocation_minimizes_cost():
    costs = np.random.default_rng(0).exponential(size=(4, 50, 5)).cumsum(axis=2)
    actual = pigeonhole.allocate_thresholds(costs) + 1
    candidates = [
        allocation for allocation in product(range(5), repeat=4) if sum(allocation) == 4
    ]
    for query in range(50):
        expected = min(
            candidates, key=lambda allocation: costs[range(4), query, allocation].sum()
        )
        assert tuple(actual[:, query]) == expected

"""Tests that fingerprint deduplication finds exact duplicates and shuffles only candidates."""

import re

import numpy as np
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st

from moodwire.llm import exact_dedup, golomb
from moodwire.llm.corpus import read_documents
from moodwire.llm.exact_dedup import (
    drop_exact_duplicates,
    exact_duplicates,
    mark_exact_duplicates,
)
from tests.llm.support import (
    make_corpus_df,
    get_executed_plan,
    make_documents,
    run_sql_spec,
)
from tests.support.compare import assert_same_rows

RESULT_COLUMNS = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]


@settings(deadline=None, derandomize=True, database=None)
@for_all(st.sets(st.integers(0, 2**40) | st.integers(0, 40)), st.integers(1, 2**20))
def test_golomb_codes_round_trip(values, margin):
    sorted_values = np.array(sorted(values), np.int64)
    upper_bound = max(values, default=0) + margin
    assert golomb.decode(
        golomb.encode(sorted_values, upper_bound), len(sorted_values), upper_bound
    ).tolist() == sorted(values)


def test_fingerprints_average_under_twelve_bits_with_ten_spare_bits():
    values = np.unique(np.random.default_rng(0).integers(0, 10_000 << 10, 10_000))
    assert len(golomb.encode(values, 10_000 << 10)) * 8 < 12 * len(values)


def test_marked_duplicates_match_sql_spec(sample):
    marked_df = mark_exact_duplicates(sample.documents)
    assert_same_rows(
        marked_df.select(RESULT_COLUMNS), run_sql_spec("exact_duplicates", sample.rows)
    )


def test_deduplication_keeps_one_row_per_text_and_preserves_schema(sample):
    deduplicated_df = drop_exact_duplicates(sample.documents)
    assert deduplicated_df.dtypes == sample.documents.dtypes
    expected_rows = (
        row for row in run_sql_spec("exact_duplicates", sample.rows) if row["kept"]
    )
    assert_same_rows(
        deduplicated_df.select("doc_id"),
        ({"doc_id": row["doc_id"]} for row in expected_rows),
    )


def test_fingerprint_collisions_and_hot_key_are_resolved_by_byte_comparison(spark):
    rows = make_documents(
        "hot" if i % 3 == 0 else f"text {i % 700}" for i in range(900)
    )
    marked_df = mark_exact_duplicates(
        make_corpus_df(spark, rows, partitions=12), spare_bits=0
    )
    assert_same_rows(
        marked_df.select(RESULT_COLUMNS), run_sql_spec("exact_duplicates", rows)
    )


def test_large_partition_is_split_into_multiple_senders(spark):
    documents = spark.range(300_000, numPartitions=1).selectExpr(
        "id AS doc_id", "string(id % 299990) AS text"
    )
    duplicates_df = (
        mark_exact_duplicates(documents).filter("NOT kept").select("doc_id", "keep_id")
    )
    assert sorted(duplicates_df.collect()) == [(299_990 + i, i) for i in range(10)]


def test_duplicate_candidates_include_few_false_positives(spark, given):
    stored_df = exact_dedup._store_by_sender(read_documents(spark, given.path))
    candidate_count = (
        exact_dedup._flag_candidates(stored_df, spare_bits=10)
        .filter("is_suspect")
        .count()
    )
    duplicate_count = sum(
        row["group_size"] > 1
        for row in run_sql_spec("exact_duplicates", given.rows("documents"))
    )
    assert duplicate_count <= candidate_count <= duplicate_count + 10


def test_results_are_joined_without_broadcast_or_document_shuffle(
    spark, given, as_if_huge
):
    result_df = exact_duplicates(spark, given.path)
    plan = get_executed_plan(result_df)
    plan_above_first_scan = re.split("FileScan", plan)[0]
    assert "Join" in plan_above_first_scan and "Exchange" not in plan_above_first_scan
    assert "Broadcast" not in plan
    assert result_df.columns == RESULT_COLUMNS
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]

"""Verify that physical plans scale to large and skewed inputs."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    md5,
    spark_partition_id,
    timestamp_seconds,
    when,
)

from moodwire import queries
from moodwire.analytics.history import versions
from moodwire.operators.lexicon import Lexicon
from moodwire.plans.publishing import serialize_messages, split_into_batches
from moodwire.schemas import LONG, STRING, build_schema
from moodwire.settings import BROADCAST_BYTES_KEY
from moodwire.sources.pages import extract_observations, parse_pages
from moodwire.sources.tables import read_table
from moodwire.stores.batches import BatchId, save_table
from moodwire.stores.keyed import KeyedTable
from tests.support.compare import assert_same_rows
from tests.support.folders import session_settings

# Disable AQE coalescing and lower the skew thresholds so partitions of a few KB can be split.
AGGRESSIVE_SKEW_JOIN_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def get_final_plan(df) -> str:
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def test_trending_topics_prunes_text_and_applies_group_limit_before_shuffle(
    spark, given
):
    plan = get_final_plan(queries.trending_topics(spark, given.path))
    assert "user_comment" not in plan
    assert re.search(
        r"Exchange hashpartitioning\(id#.*\n.*WindowGroupLimit .* Partial", plan
    )


@pytest.mark.parametrize(
    "job, python_step",
    [
        (queries.label_comments, "ArrowEvalPython"),
        (queries.extract_comments, "MapInArrow"),
    ],
)
def test_python_udf_runs_once_without_shuffle(spark, odd, job, python_step):
    plan = get_final_plan(job(spark, odd.path))
    assert plan.count(python_step) == 1
    assert "Exchange" not in plan


@pytest.mark.parametrize("job", [queries.ingest_counts, queries.message_log_audit])
def test_edge_case_tables_trigger_hot_key_splitting(spark, odd, as_if_huge, job):
    assert re.search(
        r"Exchange hashpartitioning\(.*_block#", get_final_plan(job(spark, odd.path))
    )


def test_serialize_messages_uses_single_range_shuffle(spark, odd, as_if_huge):
    plan = get_final_plan(
        serialize_messages(read_table(spark, odd.path, "raw_comments"))
    )
    messages_plan, _, block_summaries_plan = plan.partition("BroadcastExchange")
    assert re.findall(r"Exchange (\w+)", messages_plan) == ["rangepartitioning"]
    assert "comment_text" not in block_summaries_plan


def test_versions_uses_single_shuffle_without_hot_keys(spark, given):
    plan = get_final_plan(versions(read_table(spark, given.path, "master_log")))
    assert plan.count("Exchange") == 1


def test_versions_plan_has_single_scan_and_no_window_with_hot_keys(
    spark, odd, as_if_huge
):
    plan = get_final_plan(versions(read_table(spark, odd.path, "master_log")))
    assert plan.count("FileScan") == 1 and "Window" not in plan


def test_lookup_pushes_key_filters_down_to_parquet_scan(spark, home):
    table = KeyedTable(spark, home, build_schema(id=STRING), ["id"])
    table.ensure()
    table.upsert(spark.range(300_000).selectExpr("string(id) AS id"))
    table.compact()
    sparse_df = table.lookup(
        spark.range(0, 300_000, 30_001).selectExpr("string(id) AS id"), "id"
    )
    assert len(sparse_df.collect()) == 10
    scan = sparse_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 15_000
    bulk_df = table.lookup(spark.range(1000).selectExpr("string(id) AS id"), "id")
    assert re.search(r"BroadcastHashJoin .* LeftSemi", get_final_plan(bulk_df))
    assert (
        "GreaterThanOrEqual(id,0)" in get_final_plan(bulk_df)
        and bulk_df.count() == 1000
    )


def test_split_into_batches_limits_rows_per_key_and_preserves_order(spark, odd, home):
    outbox_df = save_table(
        serialize_messages(read_table(spark, odd.path, "raw_comments")), home, "outbox"
    )
    seqs_by_key = defaultdict(list)
    for batch_df in split_into_batches(outbox_df, per_key=100):
        rows = batch_df.select(
            "key", "seq", spark_partition_id().alias("task")
        ).collect()
        counts = Counter((row.key, row.task) for row in rows if row.key is not None)
        assert max(counts.values()) <= 100 and len(counts) == len(
            {key for key, _ in counts}
        )
        for row in rows:
            seqs_by_key[row.key].append(row.seq)
    assert (
        sum(map(len, seqs_by_key.values())) == outbox_df.count()
        and max(map(len, seqs_by_key.values())) > 100
    )
    assert all(
        seqs == sorted(seqs) for key, seqs in seqs_by_key.items() if key is not None
    )


def test_read_after_small_upsert_avoids_full_table_shuffle(spark, home):
    table = KeyedTable(spark, home, build_schema(id=STRING, seq=LONG), ["id"])
    base_df = spark.range(50_000).selectExpr(
        "nullif(string(id), '0') AS id", "5L AS seq"
    )
    updates = {None: 9, "1": 9, "2": 1, "new": 1}
    table.upsert(base_df, BatchId("stream", 0), ["seq"])
    table.upsert(
        spark.createDataFrame(updates.items(), table.schema),
        BatchId("stream", 1),
        ["seq"],
    )
    plan_above_base_scan = get_final_plan(table.read()).partition("FileScan")[0]
    assert "LeftAnti" in plan_above_base_scan and "Exchange" not in plan_above_base_scan

    expected = dict(base_df.collect()) | updates | {"2": 5}
    expected_rows = [{"id": key, "seq": seq} for key, seq in expected.items()]
    assert_same_rows(table.read(), expected_rows)
    with session_settings(spark, {BROADCAST_BYTES_KEY: 0}):
        assert "Broadcast" not in get_final_plan(table.read())
        assert_same_rows(table.read(), expected_rows)


def test_extract_observations_uses_skew_join_for_hot_article(spark, as_if_huge):
    html = '<ul class="comment-list"><li class="comment"><div class="comment-text">'
    poll_id = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    pages_df = spark.range(9000).withColumns(
        {
            "fetch_id": col("id"),
            "poll_id": poll_id,
            "url": poll_id.cast("string"),
            "fetched_at": timestamp_seconds("id"),
            "html": concat(lit(html), md5(col("id").cast("string"))),
        }
    )
    entries_df = spark.range(9000).selectExpr(
        "id AS poll_id",
        "string(id) AS article_url",
        "1 AS item_no",
        "'' AS article_title",
    )
    with session_settings(spark, AGGRESSIVE_SKEW_JOIN_CONF):
        assert "skew=true" in get_final_plan(
            extract_observations(entries_df, parse_pages(pages_df))
        )


def test_lexicon_join_handles_skewed_words_and_texts(spark, as_if_huge):
    # AQE measures skew in compressed bytes, so a repeated word needs many rows to count as skewed.
    num_rows = 90_000
    entries_df = spark.range(num_rows).selectExpr(
        "string(id) AS word", "array(id) AS vector"
    )
    text = when(col("id") % 3 == 0, "").otherwise(concat_ws(" ", lit("0 0 0"), "id"))
    texts_df = spark.range(num_rows).withColumn("text", text)
    with session_settings(spark, AGGRESSIVE_SKEW_JOIN_CONF):
        scored_df = Lexicon(entries_df, 1).add_up(texts_df, "text", [0], "total")
        result_df = scored_df.withColumn("task", spark_partition_id())
        assert re.search(r"skew=true\) \[word#", get_final_plan(result_df))
        assert (
            max(result_df.toArrow()["task"].value_counts().field("counts").to_pylist())
            < num_rows / 5
        )

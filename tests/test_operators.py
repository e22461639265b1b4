"""Test that skew-aware operators match their standard equivalents and keep partitions balanced."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lag,
    lead,
    lit,
    nullif,
    pmod,
    repeat,
    spark_partition_id,
    struct,
    try_multiply,
    when,
    xxhash64,
)

from moodwire import settings
from moodwire.operators.components import connected_components
from moodwire.operators.lexicon import Lexicon
from moodwire.operators.lookups import join_lookup
from moodwire.operators.sizing import estimate_size_bytes, fits_broadcast
from moodwire.operators.vectors import sum_over_partitions
from moodwire.operators.windows import BLOCK_COLUMN, SkewAwareWindows
from tests.support.compare import assert_same_rows
from tests.support.folders import session_settings

NUM_ROWS = 30_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have a null key and a quarter share a hot key."""
    bucket = pmod(xxhash64("id"), lit(1200))
    key = (
        when(bucket < 400, None)
        .when(bucket < 700, "hot")
        .otherwise(bucket.cast("string"))
    )
    seq = when(col("id") == 0, 2**62).otherwise(try_multiply("id", "id") - 10**6)
    value = nullif(col("id") % 7, lit(0))
    return spark.range(NUM_ROWS).select(
        key.alias("key"), seq.alias("seq"), value.alias("value")
    )


def test_skew_aware_windows_match_standard_windows(skewed, as_if_huge):
    partition_window = Window.partitionBy("key")
    ordered_window = partition_window.orderBy("seq")
    expected = skewed.withColumns(
        {
            "previous": lag(struct("seq", "value")).over(ordered_window),
            "following": lead(struct("value")).over(ordered_window),
            "number": count("*").over(ordered_window),
            "least": F.min("seq").over(partition_window),
            "total": F.sum("value").over(partition_window),
        }
    )
    actual = SkewAwareWindows(skewed, ["key"], col("seq")).add(
        skewed,
        previous=["seq", "value"],
        following=["value"],
        running={"number": lit(1)},
        totals={"least": (F.min, "seq"), "total": (F.sum, "value")},
    )
    assert_same_rows(actual.drop(BLOCK_COLUMN), expected)
    max_block_rows = (
        actual.groupBy("key", BLOCK_COLUMN).count().agg(F.max("count")).first()[0]
    )
    assert max_block_rows < NUM_ROWS / 12


def test_uniform_distribution_has_no_hot_keys(spark, as_if_huge):
    uniform_df = spark.range(NUM_ROWS).withColumn("key", col("id") % 5000)
    assert not SkewAwareWindows(uniform_df, ["key"], col("id")).has_hot_keys


@pytest.mark.parametrize("is_huge", [False, True])
def test_connected_components_on_chain_star_and_random_graphs(spark, request, is_huge):
    if is_huge:
        request.getfixturevalue("as_if_huge")
    rng = Random(0)
    chain = rng.sample(range(500), 500)
    edges = [*zip(chain, chain[1:]), *((1300, leaf) for leaf in range(1000, 1600))]
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(250)
    ]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    )
    roots_df = connected_components(
        spark.createDataFrame(edges, "node int, neighbour int")
    )
    assert sorted(roots_df.collect()) == expected


@pytest.mark.parametrize("limit", [0, 1 << 20], ids=["joined", "broadcast"])
def test_connected_components_merges_hubs_with_min_and_max_ids(spark, limit):
    hub = when(col("id") % 2 == 0, 0).otherwise(5000)
    edges_df = spark.range(1, 5001).select(
        col("id").alias("node"), hub.alias("neighbour")
    )
    with session_settings(spark, {settings.BROADCAST_BYTES_KEY: limit}):
        roots_df = connected_components(edges_df)
    assert sorted(roots_df.collect()) == [(node, 0) for node in range(1, 5001)]


def test_size_estimate_does_not_grow_with_iterations(spark):
    def count_estimate_digits(length):
        chain_df = spark.range(length).selectExpr("id AS node", "id + 1 AS neighbour")
        return len(str(estimate_size_bytes(connected_components(chain_df))))

    assert count_estimate_digits(16) == count_estimate_digits(2)


@pytest.mark.parametrize("limit", [0, 1 << 20], ids=["joined", "broadcast"])
def test_join_lookup_preserves_rows_and_avoids_skew(spark, limit):
    df = spark.range(NUM_ROWS, numPartitions=8).selectExpr(
        "id", "if(id % 2 = 0, 0, id) AS key"
    )
    lookup_df = spark.range(100).selectExpr("id AS key", "-id AS value")
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with session_settings(
        spark, {settings.BROADCAST_BYTES_KEY: limit} | no_coalesce_conf
    ):
        joined_df = join_lookup(df, lookup_df, "key", col("id"))
        rows = joined_df.withColumn("task", spark_partition_id()).collect()
    assert sorted(row.id for row in rows) == list(range(NUM_ROWS))
    assert all(row.value == (-row.key if row.key < 100 else None) for row in rows)
    assert np.bincount([row.task for row in rows]).max() < NUM_ROWS / 3


@pytest.mark.parametrize("limit", [0, 10_000], ids=["joined", "broadcast"])
def test_lexicon_preserves_order_duplicates_and_empty_texts(spark, limit):
    entries_df = spark.createDataFrame(
        [("a", [1]), ("b", [2])], "word string, vector array<bigint>"
    )
    texts = ["B, x a  b", None, "x", "", "a"]
    df = spark.createDataFrame(enumerate(texts), "no int, text string")
    with session_settings(spark, {settings.BROADCAST_BYTES_KEY: limit}):
        actual = Lexicon(entries_df, 1).apply(df, "text", lambda ids: ids, "ids")
    assert [row.ids for row in sorted(actual.collect())] == [[2, 1, 2], [], [], [], [1]]


def test_sum_over_partitions_with_multilevel_tree_aggregation(spark):
    def scaled_sum(scale, batches):
        return scale * sum(batch["id"].to_numpy().sum() for batch in batches)

    df = spark.range(100, numPartitions=11)
    total = sum_over_partitions(df, np.array([1.0, -2.0]), scaled_sum, size=2, fan_in=2)
    assert total.tolist() == [4950, -9900]


def test_fits_broadcast_uses_uncompressed_size(spark):
    compressible_df = spark.range(100).select(repeat(lit("a"), 10_000).alias("text"))
    with session_settings(spark, {settings.BROADCAST_BYTES_KEY: 500_000}):
        assert not fits_broadcast(compressible_df)
        assert fits_broadcast(compressible_df.limit(40))

"""Remove repeated passages with a sparse suffix array, built by a distributed merge sort.

See Lee et al., "Deduplicating Training Data Makes Language Models Better" (2022).

1. Every window of every text is assigned to an anchor (``anchors``). With 200-byte windows this
   selects about one suffix in 85 and misses no duplicates, since equal windows have equal anchors.
2. Each task sorts its suffixes and sends front-coded runs to the nodes that own their first bytes.
3. Each node merges its runs with a loser tree (``string_runs``), which also yields the common
   prefix lengths used to find repeated windows (``suffix_sort``).

Hashes only determine how suffixes are partitioned. Duplicates are detected by comparing bytes.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    desc,
    length,
    lit,
    sha2,
    size,
    sort_array,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from moodwire import settings
from moodwire.llm.anchors import MAX_BYTES, AnchorRule
from moodwire.llm.arrays import slice_text_batches
from moodwire.llm.corpus import (
    doc_id,
    map_texts,
    read_documents,
    text_or_empty,
    with_unique_columns,
)
from moodwire.llm.suffix_sort import (
    MESSAGE_SCHEMA,
    SPAN_SCHEMA,
    TEXT_KEY,
    MergeNetwork,
    anchored_suffixes,
)
from moodwire.operators.sizing import broadcast_if_small
from moodwire.workspace import checkpoint_dataframe

WIDTH = 200

_TEXT_BYTES_PER_NODE = 6 * settings.MIB
_HOT_GRAM_SAMPLE_COUNT = 32

# Caps the hot-gram list sent to every task at 512 KiB per gram length. A gram beyond the cap is
# sorted like any other and accounts for fewer than 1 in 65,536 suffixes.
_HOT_GRAMS_PER_LENGTH = 1 << 16


def _keyed_texts(documents: DataFrame) -> DataFrame:
    """Return keyed binary texts. The hash distinguishes texts with duplicate or null IDs."""
    text = text_or_empty().cast("binary")
    key_columns = coalesce(doc_id(), lit(0)).alias("doc_key"), xxhash64(text).alias(
        "text_hash"
    )
    return documents.select(doc_id(), *key_columns, text.alias("text"))


def _build_balanced_anchor_rule(
    texts: DataFrame, width: int, crowd_size: int
) -> AnchorRule:
    """Build an anchor rule that limits each gram to roughly ``crowd_size`` distinct contexts.

    Hot grams are estimated from a sample, like the splitters of a sample sort. They affect only
    load balancing, not the result.
    """
    sample_modulus = max(1, crowd_size // _HOT_GRAM_SAMPLE_COUNT)
    sample = checkpoint_dataframe(
        texts.filter(xxhash64(*TEXT_KEY) % sample_modulus == 0).hint("rebalance")
    )

    def find_hot_grams(rule: AnchorRule) -> np.ndarray:
        def extract_contexts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for suffixes in anchored_suffixes(batches, rule):
                yield pa.record_batch(
                    {name: suffixes[name] for name in ("gram", "context")}
                )

        hot_grams = (
            map_texts(sample, extract_contexts, "gram bigint, context binary")
            .groupBy("gram")
            .agg(count_distinct(xxhash64("context")).alias("sightings"))
            .filter(col("sightings") * sample_modulus > crowd_size)
            .orderBy(desc("sightings"))
            .limit(_HOT_GRAMS_PER_LENGTH)
        )
        return np.array([row.gram for row in hot_grams.collect()], np.int64)

    rule = AnchorRule(width)
    for _ in rule.gram_lengths[1:]:
        new_hot_grams = find_hot_grams(rule)
        if not len(new_hot_grams):
            break
        rule = AnchorRule(width, np.union1d(rule.crowded, new_hot_grams))
    return rule


def _find_duplicate_spans(texts: DataFrame, network: MergeNetwork) -> DataFrame:
    def shuffle_and_apply(
        messages: DataFrame, func: Callable, schema: pa.Schema
    ) -> DataFrame:
        by_node = messages.repartitionById(network.nodes, "node").groupBy("node")
        return by_node.applyInArrow(
            lambda table: func(table), from_arrow_schema(schema)
        )

    messages = map_texts(texts, network.form_runs, from_arrow_schema(MESSAGE_SCHEMA))
    for step in range(2, network.steps + 1):
        messages = shuffle_and_apply(
            messages, partial(network.relay, step), MESSAGE_SCHEMA
        )
    return shuffle_and_apply(messages, network.read_repeats, SPAN_SCHEMA)


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each text's spans into ``edges``, a sorted array of alternating starts and ends."""
    window = Window.partitionBy(*TEXT_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    is_new_span = col("reach").isNull() | (col("start") > col("reach"))
    starts, prev_ends = (
        collect_list(when(is_new_span, col(name))) for name in ("start", "reach")
    )
    edges = sort_array(concat(starts, prev_ends, array(F.max("end"))))
    return (
        spans.withColumn("reach", prev_max_end)
        .groupBy(*TEXT_KEY)
        .agg(edges.alias("edges"))
    )


def _bytes_outside_spans(text: bytes, edges: list[int]) -> bytes:
    bounds = [0, *edges, len(text)]
    return b"".join(text[start:end] for start, end in batched(bounds, 2))


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, 4 * settings.MIB):
        cleaned = list(
            map(
                _bytes_outside_spans,
                batch["text"].to_pylist(),
                batch["edges"].to_pylist(),
            )
        )
        yield batch.drop_columns("text").append_column(
            "text", pa.array(cleaned, pa.binary())
        )


@with_unique_columns
def remove_repeated_passages(
    documents: DataFrame,
    width: int = WIDTH,
    crowd_size: int = 8192,
    max_fan: int = 1024,
) -> DataFrame:
    """Remove every byte covered by a ``width``-byte substring that occurs more than once.

    For each row, returns ``doc_id``, ``n_bytes``, the removed ``spans`` (maximal, with ``start``
    and exclusive ``end`` as UTF-8 byte offsets) and the ``kept`` bytes, which may begin or end
    mid-character. All occurrences are removed, including those that overlap or are in the same
    document. Substrings never cross document boundaries.

    Null texts are treated as empty, texts shorter than ``width`` are unchanged, and long texts are
    searched in full. Rows with null or duplicate IDs are processed like any other, so duplicate
    rows match each other. Other columns are ignored, and empty input yields empty output.

    ``crowd_size`` limits the suffixes per gram and ``max_fan`` limits the fan-out per shuffle. They
    affect only the execution plan.
    """
    if not 0 < width <= MAX_BYTES // 2 or max_fan < 2:
        raise ValueError(
            f"width must be from 1 to {MAX_BYTES // 2} and max_fan at least 2"
        )
    keyed = _keyed_texts(documents)
    texts = keyed.drop("doc_id")
    text_length = length("text").cast("bigint")
    total_bytes = texts.agg(F.sum(text_length)).first()[0] or 0
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    min_nodes = max(4 * parallelism, math.ceil(total_bytes / _TEXT_BYTES_PER_NODE))
    network = MergeNetwork.with_nodes(
        _build_balanced_anchor_rule(texts, width, crowd_size), min_nodes, max_fan
    )
    duplicate_spans = checkpoint_dataframe(
        _merge_spans(_find_duplicate_spans(texts, network))
    )

    edges = coalesce("edges", array().cast("array<bigint>")).alias("edges")
    texts_with_edges = keyed.join(
        broadcast_if_small(duplicate_spans), TEXT_KEY, "left"
    ).select("doc_id", text_length.alias("n_bytes"), edges, "text")
    starts = F.filter("edges", lambda _, index: index % 2 == 0).alias("start")
    ends = F.filter("edges", lambda _, index: index % 2 == 1).alias("end")
    return map_texts(texts_with_edges, _remove_spans, texts_with_edges.schema).select(
        "doc_id",
        "n_bytes",
        arrays_zip(starts, ends).alias("spans"),
        col("text").alias("kept"),
    )


def summarize_removal(cleaned: DataFrame) -> DataFrame:
    """Summarize each row as byte and span counts plus the SHA-256 of its ``kept`` bytes."""
    return cleaned.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by repeated passages of at least 200 bytes."""
    return summarize_removal(remove_repeated_passages(read_documents(spark, data_dir)))

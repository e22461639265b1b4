"""Streaming topic ranking over 24-hour windows that slide every hour."""

import operator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bitwise_not,
    call_function,
    coalesce,
    col,
    concat_ws,
    desc,
    expr,
    from_json,
    inline,
    lit,
    pmod,
    posexplode,
    struct,
    timestamp_micros,
    to_json,
    unix_micros,
)

from moodwire.functions.text import is_non_empty
from moodwire.functions.time import DAY, HOUR, floor_div, period_index
from moodwire.operators.ranking import top_per_group
from moodwire.schemas import INT, LONG, STRING, TIMESTAMP, build_schema
from moodwire.sources.tables import stream_table
from moodwire.stores.batches import BatchId
from moodwire.stores.totals import DailyTable, DailyTotals
from moodwire.streaming.job import StreamJob
from moodwire.streaming.state import fold_per_key, id_stem
from moodwire.workspace import resolve_job_dir

RANKING_SCHEMA = build_schema(
    window_start=TIMESTAMP,
    topic=STRING,
    window_end=TIMESTAMP,
    topic_rank=INT,
    comments=LONG,
)

_WINDOWS_PER_DAY = 24
_ALL_WINDOWS_MASK = (1 << _WINDOWS_PER_DAY) - 1

# A block is a bitmask of consecutive windows stored in a long, excluding the sign bit.
_WINDOWS_PER_BLOCK = 63

# Each state row costs a Python call, which is far more expensive than an extra entry in the row.
# Rows therefore span three weeks; the cap keeps them from growing with the age of the stream.
_BLOCKS_PER_CELL = 8


class SlidingRanking(StreamJob):
    """Maintains exact distinct comment counts per window and topic, however late events arrive.

    Each event falls into 24 windows, spanning one or two blocks. For each comment, topic and block,
    the state holds a bitmask of the comment's windows, and a count is incremented only when a bit
    is first set. Only the days affected by a batch are recounted and reranked.
    """

    name = "sliding_ranking"

    def __init__(self, spark: SparkSession, home: str, topics: int = 7):
        super().__init__(spark, home)
        self.topics = topics
        key_schema = build_schema(window_start=TIMESTAMP, topic=STRING)
        self.counts = DailyTotals(
            spark, f"{home}/window_counts", key_schema, build_schema(comments=LONG)
        )
        self.ranking = DailyTable(
            spark, f"{home}/window_ranking", RANKING_SCHEMA, "window_start"
        )

    def prepare(self, events_df: DataFrame) -> DataFrame:
        first_window = period_index("created_at", HOUR) - (_WINDOWS_PER_DAY - 1)
        block = floor_div(first_window, _WINDOWS_PER_BLOCK)
        offset = pmod(first_window, lit(_WINDOWS_PER_BLOCK)).cast("int")
        windows_mask = lit(_ALL_WINDOWS_MASK).cast(LONG)
        full_block_mask = (1 << _WINDOWS_PER_BLOCK) - 1
        first_block_mask = call_function("shiftleft", windows_mask, offset).bitwiseAND(
            full_block_mask
        )
        next_block_mask = call_function(
            "shiftright", windows_mask, _WINDOWS_PER_BLOCK - offset
        )
        block_masks = array(
            struct(block.alias("block"), first_block_mask.alias("value")),
            struct((block + 1).alias("block"), next_block_mask.alias("value")),
        )
        cell_index = floor_div(col("block"), _BLOCKS_PER_CELL)
        masks_df = (
            events_df.dropna(subset=["topic", "created_at"])
            .filter(is_non_empty("id"))
            .select("id", "topic", inline(block_masks))
            .filter(col("value") != 0)
            .withColumn("cell", concat_ws(" ", cell_index, id_stem()))
            .withColumn("key", to_json(struct("block", "topic", "id")))
        )
        newly_set_bits = col("arrived").bitwiseAND(
            bitwise_not(coalesce("before", lit(0)))
        )
        return (
            fold_per_key(masks_df, operator.or_)
            .withColumn("key", from_json("key", build_schema(block=LONG, topic=STRING)))
            .select("key.block", "key.topic", newly_set_bits.alias("gained"))
        )

    def store(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        increments_df = _count_new_comments_per_window(batch_df)
        counts_df = self.counts.add(increments_df, batch_id)
        order_by = [desc("comments"), "topic"]
        top_topics_df = top_per_group(
            counts_df, ["window_start"], order_by, self.topics, "topic_rank"
        )
        window_end = timestamp_micros(unix_micros("window_start") + DAY)
        self.ranking.replace_days(
            top_topics_df.withColumn("window_end", window_end), batch_id
        )


def _count_new_comments_per_window(masks_df: DataFrame) -> DataFrame:
    """Count new comments per window and topic, aggregating before exploding blocks into windows."""
    bit_sums = (
        expr(f"sum(getbit(gained, {offset}))") for offset in range(_WINDOWS_PER_BLOCK)
    )
    window_start = timestamp_micros(
        (col("block") * _WINDOWS_PER_BLOCK + col("offset")) * HOUR
    )
    return (
        masks_df.groupBy("block", "topic")
        .agg(array(*bit_sums).alias("sums"))
        .select("block", "topic", posexplode("sums").alias("offset", "comments"))
        .filter(col("comments") > 0)
        .select(window_start.alias("window_start"), "topic", "comments")
    )


def stream_trending_24h(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    every: float | None = None,
) -> DataFrame:
    """Maintain the top seven topics by comment count over a 24-hour window that slides hourly."""
    job = SlidingRanking(spark, resolve_job_dir(spark, home))
    job.run(stream_table(spark, data_dir, "raw_comments"), every=every)
    return job.ranking.read()

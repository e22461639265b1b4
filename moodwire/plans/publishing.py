"""Publish collected comments as JSON messages keyed by article."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, to_json, when

from moodwire.operators.windows import SkewAwareWindows
from moodwire.sources.messages import MESSAGE_FIELDS, TOPIC_PREFIX
from moodwire.sources.tables import rename_comment_column, read_table
from moodwire.stores.batches import save_table
from moodwire.workspace import resolve_job_dir

MESSAGES_PER_BATCH = 1_000_000

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS",
}


def serialize_messages(observations_df: DataFrame) -> DataFrame:
    """Serialize each observation to a UTF-8 ``key`` and ``value`` with a 1-based ``key_position``.

    Each article's messages are contiguous and sorted. A hot article is spread over consecutive
    partitions so that no single task processes all of its messages.
    """
    windows = SkewAwareWindows(observations_df, ["article_url"], col("seq"))
    partitioned_df = windows.keep_together(rename_comment_column(observations_df))
    numbered_df = windows.add(partitioned_df, running={"key_position": lit(1)})
    return numbered_df.sortWithinPartitions("article_url", "seq").select(
        "seq",
        col("article_url").cast("binary").alias("key"),
        "key_position",
        to_json(struct(*MESSAGE_FIELDS), _JSON_OPTIONS).cast("binary").alias("value"),
    )


def split_into_batches(
    outbox_df: DataFrame, per_key: int = MESSAGES_PER_BATCH
) -> Iterator[DataFrame]:
    """Split the outbox into batches to send sequentially, each partitioned by key.

    A broker guarantees ordering only per producer, so each key in a batch goes to a single task.
    A batch holds the next ``per_key`` messages of every key, which caps a hot article's load on
    that task. Null-key messages need no ordering and are spread over all tasks of the first batch.
    """
    has_key = col("key").isNotNull()
    max_position = outbox_df.filter(has_key).agg(F.max("key_position")).first()[0] or 1
    for offset in range(0, max_position, per_key):
        in_batch = has_key & col("key_position").between(offset + 1, offset + per_key)
        batch_df = outbox_df.filter(in_batch if offset else in_batch | ~has_key)
        partitioned_df = batch_df.repartition("key", when(~has_key, col("seq")))
        yield partitioned_df.sortWithinPartitions("key", "key_position")


def send_to_kafka(
    outbox_df: DataFrame, servers: str, topic: str = TOPIC_PREFIX
) -> None:
    """Send the outbox to a Kafka topic, preserving per-key order. Requires the Kafka connector."""
    for batch_df in split_into_batches(outbox_df):
        writer = batch_df.select("key", "value").write.format("kafka")
        writer.option("kafka.bootstrap.servers", servers).option("topic", topic).save()


def publish_messages(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    servers: str | None = None,
    prefix: str = TOPIC_PREFIX,
) -> DataFrame:
    """Write every collected comment to the outbox as a JSON message, in order per article.

    If ``servers`` is set, also send the outbox to the topic named ``prefix`` on that Kafka cluster.
    """
    messages_df = serialize_messages(read_table(spark, data_dir, "raw_comments"))
    outbox_df = save_table(messages_df, resolve_job_dir(spark, home), "outbox")
    if servers:
        send_to_kafka(outbox_df, servers, prefix)
    return outbox_df.select(
        "seq",
        col("key").cast("string").alias("msg_key"),
        "key_position",
        col("value").cast("string").alias("msg_value"),
    )

"""Comment ingestion and change history, which the current state alone does not retain."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
    xxhash64,
)

from moodwire.functions.text import digest, is_non_empty
from moodwire.operators.sizing import broadcast_if_small
from moodwire.operators.windows import SkewAwareWindows
from moodwire.sources.tables import (
    get_first_observations,
    read_master_history,
    read_table,
)
from moodwire.stores.batches import save_table
from moodwire.workspace import checkpoint_dataframe, resolve_job_dir

VERSIONED_COLUMNS = ("user_comment", "topic", "score", "sentiment")


def collector_counts(observations: DataFrame) -> DataFrame:
    """Count observations and new comments per collector run and article, with each run's total."""
    keys = ["run_id", "article_url", "article_title"]
    all_rows = observations.select(*keys, lit(False).alias("is_first"))
    first_seen = get_first_observations(observations).select(
        *keys, lit(True).alias("is_first")
    )
    counts = (
        all_rows.unionByName(first_seen)
        .groupBy(*keys)
        .agg(
            count_if(~col("is_first")).alias("comments"),
            count_if("is_first").alias("new_comments"),
        )
    )
    return (
        SkewAwareWindows(
            observations, ["run_id"], xxhash64("article_url", "article_title")
        )
        .add(counts, totals={"run_comments": (F.sum, "comments")})
        .select(*counts.columns, "run_comments")
    )


def comment_lifetimes(observations: DataFrame) -> DataFrame:
    """Summarise each comment's observation times, score changes and number of distinct texts.

    The first and last scores are chosen by event time, not arrival time, and ignore observations
    without a score or timestamp. Rows without an id are excluded.
    """
    has_score_and_time = col("score").isNotNull() & col("created_at").isNotNull()
    timed_score = when(has_score_and_time, struct("created_at", "seq", "score"))
    return (
        observations.filter(is_non_empty("id"))
        .withColumn("comment_text", digest("comment_text"))
        .groupBy("id")
        .agg(
            count("*").alias("sightings"),
            F.min("created_at").alias("first_seen"),
            F.max("created_at").alias("last_seen"),
            F.min(timed_score)["score"].alias("first_score"),
            F.max(timed_score)["score"].alias("last_score"),
            (F.max(timed_score)["score"] - F.min(timed_score)["score"]).alias(
                "score_gain"
            ),
            F.max("score").alias("peak_score"),
            count_distinct("comment_text").alias("text_versions"),
        )
    )


def versions(
    log: DataFrame,
    first: Mapping[str, str] | None = None,
    last: Mapping[str, str] | None = None,
    size: int | None = None,
) -> DataFrame:
    """Build an SCD Type 2 history of each comment's text, topic, score and label.

    Consecutive writes with the same values form one version, valid from ``from_seq`` (inclusive)
    to ``to_seq`` (exclusive, null for the current version). Reverting to earlier values starts a
    new version; duplicate log rows count once. ``first`` and ``last`` map extra output columns to
    log columns taken from a version's first and last write. ``size`` is the log's row count, if
    known, and avoids a counting pass.

    If there are hot keys, the windows run on checkpointed digests, and texts are joined back only
    for the resulting versions.
    """
    first, last = first or {}, last or {}
    windows = SkewAwareWindows(log, ["id"], col("seq"), size)
    content = struct(digest("user_comment"), "topic", "score", "sentiment").alias(
        "content"
    )
    last_write_fields = struct("seq", *last.values()).alias("ending")
    df = log.select(
        "seq", "id", "user_comment", content, last_write_fields, *first.values()
    )
    if windows.has_hot_keys:
        df = checkpoint_dataframe(df.drop("user_comment").distinct())
    else:
        # Without hot keys no row has many duplicates, so deduplicate after the window's shuffle.
        df = windows.keep_together(df).distinct()
    writes = windows.add(
        df,
        previous=["content", "ending"],
        running={"write_no": lit(1)},
        totals={"all_writes": (F.sum, lit(1)), "final": (F.max, "ending")},
    )
    version_starts = writes.filter(~col("previous.content").eqNullSafe(col("content")))
    versioned = windows.add(
        (
            checkpoint_dataframe(version_starts)
            if windows.has_hot_keys
            else version_starts
        ),
        following=["seq", "write_no", "previous"],
        running={"version_no": lit(1)},
    )
    if windows.has_hot_keys:
        versioned = checkpoint_dataframe(versioned)
        version_keys = broadcast_if_small(versioned.select("seq"))
        texts = log.select("seq", "user_comment").join(version_keys, "seq", "semi")
        versioned = versioned.join(texts.dropDuplicates(["seq"]), "seq")
    next_start = coalesce("following.write_no", col("all_writes") + 1)
    last_write = coalesce("following.previous.ending", "final")
    return versioned.select(
        "id",
        "version_no",
        col("seq").alias("from_seq"),
        col("following.seq").alias("to_seq"),
        (next_start - col("write_no")).alias("writes"),
        "user_comment",
        *(f"content.{name}" for name in VERSIONED_COLUMNS[1:]),
        *(col(column).alias(name) for name, column in first.items()),
        *(last_write[column].alias(name) for name, column in last.items()),
    )


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and new comments ingested per collector run and article."""
    return collector_counts(read_table(spark, data_dir, "raw_comments"))


def comment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each comment was first and last seen, its score changes and its edits."""
    return comment_lifetimes(read_table(spark, data_dir, "raw_comments"))


def comment_versions(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Save the master log as an SCD Type 2 history table with one row per comment version."""
    history = versions(read_master_history(spark, data_dir))
    return save_table(history, resolve_job_dir(spark, home), "comment_versions")

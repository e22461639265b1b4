"""Data quality checks for the message log and the master and processed stores."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_max,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    length,
    lit,
    regexp_extract_all,
    shiftright,
    struct,
    transform,
    when,
)

from moodwire import schemas
from moodwire.functions.labels import has_known_topic, has_valid_label
from moodwire.functions.text import digest, is_non_empty
from moodwire.functions.time import (
    DAY,
    HOUR,
    MILLISECOND,
    MINUTE,
    truncate_to_period,
    elapsed_micros,
    utc_day,
)
from moodwire.operators.windows import SkewAwareWindows
from moodwire.sources.messages import decode_messages
from moodwire.sources.tables import (
    get_current_comments,
    read_master_history,
    read_master_writes,
    read_processed_comments,
    read_table,
)


def find_offset_gaps(deliveries: DataFrame) -> DataFrame:
    """Summarise duplicate deliveries and missing offsets per broker partition.

    Offsets are packed into 64-bit bitmaps before the shuffle. A gap is then either a run of zeros
    within a bitmap or the distance from the previous bitmap's last offset.
    """
    keys = ["broker_topic", "msg_partition"]
    offset = col("msg_offset")
    bit = call_function(
        "shiftleft", lit(1).cast("bigint"), offset.bitwiseAND(63).cast("int")
    )
    bucketed = deliveries.withColumn("bitmap_no", shiftright(offset, 6))
    bitmaps = bucketed.groupBy(*keys, "bitmap_no").agg(
        count("*").alias("deliveries"),
        bit_or(bit).alias("bits"),
        F.min(offset).alias("first_offset"),
        F.max(offset).alias("last_offset"),
        F.max("msg_time").alias("latest_time"),
    )
    zero_runs = regexp_extract_all(F.bin("bits"), lit("(0++)1"))
    boundary_gap = col("first_offset") - col("previous.last_offset") - 1
    inner_gaps = transform(zero_runs, lambda run: length(run).cast("bigint"))
    gap_sizes = array_append(inner_gaps, boundary_gap)
    message_count = F.sum(bit_count("bits"))
    return (
        SkewAwareWindows(bucketed, keys, col("bitmap_no"))
        .add(bitmaps, previous=["last_offset"])
        .withColumn("gap_sizes", F.filter(gap_sizes, lambda size: size > 0))
        .groupBy(*keys)
        .agg(
            F.sum("deliveries").alias("deliveries"),
            message_count.alias("messages"),
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            F.sum(F.size("gap_sizes")).alias("gaps"),
            (F.max("last_offset") - F.min("first_offset") - message_count + 1).alias(
                "missing_offsets"
            ),
            coalesce(F.max(array_max("gap_sizes")), lit(0)).alias("largest_gap"),
            F.max("latest_time").alias("latest_time"),
        )
    )


def hourly_delays(messages: DataFrame) -> DataFrame:
    """Summarise observation-to-broker latency of valid messages per UTC hour of arrival.

    The ``over_`` counts overlap: a message more than a day late is in all three. Messages without
    an observation time count as ``undated``, and negative delays (clock skew) as ``from_future``.
    """
    delay = elapsed_micros("created_at", "msg_time")
    thresholds = {"over_a_minute": MINUTE, "over_an_hour": HOUR, "over_a_day": DAY}
    return messages.groupBy(
        truncate_to_period("msg_time", HOUR).alias("hour_start")
    ).agg(
        count("*").alias("messages"),
        count_if(delay.isNull()).alias("undated"),
        count_if(delay < 0).alias("from_future"),
        *(
            count_if(delay > threshold).alias(name)
            for name, threshold in thresholds.items()
        ),
        F.max(delay).alias("longest_delay_micros"),
    )


def _prepare_for_comparison(df: DataFrame, alias: str, metadata_col: str) -> DataFrame:
    """Select non-null ids, ``metadata_col`` and a struct ``alias`` of the normalised fields."""
    normalised = df.filter(col("id").isNotNull()).withColumns(
        {
            "user_comment": digest("user_comment"),
            "score": col("score").cast("double"),
            "created_at": truncate_to_period("created_at", MILLISECOND),
        }
    )
    return normalised.select(
        "id", metadata_col, struct(*schemas.COMMENT_SCHEMA.names[1:]).alias(alias)
    )


def reconcile_stores(log: DataFrame, processed: DataFrame) -> DataFrame:
    """Return ids that are missing from one store or have different values in the two.

    ``finding`` is ``only_master``, ``only_processed`` or ``differs``. For ``differs``,
    ``differing`` lists the mismatched columns. Values are compared at the processed table's
    precision. Null ids are excluded because that table cannot store them.
    """
    master, replica = col("master"), col("copy")

    def name_if_mismatched(name: str) -> Column:
        return when(~master[name].eqNullSafe(replica[name]), name)

    mismatched_cols = concat_ws(
        ",", *map(name_if_mismatched, schemas.COMMENT_SCHEMA.names[1:])
    )
    finding = (
        when(replica.isNull(), "only_master")
        .when(master.isNull(), "only_processed")
        .when(mismatched_cols != "", "differs")
    )
    return (
        get_current_comments(_prepare_for_comparison(log, "master", "seq"))
        .join(_prepare_for_comparison(processed, "copy", "stored_at"), "id", "full")
        .filter(finding.isNotNull())
        .select(
            "id",
            finding.alias("finding"),
            when(finding == "differs", mismatched_cols).alias("differing"),
            col("seq").alias("master_seq"),
            "stored_at",
        )
    )


def daily_defect_counts(log: DataFrame) -> DataFrame:
    """Count distinct writes, duplicate rows and writes with each defect per UTC day."""
    defects = {
        "no_id": ~is_non_empty("id"),
        "no_text": ~is_non_empty("user_comment"),
        "no_article": ~is_non_empty("article_url"),
        "no_topic": ~has_known_topic(),
        "no_score": col("score").isNull(),
        "bad_label": ~has_valid_label(),
    }
    return (
        log.withColumns({"seen_day": utc_day("created_at"), **defects})
        .groupBy("seq", "seen_day", *defects)
        .agg(count("*").alias("copies"))
        .groupBy("seen_day")
        .agg(
            count("*").alias("writes"),
            F.sum(col("copies") - 1).alias("repeated_rows"),
            *(count_if(name).alias(name) for name in defects),
        )
    )


def message_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every broker partition for duplicate deliveries and missing offsets."""
    return find_offset_gaps(read_table(spark, data_dir, "comment_messages"))


def message_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly observation-to-broker latency to help detect collector lag."""
    return hourly_delays(decode_messages(spark, data_dir))


def store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between the master and processed tables, as dual writes are not atomic."""
    return reconcile_stores(
        read_master_writes(spark, data_dir), read_processed_comments(spark, data_dir)
    )


def master_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per day how many master writes lack an id, text, article, topic, score or label."""
    return daily_defect_counts(read_master_history(spark, data_dir))

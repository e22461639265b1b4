"""Tuning parameters, read from the Spark session config so they can be set with ``--conf``."""

from datetime import UTC, datetime

from pyspark.sql import SparkSession

BROADCAST_BYTES_KEY = "spark.moodwire.broadcastBytes"
SPLIT_ABOVE_ROWS_KEY = "spark.moodwire.splitAboveRows"
BATCH_BYTES_KEY = "spark.moodwire.batchBytes"
JDBC_URL_KEY = "spark.moodwire.jdbcUrl"

MIB = 1 << 20

# Default timestamp that the named queries write to stored rows, so their results are reproducible.
# A clock of None uses each batch's processing time, which is what the CLI passes.
FIXED_CLOCK = datetime(2025, 3, 8, tzinfo=UTC)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum number of bytes that may be broadcast to executors."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(64 * MIB)))


def get_skew_split_threshold(spark: SparkSession) -> int:
    """Return the row count above which window functions detect and split hot keys."""
    return int(spark.conf.get(SPLIT_ABOVE_ROWS_KEY, "10000"))


def get_max_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum file bytes read per micro-batch (default: two input splits per core)."""
    default = 256 * MIB * spark.sparkContext.defaultParallelism
    return int(spark.conf.get(BATCH_BYTES_KEY, str(default)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode (a single JVM)."""
    return spark.sparkContext.master.partition("[")[0] == "local"

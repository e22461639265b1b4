"""Read input tables from a data directory, each a file or directory named ``<name>.parquet``.

The warehouse directory of a collector, load or compaction job can also be used as a data directory.
Its stores then supply ``master_log`` and ``processed_comments``, so reports see all writes so far.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from moodwire import schemas
from moodwire.functions.text import is_non_empty
from moodwire.operators.ranking import earliest_per_key, latest_per_key
from moodwire.stores import files
from moodwire.stores.batches import BatchTable, empty_dataframe
from moodwire.stores.warehouse import Warehouse
from moodwire.workspace import checkpoint_dataframe


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(schemas.INPUT_SCHEMAS[name]).parquet(
        get_table_path(data_dir, name)
    )


def read_table_or_empty(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, or return an empty DataFrame if it is missing, as on a new installation."""
    if files.exists(spark, get_table_path(data_dir, name)):
        return read_table(spark, data_dir, name)
    return empty_dataframe(spark, schemas.INPUT_SCHEMAS[name])


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream an input table from the beginning, in micro-batches of bounded size."""
    path = get_table_path(data_dir, name)
    if files.is_file(spark, path):
        # The file source only accepts directories and globs, so pass a single file as a glob.
        path = get_table_path(data_dir, "{" + name + "}")
    return (
        files.build_stream_reader(spark)
        .schema(schemas.INPUT_SCHEMAS[name])
        .parquet(path)
    )


def get_current_comments(log_df: DataFrame) -> DataFrame:
    """Return the latest master log record per id. All null ids are treated as one comment."""
    return latest_per_key(log_df, ["id"], ["seq"])


def _should_use_stored_table(table: BatchTable, data_dir: str, name: str) -> bool:
    return (
        not files.exists(table.spark, get_table_path(data_dir, name)) and table.exists()
    )


def read_master_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``master_log`` input table, or the writes still retained in a warehouse.

    ``seq`` identifies each write and orders the writes for an id. It is a string in a live master.
    """
    warehouse = Warehouse(spark, data_dir)
    if _should_use_stored_table(warehouse.master.versions, data_dir, "master_log"):
        return warehouse.master.write_log()
    if _should_use_stored_table(warehouse.compacted_log, data_dir, "master_log"):
        return warehouse.compacted_log.read().drop("writes")
    return read_table(spark, data_dir, "master_log")


def read_master_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``master_log`` input table, or the full write history of a warehouse's master table.

    Warehouse writes are renumbered in order, with gaps, so ``seq`` is an integer for both sources.
    """
    warehouse = Warehouse(spark, data_dir)
    if not _should_use_stored_table(warehouse.master.versions, data_dir, "master_log"):
        return read_table(spark, data_dir, "master_log")
    sorted_df = (
        warehouse.history().repartitionByRange("seq").sortWithinPartitions("seq")
    )
    return checkpoint_dataframe(
        sorted_df.withColumn("seq", monotonically_increasing_id())
    )


def read_current_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest master record per id, without shuffling already deduplicated data."""
    warehouse = Warehouse(spark, data_dir)
    if _should_use_stored_table(warehouse.master.versions, data_dir, "master_log"):
        return warehouse.master.current_writes()
    if _should_use_stored_table(warehouse.compacted_log, data_dir, "master_log"):
        return warehouse.compacted_log.read().drop("writes")
    return get_current_comments(read_table(spark, data_dir, "master_log"))


def stream_master_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ``master_log`` input table, or a warehouse's live master, from the beginning."""
    master = Warehouse(spark, data_dir).master
    if _should_use_stored_table(master.versions, data_dir, "master_log"):
        return master.follow_writes()
    return stream_table(spark, data_dir, "master_log")


def read_processed_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``processed_comments`` input table, or a warehouse's live processed table."""
    processed = Warehouse(spark, data_dir).processed
    if _should_use_stored_table(processed.versions, data_dir, "processed_comments"):
        return processed.read()
    return read_table(spark, data_dir, "processed_comments")


def get_first_observations(observations_df: DataFrame) -> DataFrame:
    """Return the earliest observation of each comment, excluding rows without an id."""
    return earliest_per_key(observations_df.filter(is_non_empty("id")), ["id"], ["seq"])


def rename_comment_column(observations_df: DataFrame) -> DataFrame:
    """Rename the collector's ``comment_text`` column to ``user_comment`` to match the stores."""
    return observations_df.withColumnRenamed("comment_text", "user_comment")

"""The two comment stores: the labelled master table and the primary-keyed processed table."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from moodwire import schemas
from moodwire.functions.time import MILLISECOND, clock_time, truncate_to_period
from moodwire.operators.ranking import latest_per_key
from moodwire.stores import files
from moodwire.stores.batches import BatchId, BatchTable
from moodwire.stores.keyed import KeyedTable, filter_by_keys


class PrimaryKeyError(ValueError):
    """Raised when a batch contains a null id, a duplicate id, or an id that is already stored."""


def validate_primary_key(df: DataFrame) -> int:
    """Return the row count, or raise ``PrimaryKeyError`` if any id is null or duplicated."""
    is_invalid = col("id").isNull() | (col("count") > 1)
    id_counts = df.groupBy("id").count()
    row_count, violation = id_counts.agg(
        count("*"), F.max(when(is_invalid, struct("id", "count")))
    ).first()
    if violation is not None:
        raise PrimaryKeyError(
            f"id {violation.id!r} is offered {violation['count']} time(s)"
        )
    return row_count


def add_stored_at(comments: DataFrame, clock: datetime | None) -> DataFrame:
    """Add ``stored_at`` and cast comments to the processed schema, preserving extra columns."""
    timestamped = comments.withColumn(
        "stored_at", truncate_to_period(clock_time(clock), MILLISECOND)
    )
    extra_fields = {
        f.name: f.dataType
        for f in timestamped.schema
        if f.name not in schemas.PROCESSED_SCHEMA.names
    }
    conformed = schemas.conform_to_schema(
        timestamped, schemas.build_schema(schemas.PROCESSED_SCHEMA, **extra_fields)
    )
    return conformed.withColumn(
        "created_at", truncate_to_period("created_at", MILLISECOND)
    )


class ProcessedTable(KeyedTable):
    """Unlabelled comments keyed by id. An id may be empty but not null."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, schemas.PROCESSED_SCHEMA, ["id"])
        self.refused = BatchTable(spark, f"{path}_refused", schemas.PROCESSED_SCHEMA)

    def merge(
        self,
        comments: DataFrame,
        order_by: Sequence[str],
        clock: datetime | None,
        batch: BatchId | None = None,
    ) -> None:
        """Upsert the latest row per id. Rows with a null id are skipped; see ``set_aside``."""
        valid_rows = add_stored_at(comments, clock).filter(col("id").isNotNull())
        self.upsert(latest_per_key(valid_rows, self.keys, order_by), batch, order_by)

    def set_aside(
        self, comments: DataFrame, clock: datetime | None, batch: BatchId | None = None
    ) -> None:
        """Quarantine rows with a null id in the ``refused`` table."""
        self.refused.append(
            add_stored_at(comments, clock).filter(col("id").isNull()), batch
        )

    def insert(self, comments: DataFrame, clock: datetime | None) -> int:
        """Insert all rows and return the row count, or raise ``PrimaryKeyError`` and insert none.

        Inserts hold a lock, since concurrent inserts of one id could both pass the conflict check.
        """
        rows = add_stored_at(comments, clock)
        row_count = validate_primary_key(rows)
        with files.lock(self.spark, f"{self.versions.path}/_inserting"):
            if conflict := filter_by_keys(
                rows, "id", self.write_log().select("id")
            ).first():
                raise PrimaryKeyError(f"id {conflict.id!r} is stored already")
            self.upsert(rows)
        return row_count


class Warehouse:
    """The database stored under the ``home`` directory.

    Besides the two stores, it may contain ``compacted_log``, a master log compacted to one row per
    id, and ``collector_log``, an append-only log of all the collector's writes.
    """

    def __init__(self, spark: SparkSession, home: str):
        self.master = KeyedTable(
            spark, f"{home}/comments", schemas.MASTER_SCHEMA, ["id"]
        )
        self.master.versions.keeps_appends = True
        self.processed = ProcessedTable(spark, f"{home}/processed_comments")
        self.compacted_log = BatchTable(
            spark, f"{home}/compacted_master", schemas.COMPACTED_LOG_SCHEMA
        )
        log_schema = schemas.build_schema(
            self.master.versions.schema, fetch_id=schemas.LONG
        )
        self.collector_log = BatchTable(spark, f"{home}/collector_log", log_schema)

    @property
    def tables(self) -> dict[str, KeyedTable]:
        """The master and processed tables, keyed by table name."""
        return {"comments": self.master, "processed_comments": self.processed}

    def ensure(self) -> None:
        """Create any missing tables without modifying existing data."""
        for table in self.tables.values():
            table.ensure()

    def history(self) -> DataFrame:
        """Return all writes to the master table, including superseded ones, with a string ``seq``.

        Combines the collector's log with the batches from all other writers, whose ``fetch_id``
        is null.
        """
        logged_writers = {
            folder.batch.writer for folder in self.collector_log.folders()
        }
        versions = self.master.versions
        other_folders = [
            f
            for f in versions.folders()
            if not f.replaces and f.batch.writer not in logged_writers
        ]
        writes = self.collector_log.read().unionByName(
            versions.read_folders(other_folders), True
        )
        return self.master.as_log(writes)

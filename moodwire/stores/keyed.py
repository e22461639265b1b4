"""Merge-on-read upserts on plain Parquet: append row versions and read the latest per key."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    concat_ws,
    count,
    isnull,
    left,
    length,
    lit,
    spark_partition_id,
    when,
)
from pyspark.sql.types import StructType

from moodwire.operators.columns import join_null_safe, sortable_text
from moodwire.operators.ranking import latest_per_key
from moodwire.operators.sizing import (
    broadcast_if_small,
    estimate_size_bytes,
    fits_broadcast,
)
from moodwire.schemas import STRING, build_schema
from moodwire.stores import files
from moodwire.stores.batches import (
    BatchId,
    BatchTable,
    Folder,
    load_table,
    empty_dataframe,
)

VERSION_COLUMN = "_version"

# Size ratio of the base (oldest) folder to all newer ones above which a second base scan pays off.
_BULK_RATIO = 10

# Maximum number of keys pushed down to Parquet, which then skips pages that cannot contain them.
_MAX_PUSHDOWN_KEYS = 256
_MAX_PUSHDOWN_RANGES = 32
_ROWS_PER_PAGE = 1024


class KeyedTable:
    """A table with one row per key. Null keys are treated as equal.

    Rows are versioned, and the highest version is current. Each stream gets a permanent rank above
    earlier streams; within a stream, the data determines the order. Out-of-order delivery or writes
    from other jobs therefore cannot make a stale row current. A one-off load is versioned just
    above the row it replaces, so it supersedes that row but not the stream's next update.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
    ):
        self.spark = spark
        self.schema = schema
        self.keys = list(keys)
        self.versions = BatchTable(
            spark, path, build_schema(schema, **{VERSION_COLUMN: STRING})
        )
        self.versions.write_options = {"parquet.page.row.count.limit": _ROWS_PER_PAGE}
        self._streams = f"{path}/_streams"

    def ensure(self, initial_df: DataFrame | None = None) -> None:
        """Create the table if it does not exist, optionally seeded with rows unique by key."""
        if not self.versions.exists():
            self.upsert(
                empty_dataframe(self.spark, self.schema)
                if initial_df is None
                else initial_df
            )

    def upsert(
        self,
        df: DataFrame,
        batch_id: BatchId | None = None,
        order_by: Sequence[str] = (),
    ) -> DataFrame:
        """Insert or replace whole rows, which must be unique by key, and return the stored rows.

        Within a stream, the highest ``order_by`` value per key takes precedence, or the latest
        batch if it is omitted. These columns must hold non-null integers, timestamps or strings.
        """
        batch_id = batch_id or BatchId()
        versioned_df = self.with_versions(df, batch_id, order_by).sortWithinPartitions(
            *self.keys
        )
        return self.versions.append(versioned_df, batch_id).drop(VERSION_COLUMN)

    def with_versions(
        self, df: DataFrame, batch_id: BatchId, order_by: Sequence[str]
    ) -> DataFrame:
        """Add the version column for the given batch."""
        ranks = files.children(self.spark, self._streams)
        if batch_id.is_load:
            return self._above_stored(df, has_streams=bool(ranks))
        rank = next(
            (name for name in ranks if name.partition(".")[2] == batch_id.writer), None
        )
        if rank is None:
            rank = f"{len(ranks):06d}.{batch_id.writer}"
            files.make_folder(self.spark, f"{self._streams}/{rank}")
        sort_key = (
            sortable_text(df, order_by) if order_by else lit(f"{batch_id.number:012d}")
        )
        return df.withColumn(
            VERSION_COLUMN, concat(lit(rank[:14]), sort_key, _version_suffix(0))
        )

    def read(self, before: BatchId | None = None) -> DataFrame:
        """Read the current rows, optionally as they were before the given batch."""
        return self._current(self.versions.live_folders(before)).drop(VERSION_COLUMN)

    def read_with_outcome(self, batch_id: BatchId) -> DataFrame:
        """Read current rows, labelled ``inserted``, ``updated`` or ``kept`` by the latest batch."""
        batch_df = self.versions.read_batch(batch_id)
        previous_df = self._current(self.versions.live_folders(batch_id)).withColumn(
            "outcome", lit("kept")
        )
        batch_keys_df = broadcast_if_small(batch_df.select(*self.keys))
        updated_keys_df = join_null_safe(
            previous_df.select(*self.keys), batch_keys_df, self.keys, "semi"
        )
        is_update = count("*").over(Window.partitionBy(*self.keys)) > 1
        outcomes_df = (
            batch_df.unionByName(updated_keys_df, allowMissingColumns=True)
            .withColumn("outcome", when(is_update, "updated").otherwise("inserted"))
            .dropna(subset=VERSION_COLUMN)
        )
        unchanged_df = join_null_safe(previous_df, batch_keys_df, self.keys, "anti")
        return unchanged_df.unionByName(outcomes_df).drop(VERSION_COLUMN)

    def lookup(
        self, lookup_df: DataFrame, key: str, before: BatchId | None = None
    ) -> DataFrame:
        """Return the current rows whose ``key``, a string key column, appears in ``lookup_df``.

        Filtering happens before versions are resolved, so only matching rows are shuffled.
        """
        folders = self.versions.live_folders(before)
        df = self.versions.read_folders(folders)
        if folders:
            df = filter_by_keys(lookup_df, key, df)
        return self._latest(df, folders).drop(VERSION_COLUMN)

    def write_log(self) -> DataFrame:
        """Read all row versions since the last compaction, without a shuffle.

        Each version has a unique string ``seq``; the highest per key identifies the current row.
        """
        return self.as_log(self.versions.read())

    def current_writes(self) -> DataFrame:
        """Return the current rows with their write log ``seq``."""
        return self.as_log(self._current(self.versions.live_folders()))

    def follow_writes(self) -> DataFrame:
        """Stream the write log. A version may be delivered more than once."""
        return self.as_log(self.versions.follow())

    def as_log(self, versions_df: DataFrame) -> DataFrame:
        """Replace the version column with a ``seq`` that is unique to each write."""
        seq = concat_ws(
            "\0", VERSION_COLUMN, *(col(key).cast(STRING) for key in self.keys)
        )
        return versions_df.select(seq.alias("seq"), "*").drop(VERSION_COLUMN)

    def stored_schema(self) -> StructType:
        """Return the schema of the stored files, excluding the version column."""
        return load_table(self.spark, self.versions.path).drop(VERSION_COLUMN).schema

    def compact(self) -> None:
        """Rewrite the table in key order with one version per key. Must be the only writer."""
        if len(folders := self.versions.live_folders()) > 1:
            partitioned_df = self._current(folders).repartitionByRange(*self.keys)
            self.versions.replace(partitioned_df.sortWithinPartitions(*self.keys))

    def _above_stored(self, df: DataFrame, has_streams: bool) -> DataFrame:
        folders = self.versions.live_folders()
        suffix = _version_suffix(folders[-1].index + 1 if folders else 0)
        if not has_streams:
            return df.withColumn(VERSION_COLUMN, suffix)
        keys_df = broadcast_if_small(df.select(*self.keys))
        stored_df = join_null_safe(
            self.versions.read_folders(folders), keys_df, self.keys, "semi"
        )
        max_versions_df = stored_df.groupBy(*self.keys).agg(
            F.max(VERSION_COLUMN).alias(VERSION_COLUMN)
        )
        prefix = left(VERSION_COLUMN, length(VERSION_COLUMN) - length(suffix))
        joined_df = join_null_safe(df, max_versions_df, self.keys, "left")
        return joined_df.withColumn(VERSION_COLUMN, concat_ws("", prefix, suffix))

    def _current(self, folders: list[Folder]) -> DataFrame:
        """Return the latest version per key, without shuffling the base when the delta is small."""
        if len(folders) > 1:
            base_df, delta_df = map(
                self.versions.read_folders, (folders[:1], folders[1:])
            )
            is_small_delta = estimate_size_bytes(
                base_df
            ) > _BULK_RATIO * estimate_size_bytes(delta_df)
            if is_small_delta and fits_broadcast(delta_df.select(*self.keys)):
                delta_keys_df = broadcast(delta_df.select(*self.keys))
                candidates_df = join_null_safe(
                    base_df, delta_keys_df, self.keys, "semi"
                ).unionByName(delta_df)
                unchanged_df = join_null_safe(base_df, delta_keys_df, self.keys, "anti")
                return unchanged_df.unionByName(self._latest(candidates_df, folders))
        return self._latest(self.versions.read_folders(folders), folders)

    def _latest(self, df: DataFrame, folders: list[Folder]) -> DataFrame:
        return (
            latest_per_key(df, self.keys, [VERSION_COLUMN]) if len(folders) > 1 else df
        )


class StreamTable(KeyedTable):
    """A keyed table with a single streaming writer, which allows automatic compaction on upsert."""

    def upsert(
        self,
        df: DataFrame,
        batch_id: BatchId | None = None,
        order_by: Sequence[str] = (),
    ) -> DataFrame:
        if batch_id and self.versions.is_due_for_compaction(batch_id):
            self.compact()
        return super().upsert(df, batch_id, order_by)


def filter_by_keys(lookup_df: DataFrame, key: str, stored_df: DataFrame) -> DataFrame:
    """Filter ``stored_df`` to rows whose ``key``, a string column, appears in ``lookup_df``.

    Small key sets are pushed down as a predicate, enabling data skipping in files sorted by key.
    Larger sets are pushed down as ranges and then semi-joined, which still avoids shuffling the
    stored table for typical batch sizes.
    """
    keys_df = lookup_df.select(key).distinct()
    hex_keys = [
        row[0] for row in keys_df.select(F.hex(key)).take(_MAX_PUSHDOWN_KEYS + 1)
    ]
    if len(hex_keys) <= _MAX_PUSHDOWN_KEYS:
        return stored_df.filter(_build_range_predicate(key, zip(hex_keys, hex_keys)))
    partitioned_df = keys_df.repartitionByRange(_MAX_PUSHDOWN_RANGES, key).withColumn(
        "part", spark_partition_id()
    )
    ranges_df = partitioned_df.groupBy("part", isnull(key)).agg(
        F.hex(F.min(key)), F.hex(F.max(key))
    )
    candidates_df = stored_df.filter(
        _build_range_predicate(key, (row[2:] for row in ranges_df.collect()))
    )
    return join_null_safe(candidates_df, broadcast_if_small(keys_df), [key], "semi")


def _build_range_predicate(
    key: str, ranges: Iterable[tuple[str | None, str | None]]
) -> str:
    """Build a predicate for Parquet pushdown. Bounds are hex-encoded, or None for the null key."""
    conditions = (
        (
            f"{key} IS NULL"
            if low is None
            else f"{key} BETWEEN string(X'{low}') AND string(X'{high}')"
        )
        for low, high in ranges
    )
    return " OR ".join(conditions) or "false"


def _version_suffix(revision: int) -> Column:
    """Build the version suffix: 0 for streamed rows, increasing with each subsequent load."""
    return lit(f"\0{revision:010d}")

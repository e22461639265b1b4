"""Tables with atomic, idempotent batch writes.

Each batch is a regular Spark write to a new subfolder, committed once Spark adds the ``_SUCCESS``
marker. Nothing is overwritten in place, so readers never see partial writes, a job can replace the
table it is reading, and a batch replayed after a stream restart is detected by its folder name.
"""

import re
import uuid
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from moodwire.operators.sizing import estimate_size_bytes
from moodwire.schemas import conform_to_schema
from moodwire.stores import files

_LOAD_PREFIX = "load-"


@dataclass(frozen=True)
class BatchId:
    """Identifies a write by stream and batch number. Defaults to a unique one-off load."""

    writer: str = field(default_factory=lambda: _LOAD_PREFIX + uuid.uuid4().hex)
    number: int = 0

    @property
    def is_load(self) -> bool:
        """Whether this is a one-off load rather than a streaming micro-batch."""
        return self.writer.startswith(_LOAD_PREFIX)


@dataclass(frozen=True)
class Folder:
    """A batch subfolder, ordered by ``index``, that appends to or ``replaces`` all earlier ones."""

    index: int
    replaces: bool
    batch: BatchId

    @property
    def name(self) -> str:
        mode = "all" if self.replaces else "add"
        return f"{self.index:08d}.{mode}.{self.batch.writer}.{self.batch.number}"

    @classmethod
    def parse(cls, name: str) -> "Folder | None":
        match = re.fullmatch(r"(\d+)\.(\w+)\.(.+)\.(\d+)", name)
        if match and match[2] not in ("add", "all"):
            raise ValueError(
                f"{name} was written by version 0.1; load its table into a new home"
            )
        return match and cls(
            int(match[1]), match[2] == "all", BatchId(match[3], int(match[4]))
        )


# Folders written by this process, keyed by table path. Only these are eligible for cleanup.
_written_folders: defaultdict[str, set[Folder]] = defaultdict(set)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognises as empty."""
    columns = [lit(None).cast(column.dataType).alias(column.name) for column in schema]
    return spark.range(0).select(*columns).filter(lit(False))


class BatchTable:
    """A table with a declared schema, stored as one folder per batch.

    Concurrent reads and appends are safe. A job that replaces the contents must be the only writer.
    """

    file_format = "parquet"
    read_options: Mapping[str, object] = {}
    write_options: Mapping[str, object] = {}
    partition_by: Sequence[str] = ()
    batches_per_compaction = 32
    keeps_appends = False

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._complete: set[Folder] = set()

    def exists(self) -> bool:
        """Check whether any batch, even an empty one, has been committed."""
        return bool(self.folders())

    def read(self, before: BatchId | None = None) -> DataFrame:
        """Read the table, optionally as it was before a batch that may already be committed."""
        return self.read_folders(self.live_folders(before))

    def read_batch(self, batch_id: BatchId) -> DataFrame | None:
        """Read the rows of one batch, or return None if it has not been committed."""
        batch_folders = [
            folder for folder in self.folders() if folder.batch == batch_id
        ]
        return self.read_folders(batch_folders) if batch_folders else None

    def follow(self) -> DataFrame:
        """Stream the table's files. Retries and compactions may produce duplicate rows."""
        reader = (
            files.build_stream_reader(self.spark)
            .format(self.file_format)
            .schema(self.schema)
        )
        return reader.options(**self.read_options, ignoreMissingFiles=True).load(
            f"{self.path}/*"
        )

    def append(self, df: DataFrame, batch_id: BatchId | None = None) -> DataFrame:
        """Append rows unless the batch is already committed, and return the stored batch."""
        return self._write_once(df, batch_id or BatchId(), replaces=False)

    def replace(self, df: DataFrame, batch_id: BatchId | None = None) -> DataFrame:
        """Replace all rows unless the batch is already committed, and return the stored batch."""
        self.remove_outdated(batch_id)
        return self._write_once(df, batch_id or BatchId(), replaces=True)

    def is_due_for_compaction(self, batch_id: BatchId) -> bool:
        """Check whether the table should be compacted before writing a new batch.

        Compaction is due once the batch count exceeds the threshold and appends have grown the
        table by at least 50%. This limits write amplification to a small constant factor.
        """
        folders = self.live_folders()
        if len(folders) <= self.batches_per_compaction or folders[-1].batch == batch_id:
            return False
        base_bytes, delta_bytes = (
            estimate_size_bytes(self.read_folders(group))
            for group in (folders[:1], folders[1:])
        )
        return 2 * delta_bytes >= base_bytes

    def folders(self) -> list[Folder]:
        """List committed folders, oldest first. Successful ``_SUCCESS`` checks are cached."""
        self._complete = committed = {
            folder
            for folder in filter(
                None, map(Folder.parse, files.children(self.spark, self.path))
            )
            if folder in self._complete
            or files.exists(self.spark, self.locate(folder, "_SUCCESS"))
        }
        return sorted(committed, key=lambda folder: folder.index)

    def live_folders(self, before: BatchId | None = None) -> list[Folder]:
        """List committed folders from the latest full replacement onwards, oldest first."""
        live: list[Folder] = []
        for folder in self.folders():
            if folder.batch == before:
                break
            if folder.replaces:
                live.clear()
            live.append(folder)
        return live

    def read_folders(self, folders: list[Folder]) -> DataFrame:
        """Read the rows in the given folders."""
        return self._read_paths([self.locate(folder) for folder in folders])

    def locate(self, folder: Folder, *path_parts: str) -> str:
        """Return the path of a batch folder, or of an entry inside it."""
        return "/".join([self.path, folder.name, *path_parts])

    def remove_outdated(self, before: BatchId | None = None) -> None:
        """Delete folders written by this process that were superseded before the given batch.

        Cleanup is deferred until the next replacement to give active readers time to finish.
        """
        for folder in _written_folders[self.path] - set(self.live_folders(before)):
            if folder.batch != before and (folder.replaces or not self.keeps_appends):
                files.remove(self.spark, self.locate(folder))
                _written_folders[self.path].discard(folder)

    def _read_paths(self, paths: list[str]) -> DataFrame:
        if not paths:
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.format(self.file_format).schema(self.schema)
        return reader.options(**self.read_options).load(paths)

    def _write_once(
        self, df: DataFrame, batch_id: BatchId, replaces: bool
    ) -> DataFrame:
        if (stored_df := self.read_batch(batch_id)) is not None:
            return stored_df
        existing_folders = filter(
            None, map(Folder.parse, files.children(self.spark, self.path))
        )
        folder = Folder(
            max((other.index for other in existing_folders), default=-1) + 1,
            replaces,
            batch_id,
        )
        self._write(df, folder)
        return self.read_folders([folder])

    def _write(self, df: DataFrame, folder: Folder) -> None:
        writer = conform_to_schema(df, self.schema).write.format(self.file_format)
        writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        writer.options(**self.write_options).partitionBy(*self.partition_by).save(
            self.locate(folder)
        )
        _written_folders[self.path].add(folder)


def save_table(df: DataFrame, job_dir: str, name: str) -> DataFrame:
    """Replace the contents of table ``name`` with ``df`` and return the stored rows."""
    schema = df.schema.toNullable()
    return BatchTable(df.sparkSession, f"{job_dir}/{name}", schema).replace(df)


def load_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the live batches of a Parquet table, inferring the schema from its files."""
    table = BatchTable(spark, path, StructType())
    folders = table.live_folders()
    if not folders:
        raise FileNotFoundError(f"there is no table at {path}")
    return spark.read.parquet(*map(table.locate, folders))

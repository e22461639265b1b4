"""Test data folders that can be read with Spark, with DuckDB or as plain Python rows."""

import os
import time
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from moodwire.schemas import INPUT_SCHEMAS


class DataFolder:
    def __init__(self, path: Path):
        self.path = str(path)

    def table(self, name: str) -> pa.Table:
        return pq.read_table(f"{self.path}/{name}.parquet")

    def rows(self, name: str) -> list[dict]:
        return self.table(name).to_pylist()

    def sql(self, statement: str) -> pa.Table:
        with duckdb.connect() as connection:
            for name in INPUT_SCHEMAS:
                connection.register(name, self.table(name))
            return pa.table(connection.sql(statement))

    def add_file(self, name: str, rows: list[dict]) -> None:
        """Atomically add a part file to a table, with a later mtime than its existing files."""
        folder = Path(self.path) / f"{name}.parquet"
        folder.mkdir(parents=True, exist_ok=True)
        part_index = len(list(folder.iterdir()))
        staging_path = folder / ".arriving"
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(INPUT_SCHEMAS[name])),
            staging_path,
        )
        os.utime(staging_path, (time.time() + part_index,) * 2)
        staging_path.rename(folder / f"part-{part_index:04d}.parquet")


def write_tables(
    path: Path, tables: dict[str, list[dict]], files: int = 1
) -> DataFolder:
    """Write all input tables, leaving missing tables empty and missing fields null."""
    folder = DataFolder(path)
    for name in INPUT_SCHEMAS:
        for part_index in range(files):
            folder.add_file(name, tables.get(name, [])[part_index::files])
    return folder


def make_df(spark, rows: list[dict], schema):
    """Create a DataFrame from the rows, filling missing fields with null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


@contextmanager
def session_settings(spark, values: dict):
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)

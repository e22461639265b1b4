"""Hadoop FileSystem helpers for local, HDFS and object store paths."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

from moodwire import settings


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Check whether ``path`` is a regular file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def children(spark: SparkSession, path: str) -> list[str]:
    """List the entry names in a directory, or return an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    apache = spark._jvm.org.apache
    paths = apache.hadoop.fs.FileUtil.stat2Paths(fs.listStatus(hadoop_path))
    if not len(paths):
        return []
    # Fetch the listing as a single "{path,path}" string to avoid three Py4J calls per entry.
    listing = apache.commons.lang3.ArrayUtils.toString(paths)
    return [entry[:-1] for entry in listing.split(f"{paths[0].getParent()}/")[1:]]


def build_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Build a reader that streams all files in a directory in micro-batches of bounded size."""
    # The default maxFileAge would skip late-arriving files with timestamps over a week old.
    options = {
        "maxBytesPerTrigger": settings.get_max_batch_bytes(spark),
        "maxFileAge": "36500d",
    }
    return spark.readStream.options(**options)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and any missing parents."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


@contextmanager
def lock(spark: SparkSession, path: str) -> Iterator[None]:
    """Acquire an exclusive lock file, or raise ``FileExistsError`` if it is already held."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.createNewFile(hadoop_path):
        raise FileExistsError(
            f"another job holds {path}; remove it if that job has died"
        )
    try:
        yield
    finally:
        fs.delete(hadoop_path, False)


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory created by this run."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


def remove_at_exit(spark: SparkSession, path: str) -> None:
    """Mark a directory created by this run for deletion when the application exits."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.deleteOnExit(hadoop_path)

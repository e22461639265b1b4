"""Corpus table readers and DataFrame helpers shared by the operators."""

import pickle
from collections.abc import Callable
from dataclasses import dataclass
from functools import wraps
from itertools import count

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    struct,
    transform,
)
from pyspark.sql.types import StructType

from moodwire import settings
from moodwire.operators.sizing import repartition_if_small
from moodwire.sources.tables import get_table_path
from moodwire.stores import files
from moodwire.workspace import resolve_job_dir

# Operators pack the input columns into a struct with this name to avoid column name collisions.
ROW = "row"

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return repartition_if_small(
        spark.read.parquet(get_table_path(data_dir, "documents")), "doc_id"
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``labels`` table: 0/1 ``quality`` and ``toxic`` labels for a subset of documents."""
    return spark.read.parquet(get_table_path(data_dir, "labels"))


def _rename_duplicate_columns(df: DataFrame) -> DataFrame:
    input_names = {name.lower() for name in df.columns}
    output_names = {}
    for name in df.columns:
        if name.lower() in output_names:
            candidates = (f"{name}_{suffix}" for suffix in count(2))
            name = next(
                c
                for c in candidates
                if c.lower() not in input_names | output_names.keys()
            )
        output_names[name.lower()] = name
    return (
        df if len(input_names) == len(output_names) else df.toDF(*output_names.values())
    )


def with_unique_columns(operator: Callable) -> Callable:
    """Decorate an operator to accept DataFrames with duplicate column names, e.g. after a join.

    Names are compared case-insensitively. The first occurrence keeps its name and is the one the
    operator reads. Later ones become ``name_2``, ``name_3`` and so on, and pass through like any
    other column.
    """

    def normalize_arg(value: object) -> object:
        return (
            _rename_duplicate_columns(value) if isinstance(value, DataFrame) else value
        )

    @wraps(operator)
    def wrapper(*args: object, **kwargs: object) -> object:
        return operator(
            *map(normalize_arg, args),
            **{key: normalize_arg(kwargs[key]) for key in kwargs},
        )

    return wrapper


def doc_id(column: str = "doc_id") -> Column:
    """Return the document ID as a 64-bit integer."""
    return col(column).cast("bigint").alias("doc_id")


def text_or_empty(column: str = "text") -> Column:
    """Return the document text, replacing null with an empty string."""
    return coalesce(col(column).cast("string"), lit("")).alias("text")


def valid_utf8_text() -> Column:
    """Return the full text, substituting replacement characters for invalid UTF-8 sequences."""
    return make_valid_utf8(text_or_empty()).alias("text")


def pack_row() -> Column:
    """Pack all input columns into the ``row`` struct."""
    return struct("*").alias(ROW)


def unpack_row(df: DataFrame, *result_cols: str) -> DataFrame:
    """Unpack the ``row`` struct and append ``result_cols``, replacing columns of the same name."""
    input_cols = [
        name
        for name in df.schema[ROW].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(*(col(ROW)[name].alias(name) for name in input_cols), *result_cols)


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the ID string's CRC-32 modulo ``num_folds`` is ``fold``. False for null IDs."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def scratch_path(spark: SparkSession) -> str:
    """Return a new temporary table path in the shared directory, deleted on application exit."""
    scratch_dir = resolve_job_dir(spark, None)
    files.make_folder(spark, scratch_dir)
    files.remove_at_exit(spark, scratch_dir)
    return f"{scratch_dir}/table"


def map_texts(df: DataFrame, func: Callable, schema: StructType | str) -> DataFrame:
    """Apply ``mapInArrow`` with 8 MiB batches, unless the session already sets a batch size.

    With Spark's default, a batch of documents can occupy 64 MiB in both the JVM and Python. The
    setting is not restored afterwards because the plan is evaluated lazily.
    """
    conf = df.sparkSession.conf
    if conf.get(_ARROW_BATCH_BYTES, None) is None:
        conf.set(_ARROW_BATCH_BYTES, 8 * settings.MIB)
    return df.mapInArrow(func, schema)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return transform(array(value), body)[0]


@dataclass(frozen=True)
class _CloudpickleWrapper:
    value: object

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a bounded-size object along with its class definition.

    This avoids having to install the package on executors.
    """
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))

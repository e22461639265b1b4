"""Run a Python parser over a column of documents, in chunks of about 1 MiB."""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from moodwire.functions.text import null_to_empty
from moodwire.schemas import build_schema
from moodwire.settings import MIB

# Limits memory use: parsed Python objects are several times larger than the source document.
_SLICE_BYTES = MIB


def _slice_batch(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Yield slices of whole documents, ending each slice once it reaches ``_SLICE_BYTES``."""
    start = pending_bytes = 0
    for end, size in enumerate(pc.binary_length(batch[column]).to_pylist(), start=1):
        pending_bytes += size
        if pending_bytes >= _SLICE_BYTES or end == batch.num_rows:
            yield batch.slice(start, end - start)
            start, pending_bytes = end, 0


def parse_documents(
    df: DataFrame,
    input_col: str,
    parse: Callable[[str], object],
    output_col: str,
    output_type: DataType,
) -> DataFrame:
    """Replace ``input_col`` with ``output_col``, the result of calling ``parse`` on each document.

    Each document is parsed once, in the task that reads it, and then dropped. Spark cannot prune
    columns through this step, so select the required columns beforehand.

    Null documents are treated as empty. Invalid UTF-8 bytes, such as at the end of a truncated
    download, become replacement characters instead of failing the job.
    """
    arrow_type = to_arrow_type(output_type)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _slice_batch(batch, input_col):
                parsed = pa.array(
                    [parse(text.as_py()) for text in chunk[input_col]], arrow_type
                )
                yield chunk.drop_columns(input_col).append_column(output_col, parsed)

    sanitized = df.withColumn(input_col, make_valid_utf8(null_to_empty(input_col)))
    return sanitized.mapInArrow(
        parse_batches,
        build_schema(df.drop(input_col).schema, **{output_col: output_type}),
    )

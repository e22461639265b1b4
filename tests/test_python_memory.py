"""Test that Python worker memory stays bounded at any partition size. All texts are synthetic."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, repeat

from moodwire.operators.documents import parse_documents
from moodwire.schemas import LONG, build_schema
from moodwire.settings import MIB
from moodwire.streaming.job import StreamJob
from tests.support.folders import session_settings


def test_parses_full_documents_with_bounded_result_buffer(spark):
    class TrackedResult(dict):
        held = 0

        def __init__(self, document):
            type(self).held += 1
            self.update(length=len(document), held=self.held)

        def __del__(self):
            type(self).held -= 1

    lengths = [MIB // 10] * 60 + [3 * MIB, None, 0] + [MIB // 10] * 37
    text = repeat(lit("x"), lit(lengths)[col("id").cast("int")])
    documents_df = spark.range(len(lengths), numPartitions=1).withColumn("text", text)
    schema = build_schema(length=LONG, held=LONG)
    rows = parse_documents(
        documents_df, "text", TrackedResult, "parsed", schema
    ).collect()
    assert [(row.id, row.parsed.length) for row in rows] == [
        (i, length or 0) for i, length in enumerate(lengths)
    ]
    assert max(row.parsed.held for row in rows) <= 13


def measure_stream_batch_sizes(spark, home, num_rows, text_length):
    """Return the row count and byte size of each Arrow batch that a single task sends to Python."""
    sizes = []

    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"rows": [batch.num_rows], "bytes": [batch.nbytes]})

    class BatchSizeJob(StreamJob):
        name = "measuring"

        def store(self, df, batch):
            sizes.extend(
                df.mapInArrow(
                    measure_batches, build_schema(rows=LONG, bytes=LONG)
                ).collect()
            )

    texts_df = spark.range(num_rows, numPartitions=1).select(
        repeat(lit("x"), text_length).alias("text")
    )
    texts_df.write.parquet(f"{home}/texts")
    BatchSizeJob(spark, home).run(
        spark.readStream.schema(texts_df.schema).parquet(f"{home}/texts")
    )
    return sizes


@pytest.mark.parametrize(("rows", "length"), [(12_000, 10), (1_000, 20_000)])
def test_stream_limits_arrow_batch_size(spark, home, rows, length):
    sizes = measure_stream_batch_sizes(spark, home, rows, length)
    assert sum(size.rows for size in sizes) == rows
    assert max(size.rows for size in sizes) <= 2_000
    assert max(size.bytes for size in sizes) < 3 * MIB


def test_stream_respects_session_max_records_per_batch(spark, home):
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 5_000}
    ):
        sizes = measure_stream_batch_sizes(spark, home, 12_000, 10)
    assert [size.rows for size in sizes] == [5_000, 5_000, 2_000]


def test_stream_does_not_inherit_or_modify_session_max_bytes_per_batch(spark, home):
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    with session_settings(spark, {conf_key: 8 * MIB}):
        sizes = measure_stream_batch_sizes(spark, home, 1_000, 20_000)
        assert spark.conf.get(conf_key) == str(8 * MIB)
    assert max(size.bytes for size in sizes) < 3 * MIB

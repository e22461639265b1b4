"""Schema definitions for the input tables and the two comment stores."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampType()
BINARY = BinaryType()
FLOAT_ARRAY = ArrayType(FloatType())


class SchemaError(ValueError):
    """Raised when a required column is missing or has an incompatible type."""


def build_schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by ``columns``."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match ``schema``.

    Raises ``SchemaError`` if a column is missing or has an incompatible type.
    """
    missing_cols = [name for name in schema.names if name not in df.columns]
    if missing_cols:
        raise SchemaError(f"missing required columns: {', '.join(missing_cols)}")
    try:
        return df.to(schema)
    except AnalysisException as error:
        raise SchemaError(error.getMessage()) from error


COMMENT_SCHEMA = build_schema(
    id=STRING,
    article_title=STRING,
    article_url=STRING,
    user_comment=STRING,
    topic=STRING,
    score=LONG,
    created_at=TIMESTAMP,
)
MASTER_SCHEMA = build_schema(COMMENT_SCHEMA, sentiment=STRING)
MASTER_LOG_SCHEMA = build_schema(build_schema(seq=LONG), MASTER_SCHEMA)
COMPACTED_LOG_SCHEMA = build_schema(MASTER_LOG_SCHEMA, writes=LONG)
PROCESSED_SCHEMA = build_schema(
    id=STRING,
    article_title=STRING,
    article_url=STRING,
    user_comment=STRING,
    topic=STRING,
    score=DOUBLE,
    created_at=TIMESTAMP,
    stored_at=TIMESTAMP,
)
OBSERVATION_SCHEMA = build_schema(
    seq=LONG,
    run_id=LONG,
    id=STRING,
    comment_text=STRING,
    topic=STRING,
    article_title=STRING,
    article_url=STRING,
    score=LONG,
    created_at=TIMESTAMP,
)
DELIVERY_SCHEMA = build_schema(
    broker_topic=STRING,
    msg_partition=INT,
    msg_offset=LONG,
    msg_time=TIMESTAMP,
    msg_key=BINARY,
    msg_value=BINARY,
)

INPUT_SCHEMAS = {
    "feed_polls": build_schema(poll_id=LONG, polled_at=TIMESTAMP, feed_xml=STRING),
    "article_pages": build_schema(
        fetch_id=LONG,
        poll_id=LONG,
        url=STRING,
        fetched_at=TIMESTAMP,
        http_status=INT,
        html=STRING,
    ),
    "raw_comments": OBSERVATION_SCHEMA,
    "comment_messages": DELIVERY_SCHEMA,
    "master_log": MASTER_LOG_SCHEMA,
    "processed_comments": PROCESSED_SCHEMA,
    "snapshot_files": build_schema(file_no=LONG, csv_text=STRING),
    "labelled_comments": build_schema(
        example_id=LONG, comment_text=STRING, sentiment=STRING, fold_no=INT
    ),
    "tokenizer_words": build_schema(word=STRING, token_id=LONG),
    "token_weights": build_schema(
        token_id=LONG,
        w_negative=INT,
        w_neutral=INT,
        w_positive=INT,
        embedding=FLOAT_ARRAY,
    ),
    "network_layers": build_schema(layer=STRING, weights=FLOAT_ARRAY),
}

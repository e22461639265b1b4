"""Parse the dashboard's legacy CSV snapshot, stored as one whole file per row.

Headers and line endings vary between files, and later records supersede earlier ones. Spark's CSV
reader assumes a single schema and does not number records, so the files are parsed with regexes.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    get,
    lit,
    monotonically_increasing_id,
    nullif,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    struct,
    transform,
    when,
)

from moodwire.operators.columns import with_expensive_column
from moodwire.operators.sizing import repartition_if_small
from moodwire.operators.windows import SkewAwareWindows
from moodwire.sources.tables import read_table_or_empty
from moodwire.stores import files
from moodwire.workspace import checkpoint_dataframe

# The ``file_no`` of a standalone ``snapshot.csv``, so it sorts after every file in the table.
PLAIN_FILE_NO = 2**63 - 1

# All quantifiers are possessive, so fields of any length match without backtracking.
_QUOTED_PATTERN = r'(?:[^"]++|"")*+'
_UNQUOTED_PATTERN = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD_PATTERN = rf'(?:"{_QUOTED_PATTERN}"?+)?+{_UNQUOTED_PATTERN}'
_NEXT_RECORD_PATTERN = (
    rf"\G(?:\A\x{{feff}})?+(?:\r?\n)*+(?!\z)({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)"
)
_NEXT_FIELD_PATTERN = rf"\G,({_FIELD_PATTERN})"
_SCORE_PATTERN = r"\A([+-]?[0-9]++)(?:\.0)?\z"

_USED_COLUMNS = (
    "id",
    "comment",
    "user_comment",
    "topic",
    "article_title",
    "article_url",
    "score",
    "sentiment",
)


def _unquote(field: Column) -> Column:
    pattern = rf'(?s)\A"({_QUOTED_PATTERN})"?+(.*+)'
    unescaped = replace(regexp_extract(field, pattern, 1), lit('""'), lit('"'))
    unquoted = concat(unescaped, regexp_extract(field, pattern, 2))
    return when(field.startswith('"'), unquoted).otherwise(field)


def _split_fields(line: Column) -> Column:
    fields = regexp_extract_all(concat(lit(","), line), lit(_NEXT_FIELD_PATTERN))
    return transform(fields, _unquote)


def parse_snapshot_records(files_df: DataFrame) -> DataFrame:
    """Return one typed row per record, numbered within its file. Empty or missing fields are null.

    Columns are resolved by header name. The text comes from ``comment``, falling back to
    ``user_comment``. Ids remain strings, and non-integer scores become null.
    """
    lines = regexp_extract_all("csv_text", lit(_NEXT_RECORD_PATTERN))
    split_df = with_expensive_column(repartition_if_small(files_df), "lines", lines)
    with_header_df = with_expensive_column(
        split_df, "header", _split_fields(get("lines", 0))
    )
    return _parse_typed_records(
        with_header_df.select(
            "file_no", "header", posexplode("lines").alias("record_no", "line")
        )
    )


def _parse_typed_records(lines_df: DataFrame) -> DataFrame:
    """Parse each ``line`` into typed columns using its file's ``header`` (record 0)."""
    records_df = with_expensive_column(
        lines_df.filter(col("record_no") > 0), "fields", _split_fields(col("line"))
    )
    indices = {
        name: array_position("header", name).cast("int") - 1 for name in _USED_COLUMNS
    }
    fields = {
        name: nullif(get("fields", index), lit("")) for name, index in indices.items()
    }
    return records_df.select(
        "file_no",
        col("record_no").cast("bigint"),
        fields["id"].alias("id"),
        coalesce(fields["comment"], fields["user_comment"]).alias("user_comment"),
        fields["topic"].alias("topic"),
        fields["article_title"].alias("article_title"),
        fields["article_url"].alias("article_url"),
        regexp_extract(fields["score"], _SCORE_PATTERN, 1)
        .try_cast("bigint")
        .alias("score"),
        fields["sentiment"].alias("sentiment"),
    )


def read_csv_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a single CSV file of any size. Quotes must only appear in quoted fields.

    Lines are read in parallel. A line starts a new record if an even number of quotes precedes it;
    otherwise it continues a multiline field.
    """
    position = col("_metadata.file_block_start") + monotonically_increasing_id() % (
        1 << 33
    )
    text_df = spark.read.text(path, lineSep="\n")
    lines_df = checkpoint_dataframe(
        text_df.select(
            lit(PLAIN_FILE_NO).alias("file_no"), position.alias("place"), "value"
        )
    )
    windows = SkewAwareWindows(lines_df, ["file_no"], col("place"))
    quote_count = regexp_count("value", lit('"'))
    is_record_start = (col("quotes") - quote_count) % 2 == 0
    is_blank = col("value").rlike(r"\A\x{feff}?\r?\z")
    quote_counts_df = checkpoint_dataframe(
        windows.add(lines_df, running={"quotes": quote_count}).filter(
            ~(is_record_start & is_blank)
        )
    )
    record_text = array_join(
        sort_array(collect_list(struct("place", "value")))["value"], "\n"
    )
    records_df = checkpoint_dataframe(
        windows.add(quote_counts_df, running={"records": is_record_start.cast("int")})
        .groupBy("file_no", (col("records") - 1).alias("record_no"))
        .agg(regexp_replace(record_text, r"\r\z", "").alias("line"))
    )
    header = (
        records_df.filter(col("record_no") == 0)
        .select(_split_fields(col("line")))
        .scalar()
    )
    return _parse_typed_records(records_df.withColumn("header", header))


def snapshot_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the saved CSV snapshot in either header layout, treating a missing snapshot as empty.

    Reads the ``snapshot_files`` table, a standalone ``snapshot.csv``, or both.
    """
    records_df = parse_snapshot_records(
        read_table_or_empty(spark, data_dir, "snapshot_files")
    )
    if files.is_file(spark, csv_path := f"{data_dir}/snapshot.csv"):
        return records_df.unionByName(read_csv_file(spark, csv_path))
    return records_df

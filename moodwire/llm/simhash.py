"""Near-duplicate detection with SimHash.

See Manku, Jain and Das Sarma, "Detecting Near-Duplicates for Web Crawling" (2007). Each text is
read once and reduced to a 64-bit fingerprint. Only distinct fingerprints are searched and linked,
so a group of exact duplicates costs the same as a single text, regardless of its size.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lower,
    lpad,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from moodwire.llm.corpus import (
    ROW,
    doc_id,
    map_texts,
    read_documents,
    scratch_path,
    unpack_row,
    pack_row,
    text_or_empty,
    with_unique_columns,
)
from moodwire.llm.pigeonhole import bit_matrix, plan_search, search_links
from moodwire.operators.columns import join_null_safe
from moodwire.operators.components import connected_components
from moodwire.operators.lookups import join_lookup
from moodwire.operators.ranking import earliest_per_key
from moodwire.operators.sizing import broadcast_if_small
from moodwire.workspace import checkpoint_dataframe

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_SEED = 42
_VOTE_BATCH_SIZE = np.iinfo(np.uint16).max
_ROW_KEY = ["doc_id", "text_hash"]


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the text's SimHash: the bits set in more than half of its XXH64 shingle hashes."""
    words = text.lower().split()
    if not words:
        return 0
    shifted = (words[offset:] for offset in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        votes += bit_matrix(hashes[start : start + _VOTE_BATCH_SIZE]).sum(
            axis=0, dtype=np.uint16
        )
    return int.from_bytes(
        np.packbits(2 * votes > len(hashes), bitorder="little"), "little"
    )


def _build_fingerprint_table(documents: DataFrame, shingle_words: int) -> DataFrame:
    """Write each row's ID, text hash and fingerprint to Parquet and read the table back."""

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = [
                fingerprint(text.as_py(), shingle_words) for text in batch["text"]
            ]
            signed = pa.array(np.array(fingerprints, np.uint64).view(np.int64))
            yield batch.select(_ROW_KEY).append_column("fingerprint", signed)

    spark = documents.sparkSession
    text = text_or_empty().cast("binary")
    texts = documents.select(
        doc_id(), xxhash64(text).alias("text_hash"), text.alias("text")
    )
    df = map_texts(
        texts,
        fingerprint_batches,
        "doc_id bigint, text_hash bigint, fingerprint bigint",
    )
    path = scratch_path(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _group_near_duplicates(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Fingerprint each row and add the key of its component's first row (null for singletons)."""
    if shingle_words < 1 or max_distance < 0:
        raise ValueError(
            "shingle_words must be positive and max_distance must not be negative"
        )
    fingerprinted = _build_fingerprint_table(documents, shingle_words)
    rank = struct(isnull("doc_id"), *_ROW_KEY)
    fingerprint_stats = checkpoint_dataframe(
        fingerprinted.groupBy("fingerprint").agg(
            F.min(rank).alias("rank"), count("*").alias("copies")
        )
    )
    fingerprints = fingerprint_stats.select("fingerprint")
    num_fingerprints = fingerprint_stats.count()
    edges = fingerprints.select(
        *(col("fingerprint").alias(name) for name in ("node", "neighbour"))
    )
    if num_fingerprints:
        plan = plan_search(fingerprints, num_fingerprints, max_distance)
        edges = search_links(fingerprints, plan, max_distance)
    components = connected_components(edges)
    roots = components.select(
        explode(array("node", "root")).alias("fingerprint"), "root"
    ).distinct()
    members = checkpoint_dataframe(
        fingerprint_stats.join(roots, "fingerprint", "left")
        .filter(col("root").isNotNull() | (col("copies") > 1))
        .select("fingerprint", "rank", coalesce("root", "fingerprint").alias("root"))
    )
    first_key_aggs = (F.min("rank")[name].alias(f"first_{name}") for name in _ROW_KEY)
    first_keys = checkpoint_dataframe(members.groupBy("root").agg(*first_key_aggs))
    lookup = join_lookup(
        members.drop("rank"), first_keys, "root", col("fingerprint")
    ).drop("root")
    return join_lookup(
        fingerprinted, checkpoint_dataframe(lookup), "fingerprint", col("doc_id")
    )


@with_unique_columns
def near_duplicate_components(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the ``doc_id``, hex ``fingerprint`` and ``component_id`` of each row.

    Texts are lowercased (A to Z only) and split on ASCII whitespace; a text with fewer than
    ``shingle_words`` words forms a single shingle. Fingerprints within a Hamming distance of
    ``max_distance`` are linked, and ``component_id`` is the smallest ID in the connected component.

    A null or blank text has fingerprint 0 and is linked like any other. Long texts are not
    truncated. Rows with null or duplicate IDs are linked by their own texts, and a component with
    only null IDs has a null ID. Other columns are ignored, and empty input yields empty output.
    """
    return _group_near_duplicates(documents, shingle_words, max_distance).select(
        "doc_id",
        lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        coalesce("first_doc_id", "doc_id").alias("component_id"),
    )


@with_unique_columns
def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest ID in each component, preserving its columns.

    Null IDs sort last, ties between equal IDs are broken by text hash, and duplicate rows are
    reduced to one.
    """
    is_first = col("doc_id").eqNullSafe(col("first_doc_id")) & (
        col("text_hash") == col("first_text_hash")
    )
    duplicate_keys = checkpoint_dataframe(
        _group_near_duplicates(documents, shingle_words, max_distance)
        .filter(col("first_text_hash").isNotNull())
        .groupBy(*_ROW_KEY, is_first.alias("is_first"))
        .count()
        .filter(~col("is_first") | (col("count") > 1))
    )
    keyed = documents.select(
        pack_row(), doc_id(), xxhash64(text_or_empty()).alias("text_hash")
    )
    deduplicated = join_null_safe(
        keyed,
        broadcast_if_small(duplicate_keys.select(_ROW_KEY)),
        _ROW_KEY,
        "left_anti",
    )
    tied_keys = duplicate_keys.filter("is_first").select(_ROW_KEY)
    if not tied_keys.isEmpty():
        tied_rows = join_null_safe(
            keyed, broadcast_if_small(tied_keys), _ROW_KEY, "left_semi"
        )
        deduplicated = deduplicated.unionByName(
            earliest_per_key(tied_rows, _ROW_KEY, [to_json(ROW)])
        )
    return unpack_row(deduplicated)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest ID in its near-duplicate component."""
    return near_duplicate_components(read_documents(spark, data_dir))

"""Exact deduplication by exchanging Golomb-coded fingerprints.

See Sanders, Schlag and Müller, "Communication Efficient Algorithms for Fundamental Big Data
Problems" (2013). Each block of documents (a *sender*) sorts short fingerprints of its texts,
partitions them by range and sends each compressed partition to the *owner* of that range. The
owner responds with one bit per fingerprint, set if another sender also has it. Only documents that
share a fingerprint (the duplicate *candidates*) are then shuffled and compared byte for byte.

The documents are written once, bucketed by sender. Responses can therefore be shuffled to the
documents at any scale without a broadcast, and still line up with them after an executor is lost.
"""

import math
import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    conv,
    count,
    getbit,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_replace,
    sha2,
    shiftright,
    struct,
    substring,
    xxhash64,
)

from moodwire import settings
from moodwire.llm import golomb
from moodwire.llm.arrays import run_starts
from moodwire.llm.corpus import (
    ROW,
    doc_id,
    read_documents,
    scratch_path,
    unpack_row,
    pack_row,
    text_or_empty,
    with_unique_columns,
)
from moodwire.workspace import checkpoint_dataframe

_ROWS_PER_SENDER_BITS = 18
_FINGERPRINTS_PER_OWNER = 4_000_000


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to one space, leaving single spaces untouched."""
    return regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


@dataclass(frozen=True)
class FingerprintExchange:
    """Three-step exchange protocol. Owner ``n`` handles ``span`` fingerprints from ``n * span``."""

    owners: int
    span: int

    def send(self, block: pa.Table) -> pa.Table:
        """Build one message per owner, encoding the block's distinct fingerprints in its range."""
        owner_ids, offsets = np.divmod(
            np.unique(block["fingerprint"].to_numpy()), self.span
        )
        starts = run_starts(owner_ids)
        partitions = np.split(offsets, starts[1:])
        return pa.table(
            {
                "sender": pa.repeat(block["sender"][0], len(partitions)),
                "owner": owner_ids[starts],
                "size": [len(partition) for partition in partitions],
                "code": [
                    golomb.encode(partition, self.span) for partition in partitions
                ],
            }
        )

    def answer(self, messages: pa.Table) -> pa.Table:
        """For each message to an owner, return a bitmap of fingerprints other senders share."""
        sizes = messages["size"].to_pylist()
        payloads = messages["code"].to_pylist()
        decoded = [
            golomb.decode(data, size, self.span) for data, size in zip(payloads, sizes)
        ]
        distinct = np.unique_all(np.concatenate(decoded))
        is_shared = np.split(
            distinct.counts[distinct.inverse_indices] > 1, np.cumsum(sizes)[:-1]
        )
        bitmaps = pa.array([np.packbits(mask).tobytes() for mask in is_shared])
        return messages.select(["sender", "owner", "size"]).append_column(
            "bitmap", bitmaps
        )

    def receive(self, block: pa.Table, responses: pa.Table) -> pa.Table:
        """Return a bitmap of the positions whose fingerprint repeats in this block or another."""
        shared_masks = [
            np.unpackbits(
                np.frombuffer(response["bitmap"], np.uint8), count=response["size"]
            )
            for response in responses.sort_by("owner").to_pylist()
        ]
        distinct = np.unique_all(block["fingerprint"].to_numpy())
        is_repeated = (distinct.counts > 1) | np.concatenate(shared_masks).astype(bool)
        bits = np.zeros(math.ceil(len(block) / 64) * 64, bool)
        bits[block["position"].to_numpy()] = is_repeated[distinct.inverse_indices]
        bitmap_words = np.packbits(bits, bitorder="little").view("<i8")
        return pa.table({"sender": block["sender"][:1], "suspects": [bitmap_words]})


def _store_by_sender(documents: DataFrame) -> DataFrame:
    """Number the rows within each partition and write them bucketed by sender, with no shuffle."""
    spark = documents.sparkSession
    numbered_df = documents.select(
        pack_row(),
        sha2(normalize_whitespace(text_or_empty()), 256).alias("text_sha256"),
        monotonically_increasing_id().alias("number"),
    ).select(
        ROW,
        "text_sha256",
        shiftright("number", _ROWS_PER_SENDER_BITS).alias("sender"),
        (col("number") % (1 << _ROWS_PER_SENDER_BITS)).cast("int").alias("position"),
    )
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    num_buckets = min(settings.get_shuffle_partitions(spark), max_buckets)
    writer = numbered_df.write.bucketBy(num_buckets, "sender")
    table_name = f"senders_{uuid.uuid4().hex}"
    writer.saveAsTable(table_name, format="parquet", path=scratch_path(spark))
    bucketed_df = spark.table(table_name)
    # The plan has already resolved the files and bucket spec, so the catalog entry can be dropped.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def _flag_candidates(bucketed_df: DataFrame, spare_bits: int) -> DataFrame:
    num_rows = bucketed_df.count()
    parallelism = bucketed_df.sparkSession.sparkContext.defaultParallelism
    num_owners = max(parallelism, math.ceil(num_rows / _FINGERPRINTS_PER_OWNER))
    exchange = FingerprintExchange(
        num_owners, span=(num_rows << spare_bits) // num_owners + 1
    )

    hash_prefix = conv(substring("text_sha256", 1, 15), 16, 10).cast("bigint")
    fingerprint = (hash_prefix % (num_owners * exchange.span)).alias("fingerprint")
    blocks = bucketed_df.select("sender", "position", fingerprint).groupBy("sender")
    header = "sender bigint, owner bigint, size bigint"
    messages_df = blocks.applyInArrow(
        lambda block: exchange.send(block), f"{header}, code binary"
    )
    responses_df = messages_df.groupBy("owner").applyInArrow(
        lambda messages: exchange.answer(messages), f"{header}, bitmap binary"
    )
    bitmaps_df = blocks.cogroup(
        checkpoint_dataframe(responses_df).groupBy("sender")
    ).applyInArrow(
        lambda block, responses: exchange.receive(block, responses),
        "sender bigint, suspects array<bigint>",
    )
    bitmap_word = col("suspects")[shiftright("position", 6)]
    return (
        bucketed_df.join(
            checkpoint_dataframe(bitmaps_df).hint("shuffle_hash"), "sender"
        )
        .withColumn("is_suspect", getbit(bitmap_word, col("position") % 64) == 1)
        .drop("suspects")
    )


def _verify_candidates(candidates_df: DataFrame) -> DataFrame:
    """Group candidates by exact normalized text, salting by sender to count copies without skew."""
    num_salts = settings.get_shuffle_partitions(candidates_df.sparkSession)
    id_col = doc_id(f"{ROW}.doc_id")
    salted_df = candidates_df.withColumns(
        {
            "content": normalize_whitespace(text_or_empty(f"{ROW}.text")),
            "salt": pmod(xxhash64("sender"), lit(num_salts)),
            "rank": struct(id_col.isNull(), id_col, "sender", "position"),
        }
    )
    content_window = Window.partitionBy("content")
    groups_df = salted_df.groupBy("content", "salt").agg(
        F.min(F.min("rank")).over(content_window).alias("first"),
        F.sum(count("*")).over(content_window).alias("group_size"),
    )
    return salted_df.join(groups_df.hint("merge"), ["content", "salt"]).select(
        ROW,
        col("first.doc_id").alias("keep_id"),
        "group_size",
        (col("rank") == col("first")).alias("kept"),
        "text_sha256",
    )


def _mark_duplicates(documents: DataFrame, spare_bits: int) -> DataFrame:
    flagged_df = _flag_candidates(_store_by_sender(documents), spare_bits)
    unique_df = flagged_df.filter(~col("is_suspect")).select(
        ROW,
        doc_id(f"{ROW}.doc_id").alias("keep_id"),
        lit(1).cast("bigint").alias("group_size"),
        lit(True).alias("kept"),
        "text_sha256",
    )
    return unique_df.unionByName(_verify_candidates(flagged_df.filter("is_suspect")))


@with_unique_columns
def mark_exact_duplicates(documents: DataFrame, spare_bits: int = 10) -> DataFrame:
    """Add ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` to every row.

    Texts are compared and hashed after collapsing each run of ASCII whitespace to one space.
    Exactly one row per duplicate group is kept, even if whole rows repeat: the one with the
    smallest id, with nulls last. Null text equals empty text, and texts are compared in full
    regardless of length. Input columns with these four names are overwritten, and others pass
    through. Empty input produces empty output.

    About one unique text in ``2 ** spare_bits`` becomes a candidate through a fingerprint
    collision. These false positives add shuffle cost but do not affect the result.
    """
    return unpack_row(
        _mark_duplicates(documents, spare_bits),
        "keep_id",
        "group_size",
        "kept",
        "text_sha256",
    )


@with_unique_columns
def drop_exact_duplicates(documents: DataFrame, spare_bits: int = 10) -> DataFrame:
    """Return the rows that ``mark_exact_duplicates`` keeps, with their original columns."""
    return unpack_row(_mark_duplicates(documents, spare_bits).filter("kept"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained document id and size of each document's duplicate group."""
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    return mark_exact_duplicates(documents).drop("text")

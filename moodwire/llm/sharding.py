"""Balanced, stable assignment of documents to shards using Maglev consistent hashing.

See Eisenbud et al., "Maglev: A Fast and Reliable Software Network Load Balancer" (2016). Each shard
has its own permutation of the slots in a prime-sized lookup table, and the shards claim their next
free slot in round-robin order. Their slot counts then differ by at most one, and adding or removing
a shard moves few documents between the others.
"""

import hashlib
import math
import struct
from collections.abc import Iterable, Iterator
from itertools import cycle, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, lit, pmod, xxhash64

from moodwire.llm.corpus import (
    doc_id,
    read_documents,
    text_or_empty,
    with_unique_columns,
)
from moodwire.workspace import resolve_job_dir

TABLE_SIZE = 65_537

# Bounds the broadcast table to 16 MiB, which still gives 20,000 shards a hundred slots each.
_MAX_TABLE_SIZE = 1 << 21


def _is_prime(number: int) -> bool:
    return number > 1 and all(
        number % factor for factor in range(2, math.isqrt(number) + 1)
    )


def _slot_permutation(shard: int, size: int) -> Iterator[int]:
    """Yield the shard's slots in preference order. With a prime size, any stride visits each once."""
    offset_hash, stride_hash = struct.unpack_from(
        "<QQ", hashlib.sha256(str(shard).encode()).digest()
    )
    stride = stride_hash % (size - 1) + 1
    return ((offset_hash + step * stride) % size for step in range(size))


def build_lookup_table(shards: Iterable[int], size: int = TABLE_SIZE) -> list[int]:
    """Build the slot-to-shard lookup table. The order of ``shards`` does not matter."""
    shard_ids = sorted(set(shards))
    if not (0 < len(shard_ids) <= size <= _MAX_TABLE_SIZE and _is_prime(size)):
        raise ValueError(
            f"need 1 to size shards and a prime size of at most {_MAX_TABLE_SIZE}"
        )
    slot_to_shard: dict[int, int] = {}
    round_robin = cycle(
        [(shard, _slot_permutation(shard, size)) for shard in shard_ids]
    )
    for shard, permutation in islice(round_robin, size):
        slot_to_shard[
            next(slot for slot in permutation if slot not in slot_to_shard)
        ] = shard
    return [slot_to_shard[slot] for slot in range(size)]


@with_unique_columns
def assign_shards(
    documents: DataFrame, shards: Iterable[int], table_size: int = TABLE_SIZE
) -> DataFrame:
    """Add each row's lookup table ``slot`` and its ``shard``, without a shuffle.

    The slot is a hash of the id, so a hot source or text is distributed evenly and duplicate rows
    are co-located. A row without an id is hashed by its full text, with null treated as empty.
    Existing columns with the two output names are overwritten, and others pass through. Empty input
    produces empty output.
    """
    slot_to_shard = build_lookup_table(shards, table_size)
    lookup = documents.sparkSession.createDataFrame(
        pa.table({"slot": range(table_size), "shard": slot_to_shard}),
        "slot int, shard int",
    )
    shard_key = coalesce(doc_id(), xxhash64(text_or_empty()))
    slot = pmod(xxhash64(shard_key), lit(table_size)).cast("int")
    with_slot = documents.drop("slot", "shard").withColumn("slot", slot)
    joined = with_slot.join(
        broadcast(lookup), with_slot["slot"] == lookup["slot"], "left"
    )
    return joined.drop(lookup["slot"])


def write_shards(assigned: DataFrame, output_dir: str) -> DataFrame:
    """Write assigned rows to ``output_dir/shard=N`` as Parquet and return the written data.

    ``output_dir`` must not already exist. A shard too large for one task is split across several.
    """
    assigned.hint("rebalance", "shard").write.partitionBy("shard").parquet(output_dir)
    return assigned.sparkSession.read.schema(assigned.schema).parquet(output_dir)


def sharded_documents(
    spark: SparkSession, data_dir: str, home: str | None = None, shards: int = 64
) -> DataFrame:
    """Write all documents to the shards under ``home``, and return them with slot and shard."""
    assigned = assign_shards(read_documents(spark, data_dir), range(shards))
    return write_shards(assigned, f"{resolve_job_dir(spark, home)}/shards")

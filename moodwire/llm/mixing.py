"""Mix sources to target weights by Poisson resampling of documents.

A source that should have twice its current share gets a rate of 2. Each of its documents derives a
uniform value from a hash and applies the inverse Poisson CDF with that mean, so sampling needs no
coordination between rows and is deterministic across runs and retries.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    concat,
    explode,
    floor,
    greatest,
    lit,
    octet_length,
    sequence,
    shiftright,
    shiftrightunsigned,
    sqrt,
    struct,
    when,
    xxhash64,
)

from moodwire import settings
from moodwire.llm.corpus import (
    doc_id,
    read_documents,
    unpack_row,
    pack_row,
    text_or_empty,
    with_unique_columns,
)
from moodwire.operators.columns import with_expensive_column
from moodwire.operators.lookups import join_lookup
from moodwire.workspace import checkpoint_dataframe

Weights = Mapping[str | None, float]

# Beyond this many standard deviations from the mean, plus a margin for small means, the total tail
# probability is smaller than the resolution of the uniform values.
_DEVIATIONS = 9
_MARGIN = 20
_UNIFORM_BITS = 52


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count at which the Poisson CDF reaches ``probability``.

    Probabilities are computed relative to that of the lowest count considered, to avoid underflow
    for large means.
    """
    radius = _DEVIATIONS * sqrt(mean)
    min_count = greatest(floor(mean - radius), lit(0))
    counts = sequence(min_count + 1, ceil(mean + radius) + _MARGIN)

    def accumulate_until(target: Column) -> Column:
        def make_state(
            count: Column, term: Column, total: Column, target: Column
        ) -> Column:
            fields = {"count": count, "term": term, "total": total, "goal": target}
            return struct(*(value.alias(name) for name, value in fields.items()))

        def add_term(acc: Column, count: Column) -> Column:
            term = acc["term"] * mean / count
            updated = make_state(count, term, acc["total"] + term, acc["goal"])
            return when(acc["total"] < acc["goal"], updated).otherwise(acc)

        return aggregate(
            counts, make_state(min_count, lit(1.0), lit(1.0), target), add_term
        )

    return accumulate_until(probability * accumulate_until(lit(float("inf")))["total"])[
        "count"
    ]


@with_unique_columns
def source_rates(
    documents: DataFrame,
    weights: Weights | None = None,
    epochs: float = 1.0,
    temperature: float = 2.0,
) -> DataFrame:
    """Compute the ``size``, ``target_share`` and sampling ``rate`` of each ``source``.

    Sizes are bytes of text plus one per document, and the mix is ``epochs`` times as large as the
    input. Shares follow ``weights``, normalized to sum to 1 over the sources present; an omitted
    source gets zero, and the key None refers to the null source. Without weights, shares follow
    ``size ** (1 / temperature)``, which upsamples small sources and downsamples large ones.
    """
    if (
        epochs < 0
        or temperature <= 0
        or any(weight < 0 for weight in (weights or {}).values())
    ):
        raise ValueError(
            "weights and epochs must not be negative, and temperature must be positive"
        )
    source = col("source").cast("string").alias("source")
    if weights is None:
        weight = F.pow("size", 1 / temperature)
    else:
        cases = (
            when(source.eqNullSafe(name), float(value))
            for name, value in weights.items()
        )
        weight = coalesce(*cases, lit(0.0))
    sizes = documents.groupBy(source).agg(
        F.sum(octet_length(text_or_empty()) + 1).alias("size")
    )
    weighted = checkpoint_dataframe(sizes.withColumn("weight", weight))
    total_size, total_weight = weighted.agg(F.sum("size"), F.sum("weight")).first()
    share = col("weight") / (total_weight or 1.0)
    rate = share * epochs * (total_size or 0) / col("size")
    return weighted.select(
        "source", "size", share.alias("target_share"), rate.alias("rate")
    )


def _replicate(documents: DataFrame, rates: DataFrame, seed: int) -> DataFrame:
    # Null-safe join key: the prefix prevents any other source from colliding with the null source.
    source_key = coalesce(concat(lit("="), col("source").cast("string")), lit(""))
    row_hash = xxhash64(lit(seed), doc_id(), text_or_empty())
    rows = documents.select(pack_row(), source_key.alias("key"), row_hash.alias("draw"))
    with_rates = join_lookup(
        rows, rates.select(source_key.alias("key"), "rate"), "key", col("draw")
    )
    uniform = (shiftrightunsigned("draw", 64 - _UNIFORM_BITS) + 0.5) / (
        1 << _UNIFORM_BITS
    )
    n_copies = poisson_quantile(uniform, coalesce("rate", lit(0.0)))
    copies = (
        with_expensive_column(with_rates, "n_copies", n_copies)
        .filter(col("n_copies") > 0)
        .withColumn("copy_no", explode(sequence(lit(0), col("n_copies") - 1)))
        .withColumn("shuffle_key", shiftrightunsigned(xxhash64("draw", "copy_no"), 1))
    )
    # The keys are uniform, so equal-width range partitions give a global sort with no sampling pass.
    n_partitions = settings.get_shuffle_partitions(documents.sparkSession)
    partition_id = shiftright(shiftright("shuffle_key", 32) * n_partitions, 31).cast(
        "int"
    )
    return copies.repartitionById(n_partitions, partition_id).sortWithinPartitions(
        "shuffle_key"
    )


@with_unique_columns
def replicate(documents: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Return one row per sampled copy, globally sorted by the random ``shuffle_key``.

    ``rates`` has one row per ``source`` with its ``rate``. Each output row gets that rate, its
    ``n_copies`` and a zero-based ``copy_no``. Documents with zero copies, or whose source has no
    rate, are dropped. Sampling depends on the seed, the id (if any) and the full text (null is
    treated as empty). Rows that share only an id or only a text are therefore sampled independently
    and spread across tasks, while duplicate rows get the same result. The null source is treated
    like any other. Existing columns with the four output names are overwritten, and others pass
    through. Empty input produces empty output.
    """
    mixed = _replicate(documents, rates, seed)
    return unpack_row(mixed, "rate", "n_copies", "copy_no", "shuffle_key")


@with_unique_columns
def mix_sources(documents: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Return the rows of ``replicate`` in the same order, with only their original columns."""
    return unpack_row(_replicate(documents, rates, seed))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one shuffled epoch, with each source weighted by the square root of its size."""
    documents = read_documents(spark, data_dir)
    return replicate(documents, source_rates(documents))

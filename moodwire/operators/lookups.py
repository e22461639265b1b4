"""Skew-resistant join to a lookup table with one row per key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

from moodwire import settings
from moodwire.operators.sizing import fits_broadcast


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, join_key: str, salt_by: Column
) -> DataFrame:
    """Left-join a materialized ``lookup_df`` with one row per key, tolerating skew in ``df``.

    A small lookup table is broadcast. Otherwise the join key is salted with a hash of ``salt_by``,
    and each lookup row is replicated only for the salts that occur.
    """
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), join_key, "left")
    num_salts = settings.get_shuffle_partitions(df.sparkSession)
    salted = df.withColumn("_salt", pmod(xxhash64(salt_by), lit(num_salts)))
    salted_lookup = (
        salted.select(join_key, "_salt")
        .distinct()
        .join(lookup_df.hint("merge"), join_key)
    )
    return salted.join(salted_lookup.hint("merge"), [join_key, "_salt"], "left").drop(
        "_salt"
    )

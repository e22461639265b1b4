"""SparkSession setup and recommended configuration."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from moodwire import settings

# These can be set only when a session is created.
_STARTUP_CONF = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming queries keep per-comment state, which is too large for the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Streaming Python operators materialize a whole Arrow batch as objects, and a reused worker retains
# its peak memory. The row limit also caps the output a stateful operator buffers before emitting.
_STREAMING_CONF = {
    _ARROW_BATCH_BYTES_KEY: str(2 * settings.MIB),
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
}


def _apply_conf_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    """Apply defaults for config keys not already set on the session, and return those keys."""
    conf = dict(defaults)
    if settings.is_local(spark):
        conf["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in conf if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, conf[key])
    return unset_keys


@contextmanager
def recommended_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the recommended settings. Streams started in this context retain them."""
    original_batch_bytes = spark.conf.get(_ARROW_BATCH_BYTES_KEY, None)
    applied_keys = _apply_conf_defaults(spark, _RECOMMENDED_CONF | _STREAMING_CONF)
    # The corpus operators leave a larger byte limit in the session, which streams must not inherit.
    spark.conf.set(_ARROW_BATCH_BYTES_KEY, _STREAMING_CONF[_ARROW_BATCH_BYTES_KEY])
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
        if original_batch_bytes is not None:
            spark.conf.set(_ARROW_BATCH_BYTES_KEY, original_batch_bytes)


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings.

    The jobs also run on any other classic (non-Connect) session.
    """
    builder = SparkSession.builder.appName("moodwire").config(
        map=_STARTUP_CONF | dict(conf or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    _apply_conf_defaults(spark, _RECOMMENDED_CONF)
    return spark

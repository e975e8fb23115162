"""SparkSession setup and performance tuning. None of these settings affect job results."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    # Capturing the call site of every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Streaming state grows with the number of members, so store it off-heap with one shared cache per executor.
ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}

TUNING_CONFIG = {
    # Shuffled rows hold compressed files and packed months, which cost far more to process than their size suggests.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    **ROCKSDB_STATE_CONFIG,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "monthwise", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Values from `settings` or `spark-submit` take precedence over `TUNING_CONFIG`."""
    config = {**STARTUP_CONFIG, **(settings or {})}
    spark = SparkSession.builder.appName(app_name).config(map=config).getOrCreate()
    for name, value in TUNING_CONFIG.items():
        if name not in config and not spark.sparkContext.getConf().contains(name):
            spark.conf.set(name, value)
    return spark


@contextmanager
def using_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily override Spark settings. Streaming queries started inside the block keep the overrides."""
    original_values = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def using_defaults(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> AbstractContextManager[None]:
    """Like `using_settings`, but apply only the settings that are not already set on the session."""
    unset_settings = {
        name: value
        for name, value in settings.items()
        if spark.conf.get(name, None) is None
    }
    return using_settings(spark, unset_settings)

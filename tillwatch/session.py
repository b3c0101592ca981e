"""Spark session setup for the CLI."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings take effect only at session startup.
_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    # Streaming runs the same few dozen plans in every micro-batch, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Performance tuning only; these settings do not affect results.
_TUNING_CONFIG = {
    # Id columns compress 10x in Parquet, so file size is a poor estimate. AQE's runtime sizes keep the default threshold.
    "spark.sql.autoBroadcastJoinThreshold": "1m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
    # AQE converts sort-merge joins to shuffled hash joins when partitions are within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Let AQE coalesce partitions when caching a small batch.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Sketches for small merchants are tiny, so many fit in memory before falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Checkpoint only each micro-batch's state changes, and skip the key lookups needed just to count rows.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def build_session(
    app_name: str = "tillwatch", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``settings`` override all defaults; ``spark-submit`` overrides only the tuning defaults."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=_STARTUP_CONFIG | dict(settings or {}))
        .getOrCreate()
    )
    existing_conf = spark.sparkContext.getConf()
    for key, value in _TUNING_CONFIG.items():
        if not existing_conf.contains(key):
            spark.conf.set(key, value)
    return spark

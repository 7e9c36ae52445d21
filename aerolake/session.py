"""SparkSession factory with defaults tuned for the library's jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Iterative jobs write a checkpoint per iteration; let Spark clean up unreferenced ones.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Batches and iterations reuse plans whose generated code is evicted at the default cache size.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every Column operation makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if the downstream aggregation needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this type has statistics, enabling data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``.

    SQL options set in ``settings`` or the cluster configuration override the library's defaults.
    """
    builder = SparkSession.builder.appName("aerolake")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in _SQL_DEFAULTS.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark

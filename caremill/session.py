"""Build a Spark session with the configuration the jobs are tuned for."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

COMPILE_HUGE_METHODS_FLAG = "-XX:-DontCompileHugeMethods"
MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Rows with the same key compress well, so a skewed partition's size in bytes understates its processing cost.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Splitting a skewed partition is worthwhile even if it introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Whole-stage codegen fuses chained lookup joins into one huge method, which the JVM would not otherwise JIT-compile.
    "spark.executor.defaultJavaOptions": COMPILE_HUGE_METHODS_FLAG,
    # Each task writes at most a few monthly partitions, so concurrent writers avoid a sort before the write.
    MAX_CONCURRENT_WRITERS_KEY: "4",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every expression makes wide plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. These settings affect performance only, not results."""
    builder = SparkSession.builder.appName("caremill").config(
        map={**DEFAULT_SPARK_CONF, **(overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def enable_concurrent_writers(spark: SparkSession) -> None:
    """Enable concurrent writers on an externally created session, unless it already has its own setting.

    This avoids the sort before partitioned writes. The setting is never reverted, because a write that another thread
    has already planned without a sort would then fail.
    """
    if spark.conf.get(MAX_CONCURRENT_WRITERS_KEY, None) is None:
        spark.conf.set(
            MAX_CONCURRENT_WRITERS_KEY, DEFAULT_SPARK_CONF[MAX_CONCURRENT_WRITERS_KEY]
        )

"""SparkSession setup for standalone runs. The jobs accept any session and never modify it."""

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # Optimize skewed joins even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A job exceeds the default of 100 generated classes, and streams reuse them in every batch.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_LOCAL_SETTINGS = {
    "spark.driver.extraJavaOptions": "-XX:-UseG1GC -XX:+UseParallelGC",
    # Task overhead is low in local mode, so even a small shuffle should use every core.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Listing local directories on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str,
    local_cores: int | None = None,
    settings: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a session: local if `local_cores` is set, else on the spark-submit master."""
    builder = SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)
    if local_cores:
        builder = (
            builder.master(f"local[{local_cores}]")
            .config("spark.sql.shuffle.partitions", local_cores)
            .config(map=_LOCAL_SETTINGS)
        )
    return builder.config(map=settings or {}).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))

"""SparkSession factory with default settings tuned for this project's jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Tables are partitioned by day. Listing a partition is much cheaper than launching a task.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "16",
    # Even a small write creates one file per day, so avoid coalescing it into a single task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Keep generated code cached so that later dates and batches can reuse it.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to ``spark-submit``.

    These settings only affect performance; results are the same in any session.
    """
    builder = SparkSession.builder.appName("stratolake").config(
        map=SETTINGS | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()

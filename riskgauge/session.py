"""Spark session configuration tuned for these jobs. The library also works with any session."""

from pyspark.sql import SparkSession

SPARK_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # One feature plan roughly fills the default codegen cache, so every micro-batch and model fit
    # would otherwise recompile the generated classes and lose their JIT warm-up.
    "spark.sql.codegen.cache.maxEntries": "10000",
    # Recording the Python call site of every expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Window functions cost far more per byte than scans, so even small shuffles need all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}


def session_builder(app_name: str = "riskgauge") -> SparkSession.Builder:
    """Return a builder with ``SPARK_CONFIG``; the caller sets master, memory and partitions."""
    return SparkSession.builder.appName(app_name).config(map=SPARK_CONFIG)

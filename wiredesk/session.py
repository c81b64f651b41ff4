"""Spark session setup for CLI jobs."""

from pyspark.sql import SparkSession

# Performance and cleanup settings. None is required for correctness.
SPARK_CONFIG = {
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join to avoid sorting when every partition of one side fits this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Streaming jobs checkpoint every micro-batch; let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Reuse generated code across batches and, since the application is single-user, across streams.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(app_name: str = "wiredesk") -> SparkSession:
    """Get or create the session, using the cluster's master, memory and partition settings."""
    return SparkSession.builder.appName(app_name).config(map=SPARK_CONFIG).getOrCreate()

"""A Spark session tuned for the jobs. Results do not depend on any of these settings."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A daily load generates several hundred classes, and its stages share many of them.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    local_cores: int | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session on the ``spark-submit`` master, or locally with ``local_cores``."""
    builder = SparkSession.builder.appName("rentloom").config(map=DEFAULT_SPARK_CONF)
    if local_cores:
        builder = builder.master(f"local[{local_cores}]")
        builder = builder.config("spark.sql.shuffle.partitions", local_cores)
    return builder.config(map=dict(options or {})).getOrCreate()

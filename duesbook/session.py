"""SparkSession factory with default configuration tuned for the duesbook jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Above 2,000 partitions Spark averages shuffle block sizes, which hides skew from adaptive
    # query execution (AQE) unless the sizes of skewed blocks are recorded accurately.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Jobs run many small queries that share generated code; cache it to avoid recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # No job adds JARs, and a per-session class loader slows down code generation.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression dominates planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit ``master`` when running under ``spark-submit``.

    Job results do not depend on these settings, so any other session also works.
    """
    builder = SparkSession.builder.appName("duesbook")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()

"""SparkSession setup for the CLI. Library functions use their caller's session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Reuse the codegen cache across repeated loads, iterations and stream restarts.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(options: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master and resources come from ``options`` or ``spark-submit``."""
    settings = {**_DEFAULTS, **(options or {})}
    return SparkSession.builder.appName("tallyplane").config(map=settings).getOrCreate()

"""SparkSession setup for the CLI. The library itself works with any session."""

from pyspark.sql import SparkSession

SPARK_CONFIG = {
    "spark.app.name": "sortroom",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Recording the Python call site of every expression slows each service cycle.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(config_overrides: dict[str, str] | None = None) -> SparkSession:
    """Get or create the configured session. The master and resources come from spark-submit."""
    return SparkSession.builder.config(
        map=SPARK_CONFIG | (config_overrides or {})
    ).getOrCreate()

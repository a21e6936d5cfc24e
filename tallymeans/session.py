"""SparkSession setup for the CLI."""

from collections.abc import Mapping

from pyspark.sql import SparkSession


def build_session(
    app_name: str = "tallymeans",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession, leaving resource sizing to ``spark-submit`` or ``settings``.

    The library works with any session. This one disables DataFrame debugging, which captures a
    Python call site for every column expression and slows down plan construction.
    """
    builder = SparkSession.builder.appName(app_name).config(
        map={
            "spark.ui.enabled": "false",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **(settings or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()

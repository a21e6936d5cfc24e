"""Materialization of intermediate results in long-running jobs."""

from pyspark.sql import DataFrame

from tallymeans.sources.workspace import materialize

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store_step(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to a scratch table in shared storage and clean up its shuffle files.

    Downstream steps can read the table even after an executor is lost. By default, Spark would
    keep the shuffle files of all steps until its next garbage collection.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_CONF)
    conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(SHUFFLE_CLEANUP_CONF, previous_value)

"""Scratch and output directories in the shared storage configured by ``spark.checkpoint.dir``."""

import logging
import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from tallymeans.errors import TallymeansError
from tallymeans.sources import filesystem
from tallymeans.sources.tables import save_table

log = logging.getLogger(__name__)

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def shared_root(spark: SparkSession) -> str:
    """Return the shared root directory. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise TallymeansError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallymeans-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession) -> str:
    """Create an empty directory for intermediate files.

    It is deleted when the enclosing :func:`scratch_scope` exits, or otherwise on application exit.
    """
    folder = filesystem.ManagedFolder(spark, shared_root(spark), "scratch")
    folder.remove_on_exit()
    if (scope := _scope.get()) is not None:
        scope.callback(folder.remove)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch directories created in this block or decorated function.

    Use it for jobs whose result does not read from scratch storage, so that a long-running
    application does not accumulate intermediate data.
    """
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def results_folder(spark: SparkSession, job: str) -> str:
    """Create an empty, persistent directory for a job's tables, models and quarantined rows."""
    folder = filesystem.make_unique_folder(spark, shared_root(spark), job)
    log.info("%s writes its files to %s", job, folder)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize rows in a scratch table, which truncates lineage and survives executor loss."""
    return save_table(rows, f"{scratch_folder(rows.sparkSession)}/rows")


def keeping_only_result[**Arguments](
    job: Callable[Arguments, DataFrame],
) -> Callable[Arguments, DataFrame]:
    """Decorate a job to materialize its result and delete its intermediate scratch directories."""

    @wraps(job)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        with ExitStack() as job_scope:
            token = _scope.set(job_scope)
            try:
                result = job(*args, **kwargs)
            finally:
                _scope.reset(token)
            return materialize(result)

    return wrapper

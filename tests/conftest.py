"""Shared pytest fixtures for the Spark session and test datasets."""

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from tallymeans.session import build_session
from tallymeans.sources import workspace
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # Results must not depend on the time zone or locale. Turkish uses decimal commas and
        # lowercases I to a dotless i. The optimizing JIT is off because tiny jobs don't benefit.
        "spark.sql.session.timeZone": "Pacific/Kiritimati",
        "spark.driver.extraJavaOptions": (
            "-Duser.language=tr -Duser.country=TR "
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
        ),
    }
    session = build_session("tallymeans-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _test_data_dir(scale: str) -> str:
    if not (root := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return os.path.join(root, scale)


@pytest.fixture(scope="session")
def small_tables() -> str:
    return _test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return _test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def shared_folder(spark, tmp_path, monkeypatch) -> Path:
    """Redirect the shared workspace, where queries write results, to a per-test directory."""
    monkeypatch.setattr(workspace, "shared_root", lambda _: str(tmp_path / "shared"))
    return tmp_path / "shared"


@pytest.fixture
def losses(spark, monkeypatch):
    """Simulate executor loss by dropping shuffle output and cached blocks before every action."""
    jsc, calls = spark.sparkContext._jsc, []
    spark_env = jsc.sc().env()

    def with_executor_loss(action):
        def wrapper(*args, **kwargs):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in jsc.getPersistentRDDs():
                spark_env.blockManager().master().removeRdd(rdd_id, True)
            calls.append(action)
            return action(*args, **kwargs)

        return wrapper

    df_cls = type(spark.range(0))
    writer_cls = DataFrameWriter
    for cls, method_name in [
        (df_cls, "collect"),
        (writer_cls, "parquet"),
        (writer_cls, "text"),
    ]:
        monkeypatch.setattr(
            cls, method_name, with_executor_loss(getattr(cls, method_name))
        )
    return calls


@pytest.fixture
def without_adaptive_plans(spark):
    """Disable AQE so shuffles stay uncoalesced and visible in the plan, as on large data."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.enabled")

"""The Spark session and the data folders that the tests share."""

import inspect
import os
from types import SimpleNamespace

import pytest

from chatshelf.runtime.session import build_session
from chatshelf.sources.tables import SCHEMAS
from tests import awkward_data
from tests.helpers import (
    LARGE_TABLE_CONF,
    settings_of,
    run_cases_concurrently,
    write_table,
)

# Tests are too short for the JVM's optimizing compiler and its concurrent collector to pay off.
TEST_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC -XX:+UseTransparentHugePages"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    os.environ.setdefault("SPARK_SUBMIT_OPTS", TEST_JVM_OPTIONS)
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.log.level": "OFF",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.sql.ui.explainMode": "simple",
    }
    return build_session("chatshelf-tests", settings)


@pytest.fixture
def as_if_large(spark):
    with settings_of(spark, LARGE_TABLE_CONF):
        yield


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("awkward")
    for name, rows in awkward_data.TABLES.items():
        write_table(folder, name, rows)
    return str(folder)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        write_table(folder, name, [])
    return str(folder)


@pytest.fixture(scope="module")
def finished(spark, request, tmp_path_factory):
    """Run the ``(job, data fixture)`` pairs of a module's ``RUNS`` side by side, and look up their outcomes."""
    data_dirs = {data: request.getfixturevalue(data) for _, data in request.module.RUNS}
    root = tmp_path_factory.mktemp("outputs")

    def run(case):
        job, data = case
        output_dir = f"{root}/{job.__name__}-{data}"
        options = (
            {"output_dir": output_dir}
            if "output_dir" in inspect.signature(job).parameters
            else {}
        )
        return SimpleNamespace(
            rows=job(spark, data_dirs[data], **options).collect(), output_dir=output_dir
        )

    outcomes = run_cases_concurrently(run, request.module.RUNS)
    return lambda job, data: outcomes[job, data].result()

"""Intermediate tables, kept in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from pathlib import Path
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from chatshelf.runtime.concurrency import run_concurrently
from chatshelf.runtime.files import TemporaryFolder, zip_folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_run_folders: dict[tuple[str, str], TemporaryFolder] = {}
_step_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "step_folder", default=None
)


def _get_shared_folder(spark: SparkSession) -> str:
    if checkpoint_dir := spark.conf.get(CHECKPOINT_SETTING, None):
        return checkpoint_dir
    if spark.sparkContext.master.startswith("local"):
        return Path(tempfile.gettempdir()).as_uri()
    raise RuntimeError(
        f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
    )


def _get_run_folder(spark: SparkSession) -> TemporaryFolder:
    shared_folder = _get_shared_folder(spark)
    run_key = (spark.sparkContext.applicationId, shared_folder)
    if run_key not in _run_folders:
        _run_folders[run_key] = TemporaryFolder(spark, shared_folder)
    return _run_folders[run_key]


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in this application's scratch folder, which is deleted on application exit."""
    folder = _step_folder.get() or _get_run_folder(spark)
    return f"{folder.path}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit, so that they do not accumulate in a long-running job."""
    folder = TemporaryFolder(spark, _get_run_folder(spark).path)
    token = _step_folder.set(folder)
    try:
        yield
    finally:
        _step_folder.reset(token)
        folder.remove()


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as each query in the block finishes, instead of waiting for garbage collection."""
    was_disabled = spark.conf.get(_SHUFFLE_CLEANUP_SETTING) == "false"
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        # Only the block that enabled the setting disables it, so overlapping blocks never leave it enabled.
        if was_disabled:
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "false")


def output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the path for output ``name`` under ``output_dir``, falling back to scratch space."""
    return f"{output_dir}/{name}" if output_dir else scratch_path(spark, name)


def ship_folder(spark: SparkSession, folder: str) -> str:
    """Distribute a folder, such as a saved model, to every executor once and return its name for ``SparkFiles.get``.

    The folder is zipped because Spark cannot distribute a directory from a mounted or local disk on a cluster.
    Spark identifies archives by base name only, so each one gets a unique name.
    """
    archive_name = f"shipped-{uuid.uuid4().hex}.zip"
    archive_path = f"{_get_run_folder(spark).path}/{archive_name}"
    zip_folder(spark, folder, archive_path)
    spark.sparkContext.addArchive(archive_path)
    # With artifact isolation enabled, queries only see archives added through their own session.
    spark.sql(f'ADD ARCHIVE "{archive_path}"')
    return archive_name


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, so that it is computed only once.

    The result survives executor loss, has no lineage and gives the optimizer accurate size statistics.
    """
    return _stored_at(frame, scratch_path(frame.sparkSession, "table"))


def materialize_with_metrics(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and compute the named aggregate metrics over all its rows in the same pass."""
    return _store_with_metrics(materialize, frame, metrics)


def materialize_all(*frames: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        frames[0].sparkSession, *(partial(materialize, frame) for frame in frames)
    )


class RollingTable:
    """Checkpointed state of an iterative job. Each iteration's table is deleted once the next has been written."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._parent = scratch_path(spark, "steps")
        self._current = None

    def replace(self, frame: DataFrame) -> DataFrame:
        """Materialize the next state. ``frame`` may depend on the previous state, which is unreadable afterwards."""
        folder = TemporaryFolder(self._spark, self._parent)
        stored_df = _stored_at(frame, f"{folder.path}/table")
        if self._current:
            self._current.remove()
        self._current = folder
        return stored_df

    def replace_with_totals(
        self, frame: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like :meth:`replace`, but also compute the named aggregate metrics over all rows."""
        return _store_with_metrics(self.replace, frame, metrics)


def _stored_at(frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _store_with_metrics(
    store_fn: Callable[[DataFrame], DataFrame],
    frame: DataFrame,
    metrics: dict[str, Column],
) -> tuple[DataFrame, dict[str, Any]]:
    observation = Observation()
    stored_df = store_fn(
        frame.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return stored_df, observation.get

"""Versioned output folders with atomic commits."""

import hashlib
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from chatshelf.runtime.files import create_file, exists, list_names

PUBLISH_MARKERS_DIR = "_published"
BATCH_MARKERS_DIR = "_batches"
MARKERS_PER_PAGE = 64


class Version(NamedTuple):
    """A single write to a versioned folder: a ``full`` snapshot that supersedes earlier versions, or a delta."""

    number: int
    full: bool
    batch_digest: str
    path: str


def _hash_batch_id(batch: str) -> str:
    return hashlib.sha256(batch.encode()).hexdigest()[:20]


class VersionedFolder:
    """A folder that stores each write in its own subfolder.

    A write becomes visible when an empty marker file of the same name is created in ``_published``.
    A failed job therefore leaves the previous data intact, concurrent readers are unaffected,
    and no renames or deletes are needed. Only one writer per folder is supported at a time.

    Markers are grouped into numbered pages, and named batches index their markers in ``_batches``,
    so looking up the current state does not require listing the full history.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def history(self) -> list[Version]:
        """Return all published versions, oldest first."""
        return list(self._newest_first())[::-1]

    def current(self) -> list[Version]:
        """Return the versions that make up the current state. Other subfolders may be archived or expired."""
        versions = []
        for version in self._newest_first():
            versions.append(version)
            if version.full:
                break
        return versions[::-1]

    def newest(self) -> Version | None:
        """Return the latest published version, if any."""
        return next(self._newest_first(), None)

    def latest(self) -> str:
        """Return the path of the latest version."""
        if latest_version := self.newest():
            return latest_version.path
        raise FileNotFoundError(f"Nothing has been published in {self.path}")

    def holds(self, batch: str) -> bool:
        """Return whether any version was published with this batch ID."""
        attempts = list_names(
            self.spark, f"{self.path}/{BATCH_MARKERS_DIR}/{_hash_batch_id(batch)}"
        )
        return any(exists(self.spark, self._marker(name)) for name in attempts)

    def ends_with(self, batch: str) -> bool:
        """Return whether the latest version was published with this batch ID."""
        latest_version = self.newest()
        return (
            latest_version is not None
            and latest_version.batch_digest == _hash_batch_id(batch)
        )

    @contextmanager
    def publish(self, batch: str = "", full: bool = True) -> Iterator[Version]:
        """Yield a new version to write to, and publish it if the block exits without an error."""
        previous = self.newest()
        number = previous.number + 1 if previous else 1
        name = f"{number:09d}-{'full' if full else 'changes'}-{_hash_batch_id(batch)}-{uuid.uuid4().hex[:8]}"
        yield self._version(name)
        if self.newest() != previous:
            raise RuntimeError(
                f"Another job wrote to {self.path} meanwhile; this write was not published"
            )
        if batch:
            create_file(
                self.spark,
                f"{self.path}/{BATCH_MARKERS_DIR}/{_hash_batch_id(batch)}/{name}",
            )
        create_file(self.spark, self._marker(name))

    def _version(self, name: str) -> Version:
        number, kind, batch_digest, _ = name.split("-")
        return Version(int(number), kind == "full", batch_digest, f"{self.path}/{name}")

    def _page(self, number: int) -> str:
        return f"{self.path}/{PUBLISH_MARKERS_DIR}/{number}"

    def _marker(self, name: str) -> str:
        return (
            f"{self._page((self._version(name).number - 1) // MARKERS_PER_PAGE)}/{name}"
        )

    def _newest_first(self) -> Iterator[Version]:
        """Yield versions, newest first. Pages are contiguous, so exponential search finds the last one."""
        if not exists(self.spark, self._page(0)) and list_names(
            self.spark, f"{self.path}/{PUBLISH_MARKERS_DIR}"
        ):
            raise RuntimeError(
                f"The markers of {self.path} lack their first page, so its content cannot be told"
            )
        upper_bound = 1
        while exists(self.spark, self._page(upper_bound)):
            upper_bound *= 2
        pages = range(upper_bound // 2 + 1, upper_bound)
        n_pages = pages.start + bisect_left(
            pages, True, key=lambda page: not exists(self.spark, self._page(page))
        )
        for page in reversed(range(n_pages)):
            yield from map(
                self._version, reversed(list_names(self.spark, self._page(page)))
            )


def publish_table(
    df: DataFrame, path: str, batch: str = "", full: bool = True
) -> DataFrame:
    """Publish a DataFrame to a versioned Parquet folder as a snapshot or an append. Return the newly written rows."""
    with VersionedFolder(df.sparkSession, path).publish(batch, full) as version:
        df.write.parquet(version.path)
    return df.sparkSession.read.schema(df.schema).parquet(version.path)


def read_published_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current contents of a table written by :func:`publish_table`."""
    folder = VersionedFolder(spark, path)
    return spark.read.parquet(
        folder.latest(), *(version.path for version in folder.current()[:-1])
    )

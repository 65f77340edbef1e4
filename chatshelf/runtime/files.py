"""File utilities for any Hadoop-compatible file system."""

import hashlib
import json
import uuid
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession


def _java_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = _java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if the folder does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Format the listing in the JVM as "{path,path}" to fetch it in one Py4J call instead of several per entry.
    paths = _java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = _java_class(spark, "org.apache.commons.lang3.ArrayUtils").toString(paths)
    return sorted(
        entry[:-1] for entry in listing.split(f"{fs.makeQualified(hadoop_path)}/")[1:]
    )


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or the total size of all files in a folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def fingerprint(spark: SparkSession, path: str) -> str:
    """Hash the path, size and modification time of every data file at or under ``path``, without opening any."""
    files_df = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    file_stats = files_df.selectExpr(
        "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()
    return hashlib.sha256(repr((path, *file_stats)).encode()).hexdigest()


def create_file(spark: SparkSession, path: str, content: bytes = b"") -> None:
    """Create a file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a small value, such as a model's settings, to a new JSON file."""
    create_file(spark, path, json.dumps(value, ensure_ascii=False).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    """Load a small JSON file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def zip_folder(spark: SparkSession, folder: str, target: str) -> None:
    """Recursively stream a folder's files into a new ZIP archive."""
    source_fs, source_path = _resolve_hadoop_path(spark, folder)
    files = source_fs.listFiles(source_path, True)
    base_uri = source_fs.makeQualified(source_path).toUri()
    target_fs, target_path = _resolve_hadoop_path(spark, target)
    with closing(
        _java_class(spark, "java.util.zip.ZipOutputStream")(
            target_fs.create(target_path, False)
        )
    ) as archive:
        while files.hasNext():
            file = files.next().getPath()
            archive.putNextEntry(
                _java_class(spark, "java.util.zip.ZipEntry")(
                    base_uri.relativize(file.toUri()).getPath()
                )
            )
            with closing(source_fs.open(file)) as stream:
                stream.transferTo(archive)


class TemporaryFolder:
    """A new, randomly named folder under ``parent``, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/chatshelf-{uuid.uuid4().hex}"
        self._system, self._location = _resolve_hadoop_path(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)

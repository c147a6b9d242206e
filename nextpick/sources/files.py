"""Helpers for paths, success markers and small JSON files on any Hadoop-compatible file system."""

import json
import uuid
from typing import Any
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def open_in_task(location: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a ``qualify_path`` result, for direct file I/O on executors."""
    return FileSystem.from_uri(
        quote(location.replace("s3a://", "s3://", 1), safe=":/@")
    )


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether the directory has a ``_SUCCESS`` marker, indicating that its write completed."""
    return exists(spark, f"{directory}/{SUCCESS_MARKER}")


def mark_complete(spark: SparkSession, directory: str) -> None:
    fs, marker_path = _get_fs_and_path(spark, f"{directory}/{SUCCESS_MARKER}")
    fs.create(marker_path, True).close()


def list_file_names(spark: SparkSession, directory: str) -> set[str]:
    fs, pattern = _get_fs_and_path(spark, f"{directory}/*")
    return {status.getPath().getName() for status in fs.globStatus(pattern) or []}


def get_directory_size(spark: SparkSession, directory: str) -> int:
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    return fs.getContentSummary(hadoop_path).getLength()


class TempDirectory:
    """A uniquely named temporary directory, deleted by ``discard`` or when the application exits."""

    def __init__(self, spark: SparkSession, parent_dir: str):
        self.path = f"{parent_dir}/nextpick-{uuid.uuid4().hex}"
        self._file_system, self._location = _get_fs_and_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def discard(self) -> None:
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(document, indent=1).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()

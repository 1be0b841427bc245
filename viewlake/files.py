"""Helpers for marker files and small metadata files on any Hadoop-compatible file system (HDFS, S3, local)."""

import json
import re
import uuid
from contextlib import suppress
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import SparkSession


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    fs, hadoop_path = _locate(spark, path)
    return fs.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its scheme."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the direct children of ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_matching_files(
    spark: SparkSession, folder: str, pattern: str
) -> list[tuple[str, int, datetime]]:
    """Return the relative path, size and UTC modification time of each file matching a glob, including empty files."""
    fs, glob_path = _locate(spark, f"{escape_glob(folder)}/{pattern}")
    prefix = qualify_path(spark, folder).rstrip("/") + "/"
    return [
        (
            status.getPath().toString().removeprefix(prefix),
            status.getLen(),
            datetime.fromtimestamp(status.getModificationTime() / 1000, UTC).replace(
                tzinfo=None
            ),
        )
        for status in fs.globStatus(glob_path) or []
        if status.isFile()
    ]


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a small file, creating parent directories as needed."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Create or overwrite a small UTF-8 file."""
    write_bytes(spark, path, text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read the entire contents of a small UTF-8 file."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


class JsonStateFile:
    """Crash-safe storage for a small JSON value.

    Not every file system can replace a file atomically, so writes alternate between two files and reads
    use the latest complete version.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._copies = (f"{path}-0.json", f"{path}-1.json")

    def load(self, default: Any = None) -> Any:
        """Return the last successfully saved value, or ``default`` if there is none."""
        return self._newest().get("value", default)

    def save(self, value: Any) -> None:
        """Save a new value, overwriting the older of the two files."""
        next_serial = self._newest()["serial"] + 1
        write_text(
            self._spark,
            self._copies[next_serial % 2],
            json.dumps({"serial": next_serial, "value": value}),
        )

    def pin(self, value: Any) -> None:
        """Persist a setting that stored data depends on. Raise ``ValueError`` if a different value is already saved."""
        pinned_value = self.load()
        if pinned_value is None:
            self.save(value)
        elif pinned_value != value:
            raise ValueError(
                f"{self._path} was set to {pinned_value!r} and cannot be changed to {value!r}"
            )

    def _newest(self) -> dict[str, Any]:
        versions = [{"serial": 0}]
        for copy_path in self._copies:
            if exists(self._spark, copy_path):
                with suppress(json.JSONDecodeError):
                    versions.append(json.loads(read_text(self._spark, copy_path)))
        return max(versions, key=lambda version: version["serial"])


class ScratchDirectory:
    """A uniquely named temporary directory owned by the current run. The library deletes no other paths."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self._spark = spark
        self._path = f"{parent}/{label}-{uuid.uuid4().hex}"

    @property
    def path(self) -> str:
        """The path of the directory, which is created on the first write."""
        return self._path

    @property
    def name(self) -> str:
        """The base name of the directory."""
        return self._path.rpartition("/")[2]

    def discard(self) -> None:
        """Recursively delete the directory."""
        fs, hadoop_path = _locate(self._spark, self._path)
        fs.delete(hadoop_path, True)

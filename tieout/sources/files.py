"""I/O for small control files, such as manifests and step checkpoints, on any Hadoop-compatible file system."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = locate(spark, path)
    return file_system.exists(hadoop_path)


def qualified(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.makeQualified(hadoop_path).toString().rstrip("/")


def contains(spark: SparkSession, directory: str, path: str) -> bool:
    """Return whether ``path`` equals or is under ``directory``, comparing fully qualified paths."""
    return f"{qualified(spark, path)}/".startswith(f"{qualified(spark, directory)}/")


def resolve_folder(spark: SparkSession, path: str) -> str:
    """Return ``path`` if it is a directory, otherwise the parent directory of the file or glob pattern."""
    file_system, hadoop_path = locate(spark, path)
    return (
        path
        if file_system.isDirectory(hadoop_path)
        else file_system.makeQualified(hadoop_path).getParent().toString()
    )


def get_file_size(spark: SparkSession, uri: str) -> int:
    """Return the file size in bytes for a URI from ``DataFrame.inputFiles``."""
    file_system, hadoop_path = locate(spark, unquote(uri))
    return file_system.getFileStatus(hadoop_path).getLen()


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = locate(spark, path)
    file_system.mkdirs(hadoop_path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    file_system, hadoop_path = locate(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    write_bytes(spark, path, json.dumps(content, indent=2).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    file_system, hadoop_path = locate(spark, path)
    if not file_system.exists(hadoop_path):
        raise FileNotFoundError(f"{path} does not exist")
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def read_progress(spark: SparkSession, path: str) -> Any:
    """Read a progress checkpoint, returning ``None`` if it is missing or was truncated by a crash."""
    try:
        return read_json(spark, path)
    except (FileNotFoundError, json.JSONDecodeError):
        return None
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() != "ChecksumException":
            raise
        return None


def run_once(spark: SparkSession, path: str, action: Callable[[], Any]) -> Any:
    """Return the result checkpointed at ``path``. If there is none, run ``action`` and checkpoint its result."""
    checkpoint = read_progress(spark, path)
    if checkpoint is None:
        checkpoint = {"result": action()}
        write_json(spark, path, checkpoint)
    return checkpoint["result"]


@dataclass(frozen=True)
class AtomicValueStore:
    """A single-value store with atomic updates on any file system.

    Writes alternate between two versioned files, so an interrupted write leaves the previous value intact.
    """

    spark: SparkSession
    path: str

    def get(self, default: Any = None) -> Any:
        return self._latest().get("value", default)

    def set(self, value: Any) -> None:
        version = self._latest()["number"] + 1
        write_json(self.spark, self._file(version), {"number": version, "value": value})

    def _file(self, version: int) -> str:
        return f"{self.path}-{version % 2}.json"

    def _latest(self) -> dict[str, Any]:
        records = [
            read_progress(self.spark, self._file(slot)) or {"number": -1}
            for slot in (0, 1)
        ]
        return max(records, key=lambda record: record["number"])


def locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path

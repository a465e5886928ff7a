"""Path utilities for any Hadoop-compatible file system, and scratch space accessible to every executor."""

from __future__ import annotations

import copy
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class HadoopPath:
    """A path wrapper exposing the Hadoop FileSystem operations that DataFrame readers and writers do not offer."""

    def __init__(self, spark: SparkSession, uri: str) -> None:
        self.spark = spark
        self.uri = str(uri).rstrip("/")
        path = spark._jvm.org.apache.hadoop.fs.Path(self.uri)
        self._fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(path)

    def __truediv__(self, name: str) -> HadoopPath:
        child = copy.copy(self)
        child.uri, child._path = f"{self.uri}/{name}", self._path.suffix(f"/{name}")
        return child

    @property
    def qualified_uri(self) -> str:
        """The fully qualified URI, including the scheme, in the form Spark uses for file paths."""
        return self._path.toString()

    @property
    def mounted_path(self) -> str | None:
        """The local file system path, or ``None`` if the URI scheme is not ``file``."""
        uri = self._path.toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.getFileStatus(self._path).isFile()

    def names(self) -> list[str]:
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def size_in_bytes(self) -> int:
        return self._fs.getContentSummary(self._path).getLength()

    def create(self) -> None:
        self._fs.mkdirs(self._path)

    def write_bytes(self, content: bytes) -> None:
        """Write ``content`` to a new file at this path, failing if it already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename_to(self, target: HadoopPath) -> None:
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"could not rename {self.uri} to {target.uri}")

    @contextmanager
    def temporary_child(self, *, keep_on_error: bool = False) -> Iterator[HadoopPath]:
        """Create a temporary subfolder that is deleted when the context exits."""
        child = self._new_child()
        skip_cleanup = keep_on_error
        try:
            yield child
            skip_cleanup = False
        finally:
            if not skip_cleanup:
                self._fs.delete(child._path, True)

    def session_child(self) -> HadoopPath:
        """Create a temporary subfolder that is deleted when the Spark application exits."""
        child = self._new_child()
        self._fs.deleteOnExit(child._path)
        return child

    def _new_child(self) -> HadoopPath:
        child = self / f"caremill-{uuid.uuid4().hex}"
        child.create()
        return child


def get_checkpoint_folder(spark: SparkSession) -> HadoopPath:
    """Return the configured checkpoint folder, falling back to a temporary folder only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return HadoopPath(spark, checkpoint_dir)
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="caremill-"))
    return HadoopPath(spark, sc.getCheckpointDir())

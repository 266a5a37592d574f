"""Metadata operations on Spark's configured file system. Table data is not read or written here."""

from __future__ import annotations

import tempfile
import uuid
import warnings
from collections.abc import Callable
from contextlib import closing

from pyspark.sql import SparkSession

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


class Storage:
    """Lightweight file system operations using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, in the form Spark uses to report files under it."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def is_file(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.isFile(hadoop_path)

    def is_local(self, path: str) -> bool:
        fs, _ = self._locate(path)
        return fs.getUri().getScheme() == "file"

    def matches_anything(self, pattern: str) -> bool:
        fs, hadoop_path = self._locate(pattern)
        return bool(fs.globStatus(hadoop_path))

    def names_in(self, folder: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        fs, hadoop_path = self._locate(folder)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def size_in_bytes(self, path: str) -> int:
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory without overwriting an existing target."""
        fs, hadoop_path = self._locate(target)
        if fs.exists(hadoop_path):
            raise FileExistsError(target)
        if not fs.rename(self._path(source), hadoop_path):
            raise OSError(f"could not move {source} to {target}")

    def publish(self, target: str, write_fn: Callable[[str], None]) -> None:
        """Create `target` atomically by calling `write_fn` on a staging path, then renaming it."""
        staging_path = f"{target.rpartition('/')[0]}/_pending-{uuid.uuid4().hex}"
        write_fn(staging_path)
        self.move(staging_path, target)

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, path: str, text: str) -> None:
        self.create_file(path, text.encode())

    def create_file(self, path: str, content: bytes) -> None:
        """Create a file atomically, so readers never see a partial write."""

        def write_content(staging_path: str) -> None:
            fs, hadoop_path = self._locate(staging_path)
            with closing(fs.create(hadoop_path, False)) as stream:
                stream.write(content)

        self.publish(path, write_content)

    def can_append(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return self.is_local(path) or fs.hasPathCapability(
            hadoop_path, "fs.capability.paths.append"
        )

    def append_text(self, path: str, text: str) -> None:
        """Append text to a file, creating it if needed."""
        fs, hadoop_path = self._locate(path)
        # Hadoop's checksummed local file system cannot append, so use the underlying raw one.
        while self.is_local(path) and (child_filesystems := fs.getChildFileSystems()):
            fs = child_filesystems[0]
        stream = (
            fs.append(hadoop_path)
            if fs.exists(hadoop_path)
            else fs.create(hadoop_path, False)
        )
        with closing(stream):
            stream.write(text.encode())

    def make_scratch_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named temporary directory that is deleted on application exit."""
        fs, hadoop_path = self._locate(f"{parent}/{prefix}-{uuid.uuid4().hex}")
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        return fs.makeQualified(hadoop_path).toString()


class RollingStorage(Storage):
    """Retains the last `keep` paths it published. Never deletes paths it did not publish."""

    def __init__(self, spark: SparkSession, keep: int):
        super().__init__(spark)
        self._keep = keep
        self._published: list[str] = []

    def publish(self, target: str, write_fn: Callable[[str], None]) -> None:
        super().publish(target, write_fn)
        self._published.append(target)
        if len(self._published) > self._keep:
            fs, oldest_path = self._locate(self._published.pop(0))
            fs.delete(oldest_path, True)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def warn_unless_shared(spark: SparkSession, folder: str) -> None:
    """Warn about a local path on a cluster. It may be a network mount, so this is not an error."""
    if not is_local_mode(spark) and Storage(spark).is_local(folder):
        warnings.warn(
            f"{folder} is a local path: every executor must mount it", stacklevel=1
        )


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a temporary directory that all executors can access and that survives executor loss."""
    shared_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that the cluster shares"
            )
        shared_dir = f"file://{tempfile.gettempdir()}"
    warn_unless_shared(spark, shared_dir)
    return Storage(spark).make_scratch_folder(shared_dir, f"millrace-{purpose}")

"""File operations that DataFrame readers and writers lack, for any Hadoop-compatible file system."""

from __future__ import annotations

import copy
import tempfile
import uuid
from collections.abc import Iterable
from functools import partial

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


class StoragePath:
    """A file or directory path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(self._settings)

    def __truediv__(self, name: str) -> StoragePath:
        """Return the child path with the given name."""
        child = copy.copy(self)
        child._path = self._path.suffix(f"/{name}")
        return child

    @property
    def uri(self) -> str:
        """The fully qualified path, including the scheme, as Spark reports it for input files."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self._files.isDirectory(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, excluding those that Spark treats as hidden."""
        if not self.exists():
            return []
        entry_names = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return sorted(name for name in entry_names if not name.startswith(("_", ".")))

    def holds_only(self, pattern: str) -> bool:
        """Return whether this is a directory whose entries, including hidden ones, all match the glob pattern."""
        glob_filter = self._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
        list_status = partial(self._files.listStatus, self._path)
        return self.is_folder() and len(list_status(glob_filter)) == len(list_status())

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write text to a new file. Fails if the file already exists."""
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Write bytes to a new file. Fails if the file already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def concatenate(self, parts: Iterable[StoragePath]) -> None:
        """Stream ``parts``, in order, into a new file. Fails if the file already exists."""
        output_stream = self._files.create(self._path, False)
        try:
            for part in parts:
                input_stream = part._files.open(part._path)
                try:
                    input_stream.transferTo(output_stream)
                finally:
                    input_stream.close()
        finally:
            output_stream.close()

    def move_to(self, target: StoragePath, *, replace: bool = False) -> None:
        """Atomically rename this file. Fails if the target exists, unless ``replace`` is set."""
        hadoop_fs = self._jvm.org.apache.hadoop.fs
        option = (
            hadoop_fs.Options.Rename.OVERWRITE
            if replace
            else hadoop_fs.Options.Rename.NONE
        )
        options = self._jvm.java.lang.reflect.Array.newInstance(option.getClass(), 1)
        options[0] = option
        file_context = hadoop_fs.FileContext.getFileContext(
            self._files.getUri(), self._settings
        )
        file_context.rename(self._path, target._path, options)

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def create_until_exit(self) -> None:
        """Create this directory and mark it for deletion when the application exits."""
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return ``spark.checkpoint.dir``, which must be accessible to all executors and survive executor loss.

    Only a local session with no checkpoint directory falls back to a temporary one.
    """
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or active_dir
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="curbtally-")
        StoragePath(spark, checkpoint_dir).create_until_exit()
    if not active_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory under the checkpoint directory, to be deleted when the application exits."""
    scratch_dir = f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    StoragePath(spark, scratch_dir).create_until_exit()
    return scratch_dir

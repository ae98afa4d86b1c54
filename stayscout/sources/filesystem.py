"""Basic file operations on any file system that Spark supports."""

import os
import uuid
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import SparkSession

_MAX_CONCURRENT_MOVES = 16


class FileStore:
    """A wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at ``path``."""
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        """Return whether ``path`` is an existing file."""
        return (
            self.exists(path) and self._system.getFileStatus(self._path(path)).isFile()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified ``path``, including its scheme, as Spark reports it."""
        return self._system.makeQualified(self._path(path)).toString()

    def names(self, folder: str) -> list[str]:
        """Return the sorted names directly inside ``folder``, or ``[]`` if it doesn't exist."""
        if not self.exists(folder):
            return []
        entries = self._system.listStatus(self._path(folder))
        return sorted(entry.getPath().getName() for entry in entries)

    def touch(self, path: str) -> None:
        """Create an empty file if it doesn't exist."""
        self._system.createNewFile(self._path(path))

    def make_folder(self, path: str) -> None:
        """Create a folder and its parents if they don't exist."""
        if not self._system.mkdirs(self._path(path)):
            raise OSError(f"Could not make the folder {path}")

    def modified_ms(self, path: str) -> int:
        """Return a file's modification time in epoch milliseconds."""
        return self._system.getFileStatus(self._path(path)).getModificationTime()

    def move(self, source: str, target: str, modified_ms: int | None = None) -> None:
        """Move a file or folder to a new path. Object stores ignore ``modified_ms``."""
        if modified_ms is not None:
            self._system.setTimes(self._path(source), modified_ms, -1)
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not move {source} to {target}")

    def move_all(self, moves: Iterable[tuple]) -> None:
        """Run many :meth:`move` calls concurrently, since they are I/O-bound."""
        with ThreadPoolExecutor(_MAX_CONCURRENT_MOVES) as pool:
            list(pool.map(lambda args: self.move(*args), moves))

    def overwrite(self, source: str, target: str) -> None:
        """Replace ``target`` with the fully written file ``source`` in a single rename."""
        paths = [
            self._system.makeQualified(self._path(path)) for path in (source, target)
        ]
        if self._system.getUri().getScheme() == "file":
            os.replace(*(path.toUri().getPath() for path in paths))
            return
        # A Hadoop rename overwrites only with an explicit option, which requires FileContext.
        hadoop_fs = self._spark._jvm.org.apache.hadoop.fs
        options = self._spark.sparkContext._gateway.new_array(
            hadoop_fs.Options.Rename, 1
        )
        options[0] = hadoop_fs.Options.Rename.OVERWRITE
        file_context = hadoop_fs.FileContext.getFileContext(
            self._system.getUri(), self._system.getConf()
        )
        file_context.rename(*paths, options)

    def folder_until_exit(self, parent: str) -> str:
        """Create a unique temporary folder under ``parent`` that is deleted when Spark exits."""
        folder = self._make_new_folder(parent)
        self._system.deleteOnExit(self._path(folder))
        return folder

    @contextmanager
    def own_folder(self, parent: str, keep_on_error: bool = False) -> Iterator[str]:
        """Yield a unique temporary folder under ``parent`` and delete it when the block exits."""
        folder = self._make_new_folder(parent)
        skip_cleanup = keep_on_error
        try:
            yield folder
            skip_cleanup = False
        finally:
            if not skip_cleanup:
                self._system.delete(self._path(folder), True)

    def _make_new_folder(self, parent: str) -> str:
        folder = f"{parent}/stayscout-{uuid.uuid4().hex}"
        if self.exists(folder) or not self._system.mkdirs(self._path(folder)):
            raise OSError(f"Could not make the new folder {folder}")
        return folder

"""File operations missing from the DataFrame API, for any file system that Spark supports."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

_move_lock = Lock()


class FileSystem:
    """A wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._files.exists(self._path(path))

    def make_folder(self, path: str) -> None:
        """Create a directory if it does not exist."""
        self._files.mkdirs(self._path(path))

    def last_name(self, directory: str, pattern: str) -> str | None:
        """Return the lexicographically last name in a directory that matches a glob, or None."""
        escaped_dir = re.sub(r"([*?\[\]{}\\])", r"\\\1", directory)
        sorted_matches = self._files.globStatus(self._path(f"{escaped_dir}/{pattern}"))
        return sorted_matches[-1].getPath().getName() if sorted_matches else None

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a small UTF-8 file."""
        temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._path(temp_path), False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        self.move(temp_path, path)

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Create a temporary directory under ``parent`` and delete it recursively on exit."""
        temp_dir = f"{parent}/{uuid.uuid4().hex}"
        self.make_folder(temp_dir)
        try:
            yield temp_dir
        finally:
            self._files.delete(self._path(temp_dir), True)

    @contextmanager
    def replacing(self, path: str) -> Iterator[str]:
        """Yield a staging path to write to, then move it to ``path`` on success.

        Existing data is archived in a sibling ``_superseded`` directory. If the block raises,
        ``path`` is left unchanged.
        """
        parent, _, name = path.rstrip("/").rpartition("/")
        unique_name = f"{name}-{uuid.uuid4().hex}"
        yield f"{parent}/_drafts/{unique_name}"
        if self.exists(path):
            self.move(path, f"{parent}/_superseded/{unique_name}")
        self.move(f"{parent}/_drafts/{unique_name}", path)

    def move(self, source: str, destination: str) -> None:
        """Move a file or directory, failing if the destination already exists."""
        self._files.mkdirs(self._path(destination).getParent())
        # HDFS refuses to rename onto an existing file, but a local file system would overwrite it.
        with _move_lock:
            is_available = not self.exists(destination)
            if is_available and self._files.rename(
                self._path(source), self._path(destination)
            ):
                return
        if self.exists(destination):
            raise FileExistsError(f"{destination} already exists")
        raise OSError(f"Could not move {source} to {destination}")

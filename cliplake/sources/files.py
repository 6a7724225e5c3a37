"""Helpers for folders and small metadata files on any file system Spark is configured to use."""

import json
import uuid
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession

# Paths created by this process. The library never deletes any other path.
_OWN_PATHS: set[str] = set()


class Folder:
    """A folder on a Hadoop-compatible file system. Names passed to its methods are relative to the folder."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._path_class = self._jvm.org.apache.hadoop.fs.Path
        root = self._path_class(str(path))
        self._files = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._files.makeQualified(root).toString()

    def _at(self, name: str) -> Any:
        return self._path_class(f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        return self._files.exists(self._at(name))

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted names of a subfolder's non-hidden entries, or an empty list if it does not exist."""
        if not self.has(subfolder):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._files.listStatus(self._at(subfolder))
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def size(self, name: str) -> int:
        return self._files.getContentSummary(self._at(name)).getLength()

    def make(self, name: str) -> str:
        """Create a subfolder if it does not exist and return its path."""
        self._files.mkdirs(self._at(name))
        return f"{self.path}/{name}"

    def make_temporary(self, name: str) -> str:
        """Create a subfolder that is deleted on application exit. Raise ``FileExistsError`` if it already exists."""
        if self.has(name):
            raise FileExistsError(f"{self.path}/{name}")
        path = self.make(name)
        self._files.deleteOnExit(self._at(name))
        self.note_own(name)
        return path

    def note_own(self, name: str) -> None:
        """Register a file or folder as created by this process."""
        _OWN_PATHS.add(f"{self.path}/{name}")

    def is_own(self, name: str) -> bool:
        return f"{self.path}/{name}" in _OWN_PATHS

    def release(self, name: str) -> None:
        """Delete a file or folder if this process created it; otherwise do nothing."""
        if self.is_own(name):
            _OWN_PATHS.discard(f"{self.path}/{name}")
            self._files.cancelDeleteOnExit(self._at(name))
            self._files.delete(self._at(name), True)

    def reveal(self, temp_name: str, name: str) -> None:
        """Atomically rename ``temp_name`` to ``name``. Raise ``FileExistsError`` if the destination exists."""
        if self.has(name) or not self._files.rename(
            self._at(temp_name), self._at(name)
        ):
            raise FileExistsError(f"{self.path}/{name}")

    def read_text(self, name: str) -> str:
        with closing(self._files.open(self._at(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def read_json(self, name: str) -> Any:
        return json.loads(self.read_text(name))

    def write_json(self, name: str, content: Any) -> None:
        """Write a JSON file atomically, so readers never see a partial file. Raise ``FileExistsError`` if it exists."""
        temp_name = f"{name.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
        with closing(self._files.create(self._at(temp_name), False)) as stream:
            stream.write(json.dumps(content, indent=1).encode())
        self.reveal(temp_name, name)

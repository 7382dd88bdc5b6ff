"""Directory operations on the Hadoop file system that Spark resolves for a path."""

from __future__ import annotations

import uuid
from contextlib import closing
from functools import cached_property

from pyspark.sql import SparkSession


class Folder:
    """A path on shared storage. Handles only paths and small metadata files, never table data."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    @cached_property
    def _location(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    @cached_property
    def _files(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._files.makeQualified(self._location).toString()

    @property
    def mounted_path(self) -> str | None:
        """The local file system path of this folder, or None if it is on remote storage."""
        uri = self._files.makeQualified(self._location).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def is_file(self) -> bool:
        return self._files.isFile(self._location)

    def glob(self, pattern: str) -> list[str]:
        """Return the paths matching ``pattern``, relative to this folder."""
        statuses = self._files.globStatus((self / pattern)._location) or []
        depth = pattern.count("/") + 1
        return [
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        ]

    def touch(self, name: str) -> None:
        """Create an empty file in this folder if it doesn't already exist."""
        self._files.createNewFile((self / name)._location)

    def read_note(self, name: str) -> str | None:
        """Read a small text file in this folder, or return None if it doesn't exist."""
        metadata_file = self / name
        if not metadata_file.exists():
            return None
        with closing(self._files.open(metadata_file._location)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_note(self, name: str, text: str) -> None:
        """Atomically create a small text file in this folder."""
        temp_file = self / f"_draft-{uuid.uuid4().hex}"
        with closing(self._files.create(temp_file._location)) as stream:
            stream.write(text.encode())
        temp_file.rename_to(self / name)

    def rename_to(self, target: Folder) -> None:
        """Move this folder to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.path)
        self._files.mkdirs(target._location.getParent())
        if not self._files.rename(self._location, target._location):
            raise OSError(f"Could not rename {self.path} to {target.path}.")

    def remove(self) -> None:
        """Recursively delete this folder. Use only on folders that the caller wrote."""
        self._files.delete(self._location, True)

    def make_temporary(self, name: str) -> Folder:
        """Create a new subfolder that is deleted when the application exits."""
        folder = self / name
        if folder.exists():
            raise FileExistsError(folder.path)
        self._files.mkdirs(folder._location)
        self._files.deleteOnExit(folder._location)
        return folder

"""File system operations that Spark's readers and writers don't provide."""

from __future__ import annotations

import uuid
from contextlib import closing
from pathlib import Path

from pyspark.sql import SparkSession


class Location:
    """A path on any file system accessible through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self._text)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """List the folder's entries, if it exists, excluding those that Spark treats as hidden."""
        entries = self._files.listStatus(self._path) if self.exists() else ()
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the folder."""
        return self._files.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish(self, text: str) -> bool:
        """Create this file atomically. Return False if it exists, so only one writer succeeds."""
        folder, _, name = self._text.rpartition("/")
        temp_file = Location(self._spark, f"{folder}/.{uuid.uuid4().hex}")
        with closing(self._files.create(temp_file._path, False)) as stream:
            stream.write(text.encode())
        temp_uri = self._files.resolvePath(temp_file._path).toUri()
        try:
            if temp_uri.getScheme() == "file":
                # A local rename would overwrite an existing target, whereas a hard link fails.
                Path(temp_uri.getPath()).with_name(name).hardlink_to(temp_uri.getPath())
            else:
                temp_file.move_to(self)
        except FileExistsError:
            return False
        finally:
            self._files.delete(temp_file._path, False)
        return True

    def move_to(self, target: Location) -> None:
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise (FileExistsError if target.exists() else OSError)(
                f"could not make {target}"
            )

    def set_modified(self, epoch_ms: int) -> bool:
        """Set the modification time, and return whether the file system applied it."""
        self._files.setTimes(self._path, epoch_ms, -1)
        return self._files.getFileStatus(self._path).getModificationTime() == epoch_ms


class TemporaryFolder(Location):
    """A new, uniquely named folder under ``parent``. This library deletes no other folders.

    It is removed when its ``with`` block exits, or otherwise on application exit.
    """

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/regulars-{uuid.uuid4().hex}")
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def __enter__(self) -> TemporaryFolder:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)

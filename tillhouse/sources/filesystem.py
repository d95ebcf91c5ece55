"""File system operations that DataFrame readers and writers do not provide."""

from contextlib import closing
from copy import copy
from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A path on one of the session's Hadoop file systems."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._text = path.rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "Location":
        child = copy(self)
        child._text, child._path = f"{self}/{name}", self._path.suffix(f"/{name}")
        return child

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether this path is an existing directory."""
        return self.exists() and self._fs.getFileStatus(self._path).isDirectory()

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def read_text(self) -> str:
        """Read a small file into a string."""
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_file = Location(self._spark, f"{self}.{uuid4().hex}.draft")
        with closing(self._fs.create(temp_file._path, False)) as stream:
            stream.write(text.encode())
        temp_file.move_to(self)

    def move_to(self, target: "Location") -> None:
        """Move this file or directory to ``target``, which must not exist."""
        if target.exists():
            raise FileExistsError(str(target))
        self._fs.mkdirs(target._path.getParent())
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"cannot move {self} to {target}")

    def merge_into(self, target: "Location") -> None:
        """Move this directory to ``target``, merging recursively if that directory exists."""
        if not target.is_folder():
            self.move_to(target)
            return
        for name in self.names():
            (self / name).merge_into(target / name)

    def remove_at_exit(self) -> None:
        """Mark a scratch directory written by this application for deletion on exit."""
        self._fs.deleteOnExit(self._path)

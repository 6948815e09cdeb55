"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or folder on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def children(self) -> list[str]:
        """Return this folder's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def move_to(self, target: "Location") -> None:
        """Rename this file or folder to `target`, which must not already exist."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"cannot move {self} to {target}")

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> None:
        """Create a small file atomically. The file must not already exist."""
        temp_file = Location(
            self._spark, f"{self._path.getParent().toString()}/_draft-{uuid4().hex}"
        )
        temp_file._write(content, overwrite=False)
        temp_file.move_to(self)

    def rewrite_text(self, text: str) -> None:
        """Overwrite a small file in place. Not atomic: a crash may leave it truncated."""
        self._write(text.encode(), overwrite=True)

    def make_temporary_folder(self) -> None:
        """Create a new folder that is deleted when the application exits."""
        if self.exists():
            raise FileExistsError(str(self))
        self.make_folder()
        self._files.deleteOnExit(self._path)

    @contextmanager
    def working_folder(self) -> Iterator[str]:
        """Yield the path of a new temporary subfolder and delete it when the context exits."""
        temp_dir = Location(self._spark, f"{self}/work-{uuid4().hex}")
        temp_dir.make_temporary_folder()
        try:
            yield str(temp_dir)
        finally:
            temp_dir._files.delete(temp_dir._path, True)

    def _write(self, content: bytes, overwrite: bool) -> None:
        stream = self._files.create(self._path, overwrite)
        try:
            stream.write(content)
        finally:
            stream.close()

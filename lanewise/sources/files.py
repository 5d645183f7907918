"""File utilities for any file system that Spark supports."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from lanewise.session import make_unique_shared_path


class Folder:
    """A directory accessed through the Hadoop FileSystem API with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._file_system = self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    def names(self, subdir: str = ".") -> list[str]:
        """List the sorted entry names of this directory or `subdir`; empty if it does not exist."""
        dir_path = self._resolve(subdir)
        if not self._file_system.exists(dir_path):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._file_system.listStatus(dir_path)
        )

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._file_system.exists(self._hadoop_path(self.path))

    def move_to(self, path: str) -> None:
        """Rename the directory to an unused path on the same file system."""
        target = self._hadoop_path(path)
        if self._file_system.exists(target):
            raise FileExistsError(path)
        if not self._file_system.rename(self._hadoop_path(self.path), target):
            raise OSError(f"{self.path} could not be renamed to {path}")

    def has_file(self, name: str) -> bool:
        """Return whether `name` exists and is a file."""
        return self._file_system.isFile(self._resolve(name))

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._file_system.open(self._resolve(name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def create(self, name: str, text: str = "") -> None:
        """Create a small text file, raising `FileExistsError` if it already exists."""
        try:
            stream = self._file_system.create(self._resolve(name), False)
        except Py4JJavaError as error:
            if self.has_file(name):
                raise FileExistsError(f"{self.path}/{name}") from error
            raise
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def _resolve(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")


class ScratchFolder(Folder):
    """A temporary directory under the shared directory. The library deletes no other kind."""

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        super().__init__(spark, make_unique_shared_path(spark, purpose))

    def remove(self) -> None:
        """Recursively delete the directory and its contents."""
        self._file_system.delete(self._hadoop_path(self.path), True)

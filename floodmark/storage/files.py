"""Hadoop file system operations that Spark's readers and writers do not provide."""

from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession

_OWNED_PATHS: set[str] = set()


def new_path(parent: str, prefix: str) -> str:
    """Generate a unique path under ``parent`` and register it as owned by this run."""
    path = f"{parent}/{prefix}-{uuid4().hex}"
    _OWNED_PATHS.add(path)
    return path


def delete_if_owned(spark: SparkSession, path: str) -> bool:
    """Delete ``path`` only if ``new_path`` generated it in this run. Return whether it was deleted."""
    if path not in _OWNED_PATHS:
        return False
    _OWNED_PATHS.remove(path)
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
        hadoop_path, True
    )


class Folder:
    """A directory that may not exist yet. Its methods never delete or overwrite files."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self.path = self._fs.makeQualified(self._hadoop_path(path)).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        return self._fs.exists(self._hadoop_path(self / name))

    def subfolders(self, name: str = ".") -> list[str]:
        """Return the sorted names of the immediate subdirectories of ``name``."""
        if not self.has(name):
            return []
        entries = self._fs.listStatus(self._hadoop_path(self / name))
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def files(self, name: str = ".") -> dict[str, int]:
        """Return the size in bytes of each data file directly inside ``name``, keyed by file name."""
        entries = [
            entry
            for entry in self._fs.listStatus(self._hadoop_path(self / name))
            if entry.isFile()
        ]
        sizes = {entry.getPath().getName(): entry.getLen() for entry in entries}
        return {
            file: size
            for file, size in sizes.items()
            if not file.startswith(("_", "."))
        }

    def read_text(self, name: str) -> str:
        with closing(self._fs.open(self._hadoop_path(self / name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish_text(self, name: str, text: str) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        temp_name = f"{name}.{uuid4().hex}.draft"
        with closing(
            self._fs.create(self._hadoop_path(self / temp_name), False)
        ) as stream:
            stream.write(text.encode())
        self.rename(temp_name, name)

    def make(self, name: str) -> None:
        self._fs.mkdirs(self._hadoop_path(self / name))

    def rename(self, name: str, new_name: str) -> None:
        if self.has(new_name):
            raise FileExistsError(self / new_name)
        if not self._fs.rename(
            self._hadoop_path(self / name), self._hadoop_path(self / new_name)
        ):
            raise OSError(f"Could not rename {self / name} to {self / new_name}")

"""Directory operations for any file system supported by Spark."""

from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the Hadoop FileSystem API with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @cached_property
    def _hadoop(self) -> tuple:
        """The Hadoop `FileSystem` and `Path` objects for this directory."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the file system scheme."""
        fs, path = self._hadoop
        return fs.makeQualified(path).toUri().toASCIIString()

    @property
    def arrow_uri(self) -> str:
        """The URI that PyArrow uses to open the directory on an executor."""
        return self.uri.replace("s3a://", "s3://", 1)

    @property
    def parent(self) -> "Folder":
        """The parent directory."""
        fs, path = self._hadoop
        return Folder(self.spark, fs.makeQualified(path).getParent().toString())

    def exists(self) -> bool:
        """Return whether the path exists and is a directory."""
        fs, path = self._hadoop
        return fs.isDirectory(path)

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        fs, path = self._hadoop
        return fs.getContentSummary(path).getLength()

    def make(self) -> None:
        """Create the directory and its parents if they do not exist."""
        fs, path = self._hadoop
        fs.mkdirs(path)

    def values(self, column: str) -> list[str]:
        """Return the sorted partition values of the `column=value` subdirectories."""
        return sorted(
            name.removeprefix(f"{column}=") for (name,) in self.find(f"{column}=*")
        )

    def find(self, *patterns: str) -> list[list[str]]:
        """Glob with one pattern per level and return each match's relative path components."""
        fs, glob_path = (self / "/".join(patterns))._hadoop
        paths = [
            status.getPath().toString() for status in fs.globStatus(glob_path) or []
        ]
        return [path.split("/")[-len(patterns) :] for path in paths]

    def copy_to(self, target: "Folder") -> None:
        """Copy the directory if it exists. Intended for small metadata files."""
        if self.exists():
            file_util = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil")
            file_util.copy(
                *self._hadoop,
                *target._hadoop,
                False,
                self.spark._jsc.hadoopConfiguration(),
            )

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a small file in the directory."""
        fs, path = (self / name)._hadoop
        stream = fs.create(path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small metadata file in the directory."""
        self.write_bytes(name, text.encode())

    def read_text(self, name: str) -> str:
        """Read a small metadata file from the directory."""
        fs, path = (self / name)._hadoop
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


class Scratch(Folder):
    """A uniquely named temporary directory, created on instantiation.

    Only scratch directories can be moved or deleted, so a wrong path cannot cause data loss.
    """

    def __init__(self, parent: Folder, prefix: str) -> None:
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid4().hex}")
        self.make()

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.discard()

    def move_to(self, target: Folder) -> None:
        """Move the directory with a single rename. The target must not exist."""
        fs, path = self._hadoop
        _, target_path = target._hadoop
        if fs.exists(target_path):
            raise FileExistsError(target.path)
        if not fs.rename(path, target_path):
            raise OSError(f"cannot rename {self.path} to {target.path}")

    def discard(self) -> None:
        """Delete the directory recursively. This is a no-op if it has been moved."""
        fs, path = self._hadoop
        fs.delete(path, True)

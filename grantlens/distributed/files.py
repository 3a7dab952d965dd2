"""File and directory operations for any file system that Spark supports."""

from contextlib import closing

from pyspark.sql import SparkSession


class Location:
    """A file or directory accessed through the Hadoop FileSystem API, so any path Spark can read is supported."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a directory."""
        return self._system.getFileStatus(self._hadoop_path).isFile()

    def modified_at(self) -> int:
        """Return the last modification time in epoch milliseconds."""
        return self._system.getFileStatus(self._hadoop_path).getModificationTime()

    def size(self) -> int:
        """Return the total size in bytes, including subdirectories."""
        return self._system.getContentSummary(self._hadoop_path).getLength()

    def children(self) -> list[str]:
        """Return the names of the directory's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName()
            for entry in self._system.listStatus(self._hadoop_path)
        ]

    def read_text(self) -> str:
        """Read a small file as text."""
        with closing(self._system.open(self._hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Write a small text file. The file must not already exist."""
        with closing(self._system.create(self._hadoop_path, False)) as stream:
            stream.write(text.encode())

    def move_to(self, target: "Location") -> None:
        """Move the directory with a single rename. The target must not exist."""
        if target.exists():
            raise FileExistsError(
                f"{target.path} was written by another run in the meantime"
            )
        if not self._system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._system.mkdirs(self._hadoop_path)

    def create_temporary(self) -> None:
        """Create a directory that is deleted when the application exits. It must not already exist."""
        if self.exists():
            raise FileExistsError(self.path)
        self.create()
        self._system.deleteOnExit(self._hadoop_path)

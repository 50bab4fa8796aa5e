"""File system operations that Spark's readers and writers don't provide."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on any Hadoop file system available to the session. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        root = self._hadoop_path(str(path))
        self._files = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._files.makeQualified(root).toString()

    def exists(self, name: str) -> bool:
        """Return whether a file or subdirectory exists."""
        return self._files.exists(self._at(name))

    def names_in(self, name: str) -> list[str]:
        """Return the sorted entry names in a subdirectory, or an empty list if it doesn't exist."""
        if not self.exists(name):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._at(name))
        )

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Create a text file atomically by renaming a temporary file. Return False if `name` already exists."""
        temp_path = f"_drafts/{uuid.uuid4().hex}"
        stream = self._files.create(self._at(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return self.move(temp_path, name)

    def create_marker(self, name: str) -> None:
        """Create an empty marker file."""
        self._files.create(self._at(name), False).close()

    def move(self, name: str, new_name: str) -> bool:
        """Rename a file or subdirectory. Return False if the destination already exists."""
        destination = self._at(new_name)
        self._files.mkdirs(destination.getParent())
        if not self.exists(new_name) and self._files.rename(
            self._at(name), destination
        ):
            return True
        if self.exists(new_name):
            return False
        raise OSError(f"can't rename {name} to {new_name} in {self.path}")

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

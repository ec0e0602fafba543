"""Small-file operations on any file system accessible to the Spark session."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Storage:
    """Wrapper around the Hadoop FileSystem API that uses the session's configuration and credentials."""

    def __init__(self, spark: SparkSession):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark._jsc.hadoopConfiguration()

    def _locate(self, path: str):
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def qualify(self, path: str) -> str:
        """Return the fully qualified form of ``path``, including its scheme."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, pattern: str) -> bool:
        """Check whether anything matches the path or glob ``pattern``."""
        fs, hadoop_path = self._locate(pattern)
        return bool(fs.globStatus(hadoop_path))

    def is_present(self, path: str) -> bool:
        """Check whether a file or directory exists at this exact path, without glob expansion."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def matches(self, pattern: str) -> list[str]:
        """Return the paths that match the glob ``pattern``."""
        fs, hadoop_path = self._locate(pattern)
        return [
            status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
        ]

    def children(self, directory: str) -> list[str]:
        """Return the entry names in a directory, or an empty list if it does not exist."""
        fs, hadoop_path = self._locate(directory)
        return (
            [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
            if fs.exists(hadoop_path)
            else []
        )

    def make_folder(self, path: str) -> None:
        """Create a directory and any missing parents."""
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Write a small file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = f"{path}.{uuid.uuid4().hex}.tmp"
        fs, hadoop_path = self._locate(temp_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_path, path)

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory, creating any missing parents. ``target`` must not exist."""
        fs, target_path = self._locate(target)
        fs.mkdirs(target_path.getParent())
        if fs.exists(target_path) or not fs.rename(
            self._path_class(source), target_path
        ):
            raise FileExistsError(
                f"cannot create {target}: it exists, or another writer got there first"
            )

    def move_into(self, source: str, target: str) -> None:
        """Recursively move the contents of ``source`` into ``target``. No destination file may already exist."""
        fs, target_path = self._locate(target)
        if not fs.isDirectory(target_path):
            self.rename(source, target)
            return
        for name in self.children(source):
            self.move_into(f"{source}/{name}", f"{target}/{name}")


class WorkFolder(Storage):
    """A working directory for one operation. Its name is unique, so deleting it removes only that operation's files."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark)
        self.name = f"{label}-{uuid.uuid4().hex}"
        self.path = f"{parent}/{self.name}"

    def remove(self) -> None:
        """Delete the directory recursively."""
        fs, hadoop_path = self._locate(self.path)
        fs.delete(hadoop_path, True)

"""File operations not covered by the DataFrame API, for any Hadoop file system (HDFS, S3A, local)."""

import time
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on storage accessible from every cluster node."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location.rstrip("/")
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(self.location)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, name: str):
        return self._new_path(f"{self.location}/{name}")

    def create(self) -> None:
        self._fs.mkdirs(self._path)

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def names(self) -> list[str]:
        """Return sorted entry names, skipping ``.`` and ``_`` prefixes. Empty if the directory does not exist."""
        return self._matching("[^._]*")

    def partitions(self, subdir: str) -> list[str]:
        """List the ``column=value`` partition directories under ``subdir``."""
        return self._matching(f"{subdir}/*=*")

    def _matching(self, pattern: str) -> list[str]:
        return sorted(
            status.getPath().getName()
            for status in self._fs.globStatus(self._child(pattern)) or ()
        )

    def discard(self, name: str) -> None:
        """Recursively delete an entry. Callers should only delete entries they created."""
        self._fs.delete(self._child(name), True)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry. Raises FileExistsError if the destination exists or the rename fails."""
        if self.has(new_name) or not self._fs.rename(
            self._child(name), self._child(new_name)
        ):
            raise FileExistsError(
                f"{self.location}/{new_name} was written by someone else"
            )

    def size_bytes(self) -> int:
        return self._fs.getContentSummary(self._path).getLength()

    def file_count(self) -> int:
        return self._fs.getContentSummary(self._path).getFileCount()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a text file. Raises FileExistsError if it already exists."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def date_in_name_order(self) -> int:
        """Set increasing modification times so a file stream reads the files in name order. Return the file count."""
        names = self.names()
        start_seconds = int(time.time()) - len(names)
        for mtime_seconds, name in enumerate(names, start_seconds):
            self._fs.setTimes(self._child(name), mtime_seconds * 1000, -1)
        return len(names)


class TemporaryFolder(Folder):
    """A uniquely named temporary directory, deleted by :meth:`remove` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")
        self.create()
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)

"""Path checks made with Spark's own readers, so they work on any file system Spark reads."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession


def has_entries(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and holds at least one non-empty file (such as a stream's
    commit log or a file sink's metadata log)."""
    try:
        return spark.read.format("text").load(path).limit(1).count() > 0
    except AnalysisException:
        return False


def has_hidden_entries(spark: SparkSession, path: str) -> bool:
    """Whether the folder ``path`` exists and lists any file, asking the Hadoop file system.

    Spark's readers skip folders whose names start with ``_``, such as a file sink's
    ``_spark_metadata`` log, so this check goes to the file system API directly.
    """
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    jpath = hadoop.Path(path)
    filesystem = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(filesystem.exists(jpath)) and len(filesystem.listStatus(jpath)) > 0


class Files:
    """Listing, moving and small text files on whatever file system holds ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        self._fs = self._hadoop.Path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._hadoop.Path(path))

    def names(self, path: str) -> list[str]:
        """Names in a folder, sorted; none if there is no such folder."""
        if not self.exists(path):
            return []
        return sorted(status.getPath().getName() for status in self._fs.listStatus(self._hadoop.Path(path)))

    def sizes(self, path: str) -> dict[str, int]:
        """Bytes of each file in a folder."""
        return {status.getPath().getName(): status.getLen() for status in self._fs.listStatus(self._hadoop.Path(path))}

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not exist; makes the folders above it."""
        target_path = self._hadoop.Path(target)
        self._fs.mkdirs(target_path.getParent())
        if self._fs.exists(target_path) or not self._fs.rename(self._hadoop.Path(source), target_path):
            raise OSError(f"cannot move {source} to {target}")

    def write_new(self, path: str, text: str) -> None:
        """A text file that appears whole or not at all."""
        part = self._hadoop.Path(f"{path}.part")
        stream = self._fs.create(part, True)
        stream.write(bytearray(text.encode()))
        stream.close()
        self.move(part.toString(), path)

    def read(self, path: str) -> str:
        stream = self._fs.open(self._hadoop.Path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def remove(self, path: str) -> None:
        """Delete a file or folder; only for what the running job made itself."""
        self._fs.delete(self._hadoop.Path(path), True)

    def remove_at_exit(self, path: str) -> None:
        """Delete a file or folder that the running job made when its application ends."""
        self._fs.deleteOnExit(self._hadoop.Path(path))

    def set_time(self, path: str, millis: int) -> None:
        """Set a file's modification time."""
        self._fs.setTimes(self._hadoop.Path(path), millis, -1)

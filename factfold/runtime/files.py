"""File operations built on the Hadoop FileSystem API, for any filesystem Spark supports."""

from typing import ClassVar
from uuid import uuid4

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def unique_path(parent: str, prefix: str) -> str:
    """Generate a unique path under ``parent``."""
    return f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so the catalog resolves it to the same location."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """List sorted entry names, skipping those Spark treats as hidden.

    Return an empty list if the directory does not exist.
    """
    filesystem, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not filesystem.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, directory: str) -> None:
    """Create a directory and its parents if they do not exist."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, directory)
    filesystem.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, raising ``FileExistsError`` rather than overwriting."""
    filesystem, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    if filesystem.exists(target_path):
        raise FileExistsError(target)
    if not filesystem.rename(source_path, target_path):
        raise OSError(f"cannot move {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, directory: str, name: str, text: str) -> None:
    """Write UTF-8 text to a new file using ``write_bytes``."""
    write_bytes(spark, directory, name, text.encode())


def write_bytes(spark: SparkSession, directory: str, name: str, content: bytes) -> None:
    """Write a small file to a temporary path and rename it, so readers never see partial data."""
    temp_path = unique_path(directory, "_draft")
    filesystem, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    stream = filesystem.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    move(spark, temp_path, f"{directory}/{name}")


class OwnFolder:
    """A unique directory under ``parent`` owned by this run. Only owned directories are deleted.

    As a context manager, it returns its path on entry and deletes the directory on exit.
    """

    _made: ClassVar[dict[str, "OwnFolder"]] = {}

    def __init__(self, spark: SparkSession, parent: str, prefix: str = "temporary"):
        self.path = unique_path(parent, prefix)
        self._parent, _, self.name = self.path.rpartition("/")
        self._filesystem, self._hadoop_path = _resolve_hadoop_path(spark, self.path)
        self._made[self.path] = self

    @classmethod
    def made_under(cls, parent: str) -> list["OwnFolder"]:
        """Return the directories this run created directly under ``parent`` and has not deleted."""
        return [
            folder for folder in list(cls._made.values()) if folder._parent == parent
        ]

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._filesystem.delete(self._hadoop_path, True)
        self._made.pop(self.path, None)

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *_exc_info) -> None:
        self.remove()

"""File system operations not covered by Spark's readers and writers.

They use the Hadoop FileSystem API, so they work on any storage Spark can read. None of them deletes data.
"""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Storage:
    """File system operations using a Spark session's Hadoop configuration."""

    def __init__(self, spark: SparkSession):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._configuration = spark._jsc.hadoopConfiguration()

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def qualified(self, path: str) -> str:
        """Return `path` as a fully qualified URI."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        fs, hadoop_path = self._locate(directory)
        if not fs.exists(hadoop_path):
            return []
        return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))

    def numbers(self, directory: str, label: str) -> list[int]:
        """Return the numbers from entries named `<label>=<number>`, in ascending order."""
        prefix = f"{label}="
        return sorted(
            int(name.removeprefix(prefix))
            for name in self.names(directory)
            if name.startswith(prefix)
        )

    def size(self, path: str) -> int:
        """Return the total size of a file or directory in bytes, or 0 if it does not exist."""
        fs, hadoop_path = self._locate(path)
        return (
            fs.getContentSummary(hadoop_path).getLength()
            if fs.exists(hadoop_path)
            else 0
        )

    def move(self, source: str, target: str) -> None:
        """Rename `source` to `target`, which must not exist."""
        fs, hadoop_path = self._locate(target)
        if fs.exists(hadoop_path):
            raise FileExistsError(target)
        if not fs.rename(self._path(source), hadoop_path):
            raise OSError(f"could not move {source} to {target}")

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write `content` to a new file, failing if it already exists."""
        fs, hadoop_path = self._locate(path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_bytes(self, path: str) -> bytes:
        """Read a whole file into memory."""
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    @contextmanager
    def publishing(self, target: str) -> Iterator[str]:
        """Yield a hidden staging directory path and rename it to `target` if the block succeeds.

        Readers never see partial output as long as the file system supports atomic renames, which
        Spark's streaming checkpoints also require.
        """
        staging_dir = f"{posixpath.dirname(target)}/_pending_{uuid.uuid4().hex}"
        yield staging_dir
        self.move(staging_dir, target)

"""File operations that Spark's readers and writers don't provide.

They use the session's Hadoop FileSystem API, so they work on any storage that Spark can access.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

ABSENT = "absent"


def compute_row_digest(df: DataFrame) -> str:
    """Return a digest of the row count and the sum of row hashes, independent of row order and partitioning."""
    digest_expr = (
        "concat_ws('#', count(*), sum(cast(xxhash64(string(row)) AS decimal(20,0))))"
    )
    return df.selectExpr("struct(*) AS row").selectExpr(digest_expr).first()[0]


class Folder:
    """A folder on any Hadoop file system. Names are paths relative to its root."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = str(root).rstrip("/")
        self._spark = spark
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._new_path(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        return self._files.exists(self._hadoop_path(name))

    def is_file(self, name: str) -> bool:
        return self._files.isFile(self._hadoop_path(name))

    def same_as(self, other: "Folder") -> bool:
        return self._qualified() == other._qualified()

    def list(self, name: str) -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it doesn't exist."""
        if not self.exists(name):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._hadoop_path(name))
        )

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._hadoop_path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def claim(self, name: str, text: str) -> bool:
        """Atomically create the file `name` and its parent folder. Return False if another writer did so first.

        A file rename may overwrite a concurrent writer's file, but a folder rename never replaces a non-empty folder.
        """
        parent, _, file_name = name.rpartition("/")
        staging = f"{parent}.{uuid.uuid4().hex}.pending"
        stream = self._files.create(self._hadoop_path(f"{staging}/{file_name}"), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        renamed = not self.exists(parent) and self._files.rename(
            self._hadoop_path(staging), self._hadoop_path(parent)
        )
        return renamed and self.read_text(name) == text

    def stamp(self, name: str) -> str:
        """Fingerprint a file by its size and mtime, or a folder by the paths, sizes and mtimes of all its files."""
        if not self.exists(name):
            return ABSENT
        status = self._files.getFileStatus(self._hadoop_path(name))
        if status.isFile():
            return f"{status.getLen()}@{status.getModificationTime()}"
        # Spark lists large folders in parallel and doesn't open the files unless the content column is selected.
        files_df = (
            self._spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(self.path(name))
        )
        return compute_row_digest(
            files_df.selectExpr("path", "length", "unix_micros(modificationTime)")
        )

    @contextmanager
    def temporary_subfolder(self) -> Iterator[str]:
        """Create a uniquely named subfolder and delete it on exit, unless the block raises."""
        name = f"costloom/job-{uuid.uuid4().hex}"
        temp_path = self._hadoop_path(name)
        self._files.mkdirs(temp_path)
        yield self.path(name)
        self._files.delete(temp_path, True)

    def _hadoop_path(self, name: str):
        return self._new_path(self.path(name))

    def _qualified(self) -> str:
        return self._files.makeQualified(self._new_path(self.root)).toString()

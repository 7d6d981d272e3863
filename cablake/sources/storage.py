"""Hadoop FileSystem operations that Spark's readers and writers do not provide."""

import re
from contextlib import closing
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


@dataclass(frozen=True)
class Location:
    """A file or directory in the cluster's shared storage."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.uri.rstrip('/')}/{name}")

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        fs, path = self._resolve()
        entries = fs.listStatus(path) if fs.exists(path) else []
        return sorted(entry.getPath().getName() for entry in entries)

    def matching(self, pattern: str) -> list["Location"]:
        """Return the direct children whose names match the glob ``pattern``."""
        fs, path = (self / pattern)._resolve()
        return [self / entry.getPath().getName() for entry in fs.globStatus(path) or []]

    def any_entry(self) -> "Location | None":
        """Return an arbitrary entry of this directory, or None if it is empty or does not exist."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return None
        entries = fs.listStatusIterator(path)
        return self / entries.next().getPath().getName() if entries.hasNext() else None

    def size(self) -> int:
        """Return the total size in bytes, including subdirectories."""
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength()

    def parquet_columns(self) -> str | None:
        """Return this file's footer schema as a string, or None if it is not a Parquet file."""
        hadoop = self.spark._jvm.org.apache.parquet.hadoop
        fs, path = self._resolve()
        file = hadoop.util.HadoopInputFile.fromPath(path, fs.getConf())
        try:
            with closing(hadoop.ParquetFileReader.open(file)) as reader:
                return reader.getFileMetaData().getSchema().getFields().toString()
        except Py4JJavaError as error:
            if "is not a Parquet file" in str(error.java_exception.getMessage()):
                return None
            raise

    def make_folder(self) -> None:
        fs, path = self._resolve()
        fs.mkdirs(path)

    def make_temporary_folder(self, name: str) -> "Location":
        """Create a subdirectory that is deleted on application exit. It must not already exist."""
        temp_dir = self / name
        fs, path = temp_dir._resolve()
        if fs.exists(path):
            raise FileExistsError(temp_dir.uri)
        fs.mkdirs(path)
        fs.deleteOnExit(path)
        return temp_dir

    def move_to(self, target: "Location") -> None:
        fs, path = self._resolve()
        if not fs.rename(path, target._resolve()[1]):
            raise OSError(f"could not move {self.uri} to {target.uri}")

    def mark_finished(self) -> None:
        """Commit this directory by writing a ``_SUCCESS`` marker, as Spark's writers do."""
        fs, marker = (self / SUCCESS_MARKER)._resolve()
        fs.create(marker, True).close()

    def finished_at(self) -> int | None:
        """Return this directory's commit time in epoch milliseconds, or None if uncommitted."""
        fs, marker = (self / SUCCESS_MARKER)._resolve()
        return (
            fs.getFileStatus(marker).getModificationTime()
            if fs.exists(marker)
            else None
        )

    def finished_partitions(self, column: str) -> list[str]:
        """Return the values of the committed ``column=value`` partitions."""
        prefix = f"{column}="
        return [
            name.removeprefix(prefix)
            for name in self.names()
            if name.startswith(prefix) and (self / name / SUCCESS_MARKER).exists()
        ]

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class OwnedDirectories:
    """Tracks the directories a writer has created, so that it can delete only those."""

    def __init__(self):
        self._made: set[Location] = set()

    def claim(self, directory: Location) -> Location:
        """Take ownership of a directory that is about to be written, unless it already exists."""
        if not directory.exists():
            self._made.add(directory)
        return directory

    def remove(self, directory: Location) -> bool:
        """Delete the directory if it is owned, and return whether it was deleted."""
        if directory not in self._made:
            return False
        self._made.remove(directory)
        fs, path = directory._resolve()
        return fs.delete(path, True)


def literal_path(uri: str) -> str:
    """Escape glob characters in ``uri`` so that Spark reads it as a literal path."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", uri)

"""Path utilities for listing and moving files on any Hadoop-compatible file system."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from dataclasses import dataclass, field, replace
from os import PathLike
from typing import NamedTuple, TypeVar

from py4j.java_gateway import JavaClass, JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

Item = TypeVar("Item")
Result = TypeVar("Result")

_MAX_CONCURRENT_CALLS = 8
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def parallel_map(func: Callable[[Item], Result], items: Iterable[Item]) -> list[Result]:
    """Apply ``func`` to ``items`` in a thread pool. Intended for I/O-bound file system calls."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_CALLS) as pool:
        return list(pool.map(func, items))


class ListingEntry(NamedTuple):
    """A file or subfolder in a folder listing."""

    path: StorePath
    is_folder: bool
    size_bytes: int


@dataclass(frozen=True, order=True)
class StorePath:
    """A fully qualified file or folder path. Use ``folder / "name"`` to build a child path."""

    uri: str
    spark: SparkSession = field(compare=False, repr=False)
    _file_system: JavaObject = field(compare=False, repr=False)
    _path_class: JavaClass = field(compare=False, repr=False)

    @classmethod
    def at(cls, spark: SparkSession, location: Location) -> StorePath:
        """Resolve ``location`` with the session's Hadoop configuration."""
        if isinstance(location, StorePath):
            return location
        path_class = spark._jvm.org.apache.hadoop.fs.Path
        path = path_class(str(location))
        file_system = path.getFileSystem(spark._jsc.hadoopConfiguration())
        return cls(
            file_system.makeQualified(path).toString(), spark, file_system, path_class
        )

    def __str__(self) -> str:
        return self.uri

    def __truediv__(self, name: str) -> StorePath:
        return replace(self, uri=f"{self.uri.rstrip('/')}/{name}")

    @property
    def _path(self) -> JavaObject:
        return self._path_class(self.uri)

    @property
    def name(self) -> str:
        """The final path component."""
        return self.uri.rpartition("/")[2]

    @property
    def parent(self) -> StorePath:
        """The parent folder."""
        return replace(self, uri=self.uri.rpartition("/")[0])

    @property
    def plain(self) -> str:
        """The path without scheme and host."""
        return self._path.toUri().getPath()

    @property
    def literal(self) -> str:
        """The URI with glob characters such as ``*`` and ``[`` escaped for Spark readers."""
        return re.sub(r"([*?\[\]{}\\])", r"\\\1", self.uri)

    @property
    def quoted(self) -> str:
        """The URI as a Spark SQL string literal."""
        return "'" + re.sub(r"(['\\])", r"\\\1", self.uri) + "'"

    def relative_to(self, folder: StorePath) -> str:
        """Return this path relative to ``folder``."""
        prefix = (folder / "").uri
        if not self.uri.startswith(prefix):
            raise ValueError(f"{self} is not inside {folder}")
        return self.uri.removeprefix(prefix)

    def path_of_row(self) -> Column:
        """Return each row's input file path relative to this folder, which must contain it."""
        prefix = self._path.toUri().toString().rstrip("/") + "/"
        encoded = F.substr("_metadata.file_path", F.lit(len(prefix) + 1))
        # url_decode is slow, so run it only when needed. Escape "+" or it decodes to a space.
        decoded = F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
        return F.when(encoded.contains("%"), decoded).otherwise(encoded)

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._file_system.exists(self._path)

    def entries(self) -> list[ListingEntry]:
        """List the folder, if it exists. Like Spark, skip names starting with ``_`` or ``.``."""
        path = self._path
        statuses = (
            self._file_system.listStatus(path) if self._file_system.exists(path) else []
        )
        named_statuses = ((status.getPath().getName(), status) for status in statuses)
        return sorted(
            ListingEntry(self / name, status.isDirectory(), status.getLen())
            for name, status in named_statuses
            if not name.startswith(("_", "."))
        )

    def files(self) -> list[ListingEntry]:
        """Recursively list the files under this folder."""
        files = []
        level = self.entries()
        while level:
            files += [entry for entry in level if not entry.is_folder]
            listings = parallel_map(
                StorePath.entries, [e.path for e in level if e.is_folder]
            )
            level = [entry for listing in listings for entry in listing]
        return sorted(files)

    def first_name(self) -> str:
        """Return the name of an arbitrary non-hidden entry without fetching every name."""
        names = (
            status.getPath().getName()
            for status in self._file_system.listStatus(self._path)
        )
        return next(name for name in names if not name.startswith(("_", ".")))

    def listing(self, files_per_batch: int | None = None) -> DataFrame:
        """Recursively list non-empty files using Spark, which scales to large file counts.

        The columns are ``file_path``, ``relative_path``, ``size_bytes`` and ``modified_ms``.
        Returns a streaming DataFrame if ``files_per_batch`` is set.
        """
        if files_per_batch:
            options = {
                "maxFilesPerTrigger": files_per_batch,
                "ignoreMissingFiles": True,
            }
            reader = self.spark.readStream.options(**options)
            paths = self.literal
        else:
            reader = self.spark.read
            paths = [self.literal] * self.exists()
        return reader.load(
            paths, "binaryFile", _BINARY_FILE_SCHEMA, recursiveFileLookup=True
        ).select(
            F.col("path").alias("file_path"),
            F.substr("path", F.lit(len((self / "").uri) + 1)).alias("relative_path"),
            F.col("length").alias("size_bytes"),
            F.unix_millis("modificationTime").alias("modified_ms"),
        )

    def usage(self) -> tuple[int, int]:
        """Return the number of files under this folder and their total size in bytes."""
        summary = self._file_system.getContentSummary(self._path)
        return summary.getFileCount(), summary.getLength()

    def make_folder(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._file_system.mkdirs(self._path)

    def read_text(self) -> str:
        """Read a small file as text."""
        with closing(self._file_system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Write a small text file."""
        with closing(self._file_system.create(self._path)) as stream:
            stream.write(text.encode())

    def parquet_footer(self) -> str | None:
        """Return the footer's schema string, or None if the file is truncated or not Parquet."""
        parquet = self.spark._jvm.org.apache.parquet.hadoop
        input_file = parquet.util.HadoopInputFile.fromPath(
            self._path, self._file_system.getConf()
        )
        try:
            with closing(parquet.ParquetFileReader.open(input_file)) as reader:
                return reader.getFileMetaData().getSchema().toString()
        except Py4JJavaError as error:
            if "is not a Parquet file" in str(error.java_exception):
                return None
            raise

    def move_to(self, target: StorePath) -> None:
        """Idempotently rename this path to ``target``, whose parent folder must exist."""
        try:
            moved = self._file_system.rename(self._path, target._path)
            cause = None
        except Py4JJavaError as error:
            moved = False
            cause = error
        if not moved and (self.exists() or not target.exists()):
            raise OSError(f"could not move {self} to {target}") from cause

    def remove(self) -> None:
        """Delete this path recursively. Only use on paths the caller created in this run."""
        self._file_system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Delete this folder on application exit. Only use on folders the caller just created."""
        self._file_system.deleteOnExit(self._path)


Location = str | PathLike | StorePath


def _move_or_split(
    move: tuple[StorePath, StorePath],
) -> list[tuple[StorePath, StorePath]]:
    source, target = move
    if target.exists():
        return [(entry.path, target / entry.path.name) for entry in source.entries()]
    source.move_to(target)
    return []


def move_all(moves: Mapping[StorePath, StorePath]) -> None:
    """Move files and folders, skipping moves that have already completed.

    A folder is moved with a single rename unless its target exists, in which case they are merged.
    """
    parallel_map(StorePath.make_folder, {target.parent for target in moves.values()})
    pending = list(moves.items())
    while pending:
        # Run moves with the same target sequentially, since only the first may create it.
        batch = {target: source for source, target in pending}
        pending = [
            (source, target) for source, target in pending if batch[target] != source
        ]
        for child_moves in parallel_map(_move_or_split, zip(batch.values(), batch)):
            pending += child_moves

"""The staging area: normalized trips stored as headerless CSV, with one folder per monthly file.

Staging writes a file per 100,000 rows, so file listings are kept in DataFrames rather than
collected. Only folders are named, moved and deleted individually on the driver.
"""

from __future__ import annotations

import hashlib
import logging
import re
from collections import Counter
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand import schemas
from cabstand.operators.lookup import Lookup, with_ordinal_index
from cabstand.sources.paths import Location, StorePath, parallel_map
from cabstand.sources.tables import Table, require_fields
from cabstand.sources.warehouse import MetadataSet, Warehouse

_log = logging.getLogger(__name__)

STAGE_PREFIX = "stage/"
SUCCESS_MARKER = "_SUCCESS"

ROWS_PER_FILE_SETTING = "spark.cabstand.stagedRowsPerFile"
MAX_ROWS_PER_FILE = 100_000

_PLAIN_NAME = re.compile(r"[A-Za-z0-9][\w .()-]{0,150}", re.ASCII)
_CSV_LINE_OPTIONS = {
    "lineSep": "\n",
    "recursiveFileLookup": True,
    "pathGlobFilter": "*.csv",
}
# All files from a single Spark write share a UUID at the end of their stem.
_WRITE_ID_LENGTH = 36


def stem_of(source_file: str) -> str:
    """Return the source file's stem, which is the default name of its staging folder."""
    return source_file.rpartition("/")[2].removesuffix(".parquet")


def _folder_names(
    source_files: Sequence[str], reserved_names: Collection[str]
) -> dict[str, str]:
    """Map each source to a folder name: its stem, or a path hash for duplicate or invalid stems."""
    stem_counts = Counter(map(stem_of, source_files))
    names = {}
    for source in source_files:
        name = stem_of(source)
        if stem_counts[name] > 1 or not _PLAIN_NAME.fullmatch(name):
            name = hashlib.md5(source.encode(), usedforsecurity=False).hexdigest()
        names[source] = f"{name}-{uuid4().hex}" if name in reserved_names else name
    return names


def _top_level_folder(path: Column) -> Column:
    """Return the top-level folder of a relative path, or an empty string for root-level files."""
    return F.when(path.contains("/"), F.substring_index(path, "/", 1)).otherwise("")


class Stage:
    """A staging area whose files are identified as ``stage/<relative path>``."""

    def __init__(self, spark: SparkSession, location: Location) -> None:
        self.spark = spark
        self._warehouse = warehouse = Warehouse(spark, location)
        self.root = warehouse.root
        self.origins = Table(warehouse, "_record/origins", schemas.LOADED_SOURCE)
        self._write_ids = MetadataSet(warehouse, "_record/writes")
        self._own_folders = MetadataSet(warehouse, "_record/folders")
        self._made_now: set[str] = set()

    def folders(self) -> set[str]:
        """Return the names of the top-level staging folders."""
        self._warehouse.recover()
        return {entry.path.name for entry in self.root.entries() if entry.is_folder}

    def finished_by_others(self) -> set[str]:
        """Return folders that have a success marker but are not tracked in the stage metadata."""
        names = sorted(self.folders() - self._own_folders.read())
        marker_flags = parallel_map(
            lambda name: (self.root / name / SUCCESS_MARKER).exists(), names
        )
        return {name for name, has_marker in zip(names, marker_flags) if has_marker}

    def wrote(self, stage_file: Column) -> Column:
        """Check by recorded write ID whether this stage wrote the file, and so from typed data."""
        stem = F.substring_index(F.substring_index(stage_file, "/", -1), ".", 1)
        return F.right(stem, F.lit(_WRITE_ID_LENGTH)).isin(self._write_ids.read())

    def files(self) -> DataFrame:
        """List non-empty files with their ``stage_file``, ``folder`` and ``size_bytes``."""
        self._warehouse.recover()
        path = F.col("relative_path")
        return self.root.listing().select(
            F.concat(F.lit(STAGE_PREFIX), path).alias("stage_file"),
            _top_level_folder(path).alias("folder"),
            "size_bytes",
        )

    def paths(self, files: DataFrame) -> Iterator[StorePath]:
        """Yield the path of each ``stage_file`` without collecting them all on the driver."""
        for (name,) in files.select("stage_file").toLocalIterator():
            yield self.root / name.removeprefix(STAGE_PREFIX)

    def write(
        self,
        trips: DataFrame,
        source_files: Sequence[str],
        part_files: DataFrame | None = None,
    ) -> dict[str, StorePath]:
        """Write ``trips`` to one folder per source, add success markers and return the folders.

        All sources are written in one job without a shuffle, and each is published by one rename.
        Existing folder contents are overwritten. If ``part_files`` (the sources' raw files) is
        given, it is recorded as lineage in :attr:`origins` and only new folders are used.
        """
        require_fields(trips, schemas.STAGED_TRIP)
        max_rows_per_file = self.spark.conf.get(
            ROWS_PER_FILE_SETTING, str(MAX_ROWS_PER_FILE)
        )
        existing_folders = self.folders()
        names = _folder_names(
            source_files, () if part_files is None else existing_folders
        )
        indexed_df = with_ordinal_index(trips, "source_file", list(names), "source")
        with self._warehouse.change() as change:
            for name in existing_folders.intersection(names.values()):
                for entry in (self.root / name).files():
                    change.supersede(entry.path)
            temp_folder = change.new_draft()
            writer = indexed_df.select(
                *schemas.TRIP_COLUMNS, "source"
            ).write.partitionBy("source")
            writer.option("maxRecordsPerFile", max_rows_per_file).csv(temp_folder.uri)
            sources = {f"source={index}": source for index, source in enumerate(names)}
            partitions = {
                sources[entry.path.name]: entry.path for entry in temp_folder.entries()
            }
            for source, folder in partitions.items():
                change.add(folder, self.root / names[source])
            if partitions:
                sample_name = next(iter(partitions.values())).first_name()
                self._write_ids.add(
                    change, [sample_name.partition(".")[0][-_WRITE_ID_LENGTH:]]
                )
            self._own_folders.add(change, names.values())
            if part_files is not None:
                self.origins.append(change, self._with_folder(part_files, names))
        self._made_now |= set(names.values()) - existing_folders
        folders = {source: self.root / name for source, name in names.items()}
        parallel_map(
            lambda folder: (folder / SUCCESS_MARKER).write_text(""), folders.values()
        )
        if empty_sources := [source for source in names if source not in partitions]:
            _log.warning("no trips were staged from %s", ", ".join(empty_sources))
        return folders

    def discard(self, folders: Iterable[str]) -> set[str]:
        """Delete only those ``folders`` that this instance created, and return their names."""
        owned_folders = self._made_now.intersection(folders)
        parallel_map(lambda name: (self.root / name).remove(), owned_folders)
        self._made_now -= owned_folders
        return owned_folders

    def read_trips(self, folders: Mapping[str, StorePath]) -> DataFrame:
        """Read trips from the ``folders`` returned by :meth:`write`, adding ``source_file``."""
        paths = [folder.literal for folder in folders.values()]
        trips = self.spark.read.csv(paths, schema=schemas.STAGED_TRIP)
        sources = [
            (folder.name, source_file) for source_file, folder in folders.items()
        ]
        return (
            Lookup.of_values(self.spark, sources, "folder string, source_file string")
            .attach(
                trips.withColumn("folder", _top_level_folder(self.root.path_of_row())),
                {"folder": F.col("folder")},
            )
            .select("source_file", *schemas.TRIP_COLUMNS)
        )

    def read_lines(self, folders: Collection[str] | None = None) -> DataFrame:
        """Read raw CSV lines from ``folders`` (default: all), including empty and truncated lines.

        Each row has the ``line_text``, its ``stage_file`` and that file's ``size_bytes``.
        """
        if folders is not None and "" not in folders:
            paths = [(self.root / name).literal for name in folders]
            return self._named(self.spark.read.text(paths, **_CSV_LINE_OPTIONS))
        lines = self.spark.read.text(
            [self.root.literal] * self.root.exists(), **_CSV_LINE_OPTIONS
        )
        if folders is not None:
            lines = lines.filter(
                _top_level_folder(self.root.path_of_row()).isin(*folders)
            )
        return self._named(lines)

    def stream_lines(self, files_per_batch: int) -> DataFrame:
        """Stream CSV lines as files arrive, with the same columns as :meth:`read_lines`."""
        reader = self.spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        return self._named(reader.text(self.root.literal, **_CSV_LINE_OPTIONS))

    def _named(self, lines: DataFrame) -> DataFrame:
        return lines.select(
            F.concat(F.lit(STAGE_PREFIX), self.root.path_of_row()).alias("stage_file"),
            F.col("_metadata.file_size")
            .cast("bigint")
            .alias("size_bytes", metadata={}),
            F.col("value").alias("line_text"),
        )

    def _with_folder(
        self, part_files: DataFrame, names: Mapping[str, str]
    ) -> DataFrame:
        lookup = Lookup.of_values(
            self.spark, list(names.items()), "source string, folder string"
        )
        return lookup.attach(part_files, {"source": F.col("source_file")}, "inner")

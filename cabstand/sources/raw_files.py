"""Discover and read raw monthly Parquet files, handling schema drift between files."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from cabstand import schemas
from cabstand.functions.times import format_time
from cabstand.operators.stacking import union_by_name
from cabstand.session import create_metadata_df
from cabstand.sources.paths import Location, StorePath, parallel_map

RAW_PREFIX = "raw/"

_MatchedFields = tuple[StructField | None, ...]


@dataclass(frozen=True)
class RawFile:
    """A monthly file and its input ``paths``. ``schema`` is None if it is not readable Parquet."""

    source_file: str
    paths: tuple[StorePath, ...]
    size_bytes: int
    schema: StructType | None


class RawFolder:
    """A folder of monthly files at any depth, each identified as ``raw/<relative path>``.

    A monthly file may also be a ``<name>.parquet`` folder of part files with the same schema.
    """

    def __init__(self, spark: SparkSession, location: Location) -> None:
        self.spark = spark
        self.root = StorePath.at(spark, location)

    def parts(self, files_per_batch: int | None = None) -> DataFrame:
        """List the physical Parquet files and the ``source_file`` each belongs to.

        ``is_whole`` is true when the listing includes every part file of that source. Setting
        ``files_per_batch`` returns a stream, where completeness is unknown and the flag is false.
        """
        path = F.col("relative_path")
        return (
            self.root.listing(files_per_batch)
            .filter(path.endswith(".parquet") | path.contains(".parquet/"))
            .withColumn("source_file", _source_file(path))
            .withColumn("is_whole", F.lit(not files_per_batch))
        )

    def files(self, part_files: DataFrame | None = None) -> list[RawFile]:
        """Group ``part_files`` (default: all) into monthly files.

        The schema of each monthly file is inferred from the footer of one part file.
        """
        if part_files is None:
            return self.files(self.parts()) + self.empty_files()
        sources = sorted(
            part_files.groupBy("source_file")
            .agg(
                F.min("relative_path").alias("sample"),
                F.sum("size_bytes"),
                F.collect_list(F.when(~F.col("is_whole"), F.col("relative_path"))),
            )
            .collect()
        )
        sample_paths = [self.root / source.sample for source in sources]
        footers = parallel_map(StorePath.parquet_footer, sample_paths)
        # Schema inference launches a Spark job, so run it only once per distinct footer.
        schemas_by_footer = {
            footer: self.spark.read.parquet(sample_path.literal).schema
            for footer, sample_path in dict(zip(footers, sample_paths)).items()
            if footer
        }
        return [
            RawFile(
                source_file=name,
                paths=tuple(
                    self.root / path
                    for path in paths or [name.removeprefix(RAW_PREFIX)]
                ),
                size_bytes=size_bytes,
                schema=schemas_by_footer.get(footer),
            )
            for (name, _, size_bytes, paths), footer in zip(sources, footers)
        ]

    def empty_files(self) -> list[RawFile]:
        """Return the zero-byte monthly files, which Spark omits from its listings."""
        empty_paths, folders = [], [self.root]
        while folders:
            for path, is_folder, size_bytes in folders.pop().entries():
                if not path.name.endswith(".parquet"):
                    folders += [path] * is_folder
                elif not is_folder and not size_bytes:
                    empty_paths.append(path)
        return [
            RawFile(RAW_PREFIX + f.relative_to(self.root), (f,), 0, None)
            for f in empty_paths
        ]

    def listing(self, files: Iterable[RawFile]) -> DataFrame:
        """Return a DataFrame of each file's ``file_path``, ``size_bytes`` and ``footer_fields``."""
        rows = [
            (file.source_file, file.size_bytes, _footer_fields(file.schema))
            for file in files
        ]
        return create_metadata_df(self.spark, rows, schemas.FILE_LISTING)

    def read(self, files: Iterable[RawFile], schema: str) -> DataFrame:
        """Read ``files`` into one DataFrame with ``source_file`` and the columns of ``schema``.

        Each file is read with its own schema and cast to the target schema. Column names are
        matched case-insensitively. Missing columns and values that cannot be cast become null.
        """
        wanted = StructType.fromDDL(schema)
        groups = defaultdict(list)
        for file in files:
            if file.schema is None:
                raise OSError(f"{file.paths[0]} is not readable Parquet")
            groups[_match_fields(file.schema, wanted)] += [
                p.literal for p in file.paths
            ]
        if not groups:
            return create_metadata_df(self.spark, [], f"source_file string, {schema}")
        return union_by_name(
            self._read_alike(found, wanted, paths) for found, paths in groups.items()
        )

    def _read_alike(
        self, found: _MatchedFields, wanted: StructType, paths: list[str]
    ) -> DataFrame:
        source_file = _source_file(self.root.path_of_row())
        return (
            self.spark.read.schema(StructType([field for field in found if field]))
            .parquet(*paths)
            .select(source_file.alias("source_file"), *map(_cast_field, found, wanted))
        )


def _source_file(relative_path: Column) -> Column:
    """Derive ``source_file`` from a relative path, truncating it after the monthly file name."""
    path = F.concat(F.lit(RAW_PREFIX), relative_path, F.lit("/"))
    return F.concat(F.substring_index(path, ".parquet/", 1), F.lit(".parquet"))


def _footer_fields(schema: StructType | None) -> list[tuple[str, str]] | None:
    return (
        None
        if schema is None
        else [(f.name, f.dataType.simpleString()) for f in schema]
    )


def _match_fields(file_schema: StructType, wanted: StructType) -> _MatchedFields:
    """Return the source field to read for each field in ``wanted``, or None if it is missing."""
    fields_by_name = {}
    for field in file_schema:
        # Read timestamps as TIMESTAMP_NTZ to avoid converting them to the session time zone.
        data_type = (
            TimestampNTZType() if field.dataType == TimestampType() else field.dataType
        )
        fields_by_name.setdefault(
            field.name.lower(), StructField(field.name, data_type)
        )
    return tuple(fields_by_name.get(field.name.lower()) for field in wanted)


def _cast_field(found: StructField | None, wanted: StructField) -> Column:
    if found is None:
        return F.lit(None).cast(wanted.dataType).alias(wanted.name)
    if (found.dataType, wanted.dataType) == (TimestampNTZType(), StringType()):
        return format_time(found.name).alias(wanted.name)
    return F.col(found.name).try_cast(wanted.dataType).alias(wanted.name)

"""Plan downloads, route raw files and validate their schemas from a file store listing.

A *listing* has ``file_path``, ``size_bytes`` and ``footer_fields``, which is null for files that
are not readable Parquet. :class:`cabstand.sources.raw_files.RawFolder` builds one from a folder.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabstand.errors import SchemaError
from cabstand.functions.filenames import parent_folder_name, file_month, file_stem
from cabstand.sources.eras import (
    COORDINATE_ERAS,
    COORDINATE_FOLDER,
    ERA_ZONED,
    ERAS,
    FIRST_ZONED_YEAR,
    ZONED_FOLDER,
    Era,
)
from cabstand.sources.raw_files import RAW_PREFIX
from cabstand.sources.snapshots import read_normalized, read_snapshot
from cabstand.sources.stage import STAGE_PREFIX

# Range of published months and the monthly file name template.
FIRST_MONTH = date(2009, 1, 1)
LAST_MONTH = date(2023, 3, 1)
FILE_NAME_TEMPLATE = "yellow_tripdata_%04d-%02d.parquet"

UNROUTABLE = "unroutable"

# These fields are loaded into the trip table without a cast, so the source type must be double.
_DOUBLE_FIELDS = ("trip_distance", "fare_amount")


def plan_downloads(
    listing: DataFrame, first_month: date = FIRST_MONTH, last_month: date = LAST_MONTH
) -> DataFrame:
    """Classify each month's expected file as 'missing', 'unreadable' or 'present'.

    Only missing files are marked ``to_fetch``. Existing files are never overwritten, even if corrupt.
    """
    month_span = (
        (last_month.year - first_month.year) * 12 + last_month.month - first_month.month
    )
    month = F.add_months(F.lit(first_month.replace(day=1)), F.col("id").cast("int"))
    folder = F.when(F.year(month) < FIRST_ZONED_YEAR, COORDINATE_FOLDER).otherwise(
        ZONED_FOLDER
    )
    path = F.format_string(
        f"{RAW_PREFIX}%s/{FILE_NAME_TEMPLATE}", folder, F.year(month), F.month(month)
    )
    is_missing = F.isnull("size_bytes")
    status = (
        F.when(is_missing, "missing")
        .when(F.isnull("footer_fields"), "unreadable")
        .otherwise("present")
    )
    return (
        listing.sparkSession.range(month_span + 1)
        .select(month.alias("file_month"), path.alias("file_path"))
        .join(listing, "file_path", "left")
        .select(
            "file_month",
            "file_path",
            status.alias("status"),
            "size_bytes",
            is_missing.alias("to_fetch"),
        )
    )


def route_files(listing: DataFrame) -> DataFrame:
    """Return each raw Parquet file with its month, ``era`` and staging folder.

    The era is derived from the parent folder and, before 2011, the year in the file name.
    ``stage_clash`` flags files whose names map to the same staging folder.
    """
    path = F.col("file_path")
    folder = parent_folder_name(path)
    year = F.year(file_month(path)).cast("string")
    has_coordinates = (folder == COORDINATE_FOLDER) & year.isin(
        [e.name for e in COORDINATE_ERAS]
    )
    era = F.when(folder == ZONED_FOLDER, ERA_ZONED.name).when(has_coordinates, year)
    return (
        listing.filter(path.startswith(RAW_PREFIX) & path.endswith(".parquet"))
        .select(
            path,
            file_month(path).alias("file_month"),
            era.otherwise(UNROUTABLE).alias("era"),
            F.concat(F.lit(STAGE_PREFIX), file_stem(path)).alias("stage_folder"),
        )
        .withColumn(
            "stage_clash", F.count("*").over(Window.partitionBy("stage_folder")) > 1
        )
    )


def _required_fields(era: Era) -> Column:
    fields = [
        F.struct(
            F.lit(name).alias("field_name"),
            F.lit(canonical_name in _DOUBLE_FIELDS).alias("is_double"),
        )
        for canonical_name, (name, _) in era.fields.items()
    ]
    return F.when(F.col("era") == era.name, F.array(*fields))


def find_schema_mismatches(listing_with_era: DataFrame) -> DataFrame:
    """Check readable files against their ``era`` and return 'missing' or 'wrong_type' fields."""
    name_pattern = F.format_string(r"(?i)\A%s\z", "field_name")
    matching_fields = F.filter(
        "footer_fields", lambda field: F.rlike(field.field_name, name_pattern)
    )
    found_type = F.col("found.field_type")
    has_wrong_type = F.col("is_double") & ~found_type.eqNullSafe("double")
    problem = F.when(F.isnull("found"), "missing").when(has_wrong_type, "wrong_type")
    return (
        listing_with_era.filter(F.isnotnull("footer_fields"))
        .select("*", F.inline(F.coalesce(*map(_required_fields, ERAS))))
        .withColumn("found", F.get(matching_fields, 0))
        .select(
            "file_path",
            "field_name",
            problem.alias("problem"),
            found_type.alias("found_type"),
        )
        .filter(F.isnotnull("problem"))
    )


def validate_schemas(listing_with_era: DataFrame) -> None:
    """Raise ``SchemaError`` listing any files and fields from :func:`find_schema_mismatches`."""
    if mismatches := find_schema_mismatches(listing_with_era).collect():
        lines = [
            f"{row.file_path}: {row.field_name} ({row.problem})" for row in mismatches
        ]
        raise SchemaError(
            "raw files break the trip schema:\n" + "\n".join(sorted(lines))
        )


def audit_schemas(listing: DataFrame) -> DataFrame:
    """Run :func:`find_schema_mismatches` on all files under an era's folder, even unrouted ones."""
    path = F.col("file_path")
    era = F.when(path.startswith(f"{RAW_PREFIX}{ZONED_FOLDER}/"), ERA_ZONED.name)
    has_coordinates = path.startswith(f"{RAW_PREFIX}{COORDINATE_FOLDER}/")
    for coord_era in COORDINATE_ERAS:
        era = era.when(
            has_coordinates & path.contains(f"_{coord_era.name}-"), coord_era.name
        )
    return find_schema_mismatches(listing.withColumn("era", era))


def plan_missing_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which monthly files from 2009-01 to 2023-03 still need to be downloaded."""
    return plan_downloads(read_snapshot(spark, data_dir, "store_listing"))


def route_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the era, staging folder and row count of every raw Parquet file."""
    by_file = read_normalized(spark, data_dir).groupBy(
        F.col("source_file").alias("file_path")
    )
    return (
        route_files(read_snapshot(spark, data_dir, "store_listing"))
        .join(by_file.agg(F.count("*").alias("num_rows")), "file_path", "left")
        .fillna(0, "num_rows")
    )


def schema_contract_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing fields and type mismatches that would prevent a raw file from loading."""
    return audit_schemas(read_snapshot(spark, data_dir, "store_listing"))

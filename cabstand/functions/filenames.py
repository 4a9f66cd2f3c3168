"""Expressions that extract metadata from monthly trip file paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cabstand.functions.times import parse_date


def file_stem(path: Column) -> Column:
    """Return the file name without its ``.parquet`` extension."""
    return F.regexp_replace(F.substring_index(path, "/", -1), r"\.parquet\z", "")


def parent_folder_name(path: Column) -> Column:
    """Return the name of the file's parent directory."""
    return F.try_element_at(F.split(path, "/"), F.lit(-2))


def file_month(path: Column) -> Column:
    """Parse the month after the last underscore in the file stem; null if invalid."""
    return parse_date(
        F.concat(F.substring_index(file_stem(path), "_", -1), F.lit("-01"))
    )

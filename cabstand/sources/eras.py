"""The three source schemas (eras) of monthly trip files and their mapping to a canonical schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstand.functions.numbers import truncate_to_int
from cabstand.functions.times import parse_time

# Folder names under ``raw/``: files before 2011 have coordinates, later files have zone IDs.
COORDINATE_FOLDER = "Pre2011"
ZONED_FOLDER = "Post2011"
FIRST_ZONED_YEAR = 2011

_UNLOADED_FIELDS = "vendor_code string, payment_type string, tip_amount double"


@dataclass(frozen=True)
class Era:
    """A source schema version. ``fields`` maps canonical names to source names and types."""

    name: str
    fields: Mapping[str, tuple[str, str]] = field(compare=False)

    @property
    def has_coordinates(self) -> bool:
        """Whether trips have coordinates instead of zone IDs."""
        return "pickup_longitude" in self.fields

    @property
    def schema(self) -> str:
        """The source schema as Spark DDL, including columns that are never loaded."""
        return ", ".join([*map(" ".join, self.fields.values()), _UNLOADED_FIELDS])

    def published_name(self, canonical_name: str) -> str:
        """Return this era's source column name for ``canonical_name``."""
        return self.fields[canonical_name][0]

    def cleaned(self, canonical_name: str) -> Column:
        """Cast a source column to its canonical type. Values that cannot be cast become null."""
        name, source_type = self.fields[canonical_name]
        if canonical_name == "passenger_count":
            return truncate_to_int(F.col(name))
        return parse_time(F.col(name)) if source_type == "string" else F.col(name)

    def normalize(
        self, raw_df: DataFrame, extra_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Map all rows to the canonical schema, keeping ``source_file`` and ``extra_columns``."""
        canonical_columns = [self.cleaned(name).alias(name) for name in self.fields]
        return raw_df.select("source_file", *canonical_columns, *extra_columns)


ERA_2009 = Era(
    "2009",
    {
        "pickup_datetime": ("trip_pickup_datetime", "string"),
        "dropoff_datetime": ("trip_dropoff_datetime", "string"),
        "passenger_count": ("passenger_count", "bigint"),
        "trip_distance": ("trip_distance", "double"),
        "pickup_longitude": ("start_lon", "double"),
        "pickup_latitude": ("start_lat", "double"),
        "dropoff_longitude": ("end_lon", "double"),
        "dropoff_latitude": ("end_lat", "double"),
        "fare_amount": ("fare_amt", "double"),
    },
)
ERA_2010 = Era(
    "2010",
    {
        "pickup_datetime": ("pickup_datetime", "string"),
        "dropoff_datetime": ("dropoff_datetime", "string"),
        "passenger_count": ("passenger_count", "bigint"),
        "trip_distance": ("trip_distance", "double"),
        "pickup_longitude": ("pickup_longitude", "double"),
        "pickup_latitude": ("pickup_latitude", "double"),
        "dropoff_longitude": ("dropoff_longitude", "double"),
        "dropoff_latitude": ("dropoff_latitude", "double"),
        "fare_amount": ("fare_amount", "double"),
    },
)
ERA_ZONED = Era(
    "zoned",
    {
        "pickup_datetime": ("tpep_pickup_datetime", "timestamp_ntz"),
        "dropoff_datetime": ("tpep_dropoff_datetime", "timestamp_ntz"),
        "passenger_count": ("passenger_count", "double"),
        "trip_distance": ("trip_distance", "double"),
        "pulocationid": ("pulocationid", "bigint"),
        "dolocationid": ("dolocationid", "bigint"),
        "fare_amount": ("fare_amount", "double"),
    },
)

COORDINATE_ERAS = (ERA_2009, ERA_2010)
ERAS = (*COORDINATE_ERAS, ERA_ZONED)

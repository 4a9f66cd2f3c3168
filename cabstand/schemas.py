"""Schemas shared across jobs, as Spark DDL strings."""

TRIP_TYPES = {
    "trip_distance": "double",
    "fare_amount": "double",
    "passenger_count": "int",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz",
}
TRIP_COLUMNS = tuple(TRIP_TYPES)
ROUTE_COLUMNS = ("pulocationid", "dolocationid")
TIME_COLUMNS = ("pickup_datetime", "dropoff_datetime")
MEASURE_COLUMNS = ("trip_distance", "fare_amount", "passenger_count")

# Sort keys: pickup time first, then all other trip columns as tiebreakers.
PICKUP_ORDER = (*TIME_COLUMNS, *ROUTE_COLUMNS, *MEASURE_COLUMNS)

TRIP = ", ".join(f"{name} {data_type}" for name, data_type in TRIP_TYPES.items())
STAGED_TRIP = TRIP.replace("timestamp_ntz", "string")
STORED_TRIP = f"{TRIP}, inserted_at timestamp_ntz"
EXPORTED_TRIP = f"record_id bigint, {TRIP}, export_date date"

LOCATION = "locationid bigint, borough string, zone_name string, service_zone string"
MAX_LOCATION_TEXT = 50
ZONE_SHAPE = "objectid bigint, locationid bigint, wkt string"

STAGED_LINE = "stage_file string, line_no bigint, line_text string"
LOADED_SOURCE = "file_path string, relative_path string, size_bytes bigint, modified_ms bigint, folder string"
SUMMARY_ENTRY = (
    "entry_id bigint, pulocationid bigint, day date, num_trips bigint, "
    "num_passenger_counts bigint, sum_passenger_count bigint, min_passenger_count int, "
    "max_passenger_count int, num_fares bigint, sum_fare_amount double, min_fare_amount double, "
    "max_fare_amount double, refreshed_at timestamp_ntz"
)
EXPORT_REQUEST = "run_id bigint, fired_at timestamp_ntz, date_param string"
FILE_LISTING = (
    "file_path string, size_bytes bigint, "
    "footer_fields array<struct<field_name: string, field_type: string>>"
)
CHUNK = (
    "chunk_id bigint, parent_table string, chunk_schema string, chunk_name string, "
    "range_start timestamp_ntz, range_end timestamp_ntz, is_compressed boolean"
)

"""Tests for atomic table writes and partition pruning on reads."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark import TaskContext

from cabstand import schemas
from cabstand.errors import ConstraintError, SchemaError
from cabstand.sources.paths import StorePath
from cabstand.sources.tables import GRAIN_SETTING, PickupTable, Table
from cabstand.sources.warehouse import MetadataValue, Warehouse
from tests.building import append, at, list_data_files, stopped_at, trip, make_trips_df
from tests.comparing import assert_same_rows

_JANUARY = date(2023, 1, 1)
_FEBRUARY = date(2023, 2, 1)
_TRIPS = [
    trip("2023-01-10"),
    trip("2023-01-31 23:59:59"),
    trip("2023-02-01"),
    trip("2023-03-12"),
]


@pytest.fixture
def table(warehouse):
    table = PickupTable(warehouse, "trip", schemas.STORED_TRIP)
    append(table, _TRIPS)
    return table


def _rows(table):
    return table.read().drop(table.partition_by)


def test_table_without_files_is_empty(warehouse):
    table = PickupTable(warehouse, "trip", schemas.STORED_TRIP)

    assert table.read().schema == table.schema
    assert table.read().isEmpty()


def test_failed_transaction_rolls_back(spark, warehouse, table):
    metadata = MetadataValue(warehouse, "note")

    with pytest.raises(ZeroDivisionError), warehouse.change() as txn:
        table.replace(txn, make_trips_df(spark, [trip(fare=99.0)]))
        metadata.write(txn, "replaced")
        raise ZeroDivisionError

    assert_same_rows(_rows(table), _TRIPS)
    assert metadata.read() is None


@pytest.mark.parametrize("move", [2, 4, 6])
def test_next_reader_completes_interrupted_commit(spark, warehouse, table, move):
    new_rows = [trip("2023-01-05", fare=1.0), trip("2023-05-05", fare=2.0)]

    with stopped_at(StorePath, "move_to", move), warehouse.change() as txn:
        table.replace(txn, make_trips_df(spark, new_rows))

    reopened_table = PickupTable(
        Warehouse(spark, warehouse.root), "trip", schemas.STORED_TRIP
    )
    assert_same_rows(_rows(reopened_table), new_rows)


def test_task_retry_does_not_duplicate_rows(spark, warehouse):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost")

    table = PickupTable(warehouse, "trip", schemas.STORED_TRIP)
    trips_df = make_trips_df(spark, _TRIPS)
    with warehouse.change() as txn:
        table.append(txn, trips_df.mapInArrow(fail_first_attempt, trips_df.schema))

    assert_same_rows(_rows(table), _TRIPS)


def test_replaced_files_are_archived(spark, warehouse, table):
    with warehouse.change() as txn:
        table.clear(txn)

    archived_df = spark.read.parquet(
        (warehouse.root / "_replaced").uri, recursiveFileLookup=True
    )
    assert table.read().isEmpty()
    assert_same_rows(archived_df, _TRIPS)


def test_replace_days_preserves_other_days_and_partitions(spark, warehouse, table):
    files_before = list_data_files(table, [_FEBRUARY])
    new_rows = [trip("2023-01-10 12:00", fare=1.0)]

    with warehouse.change() as txn:
        table.replace_days(txn, make_trips_df(spark, new_rows), [date(2023, 1, 10)])

    assert_same_rows(_rows(table), new_rows + _TRIPS[1:])
    assert list_data_files(table, [_FEBRUARY]) == files_before


def test_rows_outside_replaced_partitions_abort_transaction(spark, warehouse, table):
    with pytest.raises(ConstraintError, match="2023-02-01"), warehouse.change() as txn:
        table.replace(txn, make_trips_df(spark, [trip("2023-02-02")]), [_JANUARY])

    assert_same_rows(_rows(table), _TRIPS)


def test_schema_error_lists_missing_and_mistyped_columns(spark, warehouse, table):
    trips_df = make_trips_df(spark, _TRIPS)
    invalid_df = trips_df.withColumn(
        "fare_amount", trips_df.fare_amount.cast("float")
    ).drop("dolocationid")

    with pytest.raises(SchemaError, match="fare_amount:double, dolocationid:bigint"):
        with warehouse.change() as txn:
            table.append(txn, invalid_df)


def test_create_rejects_conflicting_schema(warehouse):
    for _ in range(2):
        Table(warehouse, "numbers", "n int").create()

    with pytest.raises(SchemaError):
        Table(warehouse, "numbers", "n string").create()


@pytest.mark.parametrize("grain", ["month", "day"])
def test_read_period_prunes_partitions(warehouse, grain):
    table = PickupTable(warehouse, "trip", schemas.STORED_TRIP, grain=grain)
    append(table, _TRIPS)

    period_df = table.read_period(at("2023-01-31 23:59:59"), at("2023-02-01"))

    assert_same_rows(period_df.drop(table.partition_by), _TRIPS[1:3])
    assert not [path for path in period_df.inputFiles() if "=2023-03" in path]


def test_existing_table_keeps_partition_grain(configure, warehouse, table):
    configure(GRAIN_SETTING, "day")

    assert PickupTable(warehouse, table.name, schemas.STORED_TRIP).grain == "month"
    assert PickupTable(warehouse, "new", schemas.STORED_TRIP).grain == "day"


def test_supports_paths_with_spaces_and_glob_characters(spark, tmp_path):
    table = PickupTable(
        Warehouse(spark, tmp_path / "a b+%[1]"), "trip", schemas.STORED_TRIP
    )

    append(table, _TRIPS)

    assert_same_rows(_rows(table), _TRIPS)

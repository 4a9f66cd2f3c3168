"""Tests that every trip is exported downstream exactly once."""

from __future__ import annotations

from datetime import date

import pytest

from cabstand import schemas
from cabstand.plans.export.outbox import Outbox, yesterday
from cabstand.plans.export.reconcile import synchronize
from cabstand.session import create_metadata_df
from cabstand.sources.paths import StorePath
from cabstand.sources.tables import PickupTable
from tests.building import NAN, at, list_data_files, stopped_at, trip, make_trips_df
from tests.comparing import assert_same_rows

_FIRST = date(2023, 2, 1)
_SECOND = date(2023, 2, 2)
_DUPLICATE_TRIP_KWARGS = {"fare": 1.0, "miles": NAN, "route": (None, 2)}


@pytest.fixture
def trips(spark):
    duplicates = [
        trip(inserted=str(day), **_DUPLICATE_TRIP_KWARGS)
        for day in (_FIRST, _FIRST, _SECOND)
    ]
    return make_trips_df(
        spark, [*duplicates, trip("2015-01-01", fare=2.0, inserted=f"{_SECOND} 23:59")]
    )


@pytest.fixture
def outbox(spark, tmp_path):
    return Outbox(spark, tmp_path / "outbox")


def _read_exported_trips(outbox):
    return outbox.read().select("export_date", "fare_amount")


def test_daily_and_multi_day_exports_produce_same_rows_and_keys(
    spark, tmp_path, outbox, trips
):
    multi_day_outbox = Outbox(spark, tmp_path / "together")

    multi_day_outbox.export_days(trips, [_FIRST, _SECOND])
    for day in (_FIRST, _SECOND):
        outbox.export_day(trips, day)

    assert_same_rows(_read_exported_trips(outbox), [(_FIRST, 1.0), (_SECOND, 2.0)])
    assert_same_rows(outbox.extracts.read(), multi_day_outbox.extracts.read())


def test_reruns_and_backfills_skip_already_exported_trips(outbox, trips):
    outbox.export_day(trips, _SECOND)
    files_before = list_data_files(outbox.extracts)

    outbox.export_days(trips, [_FIRST, _SECOND])

    assert list_data_files(outbox.extracts) == files_before
    assert_same_rows(outbox.extract_sizes(), [(_SECOND, 2)])


def test_export_date_defaults_to_yesterday(spark, outbox):
    outbox.export_day(
        make_trips_df(spark, [trip(), trip(fare=3.0, inserted=str(yesterday()))])
    )

    assert_same_rows(_read_exported_trips(outbox), [(yesterday(), 3.0)])


@pytest.mark.parametrize("move", [1, 3])
def test_interrupted_export_can_be_retried(outbox, trips, move):
    with stopped_at(StorePath, "move_to", move):
        outbox.export_day(trips, _FIRST)

    outbox.export_day(trips, _FIRST)

    assert_same_rows(_read_exported_trips(outbox), [(_FIRST, 1.0)])


def test_requests_with_invalid_dates_are_reported_once(spark, outbox, trips, caplog):
    rows = [(1, at("2023-02-02 01:00"), None), (2, at("2023-02-03"), "2023-02-30")]
    requests_df = create_metadata_df(spark, rows * 2, schemas.EXPORT_REQUEST)

    for _ in range(2):
        outbox.serve(trips, requests_df)

    assert_same_rows(_read_exported_trips(outbox), [(_FIRST, 1.0)])
    assert_same_rows(outbox.rejected_requests.read(), rows[1:])
    assert sum("unreadable date" in message for message in caplog.messages) == 1


def test_interrupted_synchronization_converges_to_same_state(spark, warehouse, trips):
    existing_trips = {
        7: trip(**_DUPLICATE_TRIP_KWARGS),
        5: trip(**_DUPLICATE_TRIP_KWARGS),
        9: trip(fare=999.0),
    }
    records = [
        (record_id, *row[:-1], _FIRST) for record_id, row in existing_trips.items()
    ]
    target = PickupTable(warehouse, "records", schemas.EXPORTED_TRIP)
    with warehouse.change() as transaction:
        target.append(
            transaction, create_metadata_df(spark, records, schemas.EXPORTED_TRIP)
        )
    with stopped_at(StorePath, "move_to", 3):
        synchronize(target, trips)

    assert synchronize(target, trips).isEmpty()
    assert_same_rows(
        target.read().select("record_id", "fare_amount"), [(5, 1.0), (None, 2.0)]
    )

"""Tests that streaming results match batch results across micro-batch boundaries and restarts."""

from __future__ import annotations

from datetime import date
from uuid import uuid4

import pyarrow.parquet
import pytest
from pyspark.sql import functions as F

from cabstand import schemas
from cabstand.plans.export.outbox import Outbox
from cabstand.plans.ingest.etl import run_etl
from cabstand.plans.ingest.loading import load_stage
from cabstand.plans.rollups.sketches import DistanceSketches, daily_percentiles
from cabstand.plans.rollups.summary import DailySummary
from cabstand.plans.zones.layer import build_service_zone_index
from cabstand.sources.eras import ERA_2010
from cabstand.sources.paths import StorePath
from cabstand.sources.stage import Stage
from cabstand.streaming.batches import read_parquet_stream
from cabstand.streaming.ingest import ingest_zoned_files, load_staged_files
from cabstand.streaming.outputs import LongTripMonitor, export_continuously
from cabstand.streaming.rollups import (
    FinalizedDailyTotals,
    MonthlyRouteCounts,
    count_routes,
    start_rollup_stream,
)
from tests import building
from tests.building import NAN, at, list_data_files, stopped_at, trip, make_trips_df
from tests.comparing import assert_same_rows

_DAY = date(2023, 1, 10)


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


@pytest.fixture
def deliver(spark, landing):
    def write_trips(*rows):
        trips = make_trips_df(spark, rows).toArrow()
        pyarrow.parquet.write_table(trips, landing / f"{uuid4()}.parquet")

    return write_trips


@pytest.fixture
def arrivals(spark, landing):
    return read_parquet_stream(spark, landing, schemas.STORED_TRIP, files_per_batch=1)


@pytest.mark.parametrize("move", [1, 2], ids=["before publishing", "while publishing"])
def test_summary_merges_late_rows_exactly_once_after_restart(
    spark, warehouse, arrivals, deliver, move
):
    summary = DailySummary(warehouse)
    initial_trips = [trip(), trip("2015-01-01", fare=NAN, route=(None, 1))]
    late_trips = [trip("2015-01-01", fare=2.0, route=(None, 1), inserted="2023-04-01")]
    deliver(*initial_trips)
    start_rollup_stream(summary, arrivals).awaitTermination()
    files_before = list_data_files(summary.table, ["2023-01-01"])

    deliver(*late_trips)
    with stopped_at(StorePath, "move_to", move):
        start_rollup_stream(summary, arrivals).awaitTermination()
    deliver()
    start_rollup_stream(summary, arrivals).awaitTermination()

    assert_same_rows(
        summary.read(),
        summary.summarize(make_trips_df(spark, initial_trips + late_trips)),
    )
    assert list_data_files(summary.table, ["2023-01-01"]) == files_before


def test_sketches_are_merged_across_batches(warehouse, arrivals, deliver):
    sketches = DistanceSketches(warehouse)
    deliver(trip(miles=None), trip("2015-01-01", miles=NAN))
    for start in (1, 2):
        deliver(*[trip(miles=float(miles)) for miles in range(start, 101, 2)])

    start_rollup_stream(sketches, arrivals).awaitTermination()

    assert_same_rows(
        daily_percentiles(sketches.read()),
        [
            (_DAY, 101, 100, 1.0, 100.0, 50.0, 90.0, 99.0),
            (date(2015, 1, 1), 1, 0, *[None] * 5),
        ],
    )


def test_rows_after_daily_cutoff_are_routed_to_late_trips(warehouse, arrivals, deliver):
    daily_totals = FinalizedDailyTotals(warehouse)
    late_trip = trip(fare=99.0, inserted="2023-01-12")
    deliver(late_trip)
    deliver(trip(inserted="2023-01-11 23:59:59.999999"), trip(fare=NAN))

    start_rollup_stream(daily_totals, arrivals).awaitTermination()

    assert_same_rows(daily_totals.read(), [(_DAY, 2, 1, 10.0)])
    assert_same_rows(
        daily_totals.late_trips.read().drop(daily_totals.late_trips.partition_by),
        [late_trip],
    )


def test_export_skips_duplicate_and_already_delivered_trips(
    spark, tmp_path, arrivals, deliver
):
    outbox = Outbox(
        spark, tmp_path / "outbox", delivered=make_trips_df(spark, [trip(fare=1.0)])
    )

    deliver(trip(fare=1.0), trip(fare=None), trip(fare=None))
    export_continuously(outbox, arrivals).awaitTermination()
    deliver(
        trip(fare=None, inserted="2030-01-01"), trip(fare=3.0, inserted="2030-01-01")
    )
    export_continuously(outbox, arrivals).awaitTermination()

    exported_df = outbox.read().select("export_date", "fare_amount")
    assert_same_rows(exported_df, [(_DAY, None), (date(2030, 1, 1), 3.0)])


@pytest.mark.parametrize(
    ("history", "flagged"), [(range(1, 11), [(9.5, 9.0)] * 2), ([], [])]
)
def test_long_trip_threshold_persists_across_restarts(
    spark, tmp_path, arrivals, deliver, history, flagged
):
    historical_trips = [trip(miles=float(miles)) for miles in history]
    for baseline_trips in (historical_trips, [trip(miles=1000.0)]):
        deliver(
            *historical_trips,
            *[trip(miles=m, inserted="2023-02-01") for m in (9.0, 9.5, NAN, None)],
        )
        monitor = LongTripMonitor(spark, tmp_path / "long", start=at("2023-02-01"))
        monitor.watch(arrivals, make_trips_df(spark, baseline_trips)).awaitTermination()

    assert_same_rows(
        monitor.flagged.read().select("trip_distance", "threshold"), flagged
    )


def test_ingests_raw_files_exactly_once_and_refreshes_rollups(landing, store, zone_ids):
    valid_record = building.make_zoned_record("2023-01-10 08:00:00.7")
    invalid_overrides = [
        {"PULocationID": 99},
        {"PULocationID": 264},
        {"passenger_count": NAN},
    ]
    building.write_parquet(
        landing / "a.parquet",
        [valid_record, *[valid_record | override for override in invalid_overrides]],
    )
    with stopped_at(StorePath, "move_to", 2):
        ingest_zoned_files(landing, store, zone_ids).awaitTermination()

    building.write_parquet(landing / "deep/b.parquet", [valid_record])
    ingest_zoned_files(landing, store, zone_ids, refresh=True).awaitTermination()

    assert_same_rows(
        store.trips().select("pickup_datetime"), [(at("2023-01-10 08:00"),)] * 2
    )
    assert_same_rows(store.rejected_trips.read().select("pulocationid"), [(99,)])
    assert_same_rows(store.summary.read().select("day", "num_trips"), [(_DAY, 2)])


def test_stream_accepts_type_drift_and_fails_on_missing_column(
    landing, store, zone_ids
):
    drifted_record = building.make_zoned_record(passenger_count=2)
    incomplete_record = {
        name: value
        for name, value in drifted_record.items()
        if name != "passenger_count"
    }
    building.write_parquet(landing / "drifted.parquet", [drifted_record])
    building.write_parquet(landing / "lacking.parquet", [incomplete_record])

    with pytest.raises(
        Exception, match=r"lacking.parquet: passenger_count \(missing\)"
    ):
        ingest_zoned_files(landing, store, zone_ids).awaitTermination()
    building.write_parquet(landing / "lacking.parquet", [building.make_zoned_record()])
    ingest_zoned_files(landing, store, zone_ids).awaitTermination()

    assert_same_rows(store.trips().select("passenger_count"), [(1,), (2,)])


def test_batch_etl_and_stream_ingest_each_raw_file_exactly_once(
    spark, tmp_path, store, zone_ids
):
    def write_raw_file(name, fare):
        building.write_parquet(
            tmp_path / "raw/Post2011" / name, [building.make_zoned_record(fare=fare)]
        )

    def run_batch_etl():
        run_etl(
            tmp_path / "raw",
            tmp_path / "stage",
            store,
            building.make_lookup_df(spark),
            None,
        )

    write_raw_file("a_2023-01.parquet", 1.0)
    run_batch_etl()
    write_raw_file("b_2023-02.parquet/part-0.parquet", 2.0)
    ingest_zoned_files(tmp_path / "raw/Post2011", store, zone_ids).awaitTermination()
    write_raw_file("b_2023-02.parquet/part-1.parquet", 3.0)
    run_batch_etl()

    assert_same_rows(store.trips().select("fare_amount"), [(1.0,), (2.0,), (3.0,)])


def test_streaming_and_batch_loads_share_ledger(spark, landing, store, zone_ids):
    stage = Stage(spark, landing)
    building.write_lines(landing / "batch.csv", building.staged_line(1))
    load_stage(stage, store, zone_ids)
    building.write_lines(landing / "stream.csv", *[building.staged_line(2)] * 2)
    building.write_lines(landing / "blank.csv", "")

    load_staged_files(stage, store, zone_ids).awaitTermination()

    assert load_stage(stage, store, zone_ids) == []
    assert store.trips().count() == 3
    assert_same_rows(
        store.ledger.read().select("stage_file", "loaded", "total_fare"),
        [
            ("stage/batch.csv", 1, 1.0),
            ("stage/stream.csv", 2, 4.0),
            ("stage/blank.csv", 0, None),
        ],
    )


def test_routes_are_counted_from_coordinates(spark, landing, warehouse):
    for name, routes in {
        "a": [(1, 2), (1, 3)],
        "b": [(1, 2), (2, 1), (None, 1)],
    }.items():
        records = [
            building.make_coordinate_record(ERA_2010, *route) for route in routes
        ]
        building.write_parquet(landing / f"{name}.parquet", records)
    raw_df = read_parquet_stream(spark, landing, ERA_2010.schema, 1).withColumn(
        "source_file", F.lit("feed")
    )
    zone_index = build_service_zone_index(
        building.make_shapes_df(spark), building.make_lookup_df(spark)
    )
    route_counts = MonthlyRouteCounts(warehouse)

    count_routes(route_counts, raw_df, ERA_2010, zone_index).awaitTermination()

    assert_same_rows(
        route_counts.read(), [(date(2010, 5, 1), 1, 2, 2), (date(2010, 5, 1), 2, 1, 1)]
    )

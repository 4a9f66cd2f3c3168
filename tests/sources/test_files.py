"""Tests for raw, staged and zone files. The corrupt files are synthetic test data."""

from __future__ import annotations

import json
from datetime import UTC

import pytest
from pyspark.sql import functions as F

from cabstand import schemas
from cabstand.errors import SchemaError
from cabstand.session import create_metadata_df
from cabstand.sources.eras import ERA_ZONED
from cabstand.sources.raw_files import RawFolder
from cabstand.sources.stage import SUCCESS_MARKER, ROWS_PER_FILE_SETTING, Stage
from cabstand.sources.zone_files import read_lookup_csv, read_shape_file
from tests.building import NAN, at, write_lines, write_parquet, make_zoned_record
from tests.comparing import assert_same_rows

_TIME = "2023-01-10 08:00:00"


def _make_staged_row(source_file, fare):
    return (source_file, 1.5, fare, None, 1, 2, _TIME, None)


def _create_staged_trips_df(spark, rows):
    return create_metadata_df(spark, rows, f"source_file string, {schemas.STAGED_TRIP}")


def test_raw_reader_handles_schema_drift_across_files(spark, tmp_path):
    pickup = at("2023-03-12 02:30")
    base_record = make_zoned_record(str(pickup), tip_amount=2.0, passenger_count=2.5)
    drifted_record = make_zoned_record(
        passenger_count=3, tpep_pickup_datetime=pickup.replace(tzinfo=UTC)
    )
    write_parquet(tmp_path / "a.parquet", [base_record])
    write_parquet(
        tmp_path / "deep/b c+%.parquet",
        [{k.upper(): v for k, v in drifted_record.items()}],
    )
    write_parquet(
        tmp_path / "parts.parquet/part-0.parquet", [base_record | {"extra": "x"}]
    )
    write_lines(tmp_path / "notes.txt", "not a trip")
    folder = RawFolder(spark, tmp_path)

    raw_df = folder.read(folder.files(), ERA_ZONED.schema)

    assert_same_rows(
        raw_df.select(
            "source_file", "tpep_pickup_datetime", "passenger_count", "tip_amount"
        ),
        [
            ("raw/a.parquet", pickup, 2.5, 2.0),
            ("raw/deep/b c+%.parquet", pickup, 3.0, None),
            ("raw/parts.parquet", pickup, 2.5, 2.0),
        ],
    )


def test_truncated_file_is_listed_without_schema(spark, tmp_path):
    write_parquet(tmp_path / "whole.parquet", [make_zoned_record()])
    (tmp_path / "cut.parquet").write_bytes(
        (tmp_path / "whole.parquet").read_bytes()[:200]
    )
    (tmp_path / "empty.parquet").touch()
    folder = RawFolder(spark, tmp_path)

    listing = folder.listing(folder.files()).collect()

    assert {row.file_path: row.footer_fields is None for row in listing} == {
        "raw/cut.parquet": True,
        "raw/empty.parquet": True,
        "raw/whole.parquet": False,
    }


def test_staged_files_respect_row_limit_and_round_trip(spark, configure, tmp_path):
    configure(ROWS_PER_FILE_SETTING, 2)
    fares = [None, NAN, -0.1, 1e300, 1 / 3]
    rows = [
        _make_staged_row(file, fare)
        for file in ("x/a.parquet", "y/a.parquet")
        for fare in fares
    ]
    stage = Stage(spark, tmp_path)
    sources = ["x/a.parquet", "y/a.parquet", "no trips.parquet"]

    folders = stage.write(_create_staged_trips_df(spark, rows).coalesce(1), sources)

    assert_same_rows(stage.read_trips(folders), rows)
    assert (
        max(len(file.read_text().splitlines()) for file in stage.paths(stage.files()))
        == 2
    )
    assert [(folders[source] / SUCCESS_MARKER).exists() for source in sources] == [
        True
    ] * 3
    assert stage.finished_by_others() == set()


def test_staging_logs_source_without_trips(spark, tmp_path, caplog):
    trips_df = _create_staged_trips_df(spark, [_make_staged_row("a.parquet", 1.0)])

    Stage(spark, tmp_path).write(trips_df, ["a.parquet", "b.parquet"])

    assert "no trips were staged from b.parquet" in caplog.messages


def test_restaging_source_overwrites_only_its_folder(spark, tmp_path):
    old_rows = [_make_staged_row("a.parquet", 1.0), _make_staged_row("b.parquet", 2.0)]
    folders = Stage(spark, tmp_path).write(
        _create_staged_trips_df(spark, old_rows), ["a.parquet", "b.parquet"]
    )
    new_rows = [_make_staged_row("a.parquet", 3.0)]
    stage = Stage(spark, tmp_path)

    stage.write(_create_staged_trips_df(spark, new_rows), ["a.parquet"])

    assert_same_rows(stage.read_trips(folders), new_rows + old_rows[1:])


def test_staging_rejects_trips_with_missing_column(spark, tmp_path):
    trips_df = _create_staged_trips_df(
        spark, [_make_staged_row("a.parquet", 1.0)]
    ).drop("trip_distance")

    with pytest.raises(SchemaError, match="trip_distance"):
        Stage(spark, tmp_path).write(trips_df, ["a.parquet"])

    assert not list(tmp_path.iterdir())


def test_stage_discards_only_files_it_wrote(spark, tmp_path):
    write_lines(tmp_path / "theirs/a.csv", "a line")
    stage = Stage(spark, tmp_path)
    stage.write(
        _create_staged_trips_df(spark, [_make_staged_row("ours.parquet", 1.0)]),
        ["ours.parquet"],
    )

    stage.discard(stage.folders())

    assert [file.stage_file for file in stage.files().collect()] == [
        "stage/theirs/a.csv"
    ]


def test_read_lines_spreads_large_files_across_tasks_when_sizes_are_skewed(
    spark, configure, tmp_path
):
    configure("spark.sql.files.minPartitionNum", 4)
    for i in range(100):
        write_lines(tmp_path / f"a/{i}.csv", *["x" * 99] * (30_000 if i < 4 else 1))
    stage = Stage(spark, tmp_path)

    large_file_row_count = F.count_if(F.col("size_bytes") > 100).alias("large")
    by_partition = stage.read_lines().groupBy(F.spark_partition_id())
    counts_df = by_partition.agg(F.count("*").alias("all"), large_file_row_count)

    assert counts_df.agg(F.sum("all"), F.max("large")).first() == (120_096, 30_000)


def test_read_lookup_csv_preserves_text_verbatim(spark, tmp_path):
    write_lines(
        tmp_path / "lookup.csv",
        "LocationID,Borough,Zone,service_zone",
        '1,NA,"Market, ""Old""",N/A',
        '2,,"", Größe ',
    )

    assert_same_rows(
        read_lookup_csv(spark, str(tmp_path / "lookup.csv")),
        [(1, "NA", 'Market, "Old"', "N/A"), (2, None, "", " Größe ")],
    )


@pytest.mark.parametrize("name", ["zones.geojson", "zones.geojsonl"])
def test_reads_geojson_with_mixed_geometry_types_and_property_casing(
    spark, tmp_path, name
):
    def make_feature(geometry_type, coordinates, **properties):
        return {
            "properties": properties,
            "geometry": {"type": geometry_type, "coordinates": coordinates},
        }

    polygon = [[[0.0, 0.0], [1.5, 0.0], [0.0, 2.0], [0.0, 0.0]]]
    features = [
        make_feature("Polygon", polygon, objectid=1, locationid=None),
        make_feature(
            "MultiPolygon", [polygon, polygon], OBJECTID="2", LocationID=7, extra=[1]
        ),
        make_feature("Point", [1, 2], objectid=3),
    ]
    documents = features if name.endswith("l") else [{"features": features}]
    write_lines(tmp_path / name, *map(json.dumps, documents))

    assert_same_rows(
        read_shape_file(spark, str(tmp_path / name)),
        [(1, None, [polygon]), (2, 7, [polygon, polygon]), (3, None, None)],
    )

"""End-to-end tests for the CLI commands, in typical workflow order."""

from __future__ import annotations

import pyarrow.parquet
import pytest

from cabstand.cli.main import main
from cabstand.cli.reports import STORE_REPORTS
from cabstand.functions.times import utc_now
from cabstand.sources.eras import ERA_2009
from tests import building
from tests.building import write_lines, write_parquet, make_zoned_record


def _run(base_dir, command, *path_options):
    """Run a CLI command, passing ``--<name> <base_dir>/<name>`` for each path option."""
    path_args = [
        arg for name in path_options for arg in (f"--{name}", str(base_dir / name))
    ]
    main([*command.split(), *path_args])


def _set_up_folder(base_dir):
    lookup_lines = [
        "id,borough,zone,service",
        *[",".join(map(str, row)) for row in building.LOOKUP_ROWS],
    ]
    shapes = [
        dict(zip(("objectid", "locationid", "wkt"), row))
        for row in building.CITY_SHAPES
    ]
    zoned_records = [
        make_zoned_record(trip_distance=float(miles)) for miles in range(2, 21)
    ]
    coordinate_records = [building.make_coordinate_record(ERA_2009, 1, 2)]
    write_lines(base_dir / "lookup", *lookup_lines)
    write_parquet(base_dir / "shapes", shapes)
    write_parquet(
        base_dir / "raw/Pre2011/yellow_tripdata_2009-05.parquet", coordinate_records
    )
    write_parquet(
        base_dir / "raw/Post2011/yellow_tripdata_2023-01.parquet", zoned_records
    )
    _run(base_dir, "setup", "store", "lookup")
    _run(base_dir, "etl", "store", "raw", "stage", "shapes")
    return base_dir


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    """Return a shared directory with a store of 20 trips. Tests must treat it as read-only."""
    return _set_up_folder(tmp_path_factory.mktemp("loaded"))


def _run_and_read_output(base_dir, command, output_path):
    _run(base_dir, f"{command} --output {output_path}", "store")
    return pyarrow.parquet.read_table(output_path).to_pylist()


def test_preview_prints_four_sections(loaded, capsys):
    _run(loaded, "preview", "store")

    assert {"location", "trip", "long_trip", "summary"} <= set(
        capsys.readouterr().out.splitlines()
    )


@pytest.mark.parametrize(
    ("options", "miles"),
    [
        ("", [19, 20]),
        ("--exact --percent 95", [20]),
        ("--days 2009-01-01 2009-12-31", []),
        ("--days 2023-01-10 2023-01-10", [20]),
    ],
)
def test_long_trips(loaded, tmp_path, options, miles):
    rows = _run_and_read_output(loaded, f"long-trips {options}", tmp_path / "out")

    assert sorted(row["trip_distance"] for row in rows) == miles


@pytest.mark.parametrize("name", STORE_REPORTS)
def test_store_report_prints_table(loaded, capsys, name):
    _run(loaded, f"report {name}", "store")

    assert capsys.readouterr().out.startswith("+-")


def test_sql_queries_store_tables(loaded, capsys):
    query = "SELECT zone_name, sum(num_trips) FROM pickup_location_daily_summary JOIN location"

    main(
        [
            "sql",
            f"{query} ON pulocationid = locationid GROUP BY 1",
            f"--store={loaded}/store",
        ]
    )

    assert "|Market|20|" in capsys.readouterr().out.replace(" ", "")


def test_registered_tables_are_external_and_complete(spark, loaded):
    for _ in range(2):
        _run(loaded, "register --database cabs", "store")

        assert spark.table("cabs.trip").count() == 20
        assert spark.table("cabs.trip_by_partition").count() == 20
        assert spark.table("cabs.trip_distance_daily").count() == 2
        spark.sql("DROP TABLE cabs.trip_by_partition")


def test_schema_prints_columns_and_sample_rows(loaded, capsys):
    _run(loaded, "schema pickup_location_daily_summary", "store")

    stdout = capsys.readouterr().out
    assert "avg_fare_amount: double" in stdout and "2023-01-10" in stdout


def test_load_database_loads_files_and_invokes_callback(loaded, tmp_path, capsys):
    write_lines(tmp_path / "stage/a.csv", building.staged_line(7.5))
    options = f"--module sqlite3 --connection {tmp_path}/db --stage {tmp_path}/stage"

    _run(loaded, f"load-database {options} --on-loaded builtins:print", "lookup")

    stdout = capsys.readouterr().out
    assert "stage/a.csv" in stdout and "|1|Market|1|0|7.5|" in stdout.replace(" ", "")


def test_plan_downloads_lists_only_missing_months(loaded, capsys):
    _run(loaded, "plan-downloads --first-month 2023-01 --last-month 2023-02", "raw")
    _run(loaded, "audit-schemas", "raw")

    stdout = capsys.readouterr().out
    assert "2023-02.parquet" in stdout and "2023-01.parquet" not in stdout


def test_daily_maintenance_workflow(spark, tmp_path):
    base_dir = _set_up_folder(tmp_path)
    write_lines(base_dir / "stage/manual/a.csv", *[building.staged_line(7)] * 2)
    _run(base_dir, "load", "store", "stage")
    write_lines(base_dir / "stage/manual/b.csv", building.staged_line(8))
    _run(base_dir, "watch-stage", "store", "stage")
    write_parquet(base_dir / "landing/a.parquet", [make_zoned_record(fare=9.0)])
    _run(base_dir, f"watch-raw --raw {base_dir}/landing", "store")

    for command in ("compact", "dedupe", "compress", "refresh", "refresh --rebuild"):
        _run(base_dir, command, "store")
    _run(base_dir, f"export --dates {utc_now():%Y-%m-%d}", "store", "outbox")
    _run(base_dir, "nightly", "store", "stage", "outbox")
    _run(base_dir, "dump", "store", "target")

    summary = _run_and_read_output(
        base_dir, "report zone-summary", base_dir / "summary"
    )
    assert [row["num_trips"] for row in summary] == [23]
    assert pyarrow.parquet.read_table(base_dir / "outbox/extracts").num_rows == 23
    assert pyarrow.parquet.read_table(base_dir / "target").num_rows == 23

    _run(base_dir, "delete --where fare_amount<9", "store")
    daily_counts = _run_and_read_output(
        base_dir,
        f"reconcile --records {base_dir}/outbox/extracts",
        base_dir / "differences",
    )
    assert [(row["matched_trips"], row["unmatched_trips"]) for row in daily_counts] == [
        (1, 0),
        (20, 2),
    ]

    _run(base_dir, "drop-trips", "store")
    assert (
        _run_and_read_output(base_dir, "report daily-summary", base_dir / "nothing")
        == []
    )


def test_snapshot_prints_job_result(spark, odd_dir, capsys):
    main(["snapshot", "zone_key_audit", "--data", odd_dir])

    assert "several_shapes" in capsys.readouterr().out


def test_missing_store_exits_with_error(spark, tmp_path):
    with pytest.raises(SystemExit, match="there is no store"):
        _run(tmp_path, "preview", "store")


def test_unknown_service_zone_exits_with_error(loaded):
    with pytest.raises(SystemExit, match="service zone 'Yelow'"):
        _run(loaded, "etl --service-zone Yelow", "store", "raw", "stage", "shapes")

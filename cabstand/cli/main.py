"""Parse CLI arguments, start Spark, run the command and output its result."""

from __future__ import annotations

import logging
from argparse import ArgumentParser
from collections.abc import Sequence
from datetime import date, datetime
from pkgutil import resolve_name
from typing import Any

from cabstand.cli import commands
from cabstand.cli.reports import SNAPSHOT_JOBS, STORE_REPORTS
from cabstand.errors import ConstraintError, SchemaError, SkippedFilesError
from cabstand.plans.ingest.catalog import FIRST_MONTH, LAST_MONTH
from cabstand.plans.ingest.staging import DEFAULT_BOUNDS
from cabstand.plans.zones.directory import CORE_SERVICE_ZONE
from cabstand.session import build_session


def month(text: str) -> date:
    """Parse ``yyyy-MM`` into the first day of that month."""
    return date.fromisoformat(f"{text}-01")


def setting(text: str) -> tuple[str, str]:
    """Parse ``key=value`` into a (key, value) pair."""
    key, value = text.split("=", 1)
    return key, value


def _option_parser(name: str, **kwargs: Any) -> ArgumentParser:
    """Build a single-argument parent parser that commands can share."""
    parser = ArgumentParser(add_help=False)
    parser.add_argument(name, **kwargs)
    return parser


def _path(name: str, help_text: str, required: bool = True) -> ArgumentParser:
    return _option_parser(
        f"--{name}", dest=f"{name}_path", required=required, help=help_text
    )


def _time_option(name: str, default: datetime) -> ArgumentParser:
    help_text = "included (default: %(default)s)"
    return _option_parser(
        name,
        type=datetime.fromisoformat,
        default=default,
        metavar="TIME",
        help=help_text,
    )


def _date_option(name: str, nargs: int | str, help_text: str) -> ArgumentParser:
    return _option_parser(
        name, type=date.fromisoformat, nargs=nargs, metavar="YYYY-MM-DD", help=help_text
    )


def _name_argument(choices: Sequence[str]) -> ArgumentParser:
    return _option_parser(
        "name", choices=choices, metavar="NAME", help="one of %(choices)s"
    )


_STORE_OPTION = _path("store", "the folder of the trip store")
_RAW_OPTION = _path("raw", "the folder with the raw Parquet files")
_STAGE_OPTION = _path("stage", "the folder for staged CSV files")
_PICKUP_BOUNDS_OPTIONS = _time_option(
    "--first-pickup", DEFAULT_BOUNDS.first
), _time_option("--last-pickup", DEFAULT_BOUNDS.last)
_INTERVAL_OPTION = _option_parser(
    "--every", metavar="INTERVAL", help="keep running, for example every '5 minutes'"
)
_LOOKUP_OPTION = _path("lookup", "the zone lookup, as CSV with a header")
_OUTBOX_OPTION = _path(
    "outbox", "the folder from which the downstream system takes its extracts"
)
_ON_LOADED_OPTION = _option_parser(
    "--on-loaded",
    type=resolve_name,
    metavar="MODULE:FUNCTION",
    help="your function that gets the paths of loaded staged files, to remove or archive them",
)
_TABLES = ("location", "trip", "pickup_location_daily_summary", "trip_distance_daily")
_INPUT_ERRORS = (
    ConstraintError,
    FileNotFoundError,
    SchemaError,
    SkippedFilesError,
    TimeoutError,
)
_OUTPUT_OPTIONS = (
    _option_parser(
        "--output", help="write the whole result as Parquet to this new folder"
    ),
    _option_parser(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to print without --output",
    ),
)

_COMMANDS = {
    commands.setup: [
        _STORE_OPTION,
        _LOOKUP_OPTION,
        _path("trips", "Parquet trips to start with", required=False),
        *_OUTPUT_OPTIONS,
    ],
    commands.plan_downloads: [
        _RAW_OPTION,
        _option_parser(
            "--first-month", type=month, default=FIRST_MONTH, metavar="YYYY-MM"
        ),
        _option_parser(
            "--last-month", type=month, default=LAST_MONTH, metavar="YYYY-MM"
        ),
        *_OUTPUT_OPTIONS,
    ],
    commands.audit_schemas: [_RAW_OPTION, *_OUTPUT_OPTIONS],
    commands.etl: [
        _STORE_OPTION,
        _RAW_OPTION,
        _STAGE_OPTION,
        _path(
            "shapes",
            "the zone outlines in EPSG:2263, as GeoJSON or as Parquet with WKT",
        ),
        *_PICKUP_BOUNDS_OPTIONS,
        _option_parser(
            "--service-zone",
            default=CORE_SERVICE_ZONE,
            help="where early trips must lie",
        ),
        _option_parser(
            "--allow-skipped",
            action="store_true",
            help="go on without unloadable raw files",
        ),
        _ON_LOADED_OPTION,
        *_OUTPUT_OPTIONS,
    ],
    commands.load: [_STORE_OPTION, _STAGE_OPTION, _ON_LOADED_OPTION, *_OUTPUT_OPTIONS],
    commands.load_database: [
        _option_parser(
            "--module", required=True, help="the DB-API module, such as sqlite3"
        ),
        _option_parser(
            "--connection", required=True, help="what that module's connect() takes"
        ),
        _LOOKUP_OPTION,
        _STAGE_OPTION,
        _option_parser(
            "--seconds-per-file",
            type=float,
            default=30.0,
            help="the limit for each try",
        ),
        _ON_LOADED_OPTION,
        *_OUTPUT_OPTIONS,
    ],
    commands.nightly: [
        _STORE_OPTION,
        _STAGE_OPTION,
        _OUTBOX_OPTION,
        _option_parser(
            "--inserted-at",
            type=datetime.fromisoformat,
            metavar="TIME",
            help="default: now",
        ),
        _ON_LOADED_OPTION,
        *_OUTPUT_OPTIONS,
    ],
    commands.watch_raw: [
        _STORE_OPTION,
        _RAW_OPTION,
        *_PICKUP_BOUNDS_OPTIONS,
        _INTERVAL_OPTION,
    ],
    commands.watch_stage: [_STORE_OPTION, _STAGE_OPTION, _INTERVAL_OPTION],
    commands.refresh: [
        _STORE_OPTION,
        _option_parser("--rebuild", action="store_true", help="all days instead"),
    ],
    commands.preview: [_STORE_OPTION],
    commands.schema: [_name_argument(_TABLES), _STORE_OPTION],
    commands.long_trips: [
        _STORE_OPTION,
        _option_parser(
            "--percent", type=int, choices=range(1, 100), default=90, metavar="1..99"
        ),
        _option_parser(
            "--exact",
            action="store_true",
            help="count the trips instead of using sketches",
        ),
        _date_option("--days", 2, "the first and last pickup day to consider"),
        *_OUTPUT_OPTIONS,
    ],
    commands.report: [
        _name_argument(list(STORE_REPORTS)),
        _STORE_OPTION,
        *_OUTPUT_OPTIONS,
    ],
    commands.sql: [_option_parser("query"), _STORE_OPTION, *_OUTPUT_OPTIONS],
    commands.register: [_STORE_OPTION, _option_parser("--database", required=True)],
    commands.export: [
        _STORE_OPTION,
        _OUTBOX_OPTION,
        _date_option("--dates", "+", "insertion dates (default: yesterday)"),
        *_OUTPUT_OPTIONS,
    ],
    commands.reconcile: [
        _STORE_OPTION,
        _path("records", "what that system holds, as Parquet"),
        *_OUTPUT_OPTIONS,
    ],
    commands.dump: [_STORE_OPTION, _path("target", "a new folder")],
    commands.compact: [_STORE_OPTION],
    commands.compress: [
        _STORE_OPTION,
        _option_parser(
            "--unsettled-too", action="store_true", help="also the newest partitions"
        ),
        _option_parser(
            "--merge",
            action="store_true",
            help="sort late trips in with compressed ones",
        ),
        *_OUTPUT_OPTIONS,
    ],
    commands.replace_month: [
        _STORE_OPTION,
        _option_parser("--month", type=month, required=True, metavar="YYYY-MM"),
        _path("trips", "the month's trips, as Parquet"),
    ],
    commands.dedupe: [_STORE_OPTION],
    commands.delete: [
        _STORE_OPTION,
        _option_parser("--where", required=True, metavar="CONDITION"),
        *_OUTPUT_OPTIONS,
    ],
    commands.drop_trips: [_STORE_OPTION],
    commands.snapshot: [
        _name_argument(list(SNAPSHOT_JOBS)),
        _path("data", "the folder with one <name>.parquet per table"),
        *_OUTPUT_OPTIONS,
    ],
}


def build_parser() -> ArgumentParser:
    """Build the CLI parser. Each option's ``dest`` matches a parameter of its command handler."""
    parser = ArgumentParser(
        prog="cabstand", description="Load, keep and analyse cab trips."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names one"
    )
    parser.add_argument(
        "--conf", type=setting, action="append", default=[], metavar="KEY=VALUE"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, options in _COMMANDS.items():
        name = command.__name__.replace("_", "-")
        help_text = command.__doc__
        subparser = subparsers.add_parser(
            name, parents=options, help=help_text, description=help_text
        )
        subparser.set_defaults(command=command)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. On invalid input, exit with an error message instead of a stack trace."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cabstand").setLevel(logging.INFO)
    spark = build_session(options.pop("master"), dict(options.pop("conf")))
    output_path = options.pop("output", None)
    rows_to_show = options.pop("show", None)
    try:
        result = options.pop("command")(spark, **options)
    except _INPUT_ERRORS as error:
        raise SystemExit(f"cabstand: {error}") from error
    if output_path:
        result.write.parquet(output_path)
    elif result is not None:
        result.show(rows_to_show, truncate=False)

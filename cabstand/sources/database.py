"""A relational database sink for trips that works with any Python DB-API driver.

Spark's JDBC writer commits once per task, so task retries can insert duplicates. This sink is
idempotent: each file's trips are committed together with a ``trip_receipt`` row, and files that
already have one are skipped.
"""

from __future__ import annotations

import sys
import threading
import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass
from functools import partial
from importlib import import_module
from itertools import batched, chain
from typing import Any

import pyarrow
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cabstand.schemas import MAX_LOCATION_TEXT, TIME_COLUMNS, TRIP_COLUMNS

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BulkWriter = Callable[[Any, str, pyarrow.RecordBatch], object]

# The lowest per-statement bind parameter limit among common databases.
_VALUES_PER_INSERT = 999
_ROWS_PER_FETCH = 10_000
_FETCHED_TRIP_SCHEMA = (
    "trip_distance double, fare_amount double, passenger_count int, pulocationid bigint, "
    "dolocationid bigint, pickup_datetime string, dropoff_datetime string"
)
_LOCATION_TEXT_TYPE = f"VARCHAR({MAX_LOCATION_TEXT})"
_TABLE_DEFINITIONS = {
    "location": (
        "locationid BIGINT NOT NULL PRIMARY KEY, "
        f"borough {_LOCATION_TEXT_TYPE}, zone_name {_LOCATION_TEXT_TYPE}, service_zone {_LOCATION_TEXT_TYPE}"
    ),
    "trip": (
        "trip_distance DOUBLE PRECISION, fare_amount DOUBLE PRECISION, passenger_count INTEGER, "
        "pulocationid BIGINT, dolocationid BIGINT, "
        "pickup_datetime TIMESTAMP NOT NULL, dropoff_datetime TIMESTAMP NOT NULL, "
        "FOREIGN KEY (pulocationid) REFERENCES location (locationid), "
        "FOREIGN KEY (dolocationid) REFERENCES location (locationid)"
    ),
    "trip_receipt": "stage_file VARCHAR(700) PRIMARY KEY, rows_loaded BIGINT NOT NULL",
}


@contextmanager
def _enforce_timeout(connection: Any, seconds: float) -> Iterator[Callable[[], None]]:
    """Cancel the running statement after ``seconds``, if the driver supports it.

    Yields a deadline check to call between statements.
    """
    deadline = time.monotonic() + seconds

    def check_deadline() -> None:
        if time.monotonic() >= deadline:
            raise TimeoutError(f"not loaded within {seconds} seconds")

    cancel = getattr(connection, "cancel", None) or getattr(
        connection, "interrupt", lambda: None
    )
    timer = threading.Timer(seconds, cancel)
    timer.start()
    try:
        yield check_deadline
    finally:
        timer.cancel()


@dataclass(frozen=True)
class Database:
    """A database client and its connection settings, for use in Spark tasks.

    ``connect`` opens a connection, which is initialized with ``session_statements``.
    ``placeholder`` is the driver's bind parameter marker. A file load that exceeds
    ``seconds_per_file`` or raises one of ``timeout_errors`` is rolled back and can be retried.

    The optional ``bulk_writer(cursor, table, batch)`` writes Arrow batches using the database's
    native bulk load protocol. Multi-row inserts are used by default.

    ``range_key`` is a non-null integer expression used to range-partition reads of the trip table.
    A row number works best; the default is portable across databases.
    """

    connect: Callable[[], Any]
    placeholder: str = "?"
    timeout_errors: tuple[type[Exception], ...] = ()
    seconds_per_file: float = 30.0
    session_statements: tuple[str, ...] = ()
    bulk_writer: BulkWriter | None = None
    range_key: str = "coalesce(pulocationid, 0)"

    @classmethod
    def of(cls, module_name: str, dsn: str, seconds_per_file: float = 30.0) -> Database:
        """Create a client from a DB-API module name and the connection string ``dsn``."""
        module = import_module(module_name)
        connect = partial(module.connect, dsn)
        statements = ()
        key = cls.range_key
        if module_name == "sqlite3":
            connect = partial(
                connect, timeout=seconds_per_file, isolation_level="IMMEDIATE"
            )
            statements = ("PRAGMA foreign_keys = ON",)
            key = "rowid"
        placeholder = "?" if module.paramstyle == "qmark" else "%s"
        errors = (module.OperationalError,)
        return cls(
            connect, placeholder, errors, seconds_per_file, statements, range_key=key
        )

    def create_tables(self) -> None:
        """Create the location, trip and receipt tables if they do not exist."""
        with self._transaction() as (_, cursor):
            for name, columns in _TABLE_DEFINITIONS.items():
                self._run(cursor, f"CREATE TABLE IF NOT EXISTS {name} ({columns})")

    def add_locations(self, locations: DataFrame) -> None:
        """Insert locations that are not yet in the database, in a single transaction."""
        with self._transaction() as (_, cursor):
            self._run(cursor, "SELECT locationid FROM location")
            existing = {zone_id for (zone_id,) in cursor.fetchall()}
            rows = (
                row
                for row in locations.toLocalIterator()
                if row.locationid not in existing
            )
            self._insert(cursor, "location", locations.columns, rows)

    def select(self, query: str) -> list[tuple]:
        """Run ``query`` and fetch all rows. Intended for small result sets."""
        with self._transaction() as (_, cursor):
            self._run(cursor, query)
            return cursor.fetchall()

    def read_trips(self, spark: SparkSession, num_partitions: int) -> DataFrame:
        """Read the trip table in parallel, streaming one ``range_key`` range per partition."""
        key = self.range_key
        schema = StructType.fromDDL(_FETCHED_TRIP_SCHEMA)
        min_key, max_key = (
            self.select(f"SELECT {agg}({key}) FROM trip")[0][0] or 0
            for agg in ("min", "max")
        )
        stride = (max_key - min_key) // num_partitions + 1
        query = (
            f"SELECT {', '.join(schema.names)} FROM trip WHERE {key} BETWEEN ? AND ?"
        )
        arrow_schema = to_arrow_schema(schema)

        def read_partition(
            batches: Iterator[pyarrow.RecordBatch],
        ) -> Iterator[pyarrow.RecordBatch]:
            for partition_id in chain.from_iterable(
                batch["id"].to_pylist() for batch in batches
            ):
                start = min_key + partition_id * stride
                with self._transaction() as (_, cursor):
                    self._run(cursor, query, start, min(start + stride - 1, max_key))
                    while rows := cursor.fetchmany(_ROWS_PER_FETCH):
                        columns = dict(zip(arrow_schema.names, zip(*rows), strict=True))
                        columns |= {
                            name: list(map(str, columns[name])) for name in TIME_COLUMNS
                        }
                        yield pyarrow.RecordBatch.from_pydict(columns, arrow_schema)

        return (
            spark.range(num_partitions, numPartitions=num_partitions)
            .mapInArrow(read_partition, schema)
            .withColumns(
                {name: F.col(name).cast("timestamp_ntz") for name in TIME_COLUMNS}
            )
        )

    def load(self, lines: DataFrame) -> DataFrame:
        """Insert the ``lines`` flagged as ``loadable``, using one transaction per ``stage_file``.

        Rows are streamed in batches, so files can be any size. The load is lazy and runs when the
        result is evaluated. The result has each file's ``rows_loaded``; on failure that is null
        and ``problem`` holds the error, such as a timeout.
        """

        def load_group(
            key: tuple[pyarrow.Scalar, ...], batches: Iterator[pyarrow.RecordBatch]
        ) -> Iterator[pyarrow.RecordBatch]:
            rows_loaded = error_message = None
            try:
                rows_loaded = self._load_file(key[0].as_py(), batches)
            except (TimeoutError, FileExistsError, *self.timeout_errors) as error:
                error_message = repr(error)
            yield pyarrow.record_batch(
                {
                    "stage_file": [key[0]],
                    "rows_loaded": pyarrow.array([rows_loaded], pyarrow.int64()),
                    "problem": pyarrow.array([error_message], pyarrow.string()),
                }
            )

        return (
            lines.withColumns(
                {name: F.col(name).cast("string") for name in TIME_COLUMNS}
            )
            .groupBy("stage_file")
            .applyInArrow(
                load_group, "stage_file string, rows_loaded bigint, problem string"
            )
        )

    def _load_file(self, name: str, batches: Iterator[pyarrow.RecordBatch]) -> int:
        write_batch = self.bulk_writer or self._insert_batch
        with self._transaction() as (connection, cursor):
            self._run(
                cursor,
                "SELECT rows_loaded FROM trip_receipt WHERE stage_file = ?",
                name,
            )
            if receipt := cursor.fetchone():
                if sum(batch["loadable"].true_count for batch in batches) != receipt[0]:
                    raise FileExistsError("other trips were loaded under this name")
                return receipt[0]
            # Insert the receipt first so its primary key blocks concurrent loads of the same file.
            self._run(cursor, "INSERT INTO trip_receipt VALUES (?, 0)", name)
            rows_loaded = 0
            with _enforce_timeout(connection, self.seconds_per_file) as check_deadline:
                for batch in batches:
                    trips = batch.filter(batch["loadable"]).select(TRIP_COLUMNS)
                    write_batch(cursor, "trip", trips)
                    rows_loaded += len(trips)
                    check_deadline()
            update_sql = "UPDATE trip_receipt SET rows_loaded = ? WHERE stage_file = ?"
            self._run(cursor, update_sql, rows_loaded, name)
            return rows_loaded

    def _insert_batch(
        self, cursor: Any, table: str, batch: pyarrow.RecordBatch
    ) -> None:
        self._insert(
            cursor, table, batch.column_names, zip(*batch.to_pydict().values())
        )

    def _insert(
        self, cursor: Any, table: str, columns: Sequence[str], rows: Iterator[Sequence]
    ) -> None:
        row_placeholders = f"({', '.join('?' * len(columns))})"
        for batch in batched(rows, _VALUES_PER_INSERT // len(columns)):
            values_clause = ", ".join([row_placeholders] * len(batch))
            statement = (
                f"INSERT INTO {table} ({', '.join(columns)}) VALUES {values_clause}"
            )
            self._run(cursor, statement, *chain.from_iterable(batch))

    def _run(self, cursor: Any, statement: str, *params: object) -> None:
        cursor.execute(statement.replace("?", self.placeholder), params)

    @contextmanager
    def _transaction(self) -> Iterator[tuple[Any, Any]]:
        # Closing the connection rolls back any uncommitted changes.
        with closing(self.connect()) as connection:
            cursor = connection.cursor()
            for statement in self.session_statements:
                cursor.execute(statement)
            yield connection, cursor
            connection.commit()

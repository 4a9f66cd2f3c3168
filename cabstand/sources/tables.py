"""Parquet tables with an explicit schema and optional Hive-style partitioning."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from copy import copy
from datetime import date, datetime
from typing import Literal, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cabstand.errors import ConstraintError, SchemaError
from cabstand.functions.times import day_of, month_of, is_on_dates, wall_clock
from cabstand.session import get_parallelism, create_metadata_df
from cabstand.sources.paths import ListingEntry, StorePath, parallel_map
from cabstand.sources.warehouse import Transaction, MetadataValue, Warehouse

Grain = Literal["month", "day"]

GRAIN_SETTING = "spark.cabstand.tripGrain"

_PARTITION_COLUMNS = {"month": "pickup_month", "day": "pickup_date"}


def require_fields(df: DataFrame, schema: str | StructType) -> None:
    """Raise ``SchemaError`` listing any ``schema`` fields missing or mistyped in ``df``."""
    expected_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    actual_types = dict(df.dtypes)
    missing = [
        f
        for f in expected_schema
        if actual_types.get(f.name) != f.dataType.simpleString()
    ]
    if missing:
        names = ", ".join(field.simpleString() for field in missing)
        raise SchemaError(f"missing fields {names}; found {df.schema.simpleString()}")


def collect_distinct_dates(df: DataFrame, date_column: Column) -> list[date]:
    """Collect sorted, distinct non-null dates. Result size is bounded by the date range."""
    return sorted(
        row[0] for row in df.select(date_column).dropna().distinct().collect()
    )


def filter_by_days(df: DataFrame, time_column: str, days: list[date]) -> DataFrame:
    """Filter ``df`` to ``days``, pruning partitions if it comes from a :class:`PickupTable`."""
    for grain, partition_column in _PARTITION_COLUMNS.items():
        if partition_column in df.columns:
            df = df.filter(
                is_on_dates(partition_column, _to_partition_dates(days, grain))
            )
    return df.filter(is_on_dates(time_column, days))


def _to_partition_dates(days: Iterable[date], grain: Grain) -> list[date]:
    return sorted({day.replace(day=1) if grain == "month" else day for day in days})


def _schema_metadata(warehouse: Warehouse, name: str) -> MetadataValue:
    return MetadataValue(warehouse, f"{name}/_schema")


class Table:
    """A warehouse table. ``partition_by``, if set, must be the last column of ``schema``."""

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: str,
        partition_by: str | None = None,
    ) -> None:
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.name = name
        self.folder = warehouse.root / name
        self.schema = StructType.fromDDL(schema)
        self.partition_by = partition_by
        self._sort_by: Sequence[Column | str] = ()
        self._compression = "snappy"

    def written_as(
        self, compression: str, sort_by: Sequence[Column | str] = ()
    ) -> Self:
        """Return a copy that writes with the given codec and sort order within partitions."""
        table = copy(self)
        table._compression = compression
        table._sort_by = sort_by
        return table

    def create(self) -> None:
        """Create the table if it does not exist; raise if it exists with a different schema."""
        schema_metadata = _schema_metadata(self.warehouse, self.name)
        stored_ddl = schema_metadata.read()
        if stored_ddl is None:
            with self.warehouse.change() as txn:
                schema_metadata.write(txn, self.schema.toDDL())
        elif StructType.fromDDL(stored_ddl) != self.schema:
            raise SchemaError(
                f"{self.folder} exists as ({stored_ddl}), not ({self.schema.toDDL()})"
            )

    def register(self, name: str) -> None:
        """Register the table and its current partitions in Spark's catalog as an external table."""
        partition_clause = (
            f"PARTITIONED BY ({self.partition_by})" if self.partition_by else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({self.schema.toDDL()}) "
            f"USING parquet {partition_clause} LOCATION {self.folder.quoted}"
        )
        if self.partition_by:
            self.spark.catalog.recoverPartitions(name)
        self.spark.catalog.refreshTable(name)

    def publish_view(self, name: str, columns: Sequence[str]) -> None:
        """Create a view of the SQL expressions in ``columns`` that relists files on every query."""
        # The view also reads a zero-row file, which supplies the schema while the table is empty.
        placeholder = Table(self.warehouse, f"blank/{self.name}", self.schema.toDDL())
        if not placeholder.folder.entries():
            with self.warehouse.change() as txn:
                placeholder.append(
                    txn, create_metadata_df(self.spark, [], self.schema.toDDL())
                )
        folder_glob = (
            f"{self.name}/{self.partition_by}=*" if self.partition_by else self.name
        )
        path_glob = f"{self.warehouse.root.literal}/{{{placeholder.name},{folder_glob}}}".replace(
            "`", "``"
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {name} AS SELECT {', '.join(columns)} FROM parquet.`{path_glob}`"
        )

    def data_files(
        self, partitions: Iterable[object] | None = None
    ) -> list[ListingEntry]:
        """List the data files in the given partitions (default: all)."""
        listings = parallel_map(StorePath.files, self._folders(partitions))
        return [entry for listing in listings for entry in listing]

    def file_listing(self) -> DataFrame:
        """List the ``relative_path`` and ``size_bytes`` of all data files using Spark."""
        self.warehouse.recover()
        return self.folder.listing().select("relative_path", "size_bytes")

    def partition_of(self, file: StorePath) -> str:
        """Return a data file's partition value as a string."""
        return file.parent.name.partition("=")[2]

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the given partitions (default: all) without listing files in any others."""
        return self.read_paths(self._folders(partitions))

    def read_paths(self, paths: Sequence[StorePath]) -> DataFrame:
        """Read specific files or folders of the table."""
        reader = self.spark.read.schema(self.schema)
        if paths:
            reader = reader.option("basePath", self.folder.uri)
        return reader.parquet(*[path.literal for path in paths])

    def read_draft(self, staging_path: StorePath) -> DataFrame:
        """Read the rows staged by an append. Valid only until its transaction commits."""
        return self.spark.read.schema(self.schema).parquet(staging_path.literal)

    def append(self, txn: Transaction, df: DataFrame) -> StorePath:
        """Append ``df``, repartitioned to balance file sizes, and return its staging folder."""
        return self.append_as_distributed(txn, self.arrange(df))

    def arrange(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` so each task writes few partitions and skewed ones span many tasks."""
        return self._arrange(self._conform(df))

    def append_as_distributed(self, txn: Transaction, df: DataFrame) -> StorePath:
        """Like :meth:`append`, but without a shuffle: write one file per task and partition."""
        return self._write(txn, df)

    def rewrite(
        self, txn: Transaction, files: Iterable[StorePath], df: DataFrame
    ) -> None:
        """Replace ``files`` with ``df``, which must hold the same rows in a new layout."""
        self._write(txn, df)
        for file in files:
            txn.supersede(file)

    def _write(self, txn: Transaction, df: DataFrame) -> StorePath:
        df = self._conform(df)
        partition_columns = [self.partition_by] if self.partition_by else []
        if self._sort_by:
            # The writer sorts by the partition column and only preserves orderings led by it.
            df = df.sortWithinPartitions(*partition_columns, *self._sort_by)
        staging_path = txn.new_draft()
        df.write.parquet(
            staging_path.uri,
            partitionBy=partition_columns or None,
            compression=self._compression,
        )
        txn.add(staging_path, self.folder)
        return staging_path

    def clear(
        self, txn: Transaction, partitions: Iterable[object] | None = None
    ) -> None:
        """Truncate the given partitions (default: the whole table)."""
        for entry in self.data_files(partitions):
            txn.supersede(entry.path)

    def replace(
        self,
        txn: Transaction,
        df: DataFrame,
        partitions: Sequence[object] | None = None,
    ) -> None:
        """Overwrite the given partitions (default: the whole table) with ``df``.

        ``df`` may be derived from the table itself. Target partitions with no new rows are emptied.
        """
        self.clear(txn, partitions)
        staging_path = self.append(txn, df)
        if partitions is not None:
            unexpected = {
                entry.path.name for entry in staging_path.entries()
            } - self._folder_names(partitions)
            if unexpected:
                raise ConstraintError(
                    f"rows lie outside the replaced partitions: {sorted(unexpected)}"
                )

    def _conform(self, df: DataFrame) -> DataFrame:
        require_fields(df, self.schema)
        return df.select(self.schema.names)

    def _arrange(self, df: DataFrame) -> DataFrame:
        if not self.partition_by:
            return df.hint("rebalance")
        if not self._sort_by:
            return df.hint("rebalance", self.partition_by)
        # Break ties by input partition ID so that even duplicate rows can be split across tasks.
        return (
            df.withColumn("_origin", F.spark_partition_id())
            .repartitionByRange(self.partition_by, *self._sort_by, "_origin")
            .drop("_origin")
        )

    def _folder_names(self, partitions: Iterable[object]) -> set[str]:
        return {f"{self.partition_by}={value}" for value in partitions}

    def _folders(self, partitions: Iterable[object] | None) -> list[StorePath]:
        self.warehouse.recover()
        if partitions is None:
            return [self.folder] if self.folder.exists() else []
        names = self._folder_names(partitions)
        return [
            entry.path for entry in self.folder.entries() if entry.path.name in names
        ]


class PickupTable(Table):
    """A table partitioned by the month or day of ``time_column``.

    Use monthly partitions for rollups and moderate volumes, and daily partitions once a day of
    trips spans several files. The grain defaults to the ``spark.cabstand.tripGrain`` setting.
    An existing table keeps its grain.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: str,
        time_column: str = "pickup_datetime",
        grain: Grain | None = None,
    ) -> None:
        requested_grain = grain or warehouse.spark.conf.get(GRAIN_SETTING, "month")
        self.grain = self._stored_grain(warehouse, name) or requested_grain
        self._time_column = time_column
        partition_column = _PARTITION_COLUMNS[self.grain]
        super().__init__(
            warehouse, name, f"{schema}, {partition_column} date", partition_column
        )

    @staticmethod
    def _stored_grain(warehouse: Warehouse, name: str) -> Grain | None:
        stored_ddl = _schema_metadata(warehouse, name).read()
        if stored_ddl:
            columns = StructType.fromDDL(stored_ddl).names[-1:]
        else:
            columns = [
                e.path.name.partition("=")[0] for e in (warehouse.root / name).entries()
            ]
        return next(
            (grain for grain, c in _PARTITION_COLUMNS.items() if c in columns), None
        )

    def with_partition(self, df: DataFrame) -> DataFrame:
        """Add the partition column."""
        truncate_to_grain = month_of if self.grain == "month" else day_of
        return df.withColumn(self.partition_by, truncate_to_grain(self._time_column))

    def partitions_holding(self, days: Iterable[date]) -> list[date]:
        """Return the partition values that cover ``days``."""
        return _to_partition_dates(days, self.grain)

    def read_days(self, days: list[date]) -> DataFrame:
        """Read the rows for the given days."""
        return self.read(self.partitions_holding(days)).filter(
            is_on_dates(self._time_column, days)
        )

    def read_period(self, start: datetime, end: datetime) -> DataFrame:
        """Read the rows between ``start`` and ``end``, inclusive."""
        days = map(date.fromordinal, range(start.toordinal(), end.toordinal() + 1))
        in_period = F.col(self._time_column).between(wall_clock(start), wall_clock(end))
        return self.read(self.partitions_holding(days)).filter(in_period)

    def replace_days(self, txn: Transaction, df: DataFrame, days: list[date]) -> None:
        """Overwrite ``days`` with ``df``, preserving other days in the same monthly partitions."""
        if not days:
            return
        partitions = self.partitions_holding(days)
        df = self._conform(df)
        if self.grain == "month":
            df = df.unionByName(
                self.read(partitions).filter(~is_on_dates(self._time_column, days))
            )
        self.replace(txn, df, partitions)

    def _conform(self, df: DataFrame) -> DataFrame:
        return super()._conform(self.with_partition(df))


class SmallPickupTable(PickupTable):
    """A table that writes one file per partition, for data bounded by day and zone counts."""

    def _arrange(self, df: DataFrame) -> DataFrame:
        # Size-based rebalancing would leave a single task writing all files sequentially.
        return df.repartition(get_parallelism(self.spark), self.partition_by)

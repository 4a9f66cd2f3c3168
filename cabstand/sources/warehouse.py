"""Crash-safe transactions over a folder of tables, using staged writes and a commit manifest.

Spark's built-in append duplicates rows when a job is retried, and its overwrite loses rows when a
job fails midway. Jobs therefore write to a staging folder hidden from readers, save a manifest of
file moves, and only then move the files. A failure before the manifest is saved leaves the tables
unchanged; after that, the next reader or writer completes the moves. Tables remain plain Parquet.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

from cabstand.functions.times import utc_now
from cabstand.sources.paths import Location, StorePath, move_all


class Transaction:
    """The files that one job adds to and removes from a warehouse's tables."""

    def __init__(self, root: StorePath, name: str) -> None:
        self._root = root
        self._replaced = root / "_replaced" / name
        self.drafts = root / "_drafts" / uuid4().hex
        self.moves: dict[str, str] = {}

    def new_draft(self) -> StorePath:
        """Return a unique staging path."""
        return self.drafts / uuid4().hex

    def add(self, source: StorePath, target: StorePath) -> None:
        """Register a staged file or folder to move on commit. File names must never be reused."""
        self.moves[source.relative_to(self._root)] = target.relative_to(self._root)

    def supersede(self, file: StorePath) -> None:
        """Mark a file for removal. It is archived under ``_replaced`` to allow rollback."""
        self.add(file, self._replaced / file.relative_to(self._root))


class Warehouse:
    """A folder of tables with multi-table transactions. Assumes a single writer at a time."""

    def __init__(self, spark: SparkSession, location: Location) -> None:
        self.spark = spark
        self.root = StorePath.at(spark, location)
        self._pending = self.root / "_pending"
        self._published = self.root / "_published"

    @contextmanager
    def change(self, name: str | None = None) -> Iterator[Transaction]:
        """Open a transaction that commits all writes in the block, or none if the block raises."""
        self.recover()
        name = name or f"{utc_now():%Y%m%dT%H%M%S}-{uuid4().hex}"
        txn = Transaction(self.root, name)
        yield txn
        if txn.moves:
            manifest = txn.new_draft()
            manifest.write_text(json.dumps(txn.moves))
            self._pending.make_folder()
            manifest.move_to(self._pending / f"{name}.json")
            self.recover()
        txn.drafts.remove()

    def has_published(self, name: str) -> bool:
        """Return whether the named transaction has committed, so a retried job can skip it."""
        self.recover()
        return (self._published / f"{name}.json").exists()

    def reclaimable(self) -> list[StorePath]:
        """List the folders no reader needs: superseded files and staged output of failed jobs."""
        self.recover()
        folders = (self.root / "_replaced", self.root / "_drafts")
        return [entry.path for folder in folders for entry in folder.entries()]

    def recover(self) -> None:
        """Complete pending commits. This is idempotent because file names are never reused."""
        for entry in self._pending.entries():
            moves = json.loads(entry.path.read_text())
            move_all(
                {
                    self.root / source: self.root / target
                    for source, target in moves.items()
                }
            )
            self._published.make_folder()
            entry.path.move_to(self._published / entry.path.name)


class MetadataValue:
    """A string committed together with the tables it describes."""

    def __init__(self, warehouse: Warehouse, name: str) -> None:
        self._warehouse = warehouse
        self._folder = warehouse.root / name

    def read(self) -> str | None:
        """Return the committed value, or ``None`` if unset."""
        self._warehouse.recover()
        return next((entry.path.read_text() for entry in self._folder.entries()), None)

    def write(self, txn: Transaction, value: str) -> None:
        """Overwrite the value as part of ``txn``."""
        for entry in self._folder.entries():
            txn.supersede(entry.path)
        staging_path = txn.new_draft()
        staging_path.write_text(value)
        txn.add(staging_path, self._folder / staging_path.name)


class MetadataSet:
    """A set of short strings committed together with the tables it describes."""

    def __init__(self, warehouse: Warehouse, name: str) -> None:
        self._warehouse = warehouse
        self._folder = warehouse.root / name
        self._note = MetadataValue(warehouse, name)

    def read(self) -> set[str]:
        """Read committed values from all files, as two adds in one transaction leave two files."""
        self._warehouse.recover()
        contents = (entry.path.read_text() for entry in self._folder.entries())
        return {line for text in contents for line in text.split("\n")}

    def add(self, txn: Transaction, values: Iterable[str]) -> None:
        """Add ``values`` as part of ``txn``."""
        existing = self.read()
        if new_values := set(values) - existing:
            self._note.write(txn, "\n".join(sorted(existing | new_values)))

    def clear(self, txn: Transaction) -> None:
        """Remove all values as part of ``txn``."""
        for entry in self._folder.entries():
            txn.supersede(entry.path)

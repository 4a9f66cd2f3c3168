"""Shared streaming helpers: file sources, triggers and exactly-once micro-batch processing.

Every job takes a trigger interval, ``every``. By default a job processes the available data and
stops, which suits scheduled runs; with an interval such as ``"5 minutes"`` it keeps running.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cabstand.sources.paths import Location, StorePath
from cabstand.sources.warehouse import Transaction, Warehouse

FILES_PER_BATCH = 10_000


def read_parquet_stream(
    spark: SparkSession,
    folder: Location,
    schema: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files recursively from ``folder`` as they arrive, oldest first."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(
        StorePath.at(spark, folder).literal,
        recursiveFileLookup=True,
        pathGlobFilter="*.parquet",
    )


def create_checkpointed_writer(
    stream: DataFrame, checkpoint_path: StorePath, every: str | None
) -> DataStreamWriter:
    """Create a stream writer that checkpoints to and resumes from ``checkpoint_path``."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint_path.uri)
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )


def apply_each_batch(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[Transaction, DataFrame], object],
    every: str | None = None,
    after_batch: Callable[[], object] | None = None,
) -> StreamingQuery:
    """Run ``process_batch`` in one transaction per micro-batch, then call ``after_batch``.

    Spark replays the last batch after a failure. Transactions are named by batch ID, so committed
    batches are skipped. The checkpoint is stored inside the warehouse so that it cannot outlive
    the commit records.
    """

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        if not warehouse.has_published(f"{name}-{batch_id}"):
            with warehouse.change(f"{name}-{batch_id}") as txn:
                process_batch(txn, batch_df)
        if after_batch:
            after_batch()

    writer = create_checkpointed_writer(
        stream, warehouse.root / "_streams" / name, every
    )
    return writer.foreachBatch(process_batch_once).start()

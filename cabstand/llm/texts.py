"""Apply Python functions to full texts inside Spark tasks, in chunks of a few megabytes."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cabstand.llm.corpus import text_or_empty

_CHUNK_BYTES = 2 * 1024 * 1024
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

BatchFunction = Callable[[list[bytes]], Iterable[tuple]]


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    chunk_ids = np.cumsum(pc.binary_length(batch["text"]).to_numpy()) // _CHUNK_BYTES
    chunk_starts = np.unique(chunk_ids, return_index=True)[1]
    for start, end in pairwise([*chunk_starts, len(batch)]):
        yield batch.slice(start, end - start)


def _release_memory() -> None:
    """Release freed memory to the OS, since Spark keeps idle Python workers alive."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def map_text_batches(
    df: DataFrame, func_factory: Callable[[], BatchFunction], schema: str
) -> DataFrame:
    """Replace the ``text`` column with the fields of ``schema``; other columns pass through.

    Each task calls ``func_factory`` to create its own batch function, which takes a list of UTF-8
    texts (nulls become empty) and returns one tuple per text. If the session has no explicit byte
    limit for Arrow batches, a small one is set, because Spark's default suits short rows.
    """
    if df.sparkSession.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        df.sparkSession.conf.set(_ARROW_BATCH_BYTES_KEY, _CHUNK_BYTES * 7 // 8)
    passthrough_schema = df.drop("text").schema
    added_schema = StructType.fromDDL(schema)
    arrow_types = to_arrow_schema(added_schema).types
    output_names = passthrough_schema.names + added_schema.names

    def process_chunk(func: BatchFunction, chunk: pa.RecordBatch) -> pa.RecordBatch:
        fields = zip(*func(chunk["text"].to_pylist()), strict=True)
        columns = [pa.array(*field) for field in zip(fields, arrow_types, strict=True)]
        return pa.RecordBatch.from_arrays(chunk.columns[:-1] + columns, output_names)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from map(
            partial(process_chunk, func_factory()),
            chain.from_iterable(map(_split_batch, batches)),
        )
        _release_memory()

    texts_df = df.select(
        *passthrough_schema.names, text_or_empty().cast("binary").alias("text")
    )
    return texts_df.mapInArrow(
        process_partition, StructType(passthrough_schema.fields + added_schema.fields)
    )


def map_texts(df: DataFrame, func: Callable[[bytes], tuple], schema: str) -> DataFrame:
    """Like :func:`map_text_batches`, but apply ``func`` to one text at a time."""
    return map_text_batches(df, lambda: partial(map, func), schema)

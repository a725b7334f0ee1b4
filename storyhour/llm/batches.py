"""Helpers for applying Python functions to Arrow batches in size-bounded chunks.

Spark splits batches mainly by row count, and processing text can take fifty times its size in
memory. Splitting again by bytes keeps worker memory stable even when row lengths are skewed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any, TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

CHUNK_BYTES = 1 << 21

Record = dict[str, Any]
Values = TypeVar("Values", pa.Array, pa.RecordBatch)


def iter_chunks(values: Values) -> Iterator[Values]:
    """Yield consecutive slices, each either a single row or at most ``CHUNK_BYTES`` in size."""
    if len(values) > 1 and values.nbytes > CHUNK_BYTES:
        yield from iter_chunks(values[: len(values) // 2])
        yield from iter_chunks(values[len(values) // 2 :])
    elif len(values):
        yield values


def map_chunks(
    column: Column, return_type: str, func: Callable[[pa.Array], pa.Array]
) -> Column:
    """Apply a vectorized ``func`` to each chunk of a column, producing ``return_type`` values."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_chunks(batch))

    return arrow_udf(process_batches, return_type)(column)


def map_values(column: Column, return_type: str, func: Callable[[Any], Any]) -> Column:
    """Apply ``func`` to each value of a column, producing ``return_type`` values."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))
    return map_chunks(
        column,
        return_type,
        lambda chunk: pa.array(map(func, chunk.to_pylist()), arrow_type),
    )


def map_records(
    df: DataFrame, schema: str, func: Callable[[Iterator[Record]], Iterable[Record]]
) -> DataFrame:
    """Stream each partition through ``func`` as dictionaries, with bounded buffering."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for record in func(records(batches)):
            buffer.append(record)
            buffer_size += sum(
                len(v) if isinstance(v, str | bytes) else 8 for v in record.values()
            )
            if buffer_size >= CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffer_size = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def records(batches: Iterable[pa.RecordBatch]) -> Iterator[Record]:
    """Yield each row of the record batches as a dictionary."""
    for batch in batches:
        for chunk in iter_chunks(batch):
            yield from chunk.to_pylist()

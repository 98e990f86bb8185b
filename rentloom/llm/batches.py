"""Helpers for running NumPy code over a DataFrame's text column in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from rentloom.shipping import ship_package

Batches = Iterator[pa.RecordBatch]

# Intermediate arrays use roughly 50x the memory of the input chunk.
CHUNK_BYTES = 1 << 20


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Ship this package to the executors and apply ``func`` with ``mapInArrow``."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def annotate(
    docs: DataFrame,
    compute: Callable[[pa.Array], Mapping[str, Sequence]],
    columns_ddl: str,
) -> DataFrame:
    """Add the columns in ``columns_ddl`` by applying ``compute`` to arrays of non-null text.

    Produces one output row per input row, without a shuffle.
    """
    added_schema = StructType.fromDDL(columns_ddl)
    docs = docs.drop(*added_schema.names).withColumn(
        "text", F.col("text").cast("string")
    )
    text_index = docs.columns.index("text")
    # Use positional column names, since the originals may contain dots or duplicates.
    fields = [*docs.schema, *added_schema]
    schema = StructType(
        [StructField(f"c{i}", field.dataType) for i, field in enumerate(fields)]
    )
    arrow_types = {field.name: to_arrow_type(field.dataType) for field in added_schema}

    def annotate_partition(batches: Batches) -> Batches:
        for chunk in chunks(batches, text_index):
            results = compute(chunk.column(text_index).fill_null(""))
            arrays = [
                pa.array(results[name], data_type)
                for name, data_type in arrow_types.items()
            ]
            yield pa.record_batch([*chunk.columns, *arrays], names=schema.names)

    positional_df = docs.toDF(*schema.names[: len(docs.columns)])
    return map_batches(positional_df, annotate_partition, schema).toDF(
        *docs.columns, *added_schema.names
    )


def chunks(
    batches: Iterable[pa.RecordBatch],
    column: int | str = "text",
    size: int = CHUNK_BYTES,
) -> Batches:
    """Yield batch slices with at most ``size`` bytes in ``column``, or a single oversized row."""
    for batch in batches:
        lengths = pc.binary_length(batch.column(column)).fill_null(0).to_numpy()
        for row_slice in bounded_slices(lengths, size):
            yield batch[row_slice]


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose ``sizes`` sum to at most ``limit``, or one oversized item."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the prefix sums of ``lengths``: each item's start offset, followed by the total."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment ``offsets``."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the 64-bit sum of each segment. The last offset must equal ``len(values)``."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def string_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of non-null ``strings``, along with their offsets."""
    if not len(strings):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of :func:`string_bytes`."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)

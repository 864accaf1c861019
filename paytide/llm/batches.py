"""Helpers for running NumPy and Arrow code on size-bounded batches in Spark tasks."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paytide.runtime import new_scratch_path
from paytide.sources import files

Batches = Iterable[pa.RecordBatch]

# Arrays derived from a text batch use tens of times as much memory as the batch itself.
BATCH_BYTES = 4 * 1024 * 1024

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE = Path(__file__).parents[1]
_contexts_with_package: WeakSet[SparkContext] = WeakSet()
_package_upload_lock = threading.Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Make this library importable on the executors, unless it was submitted as an archive.

    Also lowers the Arrow batch size unless the session already sets it, because Spark's
    default uses about 100 MB of off-heap memory per core.
    """
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, str(BATCH_BYTES))
    sc = spark.sparkContext
    with _package_upload_lock:
        if sc in _contexts_with_package or not _PACKAGE.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in _PACKAGE.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(_PACKAGE.parent)), module.read_bytes()
                )
        zip_path = f"{new_scratch_path(spark, 'library')}.zip"
        files.write_bytes(spark, zip_path, buffer.getvalue())
        sc.addPyFile(files.qualify_path(spark, zip_path))
        _contexts_with_package.add(sc)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, making this library importable on the executors."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(func, schema)


def with_arrow_columns(
    df: DataFrame,
    func: Callable[..., Iterable[pa.Array | np.ndarray]],
    *input_cols: Column,
    batch_bytes: int = BATCH_BYTES // 4,
    **output_types: str,
) -> DataFrame:
    """Add or replace the columns named in ``output_types`` with the arrays ``func`` returns.

    ``func`` receives one array per input column. The first must be a string or list column, and
    is passed in chunks of about ``batch_bytes``.
    """
    prepare_workers(df.sparkSession)
    names = list(output_types)

    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in slice_by_size(_value_sizes(batch.field(0)), batch_bytes):
                yield pa.StructArray.from_arrays(
                    list(func(*batch[chunk].flatten())), names
                )
        pa.default_memory_pool().release_unused()

    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in output_types.items()
    )
    input_struct = F.struct(
        *(col.alias(f"input_{i}") for i, col in enumerate(input_cols))
    )
    output_struct = F.arrow_udf(apply_in_chunks, schema)(input_struct)
    return df.withColumns({name: output_struct[name] for name in names})


def split_text_batches(
    batches: Batches, max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each one's ``text`` exceeds ``max_bytes`` by at most one row."""
    for batch in batches:
        for chunk in slice_by_size(_value_sizes(batch["text"]), max_bytes):
            yield batch[chunk]
    # Python workers are reused across tasks and would otherwise retain Arrow's freed memory.
    pa.default_memory_pool().release_unused()


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Return consecutive slices whose total size exceeds ``max_size`` by at most one item."""
    starts = find_run_starts(lengths_to_offsets(sizes)[:-1] // max_size)
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)]))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the first index and every index where any of the equal-length arrays changes value."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_run_start)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values and per-row lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def list_lengths(lists: pa.Array) -> np.ndarray:
    """Return the length of each list, or 0 for a null."""
    return pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)


def split_lists(lists: pa.Array) -> list[np.ndarray]:
    """Split a numeric list column into one NumPy array per row."""
    values = pc.list_flatten(lists).to_numpy()
    return [
        values[start:end]
        for start, end in pairwise(lengths_to_offsets(list_lengths(lists)).tolist())
    ]


def _value_sizes(column: pa.Array) -> np.ndarray:
    if pa.types.is_list(column.type):
        return list_lengths(column) * column.type.value_type.byte_width
    return pc.binary_length(column).fill_null(0).to_numpy()

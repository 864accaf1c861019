"""Size checks for broadcast joins.

A table is broadcast only if it is known to have at most ``spark.paytide.broadcastRows`` rows and
``spark.paytide.broadcastBytes`` bytes. These session settings affect only the query plan, never
the results.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, DataType, StringType, StructType

BROADCAST_ROWS_SETTING = "spark.paytide.broadcastRows"
BROADCAST_BYTES_SETTING = "spark.paytide.broadcastBytes"

_DEFAULT_BROADCAST_ROWS = 500_000
_DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024
# Fixed size of each field in a row, excluding variable-width data.
_SLOT_BYTES = 8


def fits_broadcast(df: DataFrame, max_rows: int | None = None) -> bool:
    """Return whether ``df`` is within the broadcast row and byte limits.

    Measuring takes one scan, which is skipped if all columns are fixed-width and the caller
    provides an upper bound, ``max_rows``.
    """
    conf = df.sparkSession.conf
    row_limit = int(conf.get(BROADCAST_ROWS_SETTING, str(_DEFAULT_BROADCAST_ROWS)))
    byte_limit = int(conf.get(BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES)))
    is_disabled = conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-")
    if is_disabled or (max_rows or 0) > row_limit:
        return False
    columns = ((F.col(f"`{field.name}`"), field.dataType) for field in df.schema)
    variable_sizes = [
        size for column in columns for size in _variable_width_sizes(*column)
    ]
    n_rows, n_bytes = max_rows, 0
    if variable_sizes or max_rows is None:
        n_rows, n_bytes = df.agg(
            F.count("*"), F.sum(sum(variable_sizes, F.lit(0)))
        ).first()
    n_bytes = (n_bytes or 0) + n_rows * len(df.columns) * _SLOT_BYTES
    return n_rows <= row_limit and n_bytes <= byte_limit


def _variable_width_sizes(value: Column, data_type: DataType) -> Iterator[Column]:
    """Yield the byte length of each variable-width field. Arrays and maps are measured as JSON."""
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _variable_width_sizes(value[field.name], field.dataType)
    elif isinstance(data_type, StringType | BinaryType):
        yield F.zeroifnull(F.octet_length(value))
    elif not isinstance(data_type, AtomicType):
        yield F.zeroifnull(F.octet_length(F.to_json(value)))

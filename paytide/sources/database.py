"""JDBC reader for tables in the operational database."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from paytide.functions.fields import from_external
from paytide.schemas import Table

_SERIAL_COLUMN = "id"


@dataclass(frozen=True)
class Database:
    """A JDBC source whose tables use the external names in ``schemas`` and have a serial ``id``.

    Tables are read in parallel, range-partitioned on ``id`` into ``connections`` partitions.
    Serial ids are dense, so partitions stay balanced even if the data is skewed by client or day.
    """

    spark: SparkSession
    url: str
    connections: int = 16
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, table: Table) -> DataFrame:
        """Read the table's current rows, mapped to internal column names and types."""
        bounds_expr = f"MIN({_SERIAL_COLUMN}) lo, MAX({_SERIAL_COLUMN}) hi"
        bounds_query = f"SELECT {bounds_expr} FROM {table.external_name}"
        min_id, max_id = (
            bound or 0 for bound in self._reader().load(query=bounds_query).first()
        )
        df = self._reader().load(
            dbtable=table.external_name,
            partitionColumn=_SERIAL_COLUMN,
            lowerBound=min_id,
            upperBound=max_id,
            numPartitions=self.connections,
        )
        # Exclude rows inserted after the bounds query so that task retries read the same rows.
        return df.filter(df[_SERIAL_COLUMN] <= max_id).select(
            *from_external(table.fields)
        )

    def _reader(self) -> DataFrameReader:
        defaults = {"url": self.url, "preferTimestampNTZ": "true", "fetchsize": "10000"}
        return self.spark.read.format("jdbc").options(**{**defaults, **self.options})

"""Expressions derived from table schemas: constraint checks and external column name mapping."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from paytide.functions.times import format_iso
from paytide.schemas import TIMESTAMP, Field


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, in a form that supports predicate pushdown."""
    return reduce(operator.or_, conditions, F.lit(False))


def has_null_required_field(fields: Iterable[Field]) -> Column:
    """Return whether any required column is null."""
    return any_of(F.col(field.name).isNull() for field in fields if field.required)


def exceeds_max_length(fields: Iterable[Field]) -> Column:
    """Return whether any string column exceeds its maximum length in code points."""
    return any_of(
        F.length(field.name) > field.max_length for field in fields if field.max_length
    )


def first_failure_reason(**failures: Column) -> Column:
    """Return the name of the first failure condition that is true, or null if none is."""
    return F.coalesce(*(F.when(failed, name) for name, failed in failures.items()))


def all_failure_reasons(**failures: Column) -> Column:
    """Return an array of the names of all failure conditions that are true."""
    return F.array_compact(
        F.array(*(F.when(failed, name) for name, failed in failures.items()))
    )


def to_external(fields: Iterable[Field]) -> list[Column]:
    """Alias columns to their external names, formatting timestamps as ISO strings."""

    def get_column(field: Field) -> Column:
        return (
            format_iso(F.col(field.name))
            if field.type == TIMESTAMP
            else F.col(field.name)
        )

    return [get_column(field).alias(field.external_name) for field in fields]


def from_external(
    fields: Iterable[Field], record: Column | None = None
) -> list[Column]:
    """Map external columns, or the fields of a ``record`` struct, to internal names and types."""

    def get_column(field: Field) -> Column:
        return (
            F.col(field.external_name)
            if record is None
            else record[field.external_name]
        )

    return [get_column(field).cast(field.type).alias(field.name) for field in fields]


def external_ddl(fields: Iterable[Field]) -> str:
    """Return the DDL schema for reading data written with ``to_external``."""
    return ", ".join(f"`{field.external_name}` {field.type}" for field in fields)


def external_names(fields: Iterable[Field]) -> dict[str, str]:
    """Map each internal column name to its external name."""
    return {field.name: field.external_name for field in fields}

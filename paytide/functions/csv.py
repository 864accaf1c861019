"""Strict CSV parsing that validates each line independently.

``from_csv`` accepts malformed quoting and lets some characters leak into the next row's fields.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytide.operators.rows import compute_once

# Matches a field and its trailing comma. Doubled quotes are matched as adjacent quoted segments.
_FIELD_PATTERN = r'((?:"[^"]*+")++|[^",]*+),'


def with_parsed_fields(lines: DataFrame, names: Sequence[str]) -> DataFrame:
    """Parse ``line_text`` into a ``written`` struct with the given field names.

    Empty fields become null. The struct is null if the quoting or the field count is invalid.
    """
    line, fields = F.col("line_text"), F.col("fields")
    terminated_line = F.concat(line, F.lit(","))
    tokens = F.when(~line.contains('"'), F.split(line, ",")).when(
        terminated_line.rlike(rf"\A(?:{_FIELD_PATTERN}){{{len(names)}}}\z"),
        F.regexp_extract_all(terminated_line, F.lit(_FIELD_PATTERN)),
    )
    values = (
        _unquote(F.get(fields, index)).alias(name) for index, name in enumerate(names)
    )
    record = F.when(F.array_size(fields) == len(names), F.struct(*values))
    tokenized_df = compute_once(lines, lines.columns, fields=tokens)
    return compute_once(tokenized_df, lines.columns, written=record)


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(
        ~field.isin("", '""'), F.when(field.startswith('"'), unquoted).otherwise(field)
    )

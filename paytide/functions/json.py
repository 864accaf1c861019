"""Strict JSON parsing that distinguishes missing keys from nulls and keeps numbers verbatim."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}
# Captures the text up to the next unquoted number, then that number, unless it is in key position.
_NEXT_NUMBER_PATTERN = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?!\s*+:)"
)


def parse_object(text: Column, keys: Sequence[str], number_key: str) -> Column:
    """Parse ``keys`` into a struct of strings, or null unless ``text`` is one strict JSON object.

    Non-string values are returned as JSON text, with all numbers preserved verbatim.
    The ``is_number`` field indicates whether ``number_key`` holds an unquoted number.

    ``from_json`` reformats numbers and ignores content after the first value. Both workarounds use
    the input's digest as a marker, since the input cannot contain it. Numbers are prefixed with the
    marker and quoted, and the input is parsed in an array between two sentinels holding the marker.
    """
    fields_ddl = ", ".join(f"`{key}` string" for key in [*keys, "_seal"])
    schema = f"items array<struct<{fields_ddl}>>, damage string"

    def parse(marker: Column) -> Column:
        quoted = F.regexp_replace(
            text, _NEXT_NUMBER_PATTERN, F.concat(F.lit('$1"'), marker, F.lit('$2"'))
        )
        sentinel = F.concat(F.lit('{"_seal":"'), marker, F.lit('"}'))
        wrapped = F.concat(
            F.lit('{"items":['),
            F.concat_ws(",", sentinel, quoted, sentinel),
            F.lit("]}"),
        )
        return _bind_once(
            F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS),
            lambda parsed: unwrap(parsed, marker),
        )

    def unwrap(parsed: Column, marker: Column) -> Column:
        body = F.get(parsed["items"], 1)
        markers = parsed["items"]["_seal"]
        has_sentinels = (F.get(markers, 0) == marker) & (F.get(markers, 2) == marker)
        nested_number_pattern = F.concat(F.lit('"'), marker, F.lit('([^"]*)"'))

        def strip_marker(value: Column) -> Column:
            return (
                F.when(~value.contains(marker), value)
                .when(value.startswith(marker), F.replace(value, marker))
                .otherwise(F.regexp_replace(value, nested_number_pattern, "$1"))
            )

        is_number = body[number_key].startswith(marker).alias("is_number")
        values = F.struct(
            *(strip_marker(body[key]).alias(key) for key in keys), is_number
        )
        return F.when(
            parsed["damage"].isNull() & has_sentinels & body.isNotNull(), values
        )

    return _bind_once(F.md5(text), parse)


def is_key_missing(text: Column, parsed: Column, key: str) -> Column:
    """Return whether ``key`` is absent. Reparses ``text`` only if the parsed value is null."""
    has_key = F.array_contains(F.json_object_keys(text), key)
    return F.when(parsed[key].isNotNull(), False).otherwise(~has_key)


def to_object(*columns: Column) -> Column:
    """Serialize named columns as a JSON object, preserving their order and including nulls."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often it is referenced."""
    return F.transform(F.array(value), func)[0]

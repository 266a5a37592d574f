"""JSON parsing and serialization for string columns."""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    lit,
    map_from_arrays,
    regexp_extract_all,
    schema_of_variant,
    struct,
    substring_index,
    to_json,
    try_element_at,
    when,
)

from millrace.schemas import Schema

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
MICROSECOND_TIMESTAMP_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}

# Matches the next object in concatenated JSON. String literals are consumed whole. A closing brace
# ends a nested object if and only if it is followed by a comma or another closing brace or bracket.
NEXT_OBJECT_PATTERN = (
    r'(?s)\G\s*+(\{(?:[^"}]++|"(?:[^"\\]++|\\.)*+"|\}(?=\s*+[,}\]]))*+\})'
)


def is_json_object(text: Column) -> Column:
    """Check whether the entire string is exactly one well-formed JSON object.

    `from_json` stops after the first value and tolerates syntax errors in requested fields. To
    validate strictly, wrap the input in an array followed by a sentinel and request only the
    sentinel: the parser reaches it only if everything before it is valid. The sentinel's field
    name is randomized per query plan, so producers cannot spoof it.
    """
    sentinel = f"end_{secrets.token_hex(8)}"
    json_array = concat(lit("["), text, lit(f',{{"{sentinel}":true}}]'))
    parsed = from_json(
        json_array, f"array<struct<{sentinel}: boolean>>", STRICT_JSON_OPTIONS
    )
    sentinel_is_second = parsed[sentinel].eqNullSafe(array(lit(None), lit(True)))
    return text.rlike(r"\A\s*\{") & sentinel_is_second


def parse_object(text: Column, schema: Schema) -> Column:
    """Parse a string into a struct, returning null unless it is one complete JSON object.

    Missing fields and type mismatches become null without affecting the other fields.
    """
    return when(is_json_object(text), from_json(text, schema, STRICT_JSON_OPTIONS))


def adjacent_objects(text: Column) -> Column:
    """Split concatenated JSON objects into an array of strings.

    If the input is truncated, the last element may be incomplete; `parse_object` detects this.
    """
    return regexp_extract_all(text, lit(NEXT_OBJECT_PATTERN), 1)


def json_type(value: Column) -> Column:
    """Return the JSON type name of a variant value."""
    spark_type = substring_index(schema_of_variant(value), "<", 1)
    spark_to_json = {
        "STRING": "string",
        "BOOLEAN": "boolean",
        "VOID": "null",
        "ARRAY": "array",
        "OBJECT": "object",
    }
    type_map = map_from_arrays(
        lit(list(spark_to_json)), lit(list(spark_to_json.values()))
    )
    return coalesce(try_element_at(type_map, spark_type), lit("number"))


def compact_json(*fields: Column | str, exact_times: bool = False) -> Column:
    """Serialize fields to a JSON object in the given order, omitting nulls.

    Timestamps are truncated to milliseconds unless `exact_times` is set.
    """
    options = {
        "ignoreNullFields": "true",
        **(MICROSECOND_TIMESTAMP_OPTIONS if exact_times else {}),
    }
    return to_json(struct(*fields), options)

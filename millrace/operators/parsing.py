"""Steps that parse a string column into typed columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    col,
    concat,
    concat_ws,
    explode_outer,
    from_csv,
    json_object_keys,
    lit,
    map_filter,
    nullif,
    octet_length,
    regexp_extract,
    struct,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from millrace.errors import InvalidJob, require_list
from millrace.functions.json_text import is_json_object, parse_object
from millrace.functions.text import preserve_bom, quoted, strict_cast
from millrace.options import Options, find_option, merge_options
from millrace.schemas import Schema, as_struct

PARSED = "_parsed"
MALFORMED = "_misshapen"
# Spark's CSV parser fails the whole task if a line has more fields than this.
MAX_CSV_FIELDS = 20_480


def with_column_no_inline(rows: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add a column whose expression Spark will not inline into downstream filters.

    Predicate pushdown normally causes a computed column to be evaluated again in the filter.
    Wrapping the expression in a generator prevents this.
    """
    return rows.withColumn(name, explode_outer(array(expression)))


def split_csv(line: Column, schema: StructType, options: Options) -> Column:
    """Apply `from_csv`, truncating lines that may exceed the field limit to one extra field."""
    options = merge_options(options)
    separator = find_option(options, "sep", find_option(options, "delimiter", ","))
    separator, quote, escape = (
        "".join(f"\\x{{{ord(character):x}}}" for character in text or "\0")
        for text in (
            separator.replace("\\t", "\t"),
            find_option(options, "quote", '"'),
            find_option(options, "escape", "\\"),
        )
    )
    field_pattern = (
        f"(?:{quote}(?:{escape}{quote}|[^{quote}])*+{quote})?+(?:(?!{separator}).)*+"
    )
    prefix_pattern = (
        f"(?s)\\A{field_pattern}(?:{separator}{field_pattern}){{0,{len(schema)}}}+"
    )
    may_exceed_limit = octet_length(line) >= MAX_CSV_FIELDS - 1
    truncated_line = when(
        may_exceed_limit, regexp_extract(line, prefix_pattern, 0)
    ).otherwise(line)
    return from_csv(preserve_bom(truncated_line), schema.toDDL(), options)


@dataclass(frozen=True)
class FlattenJson:
    """Parse the JSON object in `column` and add the schema's top-level fields as columns.

    Rows that do not contain exactly one valid JSON object are dropped. If `flag_column` is set,
    they are kept instead, with null fields and the flag set to false.
    """

    schema: Schema
    column: str = "value"
    flag_column: str | None = None

    def __call__(self, rows: DataFrame) -> DataFrame:
        schema = as_struct(self.schema)
        parsed = col(PARSED)
        rows = with_column_no_inline(
            rows, PARSED, parse_object(col(quoted(self.column)), schema)
        )
        columns = {name: parsed[name] for name in schema.names}
        if self.flag_column:
            columns[self.flag_column] = parsed.isNotNull()
        else:
            rows = rows.filter(parsed.isNotNull())
        return rows.withColumns(columns).drop(PARSED)


@dataclass(frozen=True)
class MergeIntoJson:
    """Merge the columns in `fields` into the JSON object in `column`. No schema is required.

    Existing keys with the same name (case-sensitive) are overwritten. If no keys conflict, the
    existing content is preserved verbatim. Anything other than one valid JSON object becomes null.
    """

    fields: Sequence[str]
    column: str = "value"

    def __post_init__(self):
        require_list(self.fields, "the fields to merge")
        if not self.fields:
            raise InvalidJob("a merge step needs at least one field")

    def __call__(self, rows: DataFrame) -> DataFrame:
        raw_json = col(quoted(self.column))
        members = try_variant_get(try_parse_json(raw_json), "$", "map<string, variant>")
        filtered_json = to_json(
            map_filter(members, lambda key, _: ~key.isin(*self.fields))
        )
        has_conflict = arrays_overlap(
            json_object_keys(raw_json), lit(list(self.fields))
        )
        base_json = when(has_conflict, filtered_json).otherwise(raw_json)
        added_json = to_json(
            struct(*map(quoted, self.fields)), {"ignoreNullFields": "false"}
        )
        bodies = (
            regexp_extract(obj, r"(?s)\{\s*+(.*)\}", 1)
            for obj in (base_json, added_json)
        )
        merged_body = concat_ws(",", *(nullif(body, lit("")) for body in bodies))
        merged_json = when(
            is_json_object(raw_json), concat(lit("{"), merged_body, lit("}"))
        )
        return with_column_no_inline(rows, self.column, merged_json)


@dataclass(frozen=True)
class CheckCsv:
    """Parse the CSV line in `column` into typed columns and validate it against the schema.

    `reason_column` is 'field_count' for too few or too many fields, 'bad_<name>' for the first
    non-null field that cannot be cast to its type, and null for a valid line.
    """

    schema: Schema
    column: str = "value"
    options: Options = field(default_factory=dict)
    reason_column: str = "reason"

    def __call__(self, rows: DataFrame) -> DataFrame:
        schema = as_struct(self.schema)
        raw_fields = col(PARSED)
        # Read every field as a string so that only a wrong field count marks a line as malformed.
        string_schema = StructType(
            [StructField(n, StringType()) for n in [*schema.names, MALFORMED]]
        )
        options = merge_options(
            self.options, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": MALFORMED}
        )
        parsed = split_csv(col(quoted(self.column)), string_schema, options)

        typed_values = {
            f.name: strict_cast(raw_fields[f.name], f.dataType) for f in schema
        }
        reason = when(raw_fields[MALFORMED].isNotNull(), "field_count")
        for name, value in typed_values.items():
            reason = reason.when(
                raw_fields[name].isNotNull() & value.isNull(), f"bad_{name}"
            )
        parsed_df = with_column_no_inline(rows, PARSED, parsed)
        return parsed_df.withColumns({**typed_values, self.reason_column: reason}).drop(
            PARSED
        )

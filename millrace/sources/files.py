"""File source that reads from a directory or glob pattern."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StringType, StructField, StructType

from millrace.errors import InvalidJob
from millrace.functions.text import is_blank, is_exact_numeric_type, quoted, strict_cast
from millrace.operators.parsing import FlattenJson, split_csv, with_column_no_inline
from millrace.options import Options, find_option, merge_options
from millrace.schemas import Schema, as_struct
from millrace.sources.base import ReadContext, Source
from millrace.storage import Storage

UNTYPED_FORMATS = ("csv", "json")
TEXT_SCHEMA = "value string"
# CSV options and their defaults. Overriding any of them rules out parsing each line independently.
WHOLE_FILE_OPTIONS = {
    "header": "false",
    "multiLine": "false",
    "comment": "",
    "encoding": "utf-8",
    "charset": "utf-8",
    "mode": "permissive",
}
# In that case Spark's CSV reader does the parsing, with this limit on fields per line.
WIDE_LINE_OPTIONS = {"maxColumns": 1_000_000}


@dataclass(frozen=True)
class FileSource(Source):
    """Read files in any format Spark supports. `options` are passed to the reader.

    CSV and JSON require a `schema` or the `inferSchema` option. An inferred schema, including one
    read from Parquet or ORC files, is taken from the files present on the job's first start and
    reused on restarts.

    With `strict`, a JSON line yields a row of nulls unless it is exactly one well-formed object,
    and a CSV number is null unless it is a plain numeric literal. By contrast, Spark's readers
    accept trailing text after the object and parse '1,5' as 15. Set `columnNameOfCorruptRecord` to
    keep malformed JSON lines. Unless one of `WHOLE_FILE_OPTIONS` is overridden, strict mode yields
    a row for every non-blank CSV line, regardless of its field count.
    """

    path: str
    format: str
    schema: Schema | None = None
    options: Options = field(default_factory=dict)
    strict: bool = False

    def __post_init__(self):
        if self.format.lower() in (*UNTYPED_FORMATS, "text"):
            object.__setattr__(self, "format", self.format.lower())
        should_infer = (
            find_option(self.options, "inferSchema", "false").lower() == "true"
        )
        if self.format in UNTYPED_FORMATS and not (self.schema or should_infer):
            raise InvalidJob(
                f"the {self.format} files at {self.path} need a schema, or the option inferSchema"
            )

    def read(self, context: ReadContext) -> DataFrame:
        schema = self._schema(context)
        if self.strict and self.format == "json":
            return self._load_whole_objects(context, schema)
        if self.strict and self.format == "csv":
            return self._load_plain_numbers(context, schema)
        return self._load(context, self.format, schema)

    def _schema(self, context: ReadContext) -> StructType:
        if self.schema or self.format == "text":
            return as_struct(self.schema or TEXT_SCHEMA)

        def infer_schema() -> dict:
            reader = context.spark.read.format(self.format).options(
                **merge_options(self.options)
            )
            return reader.load(self.path).schema.jsonValue()

        return StructType.fromJson(context.pins.value("schema", infer_schema))

    def _load(
        self, context: ReadContext, file_format: str, schema: Schema
    ) -> DataFrame:
        storage, path = Storage(context.spark), self.path
        if context.streaming and storage.is_file(path):
            # Spark cannot stream from a single file path, so use a glob matching only that file.
            folder, slash, name = path.rpartition("/")
            path = f"{folder}{slash}{{{name}}}"
        elif not context.streaming and not storage.matches_anything(path):
            path = []
        options = merge_options(
            WIDE_LINE_OPTIONS if file_format == "csv" else {}, self.options
        )
        reader = context.reader.format(file_format).options(**options)
        return reader.schema(schema).load(path)

    def _load_lines(self, context: ReadContext) -> DataFrame:
        return self._load(context, "text", "_line string").filter(
            ~is_blank(col("_line"))
        )

    def _load_every_record(self, context: ReadContext, schema: StructType) -> DataFrame:
        defaults = WHOLE_FILE_OPTIONS.items()
        if any(
            find_option(self.options, name, value).lower() != value
            for name, value in defaults
        ):
            return self._load(context, "csv", schema)
        fields = split_csv(col("_line"), schema, self.options)
        return with_column_no_inline(
            self._load_lines(context), "_fields", fields
        ).select("_fields.*")

    def _load_whole_objects(
        self, context: ReadContext, schema: StructType
    ) -> DataFrame:
        flatten = FlattenJson(schema, "_line", flag_column="_readable")
        parsed_df = self._load_lines(context).transform(flatten)
        if corrupt_col := find_option(self.options, "columnNameOfCorruptRecord"):
            parsed_df = parsed_df.withColumn(
                corrupt_col, expr("IF(_readable, NULL, _line)")
            )
        return parsed_df.drop("_line", "_readable")

    def _load_plain_numbers(
        self, context: ReadContext, schema: StructType
    ) -> DataFrame:
        numeric_types = {
            f.name: f.dataType for f in schema if is_exact_numeric_type(f.dataType)
        }
        raw_fields = [
            StructField(f.name, StringType()) if f.name in numeric_types else f
            for f in schema
        ]
        return self._load_every_record(context, StructType(raw_fields)).withColumns(
            {
                name: strict_cast(col(quoted(name)), dtype)
                for name, dtype in numeric_types.items()
            }
        )

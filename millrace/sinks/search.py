"""Search index sink that writes to Elasticsearch or to bulk request files."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    lit,
    raise_error,
    struct,
    substring_index,
)

from millrace.errors import InvalidJob
from millrace.functions.json_text import compact_json
from millrace.functions.text import quoted
from millrace.options import Options, parse_folder_address, merge_options
from millrace.schemas import Schema
from millrace.sinks.base import APPEND, Sink
from millrace.sinks.files import FileSink
from millrace.streaming.batches import Batch

CONNECTOR = "org.elasticsearch.spark.sql"
ACTION_SCHEMA = "index struct<_index: string, _type: string, _id: string>"
# The bulk format allows CRLF line endings. Using CRLF only after document lines lets Spark split
# a bulk file anywhere without separating an action from its document.
END_OF_REQUEST = "\r\n"
# Matches `name=value` connector options that affect request content rather than transport.
REQUEST_ALTERING_OPTIONS = re.compile(
    r"es\.(write\.operation=(?!index$)|mapping\.|update\.|input\.json|ingest\.|resource|spark\.)",
    re.IGNORECASE,
)


def _interpolate_pattern(pattern: str) -> Column:
    """Replace each placeholder in a pattern such as 'docs-{lang}' with that column's value."""
    parts = []
    for position, part in enumerate(re.split(r"\{(\w+)\}", pattern)):
        if position % 2 == 0:
            parts.append(lit(part))
        else:
            null_error = raise_error(f"a document has no {part} to fill in {pattern}")
            parts.append(coalesce(col(part).cast("string"), null_error))
    return concat(*parts)


@dataclass(frozen=True)
class SearchSink(Sink):
    """Index each row as a JSON document.

    `index` may contain column placeholders, as in 'docs-{lang}'. Omit `doc_type` for clusters
    without mapping types. With `id_column`, resending a document overwrites the existing one.
    Columns in `exclude` can be used for routing but are omitted from the document body.

    `nodes` and `options` are passed to the Elasticsearch Spark connector. If `nodes` has the form
    `folder:<path>`, bulk requests are appended to files in that directory instead, and options that
    would alter the requests are rejected.
    """

    index: str
    doc_type: str | None = None
    nodes: str | None = None
    id_column: str | None = None
    exclude: Sequence[str] = ()
    options: Options = field(default_factory=dict)

    def __post_init__(self):
        settings = (f"{name}={value}" for name, value in self.options.items())
        if parse_folder_address(self.nodes) and (
            unsupported := list(filter(REQUEST_ALTERING_OPTIONS.match, settings))
        ):
            raise InvalidJob(
                f"bulk files hold plain index requests; only a cluster obeys {unsupported}"
            )

    @property
    def output_modes(self) -> tuple[str, ...]:
        return super().output_modes if self.id_column else (APPEND,)

    def connector_options(self) -> dict[str, str]:
        base_options = {
            "es.resource": (
                f"{self.index}/{self.doc_type}" if self.doc_type else self.index
            ),
            "es.nodes": self.nodes,
            "es.mapping.id": self.id_column,
            "es.mapping.exclude": ",".join(self.exclude),
        }
        return merge_options(
            {name: value for name, value in base_options.items() if value}, self.options
        )

    def bulk_requests(self, df: DataFrame) -> DataFrame:
        """Format each row as a bulk action line and a document line in a single `value` column."""
        action_fields = [_interpolate_pattern(self.index).alias("_index")]
        if self.doc_type:
            action_fields.append(_interpolate_pattern(self.doc_type).alias("_type"))
        if self.id_column:
            action_fields.append(col(self.id_column).cast("string").alias("_id"))
        doc_fields = (
            map(quoted, df.drop(*self.exclude).columns) if self.exclude else ["*"]
        )
        action = compact_json(struct(*action_fields).alias("index"))
        return df.select(
            concat(action, lit("\n"), compact_json(*doc_fields)).alias("value")
        )

    def _bulk_files(self) -> FileSink | None:
        folder = parse_folder_address(self.nodes)
        return FileSink(folder, "text", {"lineSep": END_OF_REQUEST}) if folder else None

    def write_batch(self, df: DataFrame, batch: Batch) -> None:
        if file_sink := self._bulk_files():
            file_sink.write_batch(self.bulk_requests(df), batch)
        else:
            df.write.format(CONNECTOR).options(**self.connector_options()).mode(
                "append"
            ).save()

    def read(self, spark: SparkSession, schema: Schema) -> DataFrame:
        """Parse the bulk files into index_name, doc_type, document_id and the document fields."""
        file_sink = self._bulk_files()
        if not file_sink:
            raise NotImplementedError(
                "only bulk files can be read back; query the cluster instead"
            )
        action = from_json(substring_index("value", "\n", 1), ACTION_SCHEMA)["index"]
        document = from_json(substring_index("value", "\n", -1), schema)
        return (
            file_sink.read(spark, "value string")
            .select(action.alias("action"), document.alias("document"))
            .selectExpr(
                "action._index AS index_name",
                "action._type AS doc_type",
                "action._id AS document_id",
                "document.*",
            )
        )

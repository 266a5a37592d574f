"""Streaming jobs that ingest directories of CSV, JSON, text and columnar files."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, datediff

from millrace import Job, run_job
from millrace.functions.json_text import MICROSECOND_TIMESTAMP_OPTIONS
from millrace.functions.tasks import SHUFFLE_PARTITIONS, get_shuffle_partitions
from millrace.functions.text import is_blank
from millrace.functions.times import utc_date
from millrace.jobs.common import BOUNDED_BATCHES, RUN_TIME, load_bundled_job
from millrace.operators import AddConstants, CheckCsv, Filter, Select, Step
from millrace.replay import Replay
from millrace.replay.landing import (
    archived_file_name,
    land_backlog,
    land_files,
    land_lines_with_header,
)
from millrace.schemas import Schema, no_rows
from millrace.sinks import FileSink, Route, RoutedSink
from millrace.sources import FileSource, Source

RECURSIVE_LOOKUP_OPTIONS = {"recursiveFileLookup": True}
LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
PERSON_CSV_SCHEMA = "name string, surname string, age int"
PERSON_JSON_SCHEMA = (
    "name string, surname string, age int, address struct<town: string, district: int>,"
    " aliases array<string>, prefs map<string, string>"
)

# Options that let text formats round-trip losslessly. CSV has no native null, so nulls are encoded
# as a sentinel wrapped in Unicode noncharacters, which do not occur in interchanged text.
LOSSLESS_OPTIONS = {
    "json": MICROSECOND_TIMESTAMP_OPTIONS,
    "csv": {
        **MICROSECOND_TIMESTAMP_OPTIONS,
        "nullValue": "\ufdd0null\ufdd0",
        "escape": '"',
        "quoteAll": True,
        "multiLine": True,
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}


def csv_people_to_index(
    spark: SparkSession, sf_dir: str, run_time: str = RUN_TIME
) -> DataFrame:
    """Add the run timestamp to each people CSV record and write it to the search index."""
    replay = Replay(spark, sf_dir, "csv_people_to_index")
    people_dir = replay.folder_of("people_csv")
    nodes = replay.service("search")
    job = load_bundled_job(
        replay, people=people_dir, search_nodes=nodes, run_time=run_time
    )
    return replay.run(job).drop("document_id")


def csv_people_to_json_folder(
    spark: SparkSession, sf_dir: str, run_time: str = RUN_TIME
) -> DataFrame:
    """Convert the people CSV files to JSON records enriched with the run timestamp and tags."""
    replay = Replay(spark, sf_dir, "csv_people_to_json_folder")
    return replay.run(
        load_bundled_job(
            replay, people=replay.folder_of("people_csv"), run_time=run_time
        )
    )


def csv_people_to_topic(
    spark: SparkSession, sf_dir: str, run_time: str = RUN_TIME
) -> DataFrame:
    """Publish each people CSV record as a JSON message enriched with the run timestamp and tags."""
    replay = Replay(spark, sf_dir, "csv_people_to_topic")
    people_dir = replay.folder_of("people_csv")
    brokers = replay.service("broker")
    job = load_bundled_job(
        replay, people=people_dir, brokers=brokers, run_time=run_time
    )
    run_job(spark, job)
    return job.sink.messages(spark)


def name_prefix_extract(
    spark: SparkSession, sf_dir: str, prefix: str = "k", run_time: str = RUN_TIME
) -> DataFrame:
    """Extract the names that start with `prefix` from the people CSV files."""
    replay = Replay(spark, sf_dir, "name_prefix_extract")
    escaped_prefix = prefix.replace("\\", "\\\\").replace("'", "\\'")
    people_dir = replay.folder_of("people_csv")
    return replay.run(
        load_bundled_job(
            replay, people=people_dir, prefix=escaped_prefix, run_time=run_time
        )
    )


def json_feed_by_name(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read JSON files with a nested schema. Lines that are not JSON objects yield all-null rows."""
    replay = Replay(spark, sf_dir, "json_feed_by_name")
    people_dir = replay.folder_of("people_json")
    source = FileSource(
        people_dir, "json", PERSON_JSON_SCHEMA, RECURSIVE_LOOKUP_OPTIONS, strict=True
    )
    flatten = Select(
        ["name", "surname", "age", "address.*", "aliases", "prefs['lang'] AS lang"]
    )
    return replay.run(replay.job(source, [flatten]))


def csv_options_typed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the semicolon-delimited account export, parsing dates, decimals and booleans."""
    replay = Replay(spark, sf_dir, "csv_options_typed")
    accounts_dir = replay.folder_of("account_csv", land_lines_with_header)
    return replay.run(load_bundled_job(replay, accounts=accounts_dir))


def _people_line_source(replay: Replay) -> tuple[Source, list[Step]]:
    """Return the people CSV text source and the steps that produce `file_name` and `raw_line`."""
    people_dir = replay.folder_of("people_csv", land_files)
    steps = [
        Filter([~is_blank(col("value"))]),
        Select([archived_file_name().alias("file_name"), "value AS raw_line"]),
    ]
    return (
        FileSource(
            f"{people_dir}/*.csv",
            "text",
            options=RECURSIVE_LOOKUP_OPTIONS | BOUNDED_BATCHES,
        ),
        steps,
    )


def _build_people_validator(separator: str) -> CheckCsv:
    return CheckCsv(PERSON_CSV_SCHEMA, "raw_line", {"sep": separator, "escape": '"'})


def _build_quarantine_route(quarantine_dir: str) -> Route:
    invalid_steps = [
        Filter(["reason IS NOT NULL"]),
        Select(["file_name", "raw_line", "reason"]),
    ]
    return Route(FileSink(quarantine_dir), invalid_steps)


def _with_listing_parallelism(spark: SparkSession, job: Job) -> Job:
    """Return the job with one file listing task per shuffle partition, unless already configured.

    By default Spark launches a task per directory, and task startup costs far more than listing.
    """
    partitions = job.settings.get(SHUFFLE_PARTITIONS) or get_shuffle_partitions(spark)
    parallelism = spark.conf.get(LISTING_PARALLELISM_KEY, None) or partitions
    return replace(job, settings={**job.settings, LISTING_PARALLELISM_KEY: parallelism})


def quarantine_job(replay: Replay) -> Job:
    """Build a job that writes valid, typed records to a directory and quarantines invalid lines."""
    source, steps = _people_line_source(replay)
    valid_steps = [Filter(["reason IS NULL"]), Select(["name", "surname", "age"])]
    routes = [
        Route(FileSink(replay.place("people")), valid_steps),
        _build_quarantine_route(replay.place("quarantine")),
    ]
    job = replay.job(source, [*steps, _build_people_validator(",")], RoutedSink(routes))
    return _with_listing_parallelism(replay.spark, job)


def csv_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load valid people CSV lines and return the quarantined ones with file name and reason."""
    job = quarantine_job(Replay(spark, sf_dir, "csv_quarantine"))
    _, quarantine_route = job.sink.routes
    return quarantine_route.read(spark, run_job(spark, job).schema)


def quarantine_replay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the people CSV lines, then reprocess quarantined lines with a semicolon delimiter.

    Every line is returned as `loaded` (initial job), `recovered` (retry job) or `rejected`.
    The retry job reads only the quarantine directory, and rerunning it is idempotent.
    """
    replay = Replay(spark, sf_dir, "quarantine_replay")
    people_sink = FileSink(replay.place("people"), shared=True)
    quarantine_dir = replay.place("quarantine")

    def build_sink(status: str, invalid_dir: str) -> RoutedSink:
        projection = Select(["file_name", "status", "name", "surname", "age"])
        valid_steps = [
            Filter(["reason IS NULL"]),
            AddConstants({"status": status}),
            projection,
        ]
        return RoutedSink(
            [Route(people_sink, valid_steps), _build_quarantine_route(invalid_dir)]
        )

    source, steps = _people_line_source(replay)
    initial_job = replay.job(
        source,
        [*steps, _build_people_validator(",")],
        build_sink("loaded", quarantine_dir),
    )
    run_job(spark, _with_listing_parallelism(spark, initial_job))
    retry_source = FileSource(
        f"{quarantine_dir}/*", "parquet", "file_name string, raw_line string"
    )
    retry_sink = build_sink("recovered", replay.place("rejects"))
    retry_job = replay.job(
        retry_source, [_build_people_validator(";")], retry_sink, name="second_try"
    )
    for _ in range(2):
        run = run_job(spark, retry_job)
    valid_df, rejected_df = (
        route.read(spark, run.schema) for route in retry_sink.routes
    )
    rejected_df = rejected_df.selectExpr(
        "file_name", "'rejected' AS status", "raw_line"
    )
    return valid_df.unionByName(rejected_df, allowMissingColumns=True)


def text_files_without_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every raw line of the roster files with its file name and character count."""
    replay = Replay(spark, sf_dir, "text_files_without_schema")
    source = FileSource(
        replay.folder_of("roster_csv", land_files),
        "text",
        options=RECURSIVE_LOOKUP_OPTIONS,
    )
    projection = Select(
        [archived_file_name().alias("file_name"), "value", "length(value) AS chars"]
    )
    return replay.run(replay.job(source, [projection]))


def paced_file_catch_up(
    spark: SparkSession, sf_dir: str, max_batches: int = 4
) -> DataFrame:
    """Process a file backlog oldest first, and return each file's batch number and line count.

    `maxFilesPerTrigger` is set so that the backlog takes at most `max_batches` micro-batches.
    """
    replay = Replay(spark, sf_dir, "paced_file_catch_up")
    backlog_dir = replay.place("backlog")
    files_per_trigger = land_backlog(
        replay.table("people_json"), backlog_dir, max_batches
    )
    # Disable the file listing cache so that Spark fills every batch but the last.
    rate_limit_options = {"maxFilesPerTrigger": files_per_trigger, "maxCachedFiles": 0}
    job = replay.job(
        FileSource(
            backlog_dir, "text", options=RECURSIVE_LOOKUP_OPTIONS | rate_limit_options
        ),
        [Select([archived_file_name().alias("file_name"), "value"])],
        FileSink(replay.place("lines"), batch_column="batch_no"),
    )
    return (
        replay.run(job)
        .groupBy("file_name", "batch_no")
        .agg(count("*").alias("line_count"))
    )


def distinct_ignoring_case(rows: DataFrame) -> DataFrame:
    """Disambiguate column names that differ only in case: given `name`, `Name` becomes `Name#2`."""
    counts, new_names = Counter(), {}
    for name in sorted(rows.columns, reverse=True):
        counts[name.lower()] += 1
        new_names[name] = (
            name if counts[name.lower()] == 1 else f"{name}#{counts[name.lower()]}"
        )
    return rows.toDF(*(new_names[name] for name in rows.columns))


def inferred_schema_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream JSON files into a table, inferring the schema from the initial files.

    Mixed-type fields become strings, top-level keys that differ only in case get separate columns,
    and lines that are not JSON objects are stored in `unreadable_line`.
    """
    replay = Replay(spark, sf_dir, "inferred_schema_feed")
    if replay.table("people_json").isEmpty():
        return no_rows(spark, "unreadable_line string")
    options = {
        **RECURSIVE_LOOKUP_OPTIONS,
        "inferSchema": True,
        "columnNameOfCorruptRecord": "unreadable_line",
    }
    source = FileSource(
        replay.folder_of("people_json"), "json", options=options, strict=True
    )
    job = replay.job(
        source, [distinct_ignoring_case], settings={"spark.sql.caseSensitive": True}
    )
    return replay.run(job)


def late_arrivals_job(lake_dir: str, output_dir: str) -> Job:
    """Build a job that selects events whose `landed_day` partition is after their UTC date."""
    schema = "event_id bigint, name string, event_time timestamp, landed_day date"
    days_behind = datediff("landed_day", utc_date(col("event_time"))).alias(
        "days_behind"
    )
    steps = [
        Select(["landed_day", "event_id", "name", "event_time", days_behind]),
        Filter(["days_behind > 0"]),
    ]
    return Job(
        "late_filing",
        FileSource(lake_dir, "parquet", schema),
        FileSink(output_dir),
        steps,
    )


def conversion_job(
    schema: Schema,
    source_dir: str,
    source_format: str,
    target_dir: str,
    target_format: str,
) -> Job:
    """Build a job that losslessly converts a directory between CSV, JSON, ORC and Parquet."""
    return Job(
        f"{source_format}_to_{target_format}",
        FileSource(
            source_dir, source_format, schema, LOSSLESS_OPTIONS.get(source_format, {})
        ),
        FileSink(target_dir, target_format, LOSSLESS_OPTIONS.get(target_format, {})),
    )

"""Jobs that index and upsert documents by explicit ID."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_seconds

from millrace.functions.json_text import compact_json
from millrace.jobs.common import DAY_BOUNDARIES, with_window_bounds
from millrace.operators import Filter, Select, WindowCount
from millrace.replay import Replay
from millrace.sinks import FileSink, KeyedTableSink, Route, RoutedSink, SearchSink
from millrace.sinks.base import UPDATE

ACCOUNT_FIELDS = ("name", "surname", "age", "tier", "site_id")


def documents_to_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Index full-text documents by `doc_id`, with one index per language."""
    replay = Replay(spark, sf_dir, "documents_to_index")
    language_expr = "coalesce(lower(nullif(lang, '')), 'none') AS language"
    sink = SearchSink(
        "docs-{language}",
        nodes=replay.service("search"),
        id_column="doc_id",
        exclude=["doc_id", "language"],
    )
    steps = [Select(["doc_id", language_expr, "text", "lang", "source"])]
    requests_df = replay.run(replay.job(replay.stream("documents"), steps, sink))
    return requests_df.select("document_id", "index_name", "text", "lang", "source")


def _apply_account_changes(
    replay: Replay, index_sink: KeyedTableSink, projection: Select
) -> DataFrame:
    """Apply the change log to the index in daily batches, quarantining rows with no account ID."""
    feed = replay.deliveries(
        "account_changes", DAY_BOUNDARIES, arrival_column="logged_at"
    )
    valid_route = Route(index_sink, [Filter(["account_id IS NOT NULL"]), projection])
    rejected_route = Route(
        FileSink(replay.place("rejected")), [Filter(["account_id IS NULL"])]
    )
    run = replay.follow(
        replay.job(feed.source, sink=RoutedSink([valid_route, rejected_route])), feed
    )
    return valid_route.read(replay.spark, run.schema)


def index_upsert_by_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert each account's latest change as its document, regardless of arrival order."""
    replay = Replay(spark, sf_dir, "index_upsert_by_id")
    index_sink = KeyedTableSink(
        replay.place("index"), ["account_id"], ["updated_at", "change_id"]
    )
    projection = Select(["account_id", "change_id", *ACCOUNT_FIELDS, "updated_at"])
    return _apply_account_changes(replay, index_sink, projection)


def index_merge_by_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge partial updates into account documents, keeping each field's latest non-null value."""
    replay = Replay(spark, sf_dir, "index_merge_by_id")
    index_sink = KeyedTableSink(
        replay.place("index"), ["account_id"], ["last_change_id"], sparse=True
    )
    projection = Select(["account_id", *ACCOUNT_FIELDS, "change_id AS last_change_id"])
    return _apply_account_changes(replay, index_sink, projection)


def updating_counts_to_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Index outcome counts per 15-minute window, upserting only the counts that changed."""
    replay = Replay(spark, sf_dir, "updating_counts_to_index")
    feed = replay.deliveries(
        "people_followups", DAY_BOUNDARIES, ["outcome", "event_time"]
    )
    # JSON distinguishes a null outcome from any string, so IDs never collide across groups.
    document_id = compact_json(unix_seconds("window_start").alias("start"), "outcome")
    steps = [
        WindowCount("event_time", "15 minutes", keys=["outcome"]),
        with_window_bounds("outcome", "count AS row_count"),
        Select([document_id.alias("document_id"), "*"]),
    ]
    index_sink = KeyedTableSink(
        replay.place("index"), ["document_id"], writes_column="times_sent"
    )
    run = replay.follow(
        replay.job(feed.source, steps, index_sink, output_mode=UPDATE), feed
    )
    return index_sink.read(spark, run.schema).drop("document_id")

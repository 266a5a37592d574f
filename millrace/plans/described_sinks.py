"""Build sinks and listeners from a job config."""

from __future__ import annotations

from datetime import datetime

from millrace.options import find_option, without_options
from millrace.plans.described_steps import build_steps
from millrace.plans.section import Section, resolve_choice
from millrace.sinks import (
    ConsoleSink,
    FileSink,
    KeyedTableSink,
    Route,
    RoutedSink,
    SearchSink,
    Sink,
    SnapshotSink,
    TopicSink,
)
from millrace.streaming.listeners import Listener, MetricsFile, MetricsTopic

# These are configured as sink options but apply to the whole job.
JOB_OPTIONS = ("outputMode", "checkpointLocation")


def build_sink(sink_type: str, section: Section, run_time: datetime) -> Sink:
    builders = {
        "file": _build_file_sink,
        "kafka": _build_topic_sink,
        "es": _build_search_sink,
        "console": _build_console_sink,
        "table": _build_keyed_table_sink,
        "snapshot": lambda s: SnapshotSink(s.required_option("path")),
        "routes": lambda s: _build_routed_sink(s, run_time),
    }
    return resolve_choice(sink_type, builders, "sink")(section)


def build_listeners(section: Section) -> tuple[Listener, ...]:
    builders = {
        "file": lambda s: MetricsFile(s.text("filename")),
        "kafka": lambda s: MetricsTopic(
            s.text("servers"), s.text("topic"), s.connector_options()
        ),
    }
    return tuple(
        resolve_choice(listener_type, builders, "listener")(
            section.table(listener_type.lower())
        )
        for listener_type in section.texts("listenersToApply", required=False)
    )


def _writer_options(section: Section, *excluded: str) -> dict[str, str]:
    return without_options(section.connector_options(), *JOB_OPTIONS, *excluded)


def _build_file_sink(section: Section) -> Sink:
    return FileSink(
        path=section.required_option("path"),
        format=section.required_option("format"),
        options=_writer_options(section, "path", "format"),
        partition_by=section.texts("partitionBy", required=False),
        shared=section.flag("shared"),
        batch_column=section.text("batchColumn", None),
    )


def _build_topic_sink(section: Section) -> Sink:
    return TopicSink(
        servers=section.text("kafka-bootstrap-servers"),
        topic=section.required_option("topic"),
        options=_writer_options(section, "topic"),
        exact_times=section.flag("exactTimes"),
        value_column=section.text("valueColumn", None),
    )


def _build_search_sink(section: Section) -> Sink:
    options = section.connector_options()
    excluded = find_option(options, "es.mapping.exclude", "").split(",")
    return SearchSink(
        index=section.text("index"),
        doc_type=section.text("type", None),
        nodes=find_option(options, "es.nodes"),
        id_column=find_option(options, "es.mapping.id"),
        exclude=tuple(name.strip() for name in excluded if name.strip()),
        options=_writer_options(
            section, "es.nodes", "es.mapping.id", "es.mapping.exclude"
        ),
    )


def _build_console_sink(section: Section) -> Sink:
    options = section.table("optional", required=False)
    return ConsoleSink(
        num_rows=options.number("numRows", default=ConsoleSink.num_rows),
        truncate=options.flag("truncate", ConsoleSink.truncate),
    )


def _build_keyed_table_sink(section: Section) -> Sink:
    return KeyedTableSink(
        path=section.required_option("path"),
        keys=section.texts("keys"),
        version=section.texts("version", required=False),
        sparse=section.flag("sparse"),
        writes_column=section.text("writesColumn", None),
        compact_after=section.number(
            "compactAfter", default=KeyedTableSink.compact_after
        ),
    )


def _build_routed_sink(section: Section, run_time: datetime) -> Sink:
    def build_route(name: str) -> Route:
        route_config = section.table(name)
        sink = build_sink(route_config.text("sinkType"), route_config, run_time)
        return Route(sink, build_steps(route_config, run_time))

    return RoutedSink(tuple(map(build_route, section.texts("toWrite"))))

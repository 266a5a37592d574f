"""Sinks for files, topics, search indexes, keyed tables, the console, and multi-sink routing."""

from millrace.sinks.base import Sink
from millrace.sinks.console import ConsoleSink
from millrace.sinks.files import FileSink
from millrace.sinks.routes import Route, RoutedSink
from millrace.sinks.search import SearchSink
from millrace.sinks.tables import KeyedTableSink, SnapshotSink
from millrace.sinks.topics import TopicSink
from millrace.streaming.batches import Batch

__all__ = [
    "Batch",
    "ConsoleSink",
    "FileSink",
    "KeyedTableSink",
    "Route",
    "RoutedSink",
    "SearchSink",
    "Sink",
    "SnapshotSink",
    "TopicSink",
]

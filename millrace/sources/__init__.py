"""Data sources: files, message topics, and joins of other sources."""

from millrace.sources.base import ReadContext, Source
from millrace.sources.files import FileSource
from millrace.sources.history import HistoryJoin
from millrace.sources.joined import JoinedSource, JoinInput
from millrace.sources.recent import RecentJoin
from millrace.sources.topics import TopicSource

__all__ = [
    "FileSource",
    "HistoryJoin",
    "JoinInput",
    "JoinedSource",
    "ReadContext",
    "RecentJoin",
    "Source",
    "TopicSource",
]

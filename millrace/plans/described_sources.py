"""Build sources from a job config."""

from __future__ import annotations

from datetime import datetime

from millrace.operators.conditions import Condition, KeyMatch, SqlMatch, TimeRange
from millrace.options import find_option, without_options
from millrace.plans.described_steps import build_schema_ddl, build_steps
from millrace.plans.section import Section, resolve_choice
from millrace.sources import (
    FileSource,
    HistoryJoin,
    JoinedSource,
    JoinInput,
    Source,
    TopicSource,
)


def build_source(source_type: str, section: Section, run_time: datetime) -> Source:
    builders = {
        "file": _build_file_source,
        "kafka": _build_topic_source,
        "joinables": lambda s: _build_join_source(s, run_time),
    }
    return resolve_choice(source_type, builders, "source")(section)


def get_polling_intervals_ms(source: Source) -> list[str]:
    """Return each file source's polling interval (`refreshTime`), recursing into joins."""
    if isinstance(source, JoinedSource):
        return [
            millis
            for join_input in source.inputs
            for millis in get_polling_intervals_ms(join_input.source)
        ]
    millis = find_option(source.options, "refreshTime")
    return [millis] if millis else []


def _build_file_source(section: Section) -> Source:
    return FileSource(
        path=section.required_option("path"),
        format=section.required_option("format"),
        schema=build_schema_ddl(section) if "schema" in section else None,
        options=without_options(section.connector_options(), "path", "format"),
        strict=section.flag("strict"),
    )


def _build_topic_source(section: Section) -> Source:
    return TopicSource(
        servers=section.text("kafka-bootstrap-servers"),
        options=section.connector_options(),
        keep=section.texts("keep", required=False),
    )


def _build_join_source(section: Section, run_time: datetime) -> Source:
    def build_join_input(name: str) -> JoinInput:
        input_config = section.table(name)
        source = build_source(input_config.text("sourceType"), input_config, run_time)
        return JoinInput(name, source, build_steps(input_config, run_time))

    conditions = section.list("joinConditions")
    join_classes = {"state": JoinedSource, "tables": HistoryJoin}
    return resolve_choice(
        section.text("history", "state"), join_classes, "place for a join's history"
    )(
        inputs=tuple(map(build_join_input, section.texts("toJoin"))),
        conditions=tuple(_build_condition(conditions, index) for index in conditions),
    )


def _build_condition(conditions: Section, index: int) -> Condition:
    if not conditions.holds_table(index):
        return conditions.text(index)
    condition = conditions.table(index)
    skew_hints = {
        "slices": condition.number("slices", default=None),
        "hot_keys": condition.texts("hotKeys", required=False),
    }
    if "sql" in condition:
        return SqlMatch(condition.text("sql"), **skew_hints)

    def get_join_keys(side: str) -> str | tuple[str, ...]:
        return (
            condition.texts(side)
            if condition.holds_list(side)
            else condition.text(side)
        )

    return KeyMatch(
        left=get_join_keys("left"),
        right=get_join_keys("right"),
        where=condition.text("where", None),
        within=(
            _build_time_range(condition.table("within"))
            if "within" in condition
            else None
        ),
        **skew_hints,
    )


def _build_time_range(section: Section) -> TimeRange:
    return TimeRange(
        left=section.text("left"),
        right=section.text("right"),
        after=section.text("after"),
        before=section.text("before", TimeRange.before),
    )
